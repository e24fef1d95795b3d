from collections import defaultdict
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from tapewatch.llm import key_bins
from tapewatch.llm.key_bins import build_bucket_entries

LINES_SCHEMA = "line_id long, n_words long, keys array<long>"


def get_candidate_pairs(entries_df):
    buckets = defaultdict(set)
    for entry in entries_df.collect():
        buckets[entry.bucket].add(entry.line_id)
    return {
        pair
        for line_ids in buckets.values()
        for pair in combinations(sorted(line_ids), 2)
    }


def test_pairs_exactly_the_lines_sharing_a_key_across_bins_and_slices(
    spark, monkeypatch
):
    monkeypatch.setattr(key_bins, "_KEYS_PER_BIN", 100)
    rng, rows, expected = Random(1), [], set()
    for group_size in [1, 2, 3, 4, 5, 15, 16, 17, 64, 65, 513]:
        key = rng.getrandbits(64) - 2**63
        line_ids = sorted(
            rng.randrange(5_000) << 33 | len(rows) + i for i in range(group_size)
        )
        rows += [
            (line_id, 10, [key] * rng.randint(1, 2) + [rng.getrandbits(63)])
            for line_id in line_ids
        ]
        expected |= set(combinations(line_ids, 2))
    entries_df = build_bucket_entries(
        spark.createDataFrame(rows, LINES_SCHEMA), 80, 64, 2
    )
    assert get_candidate_pairs(entries_df) == expected
    assert entries_df.filter("is_hot").count() == 65 + 513


@pytest.mark.parametrize("min_percent", [1, 50, 80, 100])
def test_length_filter_keeps_pairs_at_threshold_and_prunes_those_far_beyond_it(
    spark, min_percent
):
    rows, expected = [], set()
    for n_words in [*range(1, 300), 30_000]:
        max_length = n_words * 100 // min_percent
        expected.add((len(rows), len(rows) + 1))
        for length, keys in [
            (n_words, [n_words, -n_words]),
            (max_length, [n_words]),
            (2 * max_length, [-n_words]),
        ]:
            rows.append((len(rows), length, keys))
    assert (
        get_candidate_pairs(
            build_bucket_entries(
                spark.createDataFrame(rows, LINES_SCHEMA), min_percent, 64, 1
            )
        )
        == expected
    )


def test_hot_key_does_not_skew_bins_and_stays_in_one_bucket(spark, monkeypatch):
    max_bin_sizes = []
    original_bin_groups = key_bins._bin_groups

    def bin_groups_spy(binned_df, member_bits):
        max_bin_sizes.append(
            binned_df.groupBy("bin").count().agg(F.max("count")).first()[0]
        )
        return original_bin_groups(binned_df, member_bits)

    monkeypatch.setattr(key_bins, "_bin_groups", bin_groups_spy)
    lines_df = spark.range(100_000).selectExpr(
        "id AS line_id", "50L AS n_words", "array(-1L, id) AS keys"
    )
    buckets_df = (
        build_bucket_entries(lines_df, 80, 64, 1)
        .groupBy("bucket", "is_hot")
        .agg(F.count_distinct("line_id"))
    )
    assert [tuple(bucket)[1:] for bucket in buckets_df.collect()] == [(True, 100_000)]
    assert max(max_bin_sizes) < 5_000
