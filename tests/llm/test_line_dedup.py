import re
from itertools import combinations, product
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tapewatch.llm.line_dedup import (
    LineSimilarityConfig,
    are_similar,
    dedup_lines,
    compute_line_keys,
    line_sketches,
    may_be_similar,
    encode_words_as_chars,
)
from tapewatch.llm.linking import link_buckets, stray_meetings
from tapewatch.primitives.groups import MAX_BROADCAST_BYTES_CONF
from tapewatch.session import session_options
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    apply_random_edits,
    generate_text,
    brute_force_components,
)
from tests.tables import values


def tokenize(line):
    return re.findall(r"[^\W_]+", line.lower())


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_word != right_word),
                )
            )
    return row[-1]


def is_similar(left, right):
    left, right = tokenize(left), tokenize(right)
    return 100 * edit_distance(left, right) <= 20 * max(len(left), len(right))


def brute_force_dedup(texts):
    lines = {
        (doc_id, line_no): line
        for doc_id, text in enumerate(texts)
        for line_no, line in enumerate(text.split("\n"))
    }
    nodes = [position for position, line in lines.items() if tokenize(line)]
    edges = (
        (left, right)
        for left, right in combinations(nodes, 2)
        if is_similar(lines[left], lines[right])
    )
    components = brute_force_components(lines, edges)
    return [
        "\n".join(
            line
            for line_no, line in enumerate(text.split("\n"))
            if components[doc_id, line_no] == (doc_id, line_no)
        )
        for doc_id, text in enumerate(texts)
    ]


def test_matches_brute_force_with_broadcast_disabled(spark):
    rng = Random(1)
    lines = [generate_text(rng, rng.randint(1, 60)) for _ in range(150)]
    for original in lines[:25]:
        # Edits accumulate, so distant members of a cluster are only connected transitively.
        edited = original
        for _ in range(12):
            edited = apply_random_edits(rng, edited, 1) or original
            lines += [edited, apply_random_edits(rng, original, rng.randint(0, 1))]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]
    with session_options(spark, {MAX_BROADCAST_BYTES_CONF: "0"}):
        actual = values(
            dedup_lines(documents(spark, enumerate(texts))),
            "doc_id",
            "text",
            "n_removed",
        )
    assert [text for _, text, _ in actual] == brute_force_dedup(texts)
    assert (
        sum(n_removed for *_, n_removed in actual) > len(lines) - len(set(lines)) + 200
    )


def test_handles_edge_case_rows(spark):
    long_line = generate_text(Random(2), 30_000)
    rows = [
        (None, "Nobody owns this line"),
        (1, "Subscribe now!\n\n---\nsubscribe, NOW\nnobody owns this line.\n---\n"),
        (2, None),
        (3, ""),
        (4, "“Subscribe” now\r"),
        (5, "twice over"),
        (5, "twice over"),
        (6, long_line),
        (7, f"own words\nfirst {long_line}"),
    ]
    deduped_df = dedup_lines(
        documents(spark, rows, clashing=True).withColumn("n_removed", F.lit("stale"))
    )
    assert values(deduped_df, "doc_id", "text", "n_removed") == [
        (1, "Subscribe now!\n\n---\n---\n", 2),
        (2, None, 0),
        (3, "", 0),
        (4, "", 1),
        (5, "twice over", 0),
        (5, "twice over", 0),
        (6, long_line, 0),
        (7, "own words", 1),
        (None, "Nobody owns this line", 0),
    ]
    assert set(values(deduped_df, *CONFLICTING_COLUMN_NAMES)) == {
        CONFLICTING_COLUMN_NAMES
    }


def test_downstream_filter_does_not_repeat_split_per_line(spark):
    deduped_df = dedup_lines(
        documents(spark, [(1, "one\ntwo\none"), (2, "two")])
    ).filter(F.col("text") != "")
    assert values(deduped_df, "doc_id", "text") == [(1, "one\ntwo")]
    assert (
        deduped_df._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
    )


def test_handles_empty_input(spark):
    assert dedup_lines(documents(spark, [])).count() == 0


def test_removes_near_duplicates_at_threshold_across_slices(spark, monkeypatch):
    monkeypatch.setattr("tapewatch.llm.line_dedup._WORDS_PER_SLICE", 15_000)
    rng = Random(5)
    lines = [generate_text(rng, length) for length in range(5, 205)]
    duplicates = [
        apply_random_edits(rng, line, len(line.split()) // 5) for line in lines
    ]
    deduped_df = dedup_lines(documents(spark, enumerate(lines + duplicates)))
    assert [text for _, text in values(deduped_df, "doc_id", "text")] == lines + [
        ""
    ] * len(duplicates)


def test_line_keys_handle_long_lines_and_many_duplicate_rows(spark):
    short_line = "ein Stück Text, with ünicode"
    long_line = " ".join(f"w{i}" for i in range(30_000))
    repeated_df = spark.range(20_000).select(
        F.lit(3).cast("long"), F.lit(short_line.upper())
    )
    keys_df = compute_line_keys(
        documents(spark, [(1, short_line), (2, long_line)]).union(repeated_df),
        LineSimilarityConfig(),
    )
    actual = [
        keys
        for _, keys in values(
            keys_df.select("place.doc_id", "keys").distinct(), "doc_id", "keys"
        )
    ]
    assert list(map(len, actual)) == [4, 18_001, 4] and actual[0] == actual[2]


@pytest.mark.parametrize(
    ("min_percent", "max_words"),
    [(40, 4), (60, 7), (67, 8), (80, 12), (90, 12), (100, 4)],
)
def test_similar_lines_always_share_a_key(spark, min_percent, max_words):
    rng, texts = Random(6), []
    for length in range(1, max_words + 1):
        line = [f"{length}w{i}" + "o" * rng.randrange(9) for i in range(length)]
        variants = {tuple(line)}
        for n_edits in range(1, length * (100 - min_percent) // min_percent + 1):
            # Insert a long word so that the n-grams it changes are the first to be selected as keys.
            edits = product(
                list(variants), range(length + n_edits), [(1, 1), (0, 1), (1, 0)]
            )
            variants |= {
                (*words[:pos], *["x" * 30] * n_added, *words[pos + n_deleted :])
                for words, pos, (n_deleted, n_added) in edits
            }
        max_edits = {
            variant: max(length, len(variant)) * (100 - min_percent) // 100
            for variant in variants
        }
        similar = sorted(
            variant
            for variant in variants
            if edit_distance(line, variant) <= max_edits[variant]
        )
        texts.append("\n".join(map(" ".join, [line, *similar])))
    keys_df = compute_line_keys(
        documents(spark, enumerate(texts)), LineSimilarityConfig(min_percent)
    ).select("place.*", "keys")
    pairs_df = keys_df.join(
        keys_df.filter("line_no = 0").select("doc_id", F.col("keys").alias("own")),
        "doc_id",
    )
    assert pairs_df.filter(F.arrays_overlap("keys", "own")).count() == sum(
        text.count("\n") + 1 for text in texts
    )


def test_edit_similarity_is_word_level_with_inclusive_threshold(spark):
    rng = Random(4)
    pairs = [
        (line, apply_random_edits(rng, line, rng.randint(0, 4)))
        for line in (generate_text(rng, n) for n in range(5, 45))
    ]
    pairs += [
        ("a b c d e", "a b c d x"),
        ("a b c d", "a b c x"),
        ("a b c d e", "A, b c d"),
    ]
    pairs_df = spark.createDataFrame(
        [(i, *pair) for i, pair in enumerate(pairs)], "id int, a string, b string"
    )
    result_df = pairs_df.withColumn(
        "similar",
        are_similar(encode_words_as_chars("a"), encode_words_as_chars("b"), 80),
    )
    actual = [similar for _, similar in values(result_df, "id", "similar")]
    assert actual == [is_similar(*pair) for pair in pairs] and actual[-3:] == [
        True,
        False,
        True,
    ]


def test_prunes_pairs_sharing_only_a_passage_and_releases_stored_keys(
    spark, tmp_path, monkeypatch
):
    rng = Random(7)
    pair_counts = []
    stored_columns = set()
    passage = " ".join(f"{'long' * 4}{i}" for i in range(15))
    lines = [
        f"{generate_text(rng, 20)} {passage} {generate_text(rng, 25)}"
        for _ in range(200)
    ]
    duplicates = [apply_random_edits(rng, line, 12) for line in lines[:10]]

    def spy_link_buckets(entries, bounds, may_link, verify, known_links):
        def count_and_verify(pairs_df):
            pair_counts.append(pairs_df.count())
            return verify(pairs_df)

        stored_columns.update(
            *(pq.read_schema(path).names for path in tmp_path.rglob("*.parquet"))
        )
        return link_buckets(entries, bounds, may_link, count_and_verify, known_links)

    monkeypatch.setattr("tapewatch.llm.line_dedup.link_buckets", spy_link_buckets)
    monkeypatch.setattr(
        "tapewatch.sources.scratch._shared_folder", lambda _: str(tmp_path)
    )
    deduped_df = dedup_lines(documents(spark, enumerate(lines + duplicates)))
    assert [text for _, text in values(deduped_df, "doc_id", "text")] == lines + [
        ""
    ] * len(duplicates)
    assert sum(pair_counts) < len(lines)
    assert "bucket" in stored_columns and "keys" not in stored_columns


def test_sketch_filter_has_no_false_negatives_at_threshold(spark):
    rng, texts = Random(8), []
    for length in range(5, 400, 5):
        line = generate_text(rng, length).split()
        n_edits = length // 5
        variants = (
            line,
            line[n_edits:],
            generate_text(rng, n_edits).split() + line[n_edits:],
            line + ["new"] * (length // 4),
        )
        texts.append("\n".join(map(" ".join, variants)))
    sketches_df = line_sketches(
        compute_line_keys(documents(spark, enumerate(texts)), LineSimilarityConfig())
    )
    sketches_df = sketches_df.select(
        "place.*", F.struct("n_words", "sketch").alias("one")
    )
    pairs_df = sketches_df.join(
        sketches_df.filter("line_no = 0").select("doc_id", F.col("one").alias("other")),
        "doc_id",
    )
    assert pairs_df.filter(
        may_be_similar(F.col("one"), F.col("other"), 80)
    ).count() == 4 * len(texts)


def test_preserves_clusters_when_hot_keys_and_pairs_are_sliced(spark, monkeypatch):
    for name, value in {
        "_WORDS_PER_SLICE": 1_000,
        "_ENTRIES_PER_SLICE": 1,
        "_WORDS_PER_ENTRY": 3,
    }.items():
        monkeypatch.setattr(f"tapewatch.llm.line_dedup.{name}", value)
    rng = Random(9)
    lines = [generate_text(rng, 20) for _ in range(4)]
    for _ in range(60):
        lines.append(apply_random_edits(rng, lines[-4], 1))
    rng.shuffle(lines)
    deduped_df = dedup_lines(documents(spark, enumerate(lines)))
    assert [
        text for _, text in values(deduped_df, "doc_id", "text")
    ] == brute_force_dedup(lines)


def test_shared_passage_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    # The texts are synthetic.
    rng, pair_counts = Random(10), []
    passage = generate_text(rng, 40)
    quoting_lines = [
        f"{generate_text(rng, 20)} {passage} {generate_text(rng, 20)}"
        for _ in range(1_200)
    ]
    cluster = [f"own{i} {generate_text(rng, 8)} {passage}" for i in range(150)]
    cluster += [f"{passage} {generate_text(rng, 8)} own{i}" for i in range(150)] + [
        passage
    ]
    duplicates = [apply_random_edits(rng, line, 16) for line in quoting_lines[:10]]

    def spy_stray_meetings(unresolved_df, tile_units):
        pairs_df = stray_meetings(unresolved_df, tile_units)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr("tapewatch.llm.linking.stray_meetings", spy_stray_meetings)
    deduped_df = dedup_lines(
        documents(spark, enumerate(quoting_lines + cluster + duplicates))
    )
    assert [
        text for _, text in values(deduped_df, "doc_id", "text")
    ] == quoting_lines + cluster[:1] + [""] * 310
    assert sum(pair_counts) < 50 * len(quoting_lines)


def test_prunes_hot_bucket_lines_that_share_rare_words_by_chance(spark, monkeypatch):
    # The texts are synthetic. Each word outside the shared passage appears in about two lines.
    rng, node_counts = Random(13), []
    passage = " ".join(f"{'long' * 3}{i}" for i in range(20))
    quoting_lines = [
        " ".join(
            [passage, *(f"w{word_id}" for word_id in rng.sample(range(24_000), 40))]
        )
        for _ in range(1_200)
    ]
    duplicates = [" ".join(line.split()[:50]) for line in quoting_lines[:10]]

    def spy_link_buckets(entries, bounds, may_link, verify, known_links):
        node_counts.append(entries.select("node").distinct().count())
        return link_buckets(entries, bounds, may_link, verify, known_links)

    monkeypatch.setattr("tapewatch.llm.line_dedup.link_buckets", spy_link_buckets)
    deduped_df = dedup_lines(documents(spark, enumerate(quoting_lines + duplicates)))
    assert [
        text for _, text in values(deduped_df, "doc_id", "text")
    ] == quoting_lines + [""] * len(duplicates)
    assert sum(node_counts) == 2 * len(duplicates)


def test_bucket_splitting_preserves_edges_across_slices(spark, monkeypatch):
    for name, value in {"_MAX_BUCKET_LINES": 2, "_ENTRIES_PER_SLICE": 2_000}.items():
        monkeypatch.setattr(f"tapewatch.llm.line_dedup.{name}", value)
    monkeypatch.setattr("tapewatch.llm.line_buckets._LONG_LINE_WORDS", 8)
    monkeypatch.setattr("tapewatch.llm.line_buckets._LINES_PER_COMMON_WORD", 4)
    # The texts are synthetic. Their lengths straddle a band boundary, and many contain a repeated word.
    rng = Random(11)
    passage = generate_text(rng, 12)
    repeated_prefix = "la " * 13
    lines = [
        f" {passage} ".join(generate_text(rng, rng.randint(1, 4)) for _ in range(2))
        for _ in range(70)
    ]
    lines += [
        repeated_prefix + generate_text(rng, rng.randint(2, 7)) for _ in range(30)
    ]
    lines += [apply_random_edits(rng, line, rng.randint(2, 4)) for line in lines[::2]]
    rng.shuffle(lines)
    expected = brute_force_dedup(lines)
    assert [
        text
        for _, text in values(
            dedup_lines(documents(spark, enumerate(lines))), "doc_id", "text"
        )
    ] == expected
    assert 30 < expected.count("") < 120


def test_sketch_filter_rejects_unrelated_long_or_repetitive_lines(spark):
    # The texts are synthetic, including those with repeated words.
    rng = Random(12)
    lines = [generate_text(rng, 700) for _ in range(10)]
    for repeats in [12] * 10 + [200] * 2:
        lines.append(
            " ".join(
                word for word in generate_text(rng, 10).split() for _ in range(repeats)
            )
        )
    texts = [
        f"{line}\n{apply_random_edits(rng, line, len(line.split()) // 5)}"
        for line in lines
    ]
    sketches_df = line_sketches(
        compute_line_keys(documents(spark, enumerate(texts)), LineSimilarityConfig())
    )
    sketches_df = sketches_df.select(
        "place.doc_id", F.struct("n_words", "sketch").alias("one")
    )
    pairs_df = sketches_df.crossJoin(sketches_df.toDF("other_id", "other"))
    candidates_df = pairs_df.filter(may_be_similar(F.col("one"), F.col("other"), 80))
    assert candidates_df.filter("doc_id = other_id").count() == 4 * len(texts)
    assert candidates_df.filter("doc_id != other_id AND doc_id < 20").count() == 0


def test_skips_sketches_for_lines_sharing_a_passage_with_very_different_lengths(
    spark, monkeypatch
):
    # The texts are synthetic.
    sketch_counts = []
    passages = [" ".join(f"passage{i}word{j}" for j in range(20)) for i in range(50)]
    quoting_lines = [
        " ".join([text, *(f"q{i}w{j}" for j in range(30))])
        for i, text in enumerate(passages)
    ]
    duplicates = [f"{passage} and five more words here" for passage in passages[:5]]

    def spy_line_sketches(lines_df):
        sketch_counts.append(lines_df.count())
        return line_sketches(lines_df)

    monkeypatch.setattr("tapewatch.llm.line_dedup.line_sketches", spy_line_sketches)
    deduped_df = dedup_lines(
        documents(spark, enumerate(passages + quoting_lines + duplicates))
    )
    assert [
        text for _, text in values(deduped_df, "doc_id", "text")
    ] == passages + quoting_lines + [""] * len(duplicates)
    assert sum(sketch_counts) == 2 * len(duplicates)
