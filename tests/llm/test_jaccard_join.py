import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapewatch.llm.batches import SLICE_BYTES, text_slices
from tapewatch.llm.jaccard_join import (
    JaccardConfig,
    drop_near_duplicates,
    find_jaccard_components,
)
from tapewatch.llm.token_groups import TokenGroup, find_spanning_links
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

SETS = st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=1, max_size=6)


def shingles(text, width):
    words = re.findall(rb"\S+", text.encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def meets_jaccard_threshold(left, right, min_percent):
    return bool(left) and 100 * len(left & right) >= min_percent * len(left | right)


@pytest.mark.parametrize(
    ("resemblance", "broadcast_bytes"),
    [
        (JaccardConfig(3, 90, group_docs=4), "0"),
        (JaccardConfig(5, 80), "1000000"),
        (JaccardConfig(1, 50), "1000000"),
    ],
)
def test_components_match_brute_force(spark, resemblance, broadcast_bytes):
    rng = Random(resemblance.width)
    boilerplate = generate_text(rng, 40)
    texts = [
        generate_text(rng, rng.choice([1, 2, 3, 6, 20, 80, 200])) for _ in range(60)
    ]
    texts += [
        f"{boilerplate} {generate_text(rng, n_extra_words)}"
        for n_extra_words in range(25)
    ]
    for original in texts[:30]:
        edited = original
        for _ in range(6):
            edited = apply_random_edits(rng, edited, 1) or original
            texts += [
                edited,
                apply_random_edits(rng, original + " end", rng.randint(0, 1)),
                original.upper(),
            ]
    texts += [
        apply_random_edits(rng, texts[-3] + " " + boilerplate * 2, rng.randint(1, 3))
        for _ in range(150)
    ]
    rng.shuffle(texts)

    shingle_sets = [shingles(text, resemblance.width) for text in texts]
    pairs = combinations(range(len(shingle_sets)), 2)
    edges = (
        (i, j)
        for i, j in pairs
        if meets_jaccard_threshold(
            shingle_sets[i], shingle_sets[j], resemblance.min_percent
        )
    )
    expected = brute_force_components(range(len(shingle_sets)), edges)
    with session_options(spark, {MAX_BROADCAST_BYTES_CONF: broadcast_bytes}):
        components_df = find_jaccard_components(
            documents(spark, enumerate(texts)), resemblance
        )
    assert values(components_df, "doc_id", "n_shingles", "component_id") == [
        (doc_id, len(shingle_set), expected[doc_id])
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]


def test_handles_edge_case_rows(spark):
    long_text = generate_text(Random(1), 200_000)
    nine_shingle_text = "a b c d e f g h i j k"
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \t\n"),
        (5, "Two\x0bwords"),
        (-6, "two words"),
        (7, "two words x"),
    ]
    rows += [
        (None, "two words"),
        (8, "É"),
        (9, "é"),
        (9, "é"),
        (10, long_text),
        (11, long_text + " more"),
    ]
    rows += [
        (12, nine_shingle_text),
        (13, nine_shingle_text + " l"),
        (14, "y z " + nine_shingle_text),
    ]
    components_df = find_jaccard_components(
        documents(spark, rows, clashing=True), JaccardConfig(3, 90)
    )
    n_shingles = len(shingles(long_text, 3))
    assert values(components_df, "doc_id", "n_shingles", "component_id") == [
        *[
            (-6, 1, -6),
            (1, 0, 1),
            (2, 0, 2),
            (3, 0, 3),
            (4, 0, 4),
            (5, 1, -6),
            (7, 1, 7),
            (8, 1, 8),
            (9, 1, 9),
        ],
        *[
            (9, 1, 9),
            (10, n_shingles, 10),
            (11, n_shingles + 1, 10),
            (12, 9, 12),
            (13, 10, 12),
            (14, 11, 14),
            (None, 1, None),
        ],
    ]


def test_deduplication_keeps_one_document_per_component_and_preserves_columns(spark):
    text = generate_text(Random(2), 100)
    rows = [
        (3, text),
        (2, text + " end"),
        (1, "other"),
        (4, text),
        (5, None),
        (None, text),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows, clashing=True))
    assert values(deduplicated_df, "doc_id") == [1, 2, 5, None]
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]


def test_worker_batch_size_is_bounded_for_long_texts(spark, monkeypatch):
    batch_count = spark.sparkContext.accumulator(0)
    oversized_count = spark.sparkContext.accumulator(0)

    def text_slices_spy(texts, slice_bytes=SLICE_BYTES):
        batch_count.add(1)
        oversized_count.add(int(texts.nbytes > 2 * SLICE_BYTES))
        return text_slices(texts, slice_bytes)

    for module in ("batches", "jaccard_join"):
        monkeypatch.setattr(f"tapewatch.llm.{module}.text_slices", text_slices_spy)
    # The texts are synthetic.
    texts = [f"text {i % 399} {'x' * 30_000}" for i in range(400)]
    assert values(
        drop_near_duplicates(documents(spark, enumerate(texts))), "doc_id"
    ) == list(range(399))
    assert oversized_count.value == 0 and batch_count.value > 20


def test_handles_empty_corpus(spark):
    assert find_jaccard_components(documents(spark, [])).count() == 0


def test_rejects_invalid_similarity_threshold():
    with pytest.raises(ValueError):
        JaccardConfig(min_percent=0)


@settings(deadline=None, database=None, derandomize=True)
@given(SETS, SETS, st.integers(1, 100))
def test_group_pruning_keeps_all_matches_and_spanning_links_preserve_components(
    queries, members, min_percent
):
    query_group, member_group = (
        TokenGroup.unpack(
            **TokenGroup.of([np.array(sorted(tokens)) for tokens in token_sets]).pack()
        )
        for token_sets in (queries, members)
    )
    matches = member_group.matches(query_group, min_percent)
    assert matches.tolist() == [
        [meets_jaccard_threshold(query, member, min_percent) for member in members]
        for query in queries
    ]
    nodes = range(sum(matches.shape))
    all_edges = np.argwhere(matches) + [0, len(queries)]
    assert brute_force_components(
        nodes, zip(*find_spanning_links(matches))
    ) == brute_force_components(nodes, all_edges)
