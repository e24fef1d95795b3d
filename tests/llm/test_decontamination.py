"""Tests for benchmark decontamination. The benchmark items are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapewatch.llm.decontamination import (
    MatchConfig,
    lcs_length,
    drop_contaminated,
    flag_contamination,
)
from tapewatch.llm.latent import SparseRows, randomized_svd
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.tables import values

ITEMS_SCHEMA = "item_id long, text string"


def get_matched_items(flagged_df):
    return dict(values(flagged_df, "doc_id", "matches.item_id"))


def test_flags_copies_and_paraphrases_at_any_offset_but_not_reversals_or_prefixes(
    spark,
):
    rng = Random(1)
    items = [
        generate_text(rng, rng.choice([12, 18, 21, 30, 43, 64, 150]))
        for _ in range(600)
    ]

    def pad_with_filler(passage):
        return " ".join(
            [
                generate_text(rng, rng.choice([0, 5, 300])),
                passage,
                generate_text(rng, rng.choice([0, 90])),
            ]
        )

    copies = [pad_with_filler(item.upper().replace(" ", ", ")) for item in items]
    paraphrases = [
        pad_with_filler(apply_random_edits(rng, item, len(item.split()) // 6))
        for item in items
    ]
    reversals = [
        pad_with_filler(" ".join(reversed(item.split()))) for item in items[:100]
    ]
    prefixes = [pad_with_filler(" ".join(item.split()[:5])) for item in items[:100]]
    docs_df = documents(spark, enumerate(copies + paraphrases + reversals + prefixes))
    benchmark_df = spark.createDataFrame(list(enumerate(items)), ITEMS_SCHEMA)
    actual = list(
        get_matched_items(
            flag_contamination(docs_df, benchmark_df, MatchConfig(shard_bytes=100_000))
        ).values()
    )
    assert actual[:600] == [[item_id] for item_id in range(600)]
    assert (
        sum(matches == [item_id] for item_id, matches in enumerate(actual[600:1_200]))
        >= 0.97 * 600
    )
    assert not any(actual[1_200:])


def test_search_has_high_recall_against_brute_force(spark):
    rng = Random(4)
    items = [generate_text(rng, rng.choice([16, 30, 60])) for _ in range(300)]
    texts = [
        f"{generate_text(rng, 7)} {apply_random_edits(rng, item, len(item.split()) // 3)} {generate_text(rng, 7)}"
        for item in items
    ]
    expected = set()
    for item_id, item in enumerate(map(str.split, items)):
        position_masks = {
            word: sum(1 << i for i, item_word in enumerate(item) if item_word == word)
            for word in item
        }
        lcs_lengths = (
            lcs_length(position_masks, len(item), text.split()) for text in texts
        )
        expected |= {
            (doc_id, item_id)
            for doc_id, length in enumerate(lcs_lengths)
            if length >= 0.7 * len(item)
        }

    # Use three shards in two passes, each with more items than the latent space has dimensions.
    config = MatchConfig(
        rank=64, shard_bytes=len("".join(items).encode()) // 2, shards_per_pass=2
    )
    benchmark_df = spark.createDataFrame(list(enumerate(items)), ITEMS_SCHEMA)
    actual = get_matched_items(
        flag_contamination(documents(spark, enumerate(texts)), benchmark_df, config)
    )
    assert len(expected) > 200
    assert sum(item_id in actual[doc_id] for doc_id, item_id in expected) >= 0.9 * len(
        expected
    )


def test_every_document_contributes_to_latent_space(spark, monkeypatch):
    svd_results = []

    def svd_spy(*args, **kwargs):
        svd_results.append(randomized_svd(*args, **kwargs))
        return svd_results[-1]

    monkeypatch.setattr("tapewatch.llm.decontamination.randomized_svd", svd_spy)
    docs_df = documents(spark, enumerate(["velmora"] * 7 + ["harbour"] * 2_993))
    flag_contamination(docs_df, spark.createDataFrame([(1, "velmora")], ITEMS_SCHEMA))
    # The benchmark item has weight 1, and the document weights sum to 1.
    assert [list(singular_values**2) for singular_values, _ in svd_results] == [
        [pytest.approx(1 + 7 / 3_000, abs=1e-6)]
    ]


def test_loose_paraphrase_is_flagged_only_when_answer_is_present(spark):
    question = "which river flows through the old harbour town of Velmora before reaching the northern glacier lakes"
    paraphrase = "name the river flowing through the ancient harbour town of Velmora and into the northern glacier area"
    benchmark_df = spark.createDataFrame(
        [(7, question, "The Ossel")], f"{ITEMS_SCHEMA}, answer string"
    )
    docs_df = documents(
        spark,
        [
            (1, f"{paraphrase}. It is the Ossel."),
            (2, f"{paraphrase}. Nobody knows."),
            (3, "The Ossel"),
        ],
    )
    flagged_df = flag_contamination(docs_df, benchmark_df)
    assert values(
        flagged_df, "doc_id", "contaminated", "matches.has_answer", "matches.coverage"
    ) == [
        (1, True, [True], [10 / 16]),
        (2, False, [], []),
        (3, False, [], []),
    ]


def test_short_item_requires_exact_match_near_its_answer(spark):
    items = [
        (1, "Who founded Velmora?", "Queen Ossel"),
        (2, "name six lakes of old Velmora", None),
    ]
    filler = generate_text(Random(5), 100)
    cases = [
        (f"{filler} WHO founded Velmora - it was queen Ossel.", [1]),
        ("Queen Ossel, who founded Velmora", [1]),
        (f"Who founded Velmora? {filler} Queen Ossel", []),
        (f"Who founded Velmora? {filler} Who founded Velmora? Queen Ossel", [1]),
        ("Who really founded Velmora? Queen Ossel", []),
        (f"{filler} Name six lakes of old Velmora!", [2]),
        ("name six lakes", []),
        ("of old Velmora", []),
    ]
    docs_df = (
        documents(spark, enumerate(text for text, _ in cases))
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    flagged_df = flag_contamination(
        docs_df, spark.createDataFrame(items, f"{ITEMS_SCHEMA}, answer string")
    )
    assert list(get_matched_items(flagged_df).values()) == [
        matches for _, matches in cases
    ]


def test_flags_exact_and_edited_copies_of_items_dominated_by_one_repeated_word(spark):
    rng = Random(6)
    items = [
        f"{generate_text(rng, 2)} {f'echo{i} ' * rng.choice([14, 30, 60])}end"
        for i in range(40)
    ]
    edited_items = [apply_random_edits(rng, item, 2) for item in items]
    items.append("the " * 8)
    texts = [
        f"{generate_text(rng, rng.randrange(50))} {item} {generate_text(rng, 50)}"
        for item in items + edited_items
    ]
    flagged_df = flag_contamination(
        documents(spark, enumerate(texts)),
        spark.createDataFrame(enumerate(items), ITEMS_SCHEMA),
    )
    assert list(get_matched_items(flagged_df).values()) == [
        [item_id] for item_id in (*range(41), *range(40))
    ]
    assert values(flagged_df.filter("doc_id < 41"), "matches.coverage") == [[1.0]] * 41


def test_handles_edge_case_rows(spark):
    rng = Random(2)
    item = generate_text(rng, 30)
    null_id_item = generate_text(rng, 30)
    items = [
        (1, item),
        (1, item),
        (2, None),
        (3, ""),
        (4, "too short"),
        (None, null_id_item),
    ]
    benchmark_df = spark.createDataFrame(items, ITEMS_SCHEMA)
    rows = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (4, item),
        (4, item),
        (5, null_id_item),
        (None, item),
        (6, "a " * 9_999),
    ]
    docs_df = documents(
        spark,
        [
            *rows,
            (7, f"{generate_text(rng, 16_370)} {item} {generate_text(rng, 200_000)}"),
        ],
        clashing=True,
    )
    flagged_df = flag_contamination(docs_df, benchmark_df)
    assert get_matched_items(flagged_df) == {
        1: [],
        2: [],
        3: [4],
        4: [1],
        5: [None],
        6: [],
        7: [1],
        None: [1],
    }
    assert flagged_df.count() == docs_df.count()
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert values(clean_df, "doc_id", *CONFLICTING_COLUMN_NAMES) == [
        (doc_id, *CONFLICTING_COLUMN_NAMES) for doc_id in (1, 2, 6)
    ]


@pytest.mark.parametrize(
    ("texts", "items"),
    [([], ["some item"]), (["some text"], []), (["some text"], ["?!"])],
)
def test_handles_empty_corpus_or_benchmark(spark, texts, items):
    flagged_df = flag_contamination(
        documents(spark, enumerate(texts)),
        spark.createDataFrame(enumerate(items), ITEMS_SCHEMA),
    )
    assert values(flagged_df, "contaminated") == [False] * len(texts)


def test_distributed_svd_matches_exact_svd(spark):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(400, 5)) @ rng.normal(size=(5, 300)) + rng.normal(
        0, 0.05, (400, 300)
    )

    def to_sparse_rows(batch):
        dense = np.stack(batch["row"].to_numpy(zero_copy_only=False))
        yield SparseRows(*np.indices(dense.shape).reshape(2, -1), dense.ravel())

    matrix_df = spark.createDataFrame(pa.table({"row": list(matrix)})).repartition(4)
    singular_values, singular_vectors = randomized_svd(
        matrix_df, to_sparse_rows, n_columns=300, rank=5
    )
    exact_svd = np.linalg.svd(matrix)
    assert singular_values == pytest.approx(exact_svd.S[:5], rel=1e-4)
    assert np.abs((singular_vectors * exact_svd.Vh[:5]).sum(axis=1)) == pytest.approx(
        1, abs=1e-4
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 4), max_size=70), st.lists(st.integers(0, 5), max_size=70)
)
def test_bit_parallel_lcs_matches_dynamic_programming(passage, words):
    row = [0] * (len(passage) + 1)
    for word in words:
        prev_row, row = row, [0]
        for i, passage_word in enumerate(passage):
            row.append(
                prev_row[i] + 1
                if word == passage_word
                else max(row[-1], prev_row[i + 1])
            )
    position_masks = {
        word: sum(
            1 << i for i, passage_word in enumerate(passage) if passage_word == word
        )
        for word in passage
    }
    assert lcs_length(position_masks, len(passage), words) == row[-1]
