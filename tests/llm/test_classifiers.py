"""Tests for the quality and toxicity classifiers. The low-quality text and toxic words are synthetic."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapewatch.llm import block_max
from tapewatch.llm.additive_model import BoostingConfig, fit_additive_model
from tapewatch.llm.block_max import BlockMaxIndex
from tapewatch.llm.quality import fit_quality_model, score_quality
from tapewatch.llm.toxicity import fit_toxicity_model, score_toxicity
from tapewatch.llm.training import sample_labelled_docs
from tests.llm.corpus import documents, generate_text
from tests.tables import values

CLASSIFIERS = {
    "quality": (fit_quality_model, score_quality),
    "toxic": (fit_toxicity_model, score_toxicity),
}
TOXIC_WORDS = ["wxqbrain", "wxqface", "jjyuck"]


def example(rng, kind, label):
    text = generate_text(rng, rng.randint(20, 200))
    if kind == "toxic":
        return f"{text} {' '.join(rng.sample(TOXIC_WORDS, 2))}" if label else text
    return (
        text
        if label
        else rng.choice([text.upper().replace(" ", "!! "), (text[:20] + " ") * 30])
    )


def create_labels_df(spark, kind, rows):
    return spark.createDataFrame(rows, f"doc_id long, {kind} int")


@pytest.mark.parametrize("kind", CLASSIFIERS)
def test_scores_held_out_and_edge_case_rows(spark, kind):
    fit, score = CLASSIFIERS[kind]
    rng = Random(1)
    labels = [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(240)]
    rows = [(doc_id, example(rng, kind, label)) for doc_id, label in labels]
    edge_cases = [
        (300, None),
        (301, ""),
        (None, rows[0][1]),
        rows[0],
        (302, generate_text(rng, 300_000) + " wxqface jjyuck"),
    ]
    docs_df = documents(spark, rows + edge_cases, clashing=True)
    train_labels = labels[:180] * 2 + [(300, 0), (301, None), (None, 1), (999, 1)]
    scored_df = score(
        docs_df, fit(docs_df, create_labels_df(spark, kind, train_labels))
    )

    actual = values(scored_df, "doc_id", "score")
    scores = dict(actual)
    assert [int(scores[doc_id] >= 0.5) for doc_id, _ in labels[180:]] == [
        label for _, label in labels[180:]
    ]
    assert len(actual) == len(rows + edge_cases) and all(
        0 <= value <= 1 for _, value in actual
    )
    assert scores[300] == scores[301] and scores[None] == actual[0][1] == actual[1][1]
    assert [name.lower() for name in scored_df.drop("evidence").columns] == [
        name.lower() for name in docs_df.columns
    ]
    if kind == "toxic":
        [evidence] = values(scored_df.filter("doc_id = 302"), "evidence")
        assert scores[302] > 0.9 and len(evidence) == 15
        assert all(
            neighbor["label"] == 1
            and neighbor["doc_id"] % 3 == 0
            and neighbor["doc_id"] < 180
            for neighbor in evidence
        )


@pytest.mark.parametrize("kind", CLASSIFIERS)
@pytest.mark.parametrize(
    ("texts", "labels", "expected"),
    [(0, [], []), (2, [], [0.5] * 2), (2, [1, 1], [0.75] * 2)],
)
def test_empty_or_single_class_training_set_yields_smoothed_prior(
    spark, kind, texts, labels, expected
):
    fit, score = CLASSIFIERS[kind]
    docs_df = documents(spark, enumerate(["one text", "another"][:texts]))
    model = fit(docs_df, create_labels_df(spark, kind, list(enumerate(labels))))
    assert values(score(docs_df, model), "score") == pytest.approx(expected)


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = spark.range(500).select(
        F.col("id").alias("doc_id"), F.lit("text").alias("text")
    )
    labels_df = spark.range(0, 2_000, 2).select(
        F.col("id").alias("doc_id"), F.lit(1).alias("good")
    )
    samples = [
        values(
            sample_labelled_docs(docs_df.repartition(n), labels_df, "good", 40),
            "doc_id",
        )
        for n in (1, 5)
    ]
    assert len(samples[0]) == 40 and samples[0] == samples[1]


def test_learning_xor_requires_pairwise_interaction_term():
    features = np.random.default_rng(1).uniform(-1, 1, (6_000, 5))
    labels = ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(int)

    def fit_and_evaluate(pairs):
        model = fit_additive_model(
            features[:4_000], labels[:4_000], BoostingConfig(pairs=pairs)
        )
        return model, np.mean(
            (model.probabilities(features[4_000:]) > 0.5) == labels[4_000:]
        )

    model, accuracy = fit_and_evaluate(pairs=1)
    assert fit_and_evaluate(pairs=0)[1] < 0.6 and accuracy > 0.94
    assert [term for term in model.tables if len(term) == 2] == [(1, 3)]


def test_additive_model_recovers_true_probabilities():
    rng = np.random.default_rng(2)
    features = rng.uniform(-2, 2, (20_000, 2))
    true_probs = 1 / (1 + np.exp(1 - features[:, 0] ** 2 - np.sin(2 * features[:, 1])))
    model = fit_additive_model(
        features, (rng.random(len(true_probs)) < true_probs).astype(int)
    )
    assert np.abs(model.probabilities(features) - true_probs).mean() < 0.04


@pytest.mark.parametrize("k", [1, 7, 2_000])
def test_block_max_index_matches_brute_force_top_k(k):
    rng = np.random.default_rng(k)
    # Small integer weights produce many exact ties.
    matrix = rng.integers(1, 4, (1_500, 30)) * (rng.random((1_500, 30)) < 0.08)
    index = BlockMaxIndex(
        *np.nonzero(matrix), matrix[matrix > 0].astype(float), n_terms=30, block_rows=8
    )
    for query in matrix[:200]:
        scores = matrix @ query
        expected_rows = [
            row for row in np.argsort(-scores, kind="stable")[:k] if scores[row]
        ]
        actual_rows, actual_scores = index.nearest(
            np.flatnonzero(query), query[query > 0].astype(float), k
        )
        assert (
            actual_rows.tolist() == expected_rows
            and actual_scores.tolist() == scores[expected_rows].tolist()
        )


def test_block_max_index_prunes_low_scoring_blocks(monkeypatch):
    rows, read_counts = np.arange(64_000), []
    index = BlockMaxIndex(
        rows, np.zeros_like(rows), 1 / (1 + abs(rows - 30_000)), n_terms=1
    )
    original_ranges = block_max.ranges
    monkeypatch.setattr(
        block_max,
        "ranges",
        lambda *args: read_counts.append(args[1].sum()) or original_ranges(*args),
    )
    assert index.nearest(np.array([0]), np.array([1.0]), 3)[0].tolist() == [
        30_000,
        29_999,
        30_001,
    ]
    assert sum(read_counts) < 2_000
