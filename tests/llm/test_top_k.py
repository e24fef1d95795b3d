import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tapewatch.llm.top_k import quantize, top_k
from tests.tables import values

VECTORS_SCHEMA = "vec_id long, terms array<long>, weights array<long>"
RESULT_COLUMNS = ("query_id", "rank", "vec_id", "score")


def brute_force_top_k(vectors, k):
    term_weights = {vec_id: Counter() for vec_id, _, _ in vectors}
    for vec_id, terms, weights in vectors:
        for term, weight in zip(terms, weights):
            term_weights[vec_id][term] += weight
    for query_id in sorted(vec_id for vec_id in term_weights if vec_id % 5 == 0):
        scores = {
            other_id: sum(
                weight * term_weights[other_id][term]
                for term, weight in term_weights[query_id].items()
            )
            for other_id in term_weights
        }
        ranked = sorted(
            (-min(max(score, -(2**63)), 2**63 - 1), other_id)
            for other_id, score in scores.items()
        )
        top_hits = [
            (other_id, -neg_score)
            for neg_score, other_id in ranked
            if other_id != query_id
        ][:k]
        yield from (
            (query_id, rank, *hit) for rank, hit in enumerate(top_hits, start=1)
        )


@pytest.mark.parametrize(("largest", "k"), [(2, 7), (10**6, 500), (10**12, 3)])
def test_matches_brute_force(spark, largest, k):
    rng = Random(k)
    vectors = []
    for vec_id in range(-50, 150):
        # A few terms appear in most vectors and the rest are rare, which covers both dense and sparse posting lists.
        terms = [rng.randrange(rng.choice([3, 200])) for _ in range(rng.randint(0, 8))]
        vectors.append((vec_id, terms, [rng.randint(-largest, largest) for _ in terms]))
    vectors_df = spark.createDataFrame(vectors, VECTORS_SCHEMA)
    result_df = top_k(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, k, block_rows=15, shard_rows=60
    )
    assert values(result_df, *RESULT_COLUMNS) == list(brute_force_top_k(vectors, k))


def test_handles_edge_case_rows(spark):
    embeddings = [
        (0, [1.0, -0.001]),
        (1, None),
        (2, [1.0, None]),
        (3, [math.nan]),
        (4, [-math.inf]),
        (None, [9.0]),
    ]
    embeddings += [
        (5, []),
        (6, [0.5]),
        (6, [0.5]),
        (7, [0.5, 0.0] + [1.0] * 50_000),
        (8, [0.0, 1.0]),
        (9, [3e38]),
    ]
    embeddings_df = spark.createDataFrame(
        embeddings, "vec_id long, embedding array<float>"
    ).withColumn("terms", F.lit("stale"))
    vectors_df = quantize(embeddings_df).withColumns(
        dict.fromkeys(["score", "block", "shard"], F.lit("stale"))
    )
    assert values(
        top_k(vectors_df.filter("vec_id < 5"), vectors_df, 20), *RESULT_COLUMNS
    ) == [
        (0, 1, 9, 2**63 - 1),
        (0, 2, 6, 2048),
        (0, 3, 7, 2048),
        (0, 4, 5, 0),
        (0, 5, 8, -64),
    ]


def test_returns_no_rows_without_queries_or_candidates(spark):
    df = spark.createDataFrame([(1, [1], [1])], VECTORS_SCHEMA)
    assert [
        top_k(*inputs, 3).count()
        for inputs in [(df.limit(0), df), (df, df.limit(0)), (df, df)]
    ] == [0, 0, 0]
