"""Exact top-k inner product search using term-at-a-time scoring.

Candidates are hash-partitioned into shards and queries into blocks. For every block-shard pair, a task builds an
inverted index of the shard. Each query accumulates its terms' weighted posting lists into a dense array with one
score per candidate, and `np.partition` selects the top k. The per-shard results are then merged.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tapewatch.llm.arrays import run_offsets
from tapewatch.llm.staging import stage
from tapewatch.primitives.groups import first_per_key, top_n_per_key

Postings = dict[int, tuple[np.ndarray | slice, np.ndarray]]

_HITS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_ids": pa.list_(pa.int64()),
        "scores": pa.list_(pa.int64()),
    }
)
_INT64_INFO = np.iinfo(np.int64)

# Posting lists covering at least this fraction of a shard are stored dense, as a vector add beats a scatter-add.
_DENSITY_THRESHOLD = 1 / 8


def quantize(
    embeddings: DataFrame, scale: int = 64, column: str = "embedding"
) -> DataFrame:
    """Convert dense vectors to the sparse integer format used by `top_k`.

    Each component `x` becomes the weight `floor(scale * x)`, with its position as the term. Vectors that are null or
    have a null or non-finite component are dropped. Values outside the long range are clamped.
    """
    is_finite = F.forall(
        column, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    weights = F.transform(column, lambda x: F.floor(x.cast("double") * scale))
    terms = F.transform(column, lambda _, position: position)
    return embeddings.where(is_finite).select(
        "vec_id", terms.alias("terms"), weights.alias("weights")
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_rows: int = 2**10,
    shard_rows: int = 2**14,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for each query's top `k` candidates, or all if there are fewer.

    Both inputs have `vec_id` and the parallel integer arrays `terms` and `weights`; other columns are ignored. Every
    candidate except the one with the query's ID is ranked, even if it scores 0 or less, and ties go to the smaller
    ID. Missing terms have weight 0, and the weights of duplicate terms are summed. Scores outside the long range are
    clamped. Rows with any null or with mismatched array lengths are dropped. Duplicate IDs are deduplicated by
    keeping the first row ordered by `terms` and `weights`.

    Each task holds about `block_rows` queries and `shard_rows` candidates, regardless of the total input size.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = stage(_clean_vectors(queries))
    candidates = stage(_clean_vectors(candidates))
    n_blocks = math.ceil(queries.count() / block_rows) or 1
    n_shards = math.ceil(candidates.count() / shard_rows) or 1

    def partition_and_replicate(
        df: DataFrame,
        partition_col: str,
        n_partitions: int,
        replica_col: str,
        n_replicas: int,
    ) -> GroupedData:
        df = df.withColumn(
            partition_col, F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions)).cast("int")
        )
        return df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        ).groupBy("block", "shard")

    hits = (
        partition_and_replicate(queries, "block", n_blocks, "shard", n_shards)
        .cogroup(
            partition_and_replicate(candidates, "shard", n_shards, "block", n_blocks)
        )
        .applyInArrow(
            lambda block, shard: _search(block, shard, k),
            from_arrow_schema(_HITS_SCHEMA),
        )
        .select(
            "query_id",
            F.inline(F.arrays_zip("vec_ids", "scores")).alias("vec_id", "score"),
        )
    )
    ranked = top_n_per_key(hits, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        F.col("vec_id").cast("long"),
        F.col("terms").cast("array<long>"),
        F.col("weights").cast("array<long>"),
    )
    has_no_nulls = F.forall("terms", F.isnotnull) & F.forall("weights", F.isnotnull)
    valid_df = typed_df.dropna().where(
        has_no_nulls & (F.size("terms") == F.size("weights"))
    )
    return first_per_key(valid_df, ["vec_id"], ["terms", "weights"])


def _search(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    if not len(block) or not len(shard):
        return _HITS_SCHEMA.empty_table()
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    score_dtype = _select_score_dtype(block, shard)
    postings = _build_inverted_index(shard, score_dtype)

    hits = []
    for query in block.to_pylist():
        scores = np.zeros(len(ids), score_dtype)
        for term, weight in zip(query["terms"], query["weights"]):
            if weight and term in postings:
                rows, weights = postings[term]
                scores[rows] += weight * weights
        if score_dtype is object:
            scores = scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
        top_indices = _top_k_indices(scores, k + 1)
        top_indices = top_indices[ids[top_indices] != query["vec_id"]]
        hits.append(
            {
                "query_id": query["vec_id"],
                "vec_ids": ids[top_indices].tolist(),
                "scores": scores[top_indices].tolist(),
            }
        )
    return pa.Table.from_pylist(hits, _HITS_SCHEMA)


def _select_score_dtype(block: pa.Table, shard: pa.Table) -> type:
    """Return the narrowest dtype that cannot overflow, bounding scores by the product of the largest L1 norms."""

    def max_l1_norm(vectors: pa.Table) -> float:
        weights = vectors["weights"].combine_chunks()
        abs_weights = np.abs(weights.flatten().to_numpy().astype(float))
        return np.bincount(weights.value_parent_indices().to_numpy(), abs_weights).max(
            initial=1
        )

    score_bound = max_l1_norm(block) * max_l1_norm(shard)
    return (
        np.int32 if score_bound < 2**30 else np.int64 if score_bound < 2**62 else object
    )


def _build_inverted_index(shard: pa.Table, score_dtype: type) -> Postings:
    """Map each term to its posting list: the rows that contain it and its weight in each."""
    term_lists = shard["terms"].combine_chunks()
    terms = term_lists.flatten().to_numpy()
    sort_order = np.argsort(terms, kind="stable")
    terms = terms[sort_order]
    rows = term_lists.value_parent_indices().to_numpy()[sort_order]
    weights = (
        shard["weights"]
        .combine_chunks()
        .flatten()
        .to_numpy()[sort_order]
        .astype(score_dtype)
    )

    postings = {}
    for start, end in pairwise(run_offsets(terms)):
        run_starts = run_offsets(rows[start:end])[:-1]
        term_rows = rows[start:end][run_starts]
        term_weights = np.add.reduceat(
            weights[start:end], run_starts, dtype=score_dtype
        )
        if len(term_rows) >= _DENSITY_THRESHOLD * len(shard):
            dense_weights = np.zeros(len(shard), score_dtype)
            dense_weights[term_rows] = term_weights
            term_rows = slice(None)
            term_weights = dense_weights
        postings[int(terms[start])] = term_rows, term_weights
    return postings


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` highest scores without sorting. Ties go to the lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    cutoff = np.partition(scores, -k)[-k]
    above_cutoff = np.flatnonzero(scores > cutoff)
    return np.concatenate(
        [above_cutoff, np.flatnonzero(scores == cutoff)[: k - len(above_cutoff)]]
    )
