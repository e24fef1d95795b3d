"""An exact Jaccard self-join on word shingles using a token-group matrix (Li, Yu and Koudas, VLDB 2021).

Similar documents are partitioned into groups of bounded size, and each group stores the union of its shingles
(tokens). A query's overlap with that union is an upper bound on its overlap with every member, so groups whose bound
is too low are pruned.

Prefix filtering avoids comparing a query with every group. With tokens in a global order, rarest first, two similar
sets must share prefix tokens, so only the matrix entries of those tokens are joined. The ordering and grouping affect
performance only, never the result. Shingles are compared by 57-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.llm.arrays import (
    splitmix64_mix,
    lengths_to_offsets,
    ranges,
    value_counts,
)
from tapewatch.llm.batches import (
    share,
    limit_arrow_batch_size,
    make_text_udf,
    text_slices,
)
from tapewatch.llm.linking import link_buckets
from tapewatch.llm.staging import (
    document_key,
    broadcast_if_small,
    temp_column_name,
    stage,
    stage_result,
)
from tapewatch.llm.token_groups import (
    TokenGroup,
    meets_jaccard_threshold,
    find_spanning_links,
)
from tapewatch.llm.words import spaced_words
from tapewatch.primitives.groups import join_group_summary

_TOKEN_BITS = 57

# The global token order comes from a table of this many one-byte slots. Only this table is collected or broadcast.
_FREQUENCY_TABLE_SLOTS = 2**22
_COUNT_SLICE_BYTES = 2**24
_MIN_COUNTED_REPEATS = 3

_DOCUMENT_SCHEMA = "struct<doc_id: long, text_hash: long>"


@dataclass(frozen=True)
class JaccardConfig:
    """Settings for linking sets of `width`-word shingles whose Jaccard similarity is at least `min_percent` percent.

    A group is split when it exceeds about `group_docs` documents or `group_tokens` tokens.
    """

    width: int = 5
    min_percent: int = 80
    group_docs: int = 128
    group_tokens: int = 2**17

    def __post_init__(self):
        if self.width < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingles need a word, and the similarity must be from 1 to 100 percent"
            )

    def misses(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum number of each set's tokens that a similar set can lack."""
        return sizes * (100 - self.min_percent) // 100

    def surplus(self, sizes: np.ndarray) -> np.ndarray:
        """Return the prefix length beyond `misses`. Prefixes of similar sets share at least the smaller surplus."""
        return np.minimum(self.misses(sizes) // 2 + 2, sizes - self.misses(sizes))


def find_jaccard_components(
    docs: DataFrame, config: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the smallest connected id) per row of `docs(doc_id, text)`.

    Words are split on ASCII whitespace, ASCII case is ignored, and a text shorter than the shingle width forms a single
    shingle. Texts that are null or have no words are never linked. Neither are rows with a null id, whose component is
    null. Duplicate rows get the same result. Other columns are ignored.
    """
    return _materialize_components(docs, config).select(
        "document.doc_id", "n_shingles", F.col("component.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, config: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each `find_jaccard_components` component, preserving all columns.

    Rows with the same id and text count as one document, so they are kept or dropped together.
    """
    components = _materialize_components(docs, config)
    key_col = temp_column_name()
    duplicates = components.filter(F.col("document") != F.col("component")).select(
        F.col("document").alias(key_col)
    )
    return docs.join(
        broadcast_if_small(duplicates), document_key() == F.col(key_col), "left_anti"
    )


def _materialize_components(docs: DataFrame, config: JaccardConfig) -> DataFrame:
    texts = docs.select(document_key().alias("document"), "text")
    with limit_arrow_batch_size(docs.sparkSession):
        return stage_result(
            docs.sparkSession, lambda: _compute_components(texts, config)
        )


def _compute_components(texts: DataFrame, config: JaccardConfig) -> DataFrame:
    """Compute connected components, deduplicating identical sets first so that each enters the join only once."""
    frequency_table = share(
        texts.sparkSession, _estimate_token_frequencies(texts, config.width)
    )
    signature_udf = make_text_udf(
        lambda batch: _compute_set_signatures(batch, config, frequency_table.value),
        "n_shingles long, digest long, check long, family long, misses int, must_share int, front array<long>",
    )
    signatures = stage(
        texts.select("document", signature_udf("text").alias("profile")).select(
            "document", "profile.*"
        )
    )

    dedup_keys = ["digest", "check"]
    linkable = signatures.filter(
        F.col("document.doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    originals = linkable.groupBy(*dedup_keys).agg(F.min("document").alias("original"))
    duplicates = join_group_summary(linkable, originals, dedup_keys).filter(
        F.col("document") != F.col("original")
    )
    duplicates = broadcast_if_small(
        stage(duplicates.select("document", "original").distinct())
    )

    components = _link_similar_sets(
        texts, linkable.join(duplicates, "document", "left_anti"), config
    )
    return (
        signatures.join(duplicates, "document", "left")
        .withColumn("node", F.coalesce("original", "document"))
        .join(components, "node", "left")
        .select(
            "document", "n_shingles", F.coalesce("component", "node").alias("component")
        )
    )


def _link_similar_sets(
    texts: DataFrame, sets: DataFrame, config: JaccardConfig
) -> DataFrame:
    members = broadcast_if_small(
        stage(_partition(_filter_by_shared_prefix(sets), config))
    )
    groups = stage(_pack_token_groups(texts.join(members, "document"), config.width))

    prefix_tokens = F.posexplode(F.slice("front", 1, F.col("misses") + 1)).alias(
        "position", "bucket"
    )
    entries = sets.join(members, "document").select(
        F.col("document").alias("node"), "unit", "n_shingles", prefix_tokens
    )
    shared_buckets = (
        entries.groupBy("bucket")
        .agg((F.min("unit") < F.max("unit")).alias("is_shared"))
        .filter("is_shared")
    )
    entries = stage(
        join_group_summary(entries, shared_buckets, ["bucket"], "left_semi")
    )

    # Positional filter: the overlap of two sets is bounded by the shorter suffix from their first shared token.
    size = F.col("n_shingles")
    position = F.col("position")
    bounds = {
        "lead": F.min(position),
        "rest": F.max(size - position),
        "size": F.min(size),
    }

    def is_candidate_pair(left: Column, right: Column) -> Column:
        return meets_jaccard_threshold(
            F.least(left["rest"], right["rest"]),
            left["size"],
            right["size"],
            config.min_percent,
        )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        # Most groups are in no candidate pair, so filter them out to avoid shuffling their tokens.
        pairs = stage(pairs)
        paired_ids = broadcast_if_small(
            pairs.select(F.explode(F.array("left", "right")).alias("unit"))
        )
        paired_groups = groups.join(paired_ids, "unit", "left_semi")
        pairs = pairs.join(paired_groups.toDF("left", "queries"), "left").join(
            paired_groups.toDF("right", "group"), "right"
        )
        return _link_group_pairs(pairs, config.min_percent)

    self_pairs = groups.filter(F.size("group.documents") > 1).withColumn(
        "queries", F.col("group")
    )
    return link_buckets(
        entries,
        bounds,
        is_candidate_pair,
        verify_pairs,
        _link_group_pairs(self_pairs, config.min_percent),
    )


def _filter_by_shared_prefix(sets: DataFrame) -> DataFrame:
    """Keep the sets that share enough prefix tokens with others to be linked. This avoids shuffling most texts."""
    prefix_tokens = sets.select("document.doc_id", F.explode("front").alias("token"))
    repeated = (
        prefix_tokens.groupBy("token")
        .count()
        .filter(F.col("count") > 1)
        .select("token")
    )
    shared_counts = (
        join_group_summary(
            prefix_tokens, repeated.hint("shuffle_hash"), ["token"], "left_semi"
        )
        .groupBy("doc_id")
        .count()
    )
    join_condition = (F.col("document.doc_id") == F.col("doc_id")) & (
        F.col("count") >= F.col("must_share")
    )
    return stage(
        sets.select("document", "n_shingles", "family", "must_share").join(
            shared_counts, join_condition, "left_semi"
        )
    )


def _partition(sets: DataFrame, config: JaccardConfig) -> DataFrame:
    """Assign each `document` a group id (`unit`) by its MinHashes, splitting oversized groups evenly by hash."""
    load_factor = F.greatest(
        F.count("*") / config.group_docs, F.sum("n_shingles") / config.group_tokens
    )
    split_counts = sets.groupBy("family").agg(F.ceil(load_factor).alias("parts"))
    group_id = F.xxhash64("family", F.pmod(F.xxhash64("document"), F.col("parts")))
    return (
        join_group_summary(sets, split_counts, ["family"])
        .select("document", group_id.alias("unit"))
        .distinct()
    )


def _pack_token_groups(members: DataFrame, width: int) -> DataFrame:
    """Return one row per `unit`, with a `group` struct of its `documents` and the packed `TokenGroup`."""

    def pack_token_sets(texts: pa.Array) -> pa.Array:
        tokens, offsets = _sort_and_deduplicate_tokens(*_hash_shingles(texts, width))
        return pa.array(
            [tokens[start:end].tobytes() for start, end in pairwise(offsets)],
            pa.binary(),
        )

    @F.arrow_udf("union binary, holds binary")
    def pack(groups: pa.Array) -> pa.Array:
        sets = (
            [np.frombuffer(tokens, np.int64) for tokens in group.as_py()]
            for group in groups
        )
        packed = [TokenGroup.of(group).pack() for group in sets]
        return pa.array(packed, pa.struct({"union": pa.binary(), "holds": pa.binary()}))

    return (
        members.withColumn("tokens", make_text_udf(pack_token_sets, "binary")("text"))
        .groupBy("unit")
        .agg(F.collect_set(F.struct("document", "tokens")).alias("members"))
        .select(
            "unit",
            F.col("members.document").alias("documents"),
            pack("members.tokens").alias("packed"),
        )
        .select(
            "unit", F.struct("documents", "packed.union", "packed.holds").alias("group")
        )
    )


def _link_group_pairs(pairs: DataFrame, min_percent: int) -> DataFrame:
    """Return spanning links between the documents of `queries` and `group`, with the same connectivity as all links."""

    def unpack(group: pa.StructScalar) -> TokenGroup:
        return TokenGroup.unpack(group["union"].as_py(), group["holds"].as_py())

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            link_batches = []
            for queries, group in zip(*batch.columns):
                matches = unpack(group).matches(unpack(queries), min_percent)
                if matches.any():
                    documents = pa.concat_arrays(
                        [queries["documents"].values, group["documents"].values]
                    )
                    link_batches.append(
                        pa.record_batch(
                            [*map(documents.take, find_spanning_links(matches))],
                            ["left", "right"],
                        )
                    )
            if link_batches:
                yield pa.concat_batches(link_batches)

    return pairs.select("queries", "group").mapInArrow(
        find_links, f"left {_DOCUMENT_SCHEMA}, right {_DOCUMENT_SCHEMA}"
    )


def _estimate_token_frequencies(texts: DataFrame, width: int) -> np.ndarray:
    """Build a hash table whose slots hold floor(log2(count)) of their most frequent token across all texts.

    Tokens that rarely repeat within a chunk of texts are dropped before the shuffle, since they sort first anyway.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, n_bytes = [], 0
        for batch in batches:
            for text_slice in text_slices(batch["text"]):
                sets.append(
                    _sort_and_deduplicate_tokens(*_hash_shingles(text_slice, width))[0]
                )
                n_bytes += text_slice.nbytes
                if n_bytes >= _COUNT_SLICE_BYTES:
                    yield _count_repeated_tokens(sets)
                    sets, n_bytes = [], 0
        if sets:
            yield _count_repeated_tokens(sets)

    slots = (
        texts.select("text")
        .mapInArrow(count_tokens, "token long, count long")
        .groupBy("token")
        .agg(F.floor(F.log2(F.sum("count"))).cast("byte").alias("level"))
        .groupBy((F.col("token") % _FREQUENCY_TABLE_SLOTS).cast("int").alias("slot"))
        .agg(F.max("level").alias("level"))
        .toArrow()
    )
    table = np.zeros(_FREQUENCY_TABLE_SLOTS, np.int8)
    table[slots["slot"].to_numpy()] = slots["level"].to_numpy()
    return table


def _count_repeated_tokens(sets: list[np.ndarray]) -> pa.RecordBatch:
    """Count the tokens found in at least `_MIN_COUNTED_REPEATS` sets, without allocating counters for rarer ones."""
    all_tokens = np.concatenate(sets)
    lag = _MIN_COUNTED_REPEATS - 1
    all_tokens.sort()
    tokens, counts = value_counts(
        all_tokens[lag:][all_tokens[lag:] == all_tokens[:-lag]]
    )
    return pa.record_batch({"token": tokens, "count": counts + lag})


def _compute_set_signatures(
    texts: pa.Array, config: JaccardConfig, frequency_table: np.ndarray
) -> pa.Array:
    """Compute each shingle set's size, two identifying checksums, two-MinHash key (`family`) and prefix (`front`)."""

    def reduce_per_text(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        return ufunc.reduceat(np.append(values, 0), offsets)[:-1]

    tokens, offsets = _hash_shingles(texts, config.width)
    minhash_key = reduce_per_text(np.minimum, tokens) + reduce_per_text(
        np.maximum, tokens
    )
    ranked_tokens = (
        frequency_table[tokens % _FREQUENCY_TABLE_SLOTS].astype(np.int64) << _TOKEN_BITS
        | tokens
    )
    tokens, offsets = _sort_and_deduplicate_tokens(ranked_tokens, offsets)

    sizes = np.diff(offsets)
    max_missing = config.misses(sizes)
    prefix_lengths = max_missing + config.surplus(sizes)
    fields = {
        "n_shingles": sizes,
        "digest": reduce_per_text(np.add, tokens),
        "check": reduce_per_text(
            np.add, splitmix64_mix(tokens.view(np.uint64)).view(np.int64)
        ),
        "family": minhash_key,
        "misses": max_missing.astype(np.int32),
        "must_share": config.surplus(sizes - max_missing).astype(np.int32),
        "front": pa.ListArray.from_arrays(
            lengths_to_offsets(prefix_lengths).astype(np.int32),
            tokens[ranges(offsets[:-1], prefix_lengths)],
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = spaced_words(texts).shingles(width)
    return (hashes >> np.uint64(64 - _TOKEN_BITS)).view(np.int64), offsets


def _sort_and_deduplicate_tokens(
    tokens: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each text's tokens in place, and return the deduplicated tokens and their offsets."""
    for start, end in pairwise(offsets):
        tokens[start:end].sort()
    is_new = np.ones(len(tokens) + 1, bool)
    is_new[1:-1] = tokens[1:] != tokens[:-1]
    is_new[offsets] = True
    unique_indices = np.flatnonzero(is_new[:-1])
    return tokens[unique_indices], np.searchsorted(unique_indices, offsets)
