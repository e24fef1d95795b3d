"""Detect copied or paraphrased benchmark items in a corpus.

A latent semantic search over every window of every text generates candidates regardless of word order. A candidate is
confirmed if the longest common subsequence (LCS) covers most of the benchmark passage, or meets a lower threshold with
the item's answer nearby. An exact-match search also runs for every passage, so verbatim copies are found regardless of
their length or cosine similarity.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tapewatch.llm.batches import compute_idf, share, make_text_udf, text_slices
from tapewatch.llm.latent import (
    TERM_SLOTS,
    LatentSearch,
    SparseRows,
    TfIdfVectorizer,
    passage_offsets,
    randomized_svd,
    hash_to_term_slots,
)
from tapewatch.llm.staging import (
    document_key,
    broadcast_if_small,
    temp_column_name,
    stage,
    stage_result,
)
from tapewatch.llm.verbatim import VerbatimSearch
from tapewatch.llm.words import TokenizedTexts, bare_words
from tapewatch.sources.stores import empty_table

_MATCH_FIELDS = {
    "item_id": pa.int64(),
    "first_word": pa.int64(),
    "cosine": pa.float64(),
    "coverage": pa.float64(),
    "has_answer": pa.bool_(),
}
_MATCHES_TYPE = pa.list_(pa.struct(_MATCH_FIELDS))
_MATCHES_DDL = from_arrow_type(_MATCHES_TYPE).simpleString()

# An item without an answer is treated as a completion task, with its last words as the answer.
_PASSAGE_TAIL_WORDS = 5
_ANSWER_SEARCH_WORDS = 64

# Caps a document's weight in the latent space, as a fraction of the benchmark's weight, when the corpus is small.
_MAX_DOCUMENT_SHARE = 0.001


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds and size limits for the search model.

    A window is a candidate if its cosine similarity is at least `min_cosine`. To match, it must contain `min_words`
    words of the passage in order and cover `min_coverage` of it, or `min_coverage_with_answer` if the answer is nearby.
    The latent space has `rank` dimensions and is fitted on the benchmark passages, with the passages of all documents
    as background. The benchmark is split into shards of about `shard_bytes`, each with its own latent space that takes
    one corpus pass to fit. Each search pass handles `shards_per_pass` shards, which bounds task memory.
    """

    min_cosine: float = 0.3
    min_words: int = 8
    min_coverage: float = 0.7
    min_coverage_with_answer: float = 0.45
    rank: int = 96
    shard_bytes: int = 2**18
    shards_per_pass: int = 8


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add `contaminated` and `matches` columns to `docs(doc_id, text)`, given `benchmark(item_id, text[, answer])`.

    Each match describes an item's best window: `item_id`, `first_word`, `cosine`, `coverage` and `has_answer`. Case and
    punctuation are ignored. An item longer than 64 words matches if any of its passages does. An item shorter than
    `min_words` matches only verbatim, with its answer (if any) within 64 words; the window is then the copy itself.
    Items and texts that are null or have no words never match. Duplicate rows get the same result, and duplicate items
    count once. Other columns pass through; existing `contaminated` and `matches` columns are replaced.
    """
    matches_df = stage_result(
        docs.sparkSession, lambda: _find_matches_by_document(docs, benchmark, config)
    )
    key_col = temp_column_name()
    matches_col = temp_column_name()
    output_cols = {
        "contaminated": F.col(matches_col).isNotNull(),
        "matches": F.coalesce(matches_col, F.array()),
    }
    return (
        docs.join(
            broadcast_if_small(matches_df.toDF(key_col, matches_col)),
            document_key() == F.col(key_col),
            "left",
        )
        .withColumns(output_cols)
        .drop(key_col, matches_col)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that `flag_contamination` would flag, preserving the input schema."""
    matches_df = stage_result(
        docs.sparkSession, lambda: _find_matches_by_document(docs, benchmark, config)
    )
    key_col = temp_column_name()
    contaminated_keys = broadcast_if_small(
        matches_df.select(F.col("document").alias(key_col))
    )
    return docs.join(contaminated_keys, document_key() == F.col(key_col), "left_anti")


def lcs_length(position_masks: dict[int, int], length: int, words: list[int]) -> int:
    """Return the LCS length of `words` and a passage, given as a bitmask of positions for each word.

    Uses the bit-parallel algorithm, in which one integer holds a whole row of the DP table (Hyyrö, 2004).
    """
    row = full_mask = 2**length - 1
    for word_mask in filter(None, map(position_masks.get, words)):
        matched_bits = row & word_mask
        row = (row + matched_bits | row - matched_bits) & full_mask
    return length - row.bit_count()


@dataclass
class _Passage:
    item_id: int | None
    length: int
    positions: dict[int, int]
    answer: bytes


@dataclass
class _Matcher:
    search: LatentSearch
    verbatim: VerbatimSearch
    passages: list[_Passage]
    matching: MatchConfig

    def matches(self, words: TokenizedTexts) -> list[list[tuple]]:
        hashes = np.split(words.hashes, words.offsets[1:-1])
        best: list[dict] = [{} for _ in words.counts]
        for text_idx, start, width, passage_idx, cosine in self.search.candidates(
            words, self.matching.min_cosine
        ):
            passage = self.passages[passage_idx]
            if result := self._confirm(
                passage,
                hashes[text_idx],
                max(start - width // 2, 0),
                start + width * 3 // 2,
            ):
                match = (*result, round(min(cosine, 1.0), 3), -start)
                best[text_idx][passage.item_id] = max(
                    match, best[text_idx].get(passage.item_id, match)
                )
        for text_idx, start, passage_idx in self.verbatim.copies(words):
            passage = self.passages[passage_idx]
            margin = _ANSWER_SEARCH_WORDS + len(passage.answer) // 8
            has_answer = (
                passage.answer
                in hashes[text_idx][
                    max(start - margin, 0) : start + passage.length + margin
                ].tobytes()
            )
            is_match = has_answer or passage.length >= self.matching.min_words
            if (
                is_match
                and (1.0, has_answer) > best[text_idx].get(passage.item_id, ())[:2]
            ):
                best[text_idx][passage.item_id] = (1.0, has_answer, 1.0, -start)
        return [
            [
                (item_id, -neg_start, cosine, coverage, has_answer)
                for item_id, (
                    coverage,
                    has_answer,
                    cosine,
                    neg_start,
                ) in by_item.items()
            ]
            for by_item in best
        ]

    def _confirm(
        self, passage: _Passage, words: np.ndarray, start: int, end: int
    ) -> tuple[float, bool] | None:
        """Return `(coverage, has_answer)` if `words[start:end]` matches the passage, otherwise None."""
        lcs = lcs_length(passage.positions, passage.length, words[start:end].tolist())
        if lcs < self.matching.min_words:
            return None
        has_answer = (
            passage.answer
            in words[
                start : end + _ANSWER_SEARCH_WORDS + len(passage.answer) // 8
            ].tobytes()
        )
        threshold = (
            self.matching.min_coverage_with_answer
            if has_answer
            else self.matching.min_coverage
        )
        return (
            (lcs / passage.length, has_answer)
            if lcs / passage.length >= threshold
            else None
        )


def _find_matches_by_document(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    spark = docs.sparkSession
    answer = (
        F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit("")
    )
    items = (
        benchmark.select(F.col("item_id").cast("long"), "text", answer.alias("answer"))
        .fillna("")
        .distinct()
    )
    items = stage(items)
    total_bytes = (
        items.agg(F.sum(F.octet_length("text") + F.octet_length("answer") + 8)).first()[
            0
        ]
        or 0
    )
    n_shards = math.ceil(total_bytes / config.shard_bytes)

    idf = compute_idf(docs, _find_term_occurrences, TERM_SLOTS)
    document_share = min(1 / max(docs.count(), 1), _MAX_DOCUMENT_SHARE)

    match_dfs = [
        empty_table(
            spark,
            f"document struct<doc_id: long, text_hash: long>, matches {_MATCHES_DDL}",
        )
    ]
    item_shard = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))
    for first_shard in range(0, n_shards, config.shards_per_pass):
        shard_ids = range(n_shards)[first_shard : first_shard + config.shards_per_pass]
        shards = (items.where(item_shard == shard_id) for shard_id in shard_ids)
        fitted = (
            _fit_matcher(shard, docs, document_share, idf, config) for shard in shards
        )
        if matchers := list(filter(None, fitted)):
            match_dfs.append(_search_corpus(docs, matchers))
    matches = reduce(DataFrame.union, match_dfs).select(
        "document", F.explode("matches").alias("match")
    )
    return matches.groupBy("document").agg(
        F.sort_array(F.collect_set("match")).alias("matches")
    )


def _search_corpus(docs: DataFrame, matchers: list[_Matcher]) -> DataFrame:
    """Run all matchers in one corpus pass, tokenizing each text once. Stage the result, then release the matchers."""
    shared_matchers = share(docs.sparkSession, matchers)

    def find_matches(texts: pa.Array) -> pa.Array:
        words = bare_words(texts)
        by_text = zip(*(matcher.matches(words) for matcher in shared_matchers.value))
        return pa.array([list(chain(*by_shard)) for by_shard in by_text], _MATCHES_TYPE)

    matches = make_text_udf(find_matches, _MATCHES_DDL)("text").alias("matches")
    matches_df = stage(
        docs.select(document_key().alias("document"), matches).where(
            F.size("matches") > 0
        )
    )
    shared_matchers.destroy()
    return matches_df


def _fit_matcher(
    shard: DataFrame,
    docs: DataFrame,
    document_share: float,
    idf: np.ndarray,
    config: MatchConfig,
) -> _Matcher | None:
    """Fit a matcher for one benchmark shard. Return None if the shard has no words."""
    items = shard.toArrow().sort_by([("item_id", "ascending"), ("text", "ascending")])
    words, answers = (
        bare_words(items[name].combine_chunks().cast(pa.large_string()))
        for name in ("text", "answer")
    )
    if not len(words.hashes):
        return None
    offsets = passage_offsets(words)
    vectorizer = TfIdfVectorizer(idf, np.unique(hash_to_term_slots(words)))
    # The total weight of the documents never exceeds that of the benchmark, regardless of their length.
    document_weight = (len(offsets) - 1) * document_share

    def vectorize_batch(batch: pa.RecordBatch) -> Iterator[SparseRows]:
        is_item = batch["is_item"].to_numpy(zero_copy_only=False)
        for texts in text_slices(batch["text"].filter(is_item)):
            item_words = bare_words(texts)
            yield vectorizer.rows(item_words, passage_offsets(item_words))
        for texts in text_slices(batch["text"].filter(~is_item)):
            yield _build_background_rows(bare_words(texts), vectorizer, document_weight)

    item_texts = shard.select("text", F.lit(True).alias("is_item"))
    all_texts = item_texts.union(docs.select("text", F.lit(False)))
    _, basis = randomized_svd(
        all_texts, vectorize_batch, len(vectorizer.terms), config.rank, start=item_texts
    )
    has_adjacent_repeat = np.array(
        [
            (slots[1:] == slots[:-1]).any()
            for slots in np.split(hash_to_term_slots(words), offsets[1:-1])
        ]
    )
    search = LatentSearch(
        vectorizer,
        basis,
        vectorizer.rows(words, offsets),
        np.diff(offsets),
        has_adjacent_repeat,
    )
    passages = list(
        _iter_passages(items["item_id"].to_pylist(), words, answers, offsets)
    )
    verbatim = VerbatimSearch(dict(enumerate(np.split(words.hashes, offsets[1:-1]))))
    return _Matcher(search, verbatim, passages, config)


def _build_background_rows(
    words: TokenizedTexts, vectorizer: TfIdfVectorizer, document_weight: float
) -> SparseRows:
    offsets = passage_offsets(words)
    passage_fractions = (
        np.diff(offsets) / words.counts[words.text_numbers[offsets[:-1]]]
    )
    tf_idf = vectorizer.rows(words, offsets)
    values = tf_idf.values * np.sqrt(document_weight * passage_fractions)[tf_idf.rows]
    return SparseRows(tf_idf.rows, tf_idf.columns, values.astype(np.float32))


def _iter_passages(
    item_ids: list, words: TokenizedTexts, answers: TokenizedTexts, offsets: np.ndarray
) -> Iterator[_Passage]:
    text_hashes = np.split(words.hashes, words.offsets[1:-1])
    answer_hashes = np.split(answers.hashes, answers.offsets[1:-1])
    for start, end in pairwise(offsets.tolist()):
        item_idx = words.text_numbers[start]
        position_masks = {}
        for position, word in enumerate(words.hashes[start:end].tolist()):
            position_masks[word] = position_masks.get(word, 0) | 1 << position
        answer = (
            answer_hashes[item_idx]
            if len(answer_hashes[item_idx])
            else text_hashes[item_idx][-_PASSAGE_TAIL_WORDS:]
        )
        yield _Passage(
            item_ids[item_idx], end - start, position_masks, answer.tobytes()
        )


def _find_term_occurrences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = bare_words(texts)
    return words.text_numbers, hash_to_term_slots(words)
