"""Count BPE tokens without materializing the token sequence.

Most pre-tokens match a vocabulary entry. That alone does not guarantee they encode to a single token, since the
merge order may split them differently, so each entry is run through the merges once, before any text is read.
Pre-tokens that match a verified entry then count as 1, and only the rest need merging.
"""

from collections.abc import Callable
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tapewatch.llm.arrays import segment_sums
from tapewatch.llm.batches import share, make_text_udf
from tapewatch.llm.vocabulary import (
    FRAGMENT_SLICE_BYTES,
    FRAGMENT_CACHE_SIZE,
    Fragments,
    Vocabulary,
)


def count_tokens(
    docs: DataFrame, tokenizer_file: str, output: str = "n_tokens"
) -> DataFrame:
    """Add the token count of each row's full `text`, without a shuffle.

    No tokens are added and no truncation is applied. A special token in the text counts as one token, and null or
    empty text counts as 0. Rows are counted independently. Other columns are preserved, except that an existing
    `output` column is overwritten.
    """
    shared_counter = share(docs.sparkSession, TokenCounter(Vocabulary(tokenizer_file)))
    count_udf = make_text_udf(
        lambda texts: pa.array(shared_counter.value.count(texts)),
        "long",
        FRAGMENT_SLICE_BYTES,
    )
    return docs.withColumn(output, count_udf("text"))


class TokenCounter:
    """BPE token counter. `whole_tokens` contains the pre-tokens known to encode to a single token."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        suffix = vocabulary.word_end
        words = (
            token.removesuffix(suffix)
            for token in vocabulary.ids
            if token.endswith(suffix)
        )
        self.whole_tokens = {
            word for word in words if self.merged_length(word) == 1
        } | set(vocabulary.special_ids)

    def count(self, texts: pa.Array) -> np.ndarray:
        fragments = Fragments.of(texts)
        counts = np.fromiter(map(self._remembered_count, fragments.distinct), np.int64)
        return segment_sums(counts[fragments.numbers], fragments.offsets)

    def merged_length(self, word: str) -> int:
        """Return a word's token count after applying merges by rank, leftmost first. A heap keeps this O(n log n)."""
        get_merge = self._vocabulary.merges.get
        tokens = [None, *self._vocabulary.symbols(word), None]
        prev_indices = list(range(-1, len(tokens)))
        next_indices = list(range(1, len(tokens) + 1))
        merge_heap = [
            (merged, pos)
            for pos, merged in enumerate(map(get_merge, pairwise(tokens)))
            if merged
        ]
        heapify(merge_heap)
        n_tokens = len(word)
        while merge_heap:
            merged, pos = heappop(merge_heap)
            right_pos = next_indices[pos]
            if get_merge((tokens[pos], tokens[right_pos])) != merged:
                continue
            prev_pos = prev_indices[pos]
            next_pos = next_indices[right_pos]
            tokens[pos], tokens[right_pos] = merged, None
            next_indices[pos], prev_indices[next_pos] = next_pos, pos
            n_tokens -= 1
            if left_merge := get_merge((tokens[prev_pos], merged)):
                heappush(merge_heap, (left_merge, prev_pos))
            if right_merge := get_merge((merged, tokens[next_pos])):
                heappush(merge_heap, (right_merge, pos))
        return n_tokens

    @cached_property
    def _remembered_count(self) -> Callable[[str], int]:
        return lru_cache(FRAGMENT_CACHE_SIZE)(self._count_fragment)

    def _count_fragment(self, fragment: str) -> int:
        words = self._vocabulary.pre_tokens(fragment)
        return sum(
            [
                1 if word in self.whole_tokens else self.merged_length(word)
                for word in words
            ]
        )
