"""Multi-pattern search for word-for-word occurrences of passages in texts."""

from collections.abc import Iterator, Mapping

import numpy as np

from tapewatch.llm.words import TokenizedTexts

_PREFIX_WORDS = 8
_FILTER_SLOTS = 2**18
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class VerbatimSearch:
    """Index of passages (id to word hashes) that finds candidates by prefix hash and verifies them in full."""

    def __init__(self, passages: Mapping[int, np.ndarray]):
        self._by_opening: dict[tuple[int, int], list[tuple[int, bytes]]] = {}
        self._is_opening = np.zeros(_FILTER_SLOTS, bool)
        for passage_id, hashes in passages.items():
            *_, (width, ngram_hashes) = _iter_ngram_hashes(hashes[:_PREFIX_WORDS])
            self._by_opening.setdefault((width, ngram_hashes.item()), []).append(
                (passage_id, hashes.tobytes())
            )
            self._is_opening[ngram_hashes & (_FILTER_SLOTS - 1)] = True
        self._widths = {width for width, _ in self._by_opening}

    def copies(self, words: TokenizedTexts) -> Iterator[tuple[int, int, int]]:
        """Yield `(text index, start word, passage id)` for every match. Each passage's matches are in text order."""
        for width, ngram_hashes in _iter_ngram_hashes(words.hashes):
            if width not in self._widths:
                continue
            starts = np.flatnonzero(
                self._is_opening[ngram_hashes & (_FILTER_SLOTS - 1)]
            )
            text_indices = np.searchsorted(words.offsets, starts, side="right") - 1
            for text_idx, start, prefix_hash in zip(
                text_indices.tolist(), starts.tolist(), ngram_hashes[starts].tolist()
            ):
                for passage_id, passage in self._by_opening.get(
                    (width, prefix_hash), ()
                ):
                    if (
                        words.hashes[start : words.offsets[text_idx + 1]][
                            : len(passage) // 8
                        ].tobytes()
                        == passage
                    ):
                        yield text_idx, start - int(words.offsets[text_idx]), passage_id


def _iter_ngram_hashes(hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each possible prefix width with the hashes of all word n-grams of that width."""
    ngram_hashes = np.zeros(len(hashes) + 1, np.uint64)
    for width in range(1, min(len(hashes), _PREFIX_WORDS) + 1):
        ngram_hashes = ngram_hashes[:-1] * _HASH_MULTIPLIER + hashes[width - 1 :]
        yield width, ngram_hashes.view(np.int64)
