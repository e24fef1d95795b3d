"""Tokenize a batch of texts into 64-bit word hashes, working directly on UTF-8 bytes without allocating strings."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapewatch.llm.arrays import splitmix64_mix, lengths_to_offsets, ranges
from tapewatch.llm.batches import get_bytes_and_offsets

_SPACE = ord(" ")
_WHITESPACE_TO_SPACE_TABLE = bytes(
    _SPACE if 0x09 <= byte <= 0x0D else byte for byte in range(256)
).lower()
_PUNCTUATION_TO_SPACE_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else _SPACE for byte in range(256)
)

# (min, max) of the first two UTF-8 bytes and the byte width for Latin-1 symbols, general and CJK punctuation.
_UNICODE_PUNCTUATION_RANGES = (
    (0xC280, 0xC2BF, 2),
    (0xE280, 0xE281, 3),
    (0xE380, 0xE380, 3),
)

_PREFIX_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass
class TokenizedTexts:
    """The words of a batch of texts, in order. Text `i` spans word positions `offsets[i]:offsets[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def text_numbers(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each whole word, computed in 8-byte blocks."""
        hashes = splitmix64_mix(self._read(self.starts, self.lengths))
        long_words = np.flatnonzero(self.lengths > 8)
        n_tail_blocks = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_tail_blocks)
        byte_offsets = 8 * ranges(np.ones_like(n_tail_blocks), n_tail_blocks)
        tail_blocks = self._read(
            self.starts[word_indices] + byte_offsets,
            self.lengths[word_indices] - byte_offsets,
        )
        hashes[long_words] += np.add.reduceat(
            splitmix64_mix(tail_blocks ^ splitmix64_mix(byte_offsets.view(np.uint64))),
            lengths_to_offsets(n_tail_blocks)[:-1],
        )
        return hashes + self.lengths.view(np.uint64)

    def stems(self, stem_bytes: int) -> np.ndarray:
        """Hash the first `stem_bytes` bytes (at most 8) of each word. Stem hashes differ from whole-word hashes."""
        return splitmix64_mix(
            self._read(self.starts, np.minimum(self.lengths, stem_bytes))
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return `width`-word shingle hashes and per-text offsets. A shorter, non-empty text yields one shingle."""
        # Zero-pad each text so that shingles never cross a text boundary.
        padded_starts = self.offsets[:-1] + width * np.arange(len(self.counts))
        padded = np.zeros(len(self.starts) + width * (len(self.counts) + 1), np.uint64)
        padded[ranges(padded_starts, self.counts)] = self.hashes
        shingle_hashes = np.zeros(len(padded) - width, np.uint64)
        for shift in range(width):
            shingle_hashes = splitmix64_mix(
                shingle_hashes + padded[shift : shift - width]
            )
        shingle_counts = np.maximum(self.counts - width + 1, self.counts > 0)
        return shingle_hashes[
            ranges(padded_starts, shingle_counts)
        ], lengths_to_offsets(shingle_counts)

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        uint64_windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_windows[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]


def spaced_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace, lowercasing ASCII letters only."""
    return _split_on_spaces(*_translate_bytes(texts, _WHITESPACE_TO_SPACE_TABLE))


def bare_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize text in any script into lowercase words, treating punctuation as a separator."""
    data, text_starts = _translate_bytes(
        pc.utf8_lower(texts), _PUNCTUATION_TO_SPACE_TABLE
    )
    multibyte_starts = np.flatnonzero(data >= 0xC2)
    prefixes = data[multibyte_starts].astype(np.int32) << 8 | data[multibyte_starts + 1]
    for low, high, width in _UNICODE_PUNCTUATION_RANGES:
        data[
            multibyte_starts[(prefixes >= low) & (prefixes <= high), None]
            + np.arange(width)
        ] = _SPACE
    return _split_on_spaces(data, text_starts)


def _translate_bytes(texts: pa.Array, table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the translated bytes, padded with a space before each text and eight at the end, and the text offsets."""
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    data, text_starts = get_bytes_and_offsets(
        pc.binary_join_element_wise(empty, texts, space)
    )
    return (
        np.frombuffer(bytearray(data).translate(table) + b" " * 8, np.uint8),
        text_starts,
    )


def _split_on_spaces(data: np.ndarray, text_starts: np.ndarray) -> TokenizedTexts:
    in_word = data != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2] + 1
    return TokenizedTexts(
        data,
        starts,
        boundaries[1::2] - boundaries[::2],
        np.searchsorted(starts, text_starts),
    )
