"""Backtracking BPE encoder and offset-table decoder.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible, meaning that the
pair's concatenated text encodes to the same two tokens. Merges therefore never have to be replayed. The encoder takes
the longest token matching at the current position, falls back to shorter ones until one is compatible with the
previous token, and backtracks if none is. A position it has backtracked from is never retried, so it runs in linear
time.
"""

import struct
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewatch.llm.arrays import lengths_to_offsets
from tapewatch.llm.batches import (
    slice_by_bytes,
    get_bytes_and_offsets,
    share,
    make_text_udf,
)
from tapewatch.llm.vocabulary import (
    FRAGMENT_SLICE_BYTES,
    FRAGMENT_CACHE_SIZE,
    Fragments,
    Vocabulary,
)

_ID_BYTES = 4
_PAIR_CACHE_SIZE = 2**18

# Shifts the last character of a word out of the byte alphabet, so that only word-final tokens match it.
_WORD_END_SHIFT = 0x200


def encode_texts(
    docs: DataFrame, tokenizer_file: str, output: str = "token_ids"
) -> DataFrame:
    """Tokenize `text` and add the token ids as an array column, without a shuffle.

    No tokens are added and nothing is truncated. A special token in the text maps to its own id. Null or empty text
    yields no ids. Rows are encoded independently. Other columns pass through; an existing `output` column is replaced.
    """
    encoder = share(docs.sparkSession, BpeEncoder(Vocabulary(tokenizer_file)))
    encode = make_text_udf(
        lambda texts: _unpack_token_ids(encoder.value.encode(texts)),
        "array<int>",
        FRAGMENT_SLICE_BYTES,
    )
    return docs.withColumn(output, encode("text"))


def decode_tokens(
    df: DataFrame, tokenizer_file: str, ids: str = "token_ids", output: str = "decoded"
) -> DataFrame:
    """Decode token id arrays into a text column. Null and unknown ids are skipped; a null array yields empty text."""
    decoder = share(df.sparkSession, BpeDecoder(Vocabulary(tokenizer_file)))

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            row_bytes = _ID_BYTES * pc.list_value_length(batch).fill_null(0).to_numpy()
            yield from map(decoder.value.decode, slice_by_bytes(batch, row_bytes))

    return df.withColumn(output, decode(ids))


def round_trip(
    docs: DataFrame, tokenizer_file: str, output: str = "tokens"
) -> DataFrame:
    """Encode and decode `text` in one pass, adding a struct column of `packed_ids` and `decoded`.

    Equivalent to `encode_texts` then `decode_tokens`, with ids packed in training shard format: little-endian uint32.
    """
    vocabulary = Vocabulary(tokenizer_file)
    codec = share(docs.sparkSession, (BpeEncoder(vocabulary), BpeDecoder(vocabulary)))

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        encoder, decoder = codec.value
        packed = encoder.encode(texts)
        fields = [packed.cast(pa.binary()), decoder.decode(_unpack_token_ids(packed))]
        return pa.StructArray.from_arrays(fields, ["packed_ids", "decoded"])

    round_trip_udf = make_text_udf(
        encode_and_decode, "packed_ids binary, decoded string", FRAGMENT_SLICE_BYTES
    )
    return docs.withColumn(output, round_trip_udf("text"))


class BpeEncoder:
    """Encoder using an Aho-Corasick automaton over the tokens reachable by merges, plus each one's longest prefix."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._parts = {merged: pair for pair, merged in vocabulary.merges.items()}
        self._compatible: dict[int, bool] = {}

        end_suffix = vocabulary.word_end
        patterns = {
            token: token_str
            for token_str, token in vocabulary.ids.items()
            if len(token_str) == 1
        }
        patterns |= {
            vocabulary.ids[byte + end_suffix]: self._mark_end(byte)
            for byte in patterns.values()
        }
        for (left, right), merged in vocabulary.merges.items():
            if (
                left in patterns
                and right in patterns
                and self._stay_apart(left, right, until=merged)
            ):
                patterns[merged] = patterns[left] + patterns[right]

        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._lengths = [0] * len(vocabulary.spellings)
        self._shorter: list[int | None] = [None] * len(vocabulary.spellings)
        for token, pattern in sorted(patterns.items(), key=lambda item: len(item[1])):
            prefixes = (
                self._automaton.get(pattern[:end], None)
                for end in range(len(pattern) - 1, 0, -1)
            )
            self._shorter[token] = next(
                (prefix for prefix in prefixes if prefix is not None), None
            )
            self._lengths[token] = len(pattern)
            self._automaton.add_word(pattern, token)
        self._automaton.make_automaton()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        fragments = Fragments.of(texts)
        packed = pa.array(
            list(map(self._remembered_ids, fragments.distinct)), pa.large_binary()
        )
        return _join_pieces(packed.take(fragments.numbers), fragments.offsets, b"")

    def encode_word(self, word: str) -> list[int]:
        if word in self._vocabulary.special_ids:
            return [self._vocabulary.special_ids[word]]
        lengths = self._lengths
        next_prefix = self._shorter
        # Matches are ordered by end position, so the last one for each start position is the longest.
        longest_match = {
            end + 1 - lengths[token]: token
            for end, token in self._automaton.iter(self._mark_end(word))
        }
        tokens, dead_ends = [], set()
        position, token = 0, longest_match[0]
        while True:
            if token is None:
                dead_ends.add(position)
                last_token = tokens.pop()
                position, token = (
                    position - lengths[last_token],
                    next_prefix[last_token],
                )
            elif position + lengths[token] in dead_ends or (
                tokens and not self._may_follow(tokens[-1], token)
            ):
                token = next_prefix[token]
            else:
                tokens.append(token)
                position += lengths[token]
                if position == len(word):
                    return tokens
                token = longest_match[position]

    @cached_property
    def _remembered_ids(self) -> Callable[[str], bytes]:
        return lru_cache(FRAGMENT_CACHE_SIZE)(self._encode_fragment)

    def _encode_fragment(self, fragment: str) -> bytes:
        ids = [
            token
            for word in self._vocabulary.pre_tokens(fragment)
            for token in self.encode_word(word)
        ]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _mark_end(self, word: str) -> str:
        return (
            word[:-1] + chr(ord(word[-1]) + _WORD_END_SHIFT)
            if self._vocabulary.word_end
            else word
        )

    def _may_follow(self, left: int, right: int) -> bool:
        """Check whether a token pair is compatible. Cached lazily, as a full table would have billions of entries."""
        cache_key = left * len(self._lengths) + right
        is_compatible = self._compatible.get(cache_key)
        if is_compatible is None:
            if len(self._compatible) >= _PAIR_CACHE_SIZE:
                self._compatible.clear()
            is_compatible = self._compatible[cache_key] = self._stay_apart(
                left, right, until=len(self._lengths)
            )
        return is_compatible

    def _stay_apart(self, left: int, right: int, until: int) -> bool:
        """Check that no merge before `until` crosses the boundary of two tokens, by undoing their merges in reverse.

        Equal-rank merges apply left to right, so a merge across the boundary wins a tie against the right token only.
        """
        while self._vocabulary.merges.get((left, right), until) >= until:
            if left in self._parts and (left > right or right not in self._parts):
                until, left = left, self._parts[left][1]
            elif right in self._parts:
                until, right = right + 1, self._parts[right][0]
            else:
                return True
        return False


class BpeDecoder:
    """Decoder using a contiguous buffer of token bytes and an offset table.

    If the tokenizer file defines no decoder, the raw token strings are joined with spaces.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._restores_bytes = vocabulary.decodes_to_bytes
        char_to_byte = _build_char_to_byte_map() if self._restores_bytes else {}
        tokens = [
            (
                bytes(map(char_to_byte.get, token_str))
                if char_to_byte.keys() >= set(token_str)
                else token_str.encode()
            )
            for token_str in vocabulary.spellings
        ]
        offsets = lengths_to_offsets([len(token) for token in tokens])
        data = b"".join(tokens)
        self._table = pa.Array.from_buffers(
            pa.large_binary(), len(tokens), [None, *map(pa.py_buffer, (offsets, data))]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_known = (ids >= 0) & (ids < len(self._table))
        offsets = lengths_to_offsets(is_known)[
            lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        tokens = self._table.take(ids[is_known])
        if not self._restores_bytes:
            return _join_pieces(tokens, offsets, b" ").cast(pa.string())
        texts = _join_pieces(tokens, offsets, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _build_char_to_byte_map() -> dict[str, int]:
    """Map byte-level BPE characters to bytes. Printable bytes represent themselves; the rest start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + i): byte for i, byte in enumerate(non_printable)
    }


def _join_pieces(pieces: pa.Array, offsets: np.ndarray, separator: bytes) -> pa.Array:
    return pc.binary_join(
        pa.LargeListArray.from_arrays(offsets, pieces),
        pa.scalar(separator, pieces.type),
    )


def _unpack_token_ids(packed: pa.Array) -> pa.Array:
    data, offsets = get_bytes_and_offsets(packed)
    return pa.ListArray.from_arrays(
        pa.array(offsets // _ID_BYTES, pa.int32()), data.view("<i4")
    )
