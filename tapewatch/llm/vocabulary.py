"""Byte-level BPE vocabulary loading from a `tokenizer.json` file, and pre-tokenization.

Texts are first split at byte positions that are always pre-token boundaries. The resulting fragments are highly
repetitive, so only distinct ones are processed. The file's own normalizer and pre-tokenizer are applied through the
`tokenizers` package, because the result depends on its Unicode tables. Callers apply the BPE merges.
"""

import json
import os
import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tapewatch.llm.batches import get_bytes_and_offsets

# Number of fragments cached per worker, and bytes of text deduplicated into fragments at a time.
FRAGMENT_CACHE_SIZE = 2**18
FRAGMENT_SLICE_BYTES = 2**21

# Tokenizer configurations for which `Fragments` is known to split only at pre-token boundaries.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
}
_SUPPORTED_PRE_TOKENIZERS = (
    [_BYTE_LEVEL_PRE_TOKENIZER | {"use_regex": True}],
    [_WORD_SPLIT_PRE_TOKENIZER, _BYTE_LEVEL_PRE_TOKENIZER | {"use_regex": False}],
)
_SUPPORTED_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_LATIN_WORD_PATTERN = re.compile(f" ?[{_LATIN_LETTERS}]+")

_OTHER, _LETTER, _STOP, _SPACE = range(4)
_CHAR_CLASSES = {
    string.ascii_letters: _LETTER,
    ".,;:!?": _STOP,
    string.whitespace: _SPACE,
}
_CHAR_CLASS_BY_BYTE = bytes(
    next(
        (_CHAR_CLASSES[chars] for chars in _CHAR_CLASSES if chr(byte) in chars), _OTHER
    )
    for byte in range(256)
)
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Vocabulary:
    """Lookups between token ids and token strings, plus `merges`, which maps an id pair to the merged token's id.

    Merged token ids are assigned in merge order, so the merge with the lower resulting id has priority.
    """

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        spec = json.loads(tokenizer.to_str())
        self.ids: dict[str, int] = spec["model"]["vocab"]
        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self.spellings = [
            tokenizer.id_to_token(token_id)
            for token_id in range(tokenizer.get_vocab_size())
        ]
        self.merges = {
            (self.ids[a], self.ids[b]): self.ids[a + b]
            for a, b in spec["model"]["merges"]
        }
        self.word_end: str = spec["model"]["end_of_word_suffix"] or ""
        self.decodes_to_bytes = spec["decoder"] is not None
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        if unsupported := self._unsupported(spec):
            raise ValueError(
                f"{path} cannot be used because of its {', '.join(unsupported)}"
            )
        # A Latin word is a single pre-token and is mapped letter by letter, so precompute a translation table.
        letter_map = {letter: self._split(letter)[0] for letter in _LATIN_LETTERS}
        self._latin_spelling = str.maketrans(
            letter_map | {" ": self._split(" a")[0].removesuffix("a")}
        )

    def pre_tokens(self, fragment: str) -> list[str]:
        """Split a fragment into unchanged special tokens and byte-level encoded words (one character per byte)."""
        tokens = []
        for part in self._special_pattern.split(fragment):
            if part in self.special_ids:
                tokens.append(part)
            elif _LATIN_WORD_PATTERN.fullmatch(part):
                tokens.append(part.translate(self._latin_spelling))
            else:
                tokens += self._split(part)
        return tokens

    def symbols(self, word: str) -> list[int]:
        """Return the token ids of a word before any merges are applied."""
        return [
            *map(self.ids.__getitem__, word[:-1]),
            self.ids[word[-1] + self.word_end],
        ]

    def _split(self, text: str) -> list[str]:
        normalized = (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )
        return [word for word, _ in self._splitter.pre_tokenize_str(normalized)]

    def _unsupported(self, spec: dict) -> list[str]:
        def get_steps(component: dict | None, sequence_key: str) -> list[dict]:
            return component.get(sequence_key, [component]) if component else []

        merged_ids = list(self.merges.values())
        special_tokens = pa.array(list(self.special_ids), pa.large_string())
        token_options = ("single_word", "lstrip", "rstrip", "normalized")
        checks = {
            "model options": not any(
                map(
                    spec["model"].get,
                    ("dropout", "continuing_subword_prefix", "ignore_merges"),
                )
            ),
            "merge order": merged_ids == sorted(set(merged_ids))
            and all(max(pair) < merged_id for pair, merged_id in self.merges.items()),
            "normalizer": all(
                step in _SUPPORTED_NORMALIZERS
                for step in get_steps(spec["normalizer"], "normalizers")
            ),
            "pre-tokenizer": get_steps(spec["pre_tokenizer"], "pretokenizers")
            in _SUPPORTED_PRE_TOKENIZERS,
            "decoder": spec["decoder"] is None
            or spec["decoder"]["type"] == "ByteLevel",
            "added tokens": len(Fragments.of(special_tokens).numbers)
            == len(special_tokens)
            and not any(
                token[option]
                for token in spec["added_tokens"]
                for option in token_options
            ),
        }
        return [name for name, is_supported in checks.items() if not is_supported]


@dataclass
class Fragments:
    """Dictionary-encoded fragments. `numbers` indexes `distinct`; text `i` is `numbers[offsets[i]:offsets[i + 1]]`."""

    distinct: np.ndarray
    numbers: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Fragments":
        """Split texts at the start of each whitespace run, and between a letter and following punctuation."""
        data, text_starts = get_bytes_and_offsets(texts)
        char_classes = np.frombuffer(
            data.tobytes().translate(_CHAR_CLASS_BY_BYTE), np.uint8
        )
        before = char_classes[:-1]
        after = char_classes[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ((after == _SPACE) & (before != _SPACE)) | (
            (after == _STOP) & (before == _LETTER)
        )
        non_ascii_ends = np.flatnonzero(is_boundary[1:] & (data >= 0x80))
        is_boundary[non_ascii_ends + 1] = ~np.isin(
            data[non_ascii_ends - 1].astype(np.int32) << 8 | data[non_ascii_ends],
            _UNICODE_SPACE_SUFFIXES,
        )
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        encoded = fragments.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        return cls(
            distinct,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, text_starts),
        )
