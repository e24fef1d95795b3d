import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tapewatch.llm.batches import text_slices
from tapewatch.llm.words import bare_words, spaced_words


def hashes(split_fn, texts):
    words = split_fn(pa.array(texts, pa.large_string()))
    return [
        text_hashes.tolist()
        for text_hashes in np.split(words.hashes, words.offsets[1:-1])
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from([*"aAé\x00 \n\xa0", "abcdefgh", "12345678"])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_hashes_are_equal_iff_words_are_equal(texts):
    word_lists = [text.encode().lower().split() for text in texts]
    hash_lists = hashes(spaced_words, texts)
    pairs = {
        pair
        for words, word_hashes in zip(word_lists, hash_lists)
        for pair in zip(words, word_hashes, strict=True)
    }
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_bare_words_ignores_unicode_case_and_punctuation():
    plain, punctuated = hashes(
        bare_words,
        ["qué école it s 42 да 漢字", "¿Qué? «ÉCOLE»—it’s\xa042… ДА、漢字。"],
    )
    assert plain == punctuated and len(plain) == 7


def test_text_slices_are_size_bounded_and_preserve_all_rows():
    texts = ["abc", None, "", "a" * 50, "de", "fgh", "ijk", "l"]
    slices = [
        batch.to_pylist() for batch in text_slices(pa.array(texts), slice_bytes=5)
    ]
    assert sum(slices, []) == [text or "" for text in texts]
    assert all(len("".join(batch[:-1])) < 5 for batch in slices)
