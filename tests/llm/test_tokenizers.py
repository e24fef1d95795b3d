"""Test token counting, encoding and decoding against the `tokenizers` package, using synthetic edge-case texts."""

import json
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tapewatch.llm.bpe import (
    BpeDecoder,
    BpeEncoder,
    decode_tokens,
    encode_texts,
    round_trip,
)
from tapewatch.llm.token_counts import TokenCounter, count_tokens
from tapewatch.llm.vocabulary import Vocabulary, resolve_tokenizer_path
from tests.llm.corpus import documents, generate_text
from tests.tables import get_physical_plan, values

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [
    *" \t\n\r\x0b\x00\x1c\x85\xa0\u2003\u2028\u3000\u200b\u180e.,;!?'\"<|>_0٣½aAéÉßµİΣ\u0301\u212a漢😀"
]
TEXT_FRAGMENTS += ["'s", "'LL", "n't", "  ", " the", "Word", "ΟΔΟΣ"]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "</w>"]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
).map("".join)


@pytest.fixture(scope="module", params=[WORD_BPE, BYTE_BPE])
def assert_as_library(request):
    path = resolve_tokenizer_path(request.param)
    reference = Tokenizer.from_file(path)
    vocabulary = Vocabulary(path)
    counter = TokenCounter(vocabulary)
    encoder = BpeEncoder(vocabulary)
    decoder = BpeDecoder(vocabulary)

    def check(texts):
        expected = [
            encoding.ids
            for encoding in reference.encode_batch(texts, add_special_tokens=False)
        ]
        text_array = pa.array(texts, pa.large_string())
        assert [
            np.frombuffer(ids, "<u4").tolist()
            for ids in encoder.encode(text_array).to_pylist()
        ] == expected
        assert counter.count(text_array).tolist() == [len(ids) for ids in expected]
        for id_lists in (expected, [ids[1:] for ids in expected]):
            decoded = decoder.decode(pa.array(id_lists, pa.list_(pa.int32())))
            assert decoded.to_pylist() == reference.decode_batch(
                id_lists, skip_special_tokens=False
            )

    check.spellings = [
        token.removesuffix("</w>").replace("Ġ", " ") for token in vocabulary.spellings
    ]
    return check


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_matches_library_on_arbitrary_text(assert_as_library, texts):
    assert_as_library(texts)


def test_matches_library_on_vocabulary_tokens_and_random_concatenations(
    assert_as_library,
):
    rng = Random(1)
    tokens = assert_as_library.spellings
    assert_as_library(
        tokens + ["".join(rng.choices(tokens, k=3)) for _ in range(10_000)]
    )


def test_very_long_word_does_not_take_quadratic_time(assert_as_library):
    assert_as_library(
        [
            "a" * 100_001,
            "".join(Random(2).choices("abe", k=100_000)),
            "=" * 20_001,
            "😀" * 5_000,
        ]
    )


def test_only_vocabulary_entries_reachable_by_merges_count_as_one_token(tmp_path):
    spec = json.loads(Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE)).to_str())
    alphabet = {
        token: token_id
        for token, token_id in spec["model"]["vocab"].items()
        if token_id < 256
    }
    spec["model"]["vocab"] = alphabet | {"bc": 256, "ab": 257, "abc": 258}
    spec["model"]["merges"], spec["added_tokens"] = [
        ["b", "c"],
        ["a", "b"],
        ["ab", "c"],
    ], []
    (tmp_path / "tiny.json").write_text(json.dumps(spec))
    vocabulary = Vocabulary(str(tmp_path / "tiny.json"))
    counter = TokenCounter(vocabulary)
    assert {"ab", "bc", "abc"} & counter.whole_tokens == {"ab", "bc"}
    assert counter.count(pa.array(["abc"], pa.large_string())).tolist() == [2]
    assert BpeEncoder(vocabulary).encode_word("abc") == [alphabet["a"], 256]

    spec["normalizer"] = {"type": "NFKD"}
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="normalizer"):
        Vocabulary(str(tmp_path / "other.json"))


def test_handles_edge_case_rows(spark):
    path = resolve_tokenizer_path(BYTE_BPE)
    rows = [
        (1, None),
        (2, ""),
        *[(3, "Same  text\n")] * 2,
        (4, generate_text(Random(3), 2_000) * 300),
        (None, "😀"),
    ]
    docs_df = documents(spark, rows, clashing=True).withColumns(
        dict.fromkeys(["token_ids", "n_tokens"], F.lit("stale"))
    )
    result_df = decode_tokens(
        encode_texts(count_tokens(docs_df, path), path), path
    ).withColumn("size", F.size("token_ids"))
    actual = values(result_df, "doc_id", "decoded", "n_tokens", "size")
    assert [row[:2] for row in actual] == [
        (doc_id, text or "") for doc_id, text in rows
    ]
    assert all(n_tokens == size for *_, n_tokens, size in actual) and [
        row[2] for row in actual[:3]
    ] == [0, 0, 4]
    assert result_df.columns == [*docs_df.columns, "decoded", "size"]


def test_decode_skips_null_and_unknown_ids(spark):
    tokens_df = spark.createDataFrame(
        [(1, None), (2, [320, None, -1, 10**6, 49_407])], "id int, token_ids array<int>"
    )
    assert values(
        decode_tokens(tokens_df, resolve_tokenizer_path(WORD_BPE)), "decoded"
    ) == ["", "a</w> <|endoftext|>"]


@pytest.mark.parametrize("operator", [count_tokens, encode_texts, round_trip])
def test_handles_empty_input_and_does_not_shuffle(spark, operator):
    result_df = operator(
        spark.range(0).select(F.col("id").cast("string").alias("text")),
        resolve_tokenizer_path(WORD_BPE),
    )
    assert result_df.collect() == [] and "Exchange" not in get_physical_plan(result_df)
