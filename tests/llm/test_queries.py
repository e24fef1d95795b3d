"""Test the queries and pipeline on generated tables against reference SQL, brute force and held-out labels."""

import re
from hashlib import sha256
from random import Random
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tapewatch.llm import queries
from tapewatch.llm.vocabulary import resolve_tokenizer_path
from tests.compare import assert_same_table, run_sql
from tests.llm.corpus import documents, apply_random_edits, generate_text
from tests.tables import values


@pytest.fixture(scope="module")
def data(test_data):
    return str(test_data / "sf0.01")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER_FILE))


def read_column(path, column_name):
    table = pq.read_table(path)
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))


def find_verbatim_leaks(data_dir, texts):
    def normalize(text):
        return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "

    benchmark_items = [
        normalize(item)
        for item in read_column(f"{data_dir}/benchmark.parquet", "text").values()
    ]
    return {
        doc_id
        for doc_id, text in texts.items()
        if any(map(normalize(text).__contains__, benchmark_items))
    }


@pytest.mark.parametrize(
    "name", ["warc_round_trip", "nearest_embeddings", "near_duplicate_groups"]
)
def test_query_matches_reference_sql(spark, data, name):
    assert_same_table(
        getattr(queries, name)(spark, data).toArrow(),
        run_sql(data, queries.read_sql_definition(name)),
    )


def test_license_scan_matches_reference_sql_and_preserves_base_labels(spark, data):
    actual = queries.license_scan(spark, data).toArrow()
    expected = run_sql(data, queries.read_sql_definition("license_phrases"))
    assert_same_table(actual.drop_columns(["labels", "score"]), expected)
    assert all(
        set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
        for row in actual.to_pylist()
    )


def test_token_counts_and_digests_match_tokenizers_library(spark, data, tokenizer):
    counts, digests = [], []
    for doc_id, text in sorted(
        read_column(f"{data}/documents.parquet", "text").items()
    ):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4").tobytes(),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        counts.append((doc_id, len(text.encode()), len(ids), len(ids) > 2048))
        digests.append(
            (doc_id, len(ids), *(sha256(payload).hexdigest() for payload in payloads))
        )
    assert (
        values(
            queries.token_counts(spark, data),
            "doc_id",
            "n_bytes",
            "n_tokens",
            "over_limit",
        )
        == counts
    )
    assert (
        values(
            queries.bpe_round_trip(spark, data),
            "doc_id",
            "n_tokens",
            "ids_sha256",
            "decoded_sha256",
        )
        == digests
    )


def test_toxicity_predictions_match_held_out_labels_on_high_quality_text(
    spark, test_data
):
    # Low-quality text can be labeled toxic without containing any toxic words.
    labels_pdf = pq.read_table(test_data / "sf0.1" / "labels.parquet").to_pandas()
    scores_pdf = (
        queries.toxicity_scores(spark, str(test_data / "sf0.1")).toArrow().to_pandas()
    )
    eval_pdf = scores_pdf[scores_pdf["held_out"]].merge(
        labels_pdf[labels_pdf["quality"] == 1], on="doc_id"
    )
    assert (
        (eval_pdf["predicted"] == eval_pdf["toxic"]).groupby(eval_pdf["toxic"]).mean()
        > 0.98
    ).all()
    assert ((eval_pdf["score"] - eval_pdf["toxic"]) ** 2).mean() < 0.005


def test_flags_exactly_the_documents_containing_benchmark_items(spark, data):
    leaked_ids = find_verbatim_leaks(
        data, read_column(f"{data}/documents.parquet", "text")
    )
    assert (
        leaked_ids
        and set(
            values(
                queries.benchmark_contamination(spark, data).where("contaminated"),
                "doc_id",
            )
        )
        == leaked_ids
    )


def test_pipeline_applies_every_stage_and_resumes_on_rerun(
    spark, data, tokenizer, tmp_path, monkeypatch
):
    tokens = dict(
        values(corpus_pipeline.run(spark, data, str(tmp_path)), "doc_id", "token_ids")
    )
    stage_dirs = [tmp_path / name for name, _ in corpus_pipeline.STAGES[:-1]]
    filtered, line_deduped, doc_deduped, decontaminated = (
        read_column(stage_dir, "text") for stage_dir in stage_dirs
    )

    labels = read_column(f"{data}/labels.parquet", "quality")
    assert (
        np.mean([(doc_id in filtered) == label for doc_id, label in labels.items()])
        > 0.98
    )
    lines = [
        line
        for text in line_deduped.values()
        for line in text.split("\n")
        if re.search(r"\w", line)
    ]
    assert line_deduped.keys() < filtered.keys() and len(lines) == len(set(lines))
    assert read_column(stage_dirs[1], "n_chars") == {
        doc_id: len(text) for doc_id, text in line_deduped.items()
    }
    assert doc_deduped.items() <= line_deduped.items() and len(doc_deduped) > 0.8 * len(
        filtered
    )
    assert (
        doc_deduped.keys() - decontaminated.keys()
        == find_verbatim_leaks(data, doc_deduped)
        != set()
    )
    assert tokens == {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in decontaminated.items()
    }
    expected_dtypes = queries.read_corpus_table(spark, data, "documents").dtypes
    assert all(
        spark.read.parquet(str(stage_dir)).dtypes == expected_dtypes
        for stage_dir in stage_dirs
    )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert corpus_pipeline.run(spark, data, str(tmp_path)).count() == len(tokens)


@pytest.mark.parametrize("stage", [stage_fn for _, stage_fn in corpus_pipeline.STAGES])
def test_stage_keeps_clean_document_among_edge_case_rows(spark, data, stage):
    texts = read_column(f"{data}/documents.parquet", "text")
    labels = read_column(f"{data}/labels.parquet", "quality")
    clean_id = max(
        (
            doc_id
            for doc_id in labels.keys() - find_verbatim_leaks(data, texts)
            if labels[doc_id]
        ),
        key=texts.get,
    )
    rows = [(clean_id, texts[clean_id])] * 2 + [
        (None, None),
        (10**6, ""),
        (10**6 + 1, "very long " * 100_000),
    ]
    docs_df = documents(spark, rows, clashing=True).withColumn(
        "n_chars", F.lit(None).cast("long")
    )
    result_df = stage(spark, docs_df, data)
    assert values(result_df, "doc_id")[:2] == [clean_id] * 2
    assert result_df.dtypes == docs_df.dtypes or stage is corpus_pipeline.tokenize


def test_line_dedup_stage_removes_near_duplicate_lines(spark, data):
    # The texts and their edits are synthetic.
    rng = Random(1)
    originals = [
        [generate_text(rng, length) for length in (12, 25, 57, 90)] for _ in range(20)
    ]
    duplicates = [
        [apply_random_edits(rng, line, len(line.split()) // 8) for line in lines]
        for lines in originals
    ]
    duplicates[0].append("a line of its own")
    texts = ["\n".join(lines) for lines in originals + duplicates]
    deduped_df = dict(corpus_pipeline.STAGES)["line_dedup"](
        spark, documents(spark, enumerate(texts)), data
    )
    assert values(deduped_df, "doc_id", "text") == [
        *enumerate(texts[:20]),
        (20, "a line of its own"),
    ]


def test_pipeline_handles_empty_tables(spark, data, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{data}/{name}.parquet").slice(0, 0),
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
