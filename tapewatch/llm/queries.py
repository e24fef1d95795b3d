"""Queries that run each corpus operator over a full table in a data directory, using production settings.

The tables are `documents(doc_id, text)`, `labels(doc_id, quality, toxic)`, `benchmark(item_id, text)`,
`pages(page_id, url, html)` and `embeddings(vec_id, embedding)`. Queries that can be expressed in SQL have an
equivalent DuckDB definition in `<query>.sql` next to this file.
"""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.llm import warc
from tapewatch.llm.bpe import round_trip
from tapewatch.llm.decontamination import flag_contamination
from tapewatch.llm.jaccard_join import JaccardConfig, find_jaccard_components
from tapewatch.llm.licenses import scan_licenses
from tapewatch.llm.line_dedup import dedup_lines
from tapewatch.llm.quality import fit_quality_model, score_quality
from tapewatch.llm.token_counts import count_tokens
from tapewatch.llm.top_k import quantize, top_k
from tapewatch.llm.toxicity import fit_toxicity_model, score_toxicity
from tapewatch.llm.training import is_held_out
from tapewatch.llm.vocabulary import resolve_tokenizer_path
from tapewatch.sources.scratch import resolve_output_folder

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality using a model trained without the held-out labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return _select_predictions(
        score_quality(
            docs, fit_quality_model(docs, read_training_labels(spark, data_dir))
        ),
        MIN_QUALITY,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity against the training split and report the three nearest examples."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, fit_toxicity_model(docs, read_training_labels(spark, data_dir))
    )
    return _select_predictions(
        scored.withColumn("evidence", F.slice("evidence", 1, 3)),
        MIN_TOXICITY,
        "evidence",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in every document and flag those that exceed the context window."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return count_tokens(
        docs, resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    ).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning checksums for comparison with another tokenizer."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return round_trip(
        docs, resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    ).select(
        "doc_id",
        (F.length("tokens.packed_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens.packed_ids", 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every page to WARC archives with deduplicated payloads, then read them back and list their records."""
    records = warc.build_page_records(read_corpus_table(spark, data_dir, "pages"))
    archives = warc.write_archives(
        records, resolve_output_folder(spark, output_dir).path
    )
    index = warc.build_record_index(warc.read_chunks(archives))
    return index.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus from every document."""
    return dedup_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in every document, also reporting any mention of the three most common names as `base`."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    phrase_detections = F.filter(
        "detections", lambda detection: detection["kind"] == "phrase"
    )
    return scanned.withColumn("base", phrase_detections).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join(F.sort_array(F.array_union("base.label", "labels")), ",").alias(
            "labels"
        ),
        "score",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the maximum item coverage and match locations."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    coverage = F.coalesce(F.array_max("matches.coverage"), F.lit(0.0))
    return flag_contamination(docs, benchmark).select(
        "doc_id", "contaminated", coverage.alias("coverage"), "matches"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th vector, with components quantized to 1/64."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"), scale=64)
    return top_k(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents that are connected by a Jaccard similarity of 0.9 or more on 3-word shingles."""
    return find_jaccard_components(
        read_corpus_table(spark, data_dir, "documents"),
        JaccardConfig(width=3, min_percent=90),
    )


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def read_sql_definition(name: str) -> str:
    return files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _select_predictions(
    scored: DataFrame, threshold: float, *extra_cols: str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_cols,
    )
