"""Convert a raw corpus into training tokens: filter, deduplicate, decontaminate and tokenize.

Each stage consumes the output of the previous one. All stages except the last preserve the input columns.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py hdfs:///data hdfs:///corpus
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.llm.bpe import encode_texts
from tapewatch.llm.decontamination import drop_contaminated
from tapewatch.llm.jaccard_join import JaccardConfig, drop_near_duplicates
from tapewatch.llm.line_dedup import dedup_lines
from tapewatch.llm.quality import fit_quality_model, score_quality
from tapewatch.llm.queries import (
    MIN_QUALITY,
    TOKENIZER_FILE,
    read_corpus_table,
    read_training_labels,
)
from tapewatch.llm.staging import temp_column_name
from tapewatch.llm.vocabulary import resolve_tokenizer_path
from tapewatch.session import build_session
from tapewatch.sources.scratch import resolve_output_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality model on the labels in `sf_dir` and drop documents that score below `MIN_QUALITY`."""
    model = fit_quality_model(docs, read_training_labels(spark, sf_dir))
    score_col = temp_column_name()
    return (
        score_quality(docs, model, score_col)
        .filter(F.col(score_col) >= MIN_QUALITY)
        .drop(score_col)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines and drop documents that become blank as a result."""
    removed_count_col = temp_column_name()
    deduped_df = dedup_lines(docs, output=removed_count_col)
    is_unchanged = F.col(removed_count_col) == 0
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        deduped_df = deduped_df.withColumn(
            "n_chars", F.when(is_unchanged, F.col("n_chars")).otherwise(length)
        )
    return deduped_df.filter(is_unchanged | F.col("text").rlike(r"\S")).drop(
        removed_count_col
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per connected component of near-duplicates (Jaccard >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, JaccardConfig(width=5, min_percent=80))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token IDs and token count for each document."""
    encoded_df = encode_texts(docs, resolve_tokenizer_path(TOKENIZER_FILE))
    return encoded_df.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet.

    If `output_dir` is set, the outputs are persisted there and a rerun resumes after the last completed stage.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, apply_stage in STAGES:
        stage_folder = output_folder / stage_name
        if not stage_folder.exists():
            temp_folder = output_folder / temp_column_name()
            temp_folder.create_own()
            apply_stage(spark, docs, sf_dir).write.mode("append").parquet(
                temp_folder.path
            )
            temp_folder.move_to(stage_folder)
        docs = spark.read.parquet(stage_folder.path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a raw corpus into training tokens."
    )
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output_dir", help="gets one folder per stage")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_dir, arguments.output_dir)
