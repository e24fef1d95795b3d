"""Holdout splitting and sampling of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_FOLDS = 5


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout set used for evaluation, or null if its id is null."""
    return F.crc32(F.col(id_col).cast("string")) % NUM_FOLDS == 0


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return `doc_id`, `text` and a binary `label` for at most `max_examples` documents, sampled by id hash.

    Null labels and labels with no matching document are ignored. If a document has several labels, the highest is
    used. The ids are sampled first and broadcast (bounded by `max_examples`), so no text is shuffled.
    """
    sampled_labels = (
        labels.filter(F.col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(F.max((F.col(label_col).cast("int") > 0).cast("int")).alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
