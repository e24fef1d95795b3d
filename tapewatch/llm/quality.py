"""Score document quality with an additive model over full-text statistics."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tapewatch.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from tapewatch.llm.arrays import segment_sums, value_counts
from tapewatch.llm.batches import get_bytes_and_offsets, share, make_text_udf
from tapewatch.llm.training import sample_labelled_docs
from tapewatch.llm.words import spaced_words

_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\n",
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "brackets": b"()[]{}<>",
    "symbols": b"#$%&*+/=@\\^_`|~",
}


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 20_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Train a quality classifier on `docs(doc_id, text)` and `labels(doc_id, <label>)`.

    Executors extract features from a sample of at most `max_examples` labelled documents, so the text is never
    collected to the driver. Duplicate rows count once. With no labels, the model scores every document 0.5.
    """
    features_udf = make_text_udf(
        lambda texts: pa.array(list(_build_feature_matrix(texts))), "array<double>"
    )
    sample = sample_labelled_docs(docs, labels, label, max_examples)
    examples = (
        sample.select("doc_id", "label", features_udf("text").alias("features"))
        .distinct()
        .toArrow()
    )
    examples = examples.sort_by("doc_id")
    feature_matrix = np.array(list(examples["features"].to_numpy()))
    return fit_additive_model(feature_matrix, examples["label"].to_numpy(), boosting)


def score_quality(
    docs: DataFrame, model: AdditiveModel, output: str = "score"
) -> DataFrame:
    """Add the probability that each document's `text` is high quality, without a shuffle.

    Each row is scored independently on its full text; null text is treated as empty. Other columns are preserved,
    except that an existing `output` column is overwritten.
    """
    shared_model = share(docs.sparkSession, model)
    score_udf = make_text_udf(
        lambda texts: pa.array(
            shared_model.value.probabilities(_build_feature_matrix(texts))
        ),
        "double",
    )
    return docs.withColumn(output, score_udf("text"))


def extract_text_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return language-independent features keyed by name, in the model's feature order."""
    return _extract_byte_features(texts) | _extract_word_features(texts)


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(extract_text_features(texts).values()))


def _extract_byte_features(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = get_bytes_and_offsets(texts)
    counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    sizes = np.maximum(np.diff(offsets), 1)
    frequencies = counts / sizes[:, None]
    return {
        "log_bytes": np.log(sizes),
        "byte_entropy": -(frequencies * np.log2(np.where(counts, frequencies, 1))).sum(
            axis=1
        ),
        **{
            name: counts[:, list(byte_values)].sum(axis=1) / sizes
            for name, byte_values in _BYTE_CLASSES.items()
        },
    }


def _extract_word_features(texts: pa.Array) -> dict[str, np.ndarray]:
    words = spaced_words(texts)
    repeats_previous = np.zeros(len(words.hashes), bool)
    repeats_previous[1:] = (np.diff(words.hashes) == 0) & (
        np.diff(words.text_numbers) == 0
    )
    repeated_words, max_word_repeats = _count_repetitions(words.hashes, words.offsets)
    repeated_phrases, max_phrase_repeats = _count_repetitions(*words.shingles(3))
    totals = {
        "word_length": segment_sums(words.lengths, words.offsets),
        "single_characters": segment_sums(words.lengths == 1, words.offsets),
        "short_words": segment_sums(
            (words.lengths > 1) & (words.lengths <= 3), words.offsets
        ),
        "overlong_words": segment_sums(words.lengths > 20, words.offsets),
        "echoed_words": segment_sums(repeats_previous, words.offsets),
        "repeated_words": repeated_words,
        "commonest_word": max_word_repeats,
        "repeated_phrases": repeated_phrases,
        "commonest_phrase": max_phrase_repeats,
    }
    return {name: total / np.maximum(words.counts, 1) for name, total in totals.items()}


def _count_repetitions(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the number of items that duplicate an earlier one and the most repeats of any single item."""
    counts = np.diff(offsets)
    keys, key_counts = value_counts(
        np.repeat(np.arange(len(counts)) << 40, counts)
        | hashes.view(np.int64) & (2**40 - 1)
    )
    max_repeats = np.zeros(len(counts), np.int64)
    np.maximum.at(max_repeats, keys >> 40, key_counts - 1)
    return counts - np.bincount(keys >> 40, minlength=len(counts)), max_repeats
