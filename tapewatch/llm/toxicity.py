"""k-nearest-neighbour toxicity scoring, with the nearest labelled examples returned as evidence.

Toxicity usually comes from a few words, so cosine similarity over the full vocabulary would match on topic instead.
The TF-IDF vectors are therefore restricted to terms associated with the toxic label. A term is a whole word or a
byte prefix (stem), which lets inflected forms missing from the training data match related words.

Cosine similarity ignores how much of the text matched: one toxic word in a long text can give the same vector as
several in a short one. The k-NN vote is therefore calibrated together with the toxic word count and the text length.
"""

from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.llm.arrays import (
    lengths_to_offsets,
    find_sorted_indices,
    sigmoid,
    value_counts,
)
from tapewatch.llm.batches import compute_idf, share, make_text_udf
from tapewatch.llm.block_max import BlockMaxIndex
from tapewatch.llm.staging import temp_column_name, stage
from tapewatch.llm.training import sample_labelled_docs
from tapewatch.llm.words import TokenizedTexts, bare_words
from tapewatch.primitives.groups import first_per_key
from tapewatch.sources.scratch import scratch_scope

_STEM_BYTES = (4, 7)
_TERMS_PER_WORD = 1 + len(_STEM_BYTES)

# A toxic term needs an odds ratio of at least 6 and a G-test p-value under 1e-6, strict because of multiple testing.
_MIN_ODDS_RATIO = 6.0
_MIN_G_STATISTIC = 23.9

# Weight of a prior "not toxic" vote, which limits the influence of a few low-similarity neighbours.
_UNCERTAINTY_THRESHOLD = 0.25

_FINDINGS_SCHEMA = "evidence array<struct<doc_id: long, label: int, cosine: double>>, n_leaning long, n_words long"


@dataclass(frozen=True)
class TermSpace:
    """Sorted hashes of the selected terms and their inverse document frequencies."""

    terms: np.ndarray
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return L2-normalised TF-IDF vectors in CSR form: text offsets, term indices and weights."""
        return self.weigh(*_find_terms(self.terms, texts), len(texts))

    def weigh(
        self, text_indices: np.ndarray, term_indices: np.ndarray, n_texts: int
    ) -> tuple[np.ndarray, ...]:
        """Build the same output as `vectors` from the text index and term index of each occurrence."""
        packed_keys, counts = value_counts(text_indices << 32 | term_indices)
        text_indices = packed_keys >> 32
        term_indices = packed_keys & 0xFFFFFFFF
        weights = (1 + np.log(counts)) * self.idf[term_indices]
        weights /= np.sqrt(np.bincount(text_indices, weights**2))[text_indices]
        return (
            np.searchsorted(text_indices, np.arange(n_texts + 1)),
            term_indices,
            weights,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The indexed training examples and the linear coefficients that map calibration features to log-odds."""

    space: TermSpace
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    slopes: tuple[float, ...] = (0.0, 0.0, 0.0, 0.0)
    intercept: float = 0.0

    def findings(self, texts: pa.Array) -> pa.Array:
        """Return each text's nearest examples (most similar first), toxic word count and total word count."""
        words = bare_words(texts)
        positions, terms = _find_term_positions(self.space.terms, words)
        offsets, terms, weights = self.space.weigh(
            _positions_to_text_indices(positions, words), terms, len(texts)
        )
        no_matches = np.empty(0, np.int64), np.empty(0)
        matches = [
            (
                self.index.nearest(
                    terms[start:end], weights[start:end], self.neighbours
                )
                if start < end
                else no_matches
            )
            for start, end in pairwise(offsets)
        ]
        rows, cosines = map(np.concatenate, zip(*matches))
        fields = {
            "doc_id": self.doc_ids[rows],
            "label": self.labels[rows],
            "cosine": cosines,
        }
        examples = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        evidence = pa.ListArray.from_arrays(
            lengths_to_offsets([len(rows) for rows, _ in matches]).astype(np.int32),
            examples,
        )
        n_toxic_words = np.bincount(
            _positions_to_text_indices(np.unique(positions), words),
            minlength=len(texts),
        )
        return pa.StructArray.from_arrays(
            [evidence, n_toxic_words, words.counts],
            ["evidence", "n_leaning", "n_words"],
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    neighbours: int = 15,
    max_examples: int = 50_000,
    max_terms: int = 4096,
) -> ToxicityModel:
    """Fit a calibrated k-NN model from `docs(doc_id, text)` and `labels(doc_id, <label>)`.

    Model size is bounded by sampling at most `max_examples` documents, dropping near-duplicates, and selecting at
    most `max_terms` terms. Document frequencies are computed over all `docs`. Calibration uses Platt scaling on
    leave-one-out votes. With no labels, the model scores every text 0.5.
    """
    with scratch_scope():
        sample = sample_labelled_docs(docs, labels, label, max_examples)
        sample = sample.withColumn(
            "family", make_text_udf(_compute_minhash, "long")("text")
        )
        examples = stage(first_per_key(sample, ["label", "family"], ["doc_id"]))

        terms = _select_toxic_terms(examples, max_terms)
        idf = compute_idf(docs, lambda texts: _find_terms(terms, texts), len(terms))
        model = _index_examples(examples, TermSpace(terms, idf), neighbours)

        other_examples = F.filter(
            "findings.evidence", lambda example: example["doc_id"] != F.col("doc_id")
        )
        features = _measures(
            F.col("findings").withField(
                "evidence", F.slice(other_examples, 1, neighbours)
            )
        )
        calibration = (
            examples.withColumn(
                "findings",
                _findings(examples, replace(model, neighbours=neighbours + 1)),
            )
            .withColumns(features)
            .select(*features, "label")
            .toArrow()
            .sort_by([(name, "ascending") for name in (*features, "label")])
        )
    *slopes, intercept = _fit_platt_scaling(
        [calibration[name].to_numpy() for name in features],
        calibration["label"].to_numpy(),
    )
    return replace(model, slopes=tuple(slopes), intercept=intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the whole `text` is toxic, and its supporting `evidence`, without a shuffle.

    A text that is null, empty or contains no model term gets no evidence and the baseline score for zero toxic
    votes. Ties are broken by index order. Each row's score depends only on its own text. Existing `score` and
    `evidence` columns are replaced; all other columns pass through.
    """
    findings_col = temp_column_name()
    features = _measures(F.col(findings_col)).values()
    log_odds = model.intercept + sum(
        slope * feature for slope, feature in zip(model.slopes, features)
    )
    results = {
        "score": 1 / (1 + F.exp(-log_odds)),
        "evidence": F.col(findings_col)["evidence"],
    }
    return (
        docs.withColumn(findings_col, _findings(docs, model))
        .withColumns(results)
        .drop(findings_col)
    )


def _findings(docs: DataFrame, model: ToxicityModel) -> Column:
    shared_model = share(docs.sparkSession, model)
    return make_text_udf(
        lambda texts: shared_model.value.findings(texts), _FINDINGS_SCHEMA
    )("text")


def _measures(findings: Column) -> dict[str, Column]:
    """Return the calibration features. Length only matters relative to toxic words, so it is 0 when there are none."""
    return {
        "share": _weighted_toxic_fraction(findings["evidence"]),
        "log_leaning": F.log1p(findings["n_leaning"]),
        "log_words": F.when(
            findings["n_leaning"] > 0, F.log1p(findings["n_words"])
        ).otherwise(0.0),
        "has_leaning": (findings["n_leaning"] > 0).cast("double"),
    }


def _weighted_toxic_fraction(evidence: Column) -> Column:
    """Return the smoothed fraction of toxic votes, weighting each neighbour by its squared cosine similarity."""
    toxic_weight = F.aggregate(
        evidence,
        F.lit(0.0),
        lambda acc, vote: acc + vote["label"] * vote["cosine"] ** 2,
    )
    return toxic_weight / F.aggregate(
        evidence,
        F.lit(_UNCERTAINTY_THRESHOLD),
        lambda acc, vote: acc + vote["cosine"] ** 2,
    )


def _select_toxic_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    """Return the sorted hashes of the terms most strongly associated with label 1."""
    n_examples, n_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    doc_freq = F.col("holders")
    toxic_with_term = F.col("toxic")
    clean_with_term = doc_freq - toxic_with_term
    toxic_without_term = n_toxic - toxic_with_term
    clean_without_term = n_examples - n_toxic - clean_with_term

    def sum_x_log_x(*counts: Column | int) -> Column:
        return sum(
            F.lit(count) * F.log(F.greatest(F.lit(count), F.lit(1))) for count in counts
        )

    cell_sum = sum_x_log_x(
        toxic_with_term,
        clean_with_term,
        toxic_without_term,
        clean_without_term,
        n_examples,
    )
    marginal_sum = sum_x_log_x(
        doc_freq, n_examples - doc_freq, n_toxic, n_examples - n_toxic
    )
    selected_terms = (
        examples.select(
            "label",
            make_text_udf(_extract_distinct_terms, "array<long>")("text").alias(
                "terms"
            ),
        )
        .select("label", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("holders"), F.sum("label").alias("toxic"))
        .filter(
            toxic_with_term * clean_without_term
            >= _MIN_ODDS_RATIO * clean_with_term * toxic_without_term
        )
        .select("term", (2 * (cell_sum - marginal_sum)).alias("g_statistic"))
        .filter(F.col("g_statistic") >= _MIN_G_STATISTIC)
        .orderBy(F.desc("g_statistic"), "term")
        .limit(max_terms)
    )
    return np.sort(selected_terms.toArrow()["term"].to_numpy())


def _index_examples(
    examples: DataFrame, space: TermSpace, neighbours: int
) -> ToxicityModel:
    def to_sparse_vectors(texts: pa.Array) -> pa.Array:
        offsets, terms, weights = space.vectors(texts)
        entries = pa.StructArray.from_arrays([weights, terms], ["weight", "term"])
        return pa.ListArray.from_arrays(offsets.astype(np.int32), entries)

    vector_udf = make_text_udf(
        to_sparse_vectors, "array<struct<weight: double, term: long>>"
    )
    # Sort so that examples with the same top-weighted term share index blocks, highest weight first.
    indexed = (
        examples.select(
            F.col("doc_id").cast("long"), "label", vector_udf("text").alias("vector")
        )
        .filter(F.size("vector") > 0)
        .withColumn("heaviest", F.array_max("vector"))
        .select("doc_id", "label", "vector", "heaviest.*")
        .toArrow()
        .sort_by(
            [("term", "ascending"), ("weight", "descending"), ("doc_id", "ascending")]
        )
    )
    vectors = indexed["vector"].combine_chunks()
    weights, terms = (field.to_numpy() for field in vectors.flatten().flatten())
    index = BlockMaxIndex(
        vectors.value_parent_indices().to_numpy(), terms, weights, len(space.terms)
    )
    return ToxicityModel(
        space,
        index,
        indexed["doc_id"].to_numpy(),
        indexed["label"].to_numpy(),
        neighbours,
    )


def _fit_platt_scaling(features: list[np.ndarray], labels: np.ndarray) -> list[float]:
    """Fit a logistic regression on smoothed labels with damped Newton steps; return the slopes and the intercept."""
    n_toxic = labels.sum()
    targets = np.where(
        labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (len(labels) - n_toxic + 2)
    )
    inputs = np.column_stack([*features, np.ones(len(labels))])
    coefs = np.zeros(len(features) + 1)
    for _ in range(100):
        predicted = sigmoid(inputs @ coefs)
        hessian = inputs.T @ (
            inputs * (predicted * (1 - predicted))[:, None]
        ) + 1e-6 * np.eye(len(coefs))
        step = np.linalg.solve(hessian, inputs.T @ (targets - predicted))
        coefs += step / max(1, np.abs(step).max())
    return coefs.tolist()


def _hash_words_and_stems(words: TokenizedTexts) -> np.ndarray:
    """Return each word's hash followed by its stem hashes, using 0 where the word is shorter than the stem."""
    stems = (
        words.stems(stem_bytes) * (words.lengths >= stem_bytes)
        for stem_bytes in _STEM_BYTES
    )
    return np.column_stack([words.hashes, *stems]).ravel().view(np.int64)


def _extract_distinct_terms(texts: pa.Array) -> pa.Array:
    words = bare_words(texts)
    terms_by_text = np.split(
        _hash_words_and_stems(words), _TERMS_PER_WORD * words.offsets[1:-1]
    )
    return pa.array(
        [value_counts(terms)[0] for terms in terms_by_text], pa.list_(pa.int64())
    )


def _find_terms(terms: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and term index of each occurrence of any of `terms`."""
    words = bare_words(texts)
    positions, term_indices = _find_term_positions(terms, words)
    return _positions_to_text_indices(positions, words), term_indices


def _find_term_positions(
    terms: np.ndarray, words: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word position and term index of each occurrence of any of `terms`."""
    hashes = _hash_words_and_stems(words)
    # Few words match, so prefilter with a lookup table on the low 16 bits, which is faster than a binary search.
    candidates = np.flatnonzero(np.isin(hashes & 0xFFFF, terms & 0xFFFF, kind="table"))
    term_indices = find_sorted_indices(terms, hashes[candidates])
    return (
        candidates[term_indices >= 0] // _TERMS_PER_WORD,
        term_indices[term_indices >= 0],
    )


def _positions_to_text_indices(
    positions: np.ndarray, words: TokenizedTexts
) -> np.ndarray:
    return np.searchsorted(words.offsets, positions, side="right") - 1


def _compute_minhash(texts: pa.Array) -> pa.Array:
    """Return one MinHash per text. Near-duplicates usually get the same value."""
    hashes, offsets = bare_words(texts).shingles(5)
    return pa.array(
        [
            shingles.min(initial=2**63 - 1)
            for shingles in np.split(hashes.view(np.int64), offsets[1:-1])
        ]
    )
