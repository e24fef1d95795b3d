"""A generalized additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, KDD 2013).

A row's log-odds are the intercept plus one value from each term's lookup table. Each table is indexed by the bins of
one or two features. Cyclic boosting fits a shallow tree to each term in turn. The trees are constant within bins,
so each one is added directly to its lookup table rather than stored.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from tapewatch.llm.arrays import sigmoid

Term = tuple[int, ...]

# L2 regularization shrinks the values of leaves with few samples.
_LEAF_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters: bins per feature, number of interaction pairs, boosting cycles and learning rate."""

    bins: int = 32
    pairs: int = 8
    cycles: int = 60
    learning_rate: float = 0.05


@dataclass
class AdditiveModel:
    """A fitted model. `edges` holds each feature's bin edges; `tables` maps one or two feature indices to a table."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        return [
            np.searchsorted(edges, column)
            for edges, column in zip(self.edges, features.T)
        ]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        bin_indices = self.bins(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bin_indices[feature] for feature in term)]
        return sigmoid(log_odds)


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit the main effects by boosting, then the pairwise interactions that best explain the residuals.

    If either class is missing, the model always predicts the smoothed positive rate, which is 0.5 for empty input.
    """
    n_positive = labels.sum()
    intercept = float(np.log((n_positive + 1) / (len(labels) - n_positive + 1)))
    if n_positive in (0, len(labels)):
        return AdditiveModel([], intercept, {})

    model = AdditiveModel(
        [_compute_bin_edges(column, config.bins) for column in features.T],
        intercept,
        {},
    )
    bin_indices = model.bins(features)
    log_odds = np.full(len(labels), intercept)

    def build_histograms(term: Term, probs: np.ndarray) -> np.ndarray:
        """Sum the gradient and negative Hessian of the log-likelihood for each cell of the term's table."""
        shape = [len(model.edges[feature]) + 1 for feature in term]
        cell_indices = np.ravel_multi_index(
            [bin_indices[feature] for feature in term], shape
        )
        derivatives = (labels - probs, probs * (1 - probs))
        return np.stack(
            [
                np.bincount(cell_indices, derivative, np.prod(shape)).reshape(shape)
                for derivative in derivatives
            ]
        )

    def boost(terms: list[Term]) -> None:
        for term in terms * config.cycles:
            histograms = build_histograms(term, sigmoid(log_odds))
            step = config.learning_rate * (
                _fit_single_feature_tree(histograms)
                if len(term) == 1
                else _fit_interaction_tree(histograms)[0]
            )
            model.tables[term] = model.tables.get(term, 0) + step
            log_odds[:] += step[tuple(bin_indices[feature] for feature in term)]

    nonconstant_features = [
        feature for feature, edges in enumerate(model.edges) if len(edges)
    ]
    boost([(feature,) for feature in nonconstant_features])
    main_effect_probs = sigmoid(log_odds)
    ranked_pairs = sorted(
        combinations(nonconstant_features, 2),
        key=lambda pair: -_fit_interaction_tree(
            build_histograms(pair, main_effect_probs)
        )[1],
    )
    boost(ranked_pairs[: config.pairs])
    return model


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Place bin edges midway between adjacent values, at quantiles and in the widest gaps, which quantiles can miss."""
    unique_values = np.unique(values)
    widest_gaps = np.argsort(-np.diff(unique_values), kind="stable")[: n_bins // 4]
    quantiles = np.quantile(
        values, np.linspace(0, 1, n_bins - n_bins // 4 + 1)[1:-1], method="lower"
    )
    lower_indices = np.union1d(np.searchsorted(unique_values, quantiles), widest_gaps)
    lower_indices = lower_indices[lower_indices < len(unique_values) - 1]
    return (unique_values[lower_indices] + unique_values[lower_indices + 1]) / 2


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + _LEAF_L2_PENALTY)


def _leaf_gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] * _leaf_value(sums)


def _fit_single_feature_tree(histograms: np.ndarray, depth: int = 2) -> np.ndarray:
    """Fit a tree of the given depth on one feature and return its leaf value for each bin."""
    cumsums = histograms.cumsum(axis=1)
    if depth == 0 or histograms.shape[1] == 1:
        return np.full(histograms.shape[1], _leaf_value(cumsums[:, -1]))
    split_index = 1 + np.argmax(
        _leaf_gain(cumsums[:, :-1]) + _leaf_gain(cumsums[:, -1:] - cumsums[:, :-1])
    )
    return np.concatenate(
        [
            _fit_single_feature_tree(child, depth - 1)
            for child in np.split(histograms, [split_index], axis=1)
        ]
    )


def _fit_interaction_tree(histograms: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit the best tree with one split on each of two features. Return its leaf value for each cell and its gain."""
    cumsums = histograms.cumsum(axis=1).cumsum(axis=2)
    top_left = cumsums[:, :-1, :-1]
    top = cumsums[:, :-1, -1:]
    left = cumsums[:, -1:, :-1]
    total = cumsums[:, -1:, -1:]
    quadrants = np.stack(
        [top_left, top - top_left, left - top_left, total - top - left + top_left],
        axis=-1,
    )
    gains = _leaf_gain(quadrants).sum(axis=-1)
    split_row, split_col = np.unravel_index(np.argmax(gains), gains.shape)
    rows, cols = np.indices(histograms.shape[1:])
    return (
        _leaf_value(quadrants[:, split_row, split_col])[
            2 * (rows > split_row) + (cols > split_col)
        ],
        gains[split_row, split_col],
    )
