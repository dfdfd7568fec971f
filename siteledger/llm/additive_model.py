"""A generalised additive model with pairwise interactions for binary classification.

Based on Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise
Interactions" (2013). Shallow trees are boosted round-robin, one feature at a time, and summed into
a lookup table per feature. Tables are then fitted for the pairs that best explain the residuals.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from siteledger.llm.training import sigmoid

BINS = 64
# Number of adjacent bins merged per feature in a pairwise interaction table.
PAIR_COARSENING_FACTOR = 4
# Added to each leaf's Hessian to shrink the values of small leaves towards zero.
L2_PENALTY = 1.0


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    # Bin edges for each feature.
    edges: list[np.ndarray]
    # Log-odds per bin, keyed by feature or feature pair.
    tables: dict[tuple[int, ...], np.ndarray]

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of features."""
        bins = _bin_features(features, self.edges)
        logits = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            logits += table.ravel()[_cell_indices(bins, term)]
        return sigmoid(logits)


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    rounds: int = 60,
    n_pairs: int = 6,
    learning_rate: float = 0.05,
) -> AdditiveModel:
    """Fit by Newton boosting on the logistic loss. With no training rows, all predictions are 0.5."""
    edges = [_compute_bin_edges(column) for column in features.T]
    bins = _bin_features(features, edges)
    intercept = float(np.log((weights @ labels + 1) / (weights @ (1 - labels) + 1)))
    logits = np.full(len(labels), intercept)
    tables: dict[tuple[int, ...], np.ndarray] = {}

    def fit_tree(term: tuple[int, ...]) -> tuple[float, np.ndarray]:
        probs = sigmoid(logits)
        cells = _cell_indices(bins, term)
        shape = _term_shape(term)
        slope, curvature = (
            np.bincount(cells, weights * values, np.prod(shape)).reshape(shape)
            for values in (labels - probs, probs * (1 - probs))
        )
        return (_fit_interval_tree if len(term) == 1 else _fit_quadrant_tree)(
            slope, curvature
        )

    def boost(terms: list[tuple[int, ...]]) -> None:
        for term in terms * rounds:
            step = learning_rate * fit_tree(term)[1]
            tables[term] = tables.get(term, 0) + step
            logits[:] += step.ravel()[_cell_indices(bins, term)]

    boost([(feature,) for feature in range(len(edges))])
    pairs = combinations(range(len(edges)), 2)
    boost(sorted(pairs, key=lambda pair: -fit_tree(pair)[0])[:n_pairs])
    return AdditiveModel(intercept, edges, tables)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return quantile bin edges, each placed at the midpoint of two adjacent distinct values."""
    distinct = np.unique(values)
    if len(distinct) < 2:
        return distinct[:0]
    quantiles = np.quantile(values, np.arange(1, BINS) / BINS, method="lower")
    lower_indices = np.unique(
        np.searchsorted(distinct, quantiles).clip(max=len(distinct) - 2)
    )
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _bin_features(features: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
    """Return the bin indices for each feature.

    Indices are scaled to the full range so that the bins of low-cardinality features stay distinct
    after coarsening.
    """
    return [
        np.searchsorted(feature_edges, column) * (BINS // (len(feature_edges) + 1))
        for feature_edges, column in zip(edges, features.T, strict=True)
    ]


def _term_shape(term: tuple[int, ...]) -> tuple[int, ...]:
    return (BINS,) if len(term) == 1 else (BINS // PAIR_COARSENING_FACTOR,) * 2


def _cell_indices(bins: list[np.ndarray], term: tuple[int, ...]) -> np.ndarray:
    """Return each row's index into the term's flattened lookup table."""
    if len(term) == 1:
        return bins[term[0]]
    row, column = (bins[feature] // PAIR_COARSENING_FACTOR for feature in term)
    return row * (BINS // PAIR_COARSENING_FACTOR) + column


def _fit_interval_tree(
    slope: np.ndarray, curvature: np.ndarray, depth: int = 2
) -> tuple[float, np.ndarray]:
    """Greedily fit a tree on one feature and return its gain and per-bin values."""
    if depth == 0 or len(slope) == 1:
        leaf_value = slope.sum() / (curvature.sum() + L2_PENALTY)
        return leaf_value * slope.sum(), np.full(len(slope), leaf_value)
    g, h = slope.cumsum(), curvature.cumsum()
    gains = g**2 / (h + L2_PENALTY) + (g[-1] - g) ** 2 / (h[-1] - h + L2_PENALTY)
    split = gains[:-1].argmax() + 1
    left_gain, left_values = _fit_interval_tree(
        slope[:split], curvature[:split], depth - 1
    )
    right_gain, right_values = _fit_interval_tree(
        slope[split:], curvature[split:], depth - 1
    )
    return left_gain + right_gain, np.concatenate([left_values, right_values])


def _fit_quadrant_tree(
    slope: np.ndarray, curvature: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the gain and per-cell values of the best tree splitting each of two features once."""
    g = _quadrant_sums(slope)
    h = _quadrant_sums(curvature) + L2_PENALTY
    gains = (g**2 / h).sum(axis=0)
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    rows, columns = np.indices(gains.shape)
    return gains.max(), (g / h)[2 * (rows > row) + (columns > column), row, column]


def _quadrant_sums(table: np.ndarray) -> np.ndarray:
    """Return the four quadrant sums for a split after each cell."""
    top_left = table.cumsum(axis=0).cumsum(axis=1)
    top = top_left[:, -1:]
    left = top_left[-1:, :]
    total = top_left[-1, -1]
    return np.stack(
        [top_left, top - top_left, left - top_left, total - top - left + top_left]
    )
