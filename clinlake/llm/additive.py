"""A generalized additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, KDD 2013).

A row's log-odds are a sum of lookup table entries, each indexed by the bins of one feature or a feature pair.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np

from clinlake.llm.ordinal import sigmoid

BINS = 64
_LEARNING_RATE = 0.1
# Added to each leaf's Hessian sum to shrink updates for leaves with few rows.
_LEAF_L2_PENALTY = 2.0

Term = tuple[int, ...]


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model with bin ``edges`` per feature and lookup ``tables`` for each feature and selected pair."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(self.edges, features.T)
            ]
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        bins = self.bins(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[list(term)])]
        return sigmoid(log_odds)


def fit_additive(
    features: np.ndarray, labels: np.ndarray, num_rounds: int, num_pairs: int
) -> AdditiveModel:
    """Fit main effects by boosting, then the ``num_pairs`` pairwise interactions that best explain the residuals."""
    base_rate = (labels.sum() + 0.5) / (len(labels) + 1)
    model = AdditiveModel(
        [_compute_bin_edges(column) for column in features.T],
        float(np.log(base_rate / (1 - base_rate))),
        {},
    )
    if not len(labels):
        return model
    bins = model.bins(features)
    log_odds = np.full(len(labels), model.intercept)

    def flatten_bins(term: Term) -> np.ndarray:
        return np.ravel_multi_index(bins[list(term)], (BINS,) * len(term))

    def fit_tree(flat_bins: np.ndarray, ndim: int) -> tuple[float, np.ndarray]:
        probs = sigmoid(log_odds)
        histograms = (
            np.bincount(flat_bins, weights, BINS**ndim)
            for weights in (labels - probs, probs * (1 - probs))
        )
        return _fit_shallow_tree(
            *(histogram.reshape((BINS,) * ndim) for histogram in histograms)
        )

    def boost(terms: list[Term], num_cycles: int) -> None:
        """Boost terms round-robin with a low learning rate, so correlated terms share an effect regardless of order."""
        flat_bins = {term: flatten_bins(term) for term in terms}
        for _, term in itertools.product(range(num_cycles), terms):
            step = _LEARNING_RATE * fit_tree(flat_bins[term], len(term))[1]
            model.tables[term] = model.tables.get(term, 0) + step
            log_odds[:] += step.ravel()[flat_bins[term]]

    boost([(feature,) for feature in range(len(bins))], num_rounds)
    gains = {
        pair: fit_tree(flatten_bins(pair), 2)[0]
        for pair in itertools.combinations(range(len(bins)), 2)
    }
    boost(sorted(gains, key=gains.get, reverse=True)[:num_pairs], num_rounds // 2)
    return model


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Compute bin edges, half quantile-based and half equal-width, snapped to midpoints between adjacent values."""
    distinct = np.unique(values)
    if len(distinct) < 2:
        return np.zeros(0)
    levels = np.arange(1, BINS // 2) / (BINS // 2)
    candidates = np.concatenate(
        [
            np.quantile(values, levels),
            distinct[0] + levels * (distinct[-1] - distinct[0]),
        ]
    )
    upper_indices = np.unique(
        np.searchsorted(distinct, candidates, "right").clip(1, len(distinct) - 1)
    )
    return (distinct[upper_indices - 1] + distinct[upper_indices]) / 2


def _fit_shallow_tree(
    gradients: np.ndarray, hessians: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit the best tree with one split per histogram axis. Return its gain and a table of Newton steps."""
    leaves = [np.stack([gradients, hessians])]
    for axis in range(1, gradients.ndim + 1):
        left_sums = [leaf.cumsum(axis) for leaf in leaves]
        leaves = left_sums + [sums.take([-1], axis) - sums for sums in left_sums]
    gains = sum(
        gradient**2 / (hessian + _LEAF_L2_PENALTY) for gradient, hessian in leaves
    )
    splits = np.unravel_index(gains.argmax(), gains.shape)
    steps = np.zeros(gradients.shape)
    for leaf in itertools.product(
        *((slice(split + 1), slice(split + 1, None)) for split in splits)
    ):
        steps[leaf] = gradients[leaf].sum() / (hessians[leaf].sum() + _LEAF_L2_PENALTY)
    return gains.max(), steps
