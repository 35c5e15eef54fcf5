"""Cumulative-link ordinal regression on sparse features (McCullagh, 1980).

``P(grade <= grades[k]) = sigmoid(thresholds[k] - weights . x)``: all thresholds share one vector of weights.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from clinlake.llm.arrays import row_sums


@dataclass(frozen=True)
class SparseRows:
    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray
    width: int

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return row_sums(weights[self.columns] * self.values, self.bounds)

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns,
            np.repeat(row_weights, np.diff(self.bounds)) * self.values,
            self.width,
        )


@dataclass(frozen=True)
class OrdinalModel:
    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def probabilities(self, features: SparseRows) -> np.ndarray:
        """Return predicted probabilities with one row per sample and one column per grade."""
        cumulative_probs = sigmoid(
            self.thresholds - features.dot(self.weights)[:, None]
        )
        return np.diff(cumulative_probs, axis=1, prepend=0.0, append=1.0)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def fit_ordinal(
    features: SparseRows, labels: np.ndarray, sparsity: float, iterations: int
) -> OrdinalModel:
    """Minimise the negative log-likelihood plus an L1 penalty of strength ``sparsity`` by accelerated proximal gradient.

    The grades are the distinct labels. With a single grade the model always predicts it; with no labels it predicts 0.
    """
    grades, grade_idx, counts = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    if len(grades) < 2:
        return OrdinalModel(
            grades if len(grades) else np.zeros(1, int),
            np.zeros(0),
            np.zeros(features.width),
        )
    n_thresholds = len(grades) - 1
    cumulative_probs = np.cumsum(counts)[:-1] / len(labels)
    params = lookahead = np.concatenate(
        [np.log(cumulative_probs / (1 - cumulative_probs)), np.zeros(features.width)]
    )
    penalties = np.repeat([0.0, sparsity], [n_thresholds, features.width])
    # Diagonal preconditioning: rare features can take much larger steps than frequent features or thresholds.
    scales = 1 / np.concatenate(
        [
            np.full(n_thresholds, len(labels)),
            1 + features.column_sums(np.ones(len(labels))),
        ]
    )

    step_size, momentum_steps = 1.0, 0
    for _ in range(iterations):
        loss, gradient = _loss_and_gradient(
            lookahead, n_thresholds, features, grade_idx
        )
        step_size *= 1.25
        while True:
            candidate = lookahead - step_size * scales * gradient
            candidate = np.sign(candidate) * np.maximum(
                np.abs(candidate) - step_size * scales * penalties, 0
            )
            step = candidate - lookahead
            loss_bound = (
                loss + gradient @ step + (step * step / scales).sum() / (2 * step_size)
            )
            if (
                _is_strictly_increasing(candidate[:n_thresholds])
                and _loss_and_gradient(candidate, n_thresholds, features, grade_idx)[0]
                <= loss_bound + 1e-9
            ):
                break
            step_size /= 2
        momentum_steps = (
            0 if (step / scales) @ (candidate - params) < 0 else momentum_steps + 1
        )
        lookahead = candidate + momentum_steps / (momentum_steps + 3) * (
            candidate - params
        )
        params = candidate
        if not _is_strictly_increasing(lookahead[:n_thresholds]):
            lookahead, momentum_steps = params, 0
    return OrdinalModel(grades, params[:n_thresholds], params[n_thresholds:])


def _is_strictly_increasing(thresholds: np.ndarray) -> bool:
    return bool((np.diff(thresholds) > 1e-9).all())


def _loss_and_gradient(
    params: np.ndarray, n_thresholds: int, features: SparseRows, grade_idx: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the negative log-likelihood and gradient, factoring ``sigmoid(upper) - sigmoid(lower)`` to avoid underflow."""
    edges = np.concatenate([[-np.inf], params[:n_thresholds], [np.inf]])
    scores = features.dot(params[n_thresholds:])
    lower = edges[grade_idx] - scores
    upper = edges[grade_idx + 1] - scores
    gap = -np.expm1(lower - upper)
    loss = (np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap)).sum()
    grad_upper = -sigmoid(-upper) - (1 - gap) / gap
    grad_lower = sigmoid(lower) + (1 - gap) / gap
    grad_edges = np.bincount(grade_idx + 1, grad_upper, len(edges)) + np.bincount(
        grade_idx, grad_lower, len(edges)
    )
    return loss, np.concatenate(
        [grad_edges[1:-1], -features.column_sums(grad_upper + grad_lower)]
    )
