"""Logistic regression on discrete features, with L2 regularization towards a prior tuned by cross-validation.

Spark aggregates the examples to one row per fold and feature vector, and the model is fitted on those rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5
# Candidate ridge penalties. Ties go to the first (strongest), which favours the prior when there is no evidence.
PENALTIES = (100.0, 30.0, 10.0, 3.0, 1.0, 0.3, 0.1)


def fit_logistic(
    examples: DataFrame,
    features: Sequence[Column],
    label: Column,
    group: Column,
    prior: Sequence[float],
) -> list[float]:
    """Fit the model and return the intercept followed by one weight per feature, in the same order as ``prior``.

    ``label`` is a soft label between 0 and 1. Examples with the same ``group`` are assigned to the same fold. Features
    must have low cardinality, because every distinct combination is collected to the driver.
    """
    feature_vector = F.array(F.lit(1.0), *features).alias("pattern")
    grouped = examples.groupBy(
        F.pmod(F.hash(group), F.lit(FOLDS)).alias("fold"), feature_vector
    )
    rows = sorted(grouped.agg(F.sum(label).cast("double"), F.count("*")).collect())
    if not rows:
        return list(prior)
    fold_ids, design_matrix, positives, counts = map(np.array, zip(*rows))

    def fit_subset(mask: np.ndarray, penalty: float) -> np.ndarray:
        return _fit_newton(
            design_matrix[mask],
            positives[mask],
            counts[mask],
            np.array(prior, float),
            penalty,
        )

    def validation_loss(penalty: float) -> float:
        fold_masks = (fold_ids == fold for fold in range(FOLDS))
        return sum(
            _log_loss(
                design_matrix[mask] @ fit_subset(~mask, penalty),
                positives[mask],
                counts[mask],
            )
            for mask in fold_masks
        )

    return fit_subset(fold_ids >= 0, min(PENALTIES, key=validation_loss)).tolist()


def _fit_newton(
    design_matrix: np.ndarray,
    positives: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Minimize the regularized log loss using Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        return (
            _log_loss(design_matrix @ weights, positives, counts)
            + penalty / 2 * np.square(weights - prior).sum()
        )

    weights = prior
    while True:
        probs = 0.5 + 0.5 * np.tanh(0.5 * design_matrix @ weights)
        gradient = design_matrix.T @ (counts * probs - positives) + penalty * (
            weights - prior
        )
        hessian = design_matrix.T * (
            counts * probs * (1 - probs)
        ) @ design_matrix + penalty * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        while not loss(weights - step) < current_loss:
            step /= 2
            if not np.abs(step).max() > 1e-9:
                return weights
        weights = weights - step


def _log_loss(log_odds: np.ndarray, positives: np.ndarray, counts: np.ndarray) -> float:
    return float(counts @ np.logaddexp(0, log_odds) - positives @ log_odds)
