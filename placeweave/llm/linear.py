"""A small logistic model, fitted on a bounded sample."""

from __future__ import annotations

import numpy as np


def logistic_weights(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton's method; ``y`` holds labels or their probabilities.

    The first column of ``x`` is constant and its weight has no penalty.
    Without rows every score is 0.
    """
    weights, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    ridge[0] = 1e-3
    if not len(y):
        weights[0] = -30.0
        return weights
    weights[0] = np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))
    for _ in range(20):
        p = scores(x, weights)
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(ridge), x.T @ (y - p) - ridge * weights)
        weights += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-4:
            break
    return weights


def scores(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The probability of label 1 for every row."""
    return 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
