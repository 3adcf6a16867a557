"""A small logistic regression for feature matrices of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def fit_weights(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights that minimise the logistic loss of ``x @ weights`` for labels ``y`` plus half ``penalty`` times their
    squares, by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + penalty * weights
        curvature = (x * (p * (1 - p))[:, None]).T @ x + (penalty + 1e-9) * np.eye(x.shape[1])
        step = np.linalg.solve(curvature, slope)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def fit_logistic(x: np.ndarray, y: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """A function from feature rows to the probability of label 1. Without rows, every probability is 0."""
    if not len(y):
        return lambda rows: np.zeros(len(rows))
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-9

    def scaled(rows: np.ndarray) -> np.ndarray:
        return np.hstack([np.clip((rows - mean) / spread, -10, 10), np.ones((len(rows), 1))])

    weights = fit_weights(scaled(x), y, penalty=0.1)
    return lambda rows: 1 / (1 + np.exp(-np.clip(scaled(rows) @ weights, -30, 30)))
