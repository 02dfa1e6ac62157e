"""Convert text features to calibrated probabilities with Platt scaling."""

from collections.abc import Sequence

import numpy as np

L2_PENALTY = 0.01
MAX_ITERATIONS = 100


def apply_calibration(features: np.ndarray, weights: Sequence[float]) -> np.ndarray:
    """Apply the logistic function to each row's weighted sum of features."""
    return (1 + np.tanh((features * weights).sum(axis=1) / 2)) / 2


def fit_calibration(features: np.ndarray, is_positive: np.ndarray) -> tuple[float, ...]:
    """Fit logistic regression on smoothed targets using Newton's method with step halving."""
    num_pos = is_positive.sum()
    num_neg = (~is_positive).sum()
    targets = np.where(is_positive, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2))

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + L2_PENALTY * weights @ weights / 2

    weights = np.zeros(features.shape[1])
    for _ in range(MAX_ITERATIONS):
        probs = apply_calibration(features, weights)
        gradient = features.T @ (probs - targets) + L2_PENALTY * weights
        hessian = (features.T * probs * (1 - probs)) @ features + L2_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(weights.tolist())
