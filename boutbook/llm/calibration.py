"""Calibrate probabilities and thresholds from a model's raw scores on held-out rows."""

import numpy as np


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -margins))


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to calibrated log-odds."""
    inputs = np.stack([margins, np.ones(len(margins))], axis=1)
    weights = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(inputs @ weights)
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + np.eye(2)
        weights -= np.linalg.solve(hessian, inputs.T @ (probs - labels) + weights)
    return float(weights[0]), float(weights[1])


def find_precision_threshold(
    scores: np.ndarray, is_correct: np.ndarray, min_precision: float
) -> float:
    """Return the lowest inclusive score threshold that reaches ``min_precision``, or 1 if none does."""
    negated_scores, ranks = np.unique(-scores, return_inverse=True)
    num_accepted, num_correct = (
        np.bincount(ranks, weights).cumsum() for weights in (None, is_correct)
    )
    valid_indices = np.flatnonzero(num_correct >= min_precision * num_accepted)
    return float(-negated_scores[valid_indices[-1]]) if len(valid_indices) else 1.0
