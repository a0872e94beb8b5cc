"""Logistic regression on a small feature set, used to calibrate raw scores into probabilities."""

from __future__ import annotations

import numpy as np

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-9
_INTERCEPT_L2_PENALTY = 1e-3


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit a weighted, L2-regularized logistic regression using the damped Newton method.

    Return the intercept followed by one coefficient per feature, or all zeros if the input is empty.
    """
    design = np.column_stack([np.ones(len(features)), features])
    penalty = np.array([_INTERCEPT_L2_PENALTY] + [l2_penalty] * features.shape[1])

    def loss(coefficients: np.ndarray) -> float:
        logits = design @ coefficients
        return (
            weights @ (np.logaddexp(0, logits) - targets * logits)
            + penalty @ coefficients**2 / 2
        )

    params = np.zeros(len(penalty))
    for _ in range(_MAX_ITERATIONS):
        probabilities = sigmoid(design @ params)
        gradient = design.T @ (weights * (probabilities - targets)) + penalty * params
        hessian = (
            design.T * (weights * probabilities * (1 - probabilities))
        ) @ design + np.diag(penalty)
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(params)
        while loss(params - step) > current_loss and np.abs(step).max() > _TOLERANCE:
            step /= 2
        params -= step
        if np.abs(step).max() <= _TOLERANCE:
            break
    return params
