"""Fit and calibrate logistic regression on a sample of bounded size."""

from typing import NamedTuple

import numpy as np

_MAX_ITERATIONS = 50
_CALIBRATION_PENALTY = 1.0


class LinearModel(NamedTuple):
    """Log odds as a linear function of features."""

    weights: np.ndarray
    bias: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return np.einsum("ij,j->i", features, self.weights) + self.bias


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    l2_penalty: float,
    sample_weights: np.ndarray | float = 1.0,
    expected: float = 0.0,
) -> LinearModel:
    """Minimise log loss by damped Newton steps. ``l2_penalty`` shrinks weights toward ``expected``."""
    design_matrix = np.column_stack([features, np.ones(len(features))])
    penalties = np.append(np.full(features.shape[1], l2_penalty), 1e-6)
    prior_mean = np.append(np.full(features.shape[1], expected), 0.0)

    def compute_loss(coefs: np.ndarray) -> float:
        log_odds = design_matrix @ coefs
        log_loss = np.sum(
            sample_weights * (np.logaddexp(0, log_odds) - targets * log_odds)
        )
        return log_loss + penalties @ (coefs - prior_mean) ** 2 / 2

    coefs = np.zeros(design_matrix.shape[1])
    for _ in range(_MAX_ITERATIONS):
        probs = sigmoid(design_matrix @ coefs)
        gradient = design_matrix.T @ (
            sample_weights * (probs - targets)
        ) + penalties * (coefs - prior_mean)
        weighted_design = (
            design_matrix * np.sqrt(sample_weights * probs * (1 - probs))[:, None]
        )
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(penalties), gradient
        )
        prev_loss = compute_loss(coefs)
        while compute_loss(coefs - step) > prev_loss:
            step /= 2
        coefs = coefs - step
        if gradient @ step < 1e-3 * prev_loss:
            break
    return LinearModel(coefs[:-1], float(coefs[-1]))


def fit_calibration(log_odds: np.ndarray, labels: np.ndarray) -> LinearModel:
    """Fit Platt scaling to columns of log odds. With few labels, it stays close to their mean."""
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    return fit_logistic(
        log_odds, targets, _CALIBRATION_PENALTY, expected=1 / log_odds.shape[1]
    )
