"""Logistic regression on a sample of bounded size."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MAX_NEWTON_STEPS = 25


@dataclass(frozen=True)
class LogisticModel:
    """A linear model of the log-odds."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, features: np.ndarray, targets: np.ndarray, penalty: float = 1.0
    ) -> LogisticModel:
        """Fit by Newton's method with an L2 ``penalty``. Targets may be probabilities; empty input gives zero log-odds."""
        means = (
            features.mean(axis=0, dtype=np.float64)
            if len(features)
            else np.zeros(features.shape[1])
        )
        design = np.column_stack([features - means, np.ones(len(features))])
        penalties = np.append(np.full(features.shape[1], penalty), 1e-3)

        def loss(weights: np.ndarray) -> float:
            margins = design @ weights
            return (
                np.logaddexp(0, margins) - targets * margins
            ).sum() + penalties @ weights**2 / 2

        weights, weighted_design = np.zeros(design.shape[1]), np.empty_like(design)
        for _ in range(MAX_NEWTON_STEPS):
            probs = sigmoid(design @ weights)
            gradient = design.T @ (probs - targets) + penalties * weights
            np.multiply(
                design, np.sqrt(probs * (1 - probs))[:, None], out=weighted_design
            )
            step = np.linalg.solve(
                weighted_design.T @ weighted_design + np.diag(penalties), gradient
            )
            if gradient @ step < 1e-4:
                break
            current_loss = loss(weights)
            while loss(weights - step) > current_loss:
                step /= 2
            weights -= step
        return cls(weights[:-1], weights[-1] - means @ weights[:-1])

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds, summing row by row so each result is independent of the rest of the batch."""
        return (features * self.weights).sum(axis=1) + self.bias

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> LogisticModel:
        """Return a copy of this model calibrated on held-out data using Platt scaling (Platt, 1999)."""
        calibrator = LogisticModel.fit(
            self.log_odds(features)[:, None], smooth_labels(labels), penalty=1e-3
        )
        return LogisticModel(
            self.weights * calibrator.weights[0],
            self.bias * calibrator.weights[0] + calibrator.bias,
        )


def smooth_labels(labels: np.ndarray) -> np.ndarray:
    """Return Laplace-smoothed targets to prevent overconfident fits on small or separable datasets."""
    n_positive = np.count_nonzero(labels)
    return np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (len(labels) - n_positive + 2)
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
