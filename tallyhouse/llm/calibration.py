"""Probability calibration using logistic regression on a piecewise linear expansion of raw features."""

from dataclasses import dataclass

import numpy as np

KNOT_QUANTILES = (0, 0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.7, 0.9, 0.98)
RIDGE_PENALTY = 0.1
NEWTON_STEPS = 30


@dataclass(frozen=True)
class Calibration:
    """Additive log-odds model with one piecewise linear function per feature, constant beyond the outer knots."""

    knots: list[np.ndarray]
    weights: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, positive_rate: float
    ) -> "Calibration":
        """Fit on a sample, then adjust the intercept from the sample's class prior to the true `positive_rate`."""
        if labels.all() or not labels.any():
            return cls([], np.array([_logit(positive_rate)]))
        knots = [
            np.unique(np.quantile(feature, KNOT_QUANTILES)) for feature in features.T
        ]
        design = _piecewise_linear_features(features, knots)
        weights = np.zeros(design.shape[1])
        for _ in range(NEWTON_STEPS):
            probs = _sigmoid(design @ weights)
            hessian = design.T * (
                probs * (1 - probs)
            ) @ design + RIDGE_PENALTY * np.eye(len(weights))
            step = np.linalg.solve(
                hessian, design.T @ (labels - probs) - RIDGE_PENALTY * weights
            )
            weights += step / max(1, np.abs(step).max() / 2)
        weights[0] += _logit(positive_rate) - _logit(labels.mean())
        return cls(knots, weights)

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of `features`."""
        return _sigmoid(
            (_piecewise_linear_features(features, self.knots) * self.weights).sum(
                axis=1
            )
        )


def _piecewise_linear_features(
    features: np.ndarray, knots: list[np.ndarray]
) -> np.ndarray:
    ramps = [
        np.clip((x[:, None] - edges[:-1]) / np.diff(edges), 0, 1) - 0.5
        for x, edges in zip(features.T, knots)
    ]
    return np.column_stack([np.ones(len(features)), *ramps])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _logit(probability: float) -> float:
    return np.log(probability / (1 - probability))
