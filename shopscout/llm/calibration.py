"""Platt scaling to convert raw classifier scores into probabilities."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_RIDGE = 1e-3
_NEWTON_STEPS = 100


class Calibration(NamedTuple):
    """A logistic regression model over a small number of raw scores."""

    weights: np.ndarray
    bias: float

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of ``scores``."""
        return _sigmoid((scores * self.weights).sum(axis=1) + self.bias)


def fit_calibration(
    negatives: np.ndarray, positives: np.ndarray, totals: tuple[int, int]
) -> Calibration:
    """Fit the model to scores sampled from each class, reweighted to the population counts in ``totals``.

    If either sample is empty, the model always predicts the smoothed prior of label 1.
    """
    if not len(negatives) or not len(positives):
        return Calibration(
            np.zeros(negatives.shape[1]),
            float(np.log((totals[1] + 1) / (totals[0] + 1))),
        )
    scores = np.concatenate((negatives, positives))
    sample_sizes = np.array([len(negatives), len(positives)])
    mean = scores.mean(axis=0)
    std = scores.std(axis=0) + 1e-9
    design = np.column_stack(((scores - mean) / std, np.ones(len(scores))))
    # Label smoothing keeps the weights finite when the classes are separable.
    targets = np.repeat(
        [1 / (len(negatives) + 2), 1 - 1 / (len(positives) + 2)], sample_sizes
    )
    sample_weights = np.repeat(
        np.array(totals) / sum(totals) * len(scores) / sample_sizes, sample_sizes
    )

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            sample_weights @ (np.logaddexp(0, logits) - targets * logits)
            + _RIDGE / 2 * weights @ weights
        )

    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(design @ weights)
        hessian = (
            design.T * (sample_weights * probs * (1 - probs))
        ) @ design + _RIDGE * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, design.T @ (sample_weights * (probs - targets)) + _RIDGE * weights
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    coefficients = weights[:-1] / std
    return Calibration(coefficients, float(weights[-1] - coefficients @ mean))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
