"""A binary linear-chain conditional random field (CRF), vectorised over sequences.

The tokens of all sequences are concatenated into one array, and ``offsets`` marks the sequence starts.
A tag sequence's score is the sum of the emission scores of tokens tagged 1, plus a transition weight
for each pair of adjacent tokens.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_LOG_ODDS = 30.0
_LBFGS_HISTORY_SIZE = 10


class CrfWeights(NamedTuple):
    """Feature weights (index 0 means no feature), a bias and a 2 x 2 transition matrix."""

    features: np.ndarray
    bias: float
    transitions: np.ndarray


def compute_marginals(
    weights: CrfWeights, features: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each token's marginal probability of tag 1. ``features`` has one row of feature ids per template."""
    _, forward, backward = _forward_backward(
        weights, features, _sequence_start_mask(offsets)
    )
    odds = forward * backward
    return odds / (1 + odds)


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    offsets: np.ndarray,
    n_features: int,
    penalty: float,
    iterations: int,
) -> CrfWeights:
    """Fit weights that maximise the conditional likelihood of boolean ``tags``, with an L2 penalty."""
    is_start = _sequence_start_mask(offsets)
    has_previous = ~is_start[1:]
    transition_counts = np.bincount(
        (2 * tags[:-1] + tags[1:])[has_previous], minlength=4
    )

    def unpack(params: np.ndarray) -> CrfWeights:
        return CrfWeights(params[5:], float(params[4]), params[:4].reshape(2, 2))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = unpack(params)
        emissions, forward, backward = _forward_backward(weights, features, is_start)
        transitions = np.exp(weights.transitions)
        left = forward[:-1][has_previous]
        right = (emissions * backward)[1:][has_previous]
        pair_potentials = transitions.reshape(4, 1) * np.stack(
            (np.ones(len(left)), right, left, left * right)
        )
        log_partition = (
            np.log(transitions[0, 0] + transitions[1, 0] * left).sum()
            + np.log1p(forward[np.roll(is_start, -1)]).sum()
        )
        loss = (
            log_partition
            - np.log(emissions[tags]).sum()
            - transition_counts @ params[:4]
            + penalty / 2 * params @ params
        )

        errors = 1 - 1 / (1 + forward * backward) - tags
        feature_grad = sum(np.bincount(row, errors, n_features) for row in features)
        feature_grad[0] = 0
        transition_grad = (pair_potentials / pair_potentials.sum(axis=0)).sum(
            axis=1
        ) - transition_counts
        return (
            loss,
            np.concatenate((transition_grad, [errors.sum()], feature_grad))
            + penalty * params,
        )

    return unpack(_minimise_lbfgs(objective, np.zeros(n_features + 5), iterations))


def _sequence_start_mask(offsets: np.ndarray) -> np.ndarray:
    is_start = np.zeros(offsets[-1] + 1, bool)
    is_start[offsets] = True
    return is_start[:-1]


def _forward_backward(
    weights: CrfWeights, features: np.ndarray, is_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's emission, forward and backward odds of tag 1.

    The forward odds include the token's own emission; the backward odds do not.
    """
    scores = weights.bias + sum(weights.features[row] for row in features)
    emissions = np.exp(np.clip(scores, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    transitions = np.exp(weights.transitions - weights.transitions[0, 0])
    is_end = np.roll(is_start, -1)
    return (
        emissions,
        _propagate_odds(emissions, transitions, is_start),
        _propagate_odds(emissions[::-1], transitions.T, is_end[::-1])[::-1] / emissions,
    )


def _propagate_odds(
    emissions: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    has_previous = ~is_start
    return _solve_recurrence(
        emissions * transitions[1, 1] * has_previous,
        emissions * np.where(is_start, 1, transitions[0, 1]),
        transitions[1, 0] * has_previous,
    )


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve ``x[t] = (a[t] x[t-1] + b[t]) / (c[t] x[t-1] + 1)`` with ``x[0] = b[0]``.

    These maps are closed under composition, so composing adjacent pairs halves the problem size.
    The total work stays linear, with no Python loop over the tokens of a long sequence.
    """
    if len(b) < 2:
        return b
    even = slice(0, len(b) - 1, 2)
    odd = slice(1, None, 2)
    scale = 1 / (c[odd] * b[even] + 1)
    x = np.empty(len(b))
    x[0] = b[0]
    x[odd] = _solve_recurrence(
        (a[odd] * a[even] + b[odd] * c[even]) * scale,
        (a[odd] * b[even] + b[odd]) * scale,
        (c[odd] * a[even] + c[even]) * scale,
    )
    x_prev = x[1:-1:2]
    x[2::2] = (a[2::2] * x_prev + b[2::2]) / (c[2::2] * x_prev + 1)
    return x


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_iterations: int,
) -> np.ndarray:
    """Minimise ``objective`` using L-BFGS with backtracking line search, starting from ``x``.

    The objective must be strictly convex and return its value and gradient.
    """
    value, gradient = objective(x)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iterations):
        if np.abs(gradient).max() < 1e-4:
            break
        direction, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ direction / (delta_x @ delta_grad))
            direction = direction - alphas[-1] * delta_grad
        if history:
            delta_x, delta_grad = history[-1]
            direction *= delta_x @ delta_grad / (delta_grad @ delta_grad)
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas), strict=True):
            direction = (
                direction
                + (alpha - delta_grad @ direction / (delta_x @ delta_grad)) * delta_x
            )

        direction /= max(1, np.abs(direction).max() / 2)
        while (trial := objective(x + direction))[
            0
        ] > value + 1e-4 * gradient @ direction:
            direction /= 2
            if np.abs(direction).max() < 1e-9:
                return x
        history.append((direction, trial[1] - gradient))
        x, (value, gradient) = x + direction, trial
    return x
