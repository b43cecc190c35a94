"""Cumulative-link ordinal regression on sparse binary features.

A row's score is the sum of its feature weights. The probability that its level exceeds ``j`` is the logistic function
of the score minus threshold ``j``. Weights are shared across thresholds, and thresholds increase with ``j``.
"""

from collections.abc import Sequence

import numpy as np

_TOLERANCE = 1e-3


def logistic(values: np.ndarray) -> np.ndarray:
    """Return ``1 / (1 + exp(-values))`` without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def fit_ordinal(
    columns: Sequence[np.ndarray],
    levels: np.ndarray,
    l1: float,
    l2: float,
    max_iter: int = 100,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and thresholds that maximise the penalised likelihood, using coordinate-wise Newton steps.

    ``columns`` holds the nonzero row indices of each feature. ``levels`` are zero-based, and every level must occur.
    """
    cum_counts = np.cumsum(np.bincount(levels))[:-1]
    thresholds = np.concatenate(
        ([-np.inf], np.log(cum_counts / (len(levels) - cum_counts)), [np.inf])
    )
    weights = np.zeros(len(columns))
    scores = np.zeros(len(levels))
    row_indices = np.concatenate([np.zeros(0, np.int32), *columns], dtype=np.int32)
    feature_indices = np.repeat(
        np.arange(len(columns)), [len(rows) for rows in columns]
    )
    for _ in range(max_iter):
        prev_params = np.concatenate((weights, thresholds[1:-1]))
        # A zero weight changes only if its absolute gradient exceeds ``l1``, so screen all features at once per pass.
        row_gradients = (
            1
            - logistic(thresholds[levels + 1] - scores)
            - logistic(thresholds[levels] - scores)
        )
        gradients = np.bincount(
            feature_indices, row_gradients[row_indices], len(columns)
        )
        for feature in np.flatnonzero((weights != 0) | (np.abs(gradients) > l1)):
            rows = columns[feature]
            upper = logistic(thresholds[levels[rows] + 1] - scores[rows])
            lower = logistic(thresholds[levels[rows]] - scores[rows])
            gradient = (1 - upper - lower).sum() + l2 * weights[feature]
            hessian = (upper * (1 - upper) + lower * (1 - lower)).sum() + l2
            target = weights[feature] - gradient / hessian
            step = np.clip(
                np.sign(target) * max(abs(target) - l1 / hessian, 0) - weights[feature],
                -1,
                1,
            )
            weights[feature] += step
            scores[rows] += step
        for level in range(1, len(thresholds) - 1):
            thresholds[level] += _threshold_step(
                thresholds[level - 1 : level + 2],
                scores[levels == level - 1],
                scores[levels == level],
            )
        if (
            np.abs(np.concatenate((weights, thresholds[1:-1])) - prev_params).max(
                initial=0
            )
            < _TOLERANCE
        ):
            break
    return weights, thresholds[1:-1]


def _threshold_step(
    thresholds: np.ndarray, scores_below: np.ndarray, scores_above: np.ndarray
) -> float:
    """Return the Newton step for the middle of three thresholds, clipped below half of each gap to preserve order."""
    gaps = np.diff(thresholds)
    gap_grads = np.exp(-gaps) / -np.expm1(-gaps)
    p_below = logistic(thresholds[1] - scores_below)
    p_above = logistic(thresholds[1] - scores_above)
    counts = np.array([len(p_below), len(p_above)])
    gradient = (
        p_above.sum()
        - (1 - p_below).sum()
        + counts[1] * gap_grads[1]
        - counts[0] * gap_grads[0]
    )
    hessian = (
        (p_below * (1 - p_below)).sum()
        + (p_above * (1 - p_above)).sum()
        + counts @ (gap_grads * (1 + gap_grads))
    )
    return np.clip(
        -gradient / max(hessian, 1e-9), -min(gaps[0] / 3, 1), min(gaps[1] / 3, 1)
    )
