"""A linear support vector machine fitted by dual coordinate descent."""

from __future__ import annotations

import numpy as np


def fit_svm(
    indices: np.ndarray,
    values: np.ndarray,
    bounds: np.ndarray,
    labels: np.ndarray,
    n_features: int,
    cost: float = 1.0,
    max_passes: int = 30,
    tolerance: float = 1e-3,
    seed: int = 0,
) -> np.ndarray:
    """Weights that minimise the hinge loss over sparse rows; labels are +1 or -1.

    Row i has ``values`` at ``indices`` from ``bounds[i]`` to ``bounds[i + 1]``,
    each index once. Every step solves the dual problem exactly for one row and
    updates the weights at that row's features; a pass visits the rows in a new
    random order. Both labels weigh the same in total.
    """
    weights = np.zeros(n_features)
    alphas = np.zeros(len(labels))
    norms = np.add.reduceat(np.append(values, 0.0) ** 2, bounds[:-1]) * (np.diff(bounds) > 0) if len(labels) else alphas
    share = np.array([(labels == sign).sum() for sign in (-1, 1)], float)
    upper = cost * len(labels) / (2 * np.maximum(share, 1))[(labels > 0).astype(int)]
    random = np.random.default_rng(seed)
    for _ in range(max_passes):
        largest = 0.0
        for row in random.permutation(np.flatnonzero(norms > 0)):
            at = slice(bounds[row], bounds[row + 1])
            own, value, label = indices[at], values[at], labels[row]
            gradient = label * (weights[own] @ value) - 1
            alpha = min(max(alphas[row] - gradient / norms[row], 0.0), upper[row])
            if alpha != alphas[row]:
                largest = max(largest, abs(alpha - alphas[row]) * norms[row])
                weights[own] += (alpha - alphas[row]) * label * value
                alphas[row] = alpha
        if largest < tolerance:
            break
    return weights


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift that turn margins into probabilities of label +1, by Newton's method.

    Targets are drawn in slightly from 0 and 1, so that separable margins give
    finite values; the slope is never negative.
    """
    positive = labels > 0
    high, low = (positive.sum() + 1) / (positive.sum() + 2), 1 / ((~positive).sum() + 2)
    target = np.where(positive, high, low)
    slope, shift = 1.0, 0.0
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(slope * margins + shift, -30, 30)))
        weight = np.maximum(p * (1 - p), 1e-6)
        gradient = np.array([((p - target) * margins).sum(), (p - target).sum()])
        hessian = np.array([[(weight * margins**2).sum() + 1e-3, (weight * margins).sum()], [(weight * margins).sum(), weight.sum() + 1e-3]])
        step = np.linalg.solve(hessian, gradient)
        step *= min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        slope, shift = slope - step[0], shift - step[1]
        if np.abs(step).max() < 1e-6:
            break
    return max(slope, 0.0), shift
