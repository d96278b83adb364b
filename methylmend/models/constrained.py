"""Constrained least-squares solvers that operate on Gram matrices aggregated by Spark."""

from __future__ import annotations

import numpy as np


def solve_non_negative_weights(gram: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Return the ``w >= 0`` that minimises ``w @ gram @ w - 2 * rhs @ w``.

    Uses the Lawson-Hanson active-set method. Among duplicate columns, only the first gets weight.
    """
    weights = np.zeros(len(rhs))
    tolerance = 1e-13 * np.abs(rhs).max(initial=0)
    for _ in range(10 * len(rhs)):
        free = weights > 0
        neg_gradient = np.where(free, 0, rhs - gram @ weights)
        if neg_gradient.max() <= tolerance:
            break
        free[neg_gradient.argmax()] = True
        while True:
            candidate = np.zeros(len(rhs))
            candidate[free] = np.linalg.lstsq(
                gram[np.ix_(free, free)], rhs[free], rcond=None
            )[0]
            if (candidate >= 0).all():
                break
            # Step towards the candidate until a weight reaches 0, then drop it from the free set.
            infeasible = np.flatnonzero(candidate < 0)
            step_sizes = weights[infeasible] / (weights - candidate)[infeasible]
            weights = np.maximum(weights + step_sizes.min() * (candidate - weights), 0)
            free[infeasible[step_sizes.argmin()]] = False
        weights = candidate
    return weights


def solve_convex_weights(gram: np.ndarray) -> np.ndarray:
    """Return the ``w >= 0`` that minimises ``w @ gram @ w`` subject to ``sum(w) == 1``.

    Replacing the constraint with the penalty ``(sum(w) - 1) ** 2`` only rescales the optimum, so
    normalising recovers the solution.
    """
    scale = gram.diagonal().mean() or 1
    weights = solve_non_negative_weights(gram / scale + 1, np.ones(len(gram)))
    return weights / weights.sum()
