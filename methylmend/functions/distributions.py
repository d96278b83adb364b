"""A vectorised implementation of the beta distribution, which Spark SQL does not provide."""

from __future__ import annotations

import math

import numpy as np

_PRECISION = 1e-13
_FIRST_TERMS, _MAX_TERMS = 4, 1 << 16
_BISECTION_STEPS = 40


class Beta:
    """A batch of beta distributions, one per pair of positive shape parameters ``a`` and ``b``."""

    def __init__(self, a: np.ndarray, b: np.ndarray) -> None:
        self._a, self._b = a, b
        self._log_area = _log_gamma(a) + _log_gamma(b) - _log_gamma(a + b)

    def below(self, x: np.ndarray, complement: np.ndarray) -> np.ndarray:
        """Evaluate the CDF at ``x``.

        ``complement`` is 1 - x, passed separately because callers may have a more precise value.
        """
        # The continued fraction converges quickly on only one side of the mean, so use symmetry
        # for the other side.
        reflected = x > (self._a + 1) / (self._a + self._b + 2)
        a = np.where(reflected, self._b, self._a)
        b = np.where(reflected, self._a, self._b)
        x, complement = np.where(reflected, complement, x), np.where(
            reflected, x, complement
        )
        with np.errstate(divide="ignore"):
            prefactor = np.exp(a * np.log(x) + b * np.log(complement) - self._log_area)
        tail = prefactor / (a * _continued_fraction(x, a, b))
        return np.where(reflected, 1 - tail, tail)

    def quantile(self, probability: float) -> np.ndarray:
        """Compute the inverse CDF at ``probability`` by bisection."""
        low = np.zeros(len(self._a))
        for step in range(1, _BISECTION_STEPS + 1):
            mid = low + 0.5**step
            low = np.where(self.below(mid, 1 - mid) <= probability, mid, low)
        return low


def _log_gamma(values: np.ndarray) -> np.ndarray:
    return np.fromiter(map(math.lgamma, values), float, len(values))


def _continued_fraction(x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Evaluate the continued fraction, doubling the number of terms up to ``_MAX_TERMS``.

    Only unconverged elements are recomputed, so one slow case adds no work for the others.
    """
    values = np.zeros(len(x))
    active = np.arange(len(x))
    n_terms = _FIRST_TERMS
    while len(active) and n_terms <= _MAX_TERMS:
        prev = values[active]
        curr = _evaluate_truncated_fraction(x[active], a[active], b[active], n_terms)
        values[active] = curr
        active = active[np.abs(curr - prev) > _PRECISION * np.abs(curr)]
        n_terms = 2 * n_terms
    return values


def _evaluate_truncated_fraction(
    x: np.ndarray, a: np.ndarray, b: np.ndarray, n_terms: int
) -> np.ndarray:
    fraction = np.ones_like(x)
    for m in range(n_terms, 0, -1):
        fraction = 1 + m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)) / fraction
        odd_term = (
            (a + (m - 1))
            * (a + b + (m - 1))
            * x
            / ((a + (2 * m - 2)) * (a + 2 * m - 1))
        )
        fraction = 1 - odd_term / fraction
    return fraction
