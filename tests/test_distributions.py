"""Tests for the beta distribution against known closed-form results."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from methylmend.functions.distributions import Beta


@given(st.integers(1, 200), st.integers(1, 200), st.floats(0, 1))
def test_cdf_matches_binomial_tail_for_integer_shapes(a, b, x):
    n = a + b - 1
    expected = math.fsum(
        math.comb(n, k) * x**k * (1 - x) ** (n - k) for k in range(a, n + 1)
    )
    a, b, x = np.array([[a], [b], [x]], float)
    assert Beta(a, b).below(x, 1 - x) == pytest.approx(expected, abs=1e-10)


@pytest.mark.parametrize("probability", [0.01, 0.05, 0.5, 0.9])
def test_quantiles_when_one_shape_is_one(probability):
    shapes = np.array([1e-12, 0.003, 0.5, 1, 5, 700, 1e7])
    ones = np.ones(7)
    expected_b1 = probability ** (1 / shapes)
    expected_a1 = 1 - (1 - probability) ** (1 / shapes)
    assert Beta(shapes, ones).quantile(probability) == pytest.approx(
        expected_b1, abs=1e-10
    )
    assert Beta(ones, shapes).quantile(probability) == pytest.approx(
        expected_a1, abs=1e-10
    )


def test_quantiles_match_normal_approximation_for_large_shapes():
    a, b = np.array([1e9, 2e8]), np.array([1e9, 6e8])
    mean = a / (a + b)
    z_scores = (Beta(a, b).quantile(0.05) - mean) / np.sqrt(mean * (1 - mean) / (a + b))
    assert z_scores == pytest.approx(NormalDist().inv_cdf(0.05), abs=1e-3)


def test_empty_batch_returns_no_quantiles():
    assert not len(Beta(np.empty(0), np.empty(0)).quantile(0.5))
