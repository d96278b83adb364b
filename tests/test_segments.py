"""Test segmentation against an exhaustive search without pruning."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from methylmend.analysis.segments import (
    SegmentOptions,
    find_optimal_starts,
    segment_values,
)
from methylmend.queries.comparison import methylation_segments
from methylmend.queries.study import Study
from tests.support import rows

VALUES_SCHEMA = "sample_name string, chr string, start_pos bigint, methylation double, imputed boolean"


def min_segmentation_cost(values: np.ndarray, penalty: float = 4000) -> float:
    sums, squares = (np.append(0, np.cumsum(values**power)) for power in (1, 2))
    min_costs = np.zeros(len(values) + 1)
    for stop in range(1, len(min_costs)):
        fitted = (sums[stop] - sums[:stop]) ** 2 / np.arange(stop, 0, -1)
        min_costs[stop] = penalty + np.min(
            min_costs[:stop] + squares[stop] - squares[:stop] - fitted
        )
    return min_costs[-1]


def assert_near_optimal_segments(
    segments_pdf: pd.DataFrame, values_pdf: pd.DataFrame, tolerance: float
) -> None:
    """Assert that segments cover all sites, with correct statistics and near-minimal cost."""
    assert segments_pdf.n_sites.sum() == len(values_pdf)
    segments_by_key = segments_pdf.sort_values("first_pos").groupby(
        ["sample_name", "chr"]
    )
    for key, sites in values_pdf.sort_values("start_pos").groupby(
        ["sample_name", "chr"]
    ):
        segments = segments_by_key.get_group(key)
        sites = sites.assign(run=(sites.start_pos.diff() > 1000).cumsum())
        sites_by_segment = sites.groupby(
            np.repeat(np.arange(len(segments)), segments.n_sites)
        )
        assert (sites_by_segment.run.nunique() == 1).all()
        assert segments.first_pos.tolist() == sites_by_segment.start_pos.min().tolist()
        assert segments.last_pos.tolist() == sites_by_segment.start_pos.max().tolist()
        assert segments.n_imputed.tolist() == sites_by_segment.imputed.sum().tolist()
        levels = sites_by_segment.methylation
        np.testing.assert_allclose(segments.mean_methylation, levels.mean())
        np.testing.assert_allclose(
            segments.cost, 4000 + levels.var(ddof=0) * levels.size()
        )
        min_cost = sum(
            min_segmentation_cost(run.to_numpy())
            for _, run in sites.groupby("run").methylation
        )
        assert segments.cost.sum() <= (1 + tolerance) * min_cost


@given(
    st.lists(st.tuples(st.floats(0, 100), st.integers(1, 4)), min_size=1, max_size=60),
    st.sampled_from([1, 300, 4000]),
)
def test_pruning_preserves_optimal_cost(weighted_means, penalty):
    means, weights = map(np.array, zip(*weighted_means))
    values = np.repeat(means, weights)
    starts = find_optimal_starts(means, weights, penalty)
    segments = np.split(values, [weights[:start].sum() for start in starts[1:]])
    cost = sum(penalty + segment.var() * len(segment) for segment in segments)
    assert cost == pytest.approx(min_segmentation_cost(values, penalty))


def test_long_flat_runs_avoid_quadratic_search():
    noisy = np.random.default_rng(0).normal(80, 3, 30_000)
    values = np.concatenate([noisy, np.full(30_000, 80.1), np.zeros(30_000)])
    assert find_optimal_starts(values, np.ones(len(values), int), 4000) == [0, 60_000]


def test_segments_split_at_change_points_and_large_gaps(frame):
    boundary = 1 << 32
    levels = {-1010: 90.0, -10: 80.0, 0: None, 5: 100.0, 10: 0.0, 20: 10.0, 1021: 5.0}
    values = [
        ("a", "1", boundary + offset, level, offset == -10)
        for offset, level in levels.items()
    ]
    values += [("b", "1", boundary, 50.0, False), ("a", "2", boundary, 90.0, True)]
    assert rows(segment_values(frame(values, VALUES_SCHEMA))) == [
        ("a", "1", boundary - 1010, boundary + 5, 3, 1, 90, 4200),
        ("a", "1", boundary + 10, boundary + 20, 2, 0, 5, 4050),
        ("a", "1", boundary + 1021, boundary + 1021, 1, 0, 5, 4000),
        ("a", "2", boundary, boundary, 1, 1, 90, 4000),
        ("b", "1", boundary, boundary, 1, 0, 50, 4000),
    ]
    assert rows(segment_values(frame([], VALUES_SCHEMA))) == []


def test_multi_chunk_runs_stay_within_tolerance(frame):
    rng = np.random.default_rng(1)
    profiles = {
        "flat": np.full(3000, 70.0),
        "slope": np.linspace(0, 30, 3000),
        "rough": rng.uniform(0, 100, 3000),
        "late step": np.repeat([20.0, 35.0], [1004, 1996]),
    }
    sites = [
        (name, "1", 500 * i, level, i % 3 == 0)
        for name, levels in profiles.items()
        for i, level in enumerate(levels)
    ]
    values_df = frame(sites, VALUES_SCHEMA)
    options = SegmentOptions(tolerance=0.01, chunk_width=250_000)
    segments_pdf = segment_values(values_df, options).toPandas()
    assert_near_optimal_segments(segments_pdf, values_df.toPandas(), options.tolerance)
    assert segments_pdf[segments_pdf.sample_name == "flat"].n_sites.tolist() == [3000]


def test_study_is_segmented_optimally(spark, odd_study):
    values_pdf = Study(spark, odd_study).cohort().values.toPandas()
    assert_near_optimal_segments(
        methylation_segments(spark, odd_study).toPandas(), values_pdf, tolerance=1e-9
    )
