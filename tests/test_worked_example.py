"""Test the imputation pipeline on one small sample against hand-calculated expected values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from methylmend import Cohort, ImputeOptions, impute_with_least_squares
from methylmend.columns import FEATURES
from methylmend.operators.alignment import eligible_sites
from methylmend.operators.coverage import compute_coverage_ceilings
from methylmend.operators.filling import fill_from_predictions
from methylmend.sources import schemas
from tests.support import assert_same_rows, rows

CALLS = [
    ("chr1", 100, "+", 6, 100.0),
    ("chr1", 101, "-", 4, 50.0),
    ("chr1", 130, "+", 12, 90.0),
    ("chr1", 141, "-", 15, 10.0),
    ("chr1", 160, "+", 2, 0.0),
    ("chr1", 161, "-", 3, 100.0),
    ("chr1", 200, "+", 10, 20.0),
    ("chr1", 201, "-", 10, 40.0),
    ("chr1", 300, "+", 10, 100.0),
    ("chr1", 301, "-", 10, 100.0),
    ("chr1", 350, "+", 0, 0.0),
    ("chr1", 351, "-", 0, 0.0),
    ("chr1", 380, "+", 500, 100.0),
    ("chr1", 381, "-", 500, 100.0),
    ("chr1", 400, "+", 15, 60.0),
    ("chr1", 401, "-", 5, 20.0),
    ("chr1", 2400, "+", 8, 0.0),
    ("chr1", 2401, "-", 8, 20.0),
    ("CHR2", 20, "+", 10, 70.0),
    ("CHR2", 21, "-", 10, 70.0),
    ("chr2", 30, ".", 30, 40.0),
    ("chrX", 100, "+", 10, 50.0),
    ("chrX", 101, "-", 10, 50.0),
]
CATALOGUE = {
    "1": [50, 100, 110, 130, 140, 160, 200, 300, 350, 380, 400, 1400, 1402, 2400],
    "2": [10, 20, 30],
    "MT": [5],
    "X": [100],
}


@pytest.fixture(scope="module")
def calls(frame):
    return frame(
        [("s1", c, start, start + 1, *rest) for c, start, *rest in CALLS], schemas.CALLS
    )


@pytest.fixture(scope="module")
def sites(frame):
    records = [
        (c, start, start + 2) for c, starts in CATALOGUE.items() for start in starts
    ]
    return eligible_sites(
        frame(records, schemas.CATALOGUE), frame([("1", 300)], schemas.BLACKLIST)
    )


@pytest.fixture(scope="module")
def cohort(calls, sites):
    return Cohort.from_calls(calls, sites)


def values(df) -> dict:
    return {
        (c, pos): value for c, pos, value in rows(df, "chr", "start_pos", "methylation")
    }


def test_merges_strands_with_coverage_weighted_mean(cohort):
    assert rows(cohort.measurements.drop("sample_name")) == [
        ("1", 100, "+/-", 80, 10),
        ("1", 130, "+", None, 12),
        ("1", 140, "-", None, 15),
        ("1", 160, "+/-", 60, 5),
        ("1", 200, "+/-", 30, 20),
        ("1", 300, "+/-", 100, 20),
        ("1", 380, "+/-", 100, 1000),
        ("1", 400, "+/-", 50, 20),
        ("1", 2400, "+/-", 10, 16),
        ("2", 20, "+/-", 70, 20),
        ("X", 100, "+/-", 50, 20),
    ]
    assert rows(compute_coverage_ceilings(cohort.measurements)) == [("s1", 11, 1000, 1)]


def test_interpolates_within_default_max_distance(cohort):
    assert rows(cohort.interpolated.drop("sample_name", "imputed")) == [
        ("1", 100, 102, "+/-", "s1", 80, 10),
        ("1", 110, 112, None, "imputed", 75, None),
        ("1", 130, 132, "+", "imputed", 65, 12),
        ("1", 140, 142, "-", "imputed", 60, 15),
        ("1", 160, 162, "+/-", "imputed", 50, 5),
        ("1", 200, 202, "+/-", "s1", 30, 20),
        ("1", 350, 352, None, "imputed", 45, None),
        ("1", 380, 382, "+/-", "imputed", 48, 1000),
        ("1", 400, 402, "+/-", "s1", 50, 20),
        ("1", 1400, 1402, None, "imputed", 30, None),
        ("1", 2400, 2402, "+/-", "s1", 10, 16),
        ("2", 20, 22, "+/-", "s1", 70, 20),
    ]


@pytest.mark.parametrize("max_distance", [0, -1])
def test_unlimited_distance_keeps_all_sites(calls, sites, cohort, max_distance):
    unlimited = Cohort.from_calls(
        calls, sites, ImputeOptions(max_distance=max_distance)
    )
    boundary_nulls = dict.fromkeys([("1", 50), ("2", 10), ("2", 30), ("MT", 5)])
    expected = {**values(cohort.interpolated), ("1", 1402): 29.96, **boundary_nulls}
    assert values(unlimited.interpolated) == expected


def test_max_distance_can_exceed_tile_size(calls, sites, cohort):
    long_range = Cohort.from_calls(
        calls, sites, ImputeOptions(max_distance=3_000_000_000)
    )
    assert values(long_range.interpolated) == {
        **values(cohort.interpolated),
        ("1", 1402): 29.96,
    }


def test_keep_single_strand_retains_measured_values(calls, sites):
    options = ImputeOptions(keep_single_strand=True)
    actual = values(Cohort.from_calls(calls, sites, options).interpolated)
    assert [actual["1", start] for start in (110, 130, 140, 160)] == pytest.approx(
        [250 / 3, 90, 10, 50 / 3]
    )


def test_unmerged_minus_strand_calls_do_not_match_catalogue(calls, sites):
    unmerged = Cohort.from_calls(calls, sites, ImputeOptions(collapse=False))
    assert values(unmerged.trusted) == {
        ("1", 130): 90,
        ("1", 200): 20,
        ("1", 400): 60,
        ("2", 20): 70,
        ("2", 30): 40,
    }


def test_training_features_exclude_target_value(cohort):
    assert rows(cohort.training_rows) == [("s1", "1", 200, 30, 100, 200, 80, 50)]


def test_scoring_uses_untrusted_values_as_neighbours(cohort):
    assert rows(cohort.scoring_rows, "start_pos", "methylation", *FEATURES) == [
        (110, None, 10, 50, 80, 60),
        (130, None, 30, 30, 80, 60),
        (140, None, 40, 20, 80, 60),
        (160, 60, 0, 0, 60, 60),
        (350, None, 150, 30, 30, 100),
        (380, 100, 0, 0, 100, 100),
        (1400, None, 1000, 1000, 50, 10),
    ]


def test_unlimited_scoring_rows_are_superset_of_limited_rows(calls, sites, cohort):
    unlimited = Cohort.from_calls(calls, sites, ImputeOptions(max_distance=0))
    assert unlimited.scoring_rows.count() == 12
    assert unlimited.training_rows.count() == 5
    within_limit = unlimited.scoring_rows.filter("b_dist <= 1000 AND f_dist <= 1000")
    assert_same_rows(within_limit, cohort.scoring_rows)


def test_predictions_are_clamped_and_unscored_gaps_stay_null(cohort):
    predictions = cohort.scoring_rows.withColumn(
        "prediction", F.col("start_pos") - 135.0
    )
    result = fill_from_predictions(cohort.aligned, predictions).filter("chr = '1'")
    assert rows(
        result.filter("start_pos <= 350"), "start_pos", "sample_label", "methylation"
    ) == [
        (50, None, None),
        (100, "s1", 80),
        (110, "imputed", 0),
        (130, "imputed", 0),
        (140, "imputed", 5),
        (160, "imputed", 25),
        (200, "s1", 30),
        (350, "imputed", 100),
    ]


def test_insufficient_training_data_keeps_only_trusted_values(cohort):
    result = impute_with_least_squares(cohort)
    assert result.count() == 17
    assert values(result.dropna(subset="methylation")) == values(cohort.trusted)


def test_interpolation_is_invariant_to_row_order_duplicates_and_other_samples(
    calls, sites, cohort
):
    s2_calls = calls.withColumns(
        {"sample_name": F.lit("s2"), "coverage": F.col("coverage") * 3}
    )
    combined_calls = calls.union(s2_calls).union(calls).repartition(5)
    result = Cohort.from_calls(combined_calls, sites).interpolated
    assert_same_rows(result.filter("sample_name = 's1'"), cohort.interpolated)
