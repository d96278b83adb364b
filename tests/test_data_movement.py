"""Tests for shuffle counts, materialisation and per-task memory usage."""

from __future__ import annotations

import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from methylmend import Cohort, ImputeOptions, SearchOptions, impute_with_least_squares
from methylmend.analysis import deconvolution
from methylmend.columns import SAMPLE_SITE_KEY, SITE_KEY
from methylmend.models import fitting, scoring
from methylmend.models.cells import FILLED_FEATURES
from methylmend.models.least_absolute import fit_blend_weights
from methylmend.operators.alignment import mark_eligible
from methylmend.operators.calls import deduplicate_calls
from methylmend.operators.neighbours import with_leave_one_out_neighbours
from methylmend.operators.revisions import (
    select_blacklist_changes,
    mark_blacklist_changes,
)
from methylmend.operators.strands import to_unmerged_measurements, split_strands
from methylmend.plans.cohort import build_measurements
from methylmend.plans.updates import CallStore
from methylmend.runtime import sizing
from methylmend.runtime.scratch import materialise
from methylmend.sources import schemas
from methylmend.sources.bed_export import with_progress
from methylmend.sources.text_files import sort_by_file
from tests.support import (
    assert_same_rows,
    executed_nodes,
    get_explain_plan,
    make_revision,
    rows,
    site_calls,
)

TILE_BOUNDARY = 1 << 18
# (start position, reads per strand, percent methylated). The third site is not in the catalogue,
# and the last only sets the coverage ceiling.
LEVELS = [
    (TILE_BOUNDARY - 30, 10, 10.0),
    (TILE_BOUNDARY - 10, 2, 80.0),
    (TILE_BOUNDARY - 5, 10, 99.0),
    (TILE_BOUNDARY + 20, 10, 60.0),
    (5 * TILE_BOUNDARY, 10, 30.0),
    (9 * TILE_BOUNDARY, 99, 0.0),
]
STARTS = [*range(TILE_BOUNDARY - 40, TILE_BOUNDARY + 40, 10), 5 * TILE_BOUNDARY]


@pytest.fixture(autouse=True)
def default_joins(conf):
    """Make Spark plan joins as it would for large tables, without the recommended settings."""
    conf("spark.sql.requireAllClusterKeysForCoPartition", "true")
    conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    conf("spark.sql.adaptive.enabled", "false")


@pytest.fixture(scope="module")
def calls(frame):
    data = [call for level in LEVELS for call in site_calls("s", "1", *level)]
    return materialise(frame(data, schemas.CALLS).coalesce(1))


@pytest.fixture(scope="module")
def sites(frame):
    return frame([("1", pos, pos + 2) for pos in STARTS], schemas.CATALOGUE)


@pytest.fixture(scope="module")
def cohort(calls, sites):
    return Cohort.from_calls(calls, sites)


def count_shuffles(df, column: str) -> int:
    """Count the shuffles whose input contains ``column`` or is derived from it."""
    nodes = executed_nodes(df.select("*"))
    return sum(node.name == "Exchange" and f"{column}#" in node.text for node in nodes)


def test_interpolation_shuffles_once_without_recommended_settings(cohort):
    assert count_shuffles(cohort.interpolated, "methylation") == 1


def test_revisions_add_no_shuffle_of_stored_calls(spark, frame, calls, sites, tmp_path):
    store = CallStore(spark, str(tmp_path))
    store.loaded.append(calls)
    revisions = [
        make_revision(1, "s", TILE_BOUNDARY - 30, day=2, coverage=None),
        make_revision(2, "s", TILE_BOUNDARY - 30, day=1, coverage=7),
        make_revision(3, "s", TILE_BOUNDARY - 29, day=1, coverage=None, strand="-"),
        make_revision(4, "s", TILE_BOUNDARY + 21, day=1, coverage=1, strand="-"),
        make_revision(5, "new", TILE_BOUNDARY, day=1, coverage=3),
    ]
    store.revisions.append(
        frame(revisions, schemas.REVISIONS).selectExpr("*", "1L AS merge_no")
    )
    merged = store.cohort(sites).measurements
    # One shuffle for the calls and one for the revisions.
    assert count_shuffles(merged, "percent_methylated") == 2
    assert_same_rows(merged, build_measurements(store.read()))


def test_join_with_stored_result_does_not_reshuffle_new_result(frame, cohort):
    stored_keys = [("s", "1", pos) for pos in STARTS]
    stored = frame(stored_keys, "sample_name string, chr string, start_pos long")
    old, new = cohort.beside_interpolated(stored)
    joined = old.join(new, [*SAMPLE_SITE_KEY, sizing.PARTITION_ID], "full")
    assert count_shuffles(joined, "methylation") == 1
    assert rows(joined, "start_pos", "methylation") == [
        *zip(STARTS, [None, 10, 20, 30, 40, 50, 60, None, 30])
    ]


def test_training_rows_without_distance_limit_are_not_materialised(calls, sites):
    unlimited = Cohort.from_calls(calls, sites, ImputeOptions(max_distance=0))
    training = unlimited.training_rows
    assert set(training.inputFiles()) == set(unlimited.trusted.inputFiles())
    expected = with_leave_one_out_neighbours(unlimited.trusted, None)
    assert_same_rows(training, expected.select(*training.columns))


def measure_peak_bytes(func) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_blending_does_not_copy_member_predictions():
    predictions = np.random.default_rng(0).uniform(0, 100, (40, 100_000))
    fit_args = (
        predictions,
        3 + 0.25 * predictions[0] + 0.75 * predictions[39],
        np.ones(100_000),
    )
    assert (
        measure_peak_bytes(lambda: fit_blend_weights(*fit_args))
        < predictions.nbytes / 2
    )
    assert fit_blend_weights(*fit_args) == pytest.approx(
        [3, 0.25, *[0] * 38, 0.75], abs=1e-6
    )


@pytest.fixture(scope="module")
def models(frame):
    stump = {"features": [2], "thresholds": [0], "leaves": [0.0, 5.0]}
    model = (
        "s",
        "made",
        0,
        [1.0] * 4,
        [[50.0]] * 4,
        [1.0, 0.0, 0.0, 1.0, 0.0],
        [stump],
    )
    return frame([model], scoring.MODEL_SCHEMA)


@pytest.fixture(scope="module")
def gaps(frame):
    return frame(
        [(name, "1", pos, 3, 4, 30.0 * pos, 7.0) for pos, name in enumerate("ssst")],
        "sample_name string, chr string, start_pos long, "
        "b_dist long, f_dist long, b_meth double, f_meth double",
    )


def test_small_models_are_broadcast(gaps, models):
    actual = scoring.predict(gaps, models)
    assert count_shuffles(actual, "b_meth") == 0
    assert rows(actual, "start_pos", "prediction") == [(0, 1), (1, 31), (2, 66)]


@pytest.mark.parametrize("max_bytes", [0, 1 << 20])
def test_predict_in_place_preserves_unscored_rows(gaps, models, monkeypatch, max_bytes):
    monkeypatch.setattr(scoring, "MAX_BROADCAST_BYTES", max_bytes)
    pooled = (df.withColumn("pool", F.col("sample_name")) for df in (gaps, models))
    actual = scoring.predict_in_place(*pooled, F.col("start_pos") > 0, "pool")
    assert count_shuffles(actual, "b_meth") == (0 if max_bytes else 1)
    assert rows(actual, "start_pos", "model_id", "prediction") == [
        (0, None, None),
        (1, "made", 31),
        (2, "made", 66),
        (3, None, None),
    ]


def test_refit_reads_individual_columns_without_copying_the_summary():
    sums = dict.fromkeys([*FILLED_FEATURES, "methylation"], [40.0, 80.0, None])
    summary = {"own_fold": [1, 0, 0], "cell": [0, 1, None], "n": [1, 2, None], **sums}
    summary |= {"band": pa.nulls(3, pa.int32()), "moments": [[], [], [1.0] * 21]}
    table = pa.table(summary)
    columns = {name: table[name] for name in summary}
    best_model = pa.Table.from_pylist(
        [{"fold": 0, "offset": 0.0, "parts": [3], "shares": [1.0]}]
    )
    (fit,) = fitting.refit_best_model(
        columns, best_model, SearchOptions(), fitting.BoostedFolds()
    )
    assert fit["trees"][0].leaves.tolist() == [40]


def test_blacklist_is_applied_in_one_shuffle_across_tiles(frame):
    stored = [(-30, 0.0, False), (-10, 80.0, False), (5, 65.0, True), (20, 50.0, False)]
    stored += [(30, 50.0, True), (40, 50.0, False)]
    result = frame(
        [("s", "1", TILE_BOUNDARY + offset, *rest) for offset, *rest in stored],
        "sample_name string, chr string, start_pos long, methylation double, imputed boolean",
    )
    blacklist = frame(
        [("1", TILE_BOUNDARY - 10), ("1", TILE_BOUNDARY + 40), (None, 3)] * 2,
        schemas.BLACKLIST,
    )
    marked = mark_blacklist_changes(result, blacklist, 40)
    assert count_shuffles(marked, "methylation") == 1
    assert rows(
        select_blacklist_changes(marked), "start_pos", "change_type", "new_methylation"
    ) == [
        (TILE_BOUNDARY - 10, "blacklisted", None),
        (TILE_BOUNDARY + 5, "update", 35),
        (TILE_BOUNDARY + 30, "unreachable", None),
        (TILE_BOUNDARY + 40, "blacklisted", None),
    ]


def test_tissue_proportion_fit_aggregates_before_shuffling(frame):
    levels = [[10.0, 90.0], [70.0, 20.0], [0.0, 40.0]]
    proportions = {"a": 0.25, "b": 0.5}
    mixed = [
        (s, w * x + (1 - w) * y, [x, y])
        for x, y in levels
        for s, w in proportions.items()
    ]
    df = frame(mixed, "sample_name string, methylation double, levels array<double>")
    fits = deconvolution._fit_proportions(df.coalesce(2))
    (partial_agg,) = (
        node for node in executed_nodes(fits) if node.name == "MapInArrow"
    )
    assert "Exchange" not in partial_agg.text
    assert rows(fits) == [
        (s, 3, pytest.approx([w, 1 - w])) for s, w in proportions.items()
    ]


def test_trial_predictions_are_not_duplicated_in_memory():
    groups = fitting._GroupAggregates(
        np.zeros((4, 50_000), np.int8), np.ones((6, 50_000))
    )
    trials = [(np.ones(5), [])] * 40
    assert (
        measure_peak_bytes(lambda: groups.predict(trials))
        < 1.5 * groups.predict(trials).nbytes
    )


def test_least_squares_predictions_are_not_joined_back(cohort):
    assert count_shuffles(impute_with_least_squares(cohort), "methylation") == 1


def test_export_derives_partition_ranges_from_the_catalogue(frame):
    site_keys = [(chrom, n << 19) for chrom in ("1", "10", "2") for n in range(9)]
    expected = [(sample, *site_key) for sample in "ab" for site_key in site_keys]
    result = frame(expected[::-1], "sample_name string, chr string, start_pos long")
    annotated = with_progress(result, frame(site_keys, schemas.BLACKLIST))
    ordered = sort_by_file(annotated, "sample_name", ["a", "b"], SITE_KEY)
    assert "rangepartitioning" not in get_explain_plan(ordered)
    assert [
        tuple(row) for row in ordered.select(*SAMPLE_SITE_KEY).collect()
    ] == expected


def test_catalogue_lookup_of_unmerged_calls_reuses_deduplication_shuffle(calls, sites):
    marked = mark_eligible(
        build_measurements(calls, ImputeOptions(collapse=False)), sites
    )
    assert count_shuffles(marked, "percent_methylated") == 1


@pytest.fixture
def large_calls(calls, monkeypatch):
    """Return the calls with the task size limit lowered to at most 1% of their size."""
    monkeypatch.setattr(
        sizing, "MAX_TASK_BYTES", sizing._estimate_input_bytes(calls) // 100
    )
    return calls


def assert_shuffled_into_small_tasks(df) -> None:
    (shuffle,) = (node for node in executed_nodes(df) if node.name == "Exchange")
    assert "Aggregate" not in shuffle.text
    assert int(re.search(r"partitioning\(.*, (\d+)\)", shuffle.text)[1]) >= 100


def test_deduplication_scales_partition_count_with_input_size(large_calls):
    assert_shuffled_into_small_tasks(deduplicate_calls(large_calls))


def test_split_strands_reuses_deduplication_partitions(large_calls):
    assert_shuffled_into_small_tasks(split_strands(deduplicate_calls(large_calls)))


def test_range_deduplication_scales_partition_count_with_input_size(large_calls):
    assert_shuffled_into_small_tasks(deduplicate_calls(large_calls, in_ranges=True))


def test_unmerged_measurements_reuse_deduplication_partitions(large_calls):
    assert_shuffled_into_small_tasks(
        to_unmerged_measurements(deduplicate_calls(large_calls))
    )


def test_scoring_does_not_materialise_its_input(gaps, models):
    assert scoring.predict(gaps, models).inputFiles() == []
    assert scoring.predict(gaps, models.limit(0)).collect() == []


def test_single_pass_produces_aligned_sites_and_scoring_rows(cohort):
    combined = cohort.aligned_for_scoring
    aligned = cohort.aligned
    gaps = cohort.scoring_rows
    assert_same_rows(combined.select(*aligned.columns), aligned)
    assert_same_rows(combined.filter("scored").select(*gaps.columns), gaps)
