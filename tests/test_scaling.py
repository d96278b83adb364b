"""Query plan properties that only matter at scale."""

from __future__ import annotations

import re
from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter

from methylmend.operators import neighbours
from methylmend.operators.regions import join_nearby_samples
from methylmend.queries import (
    comparison,
    comparison_sql,
    interpolation,
    interpolation_sql,
    stages,
)
from methylmend.queries.study import Study
from methylmend.runtime import sizing
from tests.support import assert_same_rows, executed_nodes, get_explain_plan, run_sql


def test_interpolation_avoids_python_udfs_and_partitions_windows_by_tile(
    spark, odd_study
):
    cohort = Study(spark, odd_study).cohort()
    for stage_df in (cohort.interpolated, cohort.training_rows, cohort.scoring_rows):
        plan = get_explain_plan(stage_df)
        window_keys = re.findall(r"windowspecdefinition\((\w+)", plan)
        assert set(window_keys) == {"_tile"}
        assert not re.search("Python|Pandas|Arrow|SinglePartition", plan)


def test_strand_merge_uses_filter_pushdown_partial_aggregation_and_one_shuffle(
    spark, odd_study
):
    plan = get_explain_plan(Study(spark, odd_study).merged())
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1
    assert "partial_max" in plan
    assert "HashAggregate" in plan and "Sort" not in plan and "ObjectHash" not in plan
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(start_pos,0\)", plan)


@pytest.mark.parametrize("samples_per_lane", [256, 4])
def test_imputation_shuffles_calls_at_most_three_times(
    spark, odd_study, conf, monkeypatch, samples_per_lane
):
    """The shuffles pair the strands, partition by tile and partition the output by sample."""
    conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    conf("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(neighbours, "SAMPLES_PER_LANE", samples_per_lane)
    shuffles = []
    original_write = DataFrameWriter.parquet

    def record_shuffles_and_write(writer, *args, **kwargs):
        exchanges = (
            node.text for node in executed_nodes(writer._df) if node.name == "Exchange"
        )
        shuffles.extend(text for text in exchanges if "sample_name" in text)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_shuffles_and_write)
    result_df = interpolation.impute_fast(spark, odd_study)
    assert 2 <= len(shuffles) <= 3
    assert_same_rows(result_df, run_sql(interpolation_sql.IMPUTE_FAST, odd_study))


def test_max_distance_is_respected_when_wider_than_a_tile(
    spark, odd_study, monkeypatch
):
    small_tile_spec = replace(neighbours.GENOME, tile_bits=9)
    monkeypatch.setattr(neighbours, "GENOME", small_tile_spec)
    result_df = interpolation.impute_fast(spark, odd_study)
    assert_same_rows(result_df, run_sql(interpolation_sql.IMPUTE_FAST, odd_study))


def test_distance_gate_does_not_build_sample_site_grid(spark, odd_study):
    assert "_slot" not in get_explain_plan(stages.distance_gate(spark, odd_study))


def test_sparse_sample_joins_only_nearby_regions(spark):
    regions_df = spark.range(20_000).selectExpr(
        "id AS region_id",
        "'1' AS chr",
        "id * 5000 AS start_pos",
        "id * 5000 + 900 AS end_pos",
    )
    sparse_samples_df = spark.range(50).selectExpr(
        "string(id) AS sample_name", "'1' AS chr", "id * 1000000 + 7 AS start_pos"
    )
    assert 50 <= join_nearby_samples(regions_df, sparse_samples_df).count() <= 100


def test_unused_columns_are_pruned(spark, odd_study):
    study = Study(spark, odd_study)
    assert "reason" not in get_explain_plan(study.blacklist())
    assert "cpg_context" not in get_explain_plan(study.catalogue())


def test_lookup_is_broadcast_only_within_row_limit(spark, monkeypatch):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_ROWS", 5)
    large_df = spark.range(100)
    assert "Broadcast" in get_explain_plan(
        large_df.join(sizing.broadcast_if_small(spark.range(5)), "id")
    )
    assert "Broadcast" not in get_explain_plan(
        large_df.join(sizing.broadcast_if_small(spark.range(6)), "id")
    )


@pytest.mark.parametrize("n_rows", [5, 6])
def test_lookup_from_large_input_is_computed_once(spark, monkeypatch, n_rows):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_ROWS", 5)
    monkeypatch.setattr(sizing, "MAX_REREAD_BYTES", 30)
    n_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_computed.add(len(batch))
            yield batch

    lookup_df = sizing.broadcast_if_small(
        spark.range(0, n_rows, 1, 1).mapInArrow(count_rows, "id long")
    )
    joined_df = spark.range(100).join(lookup_df, "id")
    assert joined_df.count() == n_computed.value == n_rows
    assert ("Broadcast" in get_explain_plan(joined_df)) == (n_rows == 5)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (interpolation.impute_fast, interpolation_sql.IMPUTE_FAST),
        (interpolation.impute_fast_unlimited, interpolation_sql.IMPUTE_FAST_UNLIMITED),
        (comparison.methylation_matrix, comparison_sql.METHYLATION_MATRIX),
    ],
    ids=["limited", "unlimited", "matrix"],
)
def test_results_match_sql_without_broadcast_or_coalescing(
    spark, odd_study, conf, monkeypatch, job, sql
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_ROWS", 0)
    conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_same_rows(job(spark, odd_study), run_sql(sql, odd_study))
