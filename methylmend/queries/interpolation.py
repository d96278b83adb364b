"""Imputation jobs based on distance-weighted interpolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from methylmend.columns import RESULT_COLUMNS, SAMPLE
from methylmend.functions.time import hours_since_epoch
from methylmend.operators.calls import (
    deduplicate_calls,
    pool_replicates,
    filter_valid_calls,
)
from methylmend.operators.coverage import with_coverage_excess
from methylmend.operators.filling import fill_regular_grid
from methylmend.operators.regions import exclude_regions
from methylmend.operators.series import SeriesSpec
from methylmend.options import ImputeOptions
from methylmend.plans.cohort import Cohort, build_measurements
from methylmend.plans.regions import impute_regions, read_exported_regions
from methylmend.queries.study import Output, Study
from methylmend.runtime.scratch import materialise
from methylmend.sources import schemas
from methylmend.sources.bed_export import export_samples, summarise_exports


def impute_fast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep trusted values and fill gaps with a trusted neighbour within 1000 bases on each side."""
    return Output(spark, output_dir).publish(
        Study(spark, data_dir).cohort().interpolated
    )


def impute_fast_unlimited(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Interpolate with no distance limit or blacklist, so every sample has every site."""
    cohort = Study(spark, data_dir).cohort(
        ImputeOptions(max_distance=0), use_blacklist=False
    )
    return Output(spark, output_dir).publish(cohort.interpolated)


def impute_fast_uncollapsed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Interpolate without merging strands, for calls that are already merged or unstranded."""
    cohort = Study(spark, data_dir).cohort(ImputeOptions(collapse=False))
    return Output(spark, output_dir).publish(cohort.interpolated)


def impute_fast_single_strand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Interpolate, also treating well-covered sites called on only one strand as trusted."""
    cohort = Study(spark, data_dir).cohort(ImputeOptions(keep_single_strand=True))
    return Output(spark, output_dir).publish(cohort.interpolated)


def impute_prepared_samples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Interpolate stored samples with another catalogue and thresholds, skipping file ingestion."""
    return Output(spark, output_dir).publish(
        Study(spark, data_dir).capture_cohort().interpolated
    )


def impute_region_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate, excluding problem regions as well as blacklisted positions."""
    study = Study(spark, data_dir)
    problem_regions = study.regions().filter(F.col("region_kind") == "problem")
    sites = materialise(exclude_regions(study.sites(), problem_regions))
    return Cohort.from_calls(study.calls(), sites).interpolated.select(*RESULT_COLUMNS)


def impute_pooled_replicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool each specimen's replicates and interpolate them as one higher-coverage sample."""
    study = Study(spark, data_dir)
    pooled = pool_replicates(
        deduplicate_calls(filter_valid_calls(study.calls())), study.sample_sheet()
    )
    result = Cohort(build_measurements(pooled), study.sites(), pooled).interpolated
    return result.select(*RESULT_COLUMNS).withColumnRenamed(SAMPLE, "specimen")


def write_samples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the interpolated cohort as one BED file per sample and return a per-file summary."""
    cohort = Study(spark, data_dir).cohort()
    export_dir = Output(spark, output_dir).path("export")
    export_samples(cohort.interpolated, cohort.samples, export_dir, sites=cohort.sites)
    return summarise_exports(spark, export_dir)


def impute_promoters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the cohort sorted by site, then interpolate the promoters using only nearby sites."""
    study = Study(spark, data_dir)
    prepared = with_coverage_excess(materialise(study.merged()))
    prepared_table = Output(spark, output_dir).store(
        prepared, "samples", schemas.PREPARED, by_site=True
    )
    promoters = study.regions().filter(F.col("region_kind") == "promoter")
    return impute_regions(prepared_table.read(), study.sites(), promoters).select(
        *RESULT_COLUMNS
    )


def fetch_exported_enhancers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the interpolated cohort as compressed files and read the enhancers via the index."""
    study = Study(spark, data_dir)
    export_dir = Output(spark, output_dir).path("export")
    cohort = study.cohort()
    export_samples(cohort.interpolated, cohort.samples, export_dir, compress=True)
    enhancers = study.regions().filter(F.col("region_kind") == "enhancer")
    return read_exported_regions(spark, export_dir, enhancers)


def fill_event_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate gaps in each user's hourly mean event value, from neighbours within 6 hours."""
    events = spark.read.parquet(Study(spark, data_dir).path("events"))
    value = F.col("value").cast("double")
    hour_no = hours_since_epoch(F.col("ts"), events.schema["ts"].dataType).alias(
        "hour_no"
    )
    hourly_means = (
        events.dropna(subset=["user_id", "ts"])
        .filter(F.abs(value) < float("inf"))
        .groupBy(F.col("user_id").cast("bigint"), hour_no)
        .agg(F.avg(value).alias("filled_value"))
    )
    series_spec = SeriesSpec(keys=("user_id",), position="hour_no", tile_bits=12)
    return fill_regular_grid(
        materialise(hourly_means), series_spec, "filled_value", reach=6
    )
