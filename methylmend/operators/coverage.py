"""Coverage ceilings and measurement quality checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from methylmend.columns import SAMPLE
from methylmend.options import ImputeOptions
from methylmend.runtime.sizing import prepare_lookup_with_count

TRUSTED, UNMEASURED = "trusted", "unmeasured"


def coverage_histogram(measurements: DataFrame, *aggregates: Column) -> DataFrame:
    """Build a per-sample histogram of total coverage for computing exact quantiles.

    ``n`` counts the sites with a given coverage, ``n_below`` those with lower coverage, and
    ``n_sites`` is the sample's total. Coverage has low cardinality, so map-side aggregation leaves
    each task with a few hundred rows per sample to shuffle. The sites themselves are never sorted.
    """
    return _with_cumulative_counts(count_coverages(measurements, *aggregates))


def count_coverages(measurements: DataFrame, *aggregates: Column) -> DataFrame:
    """Count rows as ``n`` per sample and non-null total coverage."""
    with_coverage = measurements.filter(F.col("total_coverage").isNotNull())
    return with_coverage.groupBy(SAMPLE, "total_coverage").agg(
        F.count("*").alias("n"), *aggregates
    )


def _with_cumulative_counts(counts: DataFrame) -> DataFrame:
    sample_window = Window.partitionBy(SAMPLE)
    n_below = F.sum("n").over(sample_window.orderBy("total_coverage")) - F.col("n")
    return counts.withColumns(
        {"n_below": n_below, "n_sites": F.sum("n").over(sample_window)}
    )


def contains_index(index: Column) -> Column:
    """Check whether a histogram row contains the site at zero-based ``index`` in coverage order."""
    return (F.col("n_below") <= index) & (index < F.col("n_below") + F.col("n"))


def compute_coverage_ceilings(
    measurements: DataFrame, quantile: float = ImputeOptions.ceiling_quantile
) -> DataFrame:
    """Compute each sample's exact coverage quantile at the nearest rank, without interpolation."""
    return compute_ceilings_from_counts(count_coverages(measurements), quantile)


def compute_ceilings_from_counts(counts: DataFrame, quantile: float) -> DataFrame:
    """Like ``compute_coverage_ceilings``, but starting from the output of ``count_coverages``."""
    nearest_rank = F.floor((F.col("n_sites") - 1) * float(quantile) + 0.5)
    return (
        _with_cumulative_counts(counts)
        .filter(contains_index(nearest_rank))
        .select(
            SAMPLE,
            "n_sites",
            F.col("total_coverage").alias("ceiling_coverage"),
            (F.col("n_sites") - F.col("n_below")).alias("n_at_or_above"),
        )
    )


def with_coverage_excess(
    measurements: DataFrame, quantile: float = ImputeOptions.ceiling_quantile
) -> DataFrame:
    """Add ``coverage_excess``: total coverage minus the sample's ceiling.

    The ceiling is computed over all input rows, so filter afterwards. The input is scanned twice.
    """
    return with_excess_over_ceiling(
        measurements, build_ceiling_lookup(measurements, quantile)[0]
    )


def build_ceiling_lookup(
    measurements: DataFrame, quantile: float
) -> tuple[DataFrame, int]:
    """Return the ceiling lookup table for ``with_excess_over_ceiling`` and its sample count."""
    ceilings = compute_coverage_ceilings(measurements, quantile)
    return prepare_lookup_with_count(ceilings.select(SAMPLE, "ceiling_coverage"))


def with_excess_over_ceiling(measurements: DataFrame, ceilings: DataFrame) -> DataFrame:
    return measurements.join(ceilings, SAMPLE, "left").select(
        *measurements.columns,
        (F.col("total_coverage") - F.col("ceiling_coverage")).alias("coverage_excess"),
    )


def measurement_status(min_coverage: int | Column) -> Column:
    """Return the first failed check, or ``trusted``. Null coverage passes both coverage checks."""
    return (
        F.when(F.col("total_coverage") < min_coverage, "low_coverage")
        .when(F.col("coverage_excess") >= 0, "high_coverage")
        .when(F.col("methylation").isNull(), "no_value")
        .otherwise(TRUSTED)
    )


def is_trusted() -> Column:
    return F.col("status") == TRUSTED


def mask_untrusted(measurements: DataFrame) -> DataFrame:
    """Set untrusted methylation values to null, keeping the rows and their strand and coverage."""
    return measurements.withColumn(
        "methylation", F.when(is_trusted(), F.col("methylation"))
    )
