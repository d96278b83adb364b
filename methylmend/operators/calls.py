"""Validation, deduplication and pooling of per-strand calls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from methylmend.columns import CALL_COLUMNS, CALL_KEY, SAMPLE, SAMPLE_SITE_KEY, SITE_KEY
from methylmend.functions.calls import (
    is_valid_call,
    normalise_chr,
    normalise_strand,
    call_ranking_struct,
)
from methylmend.operators.rivals import aggregate_best_readings
from methylmend.runtime.sizing import broadcast_if_small, estimate_task_count


def filter_valid_calls(calls: DataFrame) -> DataFrame:
    """Return the valid calls, with chromosome and strand normalised."""
    return calls.filter(is_valid_call()).withColumns(
        {
            "chr": normalise_chr(F.col("chr")),
            "strand": normalise_strand(F.col("strand")),
        }
    )


def filter_invalid_calls(calls: DataFrame) -> DataFrame:
    """Return the rows that ``filter_valid_calls`` rejects, unchanged."""
    return calls.filter(~is_valid_call())


def deduplicate_calls(valid_calls: DataFrame, in_ranges: bool = False) -> DataFrame:
    """Keep one call per sample, position and strand, by highest coverage and then methylation.

    Nearly all calls are distinct, so map-side aggregation would hold a task's whole input in
    memory and barely reduce the shuffle. Calls are first repartitioned by site into partitions of
    bounded size. With ``in_ranges``, they are range-partitioned by sample and site instead.
    """
    calls = valid_calls.select(*CALL_KEY, "coverage", "percent_methylated")
    # The partial and final aggregations run in the same task, each with its own hash table.
    n_partitions = 2 * estimate_task_count(calls)
    if in_ranges:
        calls = calls.repartitionByRange(n_partitions, *SAMPLE_SITE_KEY)
    else:
        calls = calls.repartition(n_partitions, *SITE_KEY)
    return (
        aggregate_best_readings(
            calls.withColumn("best", call_ranking_struct()), CALL_KEY, "best"
        )
        .select(*CALL_KEY, (F.col("start_pos") + 1).alias("end_pos"), "best.*")
        .select(*CALL_COLUMNS)
    )


def pool_replicates(
    deduplicated_calls: DataFrame, sample_sheet: DataFrame
) -> DataFrame:
    """Aggregate reads across each specimen's runs, using the specimen as the sample name."""
    specimens = sample_sheet.filter(F.col("specimen").isNotNull()).select(
        SAMPLE, "specimen"
    )
    coverage = F.col("coverage")
    percent = F.col("percent_methylated")
    return (
        deduplicated_calls.filter((coverage > 0) & percent.isNotNull())
        .join(broadcast_if_small(specimens), SAMPLE)
        .groupBy(F.col("specimen").alias(SAMPLE), *SITE_KEY, "end_pos", "strand")
        .agg(
            F.sum(coverage).alias("coverage"),
            (F.sum(coverage * percent) / F.sum(coverage)).alias("percent_methylated"),
        )
    )
