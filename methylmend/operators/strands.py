"""Aggregate valid calls into one measurement per sample and site."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from methylmend.columns import SAMPLE, SAMPLE_SITE_KEY
from methylmend.functions.calls import MINUS, NO_STRAND, PLUS, call_ranking_struct
from methylmend.functions.strands import (
    BOTH_STRANDS,
    site_start,
    strand_label,
    total_coverage,
    weighted_methylation,
)
from methylmend.operators.rivals import aggregate_best_readings

_STRAND_PRIORITY = [PLUS, MINUS, BOTH_STRANDS, NO_STRAND]


def split_strands(valid_calls: DataFrame) -> DataFrame:
    """Map each call to its site's start position and put its reading in ``plus`` or ``minus``.

    Unstranded calls cannot be mapped to a site and are dropped.
    """
    strand = F.col("strand")
    return valid_calls.filter(strand.isin(PLUS, MINUS)).select(
        SAMPLE,
        "chr",
        site_start(F.col("start_pos"), strand).alias("start_pos"),
        F.when(strand == PLUS, call_ranking_struct()).alias("plus"),
        F.when(strand == MINUS, call_ranking_struct()).alias("minus"),
    )


def pair_strands(strand_readings: DataFrame) -> DataFrame:
    """Return one row per sample and site, with the top-ranked ``plus`` and ``minus`` readings.

    A single aggregation resolves conflicting calls and pairs the strands, with duplicates combined
    before the shuffle. The output is also a valid input, so stored pairs can be updated
    incrementally with new calls.
    """
    return aggregate_best_readings(strand_readings, SAMPLE_SITE_KEY, "plus", "minus")


def drop_uncovered(pairs: DataFrame) -> DataFrame:
    """Keep the sites that have at least one read."""
    return pairs.filter(total_coverage(F.col("plus"), F.col("minus")) > 0)


def merge_pairs(pairs: DataFrame, keep_single_strand: bool = False) -> DataFrame:
    """Merge the paired strand readings of each site with non-zero coverage."""
    plus, minus = F.col("plus"), F.col("minus")
    return drop_uncovered(pairs).select(
        *SAMPLE_SITE_KEY,
        strand_label(plus, minus).alias("strand"),
        weighted_methylation(plus, minus, keep_single_strand).alias("methylation"),
        total_coverage(plus, minus).alias("total_coverage"),
    )


def merge_strands(
    valid_calls: DataFrame, keep_single_strand: bool = False
) -> DataFrame:
    """Return one coverage-weighted measurement per sample and site."""
    return merge_pairs(pair_strands(split_strands(valid_calls)), keep_single_strand)


def covered_sites(valid_calls: DataFrame) -> DataFrame:
    """Return the keys ``merge_strands`` would produce, keeping duplicates to avoid a shuffle."""
    return drop_uncovered(split_strands(valid_calls)).select(*SAMPLE_SITE_KEY)


def to_unmerged_measurements(deduplicated_calls: DataFrame) -> DataFrame:
    """Convert each call to a measurement at its original position, without merging strands."""
    return deduplicated_calls.select(
        *SAMPLE_SITE_KEY,
        "strand",
        F.col("percent_methylated").alias("methylation"),
        F.col("coverage").alias("total_coverage"),
    )


def select_deepest_strand(unmerged: DataFrame) -> DataFrame:
    """Keep the highest-coverage strand per sample and position; ties prefer ``+``, then ``-``.

    Each strand has at most one row per key, so strands are pivoted into separate columns. As long
    as these are numeric, Spark uses a hash aggregate; aggregating whole rows would require a sort.
    """
    value_columns = [
        name for name in unmerged.columns if name not in (*SAMPLE_SITE_KEY, "strand")
    ]
    strand, candidates = F.col("strand"), []
    for rank, label in enumerate(_STRAND_PRIORITY):
        strand_aggs = {
            name: F.max(F.when(strand == label, F.col(name))).alias(name)
            for name in value_columns
        }
        sort_keys = strand_aggs.pop("total_coverage"), F.lit(-rank).alias("preference")
        candidate = F.struct(
            *sort_keys, F.lit(label).alias("strand"), *strand_aggs.values()
        )
        candidates.append(F.when(F.bool_or(strand == label), candidate))
    normalised_strand = F.when(strand.isin(_STRAND_PRIORITY), strand).otherwise(
        NO_STRAND
    )
    return (
        unmerged.withColumn("strand", normalised_strand)
        .groupBy(*SAMPLE_SITE_KEY)
        .agg(F.greatest(*candidates).alias("deepest"))
        .select(*SAMPLE_SITE_KEY, "deepest.*")
        .select(*unmerged.columns)
    )
