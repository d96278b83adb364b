"""Approximate aggregations based on fixed-size, mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from methylmend.columns import SAMPLE, SITE_KEY
from methylmend.functions.estimates import value_origin
from methylmend.options import ImputeOptions
from methylmend.runtime.scratch import materialise
from methylmend.runtime.sizing import broadcast_if_small

SKETCH_SCHEMA = "sample_name string, sketch binary"


def estimate_coverage_ceilings(
    merged: DataFrame,
    quantile: float = ImputeOptions.ceiling_quantile,
    rank_error: float = 1e-4,
) -> DataFrame:
    """Estimate each sample's coverage ceiling and count the sites at or above it.

    The ceiling is accurate to within ``rank_error``; the counts are exact.
    """
    coverages = materialise(merged.select(SAMPLE, "total_coverage"))
    approx_ceiling = F.percentile_approx(
        "total_coverage", quantile, int(1 / rank_error)
    )
    ceilings = coverages.groupBy(SAMPLE).agg(approx_ceiling.alias("ceiling_estimate"))
    return (
        coverages.join(broadcast_if_small(ceilings), SAMPLE)
        .groupBy(SAMPLE)
        .agg(
            F.count("*").alias("n_sites"),
            F.max("ceiling_estimate").alias("ceiling_estimate"),
            F.count_if(F.col("total_coverage") >= F.col("ceiling_estimate")).alias(
                "n_at_or_above"
            ),
        )
    )


def sketch_sites(covered_sites: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of each sample's sites (8 KB and about 0.8% error by default)."""
    sketch = F.hll_sketch_agg(F.xxhash64(*SITE_KEY), lg_config_k)
    return covered_sites.groupBy(SAMPLE).agg(sketch.alias("sketch"))


def estimate_covered_sites(sketches: DataFrame, sample_sheet: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct site counts per sample, per tissue and cohort-wide."""
    scopes = F.create_map(
        F.lit("sample"),
        SAMPLE,
        F.lit("tissue"),
        "tissue",
        F.lit("cohort"),
        F.lit("all"),
    )
    return (
        sketches.join(sample_sheet.select(SAMPLE, "tissue"), SAMPLE, "left")
        .select(F.explode(scopes).alias("scope", "scope_name"), "sketch")
        .filter(F.col("scope_name").isNotNull())
        .groupBy("scope", "scope_name")
        .agg(
            F.count("*").alias("n_samples"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("sites_estimate"),
        )
    )


def estimate_percentiles(
    result: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    rank_error: float = 2e-3,
) -> DataFrame:
    """Estimate percentiles per sample and origin (trusted or imputed) to within ``rank_error``."""
    quantiles = [percentile / 100 for percentile in percentiles]
    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), "values")
    return (
        result.filter(F.col("methylation").isNotNull())
        .groupBy(SAMPLE, value_origin().alias("origin"))
        .agg(
            F.count("*").alias("n_sites"),
            F.percentile_approx("methylation", quantiles, int(1 / rank_error)).alias(
                "values"
            ),
        )
        .select("*", F.explode(percentile_map).alias("percent_point", "methylation"))
        .select(SAMPLE, "origin", "percent_point", "n_sites", "methylation")
    )
