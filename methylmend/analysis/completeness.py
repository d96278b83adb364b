"""Per-sample counts of measured, imputable and non-imputable sites.

Non-imputable gaps are counted without generating a row for each: the catalogue's sites are indexed
once, so the number of sites between two positions follows from subtracting their indices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from methylmend.columns import SAMPLE, SAMPLE_SITE_KEY, SITE_KEY
from methylmend.operators.alignment import cross_join_samples
from methylmend.operators.joins import join_sites
from methylmend.operators.neighbours import GENOME
from methylmend.operators.numbering import with_row_index
from methylmend.operators.series import (
    SeriesSpec,
    range_join_grid,
    with_nearest_anchors,
    with_reachable_range,
)


def compute_chromosome_completeness(
    values: DataFrame, sites: DataFrame, samples: DataFrame
) -> DataFrame:
    """Count trusted, imputed and unfilled sites (by reason) per sample and chromosome."""
    indexed_sites = with_row_index(sites.select(*SITE_KEY), SITE_KEY, "site_no")
    is_imputed = F.col("imputed")
    value = F.col("methylation")
    trusted_pos = F.when(~is_imputed, F.col("start_pos"))
    filled_stats = (
        values.groupBy(SAMPLE, "chr")
        .agg(
            F.count_if(~is_imputed).alias("n_trusted"),
            F.count(F.when(is_imputed, value)).alias("n_imputed"),
            F.avg(F.when(~is_imputed, value)).alias("mean_trusted"),
            F.avg(F.when(is_imputed, value)).alias("mean_imputed"),
            F.min(trusted_pos).alias("from_pos"),
            F.max(trusted_pos).alias("to_pos"),
        )
        .join(
            indexed_sites.toDF("chr", "from_pos", "from_no"),
            ["from_pos", "chr"],
            "left",
        )
        .join(indexed_sites.toDF("chr", "to_pos", "to_no"), ["to_pos", "chr"], "left")
        .withColumn("n_enclosed", F.col("to_no") - F.col("from_no") + 1)
    )
    n_eligible = F.col("last_no") - F.col("first_no") + 1
    n_enclosed = F.col("n_enclosed")
    n_filled = F.col("n_trusted") + F.col("n_imputed")
    return (
        _get_chromosome_bounds(indexed_sites, samples)
        .join(filled_stats, [SAMPLE, "chr"], "left")
        .fillna(0, ["n_trusted", "n_imputed", "n_enclosed"])
        .select(
            SAMPLE,
            "chr",
            n_eligible.alias("n_eligible"),
            "n_trusted",
            "n_imputed",
            (n_enclosed - n_filled).alias("n_too_far"),
            (n_eligible - n_enclosed).alias("n_no_neighbour"),
            (n_filled / n_eligible).alias("filled_share"),
            "mean_trusted",
            "mean_imputed",
        )
    )


def find_gap_runs(
    trusted: DataFrame, sites: DataFrame, samples: DataFrame, reach: int
) -> DataFrame:
    """Find runs of consecutive missing sites and count those within ``reach`` of both boundaries.

    A boundary is a trusted site or a sentinel just beyond either end of a chromosome.
    """
    indexed_sites = with_row_index(sites.select(*SITE_KEY), SITE_KEY, "site_no")
    sentinels = F.explode(F.array(F.col("first_no") - 1, F.col("last_no") + 1)).alias(
        "site_no"
    )
    boundaries = join_sites(
        trusted.select(*SAMPLE_SITE_KEY), indexed_sites, "inner", SITE_KEY
    ).unionByName(
        _get_chromosome_bounds(indexed_sites, samples).select(SAMPLE, "chr", sentinels),
        allowMissingColumns=True,
    )
    index_spec = SeriesSpec(GENOME.keys, "site_no", tile_bits=14)
    n_sites = F.col("after.position") - F.col("site_no") - 1
    runs = (
        with_nearest_anchors(
            boundaries, index_spec, F.struct("start_pos"), include_self=False
        )
        .filter(n_sites > 0)
        .select(
            SAMPLE,
            "chr",
            (F.col("site_no") + 1).alias("first_no"),
            (F.col("after.position") - 1).alias("last_no"),
            n_sites.alias("n_sites"),
            F.col("start_pos").alias("b_start"),
            F.col("after.value.start_pos").alias("f_start"),
        )
    )
    imputable_ranges = with_reachable_range(
        runs.dropna(), F.col("b_start"), F.col("f_start"), reach
    )
    imputable_counts = (
        range_join_grid(imputable_ranges, sites.select(*SITE_KEY), GENOME, reach)
        .groupBy("first_no", SAMPLE)
        .agg(F.count("*").alias("n_imputable"))
    )
    positions = indexed_sites.drop("chr")
    return (
        runs.join(positions.toDF("last_pos", "last_no"), "last_no")
        .join(positions.toDF("first_pos", "first_no"), "first_no")
        .join(imputable_counts, ["first_no", SAMPLE], "left")
        .fillna({"n_imputable": 0})
        .select(
            SAMPLE,
            "chr",
            "first_pos",
            "last_pos",
            "n_sites",
            "b_start",
            "f_start",
            "n_imputable",
        )
    )


def _get_chromosome_bounds(indexed_sites: DataFrame, samples: DataFrame) -> DataFrame:
    """Return the first and last site index for each sample and chromosome."""
    bounds = indexed_sites.groupBy("chr").agg(
        F.min("site_no").alias("first_no"), F.max("site_no").alias("last_no")
    )
    return cross_join_samples(bounds, samples, key=["chr"])
