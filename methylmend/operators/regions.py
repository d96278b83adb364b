"""Filter and aggregate sites by annotated genomic regions.

Regions may be nested, duplicated or as long as a chromosome, so a range join could produce many
times more rows than there are sites. These operators use a sweep line along each chromosome
instead, so their cost scales with the number of sites plus regions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from methylmend.columns import SAMPLE, SAMPLE_SITE_KEY, SITE_KEY
from methylmend.operators.neighbours import CHROMOSOMES, GENOME
from methylmend.operators.series import SeriesSpec, with_running_max, with_running_sum
from methylmend.runtime.scratch import materialise

_FIXED_POINT_SCALE = float(1 << 23)
_BIN_BITS = [12, 15, 18, 21, 24, 63]


def filter_valid_regions(regions: DataFrame) -> DataFrame:
    """Keep regions that can contain a site and clamp starts to 0. Intervals are [start, end)."""
    return regions.filter(
        F.col("chr").isNotNull()
        & (F.col("end_pos") > F.col("start_pos"))
        & (F.col("end_pos") > 0)
    ).withColumn("start_pos", F.greatest("start_pos", F.lit(0)))


def exclude_regions(
    sites: DataFrame, regions: DataFrame, series: SeriesSpec = CHROMOSOMES
) -> DataFrame:
    """Drop sites inside any region, i.e. those before the running maximum of region ends."""
    with_max_end = _with_max_region_end(sites, regions, series)
    return with_max_end.filter(F.col("start_pos") >= F.col("_covered_to")).select(
        *sites.columns
    )


def filter_to_regions(
    sites: DataFrame, regions: DataFrame, series: SeriesSpec = CHROMOSOMES
) -> DataFrame:
    """Keep sites inside any region. This is the complement of ``exclude_regions``."""
    with_max_end = _with_max_region_end(sites, regions, series)
    return with_max_end.filter(F.col("start_pos") < F.col("_covered_to")).select(
        *sites.columns
    )


def filter_overlapping_spans(
    spans: DataFrame, regions: DataFrame, series: SeriesSpec = CHROMOSOMES
) -> DataFrame:
    """Keep spans whose inclusive range from ``first`` to ``last`` overlaps a region."""
    span_ends = spans.select("chr", F.col("last").alias("start_pos")).distinct()
    with_max_end = _with_max_region_end(span_ends, regions, series).withColumnRenamed(
        "start_pos", "last"
    )
    overlapping = spans.join(with_max_end, ["last", "chr"]).filter(
        F.col("first") < F.col("_covered_to")
    )
    return overlapping.select(*spans.columns)


def widened(regions: DataFrame, margin: int | None) -> DataFrame:
    """Pad valid regions by ``margin`` bases on each side, or to the whole chromosome if None."""
    max_position = F.lit(2**63 - 1)
    margin = max_position if margin is None else F.lit(margin)
    start = F.col("start_pos") - margin
    end = F.coalesce(F.try_add("end_pos", margin), max_position)
    return filter_valid_regions(regions).withColumns(
        {"start_pos": start, "end_pos": end}
    )


def _with_max_region_end(
    sites: DataFrame, regions: DataFrame, series: SeriesSpec
) -> DataFrame:
    """Add the maximum end of the regions starting at or before each site, or 0 if none do."""
    region_starts = (
        filter_valid_regions(regions)
        .groupBy(*SITE_KEY)
        .agg(F.max("end_pos").alias("_region_end"))
    )
    events = sites.unionByName(region_starts, allowMissingColumns=True)
    with_max_end = with_running_max(
        events, series, {"_covered_to": F.col("_region_end")}
    )
    return with_max_end.filter(F.col("_region_end").isNull()).fillna({"_covered_to": 0})


def region_means(
    result: DataFrame, regions: DataFrame, series: SeriesSpec = GENOME
) -> DataFrame:
    """Compute mean methylation per sample and region, with and without imputed values.

    A region's total is the prefix sum at its last base minus the prefix sum before its first. Sums
    use fixed-point integers, so the subtraction is exact regardless of chromosome length.
    """
    site_values = materialise(
        result.select(*SAMPLE_SITE_KEY, "methylation", "imputed").dropna()
    )
    boundaries = materialise(
        join_nearby_samples(filter_valid_regions(regions), site_values)
    ).select(
        "region_id",
        SAMPLE,
        "chr",
        F.stack(
            F.lit(2),
            F.col("start_pos") - 1,
            F.lit(False),
            F.col("end_pos") - 1,
            F.lit(True),
        ).alias("start_pos", "closes"),
    )
    probes = (
        boundaries.select(*SAMPLE_SITE_KEY).distinct().withColumn("_probe", F.lit(True))
    )

    value = F.col("methylation")
    imputed = F.col("imputed")
    terms = {
        "n_sites": F.col("_probe").isNull().cast("bigint"),
        "n_imputed": imputed.cast("bigint"),
        **_to_fixed_point("all", value),
        **_to_fixed_point("trusted", F.when(~imputed, value)),
    }
    prefix_sums = with_running_sum(
        site_values.unionByName(probes, allowMissingColumns=True), series, terms
    )
    signed_sums = {
        name: F.when(F.col("closes"), F.col(name)).otherwise(-F.col(name))
        for name in terms
    }
    n_sites = F.col("n_sites")
    n_trusted = F.col("n_sites") - F.col("n_imputed")
    return (
        prefix_sums.filter("_probe")
        .join(boundaries, SAMPLE_SITE_KEY[::-1])
        .groupBy("region_id", SAMPLE)
        .agg(
            *[
                F.coalesce(F.sum(term), F.lit(0)).alias(name)
                for name, term in signed_sums.items()
            ]
        )
        .filter(n_sites > 0)
        .select(
            "region_id",
            SAMPLE,
            "n_sites",
            "n_imputed",
            (_from_fixed_point("all") / n_sites).alias("mean_methylation"),
            F.try_divide(_from_fixed_point("trusted"), n_trusted).alias("mean_trusted"),
        )
    )


def join_nearby_samples(regions: DataFrame, sample_sites: DataFrame) -> DataFrame:
    """Join each valid region to the samples with a site in it or within roughly its length.

    Each region uses the smallest bin width that is at least its length, so it spans at most two
    bins regardless of its size.
    """
    length = F.col("end_pos") - F.col("start_pos")
    region_bin_bits = F.coalesce(
        *[F.when(F.shiftright(length - 1, bits) == 0, bits) for bits in _BIN_BITS]
    )
    start_bin = F.expr("shiftright(start_pos, bits)")
    end_bin = F.expr("shiftright(end_pos - 1, bits)")
    finest_bin_start = F.shiftleft(
        F.shiftright("start_pos", _BIN_BITS[0]), _BIN_BITS[0]
    )
    sample_bins = (
        sample_sites.select(SAMPLE, "chr", finest_bin_start.alias("start_pos"))
        .distinct()
        .withColumn("bits", F.explode(F.lit(_BIN_BITS)))
        .select(SAMPLE, "chr", "bits", start_bin.alias("bin"))
        .distinct()
    )
    return (
        regions.withColumn("bits", region_bin_bits)
        .withColumn("bin", F.explode(F.sequence(start_bin, end_bin)))
        .join(sample_bins, ["bin", "bits", "chr"])
        .select(SAMPLE, *regions.columns)
        .distinct()
    )


def _to_fixed_point(name: str, percent: Column) -> dict[str, Column]:
    """Encode a percentage to 1e-14 as two integers, with headroom to sum ten billion values."""
    coarse = F.floor(percent * _FIXED_POINT_SCALE)
    return {
        f"{name}_coarse": coarse,
        f"{name}_fine": F.floor(
            (percent * _FIXED_POINT_SCALE - coarse) * _FIXED_POINT_SCALE
        ),
    }


def _from_fixed_point(name: str) -> Column:
    return (
        F.col(f"{name}_coarse") + F.col(f"{name}_fine") / _FIXED_POINT_SCALE
    ) / _FIXED_POINT_SCALE
