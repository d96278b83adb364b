"""Alignment of samples to the reference catalogue, which defines the set of sites."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from methylmend.columns import SAMPLE, SAMPLE_SITE_KEY, SITE_KEY
from methylmend.operators.coverage import UNMEASURED
from methylmend.operators.joins import join_sites
from methylmend.runtime.sizing import prepare_lookup_with_count, spread

SEX_CHROMOSOMES = ("X", "Y")


def placed(positions: DataFrame) -> DataFrame:
    """Keep catalogue or blacklist rows with a non-null chromosome and a non-negative start."""
    return positions.filter(F.col("chr").isNotNull() & (F.col("start_pos") >= 0))


def deduplicate_sites(catalogue: DataFrame) -> DataFrame:
    """Return one row per valid catalogue position, keeping the maximum ``end_pos``."""
    return placed(catalogue).groupBy(*SITE_KEY).agg(F.max("end_pos").alias("end_pos"))


def drop_chromosomes(
    sites: DataFrame, chromosomes: Sequence[str] = SEX_CHROMOSOMES
) -> DataFrame:
    """Drop rows whose chromosome name exactly matches one of ``chromosomes``."""
    return sites.filter(~F.col("chr").isin(*chromosomes))


def exclude_blacklist(sites: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Drop rows whose position exactly matches a blacklist entry."""
    return join_sites(
        sites, blacklist.select(*SITE_KEY).distinct(), "left_anti", SITE_KEY
    )


def eligible_sites(
    catalogue: DataFrame,
    blacklist: DataFrame | None = None,
    excluded_chromosomes: Sequence[str] = SEX_CHROMOSOMES,
) -> DataFrame:
    """Return the sites that may appear in a result and serve as neighbours."""
    sites = deduplicate_sites(drop_chromosomes(catalogue, excluded_chromosomes))
    return sites if blacklist is None else exclude_blacklist(sites, blacklist)


def mark_eligible(measurements: DataFrame, sites: DataFrame) -> DataFrame:
    """Add the ``eligible`` flag and, for eligible rows, the catalogue's ``end_pos``."""
    site_lookup = sites.select(*SITE_KEY, "end_pos", F.lit(True).alias("eligible"))
    return join_sites(measurements, site_lookup, "left", SITE_KEY).fillna(
        {"eligible": False}
    )


def cross_join_samples(
    df: DataFrame, samples: DataFrame, key: Sequence[str] = tuple(SITE_KEY)
) -> DataFrame:
    """Cross join ``df`` with ``samples``, for outputs that require every combination.

    The rows are repartitioned by ``key`` and replicated once per hash bucket (``_slot``). Each
    sample hashes to one bucket and is attached by an equi-join. The cost is proportional to the
    output size, and the load stays balanced whether there are ten samples or a million.
    """
    lookup, n_samples = prepare_lookup_with_count(samples)
    n_buckets = max(n_samples, 1)
    return (
        spread(df, *key)
        .withColumn("_slot", F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1))))
        .join(
            lookup.withColumn("_slot", F.pmod(F.hash(SAMPLE), F.lit(n_buckets))),
            "_slot",
        )
        .select(*samples.columns, *df.columns)
    )


def join_catalogue(
    measurements: DataFrame, sites: DataFrame, samples: DataFrame
) -> DataFrame:
    """Return one row per sample and site, with its measurement and status where available."""
    values = measurements.select(
        *SAMPLE_SITE_KEY, "strand", "methylation", "total_coverage", "status"
    )
    sample_sites = cross_join_samples(sites.select(*SITE_KEY, "end_pos"), samples)
    return join_sites(sample_sites, values, "left").fillna({"status": UNMEASURED})
