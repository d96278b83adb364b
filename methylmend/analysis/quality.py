"""Pre-imputation quality checks on the calls, the catalogue and the blacklist."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from methylmend.columns import SAMPLE, SAMPLE_SITE_KEY, SITE_KEY
from methylmend.functions.calls import NO_STRAND, is_valid_call
from methylmend.functions.strands import total_coverage, weighted_methylation
from methylmend.operators.alignment import SEX_CHROMOSOMES, mark_eligible, placed
from methylmend.operators.calls import filter_valid_calls
from methylmend.operators.coverage import (
    coverage_histogram,
    contains_index,
    measurement_status,
    with_coverage_excess,
)
from methylmend.operators.strands import drop_uncovered, pair_strands, split_strands
from methylmend.options import ImputeOptions
from methylmend.runtime.scratch import materialise


def compute_sample_qc(calls: DataFrame, min_strand_coverage: int = 5) -> DataFrame:
    """Compute coverage, strand pairing, strand concordance and mean methylation per sample.

    ``strand_difference`` uses only sites with at least ``min_strand_coverage`` reads per strand.
    """
    plus, minus = F.col("plus"), F.col("minus")
    has_min_coverage = (plus["coverage"] >= min_strand_coverage) & (
        minus["coverage"] >= min_strand_coverage
    )
    metrics = {
        "mean_coverage": total_coverage(plus, minus).cast("double"),
        "mean_methylation": weighted_methylation(plus, minus),
        "strand_difference": F.when(
            has_min_coverage,
            F.abs(plus["percent_methylated"] - minus["percent_methylated"]),
        ),
    }
    sites = drop_uncovered(pair_strands(split_strands(filter_valid_calls(calls))))
    histogram = coverage_histogram(
        sites.withColumn("total_coverage", total_coverage(plus, minus)),
        F.count_if(plus.isNotNull() & minus.isNotNull()).alias("n_paired"),
        *[F.sum(value).alias(f"sum_{name}") for name, value in metrics.items()],
        *[F.count(value).alias(f"count_{name}") for name, value in metrics.items()],
    )
    is_median = contains_index(F.expr("n_sites div 2"))
    report = histogram.groupBy(SAMPLE).agg(
        F.sum("n").alias("n_sites"),
        F.sum("n_paired").alias("n_paired"),
        F.max(F.when(is_median, F.col("total_coverage"))).alias("median_coverage"),
        *[
            F.try_divide(F.sum(f"sum_{n}"), F.sum(f"count_{n}")).alias(n)
            for n in metrics
        ],
    )
    return (
        calls.select(SAMPLE)
        .distinct()
        .join(report, SAMPLE, "left")
        .fillna(0, ["n_sites", "n_paired"])
        .select(
            SAMPLE,
            "n_sites",
            "n_paired",
            "mean_coverage",
            "median_coverage",
            "mean_methylation",
            "strand_difference",
        )
    )


def count_call_outcomes(
    calls: DataFrame,
    sites: DataFrame,
    blacklist: DataFrame,
    options: ImputeOptions = ImputeOptions(),
    excluded_chromosomes: Sequence[str] = SEX_CHROMOSOMES,
) -> DataFrame:
    """Count input rows by sample and by their ``outcome`` when strands are merged.

    Each sample's counts sum to its row count in ``calls``. Calls on any of the
    ``excluded_chromosomes`` have the outcome ``sex_chromosome``.
    """
    valid_calls = filter_valid_calls(calls)
    plus, minus = F.col("plus"), F.col("minus")
    paired = pair_strands(split_strands(valid_calls)).select(
        *SAMPLE_SITE_KEY,
        weighted_methylation(plus, minus, options.keep_single_strand).alias(
            "methylation"
        ),
        F.nullifzero(total_coverage(plus, minus)).alias("total_coverage"),
        (plus.isNotNull().cast("int") + minus.isNotNull().cast("int")).alias("n_calls"),
    )
    drop_reason = (
        F.when(F.col("total_coverage").isNull(), "no_reads")
        .when(F.col("chr").isin(*excluded_chromosomes), "sex_chromosome")
        .when(F.col("listed"), "blacklisted")
        .when(~F.col("eligible"), "not_in_catalogue")
    )
    flagged = _flag_blacklisted(mark_eligible(paired, sites), blacklist).select(
        SAMPLE, "methylation", "total_coverage", "n_calls", drop_reason.alias("loss")
    )
    stranded_counts = (
        with_coverage_excess(materialise(flagged), options.ceiling_quantile)
        .groupBy(
            SAMPLE,
            F.coalesce("loss", measurement_status(options.min_cov)).alias("outcome"),
        )
        .agg(F.sum("n_calls").alias("n_rows"))
    )
    unstranded_counts = (
        valid_calls.filter(F.col("strand") == NO_STRAND)
        .groupBy(SAMPLE, F.lit("no_strand").alias("outcome"))
        .agg(F.count_distinct(*SITE_KEY).alias("n_rows"))
    )
    unique_counts = materialise(stranded_counts.unionByName(unstranded_counts))

    # Count duplicates by subtracting the deduplicated rows from all valid rows.
    by_validity = (
        F.when(is_valid_call(), "repeated").otherwise("invalid").alias("outcome")
    )
    totals = calls.groupBy(SAMPLE, by_validity).agg(F.count("*").alias("n_rows"))
    negated_counts = unique_counts.withColumns(
        {"outcome": F.lit("repeated"), "n_rows": -F.col("n_rows")}
    )
    return (
        totals.unionByName(negated_counts)
        .unionByName(unique_counts)
        .groupBy(SAMPLE, "outcome")
        .agg(F.sum("n_rows").alias("n_rows"))
        .filter(F.col("n_rows") > 0)
    )


def audit_catalogue(
    catalogue: DataFrame, blacklist: DataFrame, called: DataFrame
) -> DataFrame:
    """Count each source's positions, and those missing from the catalogue, per chromosome name."""
    sources = {"catalogue": catalogue, "blacklist": blacklist, "called": called}
    tagged = [
        placed(df).select(*SITE_KEY, F.lit(n).alias("source"))
        for n, df in sources.items()
    ]
    per_position = (
        tagged[0]
        .unionByName(tagged[1])
        .unionByName(tagged[2])
        .groupBy(*SITE_KEY)
        .agg(*[F.count_if(F.col("source") == name).alias(name) for name in sources])
    )
    in_catalogue, is_blacklisted, is_called = (F.col(name) > 0 for name in sources)
    return per_position.groupBy("chr").agg(
        F.count_if(in_catalogue).alias("n_sites"),
        F.count_if(F.col("catalogue") > 1).alias("n_repeated_sites"),
        F.count_if(is_blacklisted).alias("n_blacklisted"),
        F.count_if(is_blacklisted & ~in_catalogue).alias("n_blacklisted_unknown"),
        F.count_if(is_called).alias("n_called"),
        F.count_if(is_called & ~in_catalogue).alias("n_called_unknown"),
    )


def find_high_coverage_sites(
    prepared: DataFrame, blacklist: DataFrame, min_samples: int = 3
) -> DataFrame:
    """Find sites that reach the coverage ceiling in a majority of the samples covering them.

    At least ``min_samples`` samples must reach the ceiling.
    """
    n_high = F.col("n_high")
    candidates = (
        prepared.groupBy(*SITE_KEY)
        .agg(
            F.count("*").alias("n_samples"),
            F.count_if(F.col("coverage_excess") >= 0).alias("n_high"),
            F.max("total_coverage").alias("max_coverage"),
        )
        .filter((n_high >= min_samples) & (2 * n_high > F.col("n_samples")))
    )
    return _flag_blacklisted(candidates, blacklist).withColumnRenamed(
        "listed", "already_listed"
    )


def find_recurrent_novel_sites(
    merged: DataFrame,
    catalogue: DataFrame,
    min_cov: int = ImputeOptions.min_cov,
    min_samples: int = 2,
) -> DataFrame:
    """Find uncatalogued sites measured at coverage >= ``min_cov`` in >= ``min_samples`` samples."""
    return (
        merged.filter(
            F.col("methylation").isNotNull() & (F.col("total_coverage") >= min_cov)
        )
        .join(catalogue.select(*SITE_KEY).distinct(), SITE_KEY, "left_anti")
        .groupBy(*SITE_KEY, (F.col("start_pos") + 2).alias("end_pos"))
        .agg(
            F.count("*").alias("n_samples"),
            F.sum("total_coverage").alias("total_coverage"),
            F.avg("methylation").alias("mean_methylation"),
        )
        .filter(F.col("n_samples") >= min_samples)
    )


def _flag_blacklisted(df: DataFrame, blacklist: DataFrame) -> DataFrame:
    blacklisted_sites = (
        blacklist.select(*SITE_KEY).distinct().withColumn("listed", F.lit(True))
    )
    return df.join(blacklisted_sites, SITE_KEY, "left").fillna({"listed": False})
