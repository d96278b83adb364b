"""Queries that clean raw calls, align them to sites and find neighbouring sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from methylmend.columns import FEATURES, SAMPLE_SITE_KEY
from methylmend.operators import alignment
from methylmend.operators.calls import (
    deduplicate_calls,
    filter_invalid_calls,
    filter_valid_calls,
)
from methylmend.operators.coverage import compute_coverage_ceilings
from methylmend.queries.study import Output, Study
from methylmend.sources import schemas
from methylmend.sources.bed import parse_archive


def validate_bed_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the BED lines that imputation would drop and return them with the reason."""
    study = Study(spark, data_dir)
    parsed = parse_archive(study.delivered_files(), study.delivered_lines())
    output = Output(spark, output_dir)
    quarantine = output.store(parsed.rejected, "quarantine", schemas.REJECTED_LINES)
    return quarantine.read().select("file_path", "line_no", "reason", "line_text")


def clean_calls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid calls and deduplicate the rest by sample, position and strand."""
    calls = Study(spark, data_dir).calls()
    Output(spark, output_dir).store(
        filter_invalid_calls(calls), "rejected_calls", schemas.CALLS
    )
    return deduplicate_calls(filter_valid_calls(calls))


def merge_strands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the calls on both strands into one coverage-weighted value per sample and site."""
    return Study(spark, data_dir).merged()


def coverage_ceiling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sample's exact 0.999 coverage quantile. Sites at or above it are untrusted."""
    return compute_coverage_ceilings(Study(spark, data_dir).merged())


def eligible_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalogue sites, excluding sex chromosomes and blacklisted positions."""
    study = Study(spark, data_dir)
    return alignment.eligible_sites(study.catalogue(), study.blacklist())


def align_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sample and eligible site, with its measurement and trust status."""
    return Study(spark, data_dir).cohort().aligned


def find_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aligned site with the nearest trusted site on either side, at any distance."""
    gaps = Study(spark, data_dir).cohort().gaps
    return gaps.select(*SAMPLE_SITE_KEY, "methylation", "b_start", "f_start", *FEATURES)
