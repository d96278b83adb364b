"""Reports on input data quality and sample completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from methylmend.analysis import completeness, quality, sketches
from methylmend.operators.calls import filter_valid_calls
from methylmend.operators.coverage import with_coverage_excess
from methylmend.operators.strands import covered_sites
from methylmend.queries.study import Output, Study
from methylmend.runtime.scratch import materialise


def sample_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report read depth, strand pairing, strand concordance and mean methylation per sample."""
    return quality.compute_sample_qc(Study(spark, data_dir).calls())


def call_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the calls dropped at each stage and the remaining trusted calls, per sample."""
    study = Study(spark, data_dir)
    return quality.count_call_outcomes(study.calls(), study.sites(), study.blacklist())


def catalogue_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare chromosome names and positions across the catalogue, blacklist and samples."""
    study = Study(spark, data_dir)
    called_sites = covered_sites(filter_valid_calls(study.calls()))
    return quality.audit_catalogue(study.catalogue(), study.blacklist(), called_sites)


def propose_blacklist(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write sites with excessive coverage in most samples to the ``proposed_blacklist`` table."""
    study = Study(spark, data_dir)
    output = Output(spark, output_dir)
    prepared = with_coverage_excess(
        materialise(study.merged().drop("strand", "methylation"))
    )
    return output.save(
        quality.find_high_coverage_sites(prepared, study.blacklist()),
        "proposed_blacklist",
    )


def uncatalogued_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sites that are well covered in multiple samples but missing from the catalogue."""
    study = Study(spark, data_dir)
    return quality.find_recurrent_novel_sites(study.merged(), study.catalogue())


def imputation_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise measured, interpolated and still-missing sites per sample and chromosome."""
    cohort = Study(spark, data_dir).cohort()
    return completeness.compute_chromosome_completeness(
        cohort.values, cohort.sites, cohort.samples
    )


def gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive gaps per sample and count the imputable sites in each run."""
    cohort = Study(spark, data_dir).cohort()
    max_distance = cohort.options.max_distance
    return completeness.find_gap_runs(
        cohort.trusted, cohort.sites, cohort.samples, max_distance
    )


def approx_coverage_ceiling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sample's coverage ceiling, and the sites it masks, with a quantile sketch."""
    return sketches.estimate_coverage_ceilings(Study(spark, data_dir).merged())


def approx_covered_sites(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Persist per-sample sketches and estimate distinct sites per sample, tissue and cohort."""
    study = Study(spark, data_dir)
    sample_sketches = sketches.sketch_sites(
        covered_sites(filter_valid_calls(study.calls()))
    )
    sketch_table = Output(spark, output_dir).store(
        sample_sketches, "site_sketches", sketches.SKETCH_SCHEMA
    )
    return sketches.estimate_covered_sites(sketch_table.read(), study.sample_sheet())


def approx_methylation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles per sample, separately for trusted and imputed values."""
    return sketches.estimate_percentiles(Study(spark, data_dir).cohort().values)
