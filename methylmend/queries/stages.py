"""Intermediate output of each imputation stage, for tracing how a site's value was derived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from methylmend.columns import MERGED_COLUMNS, RESULT_COLUMNS, SAMPLE, SAMPLE_SITE_KEY
from methylmend.functions import calls as call_functions
from methylmend.functions import strands as strand_functions
from methylmend.models.search import ModelSearch
from methylmend.operators import alignment, filling, strands
from methylmend.operators.calls import deduplicate_calls, filter_valid_calls
from methylmend.operators.coverage import mask_untrusted, with_coverage_excess
from methylmend.operators.neighbours import with_leave_one_out_neighbours
from methylmend.plans.modelling import impute_with_least_squares, predict_least_squares
from methylmend.queries.study import Output, Study
from methylmend.runtime.scratch import materialise
from methylmend.sources import schemas
from methylmend.sources.bed import parse_archive
from methylmend.sources.bed_export import recover_names


def tag_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parsed calls with their source file and the sample name derived from its filename."""
    study = Study(spark, data_dir)
    return parse_archive(study.delivered_files(), study.delivered_lines()).calls


def project_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six BED fields used by the pipeline as named, typed columns."""
    return tag_sample(spark, data_dir).drop("file_path", SAMPLE)


def normalise_chr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw chromosome name with its normalised form and call count."""
    chr_counts = (
        Study(spark, data_dir).calls().groupBy("chr").agg(F.count("*").alias("n_calls"))
    )
    return chr_counts.withColumn(
        "standard_chr", call_functions.normalise_chr(F.col("chr"))
    )


def site_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned call with the start position of its CpG site."""
    start = strand_functions.site_start(F.col("start_pos"), F.col("strand"))
    return _load_cleaned_calls(spark, data_dir).select(
        *SAMPLE_SITE_KEY, "strand", start.alias("site_start")
    )


def split_strands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned calls keyed by site, with readings in strand-specific columns."""
    return _flatten_readings(
        strands.split_strands(_load_cleaned_calls(spark, data_dir))
    )


def pair_strands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plus- and minus-strand readings of each site in a single row."""
    return _flatten_readings(_pairs(spark, data_dir))


def drop_uncovered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paired readings for sites with non-zero coverage."""
    return _flatten_readings(strands.drop_uncovered(_pairs(spark, data_dir)))


def strand_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each site with the strands on which it was called."""
    label = strand_functions.strand_label(*_reading_columns())
    return _pairs(spark, data_dir).select(*SAMPLE_SITE_KEY, label.alias("strand"))


def total_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each site's coverage across both strands."""
    total = strand_functions.total_coverage(*_reading_columns())
    return _pairs(spark, data_dir).select(
        *SAMPLE_SITE_KEY, total.alias("total_coverage")
    )


def weighted_methylation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's coverage-weighted mean methylation across both strands."""
    methylation = strand_functions.weighted_methylation(*_reading_columns())
    return _pairs(spark, data_dir).select(
        *SAMPLE_SITE_KEY, methylation.alias("methylation")
    )


def keep_strands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return measurements without merging strands."""
    return strands.to_unmerged_measurements(_load_cleaned_calls(spark, data_dir))


def coverage_excess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's coverage minus its sample's coverage ceiling."""
    coverages = (
        Study(spark, data_dir).merged().select(*SAMPLE_SITE_KEY, "total_coverage")
    )
    return with_coverage_excess(materialise(coverages))


def cast_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the prepared samples to a table and read them back with its declared schema."""
    prepared = with_coverage_excess(materialise(Study(spark, data_dir).merged()))
    return Output(spark, output_dir).store(prepared, "samples", schemas.PREPARED).read()


def scan_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw site catalogue."""
    return Study(spark, data_dir).catalogue()


def scan_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw blacklist."""
    return Study(spark, data_dir).blacklist()


def drop_sex_chromosomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalogue sites, excluding chromosomes X and Y."""
    return alignment.eligible_sites(Study(spark, data_dir).catalogue())


def exclude_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-blacklisted catalogue sites on all chromosomes."""
    study = Study(spark, data_dir)
    return alignment.eligible_sites(
        study.catalogue(), study.blacklist(), excluded_chromosomes=()
    )


def join_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sample and eligible site, with nulls for missing measurements."""
    return Study(spark, data_dir).cohort().aligned.drop("status")


def mask_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return measurements at eligible sites, with null values where coverage is out of bounds."""
    return mask_untrusted(Study(spark, data_dir).cohort().measured).select(
        *MERGED_COLUMNS
    )


def split_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trusted measurements. All other eligible sites are gaps."""
    return Study(spark, data_dir).cohort().trusted.select(*MERGED_COLUMNS)


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest trusted site at or before each site."""
    return (
        Study(spark, data_dir)
        .cohort()
        .gaps.select(*SAMPLE_SITE_KEY, "b_start", "b_meth")
    )


def backward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest trusted site at or after each site."""
    return (
        Study(spark, data_dir)
        .cohort()
        .gaps.select(*SAMPLE_SITE_KEY, "f_start", "f_meth")
    )


def neighbour_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distances from each site to the nearest trusted sites."""
    return (
        Study(spark, data_dir)
        .cohort()
        .gaps.select(*SAMPLE_SITE_KEY, "b_dist", "f_dist")
    )


def previous_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous trusted site for each trusted site."""
    return _trusted_sites_with_neighbours(spark, data_dir).select(
        *SAMPLE_SITE_KEY, "b_start", "b_meth"
    )


def next_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next trusted site for each trusted site."""
    return _trusted_sites_with_neighbours(spark, data_dir).select(
        *SAMPLE_SITE_KEY, "f_start", "f_meth"
    )


def distance_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sites with both trusted neighbours within the distance limit."""
    return (
        Study(spark, data_dir)
        .cohort()
        .reachable.select(*SAMPLE_SITE_KEY, "b_dist", "f_dist")
    )


def interpolate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trusted or interpolated value of each site within the distance limit."""
    return Study(spark, data_dir).cohort().values


def label_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result row's provenance label: its sample name or ``imputed``."""
    return (
        Study(spark, data_dir)
        .cohort()
        .interpolated.select(*SAMPLE_SITE_KEY, "sample_label")
    )


def project_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the output columns of the interpolated cohort without writing it."""
    return Study(spark, data_dir).cohort().interpolated.select(*RESULT_COLUMNS)


def sample_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover each sample's name from the labels on its result rows."""
    return recover_names(
        label_imputed(spark, data_dir).select(SAMPLE, "sample_label").distinct()
    )


def model_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's best model, fitted on all its training rows, for use in ``predict``."""
    return ModelSearch(Study(spark, data_dir).cohort().training_rows).leaders


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's ranked models with all error metrics and timings."""
    return ModelSearch(Study(spark, data_dir).cohort().training_rows).leaderboard


def key_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the least-squares prediction for each gap, keyed by sample and site."""
    predictions = predict_least_squares(Study(spark, data_dir).cohort())
    return predictions.select(*SAMPLE_SITE_KEY, "prediction")


def merge_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's trusted value and least-squares prediction."""
    cohort = Study(spark, data_dir).cohort()
    merged = filling.merge_predictions(cohort.aligned, predict_least_squares(cohort))
    return merged.select(*SAMPLE_SITE_KEY, "methylation", "prediction")


def fill_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coalesce each site's trusted value with its unclamped least-squares prediction."""
    return filling.fill_prediction(merge_predictions(spark, data_dir)).drop(
        "prediction"
    )


def clip_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coalesce each site's trusted value with its least-squares prediction clamped to [0, 100]."""
    result = impute_with_least_squares(Study(spark, data_dir).cohort())
    return result.select(*SAMPLE_SITE_KEY, "methylation")


def _load_cleaned_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_calls(filter_valid_calls(Study(spark, data_dir).calls()))


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return strands.pair_strands(
        strands.split_strands(filter_valid_calls(Study(spark, data_dir).calls()))
    )


def _reading_columns() -> tuple[Column, Column]:
    return F.col("plus"), F.col("minus")


def _flatten_readings(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        *SAMPLE_SITE_KEY,
        F.col("plus.coverage").alias("plus_coverage"),
        F.col("plus.percent_methylated").alias("plus_percent"),
        F.col("minus.coverage").alias("minus_coverage"),
        F.col("minus.percent_methylated").alias("minus_percent"),
    )


def _trusted_sites_with_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    trusted = (
        Study(spark, data_dir).cohort().trusted.select(*SAMPLE_SITE_KEY, "methylation")
    )
    return with_leave_one_out_neighbours(trusted, reach=None)
