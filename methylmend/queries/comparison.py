"""Cross-sample analyses of the imputed cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from methylmend.analysis import similarity, sites
from methylmend.analysis.clustering import cluster_by_methylation
from methylmend.analysis.deconvolution import (
    build_tissue_profiles,
    estimate_tissue_proportions,
)
from methylmend.analysis.segments import segment_values
from methylmend.analysis.significance import find_significant_regions, add_significance
from methylmend.columns import SAMPLE
from methylmend.operators.matrix import build_site_matrix
from methylmend.operators.numbering import index_samples
from methylmend.operators.regions import region_means
from methylmend.queries.study import Output, Study


def methylation_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the site-by-sample ``matrix``, and the order of its samples as ``matrix_samples``."""
    cohort = Study(spark, data_dir).cohort()
    output = Output(spark, output_dir)
    samples = output.save(index_samples(cohort.samples), "matrix_samples")
    return output.save(build_site_matrix(cohort.values, samples), "matrix")


def most_variable_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1000 sites with the highest methylation variance across samples."""
    cohort = Study(spark, data_dir).cohort()
    return sites.find_most_variable_sites(
        cohort.values, cohort.trusted.select(SAMPLE).distinct().count()
    )


def differential_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cases with controls at each site, and report how many values were imputed."""
    return _compare_group_sites(Study(spark, data_dir)).drop("freedom")


def differential_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find regions where cases and controls differ, adjusting for multiple testing across sites."""
    return find_significant_regions(
        add_significance(_compare_group_sites(Study(spark, data_dir)))
    )


def cohort_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find epimutations in the prepared samples: per-site outliers relative to the cohort."""
    return sites.find_outliers(Study(spark, data_dir).capture_cohort().values)


def tissue_deconvolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each prepared sample's tissue proportions using profiles from the main cohort."""
    study = Study(spark, data_dir)
    labelled_samples = study.sample_sheet().dropna(subset="tissue")
    profiles = build_tissue_profiles(
        study.cohort(only=labelled_samples).values, labelled_samples
    )
    return estimate_tissue_proportions(study.capture_cohort().values, profiles)


def cluster_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the prepared samples into three groups by methylation (unsupervised)."""
    return cluster_by_methylation(Study(spark, data_dir).capture_cohort().values)


def region_methylation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each sample over promoters, genes and other regions, with and without imputation."""
    study = Study(spark, data_dir)
    return region_means(study.cohort().values, study.regions())


def methylation_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each sample into uniformly methylated islands and domains, without an annotation."""
    return segment_values(Study(spark, data_dir).cohort().values)


def sample_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise sample correlations to detect sample swaps, replicates and outliers."""
    return similarity.correlate_samples(Study(spark, data_dir).cohort().trusted)


def impute_from_similar_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute values still missing after interpolation from the three most similar samples."""
    cohort = Study(spark, data_dir).cohort()
    donors = similarity.choose_donors(similarity.correlate_samples(cohort.trusted))
    return similarity.impute_from_donors(cohort.trusted, cohort.values, donors)


def sample_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the samples onto the first three principal components.

    Useful for detecting tissue, group and batch effects.
    """
    cohort = Study(spark, data_dir).cohort()
    return similarity.compute_principal_components(
        cohort.values, index_samples(cohort.trusted)
    )


def _compare_group_sites(study: Study) -> DataFrame:
    case_control_samples = study.sample_sheet().filter(
        F.col("study_group").isin("case", "control")
    )
    return sites.compare_groups(
        study.cohort(only=case_control_samples).values, case_control_samples
    )
