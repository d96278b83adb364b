"""Sample correlation, donor-based imputation and principal component analysis."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from methylmend.columns import SAMPLE, SAMPLE_SITE_KEY, SITE_KEY
from methylmend.functions.statistics import EPSILON, mean_absolute_difference, pearson
from methylmend.operators.joins import join_sites
from methylmend.operators.matrix import build_site_matrix
from methylmend.operators.pairwise import sums_between_tracks
from methylmend.runtime.scratch import materialise
from methylmend.runtime.sizing import broadcast_if_small, create_local_dataframe

# Below this many columns, MLlib computes the SVD in one pass and extra components add no cost.
_SMALL_COHORT_THRESHOLD = 100


def correlate_samples(trusted: DataFrame) -> DataFrame:
    """Correlate each pair of samples over shared trusted sites, with ``sample_a < sample_b``."""
    a, b = F.col(f"x_{SAMPLE}"), F.col(f"y_{SAMPLE}")
    return (
        sums_between_tracks(trusted, [SAMPLE])
        .filter(a < b)
        .select(
            a.alias("sample_a"),
            b.alias("sample_b"),
            F.col("n").alias("n_sites"),
            mean_absolute_difference().alias("mean_difference"),
            pearson().alias("correlation"),
        )
    )


def choose_donors(correlations: DataFrame, n_donors: int = 3) -> DataFrame:
    """Select the ``donor`` samples with the highest positive correlation to each sample."""
    symmetric_pairs = F.stack(F.lit(2), "sample_a", "sample_b", "sample_b", "sample_a")
    rank_window = Window.partitionBy(SAMPLE).orderBy(F.desc("likeness"), "donor")
    return (
        correlations.select(
            symmetric_pairs.alias(SAMPLE, "donor"),
            F.round("correlation", 9).alias("likeness"),
        )
        .filter(F.col("likeness") > 0)
        .withColumn("donor_rank", F.row_number().over(rank_window))
        .filter(F.col("donor_rank") <= n_donors)
        .select(SAMPLE, "donor")
    )


def impute_from_donors(
    trusted: DataFrame, result: DataFrame, donors: DataFrame
) -> DataFrame:
    """Impute sites missing from a sample's ``result`` as the mean of its donors' trusted values."""
    donor_values = trusted.select(
        F.col(SAMPLE).alias("donor"), *SITE_KEY, "methylation"
    )
    return (
        join_sites(
            donor_values.join(broadcast_if_small(donors), "donor"), result, "left_anti"
        )
        .groupBy(*SAMPLE_SITE_KEY)
        .agg(F.avg("methylation").alias("methylation"), F.count("*").alias("n_donors"))
    )


def compute_principal_components(
    values: DataFrame, samples: DataFrame, n_components: int = 3
) -> DataFrame:
    """Compute the leading PCA scores of the indexed ``samples`` over the sites they all share.

    Values are centred per site but not scaled. Each component's sign makes its largest-magnitude
    score positive, and components that explain no variance are dropped. Site data stays
    distributed: MLlib returns only the scores, a few numbers per sample, to the driver.
    """
    n_samples = samples.count()
    centred = materialise(
        _centre_complete_sites(build_site_matrix(values, samples), n_samples)
    )
    sum_squares = F.aggregate("centred", F.lit(0.0), lambda acc, x: acc + x * x)
    n_sites, total_sum_squares = centred.agg(F.count("*"), F.sum(sum_squares)).first()

    scores = []
    if n_sites and total_sum_squares > EPSILON**2 * n_sites * n_samples:
        vectors = MLUtils.convertVectorColumnsFromML(
            centred.select(array_to_vector("centred"))
        )
        k = n_samples if n_samples < _SMALL_COHORT_THRESHOLD else n_components
        svd = RowMatrix(vectors, n_sites, n_samples).computeSVD(k)
        for index, singular_value in enumerate(svd.s.toArray()[:n_components]):
            singular_vector = svd.V.toArray()[:, index]
            sign = np.sign(singular_vector[np.abs(singular_vector).round(9).argmax()])
            scores += [
                (sample_no, index + 1, score, singular_value**2 / total_sum_squares)
                for sample_no, score in enumerate(
                    sign * singular_value * singular_vector
                )
            ]
    schema = "sample_no bigint, component int, score double, variance_share double"
    return (
        samples.join(
            create_local_dataframe(values.sparkSession, scores, schema), "sample_no"
        )
        .filter(F.col("variance_share") >= EPSILON)
        .withColumn("n_sites", F.lit(n_sites).cast("bigint"))
        .drop("sample_no")
    )


def _centre_complete_sites(matrix: DataFrame, n_samples: int) -> DataFrame:
    total = F.aggregate("methylations", F.lit(0.0), lambda acc, x: acc + x)
    return (
        matrix.filter(F.col("n_trusted") + F.col("n_imputed") == n_samples)
        .withColumn("mean", F.explode(F.array(total / F.size("methylations"))))
        .select(
            F.transform("methylations", lambda value: value - F.col("mean")).alias(
                "centred"
            )
        )
    )
