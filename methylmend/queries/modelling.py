"""Queries that train, evaluate and apply regression models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from methylmend.columns import LABEL, SAMPLE
from methylmend.models.explain import (
    compare_methods,
    permutation_importance,
    predict_held_out,
)
from methylmend.models.least_absolute import fit_least_absolute
from methylmend.models.linear import describe_linear_fits
from methylmend.models.low_rank import complete_matrix
from methylmend.models.search import ModelSearch
from methylmend.options import ImputeOptions, SearchOptions
from methylmend.plans.modelling import (
    ModelFolder,
    impute_with_least_squares,
    impute_with_search,
    impute_with_shared_model,
)
from methylmend.queries.study import Output, Study
from methylmend.runtime.scratch import materialise


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trusted sites with the values and distances of the previous and next trusted sites."""
    return Study(spark, data_dir).cohort().training_rows


def scoring_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps with the values and distances of their nearest measured sites."""
    return Study(spark, data_dir).cohort().scoring_rows


def model_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a model search per sample and rank the models by held-out mean absolute error (MAE).

    The persisted leaderboard also includes root mean squared log error (RMSLE) and timings.
    """
    cohort = Study(spark, data_dir).cohort()
    model_folder = _model_folder(spark, output_dir)
    model_folder.report(ModelSearch(cohort.training_rows), cohort.samples)
    return model_folder.leaderboard.read().drop(
        "rmsle", "fit_seconds", "predict_ms_per_row"
    )


def stacked_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack the best linear, forest and boosted models and return all out-of-fold predictions."""
    return ModelSearch(Study(spark, data_dir).cohort().training_rows).out_of_fold


def ensemble_all_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return out-of-fold predictions for every candidate model and the all-models ensemble.

    Also writes the leaderboard, with timings, which ranks that ensemble against the other models.
    """
    cohort = Study(spark, data_dir).cohort()
    search = ModelSearch(cohort.training_rows)
    _model_folder(spark, output_dir).report(search, cohort.samples)
    return search.out_of_fold_by_model


def extend_model_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Persist a 20-model search, extend it to 40, and return trials with the running best MAE."""
    cohort = Study(spark, data_dir).cohort()
    model_folder = _model_folder(spark, output_dir)
    model_folder.extend(cohort)
    trials = model_folder.extend(cohort, SearchOptions(max_models=40)).trials
    best_mae = (
        F.min("mae")
        .over(Window.partitionBy(SAMPLE).orderBy("model_no"))
        .alias("best_mae")
    )
    return trials.filter(F.col("family") != "ensemble").select(
        SAMPLE, "model_no", "run_no", "family", "settings", "n_train", "mae", best_mae
    )


def predict_missing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each sample's best model, then score the gaps using only the saved models."""
    cohort = Study(spark, data_dir).cohort()
    model_folder = _model_folder(spark, output_dir)
    model_folder.train_missing(cohort)
    return model_folder.score(cohort).drop(LABEL)


def impute_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute each sample's gaps with its best model, retaining every eligible site."""
    cohort = Study(spark, data_dir).cohort()
    result = impute_with_search(cohort, reports=_model_folder(spark, output_dir))
    return Output(spark, output_dir).publish(result)


def impute_model_unlimited(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run model imputation with no distance limit or blacklist, even on gaps without neighbours."""
    cohort = Study(spark, data_dir).cohort(
        ImputeOptions(max_distance=0), use_blacklist=False
    )
    result = impute_with_search(cohort, reports=_model_folder(spark, output_dir))
    return Output(spark, output_dir).publish(result)


def impute_linear(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute each sample's gaps with its least-squares model."""
    result = impute_with_least_squares(Study(spark, data_dir).cohort())
    return Output(spark, output_dir).publish(result)


def impute_shared_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute all samples, including low-coverage ones, with a single cohort-wide model."""
    cohort = Study(spark, data_dir).cohort()
    result = impute_with_shared_model(cohort, reports=_model_folder(spark, output_dir))
    return Output(spark, output_dir).publish(result)


def linear_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients and error metrics of each sample's least-squares model."""
    return describe_linear_fits(
        materialise(Study(spark, data_dir).cohort().training_rows)
    )


def least_absolute_error_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model per sample that minimises mean absolute error."""
    return fit_least_absolute(Study(spark, data_dir).cohort().training_rows)


def model_vs_interpolation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return model predictions and interpolated values for held-out trusted sites.

    Also writes the per-sample MAE of both methods to ``method_comparison``.
    """
    held_out = materialise(
        predict_held_out(Study(spark, data_dir).cohort().training_rows)
    )
    Output(spark, output_dir).save(compare_methods(held_out), "method_comparison")
    return held_out


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute permutation importance of the neighbour features for each sample's best model."""
    search = ModelSearch(Study(spark, data_dir).cohort().training_rows)
    return permutation_importance(search.stored_training, search.leaders)


def low_rank_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate all sites of each sample from the other samples by rank-3 matrix factorisation."""
    cohort = Study(spark, data_dir).cohort()
    return complete_matrix(cohort.trusted, cohort.samples)


def _model_folder(spark: SparkSession, output_dir: str | None) -> ModelFolder:
    return ModelFolder(spark, Output(spark, output_dir).path("models"))
