"""Holdout evaluation against the interpolation baseline, and permutation feature importance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from methylmend.columns import FEATURES, LABEL, SAMPLE, SAMPLE_SITE_KEY
from methylmend.functions.estimates import clip_percent, interpolated_methylation
from methylmend.functions.statistics import mean_absolute_error
from methylmend.models.scoring import predict
from methylmend.models.search import ModelSearch
from methylmend.options import SearchOptions
from methylmend.runtime.scratch import materialise
from methylmend.runtime.sizing import broadcast_if_small

_SHUFFLE_GROUP_ROWS = 10_000


def permutation_importance(
    train_df: DataFrame, models_df: DataFrame, seed: int = SearchOptions.seed
) -> DataFrame:
    """Measure how much each sample's model error increases when a feature is permuted.

    Returns one row per sample and feature. ``mae`` is the baseline training error and
    ``mae_increase`` the increase after permutation; ``importance`` is the feature's fraction of the
    sample's total increase. The metric applies to linear models, trees and ensembles alike.
    """
    df = _with_permuted_features(train_df, seed)
    variants = [_build_feature_variant(None), *map(_build_feature_variant, FEATURES)]
    errors_df = (
        predict(
            df.select(*SAMPLE_SITE_KEY, LABEL, F.inline(F.array(*variants))), models_df
        )
        .groupBy(SAMPLE, "model_id", "feature")
        .agg(mean_absolute_error(F.col("prediction") - F.col(LABEL)).alias("error"))
    )
    window = Window.partitionBy(SAMPLE)
    baseline_mae = F.max(F.when(F.col("feature").isNull(), F.col("error"))).over(window)
    increase = F.greatest("mae_increase", F.lit(0.0))
    rank_window = window.orderBy(F.desc("mae_increase"), "feature")
    return (
        errors_df.withColumns(
            {"mae": baseline_mae, "mae_increase": F.col("error") - baseline_mae}
        )
        .filter(F.col("feature").isNotNull())
        .select(
            SAMPLE,
            "model_id",
            "feature",
            F.row_number().over(rank_window).alias("feature_rank"),
            "mae",
            "mae_increase",
            F.zeroifnull(F.try_divide(increase, F.sum(increase).over(window))).alias(
                "importance"
            ),
        )
    )


def _with_permuted_features(train_df: DataFrame, seed: int) -> DataFrame:
    """Add ``stranger``, a struct of the features randomly permuted across each sample's rows.

    Each sample is hashed into buckets of bounded size, and each bucket is rotated by one row.
    """
    n_buckets = F.ceil(F.count("*") / _SHUFFLE_GROUP_ROWS).alias("n_groups")
    bucket_counts_df = broadcast_if_small(train_df.groupBy(SAMPLE).agg(n_buckets))
    row_hash = F.xxhash64(*SAMPLE_SITE_KEY, F.lit(seed))
    window = Window.partitionBy(SAMPLE, F.pmod("draw", "n_groups")).orderBy("draw")
    features = F.col("features")
    return (
        train_df.join(bucket_counts_df, SAMPLE)
        .withColumns({"draw": row_hash, "features": F.struct(*FEATURES)})
        .withColumn(
            "stranger",
            F.coalesce(F.lead(features).over(window), F.first(features).over(window)),
        )
    )


def _build_feature_variant(permuted_feature: str | None) -> Column:
    values = [
        F.col(f"stranger.{name}" if name == permuted_feature else name)
        for name in FEATURES
    ]
    return F.struct(
        F.lit(permuted_feature).cast("string").alias("feature"),
        *[value.alias(name) for name, value in zip(FEATURES, values)],
    )


def predict_held_out(
    train_df: DataFrame, options: SearchOptions = SearchOptions()
) -> DataFrame:
    """Return interpolated and model predictions for a holdout set of every fifth kilobase.

    The model search runs on the remaining rows. Contiguous regions are held out to limit leakage,
    because a site's label is a feature of its neighbours.
    """
    df = materialise(train_df)
    is_held_out = F.expr("start_pos div 1000") % 5 == 2
    search = ModelSearch(df.filter(~is_held_out), options)
    return predict(df.filter(is_held_out), search.leaders).select(
        *SAMPLE_SITE_KEY,
        LABEL,
        interpolated_methylation().alias("interpolated"),
        clip_percent(F.col("prediction")).alias("predicted"),
    )


def compare_methods(held_out_df: DataFrame) -> DataFrame:
    """Compute interpolation and model MAE per sample from the output of ``predict_held_out``."""
    return held_out_df.groupBy(SAMPLE).agg(
        F.count("*").alias("n_held_out"),
        mean_absolute_error(F.col("interpolated") - F.col(LABEL)).alias(
            "interpolation_mae"
        ),
        mean_absolute_error(F.col("predicted") - F.col(LABEL)).alias("model_mae"),
    )
