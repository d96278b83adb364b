"""Grouped least-squares regression, fitted with a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from methylmend.columns import FEATURES, LABEL, SAMPLE
from methylmend.functions.statistics import mean_absolute_error, root_mean_squared_error
from methylmend.models.constrained import solve_non_negative_weights
from methylmend.options import SearchOptions
from methylmend.runtime.sizing import broadcast_if_small

WEIGHT_NAMES = ["intercept", *(f"w_{feature}" for feature in FEATURES)]


def linear_prediction(weights: Column, features: Sequence[str] = FEATURES) -> Column:
    """Build the prediction column from a weight array whose first element is the intercept."""
    return sum(
        (weights[i] * F.col(name) for i, name in enumerate(features, 1)), weights[0]
    )


def named_weight_columns(weights: Column) -> list[Column]:
    return [weights[i].alias(name) for i, name in enumerate(WEIGHT_NAMES)]


def fit_linear(
    train_df: DataFrame, min_rows: int = SearchOptions.min_rows
) -> DataFrame:
    """Return ``n_train`` and least-squares ``weights`` per sample with enough complete rows."""

    @F.pandas_udf("array<double>")
    def solve(group_moments: pd.Series) -> pd.Series:
        return pd.Series(
            [solve_moments(moments) for moments in group_moments], dtype=object
        )

    return (
        train_df.dropna(subset=FEATURES)
        .groupBy(SAMPLE)
        .agg(
            F.count("*").alias("n_train"), aggregate_moments(FEATURES).alias("moments")
        )
        .where(F.col("n_train") >= min_rows)
        .select(SAMPLE, "n_train", solve("moments").alias("weights"))
    )


def predict_linear(df: DataFrame, fits_df: DataFrame, how: str = "inner") -> DataFrame:
    """Join each row to its sample's fit in ``fits_df`` and add a ``prediction`` column.

    Unmatched rows are dropped, or get nulls if ``how`` is ``left``.
    """
    return df.join(broadcast_if_small(fits_df), SAMPLE, how).withColumn(
        "prediction", linear_prediction(F.col("weights"))
    )


def describe_linear_fits(
    train_df: DataFrame, min_rows: int = SearchOptions.min_rows
) -> DataFrame:
    """Return each sample's least-squares weights and training errors. Scans ``train_df`` twice."""
    fits_df = broadcast_if_small(fit_linear(train_df, min_rows))
    error = linear_prediction(F.col("weights")) - F.col(LABEL)
    errors_df = (
        train_df.join(fits_df, SAMPLE)
        .groupBy(SAMPLE)
        .agg(
            mean_absolute_error(error).alias("mae"),
            root_mean_squared_error(error).alias("rmse"),
        )
    )
    return errors_df.join(fits_df, SAMPLE).select(
        SAMPLE, "n_train", *named_weight_columns(F.col("weights")), "mae", "rmse"
    )


def aggregate_moments(features: Sequence[str]) -> Column:
    """Sum all pairwise products of 1, the features and the label. The first sum is the row count.

    Moments are additive, so one pass over the rows is enough to fit any combination of folds.
    """
    terms = ["1D", *(f"double({name})" for name in [*features, LABEL])]
    sums = [
        f"sum({left} * {right})"
        for left, right in combinations_with_replacement(terms, 2)
    ]
    return F.expr(f"array({', '.join(sums)})")


def solve_moments(moments: np.ndarray, non_negative: bool = False) -> np.ndarray:
    """Compute the intercept and slopes from a group's moments. Collinear features share weight."""
    size = int(np.sqrt(2 * len(moments)))
    gram = np.zeros((size, size))
    gram[np.triu_indices(size)] = moments / max(moments[0], 1)
    gram += np.triu(gram, 1).T
    means = gram[0, 1:]
    covariance = gram[1:, 1:] - np.outer(means, means)
    non_constant = np.flatnonzero(
        np.diag(covariance)[:-1] > 1e-12 * np.diag(gram)[1:-1]
    )

    scale = np.sqrt(np.diag(covariance)[non_constant])
    slopes = np.zeros(size - 2)
    correlation = covariance[np.ix_(non_constant, non_constant)] / np.outer(
        scale, scale
    )
    rhs = covariance[non_constant, -1] / scale
    if non_negative:
        slopes[non_constant] = solve_non_negative_weights(correlation, rhs) / scale
    else:
        slopes[non_constant] = np.linalg.pinv(correlation, 1e-11) @ rhs / scale
    return np.concatenate([[means[-1] - slopes @ means[:-1]], slopes])
