"""Imputation of missing values and formatting of result rows.

A result has the columns in ``RESULT_COLUMNS`` plus the ``imputed`` flag. Downstream steps use the
flag rather than the label, which would be ambiguous if a sample were itself named "imputed".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from methylmend.columns import RESULT_COLUMNS, SAMPLE_SITE_KEY
from methylmend.functions.estimates import (
    clip_percent,
    interpolate,
    interpolated_methylation,
    sample_label,
)
from methylmend.operators.coverage import mask_untrusted
from methylmend.operators.joins import join_sites
from methylmend.operators.series import SeriesSpec, find_interpolation_spans


def format_result(
    df: DataFrame, methylation: Column, imputed: Column, *extra_columns: str
) -> DataFrame:
    """Set the value, ``imputed`` flag and label, and select the result and extra columns."""
    return df.withColumns(
        {
            "methylation": methylation,
            "imputed": imputed,
            "sample_label": sample_label(imputed),
        }
    ).select(*RESULT_COLUMNS, "imputed", *extra_columns)


def interpolate_gaps(gaps: DataFrame, *extra_columns: str) -> DataFrame:
    """Interpolate each null value from its neighbours. It stays null if either is missing."""
    value = F.col("methylation")
    return format_result(
        gaps,
        F.coalesce(value, interpolated_methylation()),
        value.isNull(),
        *extra_columns,
    )


def merge_predictions(
    aligned: DataFrame, predictions: DataFrame | None = None
) -> DataFrame:
    """Mask untrusted values and add ``prediction``, which is null for unscored sites.

    Omit ``predictions`` if the rows were scored in place and already have that column.
    """
    if predictions is None:
        return mask_untrusted(aligned)
    site_predictions = predictions.select(*SAMPLE_SITE_KEY, "prediction")
    return join_sites(mask_untrusted(aligned), site_predictions, "left")


def fill_prediction(merged: DataFrame) -> DataFrame:
    """Fill null methylation values with the unclipped prediction."""
    return merged.withColumn("methylation", F.coalesce("methylation", "prediction"))


def fill_from_predictions(
    aligned: DataFrame, predictions: DataFrame | None = None
) -> DataFrame:
    """Return every aligned site with its trusted value, falling back to its prediction or null."""
    filled = fill_prediction(merge_predictions(aligned, predictions))
    return format_result(
        filled, clip_percent(F.col("methylation")), F.col("prediction").isNotNull()
    )


def fill_regular_grid(
    observed: DataFrame, series: SeriesSpec, value_column: str, reach: int
) -> DataFrame:
    """Interpolate any series indexed by integer positions, such as hours or days.

    ``observed`` has one row per series and position, with a non-null ``value_column``. The result
    adds the ``imputed`` flag and the missing positions that have an observation within ``reach``
    on both sides.
    """
    position = F.col(series.position)
    estimate = interpolate(
        F.col("before.value"),
        F.col("after.value"),
        position - F.col("before.position"),
        F.col("after.position") - position,
    )
    imputed_rows = (
        find_interpolation_spans(observed, series, F.col(value_column), reach)
        .withColumn(series.position, F.explode(F.sequence("first", "last")))
        .select(
            *series.keys,
            position,
            estimate.alias(value_column),
            F.lit(True).alias("imputed"),
        )
    )
    observed_rows = observed.select(
        *series.keys, position, value_column, F.lit(False).alias("imputed")
    )
    return observed_rows.unionByName(imputed_rows)
