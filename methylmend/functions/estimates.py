"""Column expressions for imputing a site from its two neighbours (the ``FEATURES`` columns)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from methylmend.columns import IMPUTED_LABEL, SAMPLE


def interpolate(
    b_value: Column, f_value: Column, b_dist: Column, f_dist: Column
) -> Column:
    """Linearly interpolate between two neighbours; null if both distances are 0."""
    return F.try_divide(b_value * f_dist + f_value * b_dist, f_dist + b_dist)


def interpolated_methylation() -> Column:
    """Interpolate a site's methylation from its two neighbours."""
    return interpolate(
        F.col("b_meth"), F.col("f_meth"), F.col("b_dist"), F.col("f_dist")
    )


def is_within_distance(max_distance: int | Column | None) -> Column:
    """Check that both neighbours exist and are within ``max_distance``. None disables the check."""
    if max_distance is None:
        return F.lit(True)
    return (F.col("b_dist") <= max_distance) & (F.col("f_dist") <= max_distance)


def clip_percent(value: Column) -> Column:
    """Clamp to [0, 100], preserving nulls (which ``least`` and ``greatest`` would skip)."""
    return F.when(value < 0, 0.0).when(value > 100, 100.0).otherwise(value)


def sample_label(is_imputed: Column) -> Column:
    """Return ``imputed`` for imputed rows, the sample name for measured sites, otherwise null."""
    return F.when(is_imputed, IMPUTED_LABEL).when(
        F.col("strand").isNotNull(), F.col(SAMPLE)
    )


def value_origin() -> Column:
    """Label a result row with a non-null value as ``imputed`` or ``trusted``."""
    return F.when(F.col("imputed"), "imputed").otherwise("trusted")
