"""Statistical expressions that tolerate floating-point rounding error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Differences and variances of percentages below this tolerance are treated as rounding error.
EPSILON = 1e-9

# Aggregates over paired values x and y, used to compute their agreement metrics.
PAIR_SUMS = ["n", "sum_x", "sum_y", "sum_xx", "sum_yy", "sum_xy", "sum_difference"]


def snap_to_zero(value: Column) -> Column:
    """Replace values whose magnitude is below ``EPSILON`` with zero."""
    return F.when(F.abs(value) < EPSILON, 0.0).otherwise(value)


def mean_absolute_error(error: Column) -> Column:
    return F.avg(F.abs(error))


def root_mean_squared_error(error: Column) -> Column:
    return F.sqrt(F.avg(error * error))


def mean_absolute_difference() -> Column:
    """Compute the mean absolute difference of x and y from the ``PAIR_SUMS`` columns."""
    return F.col("sum_difference") / F.col("n")


def pearson() -> Column:
    """Compute Pearson correlation from the ``PAIR_SUMS`` columns; null if x or y is constant."""
    x, y, xx, yy, xy = (
        F.col(f"sum_{term}") / F.col("n") for term in ("x", "y", "xx", "yy", "xy")
    )
    x_variance, y_variance = xx - x * x, yy - y * y
    correlation = (xy - x * y) / F.sqrt(x_variance * y_variance)
    return F.when(
        (x_variance >= EPSILON) & (y_variance >= EPSILON),
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation)),
    )
