"""Prediction intervals for interpolated methylation values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from methylmend.columns import LABEL, SAMPLE, SAMPLE_SITE_KEY
from methylmend.functions.estimates import clip_percent, interpolated_methylation
from methylmend.runtime.sizing import broadcast_if_small

# Interpolation error grows with the distance to the neighbours and the difference in their values.
DISTANCE_EDGES = (50, 250)
DISAGREEMENT_EDGES = (5, 15, 40)

_N_STRATA = (len(DISTANCE_EDGES) + 1) * (len(DISAGREEMENT_EDGES) + 1)


def compute_interpolation_intervals(
    gaps: DataFrame, training: DataFrame, confidence: float = 0.9, min_rows: int = 50
) -> DataFrame:
    """Return each gap's interpolated value with ``lower`` and ``upper`` prediction bounds.

    The margin is the ``confidence`` quantile of the absolute errors on the sample's training rows
    in the same stratum of neighbour distance and disagreement. A stratum with fewer than
    ``min_rows`` rows falls back to the sample-wide margin. The bounds are null if the whole
    sample has fewer than ``min_rows`` training rows.
    """
    abs_error = F.abs(interpolated_methylation() - F.col(LABEL))

    def estimate_margin(errors: Column) -> Column:
        return F.when(
            F.count(errors) >= min_rows, F.percentile_approx(errors, confidence, 1000)
        )

    by_stratum = [
        estimate_margin(F.when(F.col("stratum") == n, abs_error))
        for n in range(_N_STRATA)
    ]
    margins = (
        training.withColumn("stratum", _stratum())
        .groupBy(SAMPLE)
        .agg(
            F.array(*by_stratum).alias("by_stratum"),
            estimate_margin(abs_error).alias("overall"),
        )
    )
    estimate = interpolated_methylation()
    margin = F.coalesce(F.get("by_stratum", _stratum()), "overall")
    return gaps.join(broadcast_if_small(margins), SAMPLE, "left").select(
        *SAMPLE_SITE_KEY,
        estimate.alias("methylation"),
        clip_percent(estimate - margin).alias("lower"),
        clip_percent(estimate + margin).alias("upper"),
    )


def _stratum() -> Column:
    min_dist = F.least("b_dist", "f_dist")
    disagreement = F.abs(F.col("b_meth") - F.col("f_meth"))
    distance_bin = sum((min_dist > edge).cast("int") for edge in DISTANCE_EDGES)
    disagreement_bin = sum(
        (disagreement > edge).cast("int") for edge in DISAGREEMENT_EDGES
    )
    return distance_bin * (len(DISAGREEMENT_EDGES) + 1) + disagreement_bin
