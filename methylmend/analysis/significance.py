"""Compute p-values from per-site test statistics and find significant regions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from methylmend.functions.distributions import Beta
from methylmend.operators.neighbours import CHROMOSOMES
from methylmend.operators.numbering import with_row_index
from methylmend.operators.series import (
    SeriesSpec,
    with_nearest_anchors,
    with_running_aggregate,
    with_running_max,
)
from methylmend.runtime.scratch import materialise


def two_sided_p(t: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Return two-sided p-values from Student's t distribution with ``dof`` degrees of freedom."""
    x = dof / (dof + t * t)
    one_minus_x = t * t / (dof + t * t)
    return Beta(dof / 2, np.full(len(t), 0.5)).below(x, one_minus_x)


def add_significance(site_stats: DataFrame) -> DataFrame:
    """Add ``p`` and adjusted ``q`` to ``compare_groups`` output, dropping sites with no statistic.

    The Benjamini-Hochberg adjustment is a running minimum over descending p-values. It is
    computed in tiles of that ordering to avoid running in a single task.
    """

    @F.arrow_udf("double")
    def p_value(t: pa.Array, dof: pa.Array) -> pa.Array:
        return pa.array(two_sided_p(t.to_numpy(), dof.to_numpy()))

    tested_sites = site_stats.dropna(subset=["t_statistic"])
    tested_sites = materialise(
        tested_sites.withColumn("p", p_value("t_statistic", "freedom"))
    )
    n_tests = tested_sites.count()
    ranked = with_row_index(tested_sites, ["p"], "rank").withColumn(
        "from_top", n_tests - F.col("rank")
    )
    scaled_p = {"q": F.col("p") * n_tests / (F.col("rank") + 1)}
    adjusted = with_running_aggregate(
        ranked, SeriesSpec((), "from_top"), F.min, F.least, scaled_p
    )
    return adjusted.drop("rank", "from_top")


def find_significant_regions(
    tested_sites: DataFrame, alpha: float = 0.05, max_step: int = 1000
) -> DataFrame:
    """Find runs of sites with ``p`` below ``alpha``, the same sign and no gap over ``max_step``."""
    direction = F.when(F.col("p") < alpha, F.signum("t_statistic")).otherwise(0)
    is_region_start = ~F.col("before.value").eqNullSafe(direction)
    significant_sites = materialise(
        with_nearest_anchors(
            tested_sites, CHROMOSOMES, direction, reach=max_step, include_self=False
        )
        .filter(direction != 0)
        .withColumn("opening", F.when(is_region_start, F.col("start_pos")))
    )
    return (
        with_running_max(
            significant_sites, CHROMOSOMES, {"first_pos": F.col("opening")}
        )
        .groupBy("chr", "first_pos")
        .agg(
            F.max("start_pos").alias("last_pos"),
            F.count("*").alias("n_sites"),
            F.avg(F.col("mean_case") - F.col("mean_control")).alias("mean_difference"),
            F.expr("sum(n_imputed) / sum(n_case + n_control)").alias("imputed_share"),
            F.min("p").alias("min_p"),
            F.min("q").alias("min_q"),
        )
    )
