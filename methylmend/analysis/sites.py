"""Per-site statistics across the samples of an imputed cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from methylmend.columns import SAMPLE, SITE_KEY, VALUE_COLUMNS
from methylmend.functions.statistics import EPSILON, snap_to_zero
from methylmend.runtime.sizing import broadcast_if_small


def find_most_variable_sites(
    result: DataFrame, n_samples: int, top_n: int = 1000
) -> DataFrame:
    """Return the ``top_n`` sites by variance among those present in at least half the samples."""
    by_variance = [F.round("methylation_variance", 6).desc(), *SITE_KEY]
    n_present = F.col("n_samples")
    return (
        result.groupBy(*SITE_KEY)
        .agg(
            F.count("methylation").alias("n_samples"),
            F.avg("methylation").alias("mean_methylation"),
            snap_to_zero(F.var_samp("methylation")).alias("methylation_variance"),
        )
        .filter((n_present >= 2) & (2 * n_present >= n_samples))
        .orderBy(*by_variance)
        .limit(top_n)
        .withColumn("site_rank", F.row_number().over(Window.orderBy(*by_variance)))
        .select(
            *SITE_KEY,
            "site_rank",
            "n_samples",
            "mean_methylation",
            "methylation_variance",
        )
    )


def compare_groups(
    result: DataFrame,
    sample_sheet: DataFrame,
    case: str = "case",
    control: str = "control",
) -> DataFrame:
    """Compute Welch's t and degrees of freedom at sites with at least two values per group."""
    group = F.col("study_group")
    sample_groups = sample_sheet.filter(group.isin(case, control)).select(SAMPLE, group)
    agg_exprs = [
        agg_func(F.when(group == name, F.col("methylation"))).alias(f"{stat}_{suffix}")
        for suffix, name in (("case", case), ("control", control))
        for stat, agg_func in (("n", F.count), ("mean", F.avg), ("var", F.var_samp))
    ]
    n_case = F.col("n_case")
    n_control = F.col("n_control")
    case_se_sq = F.col("var_case") / n_case
    control_se_sq = F.col("var_control") / n_control
    variance = case_se_sq + control_se_sq
    dof = F.try_divide(
        variance**2, case_se_sq**2 / (n_case - 1) + control_se_sq**2 / (n_control - 1)
    )
    difference = snap_to_zero(F.col("mean_case") - F.col("mean_control"))
    return (
        result.join(broadcast_if_small(sample_groups), SAMPLE)
        .groupBy(*SITE_KEY)
        .agg(
            F.count(F.when(F.col("imputed"), F.col("methylation"))).alias("n_imputed"),
            *agg_exprs,
        )
        .filter((n_case >= 2) & (n_control >= 2))
        .select(
            *SITE_KEY,
            n_case,
            n_control,
            "n_imputed",
            "mean_case",
            "mean_control",
            F.when(variance >= EPSILON, difference / F.sqrt(variance)).alias(
                "t_statistic"
            ),
            dof.alias("freedom"),
        )
    )


def find_outliers(
    result: DataFrame,
    min_trusted: int = 20,
    iqr_factor: float = 3.0,
    min_margin: float = 10.0,
) -> DataFrame:
    """Find outliers using the interquartile range (IQR) of each site's trusted values.

    An outlier lies outside the quartiles by more than both ``iqr_factor`` times the IQR and
    ``min_margin``. Quartiles are exact and use the nearest rank. Sites with fewer than
    ``min_trusted`` trusted values are skipped.
    """
    value = F.col("methylation")
    n_trusted = F.col("n_trusted")
    site_window = Window.partitionBy("start_pos", "chr")
    ranked = result.filter(value.isNotNull()).withColumns(
        {
            "index": F.row_number().over(site_window.orderBy("imputed", value)) - 1,
            "n_trusted": F.count_if(~F.col("imputed")).over(site_window),
        }
    )
    quartiles = {
        name: F.max(
            F.when(F.col("index") == F.floor((n_trusted - 1) * q + 0.5), value)
        ).over(site_window)
        for name, q in (("lower_quartile", 0.25), ("upper_quartile", 0.75))
    }
    lower, upper = map(F.col, quartiles)
    margin = F.greatest(iqr_factor * (upper - lower), F.lit(min_margin)) + EPSILON
    direction = F.when(lower - value > margin, "low").when(
        value - upper > margin, "high"
    )
    return (
        ranked.withColumns(quartiles)
        .filter((n_trusted >= min_trusted) & direction.isNotNull())
        .select(*VALUE_COLUMNS, direction.alias("direction"), n_trusted, lower, upper)
    )
