"""Pivot the cohort into a matrix with one row per site and one array element per sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from methylmend.columns import SAMPLE, SITE_KEY
from methylmend.runtime.sizing import prepare_lookup_with_count

# Limits a matrix row, or any vector with a few numbers per sample, to a few megabytes.
MAX_MATRIX_SAMPLES = 1_000_000


def build_site_matrix(result: DataFrame, samples: DataFrame) -> DataFrame:
    """Return one row per site, with ``methylations`` indexed by the ``sample_no`` in ``samples``.

    Missing values are null. A group's aggregation buffer holds no more than its output row.
    """
    sample_lookup, n_samples = prepare_lookup_with_count(samples)
    if n_samples > MAX_MATRIX_SAMPLES:
        raise ValueError(f"{n_samples} samples are too many for one matrix row")
    cells, imputed = F.col("cells"), F.col("imputed")

    def repeat_nulls(count: Column) -> Column:
        return F.array_repeat(F.lit(None).cast("double"), count.cast("int"))

    def left_pad_cell(cell: Column, index: Column) -> Column:
        previous_sample_no = F.coalesce(F.get(cells, index - 1)["sample_no"], F.lit(-1))
        return F.array_append(
            repeat_nulls(cell["sample_no"] - previous_sample_no - 1),
            cell["methylation"],
        )

    trailing_nulls = repeat_nulls(n_samples - 1 - F.element_at(cells, -1)["sample_no"])
    return (
        result.join(sample_lookup, SAMPLE)
        .groupBy(*SITE_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("sample_no", "methylation"))).alias(
                "cells"
            ),
            F.count(F.when(~imputed, F.col("methylation"))).alias("n_trusted"),
            F.count(F.when(imputed, F.col("methylation"))).alias("n_imputed"),
        )
        .withColumn(
            "methylations",
            F.concat(F.flatten(F.transform(cells, left_pad_cell)), trailing_nulls),
        )
        .select(*SITE_KEY, "methylations", "n_trusted", "n_imputed")
    )
