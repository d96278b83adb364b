"""Estimate each sample's tissue composition from reference profiles of known tissues.

For any proportions, a sample's squared error depends only on the Gram matrix of its differences
from the profiles. Spark aggregates this small matrix, and the proportions are solved from it alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from methylmend.columns import SAMPLE, SITE_KEY
from methylmend.functions.statistics import root_mean_squared_error
from methylmend.models.constrained import solve_convex_weights
from methylmend.operators.joins import join_sites
from methylmend.operators.numbering import with_row_index
from methylmend.runtime.scratch import materialise
from methylmend.runtime.sizing import broadcast_if_small, prepare_lookup_with_count


def build_tissue_profiles(values: DataFrame, sample_sheet: DataFrame) -> DataFrame:
    """Return the mean ``methylation`` per ``tissue`` and site, weighting samples equally."""
    tissue_labels = sample_sheet.select(SAMPLE, "tissue").dropna()
    return (
        values.dropna(subset="methylation")
        .join(broadcast_if_small(tissue_labels), SAMPLE)
        .groupBy(*SITE_KEY, "tissue")
        .agg(F.avg("methylation").alias("methylation"))
    )


def estimate_tissue_proportions(
    values: DataFrame, profiles: DataFrame, min_sites: int = 20
) -> DataFrame:
    """Return the ``tissue_share`` of each tissue in each sample's best-fitting mixture.

    Proportions are non-negative and sum to 1. Each sample is fitted on its ``n_sites`` sites that
    every tissue profile covers, and is omitted if there are fewer than ``min_sites``. ``rmse`` is
    the error of the fit: a high value suggests a tissue that is missing from ``profiles``.
    """
    profiles = materialise(profiles)
    indexed_tissues = with_row_index(
        profiles.select("tissue").distinct(), ["tissue"], "tissue_no"
    )
    tissues, n_tissues = prepare_lookup_with_count(indexed_tissues)
    levels_by_tissue = F.sort_array(F.collect_list(F.struct("tissue", "methylation")))[
        "methylation"
    ]
    complete_sites = profiles.groupBy(*SITE_KEY).agg(levels_by_tissue.alias("levels"))
    complete_sites = complete_sites.where(F.size("levels") == n_tissues)
    # Store levels rather than differences: they repeat across samples, so they compress well.
    rows = materialise(
        join_sites(
            values.dropna(subset="methylation"), complete_sites, "inner", SITE_KEY
        ).select(SAMPLE, "methylation", "levels")
    )

    fits = broadcast_if_small(
        _fit_proportions(rows).where(F.col("n_sites") >= min_sites)
    )
    observed = F.col("methylation")
    weighted_diffs = F.zip_with(
        "levels", "shares", lambda level, share: (level - observed) * share
    )
    residual = F.aggregate(weighted_diffs, F.lit(0.0), lambda acc, x: acc + x)
    # Deriving the error from the Gram matrix would lose half its precision near a perfect fit.
    errors = (
        rows.join(fits, SAMPLE)
        .groupBy(SAMPLE)
        .agg(root_mean_squared_error(residual).alias("rmse"))
    )
    return (
        errors.join(fits, SAMPLE)
        .select("*", F.posexplode("shares").alias("tissue_no", "tissue_share"))
        .join(tissues, "tissue_no")
        .select(SAMPLE, "tissue", "n_sites", "tissue_share", "rmse")
    )


def _fit_proportions(df: DataFrame) -> DataFrame:
    @F.pandas_udf("array<double>")
    def solve(flat_matrices: pd.Series) -> pd.Series:
        gram_matrices = (
            flat.reshape(math.isqrt(len(flat)), -1) for flat in flat_matrices
        )
        return pd.Series(
            [solve_convex_weights(gram) for gram in gram_matrices], dtype=object
        )

    flat_gram = F.sort_array(F.collect_list(F.struct("place", "product")))["product"]
    return (
        df.mapInArrow(
            _sum_products, f"{SAMPLE} string, n bigint, products array<double>"
        )
        .select(SAMPLE, "n", F.posexplode("products").alias("place", "product"))
        .groupBy(SAMPLE, "place")
        .agg(F.sum("n").alias("n"), F.sum("product").alias("product"))
        .groupBy(SAMPLE)
        .agg(F.max("n").alias("n_sites"), solve(flat_gram).alias("shares"))
    )


def _sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partial Gram matrix per sample and batch, so only these aggregates are shuffled."""
    for unsorted in filter(len, batches):
        batch = unsorted.sort_by(SAMPLE)
        sample_runs = pc.run_end_encode(batch[SAMPLE])
        levels = batch["levels"].flatten().to_numpy().reshape(len(batch), -1)
        differences = levels - batch["methylation"].to_numpy()[:, None]
        blocks = np.split(differences, sample_runs.run_ends.to_numpy()[:-1])
        sums = {
            "n": [len(b) for b in blocks],
            "products": [(b.T @ b).ravel() for b in blocks],
        }
        yield pa.record_batch({SAMPLE: sample_runs.values} | sums)
