"""Cross-sample imputation by low-rank factorisation of the site-by-sample matrix.

The model is a per-site offset plus a product of site and sample factors, fitted by alternating
least squares. The matrix is tall and skinny, and MLlib's ALS would gather each sample's whole
column in one task. Here the matrix stays partitioned by site: each task solves for its own site
factors and returns partial sums per sample, so an iteration is one scan with no matrix shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from methylmend.columns import SAMPLE_SITE_KEY, SITE_KEY
from methylmend.functions.estimates import clip_percent
from methylmend.functions.statistics import EPSILON
from methylmend.operators.matrix import build_site_matrix
from methylmend.operators.numbering import index_samples
from methylmend.options import SearchOptions
from methylmend.runtime.scratch import materialise
from methylmend.runtime.sizing import broadcast_if_small, create_local_dataframe


def complete_matrix(
    trusted_df: DataFrame,
    samples_df: DataFrame,
    *,
    rank: int = 3,
    penalty: float = 2.0,
    tolerance: float = 1e-3,
    holdout_every: int = 10,
    seed: int = SearchOptions.seed,
) -> DataFrame:
    """Return an ``estimate`` for every cell whose sample and site both have training data.

    ``cell_role`` is ``train``, ``gap``, or ``holdout`` for a trusted value excluded from the fit
    for evaluation. Held-out cells are staggered by sample so that no site loses all its values.
    ``penalty`` is the regularisation strength in percentage points: a factor that explains less
    is shrunk to zero. Fitting stops when an iteration's relative improvement in the penalised
    squared error is at most ``tolerance``.
    """
    if tolerance <= 0:
        raise ValueError("tolerance must be positive")

    def is_held_out(sample_no: Column) -> Column:
        return (F.col("start_pos") + sample_no) % holdout_every == 0

    sample_index_df = index_samples(samples_df)
    train_values = F.transform(
        "methylations", lambda value, idx: F.when(~is_held_out(idx), value)
    )
    matrix_df = materialise(
        build_site_matrix(
            trusted_df.withColumn("imputed", F.lit(False)), sample_index_df
        )
        .select(
            *SITE_KEY, "methylations", F.explode(F.array(train_values)).alias("known")
        )
        .filter(F.array_max("known").isNotNull())
    )

    factors = np.random.default_rng(seed).normal(size=(sample_index_df.count(), rank))
    prev_loss = np.inf
    factors, fitted_ids, loss = _run_als_iteration(matrix_df, factors, penalty)
    while EPSILON < loss < (1 - tolerance) * prev_loss:
        prev_loss = loss
        factors, fitted_ids, loss = _run_als_iteration(matrix_df, factors, penalty)

    @F.arrow_udf("array<double>")
    def estimate(cells: pa.Array) -> pa.Array:
        offsets, _, _, site_factors = _fit_site_factors(cells, factors, penalty)
        return _to_list_array(offsets + site_factors @ factors.T)

    cells = F.arrays_zip("methylations", "estimates")
    value = F.col("cell.methylations")
    role = F.when(value.isNull(), "gap").when(
        is_held_out(F.col("sample_no")), "holdout"
    )
    fitted_df = create_local_dataframe(
        trusted_df.sparkSession, zip(fitted_ids), "sample_no bigint"
    )
    return (
        matrix_df.withColumn("estimates", estimate("known"))
        .select(*SITE_KEY, F.posexplode(cells).alias("sample_no", "cell"))
        .join(
            broadcast_if_small(sample_index_df.join(fitted_df, "sample_no")),
            "sample_no",
        )
        .select(
            *SAMPLE_SITE_KEY,
            role.otherwise("train").alias("cell_role"),
            value.alias("methylation"),
            clip_percent(F.col("cell.estimates")).alias("estimate"),
        )
    )


def _run_als_iteration(
    matrix_df: DataFrame, factors: np.ndarray, penalty: float
) -> tuple[np.ndarray, list[int], float]:
    """Run one ALS iteration and return the new sample factors, fitted sample indices and loss.

    Collects one small row per sample to the driver; ``build_site_matrix`` checks the sample count.
    """
    rank = factors.shape[1]

    def sum_normal_equations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(factors), rank, rank + 1))
        sum_sq = np.zeros(len(factors))
        for batch in batches:
            _, centred, observed, site_factors = _fit_site_factors(
                batch["known"], factors, penalty
            )
            sums[..., :rank] += _ridge_gram_matrices(observed.T, site_factors, penalty)
            sums[..., rank] += centred.T @ site_factors
            sum_sq += (centred**2).sum(axis=0) + penalty * (site_factors**2).sum(
                axis=1
            ) @ observed
        seen_ids = np.flatnonzero(sums[:, 0, 0])
        flat = sums[seen_ids].reshape(len(seen_ids), rank * (rank + 1))
        yield pa.record_batch(
            {
                "sample_no": seen_ids,
                "sums": _to_list_array(flat),
                "total": sum_sq[seen_ids],
            }
        )

    totals = (
        matrix_df.select("known")
        .mapInArrow(
            sum_normal_equations, "sample_no bigint, sums array<double>, total double"
        )
        .groupBy("sample_no")
        .agg(
            F.array(*[F.sum(F.col("sums")[i]) for i in range(rank * (rank + 1))]),
            F.sum("total"),
        )
        .collect()
    )
    fitted_ids = [sample_no for sample_no, _, _ in totals]
    equations = np.reshape([sums for _, sums, _ in totals], (-1, rank, rank + 1))
    new_factors = np.zeros_like(factors)
    new_factors[fitted_ids] = np.linalg.solve(
        equations[..., :rank], equations[..., rank:]
    )[..., 0]
    explained = np.sum(new_factors[fitted_ids] * equations[..., rank])
    return new_factors, fitted_ids, sum(total for _, _, total in totals) - explained


def _fit_site_factors(
    cells: pa.Array, factors: np.ndarray, penalty: float
) -> tuple[np.ndarray, ...]:
    """Return the offsets, centred values, observation mask and site factors for a batch of sites.

    The offset is fitted jointly with the factors. A plain mean would be biased towards whichever
    kind of sample happens to cover the site.
    """
    values = (
        cells.flatten().to_numpy(zero_copy_only=False).reshape(len(cells), len(factors))
    )
    observed = np.isfinite(values).astype(float)
    values = np.nan_to_num(values)
    design_matrix = np.column_stack([np.ones(len(factors)), factors])
    gram = _ridge_gram_matrices(observed, design_matrix, penalty)
    gram[:, 0, 0] = observed.sum(axis=1)
    solution = np.linalg.solve(gram, (values @ design_matrix)[..., None])[..., 0]
    offsets = solution[:, :1]
    return offsets, (values - offsets) * observed, observed, solution[:, 1:]


def _ridge_gram_matrices(
    observed: np.ndarray, factors: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the ridge-regularised Gram matrix of ``factors`` for each row of ``observed``."""
    outer = factors[:, :, None] * factors[:, None, :] + penalty * np.eye(
        factors.shape[1]
    )
    return np.tensordot(observed, outer, axes=1)


def _to_list_array(rows: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(offsets, rows.ravel())
