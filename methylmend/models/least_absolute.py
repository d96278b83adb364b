"""Least absolute deviations (LAD) regression, solved to a guaranteed tolerance.

Absolute error has no fixed-size sufficient statistic, but rows with the same residual sign can be
summed without changing their total error. Each pass therefore groups a sample's rows by their
residual under the latest regression plane and solves the aggregated problem. This gives the next
plane and, by the triangle inequality, a lower bound on the optimum. A sample has converged when
its exact error is within tolerance of the bound, which usually takes two or three passes.

See Park and Klabjan, "An aggregate and iterative disaggregate algorithm with proven optimality
in machine learning", Machine Learning 105 (2016).
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from methylmend.columns import FEATURES, LABEL, SAMPLE
from methylmend.models.linear import (
    fit_linear,
    linear_prediction,
    named_weight_columns,
    solve_moments,
)
from methylmend.options import SearchOptions
from methylmend.runtime.scratch import materialise
from methylmend.runtime.sizing import prepare_lookup_with_count, spread

_MAX_PASSES, _MAX_REWEIGHTINGS = 60, 40
# When reweighting, absolute residuals are floored at this fraction of their mean.
_SMALL_RESIDUAL = 0.02
_BLOCK_COLUMNS = 8192
_STEP_SCHEMA = f"{SAMPLE} string, mae double, bound double, next_plane array<double>"


def fit_least_absolute(
    train_df: DataFrame, min_rows: int = SearchOptions.min_rows, tolerance: float = 5e-4
) -> DataFrame:
    """Fit per-sample weights whose ``mae`` is within a relative ``tolerance`` of the optimum."""
    df = materialise(train_df.select(SAMPLE, LABEL, *FEATURES).dropna())
    pending_df, _ = prepare_lookup_with_count(
        fit_linear(df, min_rows).select(
            SAMPLE,
            "n_train",
            F.array("weights").alias("planes"),
            F.lit(0.0).alias("best_bound"),
        )
    )
    converged_dfs = []
    for n_planes in range(1, _MAX_PASSES + 1):
        groups_df = _group_by_residual(df.join(pending_df, SAMPLE), n_planes)
        step_df = materialise(
            spread(groups_df, SAMPLE)
            .groupBy(SAMPLE)
            .applyInPandas(_solve_groups, _STEP_SCHEMA)
            .join(pending_df, SAMPLE)
            .withColumn("best_bound", F.greatest("best_bound", "bound"))
        )
        is_converged = F.col("mae") <= (1 + tolerance) * F.col("best_bound") + 1e-7
        weights = named_weight_columns(F.col("planes")[n_planes - 1])
        converged_dfs.append(
            step_df.where(is_converged).select(SAMPLE, "n_train", *weights, "mae")
        )
        planes = F.array_append("planes", F.col("next_plane")).alias("planes")
        pending_df, n_pending = prepare_lookup_with_count(
            step_df.where(~is_converged).select(SAMPLE, "n_train", planes, "best_bound")
        )
        if n_pending == 0:
            return reduce(DataFrame.unionByName, converged_dfs)
    raise RuntimeError(
        f"{n_pending} samples missed the tolerance after {_MAX_PASSES} passes"
    )


def _group_by_residual(df: DataFrame, n_planes: int) -> DataFrame:
    """Aggregate rows by residual sign under each plane, latest error band and coarse feature bins.

    The number of groups depends on the planes and the bands, not on the number of rows.
    """
    residuals = [
        F.col(LABEL) - linear_prediction(F.col("planes")[i]) for i in range(n_planes)
    ]
    error = F.abs(residuals[-1])
    group_keys = {
        "sides": sum(
            F.shiftleft((r > 0).cast("bigint"), i) for i, r in enumerate(residuals)
        ),
        "band": F.floor(3 * F.log2(error + 1e-3)),
        "b_level": F.floor(F.col("b_meth") / 26),
        "f_level": F.floor(F.col("f_meth") / 26),
        "b_far": F.col("b_dist") > 100,
        "f_far": F.col("f_dist") > 100,
    }
    return df.groupBy(
        SAMPLE, *[value.alias(name) for name, value in group_keys.items()]
    ).agg(
        F.count("*").alias("n"),
        *[F.sum(F.col(name).cast("double")).alias(name) for name in [*FEATURES, LABEL]],
        F.sum(error).alias("error"),
    )


def _solve_groups(groups: pd.DataFrame) -> pd.DataFrame:
    plane, lower_bound = minimise_absolute_error(
        groups[["n", *FEATURES]].to_numpy(float), groups[LABEL].to_numpy()
    )
    n_rows = groups["n"].sum()
    return pd.DataFrame(
        {
            SAMPLE: [groups[SAMPLE].iloc[0]],
            "mae": [groups["error"].sum() / n_rows],
            "bound": [lower_bound / n_rows],
            "next_plane": [plane],
        }
    )


def minimise_absolute_error(
    x: np.ndarray, y: np.ndarray, tolerance: float = 1e-6
) -> tuple[np.ndarray, float]:
    """Return the weights that minimise ``sum(|y - x @ weights|)`` and a lower bound on that sum.

    Solves the dual problem (maximise ``y @ u`` subject to ``x.T @ u = 0`` and ``|u| <= 1``) by
    affine scaling. Each step is a weighted least-squares fit, and each ``u`` gives a valid bound.
    """
    scale = np.maximum(np.abs(x).max(axis=0), 1e-300)
    basis, singular, vt = np.linalg.svd(x / scale, full_matrices=False)
    independent = singular > 1e-10 * singular[0]
    basis = basis[:, independent]

    dual = np.zeros(len(y))
    for _ in range(200):
        slack = 1 - np.abs(dual)
        coefs = np.linalg.lstsq(basis * slack[:, None], y * slack, rcond=None)[0]
        residual = y - basis @ coefs
        error = np.abs(residual).sum()
        if error - residual @ dual <= tolerance * error + 1e-9:
            break
        step = slack**2 * residual
        dual += 0.9 * step / np.max(np.abs(step) / (1 - np.sign(step) * dual))
    return vt[independent].T @ (coefs / singular[independent]) / scale, float(
        residual @ dual
    )


def column_blocks(n_columns: int) -> list[slice]:
    """Return column slices for processing a wide matrix in blocks, avoiding a full copy."""
    return [
        slice(start, start + _BLOCK_COLUMNS)
        for start in range(0, n_columns, _BLOCK_COLUMNS)
    ]


def fit_blend_weights(
    member_preds: np.ndarray, y: np.ndarray, count: np.ndarray
) -> np.ndarray:
    """Return an intercept, then a non-negative weight per row of ``member_preds``, minimising MAE.

    Uses iteratively reweighted least squares (IRLS). Each column represents ``count`` rows and is
    weighted inversely to its previous absolute residual. Empty input gives equal member weights.
    """
    if not len(y):
        return np.append(0, np.full(len(member_preds), 1 / len(member_preds)))

    def build_terms(block: slice) -> np.ndarray:
        return np.vstack([np.ones(len(y[block])), member_preds[:, block], y[block]])

    blocks = column_blocks(len(y))
    weight = count
    mae = np.inf
    for _ in range(_MAX_REWEIGHTINGS):
        norm_weight, block_terms = weight / weight.sum(), zip(
            blocks, map(build_terms, blocks)
        )
        gram = sum(
            (terms * norm_weight[block]) @ terms.T for block, terms in block_terms
        )
        blend = solve_moments(gram[np.triu_indices(len(gram))], non_negative=True)
        errors = np.abs(
            y - np.concatenate([blend @ build_terms(block)[:-1] for block in blocks])
        )
        mae, prev_mae = count @ errors / count.sum(), mae
        if mae >= (1 - 2e-5) * prev_mae or mae < 1e-9:
            break
        weight = count / np.maximum(errors, _SMALL_RESIDUAL * mae)
    return blend
