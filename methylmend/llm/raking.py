"""Iterative proportional fitting (raking) of sampling probabilities to target token margins.

A cell is a combination of one value from each dimension. Its probability is the product of one
factor per value, capped at 1. Small tables are raked in memory. For large ones, such as a table
with one source per host, tasks fit the factors of the highest-cardinality dimension and only the
sums over that dimension are collected to the driver. Both paths run the same sweeps.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from methylmend.runtime.scratch import materialise
from methylmend.runtime.sizing import (
    MAX_BROADCAST_BYTES,
    MAX_BROADCAST_ROWS,
    create_local_dataframe,
)

# A sweep that changes the token totals by less than this fraction of the tolerance has stalled on
# conflicting targets.
_STALL_FACTOR = 1e-3
# Conflicting targets make the rates diverge. These limits keep the product of any two rates finite.
_RATE_LIMITS = 1e-100, 1e100
_LIST_COLUMNS = ["number", "cell", "n_rows", "tokens"]


@dataclass(frozen=True)
class Tempered:
    """Targets proportional to ``tokens ** exponent``: 1 keeps the distribution, 0 is uniform."""

    exponent: float


Target = Mapping[Hashable, float] | Tempered
# The category code of each cell, and the target token total of each category.
Margin = tuple[np.ndarray, np.ndarray]


def compute_margins(
    cells: pa.Table, targets: Mapping[str, Target], budget: float
) -> list[Margin]:
    """Allocate ``budget`` along each dimension of a table with ``cell`` and ``tokens`` columns."""
    tokens = cells["tokens"].to_numpy()
    combinations = cells["cell"].to_pylist()
    margins = []
    for dimension, target in targets.items():
        value_codes: dict[Hashable, int] = {}
        codes = np.array(
            [
                value_codes.setdefault(c[dimension], len(value_codes))
                for c in combinations
            ],
            int,
        )
        supply = np.bincount(codes, tokens)
        if isinstance(target, Tempered):
            weights = supply**target.exponent
        else:
            weights = np.array([target.get(value, 0) for value in value_codes], float)
        margins.append((codes, allocate_budget(budget, weights, supply)))
    return margins


def allocate_budget(
    budget: float, weights: np.ndarray, supply: np.ndarray
) -> np.ndarray:
    """Allocate a budget in proportion to ``weights``, capping each allocation at its ``supply``."""
    allocated = np.zeros(len(weights))
    active = weights > 0
    while active.any():
        proposed = (budget - allocated.sum()) * weights * active / weights[active].sum()
        exceeds_supply = proposed > supply
        if not exceeds_supply.any():
            return allocated + proposed
        allocated[exceeds_supply] = supply[exceeds_supply]
        active &= ~exceeds_supply
    return allocated


def rake(
    tokens: np.ndarray, margins: Sequence[Margin], tolerance: float, max_sweeps: int
) -> tuple[np.ndarray, float]:
    """Return the cell probabilities and the maximum absolute margin error, in tokens.

    If targets conflict, the last margin takes precedence.
    """
    *other_margins, last_margin = margins
    code_matrix = np.array(
        [np.zeros(len(tokens), int), *(codes for codes, _ in other_margins)]
    )
    combinations, combination_ids = np.unique(code_matrix, axis=1, return_inverse=True)
    coarse_margins = [
        (codes, target_totals)
        for codes, (_, target_totals) in zip(combinations[1:], other_margins)
    ]

    def compute_probabilities(rates: np.ndarray) -> np.ndarray:
        return np.minimum(
            _scale_to_margin(last_margin, tokens, rates[combination_ids.ravel()]), 1
        )

    def compute_expected_tokens(rates: np.ndarray) -> np.ndarray:
        return np.bincount(
            combination_ids.ravel(), tokens * compute_probabilities(rates)
        )

    rates = _fit_combination_rates(
        combinations.shape[1],
        coarse_margins,
        compute_expected_tokens,
        tolerance,
        max_sweeps,
    )
    probabilities = compute_probabilities(rates)
    return probabilities, _max_margin_error(tokens * probabilities, margins)


def rake_in_spark(
    cells: DataFrame,
    targets: Mapping[str, Target],
    budget: float,
    tolerance: float,
    max_sweeps: int,
) -> tuple[DataFrame, float]:
    """Add ``probability`` to a materialised table of ``cell``, ``n_rows`` and ``tokens``.

    Runs the same sweeps as ``rake``, scanning the cells once per sweep. The last dimension may have
    any cardinality, but the combinations of the others must be small enough to broadcast.
    """
    cell = F.col("cell")
    expected_tokens = F.sum(F.col("tokens") * F.col("probability"))
    *coarse_dims, fine_dim = targets
    coarse_key = cell.withField(fine_dim, F.lit(0))
    coarse_totals = cells.groupBy(coarse_key.alias("cell")).agg(
        F.sum("tokens").alias("tokens")
    )
    coarse_cells = coarse_totals.orderBy("cell").limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if (
        coarse_cells.num_rows > MAX_BROADCAST_ROWS
        or coarse_cells.nbytes > MAX_BROADCAST_BYTES
    ):
        raise ValueError(
            f"the dimensions besides {fine_dim} make more cells than a broadcast holds"
        )
    id_lookup = pa.table(
        {"rest": coarse_cells["cell"], "number": np.arange(coarse_cells.num_rows)}
    )
    id_lookup = F.broadcast(cells.sparkSession.createDataFrame(id_lookup))
    groups = _lines(
        cells.join(id_lookup, coarse_key == F.col("rest")),
        fine_dim,
        targets[fine_dim],
        budget,
    )

    def compute_expected_tokens(rates: np.ndarray) -> np.ndarray:
        sums = (
            _fit_group_rates(groups, rates)
            .groupBy("number")
            .agg(expected_tokens.alias("kept"))
        )
        return sums.toArrow().sort_by("number")["kept"].to_numpy()

    margins = compute_margins(
        coarse_cells, {name: targets[name] for name in coarse_dims}, budget
    )
    rates = _fit_combination_rates(
        coarse_cells.num_rows, margins, compute_expected_tokens, tolerance, max_sweeps
    )
    fitted = materialise(_fit_group_rates(groups, rates))
    errors = fitted.groupBy(cell[fine_dim]).agg(
        F.abs(expected_tokens - F.max("wanted")).alias("miss")
    )
    max_error = max(
        _max_margin_error(compute_expected_tokens(rates), margins),
        errors.agg(F.max("miss")).first()[0],
    )
    return fitted.select(*cells.columns, "probability"), max_error


def _fit_combination_rates(
    n_combinations: int,
    margins: Sequence[Margin],
    compute_expected_tokens: Callable[[np.ndarray], np.ndarray],
    tolerance: float,
    max_sweeps: int,
) -> np.ndarray:
    """Fit a rate for each combination of all dimensions except the last.

    The last dimension is fitted inside ``compute_expected_tokens``.
    """
    rates = _initial_rates(n_combinations, margins)
    expected_tokens = np.inf
    for _ in range(max_sweeps if margins else 0):
        expected_tokens, previous_tokens = (
            compute_expected_tokens(rates),
            expected_tokens,
        )
        if _has_converged(expected_tokens, previous_tokens, margins, tolerance):
            break
        adjustment = np.ones(n_combinations)
        for codes, target_totals in margins:
            totals = np.maximum(
                np.bincount(codes, expected_tokens * adjustment), _RATE_LIMITS[0]
            )
            adjustment = _clip_rates(adjustment * (target_totals / totals)[codes])
        rates = _clip_rates(rates * adjustment)
    return rates


def _lines(
    cells: DataFrame, dimension: str, target: Target, budget: float
) -> DataFrame:
    """Collect cells into arrays per dimension value and add its target token total, ``wanted``."""
    groups = (
        cells.groupBy(F.col("cell")[dimension].alias("value"))
        .agg(
            F.sort_array(F.collect_list(F.struct(*_LIST_COLUMNS))).alias("cells"),
            F.sum("tokens").alias("supply"),
        )
        .select("value", "supply", *[f"cells.{name}" for name in _LIST_COLUMNS])
    )
    supply, weight = F.col("supply"), F.col("weight")
    if isinstance(target, Tempered):
        groups = groups.withColumn("weight", supply**target.exponent)
    else:
        schema = f"listed {dict(groups.dtypes)['value']}, weight double"
        weights = create_local_dataframe(cells.sparkSession, target.items(), schema)
        groups = groups.join(weights, F.expr("value <=> listed"), "left").fillna(
            {"weight": 0}
        )
    groups = materialise(groups.select("supply", "weight", *_LIST_COLUMNS))

    # As in allocate_budget, redistribute the excess from supply-capped values to the others.
    scale = 0.0
    while True:
        exceeds_supply = scale * weight > supply
        remaining = budget - F.sum(F.when(exceeds_supply, supply).otherwise(0))
        next_scale = groups.agg(
            F.try_divide(remaining, F.sum(F.when(~exceeds_supply, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return groups.withColumn("wanted", F.least(scale * weight, supply))
        scale = next_scale


def _fit_group_rates(groups: DataFrame, rates: np.ndarray) -> DataFrame:
    """Scale ``rates`` to each group's target total, then explode the groups back into cells."""

    def fit_probabilities(
        combination_ids: pa.Array, tokens: pa.Array, target_totals: pa.Array
    ) -> pa.Array:
        margin = (
            combination_ids.value_parent_indices().to_numpy(),
            target_totals.to_numpy(),
        )
        cell_rates = rates[combination_ids.flatten().to_numpy()]
        scaled = _scale_to_margin(margin, tokens.flatten().to_numpy(), cell_rates)
        offsets = np.append(0, np.cumsum(combination_ids.value_lengths()))
        return pa.ListArray.from_arrays(offsets, np.minimum(scaled, 1))

    probability = F.arrow_udf(fit_probabilities, "array<double>")(
        "number", "tokens", "wanted"
    )
    return groups.withColumn("probability", probability).select(
        "wanted", F.inline_outer(F.arrays_zip(*_LIST_COLUMNS, "probability"))
    )


def _scale_to_margin(
    margin: Margin, tokens: np.ndarray, rates: np.ndarray
) -> np.ndarray:
    """Scale each value's rates to its target total, counting any rate above 1 as 1."""
    codes, target_totals = margin
    factors = np.zeros(len(target_totals))
    saturated = np.zeros(len(codes), bool)
    while True:
        remaining = target_totals - np.bincount(codes, tokens * saturated)
        weights = np.bincount(codes, tokens * rates * ~saturated)
        next_factors = np.divide(
            remaining, weights, out=np.zeros(len(target_totals)), where=weights > 0
        )
        factors = np.maximum(factors, next_factors)
        scaled = factors[codes] * rates
        if not (scaled[~saturated] > 1).any():
            return scaled
        saturated |= scaled > 1


def _initial_rates(n_cells: int, margins: Sequence[Margin]) -> np.ndarray:
    rates = np.ones(n_cells)
    for codes, target_totals in margins:
        rates[target_totals[codes] <= 0] = 0
    return rates


def _clip_rates(rates: np.ndarray) -> np.ndarray:
    return np.clip(rates, *_RATE_LIMITS) * (rates > 0)


def _has_converged(
    expected_tokens: np.ndarray,
    previous_tokens: np.ndarray | float,
    margins: Sequence[Margin],
    tolerance: float,
) -> bool:
    delta = np.abs(expected_tokens - previous_tokens).sum()
    return (
        _max_margin_error(expected_tokens, margins) <= tolerance
        or delta <= _STALL_FACTOR * tolerance
    )


def _max_margin_error(expected_tokens: np.ndarray, margins: Sequence[Margin]) -> float:
    errors = (
        np.abs(np.bincount(codes, expected_tokens) - target_totals).max(initial=0)
        for codes, target_totals in margins
    )
    return float(max(errors, default=0))
