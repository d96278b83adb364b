"""Stratified corpus sampling that jointly matches target token shares by source, language and topic.

Spark aggregates token counts per cell, where a cell is a combination of one value from each
dimension. Iterative proportional fitting (raking) fits those counts to the targets, giving each cell
a sampling probability, and each document is then sampled independently. Documents are never sorted,
and are shuffled only if the cell table is too large to broadcast.
"""

from __future__ import annotations

import logging
import math
from collections import Counter
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from methylmend.llm.joins import unique_column_name, lookup_join
from methylmend.llm.raking import (
    Target,
    Tempered,
    compute_margins,
    rake,
    rake_in_spark,
    allocate_budget,
)
from methylmend.runtime.scratch import materialise
from methylmend.runtime.sizing import MAX_BROADCAST_BYTES, MAX_BROADCAST_ROWS

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SamplingMixture:
    """Sampling probabilities by cell.

    Attributes:
        dimensions: The columns whose values define a cell.
        cells: One row per ``cell`` struct, with its ``n_rows``, ``tokens`` and ``probability``.
        miss: The maximum error between a value's expected tokens and its target, as a fraction of
            the budget. Close to 0 unless the corpus cannot satisfy all targets at once.
        few_cells: Whether the cell table was measured to be small enough to broadcast.
    """

    dimensions: Sequence[str]
    cells: DataFrame
    miss: float
    few_cells: bool

    def assign(
        self, documents: DataFrame, *, keys: Sequence[str] = ("doc_id",), seed: int = 0
    ) -> DataFrame:
        """Add ``probability`` and ``selected``, overwriting any existing columns with those names.

        Selection uses a hash of ``seed`` and ``keys``, so it is deterministic across task retries.
        Rows with equal keys, including nulls, get the same hash. Unknown cells have probability 0.
        """
        temp_column = unique_column_name(documents, "entry")
        cell = F.struct(*self.dimensions)
        if self.few_cells:
            lookup = F.broadcast(
                self.cells.select(F.struct("cell", "probability").alias(temp_column))
            )
            joined = documents.join(lookup, cell == F.col(temp_column)["cell"], "left")
        else:
            lookup = self.cells.withColumns(
                {"key": F.col("cell"), "value": F.struct("probability")}
            )
            joined = lookup_join(documents, cell, lookup, temp_column)
        probability = F.coalesce(F.col(temp_column)["probability"], F.lit(0.0))
        sampling_struct = F.struct(
            probability.alias("p"), _uniform_hash(keys, seed).alias("draw")
        )
        return (
            joined.withColumn(temp_column, sampling_struct)
            .withColumn("probability", F.col(temp_column)["p"])
            .withColumn(
                "selected", F.col(temp_column)["draw"] < F.col(temp_column)["p"]
            )
            .drop(temp_column)
        )

    def sample(
        self, documents: DataFrame, *, keys: Sequence[str] = ("doc_id",), seed: int = 0
    ) -> DataFrame:
        """Return the rows selected by ``assign``, with their original columns unchanged."""
        row_column = unique_column_name(documents, "row")
        required_columns = dict.fromkeys([*self.dimensions, *keys])
        wrapped = documents.select(*required_columns, F.struct("*").alias(row_column))
        return (
            self.assign(wrapped, keys=keys, seed=seed)
            .filter("selected")
            .select(f"{row_column}.*")
        )


def fit_mixture(
    documents: DataFrame,
    targets: Mapping[str, Target],
    *,
    budget_share: float,
    tokens_column: str = "n_tokens",
    tolerance: float = 1e-7,
    max_sweeps: int = 2000,
    max_local_cells: int = MAX_BROADCAST_ROWS,
) -> SamplingMixture:
    """Fit sampling probabilities that keep ``budget_share`` of all tokens in the target proportions.

    ``targets`` maps each dimension to either relative weights for its values or ``Tempered``.
    Null is treated as a regular value, and values omitted from explicit weights are not sampled.
    Sampling is without replacement: a value with too few tokens is kept in full, and its shortfall
    is redistributed to the others. Remaining conflicts are logged and reported in ``miss``. In that
    case the highest-cardinality dimension takes priority, with ties going to the last one listed.

    Null and negative token counts are treated as 0, duplicate rows are counted separately, and an
    empty input gives an empty mixture. Up to ``max_local_cells`` cells are raked on the driver;
    larger tables use ``rake_in_spark``. Both paths produce the same probabilities.
    """
    if not targets or not 0 < budget_share <= 1:
        raise ValueError(
            "give at least one dimension, and a budget_share above 0 and at most 1"
        )
    for dimension, target in targets.items():
        values = [target.exponent] if isinstance(target, Tempered) else target.values()
        if not all(0 <= value < math.inf for value in values):
            raise ValueError(
                f"the target of {dimension} must be finite and not negative"
            )
    cells = materialise(_aggregate_cells(documents, list(targets), tokens_column))
    sums = [F.sum("tokens"), F.sum(F.octet_length(F.col("cell").cast("string")))]
    distinct_counts = [
        F.count_distinct(F.struct(F.col("cell")[name])) for name in targets
    ]
    n_cells, total_tokens, n_bytes, *n_values = cells.agg(
        F.count("*"), *sums, *distinct_counts
    ).first()
    cardinalities = dict(zip(targets, n_values))
    sorted_targets = {
        name: targets[name] for name in sorted(targets, key=cardinalities.get)
    }
    budget = budget_share * (total_tokens or 0)
    can_broadcast = n_cells <= max_local_cells and (n_bytes or 0) <= MAX_BROADCAST_BYTES
    stopping_criteria = tolerance * budget, max_sweeps
    if can_broadcast:
        table = cells.orderBy("cell").toArrow()
        margins = compute_margins(table, sorted_targets, budget)
        probabilities, max_error = rake(
            table["tokens"].to_numpy(), margins, *stopping_criteria
        )
        table = table.append_column(
            "probability", pa.array(probabilities, pa.float64())
        )
        cells = documents.sparkSession.createDataFrame(table)
    else:
        cells, max_error = rake_in_spark(
            cells, sorted_targets, budget, *stopping_criteria
        )
    max_error = max_error / budget if budget else 0.0
    if max_error > tolerance:
        _log.warning(
            "the mixture misses a target by %.2g of the token budget", max_error
        )
    return SamplingMixture(list(targets), cells, max_error, can_broadcast)


def compute_nested_weights(
    documents: DataFrame,
    hierarchy: Mapping[str, Tempered],
    *,
    budget_share: float,
    tokens_column: str = "n_tokens",
) -> dict[Hashable, float]:
    """Compute target weights for the second of two dimensions, tempered within each value of the first.

    When one dimension nearly determines the other, tempering them separately gives conflicting targets.
    """
    (outer, outer_target), (inner, inner_target) = hierarchy.items()
    cells = _aggregate_cells(documents, [outer, inner], tokens_column)
    table = cells.orderBy("cell").limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if table.num_rows > MAX_BROADCAST_ROWS or table.nbytes > MAX_BROADCAST_BYTES:
        raise ValueError(f"{outer} and {inner} make more cells than a broadcast holds")
    tokens = table["tokens"].to_numpy()
    values = table["cell"].to_pylist()
    weights = Counter()
    ((codes, budgets),) = compute_margins(
        table, {outer: outer_target}, budget_share * tokens.sum()
    )
    groups = np.split(np.arange(len(codes)), np.flatnonzero(np.diff(codes)) + 1)
    for indices, budget in zip(groups, budgets):
        shares = allocate_budget(
            budget, tokens[indices] ** inner_target.exponent, tokens[indices]
        )
        weights.update(
            {values[cell][inner]: float(share) for cell, share in zip(indices, shares)}
        )
    return dict(weights)


def _aggregate_cells(
    documents: DataFrame, dimensions: Sequence[str], tokens_column: str
) -> DataFrame:
    n_tokens = F.sum(F.greatest(F.col(tokens_column), F.lit(0))).cast("double")
    by_cell = documents.groupBy(F.struct(*dimensions).alias("cell"))
    return by_cell.agg(F.count("*").alias("n_rows"), n_tokens.alias("tokens"))


def _uniform_hash(keys: Sequence[str], seed: int) -> Column:
    """Hash ``seed`` and ``keys`` to a uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / 2.0**53
