"""Batch scoring with fitted models stored as DataFrame rows.

If the models' estimated size is within the broadcast limit, they are broadcast and the rows are
scored without a shuffle. Otherwise each sample's rows are salted into even slices by a hash of the
site, and its model is replicated to each slice. Either way, neither a large sample nor a common
combination of features causes task skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from methylmend.columns import FEATURES, SAMPLE, SAMPLE_SITE_KEY
from methylmend.models.trees import Tree, distinct_cells, sum_tree_predictions
from methylmend.runtime.scratch import materialise
from methylmend.runtime.sizing import MAX_BROADCAST_BYTES, broadcast_if_small, spread

ROWS_PER_SLICE = 200_000

# Ten bytes per leaf and its split, plus fixed overheads for each tree and for the other columns.
_MODEL_BYTES_EXPR = (
    "aggregate(trees, 2000L, (total, tree) -> total + 16 + 10 * size(tree.leaves))"
)

TREES_TYPE = "array<struct<features: array<tinyint>, thresholds: array<tinyint>, leaves: array<double>>>"

# A prediction is the linear function in ``weights`` plus the sum of the ``trees``, which split on
# the bins defined by ``edges``. ``search_id`` is a hash of the search's training rows and options.
MODEL_SCHEMA = (
    "sample_name string, model_id string, search_id bigint, feature_means array<double>, "
    f"edges array<array<double>>, weights array<double>, trees {TREES_TYPE}"
)


def predict(df: DataFrame, models: DataFrame, key: str = SAMPLE) -> DataFrame:
    """Add ``model_id`` and the unclipped ``prediction``, dropping rows that have no model.

    All input columns are passed through, so predictions need not be joined back to their sites.
    """
    return predict_in_place(df, models, F.lit(True), key).filter(
        F.isnotnull("prediction")
    )


def predict_in_place(
    df: DataFrame, models: DataFrame, condition: Column, key: str = SAMPLE
) -> DataFrame:
    """Score rows that match ``condition`` and have a model. Other rows get null predictions."""

    def score(table: pa.Table, group_models: list[dict]) -> pa.Table:
        selected = table["_wanted"].to_numpy() & bool(group_models)
        predictions = np.zeros(len(table))
        if selected.any():
            predictions[selected] = make_predictor(
                table.select(FEATURES).filter(selected), group_models[0]
            )(group_models[0])
        model_ids = pa.array([model["model_id"] for model in group_models], pa.string())
        model_id_column = model_ids.take(
            pa.array(np.zeros(len(table), np.int8), mask=~selected)
        )
        with_model_id = table.drop_columns("_wanted").append_column(
            "model_id", model_id_column
        )
        return with_model_id.append_column(
            "prediction", pa.array(predictions, mask=~selected)
        )

    flagged = df.withColumn("_wanted", F.coalesce(condition, F.lit(False)))
    schema = f"{df.schema.toDDL()}, model_id string, prediction double"
    return apply_models(flagged, None, models, [key], score, schema)


def apply_models(
    df: DataFrame,
    row_counts: DataFrame | None,
    models: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, list[dict]], pa.Table],
    schema: str,
) -> DataFrame:
    """Group ``df`` by ``keys`` and call ``func`` on each slice of a group with the group's models.

    ``row_counts``, if given, holds the ``count`` of rows to slice for each value of the first key.
    """
    if (
        models.agg(F.sum(F.expr(_MODEL_BYTES_EXPR))).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES:
        return _apply_by_broadcast(df, models, keys, func, schema)
    if row_counts is None:
        df = materialise(df)
        row_counts = df.groupBy(keys[0]).count()
    return _apply_by_cogroup(df, row_counts, models, keys, func, schema)


def _apply_by_broadcast(
    df: DataFrame, models: DataFrame, keys: Sequence[str], func: Callable, schema: str
) -> DataFrame:
    broadcast_models = df.sparkSession.sparkContext.broadcast(
        dict(_iter_groups(models.toArrow(), keys))
    )
    output_columns = StructType.fromDDL(schema).names

    def apply_to_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _iter_slices(batches):
            for group_key, group_rows in _iter_groups(table, keys):
                group_models = (
                    deserialise_models(broadcast_models.value[group_key])
                    if group_key in broadcast_models.value
                    else []
                )
                yield from func(group_rows, group_models).select(
                    output_columns
                ).to_batches()

    return df.mapInArrow(apply_to_partition, schema)


def _iter_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= ROWS_PER_SLICE:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _iter_groups(
    table: pa.Table, keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.Table]]:
    """Group ``table`` by ``keys`` and yield each group's key and rows."""
    table = table.combine_chunks()
    indexed = table.select(keys).append_column("_row", [np.arange(len(table))])
    groups = indexed.group_by(keys, use_threads=False).aggregate([("_row", "list")])
    for group_key, row_indices in zip(
        groups.select(keys).to_pylist(), groups["_row_list"]
    ):
        yield tuple(group_key.values()), table.take(row_indices.values)


def _apply_by_cogroup(
    df: DataFrame,
    row_counts: DataFrame,
    models: DataFrame,
    keys: Sequence[str],
    func: Callable,
    schema: str,
) -> DataFrame:
    join_key, group_keys = keys[0], [*keys, "_slice"]
    n_slices = F.ceil(F.col("count") / ROWS_PER_SLICE).alias("_slice")
    slice_counts = broadcast_if_small(row_counts.select(join_key, n_slices))
    salt = F.pmod(F.xxhash64(*SAMPLE_SITE_KEY), "_slice")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_slice") - 1))
    salted_rows = spread(
        df.join(slice_counts, join_key, "left").withColumn("_slice", salt), *group_keys
    )
    replicated_models = spread(
        models.join(slice_counts, join_key).withColumn("_slice", all_salts), *group_keys
    )

    def apply_to_group(group_rows: pa.Table, group_models: pa.Table) -> pa.Table:
        if not len(group_rows):
            return pa.table({})
        return func(group_rows.drop_columns("_slice"), deserialise_models(group_models))

    return (
        salted_rows.groupBy(*group_keys)
        .cogroup(replicated_models.groupBy(*group_keys))
        .applyInArrow(apply_to_group, schema)
    )


def make_predictor(table: pa.Table, sample_stats: dict) -> Callable[[dict], np.ndarray]:
    """Return a function that scores ``table`` with any of one sample's models.

    A missing neighbour value is copied from the other neighbour. Remaining nulls are imputed with
    the sample's ``feature_means``.
    """
    features = np.array(
        [table[name].cast(pa.float64(), safe=False) for name in FEATURES]
    )
    features[2:] = np.where(np.isnan(features[2:]), features[:1:-1], features[2:])
    imputed = np.where(
        np.isnan(features), np.array(sample_stats["feature_means"])[:, None], features
    )
    # NaN sorts last, which puts a missing distance in the farthest bin.
    edges_and_values = zip(sample_stats["edges"], [*features[:2], *imputed[2:]])
    bins = [
        np.searchsorted(edges, values, side="right")
        for edges, values in edges_and_values
    ]
    cell_bins, cell_index = distinct_cells(np.array(bins))

    def predict_with_model(model: dict) -> np.ndarray:
        intercept, *slopes = model["weights"]
        linear = sum((slope * x for slope, x in zip(slopes, imputed)), intercept)
        return linear + sum_tree_predictions(model["trees"], cell_bins)[cell_index]

    return predict_with_model


def deserialise_models(models: pa.Table) -> list[dict]:
    """Convert model rows to dictionaries, with each tree as a ``Tree`` of NumPy arrays."""
    tree_columns = [name for name in models.column_names if name.endswith("trees")]
    rows = models.drop_columns(tree_columns).to_pylist()
    for name in tree_columns:
        for row, trees in zip(rows, models[name]):
            row[name] = [
                Tree(*(field.values.to_numpy() for field in t.values())) for t in trees
            ]
    return rows
