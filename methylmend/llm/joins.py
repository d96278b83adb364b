"""Lookup joins that use salting to handle heavily skewed join keys."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from methylmend.runtime.scratch import materialise
from methylmend.runtime.sizing import MAX_BROADCAST_BYTES

MIN_ROWS_PER_SLICE = 100

_ENTRY_OVERHEAD_BYTES = 128


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def lookup_join(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    output_column: str,
    *,
    wide: bool = False,
) -> DataFrame:
    """Left join ``lookup_df`` and add its ``value`` as ``output_column``, or null if unmatched.

    The join is null-safe. ``lookup_df`` must have one row per ``key``, with ``n_rows`` giving that
    key's row count in ``df``. Hot keys, which exceed one shuffle partition's share of the rows, are
    salted into buckets of that size. There are fewer hot keys than partitions, so they are
    broadcast. ``lookup_df`` is materialised first so Spark can choose the join strategy from its
    actual size.

    Set ``wide`` for large rows such as full documents, which cost far more to shuffle than the
    lookup table. The table is then broadcast if its measured size is within
    ``MAX_BROADCAST_BYTES``.
    """
    lookup_df = materialise(lookup_df.select("key", "n_rows", "value"))
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    entry_bytes = (
        F.octet_length(F.struct("key", "value").cast("string")) + _ENTRY_OVERHEAD_BYTES
    )
    total_rows, n_bytes = lookup_df.agg(
        F.sum("n_rows"), F.sum(entry_bytes if wide else F.lit(0))
    ).first()
    rows_per_bucket = max(
        MIN_ROWS_PER_SLICE, math.ceil((total_rows or 0) / n_partitions)
    )
    n_buckets = F.greatest(F.ceil(F.col("n_rows") / rows_per_bucket), F.lit(1))

    key_col, hot_key_col, lookup_col = (
        unique_column_name(df, base_name) for base_name in ("key", "hot", "found")
    )
    salt_col = unique_column_name(df, "salt")
    hot_keys_df = lookup_df.filter(n_buckets > 1).select(
        F.struct("key", n_buckets.alias("n")).alias(hot_key_col)
    )
    salted_lookup_df = lookup_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    ).select(F.struct("key", "salt", "value").alias(lookup_col))
    if wide and (n_bytes or 0) <= MAX_BROADCAST_BYTES:
        salted_lookup_df = F.broadcast(salted_lookup_df)
    # Derive the salt from row content so that partitioning is deterministic across task retries.
    hashable_cols = [
        _quote_identifier(column) for column, dtype in df.dtypes if _is_hashable(dtype)
    ]
    salt = F.pmod(F.xxhash64(key_col, *hashable_cols), F.col(hot_key_col)["n"])
    join_condition = F.col(key_col).eqNullSafe(F.col(lookup_col)["key"]) & (
        F.col(salt_col) == F.col(lookup_col)["salt"]
    )
    return (
        df.withColumn(key_col, key)
        .join(
            F.broadcast(hot_keys_df),
            F.col(key_col).eqNullSafe(F.col(hot_key_col)["key"]),
            "left",
        )
        .withColumn(salt_col, F.when(F.col(hot_key_col).isNotNull(), salt).otherwise(0))
        .join(salted_lookup_df, join_condition, "left")
        .withColumn(output_column, F.col(lookup_col)["value"])
        .drop(key_col, hot_key_col, salt_col, lookup_col)
    )


def _quote_identifier(column: str) -> str:
    return f"`{column.replace('`', '``')}`"


def _is_hashable(data_type: str) -> bool:
    return "map<" not in data_type and "variant" not in data_type
