"""Assign consecutive row numbers without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from methylmend.columns import SAMPLE
from methylmend.runtime.scratch import materialise
from methylmend.runtime.sizing import broadcast_if_small, create_local_dataframe

# monotonically_increasing_id stores the row number in the low 33 bits and the partition ID above.
_PARTITION_SHIFT = 33


def with_row_index(df: DataFrame, order: Sequence[str], index_col: str) -> DataFrame:
    """Add ``index_col``, a consecutive zero-based row index in the given order.

    Rows are range-partitioned and numbered per partition. Only the partition counts are collected.
    """
    with_ids = materialise(
        df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    )
    with_partition_ids = with_ids.withColumn(
        "_range", F.shiftright("_id", _PARTITION_SHIFT)
    )
    partition_sizes = dict(
        sorted(with_partition_ids.groupBy("_range").count().collect())
    )
    offsets = [
        (partition_id, start_index - (partition_id << _PARTITION_SHIFT))
        for partition_id, start_index in zip(
            partition_sizes, accumulate(partition_sizes.values(), initial=0)
        )
    ]
    lookup = create_local_dataframe(
        df.sparkSession, offsets, "_range bigint, _offset bigint"
    )
    return with_partition_ids.join(broadcast_if_small(lookup), "_range").select(
        *df.columns, (F.col("_id") + F.col("_offset")).alias(index_col)
    )


def index_samples(df: DataFrame) -> DataFrame:
    """Return the distinct samples with a zero-based ``sample_no`` in code point order."""
    return with_row_index(df.select(SAMPLE).distinct(), [SAMPLE], "sample_no")
