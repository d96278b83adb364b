"""Caching, join and partitioning strategies based on data and cluster size."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from methylmend.runtime.scratch import materialise
from methylmend.runtime.session import is_local

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 << 20
MAX_REREAD_BYTES = 64 << 20
# A row takes about six bytes on disk, but several hundred in a sort or a hash table.
MIN_TASK_BYTES = 512 << 10
MAX_TASK_BYTES = 8 << 20

PARTITION_ID = "_part"

_UNKNOWN_BYTES = 2**63 - 1


def cache_or_materialise(df: DataFrame) -> DataFrame:
    """Eagerly compute a narrow, typically small table (e.g. one row per sample) for reuse.

    It is kept in memory if it is within the broadcast row and byte limits, and written to scratch
    space otherwise.
    """
    return _cache_or_materialise(df)[0]


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Cache or materialise a lookup table and add a hint for joining it to a large table.

    A small table is broadcast, to avoid shuffling the large side on a low-cardinality key such as
    the sample. A larger one uses a sort-merge join, where AQE splits skewed partitions.
    """
    return prepare_lookup_with_count(df)[0]


def prepare_lookup_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Return the result of ``broadcast_if_small`` together with its row count."""
    lookup_df, n_rows, is_small = _cache_or_materialise(df)
    return lookup_df.hint("broadcast" if is_small else "merge"), n_rows


def prepare_bounded_lookup(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a join hint to a lookup table based on a row count bound unknown to the planner."""
    return df.hint("broadcast" if max_rows <= MAX_BROADCAST_ROWS else "shuffle_hash")


def hint_hash_join_if_bounded(df: DataFrame) -> DataFrame:
    """Hint a shuffled hash join with ``df`` as the build side, to avoid sorting the larger side.

    No hint is added if Spark can auto-broadcast the table, or if it is too large for the session's
    shuffle partitions, because the hash table cannot spill.
    """
    sql_conf = df.sparkSession._jconf
    max_bytes = MAX_TASK_BYTES * sql_conf.numShufflePartitions()
    use_hash_join = (
        sql_conf.autoBroadcastJoinThreshold() < _estimate_input_bytes(df) <= max_bytes
    )
    return df.hint("shuffle_hash") if use_hash_join else df


def _cache_or_materialise(df: DataFrame) -> tuple[DataFrame, int, bool]:
    # An oversized result needs a second pass. Rereading is only cheaper for small inputs, so
    # materialise up front when the input is large.
    stored_df = (
        materialise(df) if _estimate_input_bytes(df) > MAX_REREAD_BYTES else None
    )
    head = (stored_df or df).limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if head.num_rows <= MAX_BROADCAST_ROWS and head.nbytes <= MAX_BROADCAST_BYTES:
        return df.sparkSession.createDataFrame(head, df.schema), head.num_rows, True
    stored_df = stored_df or materialise(df)
    return stored_df, stored_df.count(), False


def _estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the source tables of ``df`` from plan statistics."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def spread(df: DataFrame, *keys: str | Column, waves: int = 1) -> DataFrame:
    """Repartition ``df`` by ``keys`` across the whole cluster, regardless of its size.

    AQE coalesces partitions by byte size, which leaves too little parallelism before an explode or
    an expensive per-row computation. ``waves`` sets the number of tasks per core, to balance the
    load when the cost per group is skewed.
    """
    spark = df.sparkSession
    n_tasks = max(
        get_cluster_parallelism(spark), waves * spark.sparkContext.defaultParallelism
    )
    return df.repartition(n_tasks, *keys)


def get_cluster_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to fully utilise the cluster."""
    n_tasks = spark.sparkContext.defaultParallelism
    if not is_local(spark):
        # The cluster may autoscale beyond its current core count.
        n_tasks = max(n_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return n_tasks


def estimate_task_count(df: DataFrame, n_copies: int = 1) -> int:
    """Estimate the task count at which each task can hold ``n_copies`` of its partition."""
    spark = df.sparkSession
    size = n_copies * _estimate_input_bytes(df)
    if size >= _UNKNOWN_BYTES:
        return get_cluster_parallelism(spark)
    parallelism = min(
        math.ceil(size / MIN_TASK_BYTES), spark.sparkContext.defaultParallelism
    )
    return max(1, parallelism, math.ceil(size / MAX_TASK_BYTES))


def colocate(df: DataFrame, n_tasks: int, *keys: str) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` and add the ``PARTITION_ID`` column.

    Co-partitioned tables need no shuffle for joins and windows whose keys include ``PARTITION_ID``.
    After a plain ``repartition``, Spark by default reshuffles for a join with additional keys.
    """
    keyed_df = df.withColumn(PARTITION_ID, F.pmod(F.hash(*keys), F.lit(n_tasks)))
    # Use at least two partitions: with only one, the planner drops the partitioning key.
    return keyed_df.repartitionById(max(n_tasks, 2), PARTITION_ID)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from in-memory rows, such as a file listing.

    Using Arrow gives the planner exact size statistics and avoids starting Python workers.
    """
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
