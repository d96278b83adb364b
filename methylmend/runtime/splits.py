"""Read highly compressed tables in input splits that fit in task memory.

A call or measurement takes about six bytes in Parquet, but several hundred in a hash table or
shuffle buffer. Spark's default 128 MB split therefore holds twenty million rows, all of which
spill to disk before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

MAX_SPLIT_BYTES = 16 << 20

_FILES_PER_SPLIT = 64


def read_in_small_splits(
    spark: SparkSession, scan: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Return ``scan(spark)`` with splits of at most ``MAX_SPLIT_BYTES`` or one row group.

    Split size is configured on the session that opens the files, so large tables are read through
    a cloned session. This leaves the caller's configuration and other scans unaffected.
    """
    df, sql_conf = scan(spark), spark._jconf
    size = int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes()))
    n_cores = spark.sparkContext.defaultParallelism
    n_splits = int(spark.conf.get("spark.sql.files.minPartitionNum", None) or n_cores)
    if min(sql_conf.filesMaxPartitionBytes(), size / n_splits) <= MAX_SPLIT_BYTES:
        return df

    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    open_cost = min(
        sql_conf.filesOpenCostInBytes(), MAX_SPLIT_BYTES // _FILES_PER_SPLIT
    )
    cloned_session.conf.set("spark.sql.files.maxPartitionBytes", MAX_SPLIT_BYTES)
    cloned_session.conf.set("spark.sql.files.openCostInBytes", open_cost)
    view_name = f"scan_{uuid4().hex}"
    scan(cloned_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
