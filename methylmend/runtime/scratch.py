"""Materialisation of intermediate tables in the cluster's shared checkpoint directory.

A table used by several steps is written once as Parquet. Unlike a cached table, it survives
executor loss, and each reader benefits from column pruning and predicate pushdown.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from methylmend.runtime.files import ScratchFolder, escape_glob
from methylmend.runtime.session import is_local
from methylmend.runtime.splits import MAX_SPLIT_BYTES, read_in_small_splits

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "scratch", default=None
)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, which must be configured except in local mode."""
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return an unused path ending in ``name`` under the shared checkpoint directory."""
    folder = ScratchFolder(spark, checkpoint_root(spark))
    folder.discard_on_exit()
    tracked_folders = _scoped_folders.get()
    if tracked_folders is not None:
        tracked_folders.append(folder)
    return f"{folder.location}/{name}"


def materialise(df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to scratch space as Parquet and return a DataFrame that reads it back."""
    spark = df.sparkSession
    path = scratch_path(spark, "rows")
    df.write.parquet(path, partitionBy=partition_by, compression="zstd")
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def materialise_narrow(df: DataFrame) -> DataFrame:
    """Materialise a large, narrow table and read it back with ``read_in_small_splits``."""
    spark = df.sparkSession
    path = scratch_path(spark, "rows")
    df.write.option("parquet.block.size", MAX_SPLIT_BYTES).parquet(
        path, compression="zstd"
    )
    return read_in_small_splits(
        spark, lambda session: session.read.schema(df.schema).parquet(escape_glob(path))
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in this context on exit, rather than at application shutdown.

    DataFrames built inside the context must not be used after it exits.
    """
    tracked_folders: list[ScratchFolder] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            folder.discard()
