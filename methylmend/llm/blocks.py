"""Store a table as Parquet blocks that each task reads directly, one at a time.

A search compares every query with every row. Shuffling the queries would replicate them for each
shard, and broadcasting would limit their number. Instead, they are written to the shared
checkpoint directory, and the rows being searched are not shuffled.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from methylmend.runtime.files import Folder
from methylmend.runtime.scratch import scratch_path
from methylmend.runtime.task_files import resolve_location


def write_blocks(df: DataFrame, max_rows_per_block: int) -> list[str]:
    """Write ``df`` to files of at most ``max_rows_per_block`` rows and return their locations."""
    path = scratch_path(df.sparkSession, "blocks")
    df.hint("rebalance").write.option("maxRecordsPerFile", max_rows_per_block).parquet(
        path
    )
    files = Folder(df.sparkSession, path).files()
    return [file.location for file in files if file.name.startswith("part-")]


def read_block(location: str) -> pa.Table:
    """Read one block. An inaccessible file fails the task rather than giving partial results."""
    file_system, path = resolve_location(location)
    with file_system.open_input_file(path) as file:
        return pq.ParquetFile(file).read(use_threads=False).combine_chunks()
