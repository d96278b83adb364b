"""Compressed text files sorted by site, with a sidecar index for lookups by position.

Files use block gzip (BGZF), so any gzip reader can decompress them. Each block contains complete
lines from one chromosome and has a tab-separated entry in ``<file>.idx`` matching ``INDEX_SCHEMA``.
Spark reads that index as a table. ``<file>.csi`` indexes the same blocks for other tools.
"""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from methylmend.columns import SITE_KEY
from methylmend.runtime.files import FileInfo, Folder, url_encode_file_name
from methylmend.runtime.scratch import scratch_path, scratch_scope
from methylmend.runtime.sizing import broadcast_if_small, create_local_dataframe, spread
from methylmend.runtime.task_files import resolve_location, open_atomic_writer
from methylmend.sources import bgzf, csi
from methylmend.sources.text_files import (
    sort_by_file,
    merge_parts_in_tasks,
    open_part_file,
    list_parts_by_file,
    readable_name,
    ensure_readable_paths,
)

INDEX_SUFFIX = ".idx"
# Per block: first and last position, byte range, CRC-32 of those bytes, and total file size.
INDEX_SCHEMA = (
    "chr string, first bigint, last bigint, offset bigint, n_bytes bigint, checksum bigint, "
    "file_bytes bigint"
)

_BLOCK_SCHEMA = (
    "file_no long, block_no long, chr string, first long, last long, data binary"
)
_SPAN_BITS = 23


def write_indexed_files(
    rows: DataFrame,
    folder: str,
    *,
    key: str,
    names: Mapping[str, str],
    line: Column,
    header: str,
) -> None:
    """Write files like ``write_text_files``, but sorted by site, compressed and indexed.

    Rows are compressed in the tasks that sort them, so the final task per file only concatenates
    the blocks and records their offsets. Each ``line`` must start with its site, as in BED.
    """
    spark = rows.sparkSession
    target = Folder(spark, folder).create().location
    with scratch_scope():
        parts_dir = scratch_path(spark, "blocks")
        (
            sort_by_file(rows, key, names, SITE_KEY)
            .select(
                "file_no",
                *SITE_KEY,
                F.concat(line, F.lit("\n")).cast("binary").alias("line"),
            )
            .mapInArrow(_compress_blocks, _BLOCK_SCHEMA)
            .sortWithinPartitions("file_no", "block_no")
            .write.option("parquet.block.size", 16 << 20)
            .parquet(parts_dir, partitionBy="file_no", compression="none")
        )
        parts_by_target = list_parts_by_file(
            spark, parts_dir, [f"{target}/{name}" for name in names.values()]
        )
        merge_parts_in_tasks(
            spark,
            parts_by_target,
            partial(_assemble_indexed_file, head=f"{header}\n".encode()),
        )


def read_index(
    spark: SparkSession, folder: str, files: Mapping[str, FileInfo]
) -> DataFrame:
    """Read the indexes of ``files``: one row per block, with the file's ``key`` and ``location``."""
    existing_files = {file.name: file for file in Folder(spark, folder).files()}
    index_names = {key: file.name + INDEX_SUFFIX for key, file in files.items()}
    if missing := sorted(set(index_names.values()) - existing_files.keys()):
        raise FileNotFoundError(
            f"{folder} lacks {len(missing)} indexes, such as {missing[0]}"
        )
    file_metadata = [
        (
            url_encode_file_name(spark, readable_name(index_names[key])),
            key,
            file.location,
            file.size,
        )
        for key, file in files.items()
    ]
    metadata_df = create_local_dataframe(
        spark, file_metadata, "name string, key string, location string, size long"
    )
    paths = ensure_readable_paths(
        spark, [existing_files[name] for name in index_names.values()]
    )
    stale_index_error = F.raise_error(
        F.concat("location", F.lit(" has changed since it was indexed"))
    )
    return (
        spark.read.csv(paths, INDEX_SCHEMA, sep="\t", quote="", mode="FAILFAST")
        .withColumn("name", F.col("_metadata.file_name"))
        .join(broadcast_if_small(metadata_df), "name")
        .filter(
            F.when(F.col("size") == F.col("file_bytes"), True).otherwise(
                stale_index_error
            )
        )
        .fillna({"chr": ""})
        .drop("name", "size", "file_bytes")
    )


def read_blocks(blocks: DataFrame) -> DataFrame:
    """Read only the given blocks from ``read_index``, returning ``key`` and ``line`` rows."""
    partitioned_blocks = spread(blocks, "location", F.shiftright("offset", _SPAN_BITS))
    lines = partitioned_blocks.sortWithinPartitions("location", "offset").mapInArrow(
        _decompress_blocks, "key string, line binary"
    )
    return lines.withColumn("line", F.col("line").cast("string"))


def _compress_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block_numbers = count()
    for batch in filter(len, batches):
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "file_no": rows["file_no"][0].as_py(),
                    "block_no": next(block_numbers),
                    "chr": rows["chr"][0].as_py(),
                    "first": rows["start_pos"][0].as_py(),
                    "last": rows["start_pos"][-1].as_py(),
                    "data": bgzf.compress(
                        b"".join(rows["line"].to_numpy(zero_copy_only=False))
                    ),
                }
                for rows in _split_into_blocks(batch)
            ]
        )


def _split_into_blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split sorted rows at file and chromosome boundaries, and at the block size limit."""
    offsets = np.append(0, pc.binary_length(batch["line"])).cumsum()
    boundaries = (
        pc.run_end_encode(batch[name]).run_ends for name in ("file_no", "chr")
    )
    start = 0
    for boundary in np.union1d(*boundaries):
        while start < boundary:
            max_stop = (
                offsets.searchsorted(offsets[start] + bgzf.MAX_BLOCK_TEXT, "right") - 1
            )
            stop = min(max(max_stop, start + 1), boundary)
            yield batch[start:stop]
            start = stop


def _assemble_indexed_file(
    target: str, parts: Sequence[tuple[str, int]], head: bytes
) -> None:
    index_entries, checksums = [], []
    with (
        open_atomic_writer(target + INDEX_SUFFIX) as index_writer,
        open_atomic_writer(target + csi.SUFFIX) as csi_writer,
        open_atomic_writer(target) as writer,
    ):
        offset = writer.write(bgzf.compress(head))
        for block in _read_stored_blocks(parts):
            data = block["data"]
            index_entries.append(
                csi.Block(
                    block["chr"], block["first"], block["last"], offset, len(data)
                )
            )
            checksums.append(zlib.crc32(data))
            offset += writer.write(data)
        file_size = offset + writer.write(bgzf.END_OF_FILE)
        for entry, checksum in zip(index_entries, checksums):
            index_writer.write(
                ("\t".join(map(str, [*entry, checksum, file_size])) + "\n").encode()
            )
        csi_writer.write(csi.encode(index_entries))


def _read_stored_blocks(parts: Sequence[tuple[str, int]]) -> Iterator[dict]:
    for part in parts:
        with open_part_file(*part) as reader:
            for batch in pq.ParquetFile(reader).iter_batches(256, use_threads=False):
                yield from batch.to_pylist()


def _decompress_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks = (block for batch in batches for block in batch.to_pylist())
    for location, file_blocks in groupby(blocks, itemgetter("location")):
        file_system, path = resolve_location(location)
        with file_system.open_input_file(path) as reader:
            for block in file_blocks:
                data = reader.read_at(block["n_bytes"], block["offset"])
                if zlib.crc32(data) != block["checksum"]:
                    raise OSError(f"{location} has changed since it was indexed")
                lines = pa.array(gzip.decompress(data).splitlines(), pa.binary())
                yield pa.record_batch(
                    {"key": pa.repeat(block["key"], len(lines)), "line": lines}
                )
