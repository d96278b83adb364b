"""Read and write text files by exact name, which Spark's built-in sources do not support."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from methylmend.runtime.files import FileInfo, Folder, escape_glob
from methylmend.runtime.scratch import scratch_path, scratch_scope
from methylmend.runtime.sizing import (
    broadcast_if_small,
    get_cluster_parallelism,
    create_local_dataframe,
    estimate_task_count,
)
from methylmend.runtime.task_files import resolve_location, open_atomic_writer
from methylmend.sources import bgzf

PROGRESS = "_progress"

_COPY_BUFFER_BYTES = 8 << 20


def write_text_files(
    rows: DataFrame,
    folder: str,
    *,
    key: str,
    names: Mapping[str, str],
    order: Sequence[str],
    line: Column,
    header: str | None = None,
) -> None:
    """Write one sorted file per key. Each file is written atomically, replacing any existing one.

    Rows are range-partitioned, sorted, formatted and written with parallelism that scales with the
    row count, regardless of skew between files. One task per file then concatenates the part files
    in constant memory.

    Args:
        rows: The rows to write.
        folder: The output folder.
        key: The string column that assigns a row to a file.
        names: The file name for each key. A key without rows produces a header-only file. Files
            ending in ``.gz`` are compressed with block gzip during concatenation.
        order: The columns to sort by within each file.
        line: The expression that formats a row as a line of text.
        header: The first line of every file.
    """
    spark = rows.sparkSession
    target = Folder(spark, folder).create().location
    for subfolder in {name.rpartition("/")[0] for name in names.values()} - {""}:
        Folder(spark, f"{target}/{subfolder}").create()
    header_bytes = b"" if header is None else f"{header}\n".encode()
    with scratch_scope():
        parts_dir = scratch_path(spark, "parts")
        (
            sort_by_file(rows, key, names, order)
            .select("file_no", line)
            .write.partitionBy("file_no")
            .text(parts_dir, compression="none")
        )
        parts_by_target = list_parts_by_file(
            spark, parts_dir, [f"{target}/{name}" for name in names.values()]
        )
        merge_parts_in_tasks(
            spark,
            parts_by_target,
            partial(_concatenate_parts, head=header_bytes, compress=True),
        )


def sort_by_file(
    rows: DataFrame, key: str, keys: Iterable[str], order: Sequence[str]
) -> DataFrame:
    """Add ``file_no``, the index of a row's ``key`` in ``keys``, then range-partition and sort.

    Spark evaluates the input an extra time to sample range boundaries, unless it has a ``PROGRESS``
    column: a value in [0, 1) that is non-decreasing within each file.
    """
    spark = rows.sparkSession
    indexed_keys = list(enumerate(keys))
    file_numbers_df = create_local_dataframe(
        spark, indexed_keys, f"file_no int, {key} string"
    )
    numbered_df = rows.join(broadcast_if_small(file_numbers_df), key)
    if PROGRESS in rows.columns:
        n_tasks = max(estimate_task_count(rows), get_cluster_parallelism(spark))
        partition_id = F.floor(
            (F.col("file_no") + F.col(PROGRESS)) * n_tasks / max(len(indexed_keys), 1)
        )
        partitioned_df = numbered_df.repartitionById(n_tasks, partition_id.cast("int"))
    else:
        partitioned_df = numbered_df.repartitionByRange("file_no", *order)
    return partitioned_df.sortWithinPartitions("file_no", *order)


def list_parts_by_file(
    spark: SparkSession, parts: str, targets: Sequence[str]
) -> dict[str, list[FileInfo]]:
    """Map each target to the ordered part files in its ``file_no`` partition under ``parts``."""
    folders = (
        Folder(spark, f"{parts}/file_no={file_no}") for file_no in range(len(targets))
    )
    return dict(zip(targets, map(_parts_in_order, folders)))


def readable_name(name: str) -> str:
    """Return a file name that Spark can read: the original if possible, otherwise an alias.

    Spark's readers silently skip names that start with ``_`` and fail on names containing ``:``.
    """
    if not name.startswith("_") and ":" not in name:
        return name
    return f"{name.encode().hex()}.alias" + (".gz" if name.endswith(".gz") else "")


def decode_file_name(encoded_name: Column) -> Column:
    """Recover the original name from the URL-encoded ``_metadata.file_name`` of a file or alias."""
    decoded_alias = F.decode(F.unhex(F.substring_index(encoded_name, ".", 1)), "UTF-8")
    decoded_name = F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))
    return F.when(encoded_name.rlike(r"\.alias(\.gz)?$"), decoded_alias).otherwise(
        decoded_name
    )


def ensure_readable_paths(
    spark: SparkSession, files: Iterable[FileInfo], alias_dir: str | None = None
) -> list[str]:
    """Return glob-escaped paths from which Spark can read exactly these files.

    Files that need an alias are copied to ``alias_dir`` (a scratch folder by default) unless the
    copy already exists.
    """
    alias_folder = Folder(spark, alias_dir or scratch_path(spark, "aliases")).create()
    existing_aliases = {file.name for file in alias_folder.files()}
    paths, copies = [], {}
    for file in files:
        name = readable_name(file.name)
        location = (
            file.location if name == file.name else f"{alias_folder.location}/{name}"
        )
        if name != file.name and name not in existing_aliases:
            copies[location] = [file]
        paths.append(escape_glob(location))
    merge_parts_in_tasks(spark, copies, _concatenate_parts)
    return paths


def merge_parts_in_tasks(
    spark: SparkSession,
    parts_by_target: Mapping[str, list[FileInfo]],
    merge_fn: Callable[[str, Sequence[tuple[str, int]]], None],
) -> None:
    """Build each target file from its part files with ``merge_fn``, in one task per target."""
    if parts_by_target:
        jobs = [
            (target, [(p.location, p.size) for p in parts])
            for target, parts in parts_by_target.items()
        ]
        schema = "target string, pieces array<struct<location: string, size: bigint>>"
        create_local_dataframe(spark, jobs, schema).foreach(lambda job: merge_fn(*job))


def open_part_file(location: str, size: int) -> pa.NativeFile:
    """Open a part file, raising if the size seen by this task differs from the listed ``size``."""
    file_system, path = resolve_location(location)
    if (actual_size := file_system.get_file_info(path).size) not in (size, None):
        raise OSError(f"{location} has {actual_size} bytes instead of {size}")
    return file_system.open_input_file(path)


def _concatenate_parts(
    target: str,
    parts: Sequence[tuple[str, int]],
    head: bytes = b"",
    compress: bool = False,
) -> None:
    use_bgzf = compress and target.endswith(".gz")
    encode = bgzf.compress if use_bgzf else bytes
    with open_atomic_writer(target) as writer:
        writer.write(encode(head))
        for part in parts:
            with open_part_file(*part) as reader:
                while chunk := reader.read(_COPY_BUFFER_BYTES):
                    writer.write(encode(chunk))
        if use_bgzf:
            writer.write(bgzf.END_OF_FILE)


def _parts_in_order(folder: Folder) -> list[FileInfo]:
    """List part files sorted by the task number and per-task file counter in their names."""
    matches = [
        (re.fullmatch(r"part-(\d+)-.*c(\d+)\.\w+", f.name), f) for f in folder.files()
    ]
    parts_by_sort_key = {
        (int(match[1]), int(match[2])): file for match, file in matches if match
    }
    return [parts_by_sort_key[sort_key] for sort_key in sorted(parts_by_sort_key)]
