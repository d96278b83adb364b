"""Recompress single-stream gzip WARC files to allow random access to records.

A single gzip stream must be read sequentially by one task. This module decompresses it once,
compresses each record as a separate gzip member, and writes the member offsets to a sidecar index.
The output is still a standard ``.warc.gz`` file with byte-identical records.
"""

from __future__ import annotations

import gzip
import io
import json
import re
import zlib
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from methylmend.runtime.files import FileInfo, Folder
from methylmend.runtime.scratch import materialise
from methylmend.runtime.task_files import resolve_location, open_atomic_writer

GZIP_WBITS = 16 + zlib.MAX_WBITS
INDEX_SUFFIX = ".idx"
INDEX_SCHEMA = "archive string, offset long, length long, record_type string, record_id string, url string"

_REPORT_SCHEMA = (
    "source string, archive string, n_records long, n_bytes long, damage string"
)
_CHUNK_BYTES = 1 << 20
_MAX_LINE_BYTES = 16 << 20
_LINE_ENDS = (b"\r\n", b"\n")


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or is not valid WARC."""


def normalise_archives(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    *,
    salvage: bool = False,
    level: int = 6,
) -> DataFrame:
    """Recompress each ``*.gz`` file in ``source_dir`` into ``target_dir``, with a sidecar index.

    Returns one row per file: ``source``, ``archive``, ``n_records``, ``n_bytes`` and ``damage``.
    Multi-member gzip streams are supported, and an archive with no records gets an empty index.
    Only dotfiles are skipped. Each task holds one compressed record in memory at a time. Files are
    written atomically, with the index committed last, and task retries produce byte-identical
    output.

    Args:
        salvage: On corruption, keep the preceding records and report the error instead of raising.
        level: Gzip compression level for the output members.
    """
    target = Folder(spark, target_dir).create().location
    if target == Folder(spark, source_dir).location:
        raise ValueError("the normalised archives need a folder of their own")
    schema = StructType.fromDDL(_REPORT_SCHEMA)
    normalise = partial(_normalise_archive, folder=target, salvage=salvage, level=level)
    arrow_schema = to_arrow_schema(schema)
    sources = [file.location for file in list_visible_files(spark, source_dir, ".gz")]

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_sources = (sources[i] for i in batch["id"].to_pylist())
            reports = [
                dict(zip(schema.names, normalise(source))) for source in batch_sources
            ]
            yield pa.RecordBatch.from_pylist(reports, arrow_schema)

    source_ids_df = spark.range(len(sources), numPartitions=max(len(sources), 1))
    return materialise(source_ids_df.mapInArrow(normalise_partition, schema))


def list_visible_files(spark: SparkSession, folder: str, suffix: str) -> list[FileInfo]:
    """List non-dotfiles ending in ``suffix``, including ``_``-prefixed files that Spark skips."""
    files = Folder(spark, folder).files()
    return [
        file
        for file in files
        if file.name.endswith(suffix) and not file.name.startswith(".")
    ]


def split_record(record: bytes) -> tuple[dict[str, str], str | None, bytes]:
    """Split a record into its WARC headers, HTTP header block (or None) and payload."""
    stream = io.BytesIO(record)
    _, headers = _read_header_block(stream)
    block = stream.read(int(headers["content-length"]))
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return headers, None, block
    http_header, *payload = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
    return headers, http_header.decode("latin-1"), b"".join(payload)


def _normalise_archive(source: str, folder: str, salvage: bool, level: int) -> tuple:
    # Give Spark part files the standard .warc.gz extension. Their stems are already unique.
    name = re.sub(
        r"^(part-\d+-[-\w]{36,})\.txt\.gz$", r"\1.warc.gz", source.rpartition("/")[2]
    )
    file_system, path = resolve_location(source)
    n_records, offset, error_message = 0, 0, None
    with (
        file_system.open_input_stream(path, compression=None) as compressed_stream,
        io.BufferedReader(
            gzip.GzipFile(fileobj=compressed_stream, mode="rb")
        ) as stream,
        open_atomic_writer(f"{folder}/{name}{INDEX_SUFFIX}") as index_file,
        open_atomic_writer(f"{folder}/{name}") as archive_file,
    ):
        try:
            for headers, member in _iter_gzip_members(stream, level):
                archive_file.write(member)
                entry = {
                    "archive": name,
                    "offset": offset,
                    "length": len(member),
                    "record_type": headers.get("warc-type"),
                    "record_id": headers.get("warc-record-id"),
                    "url": headers.get("warc-target-uri"),
                }
                index_file.write(json.dumps(entry).encode() + b"\n")
                n_records, offset = n_records + 1, offset + len(member)
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            error_message = str(error)
            if not salvage:
                raise CorruptArchiveError(
                    f"{source}, after {n_records} records: {error_message}"
                ) from error
    return source, name, n_records, offset, error_message


def _iter_gzip_members(
    stream: BinaryIO, level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (headers, gzip member) for each record, using only Content-Length to delimit them."""
    while True:
        header_bytes, headers = _read_header_block(stream)
        if not header_bytes:
            return
        compressor = zlib.compressobj(level, wbits=GZIP_WBITS)
        parts = [compressor.compress(header_bytes)]
        remaining_bytes = int(headers["content-length"])
        while remaining_bytes:
            chunk = stream.read(min(remaining_bytes, _CHUNK_BYTES))
            if not chunk:
                raise CorruptArchiveError("a record is shorter than its Content-Length")
            parts.append(compressor.compress(chunk))
            remaining_bytes -= len(chunk)
        if stream.readline(2) not in (*_LINE_ENDS, b""):
            raise CorruptArchiveError("a record is longer than its Content-Length")
        yield headers, b"".join(
            [*parts, compressor.compress(b"\r\n\r\n"), compressor.flush()]
        )


def _read_header_block(stream: BinaryIO) -> tuple[bytes, dict[str, str]]:
    """Read the next header's raw bytes and fields by lowercase name. Both are empty at EOF."""
    lines = iter(partial(stream.readline, _MAX_LINE_BYTES), b"")
    version = next((line for line in lines if line not in _LINE_ENDS), b"")
    if not version:
        return b"", {}
    if not version.startswith(b"WARC/"):
        raise CorruptArchiveError("a record does not begin with a WARC version")
    header_lines, headers, name = [version], {}, ""
    for line in lines:
        header_lines.append(line)
        if line in _LINE_ENDS:
            if not headers.get("content-length", "").isdecimal():
                raise CorruptArchiveError("a record has no valid Content-Length")
            return b"".join(header_lines), headers
        text = line.decode(errors="replace")
        if name and text[0] in " \t":
            headers[name] += " " + text.strip()
        else:
            field, _, value = text.partition(":")
            name = field.strip().lower()
            headers[name] = value.strip()
    raise CorruptArchiveError("a record ends within its headers")
