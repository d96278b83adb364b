"""Compression and parallel reading of block gzip (BGZF), the format written by ``bgzip``.

A BGZF file is a sequence of small gzip members that each record their size. Any gzip reader can
decompress it, but Spark's would use a single task. Here each task takes a byte range, finds the
first block in it, and emits complete lines.
"""

from __future__ import annotations

import io
import math
import re
import struct
import zlib
from bisect import bisect_right
from codecs import BOM_UTF8
from collections.abc import Iterator, Mapping
from contextlib import suppress
from itertools import accumulate, islice
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from methylmend.runtime.files import FileInfo, read_bytes
from methylmend.runtime.task_files import resolve_location

# From the SAM specification, section 4.1: the block header up to its two-byte size field, the empty
# EOF marker block, and the largest uncompressed payload guaranteed to fit in a 64 KB block.
_BLOCK_HEADER = bytes.fromhex("1f8b08040000000000ff060042430200")
END_OF_FILE = _BLOCK_HEADER + bytes.fromhex("1b0003000000000000000000")
MAX_BLOCK_TEXT = 65_280

MIN_SPLIT_BYTES = 1 << 20
MAX_SPLIT_BYTES = 16 << 20

# Match headers from any writer: the six bytes for mtime, compression level and OS may vary.
_BLOCK_HEADER_PATTERN = re.compile(
    b"%b.{6}%b(..)" % (_BLOCK_HEADER[:4], _BLOCK_HEADER[10:]), re.DOTALL
)
_HEAD_BYTES = len(_BLOCK_HEADER) + 2
_MAX_BLOCK_BYTES = 1 << 16
_BLOCKS_PER_BATCH = 32


def compress(text: bytes) -> bytes:
    """Compress ``text`` into BGZF blocks, without an EOF marker."""
    blocks = []
    for start in range(0, len(text), MAX_BLOCK_TEXT):
        chunk = text[start : start + MAX_BLOCK_TEXT]
        trailer = struct.pack("<II", zlib.crc32(chunk), len(chunk))
        body = zlib.compress(chunk, level=4, wbits=-15) + trailer
        blocks += [_BLOCK_HEADER, struct.pack("<H", _HEAD_BYTES + len(body) - 1), body]
    return b"".join(blocks)


def is_worth_splitting(spark: SparkSession, file: FileInfo) -> bool:
    """Return whether a file is gzipped, exceeds one split, and has a BGZF header and EOF marker."""
    if not file.name.endswith(".gz") or file.size <= max(
        MIN_SPLIT_BYTES, len(END_OF_FILE)
    ):
        return False
    offsets = 0, file.size - len(END_OF_FILE)
    head, tail = (
        read_bytes(spark, file.location, offset, len(END_OF_FILE)) for offset in offsets
    )
    return bool(_BLOCK_HEADER_PATTERN.match(head)) and tail == END_OF_FILE


def read_in_splits(spark: SparkSession, files: Mapping[str, FileInfo]) -> DataFrame:
    """Read BGZF files as ``line_text`` rows, with the file's key and the split's ``block_start``.

    As with Spark's text reader, line order is preserved within a split, lines end at LF, CR or
    CRLF, and a byte order mark is stripped. A corrupt block fails the job.
    """
    entries = list(files.items())
    bytes_per_core = (
        sum(file.size for file in files.values())
        // spark.sparkContext.defaultParallelism
    )
    split_bytes = min(max(bytes_per_core, MIN_SPLIT_BYTES), MAX_SPLIT_BYTES)
    first_ids = [
        0,
        *accumulate(math.ceil(file.size / split_bytes) for file in files.values()),
    ]

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split_id in (
            row_id for batch in batches for row_id in batch["id"].to_pylist()
        ):
            file_idx = bisect_right(first_ids, split_id) - 1
            (key, file), start = (
                entries[file_idx],
                (split_id - first_ids[file_idx]) * split_bytes,
            )
            chunks = read_split_text(file.location, start, start + split_bytes)
            while lines := b"".join(islice(chunks, _BLOCKS_PER_BATCH)).splitlines():
                tags = [pa.repeat(tag, len(lines)) for tag in (key, start)]
                yield pa.record_batch(
                    [*tags, pa.array(lines, pa.binary())], ["key", "at", "line"]
                )

    return (
        spark.range(first_ids[-1], numPartitions=max(first_ids[-1], 1))
        .mapInArrow(read_partition, "key string, at bigint, line binary")
        .select("key", "at", F.col("line").cast("string"))
        .toDF("scanned_file", "block_start", "line_text")
    )


def read_split_text(location: str, start: int, stop: int) -> Iterator[bytes]:
    """Yield chunks of complete lines from the blocks starting in byte range ``[start, stop)``.

    Every split except the first skips past its first line feed. Each split then reads through the
    first line feed in the blocks that follow it.
    """
    file_system, path = resolve_location(location)
    with io.BufferedReader(file_system.open_input_file(path), 1 << 20) as file:
        skip_first_line, partial_line = start > 0, b""
        for offset, text in _iter_blocks(file, start, location):
            if offset >= stop and skip_first_line:
                return
            if offset >= stop and b"\n" in text:
                partial_line += text[: text.index(b"\n") + 1]
                break
            if skip_first_line:
                skip_first_line, text = b"\n" not in text, text.partition(b"\n")[2]
            text = partial_line + (text if offset else text.removeprefix(BOM_UTF8))
            # Hold back a trailing CR, which may be part of a CRLF that spans two blocks.
            last_line_end = 1 + max(text.rfind(b"\n"), text.rfind(b"\r", 0, -1))
            partial_line = text[last_line_end:]
            if last_line_end:
                yield text[:last_line_end]
        yield partial_line


def _iter_blocks(
    file: BinaryIO, start: int, location: str
) -> Iterator[tuple[int, bytes]]:
    offset = file.seek(_find_first_block(file, start) if start else 0)
    while header := file.read(_HEAD_BYTES):
        match = _BLOCK_HEADER_PATTERN.match(header)
        try:
            text = zlib.decompress(
                header + file.read(_body_bytes(match) if match else 0), wbits=31
            )
        except zlib.error as error:
            raise OSError(
                f"{location} has no sound BGZF block at byte {offset}"
            ) from error
        yield offset, text
        offset = file.tell()


def _find_first_block(file: BinaryIO, start: int) -> int:
    """Return the offset of the first valid block at or after ``start``.

    Compressed data can match the header pattern by chance, but such matches fail the checksum.
    """
    file.seek(start)
    buffer = file.read(2 * _MAX_BLOCK_BYTES)
    for match in _BLOCK_HEADER_PATTERN.finditer(buffer):
        with suppress(zlib.error):
            zlib.decompress(
                buffer[match.start() : match.end() + _body_bytes(match)], wbits=31
            )
            return start + match.start()
    return start + len(buffer)


def _body_bytes(head: re.Match) -> int:
    return max(int.from_bytes(head[1], "little") + 1 - _HEAD_BYTES, 0)
