"""Tests for splittable BGZF input and indexed, compressed output. All test data is synthetic."""

from __future__ import annotations

import gzip
import io
import random
import shutil
import struct
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from methylmend.plans.regions import read_exported_regions
from methylmend.sources import bgzf, csi, schemas
from methylmend.sources.bed import find_bed_files, read_bed_files
from methylmend.sources.bed_export import read_exports, write_bed_files
from tests.support import assert_same_rows, bed_line

SAMPLES = ["deep", "_a+b: c%20", "empty"]


def compress_bgzf_blocks(payloads: list[bytes]) -> bytes:
    return b"".join(
        bgzf.compress(payload) or bgzf.END_OF_FILE for payload in [*payloads, b""]
    )


def read(spark, folder):
    return read_bed_files(spark, find_bed_files(spark, str(folder)))


def query_csi_ranges(
    index: bytes, chrom: str, start: int, end: int
) -> list[tuple[int, int]]:
    """Return the byte ranges that a CSI-compliant reader would fetch for a region."""
    stream = io.BytesIO(gzip.decompress(index))

    def read_struct(fmt: str) -> tuple:
        return struct.unpack(fmt, stream.read(struct.calcsize(fmt)))

    magic, min_shift, depth, n_aux, *tabix_conf, n_name_bytes = read_struct("<4s10i")
    assert (magic, n_aux, tabix_conf) == (
        b"CSI\1",
        28 + n_name_bytes,
        [0x10000, 1, 2, 2, 35, 1],
    )
    ref_names = stream.read(n_name_bytes).decode().split("\0")[:-1]
    bins = {}
    assert read_struct("<i") == (len(ref_names),)
    for ref_name in ref_names:
        for _ in range(*read_struct("<i")):
            bin_id, loffset, n_chunks = read_struct("<IQi")
            bins[ref_name, bin_id] = loffset, [
                read_struct("<2Q") for _ in range(n_chunks)
            ]
    assert not stream.read()

    chunks, min_offset, level_start = [], 0, 0
    for level in range(depth + 1):
        shift = min_shift + 3 * (depth - level)
        low = start >> shift
        high = min(end - 1 >> shift, 8**level - 1)
        for (ref_name, bin_id), (loffset, bin_chunks) in bins.items():
            if ref_name == chrom and low <= bin_id - level_start <= high:
                chunks += bin_chunks
                min_offset = loffset if bin_id - level_start == low else min_offset
        level_start += 8**level
    return sorted(
        (begin >> 16, stop >> 16) for begin, stop in chunks if stop > min_offset
    )


@pytest.fixture(scope="module")
def result(spark):
    return spark.range(40_000).selectExpr(
        f"if(id % 10 > 0, '{SAMPLES[0]}', '{SAMPLES[1]}') AS sample_name",
        "array('', '1', '\"é')[id % 3] AS chr",
        "id * 7919 % 40000 * 1000000 AS start_pos",
        "nullif(id % 7, 0) AS end_pos",
        "if(id % 2 = 0, '+/-', NULL) AS strand",
        "repeat('\"odd\" label ', if(id = 77, 9000, 1)) AS sample_label",
        "try_divide(1D, id * id) AS methylation",
        "id AS total_coverage",
    )


@pytest.fixture(scope="module")
def exported(result, tmp_path_factory):
    folder = tmp_path_factory.mktemp("exported")
    write_bed_files(result, SAMPLES, str(folder), compress=True)
    return folder


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.text("ab\r\n", max_size=6).map(str.encode), max_size=12),
    st.integers(1, 120),
)
def test_each_line_is_read_exactly_once_for_any_split_size(
    tmp_path_factory, payloads, split_bytes
):
    path = tmp_path_factory.getbasetemp() / "pieces.gz"
    size = path.write_bytes(compress_bgzf_blocks(payloads))
    assert gzip.decompress(path.read_bytes()) == b"".join(payloads)
    lines = [
        line
        for start in range(0, size, split_bytes)
        for text in bgzf.read_split_text(f"file:{path}", start, start + split_bytes)
        for line in text.splitlines()
    ]
    assert lines == b"".join(payloads).splitlines()


def test_parallel_bgzf_read_preserves_line_numbers(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(bgzf, "MIN_SPLIT_BYTES", 500)
    monkeypatch.setattr(bgzf, "MAX_SPLIT_BYTES", 3000)
    rng = random.Random(0)
    lines = [
        bed_line("chr1", n, n + 1, "+", rng.randrange(-1, 60), n / 100)
        for n in range(3000)
    ]
    lines[5::400] = ["", "größe", "x" * 200_000, "#", "a\rb", "c\r", "\ufeff", "last"]
    text = ("\ufeff" + "\n".join(lines)).encode()
    boundaries = [0, *sorted(rng.sample(range(9, len(text)), 300)), len(text)]
    compressed = compress_bgzf_blocks(
        [text[start:stop] for start, stop in pairwise(boundaries)]
    )
    for subdir, content in (("whole", gzip.compress(text)), ("blocks", compressed)):
        (tmp_path / subdir).mkdir()
        for name in ("s 1.bed.gz", "_12:30.bed.gz"):
            (tmp_path / subdir / name).write_bytes(content)
        (tmp_path / subdir / "plain.bed").write_bytes(text[:900])

    unsplit = read(spark, tmp_path / "whole")
    split = read(spark, tmp_path / "blocks")
    assert len(split.lines.inputFiles()) > 20 > len(unsplit.lines.inputFiles())
    assert_same_rows(split.lines, unsplit.lines)
    assert split.calls.count() > 5900 and split.rejected.count() > 80


def test_read_fails_on_corrupt_block(tmp_path):
    content = bytearray(
        compress_bgzf_blocks([b"line %d\n" % i * 50 for i in range(20)])
    )
    content[content.index(bgzf.END_OF_FILE[:16], 400) + 22] ^= 1
    (tmp_path / "s.gz").write_bytes(content)
    with pytest.raises(OSError, match="no sound BGZF block"):
        for start in range(0, len(content), 400):
            list(bgzf.read_split_text(f"file:{tmp_path}/s.gz", start, start + 400))


def test_compressed_export_matches_uncompressed(
    spark, result, exported, tmp_path, monkeypatch
):
    write_bed_files(result, SAMPLES, str(tmp_path))
    for plain in tmp_path.iterdir():
        content = (exported / f"{plain.name}.gz").read_bytes()
        assert gzip.decompress(content) == plain.read_bytes() and content.endswith(
            bgzf.END_OF_FILE
        )
    assert_same_rows(read_exports(spark, str(exported)), result)
    monkeypatch.setattr(bgzf, "MIN_SPLIT_BYTES", 1000)
    assert_same_rows(read_exports(spark, str(exported)), result)


def test_region_query_reads_only_overlapping_blocks(
    spark, frame, result, exported, tmp_path
):
    folder = shutil.copytree(exported, tmp_path / "copy")
    regions = [
        ("1", 10**10, 10**10 + 10**8),
        ("1", 10**10, 10**10 + 1),
        ("", -5, 10**8),
    ]
    content = bytearray((folder / "imputed_deep.bed.gz").read_bytes())
    n_intact = 0
    entries = (folder / "imputed_deep.bed.gz.idx").read_text().splitlines()
    for ref_name, *fields in (entry.split("\t") for entry in entries):
        first, last, offset, n_bytes, *_ = map(int, fields)
        if any(
            ref_name == chrom and start <= last and first < end
            for chrom, start, end in regions
        ):
            n_intact += 1
        else:
            content[offset : offset + n_bytes] = bytes(n_bytes)
    (folder / "imputed_deep.bed.gz").write_bytes(content)
    updated = result.filter("total_coverage % 20 = 0")
    write_bed_files(updated, SAMPLES[1:2], str(folder))

    ignored = [
        ("1", 9, 9),
        ("1", 10**9, 5),
        (None, 0, 10**9),
        ("1", None, 10**9),
        ("2", 0, 10**9),
    ]
    actual = read_exported_regions(
        spark, str(folder), frame(regions + ignored, schemas.CATALOGUE)
    )

    predicates = [
        f"chr = '{c}' AND start_pos BETWEEN {a} AND {b - 1}" for c, a, b in regions
    ]
    current = result.filter(F.col("sample_name") == "deep").union(updated)
    assert_same_rows(actual, current.filter(" OR ".join(predicates)))
    assert actual.count() > 50 and n_intact < len(entries) / 8


@pytest.mark.parametrize(
    "change", [lambda old: old + bgzf.END_OF_FILE, lambda old: old[::-1]]
)
def test_rejects_stale_index(spark, frame, exported, tmp_path, change):
    file = shutil.copytree(exported, tmp_path / "copy") / "imputed_deep.bed.gz"
    file.write_bytes(change(file.read_bytes()))
    with pytest.raises(Exception, match="has changed since it was indexed"):
        read_exported_regions(
            spark, str(file.parent), frame([("1", 0, 10**9)], schemas.CATALOGUE)
        )


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.sets(st.integers(0, 999)),
    st.integers(0, 999),
    st.integers(1, 99),
    st.integers(0, 50),
)
def test_csi_index_lists_all_overlapping_blocks(bounds, start, length, bits):
    positions = sorted(p << bits for p in bounds)
    region = (start << bits, start + length << bits)
    spans = [
        (chrom, *span)
        for chrom in "12"
        for span in zip(positions[::2], positions[1::2])
    ]
    blocks = [csi.Block(*span, 40 + 7 * i, 7) for i, span in enumerate(spans)]
    overlapping = [
        b
        for b in blocks
        if b.chr == "2" and b.last >= region[0] and b.first < region[1]
    ]
    byte_ranges = query_csi_ranges(csi.encode(blocks), "2", *region)
    assert {(block.offset, block.offset + 7) for block in overlapping} <= set(
        byte_ranges
    )


@pytest.mark.parametrize(
    ("name", "start"), [("1", 10**10), ("", 0), ('"é', 2**32 - 10**8)]
)
def test_fetches_region_via_csi_index(exported, name, start):
    def filter_to_region(text: bytes) -> list[list[str]]:
        lines = (line.split("\t") for line in text.decode().splitlines())
        return [
            line for line in lines if line[0] == name and start <= int(line[1]) < end
        ]

    file = exported / "imputed_deep.bed.gz"
    end = start + 3 * 10**8
    content = file.read_bytes()
    index = file.with_suffix(".gz.csi").read_bytes()
    fetched = b"".join(
        content[a:b] for a, b in query_csi_ranges(index, name, start, end)
    )
    assert (
        filter_to_region(gzip.decompress(fetched))
        == filter_to_region(gzip.decompress(content))
        != []
    )
    assert len(fetched) < len(content) / 3
    assert (
        query_csi_ranges(
            (exported / "imputed_empty.bed.gz.csi").read_bytes(), name, 0, end
        )
        == []
    )
