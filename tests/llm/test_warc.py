import gzip
import hashlib
import json
import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from methylmend.llm.warc import (
    parse_archived_pages,
    read_index,
    read_records,
    write_archives,
)
from methylmend.llm.warc_normaliser import normalise_archives
from tests.support import rows

PAGES_SCHEMA = "page_id long, url string, html string"


def record(record_id: int, block: bytes) -> bytes:
    """Build a synthetic WARC record with one folded header and one lowercase header."""
    header = (
        f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:{record_id}>\r\n"
    )
    header += f"X-Note: one\r\n\ttwo\r\ncontent-length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


BLOCKS = [
    b"plain",
    b"",
    record(9, b"a record within a record"),
    os.urandom(3 << 20),
    b"\r\n\r\n",
]
RECORDS = [record(record_id, block) for record_id, block in enumerate(BLOCKS)]


@pytest.fixture
def source(tmp_path):
    (tmp_path / "in [1]").mkdir()
    return tmp_path / "in [1]"


def test_writes_one_indexed_gzip_member_per_record(spark, source, tmp_path):
    stream = b"".join(RECORDS)
    (source / "one 100%.warc.gz").write_bytes(gzip.compress(stream, 1))
    (source / "cut.warc.gz").write_bytes(
        gzip.compress(stream[:30]) + gzip.compress(stream[30:], 1)
    )
    (source / "none.warc.gz").write_bytes(gzip.compress(b""))
    target = tmp_path / "out"

    for _ in range(2):
        report = rows(normalise_archives(spark, source, target), "archive", "n_records")
        assert report == [
            ("cut.warc.gz", 5),
            ("none.warc.gz", 0),
            ("one 100%.warc.gz", 5),
        ]
    assert len(list(target.iterdir())) == 6
    for name in ("one 100%.warc.gz", "cut.warc.gz"):
        archive = (target / name).read_bytes()
        index = map(json.loads, (target / f"{name}.idx").read_text().splitlines())
        members = [archive[entry["offset"] :][: entry["length"]] for entry in index]
        assert b"".join(members) == archive
        assert [gzip.decompress(member) for member in members] == RECORDS

    index_df = read_index(spark, target).filter("record_id = '<urn:x:2>'")
    records = read_records(index_df, target).collect()
    assert [(r.headers["x-note"], r.http, r.payload) for r in records] == [
        ("one two", None, BLOCKS[2])
    ] * 2


def test_skips_only_hidden_archives(spark, source, tmp_path):
    names = ["12:30.warc.gz", "_b.warc.gz", "a.warc.gz"]
    for name in [*names, ".draft.gz"]:
        (source / name).write_bytes(gzip.compress(RECORDS[0]))
    (source / "void.gz").touch()
    report = rows(
        normalise_archives(spark, source, tmp_path / "out"), "archive", "n_records"
    )
    assert report == [*((name, 1) for name in names), ("void.gz", 0)]
    records_df = read_records(read_index(spark, tmp_path / "out"), tmp_path / "out")
    assert rows(records_df, "archive", "payload") == [
        (name, BLOCKS[0]) for name in names
    ]


def test_corruption_is_reported_in_salvage_mode_and_raises_otherwise(
    spark, source, tmp_path
):
    # Each archive is deliberately corrupted after one valid record.
    corrupt_archives = {
        "short.gz": gzip.compress(RECORDS[0] + RECORDS[2][:-40]),
        "long.gz": gzip.compress(RECORDS[0] + RECORDS[0].replace(b"plain", b"plainer")),
        "noise.gz": gzip.compress(RECORDS[0] + b"noise\r\n"),
        "unsized.gz": gzip.compress(RECORDS[0] + b"WARC/1.0\r\n\r\n"),
        "torn.gz": gzip.compress(RECORDS[0] + RECORDS[3], 1)[:-5000],
    }
    for name, content in corrupt_archives.items():
        (source / name).write_bytes(content)

    report = normalise_archives(
        spark, source, tmp_path / "saved", salvage=True
    ).collect()
    assert len(report) == 5 and all(row.n_records == 1 and row.damage for row in report)
    assert gzip.decompress((tmp_path / "saved/torn.gz").read_bytes()) == RECORDS[0]
    with pytest.raises((PySparkException, Py4JJavaError), match="after 1 records"):
        normalise_archives(spark, source, tmp_path / "strict")
    assert not list((tmp_path / "strict").glob("*.gz*"))
    with pytest.raises(ValueError, match="folder of their own"):
        normalise_archives(spark, source, source)


def round_trip(pages_df, folder):
    spark = pages_df.sparkSession
    write_archives(pages_df, str(folder / "streams"))
    normalise_archives(spark, folder / "streams", folder / "out")
    return parse_archived_pages(
        read_records(read_index(spark, folder / "out"), folder / "out")
    )


def test_round_trip_preserves_pages(frame, tmp_path):
    large_html = "é" * 500
    small_html = "e" * 999
    warc_like_html = "\r\n\r\nWARC/1.1\r\n\x00" * 50_000
    cases = [
        (None, "u", large_html, None),
        (-1, "http://a.test/\r\nWARC-Type: x", large_html, 3),
        (2, None, large_html, 3),
        (3, "u", large_html, None),
        (3, "u", large_html, None),
        *[
            (i, "u", html, None)
            for i, html in enumerate(
                [small_html, small_html, None, "", warc_like_html], 4
            )
        ],
    ]
    pages_df = frame(cases, f"{PAGES_SCHEMA}, original long")
    expected = []
    for page_id, url, html, original_id in cases:
        payload = (html or "").encode()
        url = (url or "about:blank").replace("\r\n", "%0D%0A")
        record_type, stored_payload = (
            ("revisit", None) if original_id else ("response", payload)
        )
        digest = hashlib.sha1(payload).hexdigest()
        expected.append(
            (
                page_id,
                url,
                record_type,
                original_id,
                len(payload),
                digest,
                stored_payload,
            )
        )

    assert rows(round_trip(pages_df, tmp_path)) == expected
    assert all(".warc.gz" in path.name for path in (tmp_path / "out").iterdir())


def test_empty_input_produces_no_records(frame, tmp_path):
    assert rows(round_trip(frame([], PAGES_SCHEMA), tmp_path)) == []
