"""Write pages to WARC files with revisit deduplication, and read records using an offset index."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from methylmend.llm.joins import lookup_join
from methylmend.llm.warc_normaliser import (
    GZIP_WBITS,
    INDEX_SCHEMA,
    INDEX_SUFFIX,
    split_record,
    list_visible_files,
)
from methylmend.runtime.files import Folder
from methylmend.runtime.sizing import spread
from methylmend.runtime.task_files import resolve_location
from methylmend.sources.text_files import ensure_readable_paths

RESPONSE, REVISIT = "response", "revisit"

# Revisit profile for an unchanged payload, as defined by WARC 1.1 (ISO 28500).
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_RECORD_SCHEMA = "archive string, offset long, headers map<string, string>, http string, payload binary"
_SPAN_BITS = 23
_BATCH_BYTES = 8 << 20


def write_archives(
    pages_df: DataFrame,
    folder: str,
    *,
    crawled_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 1000,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new folder.

    Each file is a single gzip stream, which is compact but neither splittable nor seekable until
    rewritten by ``normalise_archives``. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest id is the response, and the rest are revisit records
    that refer to it.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and line breaks in URLs
    are percent-encoded. Duplicates of a response row and rows with a null id are written as
    responses. Other columns are ignored. Empty input produces no records.
    """
    html = F.coalesce("html", F.lit(""))
    page_id = F.col("page_id")
    payloads_df = pages_df.select(
        page_id, "url", html.alias("payload"), F.sha1(html).alias("digest")
    )
    duplicate_digests_df = (
        payloads_df.groupBy(F.col("digest").alias("key"))
        .agg(F.count("*").alias("n_rows"), F.max(page_id).alias("value"))
        .where(F.col("n_rows") > 1)
    )
    is_revisit = (F.octet_length("payload") >= min_revisit_bytes) & (
        page_id != F.col("original")
    )
    (
        lookup_join(
            payloads_df, F.col("digest"), duplicate_digests_df, "original", wide=True
        )
        .withColumn("original", F.when(is_revisit, F.col("original")))
        .select(_record(crawled_at))
        .write.option("zlib.compress.level", "BEST_SPEED")
        .text(folder, compression="gzip", lineSep="\r\n\r\n")
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sidecar indexes in a folder of normalised archives, with one row per record."""
    paths = ensure_readable_paths(
        spark, list_visible_files(spark, folder, INDEX_SUFFIX)
    )
    return spark.read.json(paths, INDEX_SCHEMA, mode="FAILFAST")


def read_records(index_df: DataFrame, folder: str) -> DataFrame:
    """Read and decompress only the records referenced by the given ``read_index`` rows.

    Returns ``archive``, ``offset``, the WARC ``headers`` keyed by lowercase name, the ``http``
    header block if present, and the raw ``payload``. Large archives are split across tasks.
    """
    location = Folder(index_df.sparkSession, folder).location
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    byte_ranges_df = index_df.select("archive", "offset", "length")
    return (
        spread(byte_ranges_df, "archive", F.shiftright("offset", _SPAN_BITS))
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(
            partial(_fetch_record_batches, location, to_arrow_schema(schema)), schema
        )
    )


def parse_archived_pages(records_df: DataFrame) -> DataFrame:
    """Parse records written by ``write_archives`` back into pages.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` and ``payload``. For responses, size and digest are computed from the
    payload. Revisits have a null payload, so both values are read from the headers.
    """
    headers = F.col("headers")
    payload = F.when(headers["warc-type"] == RESPONSE, F.col("payload"))
    content_length = F.regexp_extract("http", r"Content-Length: (\d+)", 1).try_cast(
        "long"
    )
    declared_digest = F.substring_index(headers["warc-payload-digest"], ":", -1)
    return records_df.select(
        _parse_page_id(headers["warc-record-id"]).alias("page_id"),
        headers["warc-target-uri"].alias("url"),
        headers["warc-type"].alias("record_type"),
        _parse_page_id(headers["warc-refers-to"]).alias("refers_to"),
        F.coalesce(F.octet_length(payload), content_length).alias("payload_bytes"),
        F.coalesce(F.sha1(payload), declared_digest).alias("payload_digest"),
        payload.alias("payload"),
    )


def _record(crawled_at: str) -> Column:
    """Format a WARC record, excluding the two trailing CRLFs."""
    is_revisit = F.col("original").isNotNull()
    http_header = _format_header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.octet_length("payload"),
        },
    )
    body = F.when(is_revisit, "").otherwise(F.col("payload"))
    url = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    warc_header = _format_header_block(
        "WARC/1.1",
        {
            "WARC-Type": F.when(is_revisit, REVISIT).otherwise(RESPONSE),
            "WARC-Record-ID": _format_record_id(
                F.coalesce(F.col("page_id").cast("string"), F.uuid())
            ),
            "WARC-Date": F.lit(crawled_at),
            "WARC-Target-URI": F.coalesce(url, F.lit("about:blank")),
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
            "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE_URI),
            "WARC-Refers-To": _format_record_id(F.col("original").cast("string")),
            "Content-Type": F.lit("application/http; msgtype=response"),
            "Content-Length": F.octet_length(http_header) + F.octet_length(body),
        },
    )
    return F.concat(warc_header, http_header, body)


def _format_header_block(first_line: str, fields: dict[str, Column]) -> Column:
    """Format header lines followed by a blank line, omitting null fields."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))


def _format_record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id, F.lit(">"))


def _parse_page_id(record_id: Column) -> Column:
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def _fetch_record_batches(
    folder: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    index_entries = (entry for batch in batches for entry in batch.to_pylist())
    records, n_bytes = [], 0
    for archive, archive_entries in groupby(index_entries, itemgetter("archive")):
        file_system, path = resolve_location(f"{folder}/{archive}")
        with file_system.open_input_file(path) as file:
            for entry in archive_entries:
                record = zlib.decompress(
                    file.read_at(entry["length"], entry["offset"]), GZIP_WBITS
                )
                headers, http_header, payload = split_record(record)
                records.append(
                    {
                        **entry,
                        "headers": headers,
                        "http": http_header,
                        "payload": payload,
                    }
                )
                n_bytes += len(record)
                if n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, schema)
