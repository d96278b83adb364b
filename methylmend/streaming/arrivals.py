"""Streaming file sources and micro-batch helpers."""

from __future__ import annotations

import logging
import re
import time
from collections.abc import Callable
from dataclasses import dataclass
from threading import Thread

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from methylmend.runtime.files import Folder, escape_glob
from methylmend.runtime.scratch import scratch_scope
from methylmend.sources.bed import (
    ParsedBedLines,
    tag_file_splits,
    list_bed_files,
    parse_file_splits,
)
from methylmend.sources.text_files import ensure_readable_paths

logger = logging.getLogger(__name__)

POLL_SECONDS = 5.0
BATCHES_PER_MAINTENANCE = 20

# Moved files keep their modification time, and by default Spark ignores files over a week old.
_MAX_FILE_AGE = "36500d"


def watch_parquet(
    spark: SparkSession,
    folder: str,
    schema: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in a folder."""
    return (
        _create_stream_reader(spark, max_files_per_batch)
        .schema(schema)
        .parquet(escape_glob(folder))
    )


@dataclass(frozen=True)
class BedFileStream:
    """A stream of ``lines``, with a ``poll`` callback that aliases file names Spark cannot read."""

    lines: DataFrame
    poll: Callable[[], object]
    header: bool

    def on_each_delivery(
        self, checkpoint: str, action: Callable[[ParsedBedLines], None]
    ) -> DataStreamWriter:
        """Run ``action`` on the parsed files of every micro-batch."""

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            with scratch_scope():
                action(parse_file_splits(batch_df, header=self.header))

        writer = _PollingWriter(self.lines, self.poll)
        return writer.option("checkpointLocation", str(checkpoint)).foreachBatch(
            process_batch
        )


class _PollingWriter(DataStreamWriter):
    """A writer that polls once before starting its query, then periodically while it is active."""

    def __init__(self, stream: DataFrame, poll: Callable[[], object]) -> None:
        super().__init__(stream)
        self._poll = poll

    def start(self, *args, **options) -> StreamingQuery:
        self._poll()
        query = super().start(*args, **options)
        Thread(target=self._keep_polling, args=[query], daemon=True).start()
        return query

    def _keep_polling(self, query: StreamingQuery) -> None:
        time.sleep(POLL_SECONDS)
        while query.isActive:
            try:
                self._poll()
            except Exception:
                logger.exception("could not take in all new files; trying again")
            time.sleep(POLL_SECONDS)


def watch_bed_files(
    spark: SparkSession,
    folder: str,
    alias_dir: str,
    max_files_per_batch: int | None = None,
    header: bool = True,
) -> BedFileStream:
    """Stream BED files from the top level of a folder. Each file must arrive atomically.

    Spark's file source cannot read names that start with ``_`` or contain ``:``. While the job
    runs, such files are copied to ``alias_dir``, which is also watched and must be retained for as
    long as the checkpoint.
    """
    Folder(spark, alias_dir).create()
    aliased_df = _create_stream_reader(spark, max_files_per_batch).text(
        escape_glob(alias_dir)
    )

    # Recursive lookup disables partition discovery. Files in subfolders are still not read.
    source_df = _create_stream_reader(spark, max_files_per_batch).text(
        escape_glob(folder), pathGlobFilter="*.{bed,bed.gz}", recursiveFileLookup=True
    )
    depth = len(re.split("/+", Folder(spark, folder).location))
    top_level_df = source_df.filter(
        (F.size(F.split("_metadata.file_path", "/+")) == depth + 1)
        & ~F.col("_metadata.file_name").contains(":")
    )
    return BedFileStream(
        tag_file_splits(top_level_df).unionByName(tag_file_splits(aliased_df)),
        lambda: ensure_readable_paths(spark, list_bed_files(spark, folder), alias_dir),
        header,
    )


def on_each_batch(
    stream: DataFrame,
    checkpoint: str,
    action: Callable[[DataFrame], None],
    upkeep: Callable[[], None] | None = None,
) -> DataStreamWriter:
    """Run ``action`` on every micro-batch and ``upkeep`` periodically, then free scratch space."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            action(batch_df)
            if upkeep and (batch_id + 1) % BATCHES_PER_MAINTENANCE == 0:
                upkeep()

    return stream.writeStream.option(
        "checkpointLocation", str(checkpoint)
    ).foreachBatch(process_batch)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last checkpoint, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def _create_stream_reader(
    spark: SparkSession, max_files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    if max_files_per_batch is None:
        return reader
    return reader.option("maxFilesPerTrigger", max_files_per_batch)
