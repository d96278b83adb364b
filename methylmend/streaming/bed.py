"""Streaming ingestion and imputation of BED files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from methylmend.columns import SAMPLE
from methylmend.operators.calls import filter_valid_calls
from methylmend.options import ImputeOptions
from methylmend.plans.cohort import Cohort, build_measurements
from methylmend.plans.updates import store_interpolation
from methylmend.runtime.sizing import cache_or_materialise
from methylmend.sources import schemas
from methylmend.sources.bed import ParsedBedLines
from methylmend.sources.sample_table import SampleTable
from methylmend.streaming.arrivals import BedFileStream

_FILE_PARTITION_COLUMNS = (SAMPLE, "file_path")


@dataclass(frozen=True)
class IngestedFiles:
    """The contents of all ingested files, partitioned by file so that ingestion is idempotent."""

    spark: SparkSession
    path: str

    @property
    def calls(self) -> SampleTable:
        """All valid calls in normalised form, including duplicate and conflicting calls."""
        return SampleTable(
            self.spark,
            f"{self.path}/calls",
            schemas.FILE_CALLS,
            _FILE_PARTITION_COLUMNS,
        )

    @property
    def quarantine(self) -> SampleTable:
        return SampleTable(
            self.spark,
            f"{self.path}/quarantine",
            schemas.REJECTED_LINES,
            _FILE_PARTITION_COLUMNS,
        )

    def add(self, parsed: ParsedBedLines) -> None:
        self.calls.replace(filter_valid_calls(parsed.calls))
        self.quarantine.replace(parsed.rejected)


def ingest_bed_files(
    files: BedFileStream, store: IngestedFiles, checkpoint: str
) -> DataStreamWriter:
    """Add each file from ``watch_bed_files`` to ``store``, exactly once."""
    return files.on_each_delivery(checkpoint, store.add)


def impute_arrivals(
    files: BedFileStream,
    store: IngestedFiles,
    sites: DataFrame,
    results: SampleTable,
    checkpoint: str,
    options: ImputeOptions = ImputeOptions(),
) -> DataStreamWriter:
    """Ingest each file, then re-impute its sample from all of that sample's ingested files.

    Earlier files are not parsed again, and other samples are neither read nor written.
    """

    def ingest_and_impute(parsed: ParsedBedLines) -> None:
        store.add(parsed)
        samples = cache_or_materialise(parsed.lines.select(SAMPLE).distinct())
        cohort = Cohort(
            build_measurements(store.calls.read(samples), options),
            sites,
            samples,
            options,
        )
        store_interpolation(cohort, results)

    return files.on_each_delivery(checkpoint, ingest_and_impute)
