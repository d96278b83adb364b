"""Parquet tables partitioned so that each sample can be read and overwritten independently."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from methylmend.columns import SAMPLE, SITE_KEY
from methylmend.runtime.files import Folder, ScratchFolder, escape_glob, remove_own_file
from methylmend.runtime.sizing import (
    cache_or_materialise,
    create_local_dataframe,
    spread,
)
from methylmend.runtime.splits import read_in_small_splits

MAX_LISTED_PARTITIONS = 10_000
MAX_APPENDED_FILES = 500

_SAVED, _APPLIED = "_SAVED", "_APPLIED"
_CLEARED_BY_MARKER = "_cleared_by"
_STRIPE_BITS, _N_STRIPES = 20, 4
# Readers skip data at row group and page granularity. Positions do not repeat, so dictionary
# encoding would only add a dictionary page that must be read in full.
_DATA_SKIPPING_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.row.count.limit": 2048,
    "parquet.enable.dictionary#start_pos": False,
}


@dataclass(frozen=True)
class SampleTable:
    """A Parquet table partitioned by sample and any additional columns in ``partition_by``.

    ``replace`` is idempotent, so retrying a failed job neither loses nor duplicates rows.
    Concurrent writers are not supported. Set ``few_rows`` for summary tables, where cost is
    dominated by file count rather than file size.

    Set ``by_site`` for tables queried by genomic range. Each file in a write then holds one sorted
    range of a sample's sites, so a ``covering_filter`` can skip non-matching pages. Set
    ``in_ranges`` if the input is already range-partitioned this way.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str] = (SAMPLE,)
    few_rows: bool = False
    by_site: bool = False
    in_ranges: bool = False

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def exists(self) -> bool:
        return Folder(self.spark, self.path).exists()

    def read(self, partitions: DataFrame | None = None) -> DataFrame:
        """Read all rows, or only ``partitions``, identified by some or all partition columns."""
        if not self.exists():
            return create_local_dataframe(self.spark, [], self.schema)
        stored_df = read_in_small_splits(
            self.spark, lambda session: self._scan(self.path, session)
        )
        # Spark reads an empty-string partition value back as null.
        stored_df = stored_df.fillna({SAMPLE: ""})
        df = stored_df.filter(F.col(_CLEARED_BY_MARKER).isNull()).select(*self.columns)
        return df if partitions is None else filter_by_selection(df, partitions)

    def replace(
        self, df: DataFrame, partitions_to_clear: DataFrame | None = None
    ) -> None:
        """Overwrite the partitions present in ``df``, and clear ``partitions_to_clear``."""
        self.recover()
        self._clear(partitions_to_clear)
        self._write(df.select(*self.columns), "overwrite")

    def rewrite(
        self, df: DataFrame, partitions_to_clear: DataFrame | None = None
    ) -> None:
        """Like ``replace``, but safe when ``df`` is derived from the partitions it overwrites.

        A crash between deleting a partition and moving in its replacement would lose that data
        permanently. Rows are therefore staged in a write-ahead journal that ``recover`` can replay.
        """
        if not self.exists():
            self.replace(df)
            return
        entry = ScratchFolder(self.spark, self._journal.location)
        df.select(*self.columns).write.parquet(
            f"{entry.location}/rows", compression="zstd"
        )
        if partitions_to_clear is not None:
            partitions_to_clear.select(*self.partition_by).write.parquet(
                f"{entry.location}/emptied"
            )
        entry.write_note(_SAVED, "")
        self._apply(entry)
        entry.discard()

    def recover(self) -> None:
        """Complete an interrupted ``rewrite``. Call this before reading the rows to be rewritten."""
        for entry in self._journal.subfolders():
            markers = {file.name for file in entry.files()}
            if _SAVED in markers and _APPLIED not in markers:
                self._apply(entry)

    def append(self, df: DataFrame) -> None:
        """Append rows. Unlike ``replace``, this is not idempotent; callers must avoid duplicates."""
        self._write(df.select(*self.columns), "append")

    def overgrown(self, appended: Column) -> DataFrame:
        """Return samples whose ``appended`` rows are the majority or span too many files.

        Compacting only these samples keeps rewrite cost proportional to the data appended.
        """
        n_appended = F.col("n_appended")
        needs_compaction = (2 * F.sum(n_appended) > F.sum("n_rows")) | (
            F.count_if(n_appended > 0) > MAX_APPENDED_FILES
        )
        return cache_or_materialise(
            self.read()
            .select(
                SAMPLE, appended.alias("appended"), F.input_file_name().alias("file")
            )
            .groupBy(SAMPLE, "file")
            .agg(
                F.count("*").alias("n_rows"), F.count_if("appended").alias("n_appended")
            )
            .groupBy(SAMPLE)
            .agg(needs_compaction.alias("due"))
            .filter("due")
            .select(SAMPLE)
        )

    @property
    def _journal(self) -> Folder:
        return Folder(self.spark, f"{self.path}/_journal")

    def _scan(self, path: str, session: SparkSession | None = None) -> DataFrame:
        reader = (session or self.spark).read.schema(
            f"{self.schema}, {_CLEARED_BY_MARKER} string"
        )
        return reader.parquet(escape_glob(path))

    def _apply(self, entry: Folder) -> None:
        if Folder(self.spark, f"{entry.location}/emptied").exists():
            self._clear(self._scan(f"{entry.location}/emptied"))
        self._write(
            self._scan(f"{entry.location}/rows").drop(_CLEARED_BY_MARKER), "overwrite"
        )
        entry.write_note(_APPLIED, "")

    def _clear(self, partitions: DataFrame | None) -> None:
        """Delete all rows in ``partitions``, skipping partitions that are already empty.

        Spark cannot overwrite a partition with zero rows, so each is overwritten with a tombstone
        row whose file is then deleted. ``read`` filters out any tombstones left by a crash.
        """
        if partitions is None or not self.exists():
            return
        keys, token = self.partition_by, uuid4().hex
        non_empty_partitions = cache_or_materialise(
            self.read(partitions.select(*keys)).select(*keys).distinct()
        )
        if non_empty_partitions.isEmpty():
            return
        self._write(
            non_empty_partitions.withColumn(_CLEARED_BY_MARKER, F.lit(token)),
            "overwrite",
        )
        tombstone_files = (
            self._scan(self.path)
            .filter(F.col(_CLEARED_BY_MARKER) == token)
            .select("_metadata.file_path")
        )
        for (location,) in cache_or_materialise(tombstone_files).toLocalIterator():
            remove_own_file(self.spark, unquote(location))

    def _write(self, df: DataFrame, mode: str) -> None:
        (
            self._arranged(df)
            .write.mode(mode)
            .options(
                partitionOverwriteMode="dynamic",
                **(_DATA_SKIPPING_OPTIONS if self.by_site else {}),
            )
            .partitionBy(*self.partition_by)
            .parquet(str(self.path), compression="zstd")
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Repartition so that small samples produce few files and large ones span many tasks.

        Salting by position balances the tasks when there are barely more samples than cores.
        """
        keys = self.partition_by
        if self.few_rows:
            return spread(df, *keys)
        if "start_pos" not in df.columns:
            return df.hint("rebalance", *keys)
        if self.by_site:
            if not self.in_ranges:
                df = _xor_end_positions(
                    _xor_end_positions(df).repartitionByRange(*keys, *SITE_KEY)
                )
            return df.sortWithinPartitions(*keys, *SITE_KEY)
        salt = F.pmod(F.shiftright("start_pos", _STRIPE_BITS), F.lit(_N_STRIPES))
        salted_df = _xor_end_positions(df).withColumn("_stripe", salt)
        return _xor_end_positions(
            salted_df.hint("rebalance", *keys, "_stripe").drop("_stripe")
        )


def _xor_end_positions(df: DataFrame) -> DataFrame:
    """XOR ``end_pos`` with ``start_pos``. Applying this twice restores the original value.

    The encoded values repeat across rows, so they compress much better in a shuffle.
    """
    if "end_pos" not in df.columns:
        return df
    return df.withColumn(
        "end_pos", F.col("end_pos").bitwiseXOR(F.zeroifnull("start_pos"))
    )


def find_samples_without_rows(samples: DataFrame, df: DataFrame) -> DataFrame:
    """Return the samples that have no rows in ``df``."""
    return samples.select(SAMPLE).distinct().subtract(df.select(SAMPLE).distinct())


def filter_by_selection(df: DataFrame, selection: DataFrame) -> DataFrame:
    """Keep rows matching ``selection``. Small selections use an IN filter to enable pruning."""
    keys = selection.columns
    distinct_keys_df = selection.distinct()
    key_rows = distinct_keys_df.limit(MAX_LISTED_PARTITIONS + 1).collect()
    if len(key_rows) > MAX_LISTED_PARTITIONS:
        return df.join(distinct_keys_df, keys, "left_semi").select(*df.columns)
    if len(keys) == 1:
        return df.filter(F.col(keys[0]).isin([row[0] for row in key_rows]))
    types = dict(df.dtypes)
    values = [
        F.struct(*[F.lit(row[k]).cast(types[k]).alias(k) for k in keys])
        for row in key_rows
    ]
    return df.filter(F.struct(*keys).isin(values))
