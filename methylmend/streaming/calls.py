"""Incrementally maintain merged sites and coverage histograms from a stream of calls."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from methylmend.columns import SAMPLE
from methylmend.operators.calls import filter_valid_calls
from methylmend.operators.strands import merge_pairs, pair_strands, split_strands
from methylmend.runtime.scratch import materialise
from methylmend.sources.sample_table import SampleTable
from methylmend.streaming.arrivals import on_each_batch

HISTOGRAM_SCHEMA = (
    "sample_name string, coverage bigint, n_calls bigint, share_at_least double"
)

_STRAND_CALL_TYPE = "struct<coverage: bigint, percent_methylated: double>"
_PAIRS_SCHEMA = (
    f"sample_name string, chr string, start_pos bigint, plus {_STRAND_CALL_TYPE}, minus {_STRAND_CALL_TYPE}, "
    "compacted boolean"
)


@dataclass(frozen=True)
class MergedSites:
    """A persistent table of sites that keeps the best call for each strand.

    The table itself serves as the streaming state. Calls can arrive arbitrarily late, so a state
    store would have to retain a second copy of every site indefinitely.

    Pairing is order-independent and idempotent. Each micro-batch therefore only appends its own
    pairs, even when replayed, and they are merged with the existing pairs on read.
    """

    spark: SparkSession
    path: str

    @property
    def _pairs(self) -> SampleTable:
        return SampleTable(self.spark, f"{self.path}/sites", _PAIRS_SCHEMA)

    def read(self, keep_single_strand: bool = False) -> DataFrame:
        """Return the same rows as ``merge_strands`` would for all calls ingested so far."""
        return merge_pairs(pair_strands(self._pairs.read()), keep_single_strand)

    def absorb(self, calls: DataFrame) -> None:
        """Append valid calls as strand pairs, without reading or rewriting existing rows."""
        self._pairs.recover()
        pairs = pair_strands(split_strands(filter_valid_calls(calls)))
        self._pairs.append(pairs.withColumn("compacted", F.lit(False)))

    def compact(self) -> None:
        """Compact samples with many appended rows or files down to one row per site."""
        table = self._pairs
        table.recover()
        samples_to_compact = table.overgrown(appended=~F.col("compacted"))
        table.rewrite(
            pair_strands(table.read(samples_to_compact)).withColumn(
                "compacted", F.lit(True)
            )
        )


def merge_arriving_calls(
    calls: DataFrame, sites: MergedSites, checkpoint: str
) -> DataStreamWriter:
    """Update ``sites``, regardless of how late a site's other strand or conflicting calls arrive."""
    return on_each_batch(calls, checkpoint, sites.absorb, upkeep=sites.compact)


def track_coverage(
    calls: DataFrame, histograms: SampleTable, checkpoint: str
) -> DataStreamWriter:
    """Maintain per-sample coverage histograms of valid calls in a ``HISTOGRAM_SCHEMA`` table.

    State is one count per sample and distinct coverage value, regardless of call volume. Each
    micro-batch rewrites only the samples it contains. Retain the table as long as the checkpoint.
    """
    counts = (
        filter_valid_calls(calls)
        .filter(F.col("coverage").isNotNull())
        .groupBy(SAMPLE, "coverage")
        .agg(F.count("*").alias("n_calls"))
    )

    def upsert_histograms(batch_df: DataFrame) -> None:
        # The batch contains updated totals rather than deltas, so replaying it is idempotent.
        updates_df = materialise(batch_df)
        histograms.recover()
        existing_df = histograms.read(updates_df.select(SAMPLE)).select(
            *updates_df.columns
        )
        merged_df = existing_df.join(
            updates_df, [SAMPLE, "coverage"], "left_anti"
        ).unionByName(updates_df)
        sample_window = Window.partitionBy(SAMPLE)
        cumulative_calls = F.sum("n_calls").over(
            sample_window.orderBy(F.desc("coverage"))
        )
        cumulative_fraction = cumulative_calls / F.sum("n_calls").over(sample_window)
        histograms.rewrite(merged_df.withColumn("share_at_least", cumulative_fraction))

    return on_each_batch(counts, checkpoint, upsert_histograms).outputMode("update")
