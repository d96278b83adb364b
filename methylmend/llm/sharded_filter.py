"""A distributed cuckoo filter of any size, stored as a table of fixed-size shards.

A key is a 128-bit hash split across two columns: ``high`` selects the shard and ``low`` the
position within it. Keys are shuffled to their shards, so the filter is never broadcast or
collected.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from methylmend.llm.cuckoo import BUCKET_SLOTS, CuckooFilter
from methylmend.llm.tasks import pack, unpack
from methylmend.runtime.scratch import materialise
from methylmend.runtime.sizing import broadcast_if_small, create_local_dataframe

KEY_COLUMNS = ["high", "low"]
PROBES_PER_SLICE = 500_000

# Target load factor of a new filter, and the load factor above which it is considered full.
_FIRST_LOAD, _MAX_LOAD = 0.45, 0.9
_SHARD_SCHEMA = "shard long, packed binary"


@dataclass(frozen=True)
class ShardedFilter:
    """Holds ``n_marks`` entries in ``n_shards`` filters of ``2 ** bucket_bits`` buckets each.

    ``shards`` has one row for each shard that has been written to.
    """

    shards: DataFrame
    n_shards: int
    bucket_bits: int
    n_marks: int = 0

    @classmethod
    def empty(
        cls, spark: SparkSession, bucket_bits: int, room_for: int = 0
    ) -> ShardedFilter:
        """Create an empty filter sized so that ``room_for`` entries fill at most half of it."""
        n_shards = math.ceil(room_for / (_FIRST_LOAD * (BUCKET_SLOTS << bucket_bits)))
        return cls(
            create_local_dataframe(spark, [], _SHARD_SCHEMA),
            max(n_shards, 1),
            bucket_bits,
        )

    def has_room(self, n_new_entries: int) -> bool:
        n_slots = self.n_shards * (BUCKET_SLOTS << self.bucket_bits)
        return self.n_marks + n_new_entries <= _MAX_LOAD * n_slots

    def changed(self, changes: DataFrame, net_change: int) -> ShardedFilter:
        """Return a new filter with each key's entry count adjusted by its ``change``.

        ``net_change`` is the sum of all changes. Only the affected shards are shuffled and
        rewritten. ``changes`` is read twice.
        """
        bucket_bits = self.bucket_bits

        def update_shard(
            key: tuple, shard_changes: pa.Table, stored: pa.Table
        ) -> pa.Table:
            shard = (
                _deserialise_filter(stored)
                if len(stored)
                else CuckooFilter.empty(bucket_bits)
            )
            hashes = shard_changes["low"].to_numpy()
            deltas = shard_changes["change"].to_numpy()
            shard.remove(hashes.repeat(np.maximum(-deltas, 0)))
            shard.add(hashes.repeat(np.maximum(deltas, 0)))
            return pa.table(
                {"shard": [key[0].as_py()], "packed": [pack(shard.slots, shard.stash)]}
            )

        routed = self._routed(changes.filter(F.col("change") != 0)).select(
            "shard", "low", "change"
        )
        affected = self.shards
        unchanged = self.shards.limit(0)
        if self.n_marks:
            shard_ids = materialise(routed.select("shard").distinct())
            affected, unchanged = (
                self.shards.join(shard_ids, "shard", how) for how in ("semi", "anti")
            )
        cogrouped = routed.groupBy("shard").cogroup(affected.groupBy("shard"))
        shards = materialise(
            cogrouped.applyInArrow(update_shard, _SHARD_SCHEMA)
        ).unionByName(unchanged)
        return replace(self, shards=shards, n_marks=self.n_marks + net_change)

    def passing(self, df: DataFrame, min_marks: int = 1) -> DataFrame:
        """Return the rows whose key has at least ``min_marks`` entries, plus rare false positives.

        Skew, such as from a hot key, is handled by salting: an overloaded shard is replicated to
        several tasks and its rows are distributed by a hash of all columns. ``df`` is read twice.
        """
        if not self.n_marks:
            return df.limit(0)
        columns = df.columns
        group_keys = ["shard", "slice"]
        routed = self._routed(df)

        def probe_shard(probes: pa.Table, stored: pa.Table) -> pa.Table:
            if not len(probes) or not len(stored):
                return pa.table({})
            counts = _deserialise_filter(stored).count(probes["low"].to_numpy())
            return probes.filter(counts >= min_marks).select(columns)

        slices_needed = F.ceil(F.count("*") / PROBES_PER_SLICE).alias("n_slices")
        skewed = broadcast_if_small(
            routed.groupBy("shard").agg(slices_needed).filter("n_slices > 1")
        )
        n_slices = F.coalesce("n_slices", F.lit(1))
        row_salt = F.pmod(F.xxhash64(*columns), n_slices)
        all_salts = F.explode(F.sequence(F.lit(0), n_slices - 1))
        salted_rows, replicated_shards = (
            side.join(skewed, "shard", "left")
            .withColumn("slice", salt)
            .drop("n_slices")
            for side, salt in ((routed, row_salt), (self.shards, all_salts))
        )
        cogrouped = salted_rows.groupBy(*group_keys).cogroup(
            replicated_shards.groupBy(*group_keys)
        )
        return cogrouped.applyInArrow(probe_shard, df.schema.toNullable())

    def _routed(self, df: DataFrame) -> DataFrame:
        return df.withColumn("shard", F.pmod("high", F.lit(self.n_shards)))


def _deserialise_filter(stored: pa.Table) -> CuckooFilter:
    return CuckooFilter(*unpack(stored["packed"][0].as_py()))
