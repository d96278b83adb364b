"""Distributed top-k search over any number of shards.

Rows are hash-partitioned by id, so each shard is a random sample and duplicates are spread evenly.
Shards are searched in waves, each many times larger than all earlier waves combined. A wave uses
the current k-th best result as a threshold and emits only the rows that beat it. Candidates per
query therefore grow logarithmically with the row count, and the shuffle only with the queries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from methylmend.llm.blocks import read_block, write_blocks
from methylmend.llm.tasks import pack, unpack
from methylmend.runtime.scratch import materialise
from methylmend.runtime.sizing import create_local_dataframe, spread

FIRST_WAVE_SHARDS, WAVE_GROWTH = 8, 16

_SHARDS_PER_TASK = 8
_LOWEST_SCORES = {"long": np.int64(-(2**63) + 1), "double": np.float64(-np.inf)}
_HIT_COLUMNS = ["query", "slot", "id", "score"]


class TopK:
    """Indexed lists that each track the ``k`` highest scores. Ties go to the smaller id."""

    def __init__(self, n_lists: int, k: int, score_type: str = "long") -> None:
        self._scores = np.full((n_lists, k), _LOWEST_SCORES[score_type])
        self._ids = np.zeros((n_lists, k), np.int64)
        self._is_hit = np.zeros((n_lists, k), bool)

    @property
    def bars(self) -> np.ndarray:
        """The admission threshold of each list: its k-th highest score."""
        return self._scores[:, -1]

    def start_from(
        self, list_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Seed the thresholds of empty lists with the k-th entries of an earlier search."""
        self._ids[list_indices], self._scores[list_indices] = (
            ids[:, None],
            scores[:, None],
        )

    def admit(
        self, list_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        thresholds = self.bars[list_indices]
        k = self._ids.shape[1]
        is_better = (scores > thresholds) | (
            (scores == thresholds) & (ids < self._ids[list_indices, -1])
        )
        if not is_better.any():
            return
        affected = np.unique(list_indices[is_better])
        list_indices = np.append(np.repeat(affected, k), list_indices[is_better])
        ids = np.append(self._ids[affected], ids[is_better])
        scores = np.append(self._scores[affected], scores[is_better])
        is_hit = np.append(self._is_hit[affected], is_better[is_better])
        order = np.lexsort((ids, -scores, list_indices))
        top_indices = order[
            np.searchsorted(list_indices[order], affected)[:, None] + np.arange(k)
        ]
        self._ids[affected], self._scores[affected] = (
            ids[top_indices],
            scores[top_indices],
        )
        self._is_hit[affected] = is_hit[top_indices]

    def hits(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the list index, id and score of each retained hit, best first within each list."""
        return (
            np.nonzero(self._is_hit)[0],
            self._ids[self._is_hit],
            self._scores[self._is_hit],
        )


# Searches one shard for a block of queries and updates their top-k lists.
# A query's slots map to consecutive lists.
BlockSearch = Callable[[pa.Table, TopK], object]


@dataclass(frozen=True)
class Shards:
    """A materialised table with one row of ``packed`` arrays per shard, partitioned by ``wave``."""

    table: DataFrame
    wave_sizes: Sequence[int]

    @classmethod
    def deal(
        cls,
        df: DataFrame,
        n_shards: int,
        build_arrays: Callable[[pa.Table], Sequence[np.ndarray]],
        apart: Sequence[str] = (),
    ) -> Shards:
        """Hash-partition rows by ``id`` and store the output of ``build_arrays`` for each shard.

        ``apart`` lists extra partition columns. Rows that differ in any never share a shard.
        """
        n_shards, wave_starts = max(n_shards, 1), [0]
        while (
            next_start := WAVE_GROWTH * wave_starts[-1] or FIRST_WAVE_SHARDS
        ) < n_shards:
            wave_starts.append(next_start)

        def build_shard(shard: pa.Table) -> pa.Table:
            wave = (
                np.searchsorted(wave_starts, shard["shard"][0].as_py(), side="right")
                - 1
            )
            return pa.table({"wave": [wave], "packed": [pack(*build_arrays(shard))]})

        n_cores = df.sparkSession.sparkContext.defaultParallelism
        n_tasks = max(min(n_shards, 4 * n_cores), n_shards // _SHARDS_PER_TASK)
        packed = (
            df.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(n_shards)))
            .repartition(n_tasks, "shard", *apart)
            .groupBy("shard", *apart)
            .applyInArrow(build_shard, "wave long, packed binary")
        )
        return cls(
            materialise(packed, ["wave"]), np.diff([*wave_starts, n_shards]).tolist()
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        open_shard: Callable[..., BlockSearch],
        *,
        block_size: int,
        n_slots: int = 1,
        score_type: str = "long",
    ) -> DataFrame:
        """Find the top ``k`` hits for each ``query`` and ``slot``.

        Args:
            queries: A unique integer ``query`` column, plus any columns the search needs. Read
                again by each wave.
            k: The maximum number of hits per query and slot.
            open_shard: Builds a shard's search function from its arrays.
            block_size: The maximum number of queries a task holds in memory at once.
            n_slots: The number of top-k lists per query.
            score_type: ``long`` or ``double``.

        Returns:
            One row per hit, with ``query``, ``slot``, ``id``, ``score`` and a 1-based ``rank``.
        """
        spark = queries.sparkSession
        schema = f"query long, slot long, id long, score {score_type}"
        rank_window = Window.partitionBy("query", "slot").orderBy(F.desc("score"), "id")
        top_k = create_local_dataframe(spark, [], f"{schema}, rank int")
        for wave, n_shards in enumerate(self.wave_sizes):
            kth_hits = top_k.filter(F.col("rank") == k).groupBy("query")
            thresholds = kth_hits.agg(
                F.collect_list(F.struct("slot", "id", "score")).alias("bars")
            )
            blocks = write_blocks(queries.join(thresholds, "query", "left"), block_size)
            # With fewer shards than cores, replicate each shard and split blocks across replicas.
            n_replicas = min(
                len(blocks), math.ceil(spark.sparkContext.defaultParallelism / n_shards)
            )
            block_groups = [
                blocks[replica::n_replicas] for replica in range(n_replicas)
            ] or [[]]
            shards = self.table.filter(F.col("wave") == wave).select(
                "packed",
                F.explode(F.lit(list(range(len(block_groups))))).alias("portion"),
            )
            if n_replicas > 1:
                shards = spread(shards, F.xxhash64("packed"), "portion")
            scan = partial(_scan, open_shard, block_groups, n_slots, k, score_type)
            hits = shards.mapInArrow(scan, schema).unionByName(top_k.drop("rank"))
            ranked = hits.withColumn("rank", F.row_number().over(rank_window))
            top_k = materialise(ranked.filter(F.col("rank") <= k))
        return top_k


def _scan(
    open_shard: Callable[..., BlockSearch],
    block_groups: Sequence[Sequence[str]],
    n_slots: int,
    k: int,
    score_type: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for packed, replica in zip(batch["packed"], batch["portion"]):
            search = open_shard(*unpack(packed.as_py()))
            for block in filter(len, map(read_block, block_groups[replica.as_py()])):
                top_k, thresholds = TopK(len(block) * n_slots, k, score_type), block[
                    "bars"
                ].chunk(0)
                slots, ids, scores = (
                    field.to_numpy() for field in thresholds.flatten().flatten()
                )
                list_offsets = pc.list_parent_indices(thresholds).to_numpy() * n_slots
                top_k.start_from(list_offsets + slots, ids, scores)
                search(block, top_k)
                list_indices, ids, scores = top_k.hits()
                query_ids = block["query"].to_numpy()[list_indices // n_slots]
                yield pa.record_batch(
                    [query_ids, list_indices % n_slots, ids, scores], _HIT_COLUMNS
                )
