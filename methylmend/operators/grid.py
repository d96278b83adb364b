"""Expand sparse series onto a shared grid and attach the nearest anchors to each point.

The grid is indexed by ordinals: zero-based row numbers of the points within each tile. The anchor
search runs on the input rows only. Each row is then exploded into the ordinals up to the next row,
and an equi-join maps those ordinals to grid points with no post-join filter.

The index, the search and both joins are co-partitioned by tile, so the rows are shuffled once.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from methylmend.operators.series import TILE, SeriesSpec
from methylmend.runtime.sizing import PARTITION_ID, get_cluster_parallelism, colocate

_LANE, _ORDINAL = "_lane", "_ordinal"


@dataclass(frozen=True)
class Grid:
    """Target positions shared by many series, such as a site catalogue for all samples.

    ``within`` and ``everywhere`` return the series keys, the grid columns, the input columns (null
    at points with no input row), and ``before`` and ``after`` as in ``with_nearest_anchors``.

    Attributes:
        points: One row per position and combination of the keys that the grid depends on.
        series: The key and position columns of the input rows.
        n_lanes: Number of hash buckets (lanes) for the series in each tile, so that task size does
            not grow with the number of series. The index is replicated to each lane.
        n_tasks: Number of tasks that the tiles and lanes are distributed across.
        keep_part: Whether to keep ``PARTITION_ID``, for joins to rows co-partitioned by ``placed``.
    """

    points: DataFrame
    series: SeriesSpec
    n_lanes: int = 1
    n_tasks: int = 2
    keep_part: bool = False

    def within(self, df: DataFrame, value: Column, reach: int) -> DataFrame:
        """Return the anchors and the grid points with an anchor within ``reach`` on both sides.

        Off-grid rows are dropped. Cost scales with the input rows, so a sparse series is cheap
        regardless of grid size. ``reach`` must not exceed the tile width.
        """
        if not 0 <= reach <= self.series.tile_width:
            raise ValueError(
                f"reach must lie in 0..{self.series.tile_width}, not {reach}"
            )
        is_anchor = value.isNotNull()
        rank_offsets = {
            _ORDINAL: -1,
            "_stop": 0,
            "_reach_first": -reach - 1,
            "_reach_stop": reach,
        }
        ranked = self.ranked(df, is_anchor, reach, rank_offsets)
        anchor = self._anchor(
            F.col(self.series.position), value, "_reach_first", "_reach_stop"
        )
        with_anchors = self._searched(
            ranked.withColumn("_anchor", F.when(is_anchor, anchor))
        )

        first_gap = F.greatest(
            F.when(is_anchor, F.col("_stop")).otherwise(F.col(_ORDINAL)),
            "after._reach_first",
        )
        n_gaps = F.greatest(
            F.least("_next", "before._reach_stop") - first_gap, F.lit(0)
        )
        has_both_anchors = F.col("before").isNotNull() & F.col("after").isNotNull()
        # Step -1 is the anchor's own point, unless it is in an adjacent tile. Gaps start at step 0.
        steps = _explode_range(
            F.when(is_anchor, F.col(_ORDINAL) - F.col("_stop")).otherwise(0),
            F.when(has_both_anchors, n_gaps).otherwise(0),
        )
        ordinal = F.when(F.col("_step") < 0, F.col(_ORDINAL)).otherwise(
            first_gap + F.col("_step")
        )
        expanded = with_anchors.withColumn("_step", steps).withColumn(_ORDINAL, ordinal)
        return self._as_points(expanded, self._numbered(), df.columns)

    def everywhere(
        self, df: DataFrame, value: Column, tiles: DataFrame, reach: int | None = None
    ) -> DataFrame:
        """Return every grid point in ``tiles`` (series keys and ``TILE``) with its nearest anchors.

        If ``reach`` is None, ``df`` must only contain rows at those points and is read twice.
        Otherwise, off-grid rows are dropped and anchors beyond ``reach`` may be missed.
        """
        position = self.series.position
        row_anchor = F.when(value.isNotNull(), self._anchor(F.col(position), value))
        index = self._numbered()
        if reach is None:
            cross_tile_anchors = df.filter(value.isNotNull())
            tiled = self._tiled(df)
            ordinals = index.select(*self._placement, position, _ORDINAL)
        else:
            margin = F.when(value.isNotNull(), reach).otherwise(0)
            cross_tile_anchors = df.limit(0)
            tiled = self._shown_to_tiles(df, margin)
            ordinals = self._ranks(reach, {_ORDINAL: -1})
        padded = tiled.unionByName(
            self._borders(cross_tile_anchors, value, tiles), allowMissingColumns=True
        )
        partitioned = self._colocated(self._in_own_lane(padded))
        with_anchors = self._searched(
            self._joined(partitioned, ordinals, position, "left")
            .withColumns(
                {
                    _ORDINAL: F.coalesce(_ORDINAL, "_border"),
                    "_anchor": F.coalesce("_anchor", row_anchor),
                }
            )
            .filter(F.col(_ORDINAL).isNotNull())
        )
        expanded = with_anchors.withColumn(
            _ORDINAL, _explode_range(F.col(_ORDINAL), F.col("_next"))
        )
        return self._as_points(expanded, index, df.columns)

    def between(self, df: DataFrame, value: Column, reach: int | None) -> DataFrame:
        """Return each anchor with the previous and next anchors as ``before`` and ``after``.

        See ``everywhere`` for the meaning of ``reach``.
        """
        anchors = df.filter(value.isNotNull())
        row_anchor = self._anchor(F.col(self.series.position), value)
        if reach is None:
            tiled = self._tiled(anchors)
            tiles = tiled.select(*self.series.keys, TILE).distinct()
            sentinels = self._borders(anchors, value, tiles)
            padded = tiled.unionByName(sentinels, allowMissingColumns=True)
            partitioned = self._colocated(self._in_own_lane(padded))
            row_anchor = F.when(self.in_own_tile, row_anchor).otherwise(
                F.col("_anchor")
            )
        else:
            partitioned = self.ranked(anchors, F.lit(True), reach, {})
        neighbours = {"before": F.lag(row_anchor), "after": F.lead(row_anchor)}
        with_anchors = partitioned.withColumns(
            {name: col.over(self.along_series) for name, col in neighbours.items()}
        )
        return with_anchors.filter(self.in_own_tile).select(*df.columns, *neighbours)

    def ranked(
        self,
        df: DataFrame,
        is_anchor: Column,
        reach: int,
        rank_offsets: Mapping[str, int],
        how: str = "inner",
    ) -> DataFrame:
        """Partition rows by tile, replicating each anchor to every tile within ``reach``.

        Each ``rank_offsets`` entry adds a column counting the tile's points up to that offset from
        the row. Off-grid rows are dropped, or get null counts if ``how`` is ``left``.
        """
        tiled = self._shown_to_tiles(df, F.when(is_anchor, reach).otherwise(0))
        partitioned = self._colocated(self._in_own_lane(tiled))
        return self._joined(
            partitioned, self._ranks(reach, rank_offsets), self.series.position, how
        )

    def placed(self, df: DataFrame) -> DataFrame:
        """Co-partition ``df`` with this grid's results and add ``PARTITION_ID``."""
        return self._colocated(self._in_own_lane(self._tiled(df))).select(
            *df.columns, PARTITION_ID
        )

    def widened(self) -> Grid:
        """Return a copy using full cluster parallelism, for outputs much larger than the input."""
        return replace(
            self,
            n_tasks=max(
                self.n_tasks, get_cluster_parallelism(self.points.sparkSession)
            ),
        )

    @property
    def along_series(self) -> WindowSpec:
        """Window over one series within a tile. Needs no extra shuffle on ``ranked`` output."""
        keys = dict.fromkeys([*self._placement, *self.series.keys])
        return Window.partitionBy(*keys).orderBy(self.series.position)

    @property
    def in_own_tile(self) -> Column:
        """Whether a row is in its own tile. False for copies replicated to other tiles."""
        return self.series.tile_of(F.col(self.series.position)) == F.col(TILE)

    @property
    def tiles(self) -> DataFrame:
        """One row per non-empty tile, with the grid keys, ``TILE`` and the point ``count``."""
        tile = self.series.tile_of(F.col(self.series.position)).alias(TILE)
        return self.points.groupBy(*self._shared_keys, tile).count()

    @property
    def _shared_keys(self) -> list[str]:
        return [key for key in self.series.keys if key in self.points.columns]

    @property
    def _placement(self) -> list[str]:
        return [
            TILE,
            *self._shared_keys,
            *([_LANE] if self.n_lanes > 1 else []),
            PARTITION_ID,
        ]

    @property
    def _along_tile(self) -> WindowSpec:
        return Window.partitionBy(*self._placement).orderBy(self.series.position)

    def _tiled(self, df: DataFrame) -> DataFrame:
        return df.withColumn(TILE, self.series.tile_of(F.col(self.series.position)))

    def _colocated(self, df: DataFrame) -> DataFrame:
        # Cast to a common type because equal numbers of different types hash differently.
        typed = df.withColumn(TILE, F.col(TILE).cast("bigint"))
        return colocate(typed, self.n_tasks, *self._placement[:-1])

    def _in_own_lane(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            _LANE, F.pmod(F.hash(*self.series.keys), F.lit(self.n_lanes))
        )

    def _in_every_lane(self, points: DataFrame) -> DataFrame:
        return points.withColumn(_LANE, _explode_range(F.lit(0), F.lit(self.n_lanes)))

    def _shown_to_tiles(self, df: DataFrame, margin: Column | int) -> DataFrame:
        """Replicate each row to its own ``TILE`` and every other tile within ``margin``."""
        position = F.col(self.series.position)
        tile_of = self.series.tile_of
        offset = position.bitwiseAND(self.series.tile_width - 1)
        tile_bounds = (
            tile_of(position) + tile_of(bound)
            for bound in (offset - margin, offset + margin)
        )
        return df.withColumn(TILE, F.explode(F.sequence(*tile_bounds)))

    def _numbered(self) -> DataFrame:
        """Return the grid points with their ordinals, using the shared partitioning."""
        partitioned = self._colocated(self._in_every_lane(self._tiled(self.points)))
        ordinal = F.row_number().over(self._along_tile).cast("bigint") - 1
        columns = dict.fromkeys([*self._placement, *self.points.columns])
        return partitioned.select(*columns, ordinal.alias(_ORDINAL))

    def _ranks(self, reach: int, rank_offsets: Mapping[str, int]) -> DataFrame:
        """For each point within ``reach`` of a tile, count the tile's points up to each offset."""
        in_tile_count = F.count_if(self.in_own_tile)
        window_up_to = partial(self._along_tile.rangeBetween, Window.unboundedPreceding)
        counts = [
            in_tile_count.over(window_up_to(offset)).alias(name)
            for name, offset in rank_offsets.items()
        ]
        replicated = self._in_every_lane(self._shown_to_tiles(self.points, reach))
        return self._colocated(replicated).select(
            *self._placement, self.series.position, *counts
        )

    def _borders(
        self, anchors: DataFrame, value: Column, tiles: DataFrame
    ) -> DataFrame:
        """Build a sentinel row just past each tile boundary, with the nearest anchor beyond it."""
        series = self.series
        position = F.col(self.series.position)
        edge_anchors = anchors.groupBy(
            *series.keys, series.tile_of(position).alias(TILE)
        ).agg(
            self._anchor(F.min(position), F.min_by(value, position)).alias("_first"),
            self._anchor(F.max(position), F.max_by(value, position)).alias("_last"),
        )
        neighbour_exprs = {
            "_earlier": "lag(_last) IGNORE NULLS",
            "_later": "lead(_first) IGNORE NULLS",
        }
        tile_start = F.shiftleft(TILE, series.tile_bits)
        lower_sentinel = tile_start - 1, F.lit(0).cast("bigint"), F.col("_earlier")
        upper_sentinel = tile_start + series.tile_width, F.col("count"), F.col("_later")
        sentinels = F.stack(F.lit(2), *lower_sentinel, *upper_sentinel).alias(
            series.position, "_border", "_anchor"
        )
        return (
            tiles.join(self.tiles, [*self._shared_keys, TILE])
            .join(edge_anchors, [*series.keys, TILE], "left")
            .withColumns(
                {
                    name: F.expr(sql).over(series.across_tiles())
                    for name, sql in neighbour_exprs.items()
                }
            )
            .select(*series.keys, TILE, sentinels)
        )

    def _joined(
        self, df: DataFrame, index: DataFrame, on: str, how: str = "inner"
    ) -> DataFrame:
        # Avoid a broadcast: the planner's size estimate ignores the index's per-lane replication.
        return df.join(index.hint("shuffle_hash"), [on, *self._placement], how)

    def _searched(self, marked: DataFrame) -> DataFrame:
        """Add the ``before`` (inclusive) and ``after`` anchors and the ``_next`` ordinal."""
        window = self.along_series
        return marked.withColumns(
            {
                "before": F.coalesce(
                    "_anchor", F.expr("lag(_anchor) IGNORE NULLS").over(window)
                ),
                "after": F.expr("lead(_anchor) IGNORE NULLS").over(window),
                "_next": F.lead(_ORDINAL).over(window),
            }
        )

    def _as_points(
        self, expanded: DataFrame, index: DataFrame, columns: list[str]
    ) -> DataFrame:
        position = self.series.position
        is_input_row = F.col(position) == F.col("_own")
        partition_cols = [PARTITION_ID] if self.keep_part else []
        grid_cols = dict.fromkeys(
            [*self.series.keys, *self.points.columns, *partition_cols]
        )
        after = F.coalesce(F.when(is_input_row, F.col("_anchor")), "after")
        neighbours = {"before": F.col("before"), "after": after}
        return self._joined(
            expanded.withColumnRenamed(position, "_own"), index, _ORDINAL
        ).select(
            *grid_cols,
            *[
                F.when(is_input_row, F.col(name)).alias(name)
                for name in columns
                if name not in grid_cols
            ],
            *[
                col.dropFields("_reach_first", "_reach_stop").alias(name)
                for name, col in neighbours.items()
            ],
        )

    @staticmethod
    def _anchor(position: Column, value: Column, *extra_fields: str) -> Column:
        return F.struct(position.alias("position"), value.alias("value"), *extra_fields)


def _explode_range(start: Column, stop: Column) -> Column:
    """Generate one row per integer from ``start`` (inclusive) to ``stop`` (exclusive)."""
    return F.explode(F.when(start < stop, F.sequence(start, stop - 1)))
