"""Ordered operations on keyed, irregularly spaced series. Nothing here is specific to genomes.

A window over a whole series runs in a single task, which causes skew when one series (one
chromosome of one sample) holds a large share of the rows. Each series is therefore split into
fixed-width *tiles*. Positions are unique within a series, so the tile width bounds its row count.
Windows run within tiles, and only the required boundary state is exchanged between them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from methylmend.runtime.scratch import materialise

TILE = "_tile"


@dataclass(frozen=True)
class SeriesSpec:
    """The key columns that identify a series and the integer column that orders it.

    Tiles are ``2 ** tile_bits`` wide and range join bins are at least ``2 ** bin_bits`` wide.
    Both settings only affect performance.
    """

    keys: Sequence[str]
    position: str
    tile_bits: int = 18
    bin_bits: int = 8

    @property
    def tile_width(self) -> int:
        return 1 << self.tile_bits

    def tile_of(self, position: Column) -> Column:
        return F.shiftright(position, self.tile_bits)

    def per(self, *keys: str) -> SeriesSpec:
        """Return a copy that is additionally partitioned by ``keys``."""
        return replace(self, keys=(*self.keys, *keys))

    def inside_tile(self) -> WindowSpec:
        return Window.partitionBy(TILE, *self.keys).orderBy(self.position)

    def across_tiles(self) -> WindowSpec:
        """Return a per-series window ordered by tile, for tables with one row per tile."""
        return Window.partitionBy(*self.keys).orderBy(TILE)


def with_nearest_anchors(
    rows: DataFrame,
    series: SeriesSpec,
    value: Column,
    *,
    reach: int | None = None,
    include_self: bool = True,
) -> DataFrame:
    """Add ``before`` and ``after``: the nearest anchor on each side of every row.

    An anchor is a row whose ``value`` is not null. Both columns are structs of ``position`` and
    ``value``, null if that side has no anchor within ``reach`` (None means any distance). With
    ``include_self`` an anchor is its own neighbour on both sides.
    """
    position = F.col(series.position)
    marked = _mark_anchors(rows, series, value)
    if reach is not None and reach <= series.tile_width:
        with_anchors = _search_with_overlap(marked, series, reach)
    else:
        tiled = marked.withColumn(TILE, series.tile_of(position))
        with_anchors = _fill_across_tiles(_search_within_tiles(tiled, series), series)

    neighbours = {}
    for name in ("before", "after"):
        neighbour = F.coalesce("_anchor", name) if include_self else F.col(name)
        if reach is not None:
            neighbour = F.when(
                F.abs(neighbour["position"] - position) <= reach, neighbour
            )
        neighbours[name] = neighbour
    return with_anchors.withColumns(neighbours).select(*rows.columns, *neighbours)


def _mark_anchors(rows: DataFrame, series: SeriesSpec, value: Column) -> DataFrame:
    anchor = F.struct(F.col(series.position).alias("position"), value.alias("value"))
    return rows.withColumn("_anchor", F.when(value.isNotNull(), anchor))


def _search_within_tiles(tiled: DataFrame, series: SeriesSpec) -> DataFrame:
    # Offset functions take linear time; first() over an unbounded frame takes quadratic time.
    window = series.inside_tile()
    return tiled.withColumns(
        {
            "before": F.expr("lag(_anchor) IGNORE NULLS").over(window),
            "after": F.expr("lead(_anchor) IGNORE NULLS").over(window),
        }
    )


def _search_with_overlap(
    marked: DataFrame, series: SeriesSpec, reach: int
) -> DataFrame:
    """Find neighbours in one pass by replicating anchors to adjacent tiles within ``reach``."""
    position = F.col(series.position)
    margin = F.when(F.col("_anchor").isNotNull(), reach).otherwise(0)
    tiles = F.sequence(
        series.tile_of(position - margin), series.tile_of(position + margin)
    )
    with_anchors = _search_within_tiles(
        marked.withColumn(TILE, F.explode(tiles)), series
    )
    return with_anchors.filter(F.col(TILE) == series.tile_of(position))


def _fill_across_tiles(with_anchors: DataFrame, series: SeriesSpec) -> DataFrame:
    """Fill missing neighbours with the nearest anchors from other tiles, at any distance.

    Rows missing a neighbour include each tile's first and last anchor, so only they are reshuffled.
    """
    tile_keys = [*series.keys, TILE]
    materialised = materialise(with_anchors)
    has_both_anchors = F.col("before").isNotNull() & F.col("after").isNotNull()
    edge_rows = materialised.filter(~has_both_anchors)

    window = series.across_tiles()
    cross_tile_anchors = (
        edge_rows.groupBy(*tile_keys)
        .agg(F.min("_anchor").alias("_first"), F.max("_anchor").alias("_last"))
        .select(
            *tile_keys,
            F.expr("lag(_last) IGNORE NULLS").over(window).alias("_earlier"),
            F.expr("lead(_first) IGNORE NULLS").over(window).alias("_later"),
        )
    )
    filled = edge_rows.join(cross_tile_anchors, tile_keys).withColumns(
        {
            "before": F.coalesce("before", "_earlier"),
            "after": F.coalesce("after", "_later"),
        }
    )
    return materialised.filter(has_both_anchors).unionByName(
        filled.select(*materialised.columns)
    )


def with_running_aggregate(
    rows: DataFrame,
    series: SeriesSpec,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add a running aggregate column, ordered by position, for each entry of ``values``.

    Rows that share a position get the same result. ``combine`` merges two partial aggregates, e.g.
    addition for ``sum`` or ``greatest`` for ``max``. ``rows`` is read twice.
    """
    tile_keys = [TILE, *series.keys]
    tiled = rows.withColumn(TILE, series.tile_of(F.col(series.position)))
    preceding_tiles = series.across_tiles().rowsBetween(Window.unboundedPreceding, -1)
    prefix_aggregates = (
        tiled.groupBy(*tile_keys)
        .agg(*[aggregate(value).alias(name) for name, value in values.items()])
        .select(
            *tile_keys,
            *[
                aggregate(F.col(name)).over(preceding_tiles).alias(f"_{name}")
                for name in values
            ],
        )
    )
    local_aggregates = tiled.withColumns(
        {
            name: aggregate(value).over(series.inside_tile())
            for name, value in values.items()
        }
    )
    totals = [
        F.coalesce(combine(F.col(f"_{name}"), F.col(name)), name, f"_{name}").alias(
            name
        )
        for name in values
    ]
    return local_aggregates.join(prefix_aggregates, tile_keys).select(
        *rows.columns, *totals
    )


def with_running_sum(
    rows: DataFrame, series: SeriesSpec, values: Mapping[str, Column]
) -> DataFrame:
    return with_running_aggregate(rows, series, F.sum, lambda acc, x: acc + x, values)


def with_running_max(
    rows: DataFrame, series: SeriesSpec, values: Mapping[str, Column]
) -> DataFrame:
    return with_running_aggregate(rows, series, F.max, F.greatest, values)


def find_interpolation_spans(
    anchors: DataFrame, series: SeriesSpec, value: Column, reach: int
) -> DataFrame:
    """Find the position ranges that can be interpolated, using only the anchors.

    Returns one row per pair of consecutive anchors (``before`` and ``after``), bounded and
    filtered by ``with_reachable_range``.
    """
    position = F.col(series.position)
    anchor_values = anchors.filter(value.isNotNull()).select(
        *series.keys, position, value.alias("_value")
    )
    pairs = (
        with_nearest_anchors(
            anchor_values, series, F.col("_value"), reach=2 * reach, include_self=False
        )
        .filter(F.col("after").isNotNull())
        .withColumn(
            "before",
            F.struct(position.alias("position"), F.col("_value").alias("value")),
        )
        .select(*series.keys, "before", "after")
    )
    return with_reachable_range(
        pairs, F.col("before.position"), F.col("after.position"), reach
    )


def with_reachable_range(
    pairs: DataFrame, lower: Column, upper: Column, reach: int
) -> DataFrame:
    """Add ``first`` and ``last``: the range between two positions that is within ``reach`` of both.

    Pairs with an empty range are dropped. A range is never longer than ``reach``.
    """
    return pairs.withColumns(
        {
            "first": F.greatest(lower + 1, upper - reach),
            "last": F.least(upper - 1, lower + reach),
        }
    ).filter(F.col("first") <= F.col("last"))


def range_join_grid(
    spans: DataFrame, grid: DataFrame, series: SeriesSpec, reach: int
) -> DataFrame:
    """Range-join ``spans`` to the ``grid`` rows from ``first`` to ``last``, inclusive.

    ``spans`` may come from ``find_interpolation_spans``. ``grid`` has the position column and the
    keys that the grid depends on. Both sides are binned to turn the range join into an equi-join.
    Narrow bins limit the candidates where the grid is dense. Bin width grows with ``reach``, the
    maximum span length, so that each span covers few bins.
    """
    bin_bits = max(series.bin_bits, (reach // 32).bit_length())
    position = F.col(series.position)
    bins = F.sequence(F.shiftright("first", bin_bits), F.shiftright("last", bin_bits))
    shared_keys = [key for key in series.keys if key in grid.columns]
    return (
        spans.withColumn("_bin", F.explode(bins))
        .join(
            grid.withColumn("_bin", F.shiftright(position, bin_bits)),
            ["_bin", *shared_keys],
        )
        .filter(position.between(F.col("first"), F.col("last")))
        .drop("_bin", "first", "last")
    )
