"""Nearest-neighbour lookups for CpG sites within a sample and chromosome.

Each lookup adds ``b_start``, ``b_meth`` and ``b_dist`` for the preceding neighbour, and
``f_start``, ``f_meth`` and ``f_dist`` for the following neighbour. Any row with a non-null
``methylation`` can be a neighbour.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from methylmend.columns import SAMPLE
from methylmend.operators.alignment import cross_join_samples
from methylmend.operators.grid import Grid
from methylmend.operators.series import SeriesSpec, with_nearest_anchors
from methylmend.runtime.sizing import estimate_task_count

SAMPLES_PER_LANE = 256
# A lane sorts and hashes the catalogue for each of its two joins.
_INDEX_COPIES = 4

GENOME = SeriesSpec(keys=(SAMPLE, "chr"), position="start_pos")
CHROMOSOMES = SeriesSpec(keys=("chr",), position="start_pos")


def with_neighbours(
    df: DataFrame, reach: int | None, series: SeriesSpec = GENOME
) -> DataFrame:
    """Add the nearest non-null value on each side of every row, including the row itself."""
    return _flatten_neighbours(
        with_nearest_anchors(df, series, F.col("methylation"), reach=reach)
    )


def with_leave_one_out_neighbours(
    df: DataFrame, reach: int | None, series: SeriesSpec = GENOME
) -> DataFrame:
    """Add the nearest non-null value on each side of every row, excluding the row itself."""
    with_anchors = with_nearest_anchors(
        df, series, F.col("methylation"), reach=reach, include_self=False
    )
    return _flatten_neighbours(with_anchors)


def build_site_grid(sites: DataFrame, n_samples: int, df: DataFrame) -> Grid:
    """Build a catalogue grid sized for roughly ``n_samples`` and inputs as large as ``df``."""
    n_lanes = max(1, math.ceil(n_samples / SAMPLES_PER_LANE))
    n_tasks = max(
        estimate_task_count(df), estimate_task_count(sites, _INDEX_COPIES * n_lanes)
    )
    return Grid(sites, GENOME, n_lanes, n_tasks)


def all_sites_with_neighbours(
    measurements: DataFrame, grid: Grid, samples: DataFrame, reach: int | None = None
) -> DataFrame:
    """Return every sample at every catalogue site with its nearest neighbours.

    Neighbours beyond ``reach`` may be missed. If ``reach`` is None, ``measurements`` must only
    contain catalogue sites. Its other columns are null where a sample has no row.
    """
    tiles = grid.tiles.drop("count")
    sample_tiles = cross_join_samples(tiles, samples, tiles.columns)
    return _flatten_neighbours(
        grid.widened().everywhere(
            measurements, F.col("methylation"), sample_tiles, reach
        )
    )


def values_with_neighbours(
    measurements: DataFrame, grid: Grid, reach: int | None
) -> DataFrame:
    """Return the non-null measurements at catalogue sites with their leave-one-out neighbours.

    Neighbours beyond ``reach`` may be missed. If ``reach`` is None, ``measurements`` must only
    contain catalogue sites.
    """
    return _flatten_neighbours(grid.between(measurements, F.col("methylation"), reach))


def reachable_sites(measurements: DataFrame, grid: Grid, reach: int) -> DataFrame:
    """Return catalogue sites that have a value, or a neighbour within ``reach`` on both sides.

    Measurements outside the catalogue are dropped and never used as neighbours.
    """
    return _flatten_neighbours(grid.within(measurements, F.col("methylation"), reach))


def _flatten_neighbours(df: DataFrame) -> DataFrame:
    start = F.col("start_pos")
    return df.withColumns(
        {
            "b_start": F.col("before.position"),
            "f_start": F.col("after.position"),
            "b_dist": start - F.col("before.position"),
            "f_dist": F.col("after.position") - start,
            "b_meth": F.col("before.value"),
            "f_meth": F.col("after.value"),
        }
    ).drop("before", "after")
