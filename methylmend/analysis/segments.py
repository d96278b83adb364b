"""Find regions of uniform methylation with penalised least-squares segmentation.

Segments never span a gap larger than ``max_step``, so the *runs* between such gaps are independent
and each is segmented optimally. A run too long for one task is split into *chunks*. Each chunk
boundary adds at most one penalty to the optimum, giving a lower bound to check the result against.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from methylmend.columns import SAMPLE, VALUE_COLUMNS
from methylmend.operators.neighbours import GENOME
from methylmend.operators.series import TILE, with_nearest_anchors, with_running_max
from methylmend.runtime.scratch import materialise
from methylmend.runtime.sizing import prepare_lookup_with_count, spread

_RUN_KEY = [SAMPLE, "chr", "run"]
_SEGMENT_SCHEMA = (
    f"{SAMPLE} string, chr string, run bigint, chunk bigint, first_pos bigint, last_pos bigint, "
    "n_sites bigint, n_imputed bigint, mean_methylation double, cost double"
)
_WIDENING_FACTOR = 8


@dataclass(frozen=True)
class SegmentOptions:
    """Cost function and chunking options for segmentation.

    Attributes:
        penalty: Fixed cost per segment, added to its squared deviations. Higher values give
            fewer segments.
        max_step: Maximum distance between adjacent sites in the same segment.
        tolerance: Fraction by which a run longer than one chunk may exceed its optimal cost.
        chunk_width: Bases per chunk. Increased only for runs that otherwise miss the tolerance.
    """

    penalty: float = 4000.0
    max_step: int = 1000
    tolerance: float = 0.001
    chunk_width: int = 1 << 22

    def __post_init__(self) -> None:
        if min(self.penalty, self.max_step, self.tolerance, self.chunk_width) <= 0:
            raise ValueError("all options of a segmentation must be positive")


def segment_values(
    values: DataFrame, options: SegmentOptions = SegmentOptions()
) -> DataFrame:
    """Split each sample's chromosomes into segments that minimise the total ``cost``.

    ``values`` is a cohort's ``values`` DataFrame; null methylation values are ignored. Each segment
    has ``first_pos``, ``last_pos``, ``n_sites``, ``n_imputed``, ``mean_methylation`` and ``cost``:
    the penalty plus the sum of squared deviations from the segment mean.
    """
    pending = _init_single_site_segments(values, options)
    width = options.chunk_width
    completed = []
    exceeds_tolerance = F.col("total") > (1 + options.tolerance) * F.col("floor")
    while True:
        chunk = F.col("first_pos") - (F.col("first_pos") - F.col("run")) % width
        segments = _merge_segments(pending.withColumn("chunk", chunk), options.penalty)
        n_boundaries = (F.max("chunk") - F.min("chunk")) / width
        costs = segments.groupBy(*_RUN_KEY).agg(
            F.sum("cost").alias("total"),
            (F.sum("cost") - n_boundaries * options.penalty).alias("floor"),
        )
        costly_runs, n_costly = prepare_lookup_with_count(
            costs.filter(exceeds_tolerance).drop("total")
        )
        if not n_costly:
            return reduce(DataFrame.unionByName, completed, segments).drop(
                "run", "chunk"
            )

        # Boundary penalties exceed the tolerance only when chunks have few segments, so one task
        # can merge all the segments of such a run.
        to_merge = segments.join(costly_runs, _RUN_KEY, "left_semi").withColumn(
            "chunk", F.col("run")
        )
        merged = _merge_segments(to_merge, options.penalty)
        totals = merged.groupBy(*_RUN_KEY).agg(F.sum("cost").alias("total"))
        retry_runs, _ = prepare_lookup_with_count(
            totals.join(costly_runs, _RUN_KEY)
            .filter(exceeds_tolerance)
            .select(*_RUN_KEY)
        )
        completed.append(segments.join(costly_runs, _RUN_KEY, "left_anti"))
        completed.append(merged.join(retry_runs, _RUN_KEY, "left_anti"))
        pending = pending.join(retry_runs, _RUN_KEY, "left_semi")
        width = width * _WIDENING_FACTOR


def find_optimal_starts(
    means: np.ndarray, weights: np.ndarray, penalty: float
) -> list[int]:
    """Return the segment start indices of the minimum-cost segmentation of weighted values.

    Uses optimal partitioning with functional pruning (Maidstone et al., 2017). Each candidate start
    of the last segment tracks the ranges of means for which it is optimal, and is pruned once none
    are left. Few candidates remain at a time, even in a long region with no changepoint.
    """
    counts = [0, *np.cumsum(weights).tolist()]
    sums = [0.0, *np.cumsum(weights * means).tolist()]
    lower_bound = float(means.min()) - 1
    upper_bound = float(means.max()) + 1
    # Costs omit the sum of squares, which is the same for every segmentation.
    min_costs = [0.0]
    last_start = [0]
    ranges = [(lower_bound, upper_bound, 0)]
    for stop in range(1, len(counts)):
        fits = []
        for _, _, start in ranges:
            n = counts[stop] - counts[start]
            mean = (sums[stop] - sums[start]) / n
            fits.append((min_costs[start] + penalty - n * mean * mean, start, n, mean))
        best_cost, start, _, _ = min(fits)
        min_costs.append(best_cost)
        last_start.append(start)

        next_ranges, prev_high = [], lower_bound
        for (low, high, _), (cost, start, n, mean) in zip(ranges, fits):
            radius = math.sqrt(max(best_cost + penalty - cost, 0) / n)
            low = max(low, mean - radius)
            high = min(high, mean + radius)
            if low < high:
                if prev_high < low:
                    next_ranges.append((prev_high, low, stop))
                next_ranges.append((low, high, start))
                prev_high = high
        ranges = (
            [*next_ranges, (prev_high, upper_bound, stop)]
            if prev_high < upper_bound
            else next_ranges
        )

    starts = [last_start[-1]]
    while starts[-1]:
        starts.append(last_start[starts[-1]])
    return starts[::-1]


def _init_single_site_segments(values: DataFrame, options: SegmentOptions) -> DataFrame:
    """Create one segment per site, with ``run`` set to the first position of its run."""
    non_null = values.select(*VALUE_COLUMNS).dropna(subset=["methylation"])
    with_neighbours = with_nearest_anchors(
        non_null,
        GENOME,
        F.col("methylation"),
        reach=options.max_step,
        include_self=False,
    )
    run_start = F.when(F.col("before").isNull(), F.col("start_pos")).alias("opening")
    with_run_starts = materialise(with_neighbours.select(*VALUE_COLUMNS, run_start))
    return with_running_max(with_run_starts, GENOME, {"run": F.col("opening")}).select(
        *_RUN_KEY,
        F.col("start_pos").alias("first_pos"),
        F.col("start_pos").alias("last_pos"),
        F.lit(1).cast("bigint").alias("n_sites"),
        F.col("imputed").cast("bigint").alias("n_imputed"),
        F.col("methylation").alias("mean_methylation"),
        F.lit(float(options.penalty)).alias("cost"),
    )


def _merge_segments(segments: DataFrame, penalty: float) -> DataFrame:
    """Merge adjacent segments within each chunk. Chunks are grouped by the tile they start in."""

    def merge_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("first_pos")
        chunks, n_sites, n_imputed, means, costs = (
            group[name].to_numpy()
            for name in ("chunk", "n_sites", "n_imputed", "mean_methylation", "cost")
        )
        boundaries = [0, *(np.flatnonzero(np.diff(chunks)) + 1).tolist(), len(chunks)]
        starts = [
            offset + start
            for offset, stop in zip(boundaries, boundaries[1:])
            for start in find_optimal_starts(
                means[offset:stop], n_sites[offset:stop], penalty
            )
        ]
        stops = np.array([*starts[1:], len(chunks)])
        sizes = np.add.reduceat(n_sites, starts)
        merged_means = np.add.reduceat(n_sites * means, starts) / sizes
        deviations = (
            costs
            - penalty
            + n_sites * (means - np.repeat(merged_means, stops - starts)) ** 2
        )
        return pa.table(
            {
                **{
                    name: group[name].take(starts)
                    for name in (*_RUN_KEY, "chunk", "first_pos")
                },
                "last_pos": group["last_pos"].take(stops - 1),
                "n_sites": sizes,
                "n_imputed": np.add.reduceat(n_imputed, starts),
                "mean_methylation": merged_means,
                "cost": penalty + np.add.reduceat(deviations, starts),
            }
        )

    keys = [TILE, *GENOME.keys]
    tiled = spread(segments.withColumn(TILE, GENOME.tile_of(F.col("chunk"))), *keys)
    return materialise(tiled.groupBy(*keys).applyInArrow(merge_group, _SEGMENT_SCHEMA))
