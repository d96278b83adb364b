"""Read selected genomic ranges from Parquet files sorted by position.

Parquet stores min/max statistics for every page, which Spark uses to skip pages that cannot match
a filter. Joins are not pushed down to the scan in this way, so a regions table of any size is
first converted into a bounded-size predicate that covers it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import groupby, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_STRETCHES, MAX_SCANS = 64, 16
MAX_LISTED_BINS = 20_000

_BIN_BITS = (12, 18, 24, 63)
# Approximate number of bases spanned by a Parquet page. Excluding a shorter gap skips no pages.
_PAGE_BASES = 1 << 18


class GenomicRange(NamedTuple):
    """A half-open interval ``[start_pos, end_pos)`` on a chromosome."""

    chr: str
    start_pos: int
    end_pos: int


def covering_filter(regions: DataFrame) -> Column:
    """Build a predicate on ``chr`` and ``start_pos`` matching a tight superset of ``regions``.

    The predicate only reduces I/O. Follow it with the exact join.
    """
    ranges = compute_covering_ranges(regions)
    return F.lit(True) if ranges is None else _build_range_filter(ranges)


def read_covering(df: DataFrame, regions: DataFrame) -> DataFrame:
    """Filter a plain scan like ``covering_filter``, but skip gaps between hundreds of regions.

    A single predicate prunes little when regions are scattered, as in a gene panel. The sorted
    ranges are therefore split across up to ``MAX_SCANS`` scans, depending on how many gaps are
    wide enough to skip. The scans return disjoint rows, and each skips the others' row groups.
    """
    ranges = compute_covering_ranges(regions, MAX_SCANS)
    if ranges is None:
        return df
    n_scans = max(math.ceil(len(_joined(ranges, _PAGE_BASES)) / MAX_STRETCHES), 1)
    ranges = _merge_nearest_ranges(ranges, n_scans)
    offsets = range(0, max(len(ranges), 1), MAX_STRETCHES)
    scans = (
        df.filter(_build_range_filter(ranges[offset : offset + MAX_STRETCHES]))
        for offset in offsets
    )
    return reduce(DataFrame.union, scans)


def compute_covering_ranges(
    regions: DataFrame, n_scans: int = 1
) -> list[GenomicRange] | None:
    """Return sorted ranges that cover all ``regions``, at most ``MAX_STRETCHES`` per scan.

    The widest gaps are excluded. Returns None if there are more chromosomes than allowed ranges.
    """
    valid_regions = regions.filter(
        F.col("chr").isNotNull() & (F.col("start_pos") < F.col("end_pos"))
    )
    for bits in _BIN_BITS:
        by_bin = valid_regions.groupBy("chr", F.shiftright("start_pos", bits))
        bin_bounds = by_bin.agg(F.min("start_pos"), F.max("end_pos")).head(
            MAX_LISTED_BINS + 1
        )
        if len(bin_bounds) <= MAX_LISTED_BINS:
            sorted_ranges = sorted(
                GenomicRange(chrom, start, end) for chrom, _, start, end in bin_bounds
            )
            return _merge_nearest_ranges(sorted_ranges, n_scans)
    return None


def _build_range_filter(ranges: Sequence[GenomicRange]) -> Column:
    chrom_filters = []
    for chrom, chrom_ranges in groupby(ranges, lambda genomic_range: genomic_range.chr):
        predicates = [
            f"start_pos >= {start} AND start_pos < {end}"
            for _, start, end in chrom_ranges
        ]
        chrom_filters.append(
            (F.col("chr") == chrom) & _any_of([*map(F.expr, predicates)])
        )
    return _any_of(chrom_filters)


def _merge_nearest_ranges(
    sorted_ranges: Sequence[GenomicRange], n_scans: int
) -> list[GenomicRange] | None:
    disjoint = _joined(sorted_ranges, max_gap=0)
    gaps = sorted(
        b.start_pos - a.end_pos for a, b in pairwise(disjoint) if a.chr == b.chr
    )
    n_excess = len(disjoint) - n_scans * MAX_STRETCHES
    if n_excess > len(gaps):
        return None
    return _joined(disjoint, gaps[n_excess - 1]) if n_excess > 0 else disjoint


def _joined(sorted_ranges: Sequence[GenomicRange], max_gap: int) -> list[GenomicRange]:
    merged = list(sorted_ranges[:1])
    for current in sorted_ranges[1:]:
        last = merged[-1]
        if current.chr == last.chr and current.start_pos - last.end_pos <= max_gap:
            merged[-1] = last._replace(end_pos=max(last.end_pos, current.end_pos))
        else:
            merged.append(current)
    return merged


def _any_of(conditions: Sequence[Column]) -> Column:
    """OR the conditions as a balanced tree; Parquet filters are slow to build from a deep one."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    middle = len(conditions) // 2
    return _any_of(conditions[:middle]) | _any_of(conditions[middle:])
