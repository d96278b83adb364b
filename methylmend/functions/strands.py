"""Column expressions for merging the two strands of a CpG site.

``plus`` and ``minus`` are structs of coverage and percentage, or null if the strand has no call.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from methylmend.functions.calls import MINUS, PLUS

BOTH_STRANDS = "+/-"


def site_start(start: Column, strand: Column) -> Column:
    """Return the start of a call's CpG site. The ``-`` strand cytosine is its second base."""
    return F.when(strand == MINUS, start - 1).otherwise(start)


def strand_label(plus: Column, minus: Column) -> Column:
    """Return ``+/-``, ``+`` or ``-``, depending on which strands have a call."""
    return (
        F.when(minus.isNull(), PLUS).when(plus.isNull(), MINUS).otherwise(BOTH_STRANDS)
    )


def total_coverage(plus: Column, minus: Column) -> Column:
    """Sum the read coverage of both strands."""
    return _coverage_or_zero(plus) + _coverage_or_zero(minus)


def weighted_methylation(
    plus: Column, minus: Column, keep_single_strand: bool = False
) -> Column:
    """Compute the coverage-weighted mean of the two percentages; null if either is null.

    With ``keep_single_strand``, a site with only one call uses that call's percentage.
    """
    plus_percent = plus["percent_methylated"]
    minus_percent = minus["percent_methylated"]
    mean = F.try_divide(
        _coverage_or_zero(plus) * plus_percent
        + _coverage_or_zero(minus) * minus_percent,
        total_coverage(plus, minus),
    )
    if not keep_single_strand:
        return mean
    return (
        F.when(minus.isNull(), plus_percent)
        .when(plus.isNull(), minus_percent)
        .otherwise(mean)
    )


def _coverage_or_zero(call: Column) -> Column:
    return F.coalesce(call["coverage"], F.lit(0))
