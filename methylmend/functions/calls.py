"""Column expressions for individual calls. A call is a measurement of one site on one strand."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLUS, MINUS, NO_STRAND = "+", "-", "."


def normalise_chr(name: Column) -> Column:
    """Remove the first ``chr`` (case-insensitive) so that chromosome names match the catalogue."""
    # Fast path: strip the common lowercase prefix directly, so most rows skip the regex.
    return F.when(name.startswith("chr"), F.substr(name, F.lit(4))).otherwise(
        F.regexp_replace(name, "(?is)^(.*?)chr", "$1")
    )


def normalise_strand(strand: Column) -> Column:
    """Keep ``+`` and ``-`` and map all other values, including null, to ``NO_STRAND``."""
    return F.when(strand.isin(PLUS, MINUS), strand).otherwise(NO_STRAND)


def is_valid_call() -> Column:
    """Check whether a row is a valid single-base measurement. Never returns null.

    Coverage and percentage may be null. NaN fails the range check because Spark orders it
    above every number.
    """
    start, end = F.col("start_pos"), F.col("end_pos")
    coverage = F.col("coverage")
    percent = F.col("percent_methylated")
    return (
        F.col("chr").isNotNull()
        & (start.isNotNull() & (start >= 0))
        & (end.isNotNull() & end.eqNullSafe(F.try_add(start, F.lit(1))))
        & (coverage.isNull() | (coverage >= 0))
        & (percent.isNull() | percent.between(0, 100))
    )


def call_ranking_struct() -> Column:
    """Build the struct that ranks duplicate calls. Deduplication keeps the maximum."""
    return F.struct("coverage", "percent_methylated")
