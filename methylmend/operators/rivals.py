"""Deduplicate conflicting calls using hash aggregation to avoid a sort.

The call to keep has the maximum (coverage, percentage) struct, but Spark falls back to sort-based
aggregation for structs. Readings are therefore encoded as order-preserving, fixed-width numbers.
Typical readings are packed into a single long. The rest use a 38-digit decimal, which is slower
but distinguishes all valid values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A reading is packable if its coverage is below this and its percentage is a multiple of 1 / _STEPS.
_USUAL_COVERAGE, _STEPS = 1 << 30, "1e7D"


def aggregate_best_readings(
    df: DataFrame, keys: Sequence[str], *reading_cols: str
) -> DataFrame:
    """Group by ``keys`` and take the maximum valid ``call_ranking_struct`` in each given column.

    As with ``max``, null fields sort lowest and null readings are ignored.
    """
    ranked = df.withColumns(
        {f"{name}_packed": F.expr(_packed_rank_expr(name)) for name in reading_cols}
    )
    ranked = ranked.withColumns(
        {f"{name}_wide": F.expr(_wide_rank_expr(name)) for name in reading_cols}
    )
    return ranked.groupBy(*keys).agg(
        *[F.expr(_best(name)).alias(name) for name in reading_cols]
    )


def _packed_rank_expr(name: str) -> str:
    """Build SQL that packs a reading into a long, or yields null if it is not packable.

    Both fields are offset by 1 so that 0 represents null.
    """
    coverage = f"coalesce({name}.coverage, -1L)"
    percent = f"{name}.percent_methylated"
    scaled_percent = f"rint({percent} * {_STEPS})"
    is_packable = f"{name} IS NOT NULL AND {coverage} < {_USUAL_COVERAGE} AND {scaled_percent}/{_STEPS} <=> {percent}"
    return f"if({is_packable}, shiftleft({coverage} + 1, 32) | coalesce(bigint({scaled_percent}) + 1, 0), NULL)"


def _wide_rank_expr(name: str) -> str:
    """Build SQL for the fallback rank: coverage, then the percentage's ordinal among doubles."""
    percent = f"{name}.percent_methylated"
    exponent = f"floor(log2({percent}))"
    mantissa = f"{percent} / pow(2D, {exponent})"
    # Near a power of two, log2 may round across it. The first and last terms correct for that.
    fraction = f"least(2 * {mantissa} - 2, {mantissa} - 1, {mantissa} / 2)"
    percent_ordinal = (
        f"shiftleft({exponent} + 1076, 52) + bigint({fraction} * {2**52}D)"
    )
    coverage = f"CAST(coalesce({name}.coverage, -1) AS DECIMAL(19))"
    rank = f"{coverage} * {2**63}BD + coalesce({percent_ordinal}, bigint({percent}) + 1, 0)"
    return f"if({name} IS NOT NULL AND {name}_packed IS NULL, {rank}, NULL)"


def _best(name: str) -> str:
    max_packed = f"max({name}_packed)"
    is_wide = f"{name}_wide IS NOT NULL"
    max_wide_coverage = f"max(if({is_wide}, coalesce({name}.coverage, -1L), NULL))"
    candidates = [
        (
            f"shiftright({max_packed}, 32) - 1",
            f"(nullif({max_packed} & {2**32 - 1}, 0) - 1) / {_STEPS}",
        ),
        (max_wide_coverage, f"max_by({name}.percent_methylated, {name}_wide)"),
    ]
    structs = (
        f"if({coverage} IS NULL, NULL, "
        f"struct(nullif({coverage}, -1) AS coverage, {percent} AS percent_methylated))"
        for coverage, percent in candidates
    )
    return f"greatest({', '.join(structs)})"
