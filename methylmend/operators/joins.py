"""Equi-join helper for large site tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from methylmend.columns import SAMPLE_SITE_KEY


def join_sites(
    left: DataFrame,
    right: DataFrame,
    how: str,
    keys: Sequence[str] = tuple(SAMPLE_SITE_KEY),
) -> DataFrame:
    """Equi-join on ``keys``, which include ``start_pos``, returning the ``left`` columns first.

    Spark's sort compares a prefix of the first key without reading the full rows. Position nearly
    always differs between rows, unlike sample or chromosome, so it is used as the first join key.
    """
    joined = left.join(right, sorted(keys, key=lambda name: name != "start_pos"), how)
    return joined.select(
        *left.columns, *[c for c in joined.columns if c not in left.columns]
    )
