"""Incrementally update an imputed cohort from a stream of revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from methylmend.plans.revised import RevisedImputation
from methylmend.streaming.arrivals import on_each_batch


def impute_revisions(
    revisions: DataFrame, results: RevisedImputation, checkpoint: str
) -> DataStreamWriter:
    """Merge each micro-batch into the call store of ``results`` and update the affected rows.

    Revisions may be late, duplicated or out of order. Those with no effect cause no writes.
    """

    def apply_revisions(batch_df: DataFrame) -> None:
        results.store.merge(batch_df)
        results.refresh()

    return on_each_batch(revisions, checkpoint, apply_revisions, upkeep=results.compact)
