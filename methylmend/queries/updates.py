"""Queries that apply call revisions and blacklist updates to stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from methylmend.plans.revised import RevisedImputation
from methylmend.plans.updates import CallStore, apply_blacklist, batch_by_arrival
from methylmend.queries.study import Output, Study
from methylmend.sources import schemas


def upsert_call_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the cleaned calls, then upsert the revision log in batches, in arrival order."""
    study = Study(spark, data_dir)
    call_store = store_calls(study, Output(spark, output_dir))
    for batch in batch_by_arrival(study.revisions(), n_deliveries=3):
        call_store.merge(batch)
    return call_store.read()


def reimpute_revised_calls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh a stored imputation after call revisions and return the changed rows.

    Only changed rows are rewritten, as patches. Read the table through ``RevisedImputation``.
    """
    study = Study(spark, data_dir)
    output = Output(spark, output_dir)
    imputation = RevisedImputation(
        store_calls(study, output), study.sites(), output.path("revised")
    )
    imputation.rebuild()
    imputation.store.merge(study.revisions())
    return imputation.changes_of(imputation.refresh())


def reimpute_new_blacklist(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the blacklist to an imputation stored without it and return the changed rows."""
    study = Study(spark, data_dir)
    unfiltered = study.cohort(use_blacklist=False).interpolated
    result_table = Output(spark, output_dir).store(
        unfiltered, "imputed", schemas.RESULT
    )
    return apply_blacklist(result_table, study.blacklist())


def store_calls(study: Study, output: Output) -> CallStore:
    call_store = CallStore(study.spark, output.path("call_store"))
    call_store.load(study.calls())
    return call_store
