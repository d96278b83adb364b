"""Incremental updates of stored calls and results."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from methylmend.columns import SAMPLE
from methylmend.operators.calls import (
    deduplicate_calls,
    filter_invalid_calls,
    filter_valid_calls,
)
from methylmend.operators.revisions import (
    apply_blacklist_changes,
    apply_revisions,
    select_blacklist_changes,
    mark_blacklist_changes,
    filter_newer_revisions,
    diff_results,
    apply_revisions_to_pairs,
)
from methylmend.operators.strands import merge_pairs, pair_strands, split_strands
from methylmend.options import ImputeOptions
from methylmend.plans.cohort import Cohort, build_measurements
from methylmend.runtime.concurrency import run_concurrently
from methylmend.runtime.scratch import materialise
from methylmend.sources import schemas
from methylmend.sources.sample_table import (
    SampleTable,
    filter_by_selection,
    find_samples_without_rows,
)


@dataclass(frozen=True)
class CallStore:
    """A merge-on-read table of cleaned calls and their revisions.

    Revisions are few and scattered, so rewriting the affected files would mean rewriting nearly
    the whole table. Instead, the latest revisions are stored separately and override the calls
    on read. Deletes are kept as tombstones, which supersede older, late-arriving revisions.
    """

    spark: SparkSession
    path: str

    @property
    def rejected_calls(self) -> SampleTable:
        return SampleTable(self.spark, f"{self.path}/rejected_calls", schemas.CALLS)

    @property
    def rejected_revisions(self) -> SampleTable:
        return SampleTable(
            self.spark, f"{self.path}/rejected_revisions", schemas.REVISIONS
        )

    @property
    def loaded(self) -> SampleTable:
        """The base table of cleaned calls, with no revisions applied."""
        return SampleTable(
            self.spark, f"{self.path}/calls", schemas.CALLS, by_site=True
        )

    @property
    def revisions(self) -> SampleTable:
        """The log of revisions that were the latest on arrival, each with its merge number."""
        schema = f"{schemas.REVISIONS}, merge_no bigint"
        return SampleTable(self.spark, f"{self.path}/revisions", schema)

    def load(self, calls: DataFrame) -> None:
        """Overwrite the cleaned calls and the quarantined rows of the samples in ``calls``."""
        valid = filter_valid_calls(calls)
        invalid = filter_invalid_calls(calls)
        base_table = replace(self.loaded, in_ranges=True)
        deduplicated = deduplicate_calls(valid, in_ranges=True)
        run_concurrently(
            self.spark,
            lambda: base_table.replace(
                deduplicated, find_samples_without_rows(calls, valid)
            ),
            lambda: self.rejected_calls.replace(
                invalid, find_samples_without_rows(calls, invalid)
            ),
        )

    def last_merges(self, samples: DataFrame | None = None) -> DataFrame:
        """Return the highest ``merge_no`` for each revised sample."""
        return (
            self.revisions.read(samples)
            .groupBy(SAMPLE)
            .agg(F.max("merge_no").alias("merge_no"))
        )

    def merge(self, batch: DataFrame) -> None:
        """Ingest a batch of revisions, at a cost independent of the number of stored calls.

        Only newer revisions are written, so merging is idempotent and independent of batch order.
        """
        existing = self.revisions.read(batch.select(SAMPLE))
        merge_no = F.lit(1 + (existing.agg(F.max("merge_no")).first()[0] or 0)).cast(
            "bigint"
        )
        new_revisions = filter_newer_revisions(filter_valid_calls(batch), existing)
        rejected = self.rejected_revisions.read()
        invalid = (
            filter_invalid_calls(batch)
            .distinct()
            .join(rejected, "revision_id", "left_anti")
        )
        run_concurrently(
            self.spark,
            lambda: self.revisions.append(
                new_revisions.withColumn("merge_no", merge_no)
            ),
            lambda: self.rejected_revisions.append(invalid),
        )

    def read(self, samples: DataFrame | None = None) -> DataFrame:
        """Return the current calls, each with the ID of the revision applied to it, if any."""
        return apply_revisions(self.loaded.read(samples), self.revisions.read(samples))

    def cohort(
        self,
        sites: DataFrame,
        options: ImputeOptions = ImputeOptions(),
        samples: DataFrame | None = None,
    ) -> Cohort:
        """Build a cohort from the current calls, optionally filtered to ``samples``."""
        calls = self.read(samples)
        cohort_samples = calls if samples is None else samples
        if not options.collapse:
            return Cohort(
                build_measurements(calls, options), sites, cohort_samples, options
            )
        pairs = pair_strands(split_strands(self.loaded.read(samples)))
        revised_pairs = apply_revisions_to_pairs(pairs, self.revisions.read(samples))
        return Cohort(
            merge_pairs(revised_pairs, options.keep_single_strand),
            sites,
            cohort_samples,
            options,
        )


def batch_by_arrival(revisions: DataFrame, n_deliveries: int) -> list[DataFrame]:
    """Split a backlog of revisions into batches of roughly equal size by ``received_at``."""
    received_micros = F.unix_micros(F.col("received_at").cast("timestamp"))
    quantiles = [n / n_deliveries for n in range(1, n_deliveries + 1)]
    upper_bounds = (
        revisions.agg(F.percentile_approx(received_micros, quantiles)).first()[0] or []
    )
    batch_id = sum(
        ((received_micros > bound).cast("int") for bound in upper_bounds[:-1]), F.lit(0)
    )
    return [revisions.filter(batch_id == i) for i in range(len(upper_bounds))]


def store_interpolation(cohort: Cohort, results: SampleTable) -> None:
    """Overwrite the results of the cohort's samples, clearing samples that now have no rows."""
    results.replace(cohort.interpolated, cohort.without_result)


def reimpute_samples(
    results: SampleTable,
    store: CallStore,
    samples: DataFrame,
    sites: DataFrame,
    options: ImputeOptions = ImputeOptions(),
) -> DataFrame:
    """Re-impute ``samples`` from their current calls, store the result and return the changes.

    Whole samples are recomputed, because one revision can change a sample's coverage ceiling and
    so affect any of its sites. Other samples are not read, and only changed samples are written.
    """
    sample_names = samples.select(SAMPLE)
    recomputed = materialise(store.cohort(sites, options, sample_names).interpolated)
    changes = materialise(diff_results(results.read(sample_names), recomputed))
    changed_samples = changes.select(SAMPLE).distinct()
    results.replace(
        filter_by_selection(recomputed, changed_samples),
        find_samples_without_rows(changed_samples, recomputed),
    )
    return changes


def apply_blacklist(
    results: SampleTable,
    blacklist: DataFrame,
    max_distance: int = ImputeOptions.max_distance,
) -> DataFrame:
    """Apply an additional blacklist to a stored interpolation and return the changes.

    ``max_distance`` must match the limit used to compute the stored rows.
    """
    if max_distance <= 0:
        raise ValueError(
            "a result without a distance limit must be imputed again instead"
        )
    results.recover()
    marked = materialise(
        mark_blacklist_changes(results.read(), blacklist, max_distance)
    )
    changes = select_blacklist_changes(marked)
    changed_samples = changes.select(SAMPLE).distinct()
    remaining = apply_blacklist_changes(filter_by_selection(marked, changed_samples))
    results.rewrite(remaining, find_samples_without_rows(changed_samples, remaining))
    return changes
