"""Incremental updates of a stored imputation, recomputing only the sites near each revision."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from methylmend.columns import RESULT_COLUMNS, SAMPLE, SAMPLE_SITE_KEY
from methylmend.functions.strands import site_start
from methylmend.operators.coverage import compute_ceilings_from_counts, count_coverages
from methylmend.operators.joins import join_sites
from methylmend.operators.revisions import apply_revisions, diff_results
from methylmend.options import ImputeOptions
from methylmend.plans.cohort import Cohort, build_measurements
from methylmend.plans.updates import CallStore
from methylmend.runtime.scratch import materialise
from methylmend.runtime.sizing import (
    PARTITION_ID,
    broadcast_if_small,
    cache_or_materialise,
)
from methylmend.sources import schemas
from methylmend.sources.sample_table import (
    SampleTable,
    filter_by_selection,
    find_samples_without_rows,
)
from methylmend.sources.stretches import covering_filter

# Estimated cost of patching one revision, in sites: several passes over a few dozen neighbours.
SITES_PER_PATCH = 100

_COLUMNS = [*RESULT_COLUMNS, "imputed"]
_BUCKET_KEYS = [SAMPLE, "chr", "stretch"]


@dataclass(frozen=True)
class RevisedImputation:
    """An incrementally maintained, merge-on-read interpolation of a ``CallStore``.

    A revision changes the result only around its own site, and around the few sites whose
    coverage lies between the sample's old and new ceiling. Only those rows are appended, with
    the store's merge number as their ``version``, and they supersede older versions on read.
    Calls and results are sorted by site, so only the pages around a revision are read. If the
    revision changes the ceiling, finding the affected sites requires a full scan of the sample.

    When revisions are so dense that patches would span whole samples, the samples are fully
    recomputed in one pass instead. Both strategies append the same rows.

    A ledger table holds each sample's coverage histogram and last applied merge number. It is
    written last, so an interrupted run is reprocessed by the next refresh.
    """

    store: CallStore
    sites: DataFrame
    path: str
    options: ImputeOptions = ImputeOptions()

    def read(self, samples: DataFrame | None = None) -> DataFrame:
        """Return the current result, optionally filtered to ``samples``."""
        stored = self._rows.read(samples)
        patched_samples = broadcast_if_small(
            stored.filter("version > 0").select(SAMPLE).distinct()
        )
        unpatched_rows = stored.join(patched_samples, SAMPLE, "left_anti").select(
            *_COLUMNS
        )
        return unpatched_rows.unionByName(
            _get_latest_rows(stored.join(patched_samples, SAMPLE, "left_semi"))
        )

    def rebuild(self, samples: DataFrame | None = None) -> None:
        """Impute all or selected samples from scratch, after their calls are loaded or reloaded."""
        last_merges = broadcast_if_small(self.store.last_merges(samples))
        cohort = self.store.cohort(self.sites, self.options, samples)
        self._rows.replace(_as_base_version(cohort.interpolated), cohort.without_result)
        self._record(cohort, last_merges)

    def refresh(self, samples: DataFrame | None = None) -> DataFrame:
        """Apply the store's pending revisions. Nothing is written if there are none.

        Returns the refreshed samples, with their previously applied merge number in ``done``.
        """
        ledger_by_sample = self._ledger.read(samples).groupBy(SAMPLE)
        applied_merges = ledger_by_sample.agg(
            F.max("merge_no").alias("done"), F.sum("n").alias("n_sites")
        )
        states = self.store.last_merges(samples).join(applied_merges, SAMPLE, "left")
        stale = cache_or_materialise(states.filter("done IS NULL OR done < merge_no"))
        untracked = stale.filter("done IS NULL")
        lagging = stale.filter("done IS NOT NULL")
        if lagging.isEmpty() or self._is_worth_patching(lagging):
            if not untracked.isEmpty():
                self.rebuild(untracked.select(SAMPLE))
            if not lagging.isEmpty():
                self._patch(broadcast_if_small(lagging))
        else:
            self._redo(broadcast_if_small(stale))
        return stale.select(SAMPLE, "done")

    def changes_of(self, refreshed: DataFrame) -> DataFrame:
        """Return the changes since the start of the ``refresh`` that returned ``refreshed``.

        See ``diff_results`` for the format. Only patched sites are compared, so call this before
        the next ``compact``. All rows of a sample built from scratch are reported as inserts.
        """
        stored = self._rows.read(refreshed.select(SAMPLE))
        stored = stored.join(broadcast_if_small(refreshed), SAMPLE)
        is_old = F.col("version") <= F.coalesce("done", F.lit(-1))
        min_applied_version = refreshed.agg(
            F.min(F.coalesce("done", F.lit(-1)))
        ).first()[0]
        new_rows = stored.filter(
            ~is_old & (F.col("version") > F.lit(min_applied_version))
        )
        patched_sites = materialise(_distinct_buckets(new_rows, F.col("start_pos")))
        candidate_rows = stored.filter(_build_pruning_predicate(patched_sites))
        history = materialise(
            _filter_to_buckets(candidate_rows, F.col("start_pos"), patched_sites)
        )
        return diff_results(
            _get_latest_rows(history.filter(is_old)), _get_latest_rows(history)
        )

    def compact(self) -> None:
        """Rebuild samples that have accumulated enough patches to slow down reads."""
        samples_to_compact = self._rows.overgrown(appended=F.col("version") > 0)
        if not samples_to_compact.isEmpty():
            # Delete the ledger entries first so that a refresh rebuilds partially written samples.
            self._ledger.replace(self._ledger.read().limit(0), samples_to_compact)
            self.rebuild(samples_to_compact)

    @property
    def _rows(self) -> SampleTable:
        schema = f"{schemas.RESULT}, version bigint, deleted boolean"
        return SampleTable(self.store.spark, f"{self.path}/rows", schema, by_site=True)

    @property
    def _ledger(self) -> SampleTable:
        schema = "sample_name string, total_coverage bigint, n bigint, merge_no bigint"
        return SampleTable(
            self.store.spark, f"{self.path}/ledger", schema, few_rows=True
        )

    def _record(self, cohort: Cohort, last_merges: DataFrame) -> None:
        histograms = (
            count_coverages(cohort.judged).join(last_merges, SAMPLE, "left").fillna(0)
        )
        self._ledger.replace(
            histograms, find_samples_without_rows(cohort.roster, histograms)
        )

    def _append(self, changes: DataFrame, last_merges: DataFrame) -> None:
        versioned = materialise(changes).join(last_merges, SAMPLE)
        self._rows.append(versioned.withColumnRenamed("merge_no", "version"))

    def _is_worth_patching(self, lagging: DataFrame) -> bool:
        """Return whether patching is estimated to cost no more than a full recompute.

        Always false without a distance limit, as the range a revision affects is then unbounded.
        """
        if self.options.reach is None:
            return False
        revisions = self.store.revisions.read(lagging.select(SAMPLE))
        pending = revisions.join(lagging.drop("merge_no"), SAMPLE).filter(
            "merge_no > done"
        )
        return (
            SITES_PER_PATCH * pending.count()
            <= lagging.agg(F.sum("n_sites")).first()[0]
        )

    def _redo(self, stale: DataFrame) -> None:
        samples = stale.select(SAMPLE)
        cohort = self.store.cohort(self.sites, self.options, samples)
        self._append(
            _compute_changeset(*cohort.beside_interpolated(self._rows.read(samples))),
            stale,
        )
        self._record(cohort, stale)

    def _patch(self, lagging: DataFrame) -> None:
        samples = lagging.select(SAMPLE)
        options = self.options
        site_pos = self._site_of_call()
        base_calls, revisions = self.store.loaded.read(
            samples
        ), self.store.revisions.read(samples)
        current_calls = apply_revisions(base_calls, revisions)
        revisions = revisions.join(lagging.drop("merge_no"), SAMPLE)
        is_pending = F.col("merge_no") > F.col("done")
        revised_sites = materialise(
            _distinct_buckets(revisions.filter(is_pending), site_pos)
        )

        calls = materialise(
            _filter_to_buckets(
                base_calls.filter(_build_pruning_predicate(revised_sites)),
                site_pos,
                revised_sites,
            )
        )
        revisions = _filter_to_buckets(revisions, site_pos, revised_sites)
        counts_before, counts_after = (
            count_coverages(
                build_measurements(apply_revisions(calls, revision_set), options)
            )
            for revision_set in (revisions.filter(~is_pending), revisions)
        )
        stored_histograms = self._ledger.read(samples).drop("merge_no")
        histograms = materialise(
            stored_histograms.unionByName(counts_after)
            .unionByName(counts_before.withColumn("n", -F.col("n")))
            .groupBy(SAMPLE, "total_coverage")
            .agg(F.sum("n").alias("n"))
            .filter(F.col("n") > 0)
        )
        old_ceilings = self._ceilings(stored_histograms, "old")
        new_ceilings = self._ceilings(histograms, "new")
        ceilings = broadcast_if_small(new_ceilings.join(old_ceilings, SAMPLE, "left"))

        changed_sites = revised_sites
        changed_ceilings = ceilings.filter(F.col("old") != F.col("new"))
        if not changed_ceilings.isEmpty():
            measurements = build_measurements(
                filter_by_selection(current_calls, changed_ceilings.select(SAMPLE)),
                options,
            )
            reclassified = measurements.join(changed_ceilings, SAMPLE).filter(
                "(total_coverage >= old) != (total_coverage >= new)"
            )
            changed_sites = revised_sites.unionByName(
                _distinct_buckets(reclassified, F.col("start_pos"))
            )

        self._append(
            self._changes_around(changed_sites, current_calls, samples, ceilings),
            lagging,
        )
        self._ledger.replace(
            histograms.join(lagging, SAMPLE),
            find_samples_without_rows(samples, ceilings),
        )

    def _changes_around(
        self,
        changed_sites: DataFrame,
        calls: DataFrame,
        samples: DataFrame,
        ceilings: DataFrame,
    ) -> DataFrame:
        """Recompute the rows near ``changed_sites`` and return the changeset.

        Rows within ``reach`` of a changed site may change, and the neighbours needed to
        interpolate them lie within twice that distance.
        """
        stored = self._rows.read(samples)
        reach = self.options.reach

        def to_bucket(position: Column) -> Column:
            return F.call_function("div", position, F.lit(reach))

        context_buckets = materialise(
            changed_sites.withColumn("step", F.explode(F.sequence(F.lit(-2), F.lit(2))))
            .withColumn("stretch", to_bucket(F.col("stretch")) + F.col("step"))
            .groupBy(*_BUCKET_KEYS)
            .agg(F.bool_or(F.abs("step") <= 1).alias("exposed"))
        )
        predicate = _build_pruning_predicate(context_buckets, reach)
        context_calls = _filter_to_buckets(
            calls.filter(predicate), to_bucket(self._site_of_call()), context_buckets
        )
        row_bucket = to_bucket(F.col("start_pos"))
        affected_buckets = context_buckets.filter("exposed")
        recomputed = self._interpolate(context_calls, samples, ceilings)
        return _compute_changeset(
            *(
                _filter_to_buckets(df, row_bucket, affected_buckets)
                for df in (stored.filter(predicate), recomputed)
            )
        )

    def _interpolate(
        self, calls: DataFrame, samples: DataFrame, ceilings: DataFrame
    ) -> DataFrame:
        measurements = materialise(build_measurements(calls, self.options)).join(
            ceilings, SAMPLE, "left"
        )
        prepared = measurements.withColumn(
            "coverage_excess", F.col("total_coverage") - F.col("new")
        )
        return Cohort.from_prepared(
            prepared, self.sites, self.options, samples
        ).interpolated

    def _ceilings(self, histograms: DataFrame, output_col: str) -> DataFrame:
        ceilings = compute_ceilings_from_counts(
            histograms, self.options.ceiling_quantile
        )
        return ceilings.select(SAMPLE, F.col("ceiling_coverage").alias(output_col))

    def _site_of_call(self) -> Column:
        start = F.col("start_pos")
        return site_start(start, F.col("strand")) if self.options.collapse else start


def _get_latest_rows(stored: DataFrame) -> DataFrame:
    """Return the latest row for each sample and site, unless that row is a tombstone."""
    version = F.col("version")
    base = stored.filter(version == 0)
    patches = stored.filter(version > 0)
    unpatched = join_sites(base, patches.select(*SAMPLE_SITE_KEY), "left_anti")
    version_rank = F.row_number().over(
        Window.partitionBy(*SAMPLE_SITE_KEY).orderBy(version.desc())
    )
    patched = patches.withColumn("age", version_rank).filter(
        (F.col("age") == 1) & ~F.col("deleted")
    )
    return unpatched.select(*_COLUMNS).unionByName(patched.select(*_COLUMNS))


def _distinct_buckets(df: DataFrame, bucket: Column) -> DataFrame:
    return df.select(SAMPLE, "chr", bucket.alias("stretch")).distinct()


def _build_pruning_predicate(buckets: DataFrame, width: int = 1) -> Column:
    """Build a predicate that lets a scan skip most data outside buckets of the given ``width``.

    Each range is padded by one base to include all calls of the bucket's last site.
    """
    start = F.col("stretch") * width
    bounds = {"start_pos": start, "end_pos": start + (width + 1)}
    return covering_filter(buckets.withColumns(bounds))


def _filter_to_buckets(df: DataFrame, bucket: Column, buckets: DataFrame) -> DataFrame:
    """Return the rows that fall in one of ``buckets``. A bucket may be a single site."""
    matched = df.withColumn("stretch", bucket).join(
        buckets, _BUCKET_KEYS[::-1], "left_semi"
    )
    return matched.select(*df.columns)


def _compute_changeset(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Return upserts for new or changed rows, and ``deleted`` tombstones for removed rows.

    ``stored`` contains all row versions. Inputs with a ``PARTITION_ID`` column are compared
    within their existing partitions.
    """
    join_keys = [
        *SAMPLE_SITE_KEY[::-1],
        *([PARTITION_ID] if PARTITION_ID in recomputed.columns else []),
    ]
    values = F.struct(*[name for name in _COLUMNS if name not in SAMPLE_SITE_KEY])
    version_rank = F.row_number().over(
        Window.partitionBy(*join_keys).orderBy(F.desc("version"))
    )
    current = stored.withColumn("age", version_rank).filter(
        (F.col("age") == 1) & ~F.col("deleted")
    )
    old = current.select(*join_keys, values.alias("old"))
    new = recomputed.select(*join_keys, values.alias("new"))
    return (
        join_sites(old, new, "full", join_keys)
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(*SAMPLE_SITE_KEY, "new.*", F.col("new").isNull().alias("deleted"))
    )


def _as_base_version(result: DataFrame) -> DataFrame:
    return result.withColumns(
        {"version": F.lit(0).cast("bigint"), "deleted": F.lit(False)}
    )
