"""Pipeline stages that transform a cohort's calls into imputed values."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from methylmend.columns import (
    FEATURES,
    LABEL,
    MERGED_COLUMNS,
    SAMPLE,
    SAMPLE_SITE_KEY,
    VALUE_COLUMNS,
)
from methylmend.functions.estimates import is_within_distance
from methylmend.operators.alignment import (
    SEX_CHROMOSOMES,
    eligible_sites,
    join_catalogue,
    mark_eligible,
)
from methylmend.operators.calls import deduplicate_calls, filter_valid_calls
from methylmend.operators.coverage import (
    UNMEASURED,
    build_ceiling_lookup,
    is_trusted,
    mask_untrusted,
    measurement_status,
    with_excess_over_ceiling,
)
from methylmend.operators.filling import interpolate_gaps
from methylmend.operators.grid import Grid
from methylmend.operators.neighbours import (
    all_sites_with_neighbours,
    reachable_sites,
    build_site_grid,
    values_with_neighbours,
)
from methylmend.operators.strands import (
    select_deepest_strand,
    to_unmerged_measurements,
    merge_strands,
)
from methylmend.options import ImputeOptions
from methylmend.runtime.concurrency import run_concurrently
from methylmend.runtime.scratch import materialise, materialise_narrow
from methylmend.runtime.sizing import (
    PARTITION_ID,
    cache_or_materialise,
    estimate_task_count,
)
from methylmend.sources.parquet import read_blacklist, read_catalogue
from methylmend.sources.sample_table import find_samples_without_rows

MODEL_COLUMNS = [*SAMPLE_SITE_KEY, LABEL, *FEATURES]

_MEASUREMENT_STATUS_COLUMNS = [*MERGED_COLUMNS, "status"]
# A task comparing two results holds four sort buffers at once; a neighbour search alone holds one.
_COMPARISON_COPIES = 4


def load_sites(
    spark: SparkSession,
    catalogue: str,
    blacklist: str | None = None,
    excluded_chromosomes: Sequence[str] = SEX_CHROMOSOMES,
) -> DataFrame:
    """Load and materialise the eligible sites from a Parquet catalogue and optional blacklist."""
    blacklist_df = read_blacklist(spark, blacklist) if blacklist else None
    sites = eligible_sites(
        read_catalogue(spark, catalogue), blacklist_df, excluded_chromosomes
    )
    return materialise(sites)


def build_measurements(
    valid_calls: DataFrame, options: ImputeOptions = ImputeOptions()
) -> DataFrame:
    """Convert valid calls to measurements, merging strands if ``options.collapse`` is set."""
    if options.collapse:
        return merge_strands(valid_calls, options.keep_single_strand)
    return to_unmerged_measurements(deduplicate_calls(valid_calls))


def _mask_and_project(measurements: DataFrame) -> DataFrame:
    return mask_untrusted(measurements).select(*_MEASUREMENT_STATUS_COLUMNS)


class _MaterialisedCohort(NamedTuple):
    rows: DataFrame
    grid: Grid


@dataclass(frozen=True)
class Cohort:
    """A set of samples that share a site catalogue and are processed as one table.

    Every key includes the sample, so samples are independent. Calls are read, merged and
    materialised once, on first access to a stage; all stages reuse that table.

    Attributes:
        measurements: The output of ``build_measurements``, or a stored table of prepared samples.
        catalogue: The output of ``load_sites``, or a callable that returns it. When the stage
            allows, the callable runs concurrently with merging the calls.
        roster: A DataFrame listing every sample, including those without a valid call.
        options: The imputation thresholds.
        prepared: Whether to use the measurements' existing ``coverage_excess`` instead of
            computing coverage ceilings.
    """

    measurements: DataFrame
    catalogue: DataFrame | Callable[[], DataFrame]
    roster: DataFrame
    options: ImputeOptions = ImputeOptions()
    prepared: bool = False
    _store: list[_MaterialisedCohort] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    @classmethod
    def from_calls(
        cls,
        calls: DataFrame,
        sites: DataFrame | Callable[[], DataFrame],
        options: ImputeOptions = ImputeOptions(),
        roster: DataFrame | None = None,
    ) -> Cohort:
        """Create a cohort from raw methylation calls, dropping invalid ones."""
        measurements = build_measurements(filter_valid_calls(calls), options)
        return cls(measurements, sites, calls if roster is None else roster, options)

    @classmethod
    def from_prepared(
        cls,
        prepared_df: DataFrame,
        sites: DataFrame,
        options: ImputeOptions = ImputeOptions(),
        roster: DataFrame | None = None,
    ) -> Cohort:
        """Create a cohort from rows written by ``load_folder``, reusing their coverage ceilings.

        Methylation values outside 0..100 are set to null.
        """
        methylation = F.col("methylation")
        validated_df = prepared_df.withColumn(
            "methylation", F.when(methylation.between(0, 100), methylation)
        )
        return cls(
            validated_df,
            sites,
            prepared_df if roster is None else roster,
            options,
            prepared=True,
        )

    @cached_property
    def sites(self) -> DataFrame:
        """The eligible sites, reused by several stages."""
        return self.catalogue() if callable(self.catalogue) else self.catalogue

    @cached_property
    def samples(self) -> DataFrame:
        """One row per sample."""
        return cache_or_materialise(self.roster.select(SAMPLE).distinct())

    @cached_property
    def judged(self) -> DataFrame:
        """All measurements, eligible or not, with ``coverage_excess`` and ``status`` columns."""
        return self._stored(with_eligibility=False).rows.drop("end_pos", "eligible")

    @cached_property
    def rated(self) -> DataFrame:
        """``judged`` with an ``eligible`` flag and the catalogue's ``end_pos``.

        Ineligible sites are retained because they count towards the coverage ceiling.
        """
        df = self._stored(with_eligibility=True).rows
        return df if "eligible" in df.columns else mark_eligible(df, self.sites)

    @cached_property
    def measured(self) -> DataFrame:
        """One row per sample and eligible site that has a measurement."""
        eligible_df = self.rated.filter("eligible").drop("eligible")
        return (
            eligible_df
            if self.options.collapse
            else materialise_narrow(self._deepest(eligible_df))
        )

    @cached_property
    def trusted(self) -> DataFrame:
        """The trusted measurements, which imputation leaves unchanged."""
        return self.measured.filter(is_trusted())

    @cached_property
    def aligned(self) -> DataFrame:
        """One row per sample and eligible site, including unmeasured sites."""
        return join_catalogue(self._one_per_site, self.sites, self.samples)

    @cached_property
    def gaps(self) -> DataFrame:
        """``aligned`` with untrusted values masked and nearest trusted sites at any distance."""
        return self._on_every_site(_mask_and_project(self.measured), self._grid)

    @cached_property
    def reachable(self) -> DataFrame:
        """The rows of ``gaps`` whose two neighbours are within the distance limit."""
        return self._within_reach(_mask_and_project)

    @cached_property
    def interpolated(self) -> DataFrame:
        """The result of distance-weighted interpolation.

        Gaps beyond the distance limit are dropped. Without a limit every site is kept, and a gap at
        the end of a chromosome is labelled as imputed but has a null value.
        """
        return interpolate_gaps(self.reachable)

    def beside_interpolated(self, other: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Co-partition ``other`` and ``interpolated`` by ``PARTITION_ID`` for a shuffle-free join."""
        n_tasks = max(
            self._grid.n_tasks, estimate_task_count(self.judged, _COMPARISON_COPIES)
        )
        grid = replace(self._grid, n_tasks=n_tasks, keep_part=True)
        grid = grid.widened() if self._looks_beyond_tiles else grid
        return grid.placed(other), interpolate_gaps(
            self._within_reach(_mask_and_project, grid), PARTITION_ID
        )

    @property
    def without_result(self) -> DataFrame | None:
        """Samples missing from ``interpolated``; None without a distance limit, as all have rows."""
        return (
            None
            if self.options.reach is None
            else find_samples_without_rows(self.roster, self.trusted)
        )

    @cached_property
    def values(self) -> DataFrame:
        """``interpolated`` with only ``methylation`` and ``imputed``, built from trusted rows only."""
        reachable = self._within_reach(
            lambda df: df.filter(is_trusted()).select(*_MEASUREMENT_STATUS_COLUMNS)
        )
        return interpolate_gaps(reachable).select(*VALUE_COLUMNS)

    @cached_property
    def training_rows(self) -> DataFrame:
        """Trusted sites, with features from the previous and next trusted sites."""
        measurements, margin = self._searchable
        trusted_df = measurements.filter(is_trusted()).select(*SAMPLE_SITE_KEY, LABEL)
        features_df = values_with_neighbours(trusted_df, self._grid, margin)
        return features_df.filter(is_within_distance(self.options.reach)).select(
            *MODEL_COLUMNS
        )

    @cached_property
    def scoring_rows(self) -> DataFrame:
        """Gaps, with features from the nearest measured values, trusted or not.

        Untrusted measurements can still inform a model, so a gap that has an untrusted value is
        its own neighbour at distance 0.
        """
        features_df = self._within_reach(
            lambda df: df.select(*SAMPLE_SITE_KEY, LABEL, "status")
        )
        return features_df.filter(~is_trusted()).select(*MODEL_COLUMNS)

    @cached_property
    def aligned_for_scoring(self) -> DataFrame:
        """``aligned`` with feature columns and a ``scored`` flag marking the ``scoring_rows``.

        This allows scoring in place, without joining predictions back to the other sites.
        """
        measurements, margin = self._searchable
        features_df = self._on_every_site(
            measurements.select(*_MEASUREMENT_STATUS_COLUMNS), self._grid, margin
        )
        should_score = F.coalesce(
            ~is_trusted() & is_within_distance(self.options.reach), F.lit(False)
        )
        return features_df.select(
            *_MEASUREMENT_STATUS_COLUMNS,
            "end_pos",
            *FEATURES,
            should_score.alias("scored"),
        )

    def _stored(self, with_eligibility: bool) -> _MaterialisedCohort:
        """Materialise the measurements on the first call and reuse them afterwards.

        Adding eligibility requires a shuffle, so the first call determines whether it is included.
        Unmerged calls are already partitioned by site and get it without an extra shuffle.
        """
        if not self._store:
            with_eligibility = with_eligibility or not (
                self.options.collapse or self.prepared
            )
            columns = (
                [*MERGED_COLUMNS, "coverage_excess"]
                if self.prepared
                else MERGED_COLUMNS
            )
            df = self.measurements.select(*columns)
            if with_eligibility:
                df = materialise_narrow(mark_eligible(df, self.sites))
            if self.prepared:
                n_samples = self.samples.count()
            else:
                df = df if with_eligibility else self._store_beside_sites(df)
                ceilings, n_samples = build_ceiling_lookup(
                    df, self.options.ceiling_quantile
                )
                df = with_excess_over_ceiling(df, ceilings)
            df = df.withColumn("status", measurement_status(self.options.min_cov))
            self._store.append(
                _MaterialisedCohort(df, build_site_grid(self.sites, n_samples, df))
            )
        return self._store[0]

    def _store_beside_sites(self, df: DataFrame) -> DataFrame:
        """Materialise ``df``, loading the catalogue concurrently if it is a callable.

        The catalogue's small jobs would leave most cores idle if they ran on their own.
        """
        materialise_fn = partial(materialise_narrow, df)
        if not callable(self.catalogue):
            return materialise_fn()
        return run_concurrently(df.sparkSession, materialise_fn, lambda: self.sites)[0]

    @property
    def _one_per_site(self) -> DataFrame:
        """A variant of ``measured`` that saves a shuffle when later steps drop ineligible rows.

        Half of all unmerged rows are offset from their site, so those are worth filtering early.
        """
        if self.options.collapse:
            return self.judged
        return self._deepest(self.rated.filter("eligible").drop("end_pos", "eligible"))

    def _deepest(self, measurements: DataFrame) -> DataFrame:
        """Keep the highest-coverage strand per sample and site.

        ``status`` is a string column, so it is cheaper to recompute than to aggregate.
        """
        deduplicated_df = select_deepest_strand(measurements.drop("status"))
        return deduplicated_df.withColumn(
            "status", measurement_status(self.options.min_cov)
        )

    @property
    def _grid(self) -> Grid:
        return self._stored(with_eligibility=False).grid

    @property
    def _looks_beyond_tiles(self) -> bool:
        max_distance = self.options.reach
        return max_distance is None or max_distance > self._grid.series.tile_width

    @property
    def _searchable(self) -> tuple[DataFrame, int | None]:
        """The input measurements for a neighbour search, and the margin around each grid tile."""
        if self._looks_beyond_tiles:
            return self.measured, None
        return self._one_per_site, self.options.reach

    def _on_every_site(
        self, measurements: DataFrame, grid: Grid, margin: int | None = None
    ) -> DataFrame:
        neighbours_df = all_sites_with_neighbours(
            measurements, grid, self.samples, margin
        )
        return neighbours_df.fillna({"status": UNMEASURED})

    def _within_reach(
        self, transform: Callable[[DataFrame], DataFrame], grid: Grid | None = None
    ) -> DataFrame:
        """Apply ``transform`` to the measurements and return sites with both neighbours in range."""
        measurements, margin = self._searchable
        df = transform(measurements)
        grid = grid or self._grid
        if margin is None:
            return self._on_every_site(df, grid).filter(
                is_within_distance(self.options.reach)
            )
        return reachable_sites(df, grid, margin).fillna({"status": UNMEASURED})
