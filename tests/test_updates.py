from __future__ import annotations

import random

import pytest

from methylmend import Cohort, ImputeOptions
from methylmend.operators.revisions import diff_results
from methylmend.plans.revised import RevisedImputation
from methylmend.plans.updates import CallStore, apply_blacklist, reimpute_samples
from methylmend.queries.study import Study
from methylmend.runtime.scratch import materialise
from methylmend.sources import sample_table, schemas
from methylmend.sources.sample_table import SampleTable
from tests.support import assert_same_rows, make_revision, rows, site_calls, study_dir


def test_latest_revision_wins_regardless_of_arrival_order(spark, frame, tmp_path):
    store = CallStore(spark, str(tmp_path))
    calls = [("s", "chr1", pos, pos + 1, "+", 50, 1.0) for pos in (0, 10, 20, -5)]
    store.load(frame(calls, schemas.CALLS))
    batches = [
        [
            make_revision(1, "s", 0, day=5, coverage=None),
            make_revision(3, "s", 10, day=5, coverage=2),
        ],
        [
            make_revision(4, "s", 0, day=4, coverage=9),
            make_revision(2, "s", 10, day=5, coverage=99),
        ],
        [
            make_revision(5, "new", 0, day=1, coverage=3),
            make_revision(6, "s", 20, day=9, coverage=-1),
        ]
        * 2,
    ]
    for batch in [*batches, batches[2]]:
        store.merge(frame(batch, schemas.REVISIONS))
    assert rows(
        store.read(), "sample_name", "start_pos", "coverage", "revision_id"
    ) == [
        ("new", 0, 3, 5),
        ("s", 10, 2, 3),
        ("s", 20, 50, None),
    ]
    assert rows(store.rejected_revisions.read(), "revision_id") == [(6,)]
    assert rows(store.rejected_calls.read(), "start_pos") == [(-5,)]

    files_before = set(tmp_path.rglob("*.parquet"))
    store.merge(frame(batches[0], schemas.REVISIONS))
    assert set(tmp_path.rglob("*.parquet")) == files_before


def test_revision_can_lower_coverage_ceiling_and_empty_a_sample(spark, frame, tmp_path):
    levels = [(0, 10, 0.0), (20, 10, 40.0), (9000, 99, 0.0)]
    calls = [
        call for s in "ab" for level in levels for call in site_calls(s, "1", *level)
    ]
    sites_df = frame([("1", pos, pos + 2) for pos in (0, 10, 20)], schemas.CATALOGUE)
    store = CallStore(spark, str(tmp_path / "calls"))
    results = SampleTable(spark, str(tmp_path / "results"), schemas.RESULT)
    store.load(frame(calls, schemas.CALLS))
    results.replace(store.cohort(sites_df).interpolated)
    sample_b_files = set((tmp_path / "results/sample_name=b").iterdir())

    deletions = [
        make_revision(1, "a", 9000, 1, None),
        make_revision(2, "a", 9001, 1, None, strand="-"),
    ]
    revisions_df = frame(deletions, schemas.REVISIONS)
    store.merge(revisions_df)
    changes_df = reimpute_samples(results, store, revisions_df, sites_df)
    assert rows(changes_df, "sample_name", "change_type") == [("a", "delete")] * 3
    assert rows(results.read(), "sample_name", "methylation") == [
        ("b", 0),
        ("b", 20),
        ("b", 40),
    ]
    assert set((tmp_path / "results/sample_name=b").iterdir()) == sample_b_files
    assert reimpute_samples(results, store, revisions_df, sites_df).isEmpty()
    assert results.read().count() == 3


@pytest.mark.parametrize("max_distance", [60, 1000])
def test_incremental_blacklist_matches_full_recompute(spark, tmp_path, max_distance):
    study = Study(spark, study_dir("sf0.001"))
    options = ImputeOptions(max_distance=max_distance)
    sites_df = study.sites(use_blacklist=False)
    blacklist_df = sites_df.filter("pmod(hash(start_pos), 5) = 0")
    results = SampleTable(spark, str(tmp_path / "results"), schemas.RESULT)
    results.replace(Cohort.from_calls(study.calls(), sites_df, options).interpolated)

    changes_df = apply_blacklist(results, blacklist_df, max_distance)
    assert changes_df.select("change_type").distinct().count() == 3
    expected_cohort = Cohort.from_calls(
        study.calls(), sites_df.subtract(blacklist_df), options
    )
    assert_same_rows(results.read(), expected_cohort.interpolated)
    assert apply_blacklist(results, blacklist_df, max_distance).isEmpty()


def test_reload_without_valid_calls_clears_sample_and_quarantines_null_rows(
    spark, frame, tmp_path
):
    store = CallStore(spark, str(tmp_path))
    store.load(frame(site_calls("s %", "1", 0, 5, 1.0), schemas.CALLS))
    invalid_calls = [("s %", *[None] * 6), ("s %", "1", 0, 9, "+", 5, 1.0)]
    store.load(frame(invalid_calls, schemas.CALLS))
    assert rows(store.rejected_calls.read()) == invalid_calls
    raw_parquet_df = spark.read.schema(schemas.CALLS).parquet(store.loaded.path)
    assert rows(store.read()) == rows(raw_parquet_df) == []


@pytest.fixture
def revised(spark, frame, tmp_path):
    """Return a factory that imputes a sample with 500 measured sites, 20 bases apart."""

    def build(options: ImputeOptions) -> RevisedImputation:
        rng = random.Random(0)
        store = CallStore(spark, str(tmp_path / "calls"))
        levels = [
            (pos, rng.randint(4, 40), rng.random()) for pos in range(0, 10_000, 20)
        ]
        calls = [call for level in levels for call in site_calls("s", "1", *level)]
        store.load(frame(calls, schemas.CALLS))
        sites_df = frame(
            [("1", pos, pos + 2) for pos in range(0, 10_000, 10)], schemas.CATALOGUE
        )
        imputation = RevisedImputation(
            store, sites_df, str(tmp_path / "results"), options
        )
        imputation.rebuild()
        return imputation

    return build


def apply_and_verify_revisions(imputation: RevisedImputation, revisions_df) -> None:
    before_df = materialise(imputation.read())
    imputation.store.merge(revisions_df)
    changes_df = imputation.changes_of(imputation.refresh())
    recomputed_df = materialise(
        imputation.store.cohort(imputation.sites, imputation.options).interpolated
    )
    assert_same_rows(imputation.read(), recomputed_df)
    assert_same_rows(changes_df, diff_results(before_df, recomputed_df))


def test_changes_are_diffed_against_earlier_patches_and_reported_once(frame, revised):
    imputation = revised(ImputeOptions(max_distance=15))
    apply_and_verify_revisions(
        imputation,
        frame([make_revision(1, "s", 5000, day=1, coverage=None)], schemas.REVISIONS),
    )
    assert imputation.read().filter("start_pos = 5000").isEmpty()
    apply_and_verify_revisions(
        imputation,
        frame([make_revision(2, "s", 5000, day=2, coverage=9)], schemas.REVISIONS),
    )
    assert imputation.read().filter("start_pos = 5000").count() == 1
    assert imputation.changes_of(imputation.refresh()).isEmpty()


def test_revision_patches_only_nearby_sites_and_stale_revision_is_noop(
    spark, frame, tmp_path, revised, monkeypatch
):
    imputation = revised(ImputeOptions())
    revision = make_revision(2, "s", 5000, day=5, coverage=6)
    apply_and_verify_revisions(imputation, frame([revision], schemas.REVISIONS))
    patched_rows = rows(
        spark.read.parquet(f"{imputation.path}/rows").filter("version > 0"), "start_pos"
    )
    assert (5000,) in patched_rows and len(patched_rows) < 10

    files_before = set(tmp_path.rglob("*.parquet"))
    imputation.store.merge(
        frame(
            [revision, make_revision(1, "s", 5000, day=4, coverage=9)],
            schemas.REVISIONS,
        )
    )
    imputation.refresh()
    imputation.compact()
    assert set(tmp_path.rglob("*.parquet")) == files_before

    snapshot = imputation.read().toArrow()
    monkeypatch.setattr(sample_table, "MAX_APPENDED_FILES", 0)
    imputation.compact()
    assert_same_rows(
        spark.read.parquet(f"{imputation.path}/rows").select(snapshot.column_names),
        snapshot,
    )


@pytest.mark.parametrize(
    ("max_distance", "collapse", "sites_per_patch", "unused_plan"),
    [(30, True, 0, "_redo"), (30, True, 100, "_patch"), (0, False, 0, "_patch")],
)
def test_refresh_handles_coverage_ceiling_changes(
    frame, revised, monkeypatch, max_distance, collapse, sites_per_patch, unused_plan
):
    monkeypatch.setattr("methylmend.plans.revised.SITES_PER_PATCH", sites_per_patch)
    monkeypatch.delattr(RevisedImputation, unused_plan)
    imputation = revised(
        ImputeOptions(10, max_distance, collapse, ceiling_quantile=0.8)
    )
    rng = random.Random(1)
    revisions = [
        make_revision(
            n,
            "s",
            rng.randrange(0, 3000, 10) + n % 2,
            1,
            [None, 90, 90][n % 3],
            "+-"[n % 2],
        )
        for n in range(90)
    ]
    apply_and_verify_revisions(
        imputation,
        frame([*revisions, make_revision(99, "new", 0, 1, 12)], schemas.REVISIONS),
    )


def test_patch_applies_after_interrupted_refresh_of_dense_batch(frame, revised):
    imputation = revised(
        ImputeOptions(max_distance=30, collapse=False, ceiling_quantile=0.8)
    )
    dense_batch = [make_revision(n, "s", 20 * n, day=1, coverage=90) for n in range(60)]
    imputation.store.merge(frame(dense_batch, schemas.REVISIONS))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        AttributeError, match="_record"
    ):
        patch.delattr(RevisedImputation, "_record")
        imputation.refresh()
    assert rows(imputation.refresh()) == [("s", 0)]
    apply_and_verify_revisions(
        imputation,
        frame([make_revision(99, "s", 200, day=2, coverage=12)], schemas.REVISIONS),
    )
