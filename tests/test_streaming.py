"""Test streams by restarting them for each input batch and injecting one failure after a write."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.errors import StreamingQueryException

from methylmend.plans.revised import RevisedImputation
from methylmend.plans.updates import CallStore
from methylmend.sources import schemas
from methylmend.sources.sample_table import SampleTable
from methylmend.streaming import arrivals
from methylmend.streaming.arrivals import (
    run_available_now,
    watch_bed_files,
    watch_parquet,
)
from methylmend.streaming.bed import IngestedFiles, impute_arrivals, ingest_bed_files
from methylmend.streaming.calls import (
    HISTOGRAM_SCHEMA,
    MergedSites,
    merge_arriving_calls,
    track_coverage,
)
from methylmend.streaming.revisions import impute_revisions
from tests.support import make_revision, rows, site_calls, write_bed

LEVELS = [(0, 10, 0.0), (20, 10, 40.0), (9000, 99, 0.0)]


def sample_calls(sample: str) -> list[tuple]:
    return [call for level in LEVELS for call in site_calls(sample, "chr1", *level)]


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def checkpoint(tmp_path) -> str:
    return str(tmp_path / "checkpoint")


@pytest.fixture
def sites(frame):
    return frame([("1", pos, pos + 2) for pos in (0, 10, 20)], schemas.CATALOGUE)


@pytest.fixture
def results(spark, tmp_path) -> SampleTable:
    return SampleTable(spark, str(tmp_path / "results"), schemas.RESULT)


@pytest.fixture
def fail_then_resume(monkeypatch):
    """Return a runner that fails a stream right after its first write, then restarts it."""
    original_write = SampleTable._write

    def write_then_fail(*args):
        original_write(*args)
        raise InterruptedError

    def run(build_stream) -> None:
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(SampleTable, "_write", write_then_fail)
            run_available_now(build_stream())
        run_available_now(build_stream())

    return run


def test_each_file_is_ingested_exactly_once(
    spark, tmp_path, inbox, checkpoint, fail_then_resume
):
    store = IngestedFiles(spark, str(tmp_path / "store"))

    def build_stream():
        source = watch_bed_files(spark, str(inbox), str(tmp_path / "aliases"), 1)
        return ingest_bed_files(source, store, checkpoint)

    call = ("", "CHR1", 0, 1, "*", 5, 1.0)
    write_bed(inbox / "a b.bed", [call, call, ("", "chr1", 0, 5, "+", 5, 1.0)])
    for ignored_path in (
        "a b.bed.tmp",
        "old/a b.bed",
        "day=1/a b.bed",
        "dir.bed/a b.bed",
    ):
        write_bed(inbox / ignored_path, [call])
    run_available_now(build_stream())
    write_bed(inbox / "a b.bed.gz", [call])
    os.utime(inbox / "a b.bed.gz", (1e9, 1e9))
    fail_then_resume(build_stream)

    expected_call = ("a b", "1", 0, 1, ".", 5, 1.0)
    assert rows(store.calls.read()) == [("a b.bed", *expected_call)] * 2 + [
        ("a b.bed.gz", *expected_call)
    ]
    assert rows(store.quarantine.read(), "line_no", "reason") == [(4, "invalid_call")]


def test_running_stream_ingests_filenames_with_special_characters(
    spark, tmp_path, inbox, checkpoint, monkeypatch
):
    monkeypatch.setattr(arrivals, "POLL_SECONDS", 0.1)
    store = IngestedFiles(spark, str(tmp_path / "store"))
    alias_dir = tmp_path / "aliases"
    source = watch_bed_files(spark, str(inbox), str(alias_dir))
    query = ingest_bed_files(source, store, checkpoint).start()
    try:
        for name in ("_b.bed", "c:d.bed"):
            write_bed(tmp_path / name, [("", "1", 0, 1, "+", 5, 1.0)])
            (tmp_path / name).rename(inbox / name)
        deadline = time.monotonic() + 60
        while len(list(alias_dir.glob("*.alias"))) < 2 and time.monotonic() < deadline:
            time.sleep(0.1)
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(store.calls.read(), "sample_name") == [("_b",), ("c:d",)]


def test_new_file_recomputes_only_its_sample(
    spark, tmp_path, inbox, checkpoint, sites, results, fail_then_resume
):
    store = IngestedFiles(spark, str(tmp_path / "store"))

    def build_stream():
        source = watch_bed_files(spark, str(inbox), str(tmp_path / "aliases"))
        return impute_arrivals(source, store, sites, results, checkpoint)

    for sample in "ab":
        write_bed(inbox / f"{sample}.bed", sample_calls(sample))
    run_available_now(build_stream())
    assert results.read().count() == 6
    sample_b_files = set((tmp_path / "results/sample_name=b").iterdir())

    high_coverage_calls = site_calls("a", "1", 0, 99, 1.0) + site_calls(
        "a", "1", 20, 99, 1.0
    )
    write_bed(inbox / "a.bed.gz", high_coverage_calls)
    fail_then_resume(build_stream)
    assert rows(results.read(), "sample_name", "methylation") == [
        ("b", 0),
        ("b", 20),
        ("b", 40),
    ]
    assert set((tmp_path / "results/sample_name=b").iterdir()) == sample_b_files


def test_strands_are_paired_across_batches(
    spark, frame, tmp_path, inbox, checkpoint, fail_then_resume
):
    merged = MergedSites(spark, str(tmp_path / "merged"))

    def build_stream():
        calls_df = watch_parquet(spark, str(inbox), schemas.CALLS)
        return merge_arriving_calls(calls_df, merged, checkpoint)

    def write_batch(*calls) -> None:
        calls_df = frame(
            [("s", "1", pos, pos + 1, *rest) for pos, *rest in calls], schemas.CALLS
        )
        calls_df.write.mode("append").parquet(str(inbox))

    distant_pos = 10**10
    write_batch((0, "+", 6, 100.0), (10, "+", 0, 0.0), (distant_pos, "+", 1, 1.0))
    run_available_now(build_stream())
    assert rows(merged.read(), "start_pos", "strand") == [(0, "+"), (distant_pos, "+")]

    write_batch(
        (0, "+", 6, 100.0), (0, "+", 5, 0.0), (1, "-", 4, 50.0), (11, "-", 3, 30.0)
    )
    fail_then_resume(build_stream)
    write_batch((-3, "+", 1, 1.0))
    run_available_now(build_stream())
    assert rows(merged.read().drop("sample_name", "chr")) == [
        (0, "+/-", 80, 10),
        (10, "+/-", 30, 3),
        (distant_pos, "+", None, 1),
    ]


def test_late_call_appends_one_row_and_compaction_preserves_results(
    spark, frame, tmp_path
):
    merged = MergedSites(spark, str(tmp_path))
    initial_calls = [
        (s, "1", pos, pos + 1, "+", 5, 10.0)
        for s in "st"
        for pos in range(0, 10_000, 2)
    ]

    def count_stored_rows() -> int:
        return spark.read.parquet(f"{tmp_path}/sites").count()

    for _ in range(2):
        merged.absorb(frame(initial_calls, schemas.CALLS))
    merged.compact()
    files_before = set(tmp_path.rglob("*.parquet"))
    assert count_stored_rows() == 10_000

    merged.absorb(frame([("s", "1", 1, 2, "-", 5, 30.0)], schemas.CALLS))
    merged.compact()
    assert count_stored_rows() == 10_001 and files_before < set(
        tmp_path.rglob("*.parquet")
    )
    assert merged.read().count() == 10_000
    assert rows(merged.read().dropna()) == [("s", "1", 0, "+/-", 20, 10)]


def test_coverage_counts_accumulate_across_restarts(
    spark, frame, tmp_path, inbox, checkpoint, fail_then_resume
):
    table = SampleTable(spark, str(tmp_path / "histograms"), HISTOGRAM_SCHEMA)

    def build_stream():
        return track_coverage(
            watch_parquet(spark, str(inbox), schemas.CALLS), table, checkpoint
        )

    def write_batch(*coverages) -> None:
        calls_df = frame(
            [("s", "1", 0, 1, "+", n, 1.0) for n in coverages], schemas.CALLS
        )
        calls_df.write.mode("append").parquet(str(inbox))

    write_batch(0, 7, None)
    run_available_now(build_stream())
    write_batch(7, 9, -1)
    fail_then_resume(build_stream)
    assert rows(table.read()) == [
        ("s", 0, 1, 1.0),
        ("s", 7, 2, 0.75),
        ("s", 9, 1, 0.25),
    ]


def test_imputation_handles_late_and_duplicate_revisions(
    spark, frame, tmp_path, inbox, checkpoint, sites, fail_then_resume
):
    store = CallStore(spark, str(tmp_path / "calls"))
    store.load(frame(sample_calls("s"), schemas.CALLS))
    imputation = RevisedImputation(store, sites, str(tmp_path / "results"))
    imputation.rebuild()

    def build_stream():
        revisions_df = watch_parquet(spark, str(inbox), schemas.REVISIONS)
        return impute_revisions(revisions_df, imputation, checkpoint)

    def write_batch(*revisions) -> None:
        frame(revisions, schemas.REVISIONS).write.mode("append").parquet(str(inbox))

    write_batch(make_revision(2, "s", 0, day=5, coverage=10))
    fail_then_resume(build_stream)
    assert rows(imputation.read(), "start_pos", "methylation") == [
        (0, 50),
        (10, 45),
        (20, 40),
    ]

    write_batch(
        make_revision(2, "s", 0, day=5, coverage=10),
        make_revision(1, "s", 0, day=4, coverage=30),
        make_revision(3, "s", 20, day=1, coverage=None),
    )
    run_available_now(build_stream())
    assert rows(imputation.read(), "start_pos", "methylation") == [(0, 50)]


def test_batch_rewrites_histograms_only_for_affected_samples(spark, frame, tmp_path):
    table = SampleTable(spark, str(tmp_path / "histograms"), HISTOGRAM_SCHEMA)

    def process_batch(*sample_coverages) -> set:
        calls_df = frame(
            [(name, "1", 0, 1, "+", n, 1.0) for name, n in sample_coverages],
            schemas.CALLS,
        )
        calls_df.write.mode("append").parquet(str(tmp_path / "calls"))
        stream_df = watch_parquet(spark, str(tmp_path / "calls"), schemas.CALLS)
        run_available_now(track_coverage(stream_df, table, str(tmp_path / "state")))
        return set((tmp_path / "histograms/sample_name=a").iterdir())

    assert process_batch(("a", 5), ("b", 5), ("b", 7)) == process_batch(
        ("b", 7), ("b", 9)
    )
    expected = [("a", 5, 1, 1), ("b", 5, 1, 1), ("b", 7, 2, 0.75), ("b", 9, 1, 0.25)]
    assert rows(table.read()) == expected
