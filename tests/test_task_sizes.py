"""Test that larger tables produce more tasks rather than more rows per task."""

from __future__ import annotations

import pytest

from methylmend import ImputeOptions
from methylmend.columns import SAMPLE_SITE_KEY
from methylmend.plans.updates import CallStore
from methylmend.queries import preparation, stages
from methylmend.queries.study import Study
from methylmend.runtime import sizing, splits
from methylmend.sources import schemas
from tests.support import executed_nodes, make_revision, rows, site_calls

SPLIT_BYTES = 500
# (start, coverage per strand, methylation percentage). The last site only sets the coverage ceiling.
LEVELS = [(100, 10, 20.0), (120, 10, 40.0), (140, 10, 80.0), (9000, 99, 0.0)]
CALLS = [call for level in LEVELS for call in site_calls("s", "1", *level)]
STARTS = range(100, 150, 10)


@pytest.fixture(autouse=True)
def large_tables(conf, monkeypatch):
    """Simulate large tables: every file spans several splits and auto-broadcast is disabled."""
    conf("spark.sql.adaptive.enabled", "false")
    conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(splits, "MAX_SPLIT_BYTES", SPLIT_BYTES)


@pytest.fixture(scope="module", autouse=True)
def one_core(spark):
    """Partition scans as if on a single core, regardless of the machine's core count."""
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    yield
    spark.conf.unset("spark.sql.files.minPartitionNum")


@pytest.fixture(scope="module")
def study(spark, frame, tmp_path_factory):
    new_study = Study(spark, str(tmp_path_factory.mktemp("study")))
    tables = {
        "strand_calls": frame(
            [*CALLS, *site_calls("s", "chr1", 100, 3, 90.0)], schemas.CALLS
        ),
        "cpg_sites": frame([("1", pos, pos + 2) for pos in STARTS], schemas.CATALOGUE),
        "blacklist_sites": frame([("2", 100)], schemas.BLACKLIST),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(new_study.path(name))
    return new_study


@pytest.fixture(scope="module")
def store(spark, frame, tmp_path_factory):
    call_store = CallStore(spark, str(tmp_path_factory.mktemp("store")))
    call_store.loaded.append(frame(CALLS, schemas.CALLS))
    revisions = [
        make_revision(1, "s", 100, day=1, coverage=30),
        make_revision(2, "s", 140, day=1, coverage=None),
    ]
    call_store.revisions.append(
        frame(revisions, schemas.REVISIONS).selectExpr("*", "1L AS merge_no")
    )
    return call_store


def max_split_bytes(df, column: str) -> int:
    """Return the maximum bytes read by one task across all scans that include ``column``."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return max(
        sum(file.length() for file in split.files())
        for scan in scans
        if column in list(scan.schema().fieldNames())
        for split in scan.inputRDD().partitions()
    )


def get_join_operators(df) -> list[str]:
    return [node.name for node in executed_nodes(df) if node.name.endswith("Join")]


def test_stored_calls_are_read_in_small_splits(store):
    stored_df = store.loaded.read()
    assert max_split_bytes(stored_df, "coverage") <= SPLIT_BYTES
    assert rows(stored_df) == CALLS


def test_split_limit_does_not_affect_session_or_other_scans(spark, store):
    original_conf = spark.conf.getAll
    assert store.loaded.read().sparkSession is spark
    assert spark.conf.getAll == original_conf
    assert not spark.catalog.listTables("global_temp", "scan_*")
    assert (
        max_split_bytes(spark.read.parquet(store.loaded.path), "coverage") > SPLIT_BYTES
    )


def test_strand_pairs_join_revisions_with_shuffled_hash_join(store, study):
    merged_df = store.cohort(study.catalogue()).measurements
    assert get_join_operators(merged_df) == ["ShuffledHashJoin"]
    expected = [(100, 80), (120, 40), (140, None), (9000, 0)]
    assert rows(merged_df, "start_pos", "methylation") == expected


def test_result_comparison_uses_smaller_tasks_than_neighbour_search(study, monkeypatch):
    cohort = study.cohort(ImputeOptions(max_distance=10))
    monkeypatch.setattr(
        sizing, "MAX_TASK_BYTES", sizing._estimate_input_bytes(cohort.judged)
    )
    old_df, new_df = cohort.beside_interpolated(study.calls().select(*SAMPLE_SITE_KEY))
    assert old_df.rdd.getNumPartitions() == new_df.rdd.getNumPartitions() == 4
    joined_df = old_df.join(new_df, [*SAMPLE_SITE_KEY, sizing.PARTITION_ID])
    assert rows(joined_df, "start_pos", "methylation") == [
        (100, 20),
        (120, 40),
        (140, 80),
    ]


def test_strand_merge_reads_small_splits(study):
    merged_df = study.cohort().measurements
    assert max_split_bytes(merged_df, "coverage") <= SPLIT_BYTES
    assert rows(merged_df, "start_pos", "methylation") == [
        (pos, value) for pos, _, value in LEVELS
    ]


def test_training_rows_read_measurements_in_small_splits(study):
    training_df = study.cohort().training_rows
    assert max_split_bytes(training_df, "methylation") <= SPLIT_BYTES
    assert rows(training_df) == [("s", "1", 120, 40, 20, 20, 20, 80)]


def test_clean_calls_reads_small_splits(spark, study):
    cleaned_df = preparation.clean_calls(spark, study.data_dir)
    assert max_split_bytes(cleaned_df, "coverage") <= SPLIT_BYTES
    assert rows(cleaned_df) == CALLS


def test_split_strands_reads_small_splits(spark, study):
    strands_df = stages.split_strands(spark, study.data_dir)
    assert max_split_bytes(strands_df, "coverage") <= SPLIT_BYTES
    expected = [
        (pos, *coverages)
        for pos, n, _ in LEVELS
        for coverages in [(None, n), (n, None)]
    ]
    assert rows(strands_df, "start_pos", "plus_coverage", "minus_coverage") == expected


def test_calls_join_revisions_with_shuffled_hash_join(store):
    current_df = store.read()
    assert get_join_operators(current_df) == ["ShuffledHashJoin"]
    plus_strand_df = current_df.filter("strand = '+'")
    assert rows(plus_strand_df, "start_pos", "revision_id") == [
        (100, 1),
        (120, None),
        (9000, None),
    ]


def test_unmerged_strands_are_read_in_small_splits(spark, study):
    unmerged_df = stages.keep_strands(spark, study.data_dir)
    assert max_split_bytes(unmerged_df, "coverage") <= SPLIT_BYTES
    assert rows(unmerged_df, "start_pos", "strand", "methylation") == [
        call[2::2] for call in CALLS
    ]


def test_scoring_rows_read_measurements_in_small_splits(study):
    scoring_df = study.cohort().scoring_rows
    assert max_split_bytes(scoring_df, "methylation") <= SPLIT_BYTES
    assert rows(scoring_df, "start_pos", "b_meth", "f_meth") == [
        (110, 20, 40),
        (130, 40, 80),
    ]


def test_clip_percent_reads_measurements_in_small_splits(spark, study):
    clamped_df = stages.clip_percent(spark, study.data_dir)
    assert max_split_bytes(clamped_df, "methylation") <= SPLIT_BYTES
    assert rows(clamped_df, "start_pos", "methylation") == [
        *zip(STARTS, [20, None, 40, None, 80])
    ]
