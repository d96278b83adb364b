from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from methylmend.runtime import scratch
from methylmend.sources import sample_table
from methylmend.sources.sample_table import SampleTable
from tests.support import get_explain_plan, rows

SCHEMA = "sample_name string, value int"


@pytest.fixture
def table(spark, tmp_path) -> SampleTable:
    return SampleTable(spark, str(tmp_path / "table [1]"), SCHEMA)


def test_sample_names_round_trip_as_partition_values(table, frame):
    assert table.read().isEmpty()
    records = [("", 1), ("007", 2), ("1e3", 3), ("a/b=c%20: d", 4), ("null", 5)]
    table.replace(frame(records, SCHEMA))
    assert rows(table.read()) == records


def test_replace_overwrites_only_specified_samples(table, frame):
    table.replace(frame([("a", 1), ("b", 2), ("c", 3)], SCHEMA))
    for _ in range(2):
        table.replace(frame([("a", 9)], SCHEMA), frame(["b"], "sample_name string"))
        assert rows(table.read()) == [("a", 9), ("c", 3)]


def test_read_ignores_marker_left_by_interrupted_replace(table, frame, monkeypatch):
    table.replace(frame([("a", None), ("b", 2)], SCHEMA))
    monkeypatch.setattr(sample_table, "remove_own_file", lambda spark, location: None)
    table.replace(frame([], SCHEMA), frame(["b"], "sample_name string"))
    assert rows(table.read()) == [("a", None)]


def test_reading_selected_samples_prunes_partitions(table, frame, monkeypatch):
    table.replace(frame([("a", 1), ("b", 2), ("c", 3)], SCHEMA))
    samples_df = frame(["a", "c", "c"], "sample_name string")
    assert "PartitionFilters: [coalesce(sample_name" in get_explain_plan(
        table.read(samples_df)
    )
    assert rows(table.read(samples_df)) == [("a", 1), ("c", 3)]
    assert table.read(samples_df.limit(0)).isEmpty()

    monkeypatch.setattr(sample_table, "MAX_LISTED_PARTITIONS", 1)
    assert rows(table.read(samples_df)) == [("a", 1), ("c", 3)]


def test_recover_completes_interrupted_rewrite_only_once(table, frame, monkeypatch):
    table.replace(frame([("a", 1), ("b", 2)], SCHEMA))
    original_write = SampleTable._write

    def fail_after_partial_write(self, df, mode):
        original_write(self, df.filter("sample_name = 'a'"), mode)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SampleTable, "_write", fail_after_partial_write)
        table.rewrite(table.read().selectExpr("sample_name", "value * 10 AS value"))
    table.recover()
    assert rows(table.read()) == [("a", 10), ("b", 20)]

    table.replace(frame([("b", 7)], SCHEMA))
    table.recover()
    assert rows(table.read()) == [("a", 10), ("b", 7)]


def test_scratch_scope_uses_checkpoint_dir_and_cleans_up(spark):
    root = Path(spark.conf.get(scratch.CHECKPOINT_SETTING))
    unscoped_df = scratch.materialise(spark.range(3))
    paths_before = set(root.iterdir())
    with scratch.scratch_scope():
        assert str(root) in scratch.materialise(spark.range(3)).inputFiles()[0]
    assert set(root.iterdir()) == paths_before
    assert unscoped_df.count() == 3


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))
