"""Tests for running pipeline steps concurrently."""

from __future__ import annotations

from pathlib import Path
from threading import Barrier
from urllib.parse import urlparse

import pytest

from methylmend.runtime.concurrency import run_concurrently
from methylmend.runtime.scratch import scratch_path, scratch_scope


def test_steps_run_concurrently_and_share_the_scratch_scope(spark):
    barrier = Barrier(2, timeout=30)

    def allocate_path(name: str) -> Path:
        barrier.wait()
        return Path(urlparse(scratch_path(spark, name)).path)

    with scratch_scope():
        paths = run_concurrently(
            spark, lambda: allocate_path("a"), lambda: allocate_path("b")
        )
        assert [path.name for path in paths if path.parent.exists()] == ["a", "b"]
    assert not any(path.parent.exists() for path in paths)


def test_steps_inherit_isolated_copies_of_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=30)

    def set_step_name(name: str) -> tuple[str, str]:
        inherited = sc.getLocalProperty("step")
        barrier.wait()
        sc.setLocalProperty("step", name)
        barrier.wait()
        return inherited, sc.getLocalProperty("step")

    sc.setLocalProperty("step", "caller")
    actual = run_concurrently(
        spark, lambda: set_step_name("a"), lambda: set_step_name("b")
    )
    sc.setLocalProperty("step", None)
    assert actual == [("caller", "a"), ("caller", "b")]


def test_error_propagates_after_other_steps_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
