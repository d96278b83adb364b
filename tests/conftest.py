from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from methylmend.runtime.sizing import create_local_dataframe
from tests.odd_study import write_edge_case_study
from tests.support import assert_scalable_plan, start_session, study_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("checkpoints"))


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from tuples and a schema."""
    return lambda rows, schema: create_local_dataframe(spark, rows, schema)


@pytest.fixture(scope="session")
def odd_study(tmp_path_factory) -> str:
    return write_edge_case_study(study_dir("sf0.001"), tmp_path_factory.mktemp("study"))


@pytest.fixture
def conf(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original = {}

    def set_conf(name: str, value: str) -> None:
        original.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="module")
def started(request, spark, data_dir):
    """Run the jobs of a module's selected tests concurrently and yield futures keyed by job.

    On tiny tables, most of a job's time goes to single-threaded query planning. Each test supplies
    its job through the ``job`` parameter, and the module's ``data_dir`` fixture supplies the input.
    The query plans of each result and of every intermediate write are checked for scalability.
    """
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    jobs = [
        item.callspec.params["job"]
        for item in selected_tests
        if "job" in item.fixturenames
    ]

    def run_job(job):
        result_df = job(spark, data_dir)
        assert_scalable_plan(result_df)
        return result_df.toArrow()

    def with_plan_check(write):
        def check_and_write(writer, *args, **kwargs):
            assert_scalable_plan(writer._df)
            write(writer, *args, **kwargs)

        return check_and_write

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        for name in ("parquet", "text"):
            patch.setattr(
                DataFrameWriter, name, with_plan_check(getattr(DataFrameWriter, name))
            )
        yield {job: pool.submit(run_job, job) for job in dict.fromkeys(jobs)}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(started, job) -> pa.Table:
    """Return the output of the test's ``job`` as an Arrow table."""
    return started[job].result()
