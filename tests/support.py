"""Shared test helpers."""

from __future__ import annotations

import gzip
import os
from collections.abc import Iterator
from datetime import datetime
from pathlib import Path
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from methylmend import build_session


def start_session(checkpoint_dir: Path) -> SparkSession:
    spark = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(checkpoint_dir),
            "spark.driver.memory": "6g",
            # On tiny tables, JIT compilation and memory allocation dominate the run time.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 "
            "-XX:ReservedCodeCacheSize=512m -Xms2g",
            "spark.buffer.pageSize": "1m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def study_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(f"set TEST_DATA_DIR to the folder that holds {scale}")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL against the Parquet tables in a study directory."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
        )
    return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    scalar_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in scalar_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        left, right = actual[name].combine_chunks(), expected[name].combine_chunks()
        if pa.types.is_list(left.type):
            assert left.value_lengths().equals(right.value_lengths()), name
            left, right = left.flatten(), right.flatten()
        assert left.type == right.type, name
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), name
            values = [column.fill_null(0).to_numpy() for column in (left, right)]
            np.testing.assert_allclose(*values, rtol=1e-9, atol=1e-12, err_msg=name)
        else:
            assert left.equals(right), name


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def site_calls(
    sample: str, chrom: str, start: int, coverage: int, percent: float
) -> list[tuple]:
    """Build the plus- and minus-strand calls for a site, each with ``coverage`` reads."""
    return [
        (sample, chrom, start, start + 1, "+", coverage, percent),
        (sample, chrom, start + 1, start + 2, "-", coverage, percent),
    ]


def make_revision(
    revision_id: int,
    sample: str,
    start: int,
    day: int,
    coverage: int | None,
    strand: str = "+",
) -> tuple:
    """Build a chromosome 1 revision dated ``day``. ``coverage=None`` marks the call as withdrawn."""
    is_withdrawn = coverage is None
    timestamp = datetime(2025, 3, day)
    call = (
        sample,
        "1",
        start,
        start + 1,
        strand,
        coverage,
        None if is_withdrawn else 100.0,
    )
    return (revision_id, *call, is_withdrawn, timestamp, timestamp)


def bed_line(chrom, start, end, strand, coverage, percent) -> str:
    fields = [chrom, start, end, ".", 0, strand, start, end, "0,0,0", coverage, percent]
    return "\t".join("" if field is None else str(field) for field in fields)


def write_bed(path: Path, calls: list[tuple], header: str = "track name=test") -> None:
    """Write calls to a plain or gzipped BED file, ignoring each call's first element (the sample)."""
    text = "\n".join([header, *(bed_line(*call[1:]) for call in calls)]) + "\n"
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        gzip.compress(text.encode()) if path.suffix == ".gz" else text.encode()
    )


def get_explain_plan(df: DataFrame) -> str:
    """Return the formatted ``explain`` output without capturing stdout, which all threads share."""
    sql_utils = df.sparkSession.sparkContext._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


class PlanNode(NamedTuple):
    """A physical plan operator with its output row count (if tracked) and the text of its subtree."""

    name: str
    n_rows: int | None
    text: str


def executed_nodes(df: DataFrame) -> Iterator[PlanNode]:
    """Yield the executed plan's nodes in pre-order. Disable AQE first, as it hides the operators."""
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        metric, children = node.metrics().get("numOutputRows"), node.children()
        n_rows = metric.get().value() if metric.isDefined() else None
        yield PlanNode(node.nodeName().strip(), n_rows, node.toString())
        stack += [children.apply(i) for i in reversed(range(children.size()))]


def count_scanned_rows(df: DataFrame, column: str) -> int:
    """Execute ``df`` and count the rows decoded by Parquet scans that include ``column``."""
    fresh_df = df.select("*")
    fresh_df.collect()
    scans = (node for node in executed_nodes(fresh_df) if node.name == "Scan parquet")
    return sum(scan.n_rows for scan in scans if f"{column}#" in scan.text)


def assert_scalable_plan(df: DataFrame) -> None:
    plan = get_explain_plan(df)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan
