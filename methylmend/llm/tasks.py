"""Arrow UDF and serialisation helpers for running Python code in Spark tasks."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def map_texts(
    text: Column,
    make_func: Callable[[], Callable[..., Any]],
    return_type: str,
    *extra_cols: Column,
) -> Column:
    """Apply a function to the UTF-8 bytes of each full text, treating null as empty.

    ``make_func`` is called once per task to create the function. That function receives the text
    followed by the row's values of ``extra_cols``.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = make_func()
        for batch in batches:
            rows = zip(*batch) if isinstance(batch, tuple) else zip(batch)
            results = [func(*[value.as_py() for value in row]) for row in rows]
            yield pa.array(results, arrow_type)

    return F.arrow_udf(map_batches, spark_type)(to_utf8(text), *extra_cols)


def map_text_lists(
    text: Column,
    make_func: Callable[[], Callable[[list[bytes]], Iterable]],
    return_type: str,
) -> Column:
    """Like ``map_texts``, but call the function on lists of full texts totalling about 2 MB."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = make_func()
        for batch in batches:
            chunks = (chunk.to_pylist() for chunk in split_batch_by_bytes(batch))
            yield pa.array(
                [result for texts in chunks for result in func(texts)], arrow_type
            )

    return F.arrow_udf(map_batches, spark_type)(to_utf8(text))


def to_utf8(text: Column) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")


def split_batch_by_bytes(texts: pa.Array, n_bytes: int = 2 << 20) -> list[pa.Array]:
    """Split a batch at text boundaries into chunks of roughly ``n_bytes``.

    Use this for operations whose memory usage scales with the input size in bytes.
    """
    chunk_ids = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // n_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
    return [texts[start:stop] for start, stop in pairwise(boundaries)]


def map_vectors(vectors: Column, func: Callable[[np.ndarray], np.ndarray]) -> Column:
    """Apply ``func``, which maps a matrix to one number per row, to equal-length vectors."""

    def map_batch(batch: pa.Array) -> pa.Array:
        return pa.array(func(as_matrix(batch)), pa.float64())

    return F.arrow_udf(map_batch, "double")(vectors)


def sum_over_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Apply ``func`` to each record batch and return the flattened element-wise sum.

    ``func`` must return an array of the same size for every batch.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(func(batch).ravel() for batch in batches if len(batch))
        if np.ndim(total):
            yield pa.record_batch({"place": np.arange(len(total)), "part": total})

    partial_sums = df.mapInArrow(sum_partition, "place long, part double")
    totals = partial_sums.groupBy("place").agg(F.sum("part").alias("total")).toArrow()
    return totals.sort_by("place")["total"].to_numpy()


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length numeric lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), len(vectors[0]))


def pack(*arrays: np.ndarray) -> bytes:
    """Serialise arrays into one binary value that Spark can move without per-element overhead."""
    buffer = io.BytesIO()
    for array in arrays:
        np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()


def unpack(packed: bytes) -> list[np.ndarray]:
    buffer, arrays = io.BytesIO(packed), []
    while buffer.tell() < len(packed):
        arrays.append(np.load(buffer, allow_pickle=False))
    return arrays
