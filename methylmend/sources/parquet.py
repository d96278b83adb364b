"""Parquet inputs, read by column name and cast to declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from methylmend.runtime.splits import read_in_small_splits
from methylmend.sources import schemas

# BED-style catalogues and blacklists name their position columns start and end.
_BED_NAMES = {"start": "start_pos", "end": "end_pos"}


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read and cast the columns in ``schema``. Extra columns are pruned; missing ones raise."""
    raw_df = read_in_small_splits(
        spark, lambda session: session.read.parquet(str(path))
    )
    renamed_df = raw_df.withColumnsRenamed(
        {old: new for old, new in _BED_NAMES.items() if new not in raw_df.columns}
    )
    return renamed_df.select(
        *[
            F.col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(schema)
        ]
    )


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Read the catalogue of all known CpG sites: ``chr``, ``start_pos`` and ``end_pos``."""
    return read_table(spark, path, schemas.CATALOGUE)


def read_blacklist(spark: SparkSession, path: str) -> DataFrame:
    """Read the positions to exclude: ``chr`` and ``start_pos``."""
    return read_table(spark, path, schemas.BLACKLIST)
