"""Column expressions for time bucketing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampType


def hours_since_epoch(timestamp: Column, data_type: DataType) -> Column:
    """Return whole hours since the Unix epoch, regardless of the session time zone.

    Values without a time zone are treated as UTC.
    """
    if isinstance(data_type, TimestampType):
        return F.floor(F.unix_seconds(timestamp) / 3600)
    return F.unix_date(timestamp.cast("date")).cast("bigint") * 24 + F.hour(timestamp)
