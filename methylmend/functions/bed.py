"""Column expressions for parsing BED file names and lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches non-hidden BED files at the top level of the input folder. Captures the sample name.
BED_FILE_NAME = r"([^./][^/]*)\.bed(?:\.gz)?"

# The bedMethyl fields of a call, as (column name, 1-based field position, data type).
CALL_FIELDS = [
    ("chr", 1, "string"),
    ("start_pos", 2, "bigint"),
    ("end_pos", 3, "bigint"),
    ("strand", 6, "string"),
    ("coverage", 10, "bigint"),
    ("percent_methylated", 11, "double"),
]
MIN_FIELDS = 11

_INTEGER = "-?[0-9]{1,18}"
_FIELD_PATTERNS = {
    "string": r"[^\t]*",
    "bigint": f"(?:{_INTEGER})?",
    "double": rf"(?:{_INTEGER}(?:\.[0-9]+)?)?",
}


def extract_sample_name(file_path: Column) -> Column:
    """Extract the sample name from a path relative to the input folder; null if not a BED file."""
    return F.nullif(F.regexp_extract(file_path, rf"\A{BED_FILE_NAME}\z", 1), F.lit(""))


def split_fields(line: Column) -> Column:
    """Split a line into its first ``MIN_FIELDS`` fields and the unsplit remainder."""
    return F.split(line, "\t", MIN_FIELDS + 1)


def is_well_formed(line: Column) -> Column:
    """Check that a line has all required fields and numeric ones are empty or plain decimals."""
    types = {pos: data_type for _, pos, data_type in CALL_FIELDS}
    patterns = [
        _FIELD_PATTERNS[types.get(pos, "string")] for pos in range(1, MIN_FIELDS + 1)
    ]
    return line.rlike(r"\A" + r"\t".join(patterns) + r"(?:\t|\z)")


def parse_call_columns(fields: Column) -> dict[str, Column]:
    """Cast the fields of a call to typed columns. Empty fields become null."""
    return {
        name: F.nullif(F.get(fields, pos - 1), F.lit("")).try_cast(data_type)
        for name, pos, data_type in CALL_FIELDS
    }
