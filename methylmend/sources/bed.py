"""Discovery, parsing and validation of input BED files."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from methylmend.columns import CALL_COLUMNS, SAMPLE
from methylmend.functions import bed
from methylmend.functions.calls import is_valid_call
from methylmend.runtime.files import FileInfo, Folder, url_encode_file_name
from methylmend.runtime.scratch import materialise
from methylmend.runtime.sizing import broadcast_if_small, create_local_dataframe, spread
from methylmend.sources import bgzf
from methylmend.sources.text_files import (
    readable_name,
    ensure_readable_paths,
    decode_file_name,
)

INVALID_CALL = "invalid_call"
LARGE_GZIP_BYTES = 64 << 20


@dataclass(frozen=True)
class BedFile(FileInfo):
    sample_name: str

    @property
    def gzipped(self) -> bool:
        return self.name.endswith(".gz")


def list_bed_files(spark: SparkSession, input_dir: str) -> list[BedFile]:
    """List a folder's ``.bed`` and ``.bed.gz`` files non-recursively, sorted by name."""
    return [
        BedFile(*astuple(file), sample_name=match[1])
        for file in Folder(spark, input_dir).files()
        if (match := re.fullmatch(bed.BED_FILE_NAME, file.name))
    ]


def find_bed_files(
    spark: SparkSession, input_dir: str, names: str | Sequence[str] | None = None
) -> list[BedFile]:
    """Return the BED files whose name matches any of ``names``, or raise ``FileNotFoundError``.

    ``names`` is a list or comma-separated string of regular expressions. None selects all files.
    """
    files = list_bed_files(spark, input_dir)
    if names is not None:
        patterns = names.split(",") if isinstance(names, str) else names
        files = [
            file for file in files if any(re.search(p, file.name) for p in patterns)
        ]
    if not files:
        filter_description = "" if names is None else f" matching {names!r}"
        raise FileNotFoundError(
            f"no .bed or .bed.gz file{filter_description} in {input_dir}"
        )
    return files


def describe_files(spark: SparkSession, files: Sequence[BedFile]) -> DataFrame:
    """Return a DataFrame with each file's ``file_path``, ``sample_name`` and ``gzipped`` flag."""
    return create_local_dataframe(
        spark,
        [(file.name, file.sample_name, file.gzipped) for file in files],
        "file_path string, sample_name string, gzipped boolean",
    )


@dataclass(frozen=True)
class ParsedBedLines:
    """Parsed lines from BED files. If ``header`` is set, each file's first line is skipped."""

    lines: DataFrame
    header: bool = True

    @property
    def _is_data(self) -> Column:
        return ~F.col("is_first") if self.header else F.lit(True)

    @property
    def calls(self) -> DataFrame:
        """One row per well-formed line, typed but not yet cleaned, with ``file_path``."""
        return self.lines.filter(self._is_data & _is_parseable()).select(
            "file_path", *CALL_COLUMNS
        )

    @property
    def rejected(self) -> DataFrame:
        """Lines excluded from imputation, other than real headers, with the rejection reason."""
        reason = F.when(self._is_data, F.col("fault")).when(
            _is_parseable(), "data_as_header"
        )
        return self.lines.filter(reason.isNotNull()).select(
            SAMPLE, "file_path", "line_no", reason.alias("reason"), "line_text"
        )


def read_bed_files(
    spark: SparkSession, files: Sequence[BedFile], header: bool = True
) -> ParsedBedLines:
    """Read plain and gzipped BED files in one scan.

    Plain and BGZF files are splittable, but regular gzip files are not. If one is large enough to
    cause a straggler, its task only decompresses it and the lines are repartitioned across the
    cluster for parsing.
    """
    bgzf_files, other_files = {}, []
    for file in files:
        if bgzf.is_worth_splitting(spark, file):
            bgzf_files[url_encode_file_name(spark, readable_name(file.name))] = file
        else:
            other_files.append(file)
    lines_df = tag_file_splits(
        spark.read.text(ensure_readable_paths(spark, other_files))
    )
    if bgzf_files:
        lines_df = lines_df.unionByName(bgzf.read_in_splits(spark, bgzf_files))
    bytes_per_core = (
        sum(file.size for file in files) / spark.sparkContext.defaultParallelism
    )
    is_skewed = any(
        f.gzipped and f.size > max(bytes_per_core, LARGE_GZIP_BYTES)
        for f in other_files
    )
    return parse_file_splits(lines_df, header=header, deal_out=is_skewed)


def tag_file_splits(text: DataFrame) -> DataFrame:
    """Tag each line of a batch or streaming text scan with its source file and split offset."""
    return text.select(
        F.col("_metadata.file_name").alias("scanned_file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line_text"),
    )


def parse_file_splits(
    lines_df: DataFrame, *, header: bool = True, deal_out: bool = False
) -> ParsedBedLines:
    """Parse the output of ``tag_file_splits`` once, and number each file's lines without a sort.

    A task reads a split in order, so row IDs are consecutive within it, and the line counts of the
    file's preceding splits give the offset. Raw text is retained only for invalid lines.
    ``deal_out`` repartitions the lines before parsing.
    """
    split_keys = ["scanned_file", "block_start"]
    indexed_df = lines_df.withColumn("row_id", F.monotonically_increasing_id())
    parsed_df = materialise(
        parse_lines(
            spread(indexed_df, "row_id") if deal_out else indexed_df
        ).withColumn(
            "line_text", F.when(F.col("fault").isNotNull(), F.col("line_text"))
        )
    )
    file_window = Window.partitionBy("scanned_file").orderBy("block_start")
    n_preceding_lines = F.sum("n_lines").over(file_window) - F.col("n_lines")
    offsets_df = (
        parsed_df.groupBy(*split_keys)
        .agg(F.min("row_id").alias("first_id"), F.count("*").alias("n_lines"))
        .select(
            *split_keys, (n_preceding_lines + 1 - F.col("first_id")).alias("offset")
        )
        .withColumn("file_path", decode_file_name(F.col("scanned_file")))
        .withColumn(SAMPLE, bed.extract_sample_name(F.col("file_path")))
    )
    line_no = F.col("row_id") + F.col("offset")
    return ParsedBedLines(
        parsed_df.join(broadcast_if_small(offsets_df), split_keys)
        .withColumns({"line_no": line_no, "is_first": line_no == 1})
        .drop(*split_keys, "row_id", "offset"),
        header,
    )


def parse_archive(files_df: DataFrame, lines_df: DataFrame) -> ParsedBedLines:
    """Parse BED data archived as a table of files and a table of their numbered lines."""
    bed_files_df = files_df.select(
        "file_id",
        "file_path",
        bed.extract_sample_name(F.col("file_path")).alias(SAMPLE),
    ).filter(F.col(SAMPLE).isNotNull())
    first_lines_df = lines_df.groupBy("file_id").agg(F.min("line_no").alias("first_no"))
    bed_lines_df = (
        lines_df.join(
            broadcast_if_small(bed_files_df.join(first_lines_df, "file_id")), "file_id"
        )
        .withColumn("is_first", F.col("line_no") == F.col("first_no"))
        .drop("file_id", "first_no")
    )
    return ParsedBedLines(parse_lines(bed_lines_df))


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``line_text`` into call columns and add a ``fault`` error code, null if valid."""
    line = F.col("line_text")
    fields = F.col("_fields")
    error_code = (
        F.when(F.size(fields) < bed.MIN_FIELDS, "too_few_fields")
        .when(~bed.is_well_formed(line), "not_a_number")
        .when(~is_valid_call(), INVALID_CALL)
    )
    # Wrapping the split in explode stops Spark from re-evaluating it in each downstream filter.
    return (
        lines_df.withColumn("_fields", F.explode(F.array(bed.split_fields(line))))
        .withColumns(bed.parse_call_columns(fields))
        .withColumn("fault", error_code)
        .drop("_fields")
    )


def _is_parseable() -> Column:
    return F.col("fault").isNull() | (F.col("fault") == INVALID_CALL)
