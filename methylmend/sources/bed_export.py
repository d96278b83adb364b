"""Export results as one tab-separated ``imputed_<sample>.bed`` per sample, and read them back."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from methylmend.columns import IMPUTED_LABEL, RESULT_COLUMNS, SAMPLE, SITE_KEY
from methylmend.operators.numbering import with_row_index
from methylmend.runtime.files import FileInfo, Folder, url_encode_file_name
from methylmend.runtime.sizing import (
    broadcast_if_small,
    create_local_dataframe,
    prepare_lookup_with_count,
)
from methylmend.sources import bgzf
from methylmend.sources.indexed_text import write_indexed_files
from methylmend.sources.text_files import (
    PROGRESS,
    readable_name,
    ensure_readable_paths,
    write_text_files,
)

# Exported fields as (header name, result column, data type).
EXPORT_FIELDS = [
    ("chr", "chr", "string"),
    ("start", "start_pos", "bigint"),
    ("end", "end_pos", "bigint"),
    ("strand", "strand", "string"),
    ("sample", "sample_label", "string"),
    ("methylation", "methylation", "double"),
    ("total_coverage", "total_coverage", "bigint"),
]
_EXPORT_NAME = r"imputed_(.*)\.bed(?:\.gz)?"
_EXPORT_SCHEMA = ", ".join(
    f"`{header}` {data_type}" for header, _, data_type in EXPORT_FIELDS
)
_HEADER = "\t".join(header for header, _, _ in EXPORT_FIELDS)
_TAB_SEPARATED = {"sep": "\t", "quote": "", "mode": "FAILFAST"}
_RANGE_BITS = 20

MAX_FILES_PER_FOLDER = 1_000_000


def export_name(sample: str, compress: bool = False) -> str:
    """Return the export file name for a sample."""
    if re.search(r"[/\t\r\n\0]", sample):
        raise ValueError(
            f"sample name {sample!r} cannot stand in a file name or a BED field"
        )
    return f"imputed_{sample}.bed" + (".gz" if compress else "")


def write_bed_files(
    result_df: DataFrame,
    samples: Sequence[str],
    output_dir: str,
    compress: bool = False,
) -> None:
    """Write one file for each of ``samples``, sorted by site, overwriting any existing file.

    Values are not rounded and nulls are written as empty fields. A sample with no rows gets a
    header-only file. With ``compress``, files are BGZF-compressed and indexed for region queries.
    """
    fields = [
        F.coalesce(F.col(name).cast("string"), F.lit(""))
        for _, name, _ in EXPORT_FIELDS
    ]
    write = (
        write_indexed_files if compress else partial(write_text_files, order=SITE_KEY)
    )
    write(
        result_df,
        output_dir,
        key=SAMPLE,
        names={sample: export_name(sample, compress) for sample in samples},
        line=F.concat_ws("\t", *fields),
        header=_HEADER,
    )


def export_samples(
    result_df: DataFrame,
    samples: DataFrame,
    output_dir: str,
    compress: bool = False,
    sites: DataFrame | None = None,
) -> None:
    """Export every distinct sample in the ``samples`` DataFrame using ``write_bed_files``.

    If ``sites`` covering the result are provided, the result is computed once instead of twice.
    """
    if sites is not None:
        result_df = with_progress(result_df, sites)
    sample_rows = (
        samples.select(SAMPLE).distinct().limit(MAX_FILES_PER_FOLDER + 1).collect()
    )
    if len(sample_rows) > MAX_FILES_PER_FOLDER:
        raise ValueError(
            f"over {MAX_FILES_PER_FOLDER} samples; export them to several folders"
        )
    write_bed_files(
        result_df, [row[SAMPLE] for row in sample_rows], output_dir, compress
    )


def with_progress(result_df: DataFrame, sites: DataFrame) -> DataFrame:
    """Add ``PROGRESS``: the fraction of the catalogue's genomic bins preceding the row's bin."""
    bin_id = F.shiftright("start_pos", _RANGE_BITS)
    join_keys = ["chr", "_stretch"]
    bins_df = sites.withColumn("_stretch", bin_id).select(*join_keys).distinct()
    bin_index_df, n_bins = prepare_lookup_with_count(
        with_row_index(bins_df, join_keys, PROGRESS)
    )
    unmatched_error = F.raise_error("a row to export lies outside the given sites")
    progress = F.coalesce(F.col(PROGRESS) / max(n_bins, 1), unmatched_error).alias(
        PROGRESS
    )
    indexed_df = result_df.withColumn("_stretch", bin_id).join(
        bin_index_df, join_keys, "left"
    )
    return indexed_df.select(*result_df.columns, progress)


def list_exports(spark: SparkSession, output_dir: str) -> dict[str, FileInfo]:
    """Map each sample to its export file, using the newer if both plain and compressed exist."""
    return {
        match[1]: file
        for file in sorted(
            Folder(spark, output_dir).files(), key=lambda file: file.modified_ms
        )
        if (match := re.fullmatch(_EXPORT_NAME, file.name))
    }


def read_exports(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all export files in a folder, deriving the sample from the file name."""
    return read_export_files(spark, list_exports(spark, output_dir))


def read_export_files(
    spark: SparkSession, exports: Mapping[str, FileInfo]
) -> DataFrame:
    """Read a subset of the export files returned by ``list_exports``."""
    bgzf_files = {
        s: file for s, file in exports.items() if bgzf.is_worth_splitting(spark, file)
    }
    other_files = {
        sample: file for sample, file in exports.items() if sample not in bgzf_files
    }
    paths = ensure_readable_paths(spark, other_files.values())
    listing = [
        (s, url_encode_file_name(spark, readable_name(file.name)))
        for s, file in other_files.items()
    ]
    samples_df = create_local_dataframe(
        spark, listing, "sample_name string, scanned_file string"
    )
    result_df = _to_result_schema(
        spark.read.csv(
            paths, _EXPORT_SCHEMA, header=True, enforceSchema=False, **_TAB_SEPARATED
        )
        .withColumn("scanned_file", F.col("_metadata.file_name"))
        .join(broadcast_if_small(samples_df), "scanned_file")
    )
    if not bgzf_files:
        return result_df
    lines_df = (
        bgzf.read_in_splits(spark, bgzf_files).drop("block_start").toDF(SAMPLE, "line")
    )
    return result_df.unionByName(
        parse_export_lines(lines_df.filter(F.col("line") != _HEADER))
    )


def parse_export_lines(lines_df: DataFrame) -> DataFrame:
    """Parse rows of sample name and exported ``line`` into the result schema."""
    fields = F.from_csv("line", _EXPORT_SCHEMA, _TAB_SEPARATED).alias("fields")
    return _to_result_schema(lines_df.select(SAMPLE, fields).select(SAMPLE, "fields.*"))


def _to_result_schema(export_df: DataFrame) -> DataFrame:
    return (
        export_df.withColumnsRenamed(
            {header: name for header, name, _ in EXPORT_FIELDS}
        )
        # Empty fields are read as null. Restore empty strings where the result cannot be null.
        .fillna({"chr": ""})
        .withColumn(
            "sample_label",
            F.coalesce("sample_label", F.when(F.isnotnull("strand"), "")),
        )
        .select(*RESULT_COLUMNS)
    )


def recover_names(result_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each sample's ``recovered_name``: the label on its measured rows, or null if none."""
    label = F.col("sample_label")
    return result_df.groupBy(SAMPLE).agg(
        F.min(F.when(label != IMPUTED_LABEL, label)).alias("recovered_name"),
        *aggregates,
    )


def summarise_exports(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the export files and compute summary statistics for each."""
    label_stats_df = (
        read_exports(spark, output_dir)
        .groupBy(SAMPLE, "sample_label")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("sample_label") == IMPUTED_LABEL).alias("n_imputed"),
            F.count_if(F.col("total_coverage").isNull()).alias("n_unmeasured"),
            F.count("methylation").alias("n_values"),
            F.sum("methylation").alias("total"),
        )
    )
    count_columns = ["n_rows", "n_imputed", "n_unmeasured"]
    sample_stats_df = recover_names(
        label_stats_df,
        *[F.sum(name).alias(name) for name in count_columns],
        F.try_divide(F.sum("total"), F.sum("n_values")).alias("mean_methylation"),
    )
    listing = [
        (sample, file.name) for sample, file in list_exports(spark, output_dir).items()
    ]
    files_df = create_local_dataframe(
        spark, listing, "sample_name string, file_name string"
    )
    return (
        files_df.join(sample_stats_df, SAMPLE, "left")
        .fillna(0, count_columns)
        .drop(SAMPLE)
    )
