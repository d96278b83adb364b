from __future__ import annotations

from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from methylmend.columns import RESULT_COLUMNS
from methylmend.sources import bed, schemas, text_files
from methylmend.sources.bed import find_bed_files, read_bed_files
from methylmend.sources.bed_export import (
    read_exports,
    summarise_exports,
    write_bed_files,
)
from methylmend.sources.parquet import read_catalogue
from tests.support import assert_same_rows, bed_line, rows, site_calls, write_bed

HEADER = "chr\tstart\tend\tstrand\tsample\tmethylation\ttotal_coverage"


def read(spark, folder):
    return read_bed_files(spark, find_bed_files(spark, str(folder)))


def test_finds_only_top_level_bed_files(spark, tmp_path):
    expected = {"a b.bed": "a b", "embed1.bed": "embed1", "v.bed.v2.bed.gz": "v.bed.v2"}
    ignored = [
        "x.bedgraph",
        "x.bed.tmp",
        "X.BED",
        ".hidden.bed",
        "old/a.bed",
        "dir.bed/a.bed",
    ]
    for name in [*expected, *ignored]:
        write_bed(tmp_path / name, [])
    assert {
        f.name: f.sample_name for f in find_bed_files(spark, str(tmp_path))
    } == expected
    assert [f.name for f in find_bed_files(spark, str(tmp_path), "mb.d,1,^z")] == [
        "embed1.bed"
    ]
    with pytest.raises(FileNotFoundError, match="nothing"):
        find_bed_files(spark, str(tmp_path), ["nothing"])
    with pytest.raises(FileNotFoundError):
        find_bed_files(spark, str(tmp_path / "absent"))


def test_every_line_is_parsed_or_rejected_with_a_reason(spark, tmp_path):
    valid_line = bed_line("chr1", 5, 6, "+", 9, "33.5")
    # Synthetic lines, deliberately corrupted for this test.
    lines = [
        (valid_line, "data_as_header"),
        (valid_line + '\t"extra\tfields', None),
        (bed_line("chr1", 5, 6, None, None, None), None),
        ("", "too_few_fields"),
        (valid_line.replace("\t", " "), "too_few_fields"),
        (bed_line("chr1", "1.2e+04", 6, "+", 9, 1), "not_a_number"),
        (bed_line("chr1", 5, 6, "+", " 9", 1), "not_a_number"),
        (bed_line("chr1", 5, 6, "+", "9" * 19, 1), "not_a_number"),
        (bed_line("chr1", 5, 6, "+", 9, "33."), "not_a_number"),
        (bed_line("chr1", 5, 6, "+", 9, "nan"), "not_a_number"),
        (bed_line("chr1", 5, 6, "+", 9, 255), "invalid_call"),
    ]
    (tmp_path / "s.bed").write_bytes("\r\n".join(text for text, _ in lines).encode())
    parsed = read(spark, tmp_path)
    assert rows(parsed.rejected, "line_no", "reason") == [
        (line_no, reason) for line_no, (_, reason) in enumerate(lines, 1) if reason
    ]
    assert rows(parsed.calls, "strand", "coverage", "percent_methylated") == [
        (None, None, None),
        ("+", 9, 33.5),
        ("+", 9, 255),
    ]


def test_file_split_across_tasks_skips_only_its_first_line(spark, tmp_path, conf):
    conf("spark.sql.files.maxPartitionBytes", "2000")
    conf("spark.sql.files.openCostInBytes", "10")
    calls = [
        ("s", "1", n, n + 1, "+", -1 if n % 50 == 0 else 1, 1.0) for n in range(2, 400)
    ]
    write_bed(tmp_path / "s.bed", calls, header="")
    write_bed(tmp_path / "t.bed", calls[:3], header=bed_line("1", 1, 2, "+", 1, 1))
    parsed = read(spark, tmp_path)
    assert rows(parsed.calls.drop("file_path")) == calls + [
        ("t", *c[1:]) for c in calls[:3]
    ]
    assert rows(parsed.rejected, "file_path", "line_no") == [
        *(("s.bed", n) for n in range(50, 400, 50)),
        ("t.bed", 1),
    ]


def test_large_gzip_file_is_parsed_in_parallel(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(bed, "LARGE_GZIP_BYTES", 0)
    calls = [
        ("s", "1", n, n + 1, "+", -1 if n == 77 else 1, 1.0) for n in range(2, 200)
    ]
    write_bed(tmp_path / "s.bed.gz", calls)
    parsed = read(spark, tmp_path)
    assert len(parsed.lines.inputFiles()) > 1
    assert rows(parsed.calls.drop("file_path")) == calls
    assert rows(parsed.rejected, "line_no") == [(77,)]


def test_reads_paths_with_special_characters(spark, tmp_path):
    samples = ["_first", "a+b c%20", "star*", "[1]{2}", "12:30", "Größe"]
    folder = tmp_path / "in [put]"
    for sample in samples:
        write_bed(folder / f"{sample}.bed.gz", site_calls(sample, "1", 0, 1, 1.0)[:1])
    assert rows(read(spark, folder).calls, "sample_name") == [
        (s,) for s in sorted(samples)
    ]


def test_export_round_trip_is_exact_and_sorted(spark, tmp_path, conf):
    conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    samples = ["deep", "a+b: c%20"]
    row_id = F.col("id")
    result = spark.range(3000).select(
        F.when(row_id % 10 > 0, samples[0]).otherwise(samples[1]).alias("sample_name"),
        (row_id % 3 * 5).cast("string").alias("chr"),
        (row_id * 7919 % 3000 * 10**7).alias("start_pos"),
        F.nullif(row_id % 7, F.lit(0)).alias("end_pos"),
        F.when(row_id % 2 == 0, "+/-").alias("strand"),
        F.lit('"odd" label ').alias("sample_label"),
        F.when(row_id > 0, 1 / F.pow(row_id, 2)).alias("methylation"),
        row_id.alias("total_coverage"),
    )
    write_bed_files(result, samples, str(tmp_path))
    assert_same_rows(read_exports(spark, str(tmp_path)), result)
    assert rows(read_exports(spark, str(tmp_path)), "methylation") == rows(
        result, "methylation"
    )

    header, *lines = (tmp_path / "imputed_deep.bed").read_text().splitlines()
    sites = [(line.split("\t")[0], int(line.split("\t")[1])) for line in lines]
    assert header == HEADER
    assert sites == sorted(sites)


def test_second_export_overwrites_only_its_own_files(spark, frame, tmp_path):
    result = frame(
        [
            (s, "1", 0, 2, None, label, 5.0, None, False)
            for s, label in ("aa", "bb", "cc")
        ],
        schemas.RESULT,
    ).select(*RESULT_COLUMNS)
    write_bed_files(result, ["a", "b", "c"], str(tmp_path))
    changed = result.filter("sample_name = 'a'").withColumn(
        "sample_label", F.lit("imputed")
    )
    write_bed_files(changed, ["a", "b"], str(tmp_path))
    assert rows(summarise_exports(spark, str(tmp_path))) == [
        ("imputed_a.bed", None, 1, 1, 1, 5.0),
        ("imputed_b.bed", None, 0, 0, 0, None),
        ("imputed_c.bed", "c", 1, 0, 1, 5.0),
    ]
    assert len(list(tmp_path.iterdir())) == 3


def test_rejects_path_traversal_in_sample_name(frame, tmp_path):
    with pytest.raises(ValueError, match="file name"):
        write_bed_files(frame([], schemas.RESULT), ["/../other"], str(tmp_path))


def test_catalogue_is_read_by_column_name(spark, frame, tmp_path):
    path = str(tmp_path / "sites")
    frame(
        [(12, "note", 10, 1)], "`end` int, extra string, start int, chr int"
    ).write.parquet(path)
    assert rows(read_catalogue(spark, path)) == [("1", 10, 12)]

    frame([("1", 10)], "chr string, start int").write.parquet(path + "_short")
    with pytest.raises(AnalysisException, match="end_pos"):
        read_catalogue(spark, path + "_short")


@pytest.mark.parametrize("fault", [{"location": "file:/not/shared"}, {"size": 1}])
def test_export_fails_on_missing_part_file_or_size_mismatch(
    frame, tmp_path, monkeypatch, fault
):
    original = text_files._parts_in_order
    monkeypatch.setattr(
        text_files,
        "_parts_in_order",
        lambda folder: [replace(p, **fault) for p in original(folder)],
    )
    result = frame([("s", "1", 0, 2, "+/-", "s", 1.0, 10, False)], schemas.RESULT)
    with pytest.raises(Py4JJavaError, match="/not/shared|instead of 1"):
        write_bed_files(result, ["s"], str(tmp_path))
    assert not list(tmp_path.iterdir())
