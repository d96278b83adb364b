from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from methylmend import (
    Cohort,
    FolderJob,
    ImputeOptions,
    SearchOptions,
    cli,
    impute_folder,
    load_folder,
    load_sites,
)
from methylmend.columns import RESULT_COLUMNS
from methylmend.plans import folder
from tests.support import assert_same_rows, bed_line, rows, site_calls, write_bed


def two_trusted_sites(base_percent: float) -> list[tuple]:
    """Return calls for trusted sites at 0 and 40, plus an outlier to set the coverage ceiling."""
    levels = [(0, 10, base_percent), (40, 10, base_percent + 40), (5000, 99, 0.0)]
    return [call for level in levels for call in site_calls("", "chr1", *level)]


def snapshot_mtimes(output_dir: str) -> dict[str, int]:
    return {str(path): path.stat().st_mtime_ns for path in Path(output_dir).rglob("*")}


@pytest.fixture
def job(tmp_path) -> FolderJob:
    starts = list(range(0, 2000, 10))
    catalogue = {
        "chr": ["1"] * len(starts),
        "start": starts,
        "end": [s + 2 for s in starts],
    }
    pq.write_table(pa.table(catalogue), tmp_path / "sites.parquet")
    pq.write_table(
        pa.table({"chr": ["1"], "start": [30]}), tmp_path / "blacklist.parquet"
    )
    write_bed(
        tmp_path / "in/a.bed",
        [*two_trusted_sites(0.0), ("", "chr1", 7, 9, "+", 1, 1.0)],
    )
    write_bed(tmp_path / "in/b.bed", two_trusted_sites(10.0)[::2])
    write_bed(tmp_path / "in/b.bed.gz", two_trusted_sites(10.0)[1::2])
    (tmp_path / "in/c.bed").touch()
    return FolderJob(
        input_dir=str(tmp_path / "in"),
        sites=str(tmp_path / "sites.parquet"),
        output_dir=str(tmp_path / "out"),
        blacklist=str(tmp_path / "blacklist.parquet"),
    )


def test_cli_writes_one_file_per_sample(spark, job):
    for i in range(11):
        write_bed(Path(job.input_dir, f"more{i}.bed"), two_trusted_sites(i))
    cli.main([job.input_dir, job.sites, job.output_dir, "--blacklist", job.blacklist])

    assert len(list(Path(job.output_dir).glob("imputed_*.bed"))) == 14
    assert Path(job.output_dir, "imputed_b.bed").read_text().splitlines() == [
        "chr\tstart\tend\tstrand\tsample\tmethylation\ttotal_coverage",
        "1\t0\t2\t+/-\tb\t10.0\t20",
        "1\t10\t12\t\timputed\t20.0\t",
        "1\t20\t22\t\timputed\t30.0\t",
        "1\t40\t42\t+/-\tb\t50.0\t20",
    ]
    assert len(Path(job.output_dir, "imputed_c.bed").read_text().splitlines()) == 1
    quarantine = folder.OutputFolder(spark, job.output_dir).quarantine.read()
    assert rows(quarantine, "file_path", "line_no", "reason") == [
        ("a.bed", 8, "invalid_call")
    ]


def test_compressed_run_supports_region_queries_and_resume(spark, frame, job):
    cli.main([job.input_dir, job.sites, job.output_dir, "--compress"])
    suffixes = [
        file.suffix for file in sorted(Path(job.output_dir).glob("imputed_*.bed.gz*"))
    ]
    assert suffixes == [".gz", ".csi", ".idx"] * 3

    before = snapshot_mtimes(job.output_dir)
    output = impute_folder(
        spark, replace(job, blacklist=None, compress=True), resume=True
    )
    assert snapshot_mtimes(job.output_dir) == before
    actual = output.read(
        frame([("1", 10, 20)], "chr string, start_pos long, end_pos long")
    )
    assert rows(actual, "sample_name", "start_pos", "methylation") == [
        ("a", 10, 10),
        ("b", 10, 20),
    ]


def test_cli_parses_all_options():
    arguments = (
        "in sites out --names a,b --blacklist bad --method model --resume --min-cov 5 "
        "--max-distance 0 --no-collapse --keep-single-strand --max-runtime-secs 9 --max-models 2 "
        "--no-header --exclude-chromosomes Y,MT"
    )
    options = ImputeOptions(5, 0, False, True)
    search = SearchOptions(9, 2)
    expected = FolderJob("in", "sites", "out", "a,b", "bad", "model", options, search)
    expected = replace(expected, header=False, excluded_chromosomes=("Y", "MT"))
    assert cli.parse_job(arguments.split()) == (expected, True)


@pytest.mark.parametrize("missing", ["input_dir", "sites", "output_dir", "method"])
def test_job_requires_paths_and_a_valid_method(job, missing):
    with pytest.raises(ValueError, match=missing):
        replace(job, **{missing: None})


def test_headerless_file_keeps_first_call_and_chr_x_can_be_imputed(spark, job):
    catalogue = {"chr": ["X"] * 3, "start": [0, 10, 40], "end": [2, 12, 42]}
    pq.write_table(pa.table(catalogue), job.sites)
    first, *rest = [("", "chrX", *call[2:]) for call in two_trusted_sites(0.0)]
    write_bed(Path(job.input_dir, "x.bed"), rest, header=bed_line(*first[1:]))
    job = replace(job, names="^x", header=False, excluded_chromosomes=())
    output = impute_folder(spark, job)
    assert rows(output.read(), "start_pos", "methylation") == [
        (0, 0),
        (10, 10),
        (40, 40),
    ]
    assert output.quarantine.read().isEmpty()
    assert folder.FolderRun(spark, replace(job, header=True)).unfinished() == ["x"]


def test_unselected_files_are_not_read(spark, job):
    # Deliberately invalid gzip file: reading it would fail the job.
    Path(job.input_dir, "broken.bed.gz").write_text("not compressed")
    output = impute_folder(spark, replace(job, names=r"^a\."))
    assert rows(output.read().select("sample_name").distinct()) == [("a",)]
    with pytest.raises(FileNotFoundError):
        impute_folder(spark, replace(job, names="absent"))


def test_resumes_interrupted_run(spark, job, monkeypatch):
    original_write = folder.write_bed_files

    def fail_after_writing_b(result, samples, output_dir, compress):
        original_write(result, samples, output_dir, compress)
        if samples == ["b"]:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folder, "write_bed_files", fail_after_writing_b)
        impute_folder(spark, job, samples_per_batch=1)
    completed_file = Path(job.output_dir, "imputed_a.bed")
    written_at = completed_file.stat().st_mtime_ns

    output = impute_folder(spark, job, resume=True)
    counts_by_run = output.read_completed().groupBy("sample_name", "run_no").count()
    assert rows(counts_by_run) == [("a", 1, 4), ("b", 2, 4)]
    assert completed_file.stat().st_mtime_ns == written_at

    before = snapshot_mtimes(job.output_dir)
    impute_folder(spark, job, resume=True)
    assert snapshot_mtimes(job.output_dir) == before

    reconfigured_job = replace(job, options=ImputeOptions(min_cov=5))
    assert folder.FolderRun(spark, reconfigured_job).unfinished() == ["a", "b", "c"]
    completed_file.write_text(completed_file.read_text()[:-9])
    write_bed(Path(job.input_dir, "c.bed.gz"), [])
    equivalent_path_job = replace(job, sites=job.sites.replace("/sites", "/./sites"))
    assert folder.FolderRun(spark, equivalent_path_job).unfinished() == ["a", "c"]
    pq.write_table(pa.table({"chr": ["1"], "start": [20]}), job.blacklist)
    assert folder.FolderRun(spark, job).unfinished() == ["a", "b", "c"]


def test_model_mode_reports_search_results(spark, job):
    calls = [
        call
        for start in range(0, 2000, 20)
        for call in site_calls("", "chr1", start, 10 + start // 20, start / 20)
    ]
    write_bed(Path(job.input_dir, "deep.bed"), calls)
    output = impute_folder(
        spark, replace(job, method="model", search=SearchOptions(max_models=3))
    )

    assert rows(output.models.training_sizes.read(), "sample_name", "has_model") == [
        ("a", False),
        ("b", False),
        ("c", False),
        ("deep", True),
    ]
    families = rows(output.models.leaderboard.read(), "family")
    assert families == [("boosted",), ("ensemble",), ("forest",), ("linear",)]
    result = output.read().toPandas()
    predicted = result[result.sample_label == "imputed"]
    assert len(result) == 4 * 199
    assert set(predicted.sample_name) == {"deep"}
    assert predicted.methylation.to_numpy() == pytest.approx(
        predicted.start_pos.to_numpy() / 20
    )


def test_loaded_data_can_be_imputed_and_is_overwritten_per_sample(spark, job, tmp_path):
    store = str(tmp_path / "store")
    prepared = load_folder(spark, job.input_dir, store).read()
    cohort = Cohort(prepared, load_sites(spark, job.sites, job.blacklist), prepared)
    assert_same_rows(
        cohort.interpolated.select(*RESULT_COLUMNS), impute_folder(spark, job).read()
    )

    write_bed(tmp_path / "later/a.bed", [])
    write_bed(tmp_path / "later/d.bed", site_calls("", "chr1", 0, 4, 1.0))
    reloaded = load_folder(spark, str(tmp_path / "later"), store).read()
    assert rows(reloaded.groupBy("sample_name").count()) == [("b", 3), ("d", 1)]
    assert folder.OutputFolder(spark, store).quarantine.read().isEmpty()
