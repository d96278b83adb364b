"""Impute a folder of BED files and write the results as BED files."""

from __future__ import annotations

import hashlib
import logging
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from methylmend.columns import SAMPLE
from methylmend.operators.alignment import SEX_CHROMOSOMES
from methylmend.operators.calls import filter_valid_calls
from methylmend.operators.coverage import with_coverage_excess
from methylmend.options import ImputeOptions, SearchOptions
from methylmend.plans.cohort import Cohort, load_sites, build_measurements
from methylmend.plans.modelling import ModelFolder, impute_with_search
from methylmend.plans.regions import read_exported_regions
from methylmend.runtime.files import get_path_version
from methylmend.runtime.scratch import materialise, scratch_scope
from methylmend.runtime.sizing import broadcast_if_small, create_local_dataframe
from methylmend.sources import schemas
from methylmend.sources.bed import (
    BedFile,
    describe_files,
    find_bed_files,
    read_bed_files,
)
from methylmend.sources.bed_export import list_exports, read_exports, write_bed_files
from methylmend.sources.progress import CompletionRecord, ProgressLog
from methylmend.sources.sample_table import SampleTable, find_samples_without_rows

logger = logging.getLogger(__name__)

METHODS = ("fast", "model")


@dataclass(frozen=True)
class FolderJob:
    """Configuration for a folder imputation job.

    Attributes:
        input_dir: The folder of ``.bed`` and ``.bed.gz`` files. Files whose names differ only in
            that extension belong to the same sample.
        sites: Path to the Parquet catalogue of all CpG sites.
        output_dir: The folder for the ``imputed_<sample>.bed`` files and the reports.
        names: Regular expressions, as a list or a comma-separated string. Only files whose name
            matches one of them are read.
        blacklist: Path to a Parquet table of positions to exclude.
        method: ``fast`` interpolates; ``model`` runs a regression model search for each sample.
        options: The imputation thresholds and strand merging settings.
        search: The search budgets for the ``model`` method.
        header: Whether each file's first line is a header. If not, it is parsed as data.
        excluded_chromosomes: Chromosomes to exclude, named as in the catalogue.
        compress: Write ``imputed_<sample>.bed.gz`` instead, each with a position index.
    """

    input_dir: str
    sites: str
    output_dir: str
    names: str | Sequence[str] | None = None
    blacklist: str | None = None
    method: str = "fast"
    options: ImputeOptions = ImputeOptions()
    search: SearchOptions = SearchOptions()
    header: bool = True
    excluded_chromosomes: Sequence[str] = SEX_CHROMOSOMES
    compress: bool = False

    def __post_init__(self) -> None:
        for field_name in ("input_dir", "sites", "output_dir"):
            if not getattr(self, field_name):
                raise ValueError(f"{field_name} is required")
        if self.method not in METHODS:
            raise ValueError(f"method must be one of {METHODS}, not {self.method!r}")


@dataclass(frozen=True)
class OutputFolder:
    """The output of folder jobs: BED files plus quarantine, model and progress subfolders."""

    spark: SparkSession
    path: str

    @property
    def quarantine(self) -> SampleTable:
        """The rejected input lines and their rejection reasons."""
        return SampleTable(
            self.spark, f"{self.path}/quarantine", schemas.REJECTED_LINES
        )

    @property
    def models(self) -> ModelFolder:
        return ModelFolder(self.spark, f"{self.path}/models")

    def progress(self) -> ProgressLog:
        return ProgressLog(self.spark, f"{self.path}/progress")

    def read(self, regions: DataFrame | None = None) -> DataFrame:
        """Read all imputed files, optionally filtered to ``regions``."""
        if regions is None:
            return read_exports(self.spark, self.path)
        return read_exported_regions(self.spark, self.path, regions)

    def read_completed(self) -> DataFrame:
        """Read the rows of samples logged as complete, with the ``run_no`` that wrote them."""
        sample_runs = [
            (sample, record.run_no)
            for sample, record in self.progress().completions().items()
        ]
        run_lookup = create_local_dataframe(
            self.spark, sample_runs, "sample_name string, run_no int"
        )
        return self.read().join(broadcast_if_small(run_lookup), SAMPLE)


class FolderRun:
    """A single run of a job. Nothing is written, including the run number, until ``impute`` runs."""

    def __init__(self, spark: SparkSession, job: FolderJob) -> None:
        self._spark, self._job = spark, job
        self._files: dict[str, list[BedFile]] = defaultdict(list)
        for file in find_bed_files(spark, job.input_dir, job.names):
            self._files[file.sample_name].append(file)
        self.samples = sorted(self._files)
        self.output = OutputFolder(spark, job.output_dir)
        self._progress = self.output.progress()

    def unfinished(self) -> list[str]:
        """Return the samples that are not complete.

        A sample is complete if its logged fingerprint matches the current input files, catalogue,
        blacklist and options, and its output file still has the recorded size.
        """
        completions = self._progress.completions()
        exports = list_exports(self._spark, self._job.output_dir)
        return [
            sample
            for sample in self.samples
            if sample not in completions
            or sample not in exports
            or completions[sample].fingerprint != self._fingerprint(sample)
            or completions[sample].n_bytes != exports[sample].size
        ]

    def impute(self, samples: Sequence[str]) -> None:
        """Impute ``samples`` in one plan, write their files, and then record them as complete."""
        spark, job = self._spark, self._job
        sites, run_no = self._sites, self._run_no
        files = [file for sample in samples for file in self._files[sample]]
        with scratch_scope():
            sample_names = describe_files(spark, files).select(SAMPLE)
            calls = read_calls(spark, files, self.output.quarantine, job.header)
            cohort = Cohort.from_calls(calls, sites, job.options, sample_names)
            if job.method == "model":
                result = impute_with_search(cohort, job.search, self.output.models)
            else:
                result = cohort.interpolated
            write_bed_files(result, samples, job.output_dir, job.compress)

        exports = list_exports(spark, job.output_dir)
        self._progress.record(
            run_no,
            {
                s: CompletionRecord(run_no, self._fingerprint(s), exports[s].size)
                for s in samples
            },
        )
        logger.info(
            "run %d completed %d samples in %s", run_no, len(samples), job.output_dir
        )

    @cached_property
    def _sites(self) -> DataFrame:
        job = self._job
        return load_sites(
            self._spark, job.sites, job.blacklist, job.excluded_chromosomes
        )

    @cached_property
    def _run_no(self) -> int:
        return self._progress.begin_run()

    @cached_property
    def _settings(self) -> tuple:
        job = self._job
        table_versions = [
            get_path_version(self._spark, path)
            for path in (job.sites, job.blacklist)
            if path
        ]
        excluded = sorted(job.excluded_chromosomes)
        return (
            table_versions,
            job.method,
            job.options,
            job.search,
            job.header,
            excluded,
            job.compress,
        )

    def _fingerprint(self, sample: str) -> str:
        file_metadata = [
            (file.name, file.size, file.modified_ms) for file in self._files[sample]
        ]
        return hashlib.sha256(
            repr((self._settings, file_metadata)).encode()
        ).hexdigest()


def impute_folder(
    spark: SparkSession,
    job: FolderJob,
    *,
    resume: bool = False,
    samples_per_batch: int = 1000,
) -> OutputFolder:
    """Impute the selected samples in a folder and write one BED file per sample.

    Args:
        spark: The Spark session.
        job: The job's paths and options.
        resume: Skip samples completed by an earlier run.
        samples_per_batch: Number of samples processed in one plan. Progress is recorded and scratch
            space is freed after each batch, so an interruption loses at most one batch of work.
    """
    if samples_per_batch < 1:
        raise ValueError("samples_per_batch must be positive")
    with scratch_scope():
        run = FolderRun(spark, job)
        pending = run.unfinished() if resume else run.samples
        logger.info("%d of %d samples to impute", len(pending), len(run.samples))
        for offset in range(0, len(pending), samples_per_batch):
            run.impute(pending[offset : offset + samples_per_batch])
    return run.output


def load_folder(
    spark: SparkSession,
    input_dir: str,
    store_dir: str,
    names: str | Sequence[str] | None = None,
    options: ImputeOptions = ImputeOptions(),
    header: bool = True,
) -> SampleTable:
    """Parse, merge and store a folder's calls for reuse with any catalogue or thresholds.

    Overwrites each loaded sample's rows in ``<store_dir>/samples`` and its rejected lines in
    ``<store_dir>/quarantine``. All chromosomes are stored; ``load_sites`` filters them later, when
    ``Cohort.from_prepared`` is built from the returned table. The table's files are sorted by site,
    so ``impute_regions`` and any filter on ``chr`` and ``start_pos`` benefit from data skipping.
    """
    table = SampleTable(spark, f"{store_dir}/samples", schemas.PREPARED, by_site=True)
    files = find_bed_files(spark, input_dir, names)
    samples = describe_files(spark, files).select(SAMPLE)
    with scratch_scope():
        calls = read_calls(
            spark, files, OutputFolder(spark, store_dir).quarantine, header
        )
        measurements = materialise(
            build_measurements(filter_valid_calls(calls), options)
        )
        prepared_df = with_coverage_excess(measurements, options.ceiling_quantile)
        table.replace(prepared_df, find_samples_without_rows(samples, measurements))
    return table


def read_calls(
    spark: SparkSession,
    files: Sequence[BedFile],
    quarantine: SampleTable,
    header: bool = True,
) -> DataFrame:
    """Read calls from BED files and overwrite their samples' rejected lines in ``quarantine``."""
    parsed = read_bed_files(spark, files, header)
    samples_without_rejects = find_samples_without_rows(
        describe_files(spark, files), parsed.rejected
    )
    quarantine.replace(parsed.rejected, samples_without_rejects)
    return parsed.calls
