"""Table I/O for a study directory, which stores each input as ``<table>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from methylmend.columns import RESULT_COLUMNS, SAMPLE
from methylmend.operators.calls import filter_valid_calls
from methylmend.operators.strands import merge_strands
from methylmend.options import ImputeOptions
from methylmend.plans.cohort import Cohort, load_sites
from methylmend.runtime.files import escape_glob
from methylmend.runtime.scratch import scratch_path
from methylmend.sources import schemas
from methylmend.sources.parquet import read_blacklist, read_catalogue, read_table
from methylmend.sources.sample_table import SampleTable, filter_by_selection


@dataclass(frozen=True)
class Study:
    spark: SparkSession
    data_dir: str

    def path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    def table(self, name: str, schema: str) -> DataFrame:
        return read_table(self.spark, self.path(name), schema)

    def calls(self) -> DataFrame:
        return self.table("strand_calls", schemas.CALLS)

    def revisions(self) -> DataFrame:
        return self.table("call_revisions", schemas.REVISIONS)

    def catalogue(self) -> DataFrame:
        return read_catalogue(self.spark, self.path("cpg_sites"))

    def blacklist(self) -> DataFrame:
        return read_blacklist(self.spark, self.path("blacklist_sites"))

    def regions(self) -> DataFrame:
        return self.table("genome_regions", schemas.REGIONS)

    def sample_sheet(self) -> DataFrame:
        return self.table("sample_sheet", schemas.SAMPLE_SHEET)

    def delivered_files(self) -> DataFrame:
        return self.table("bed_files", schemas.DELIVERED_FILES)

    def delivered_lines(self) -> DataFrame:
        return self.table("bed_lines", schemas.DELIVERED_LINES)

    def merged(self) -> DataFrame:
        return merge_strands(filter_valid_calls(self.calls()))

    def sites(self, use_blacklist: bool = True) -> DataFrame:
        blacklist_path = self.path("blacklist_sites") if use_blacklist else None
        return load_sites(self.spark, self.path("cpg_sites"), blacklist_path)

    def cohort(
        self,
        options: ImputeOptions = ImputeOptions(),
        *,
        use_blacklist: bool = True,
        only: DataFrame | None = None,
    ) -> Cohort:
        """Build a cohort from all samples, or from those listed in ``only`` if provided."""
        calls = (
            self.calls()
            if only is None
            else filter_by_selection(self.calls(), only.select(SAMPLE))
        )
        return Cohort.from_calls(calls, partial(self.sites, use_blacklist), options)

    def capture_cohort(self) -> Cohort:
        """Build a cohort from stored prepared samples, using capture kit sites and thresholds."""
        sites = load_sites(
            self.spark, self.path("capture_sites"), self.path("blacklist_sites")
        )
        prepared = self.table("prepared_samples", schemas.PREPARED)
        return Cohort.from_prepared(
            prepared, sites, ImputeOptions(min_cov=8, max_distance=500)
        )


@dataclass(frozen=True)
class Output:
    """Output location for a job's tables: ``folder`` if set, otherwise scratch space."""

    spark: SparkSession
    folder: str | None = None

    def path(self, name: str) -> str:
        return (
            f"{self.folder}/{name}" if self.folder else scratch_path(self.spark, name)
        )

    def table(self, name: str, schema: str, by_site: bool = False) -> SampleTable:
        return SampleTable(self.spark, self.path(name), schema, by_site=by_site)

    def store(
        self, df: DataFrame, name: str, schema: str, by_site: bool = False
    ) -> SampleTable:
        """Write a new table partitioned by sample."""
        table = self.table(name, schema, by_site)
        if table.exists():
            raise FileExistsError(f"{table.path} exists already")
        table.append(df)
        return table

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write a new unpartitioned Parquet table and read it back."""
        path = self.path(name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(escape_glob(path))

    def publish(self, result: DataFrame) -> DataFrame:
        """Write an imputed cohort to the ``imputed`` table and read it back."""
        return (
            self.store(result, "imputed", schemas.RESULT).read().select(*RESULT_COLUMNS)
        )
