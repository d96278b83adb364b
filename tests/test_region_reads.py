"""Test tables sorted by site and the jobs that scan only selected genomic ranges of them."""

from __future__ import annotations

import random
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from methylmend import Cohort, ImputeOptions, impute_regions, load_folder
from methylmend.plans.revised import RevisedImputation
from methylmend.plans.updates import CallStore
from methylmend.sources import schemas, stretches
from methylmend.sources.sample_table import SampleTable
from methylmend.sources.stretches import (
    covering_filter,
    compute_covering_ranges,
    read_covering,
)
from tests.support import (
    assert_same_rows,
    make_revision,
    rows,
    count_scanned_rows,
    site_calls,
    write_bed,
)

N_SITES = 60_000


@pytest.fixture(scope="module")
def calls() -> list[tuple]:
    """Return one sample's calls, with sites 100 bp apart on three chromosomes, in random order."""
    rng = random.Random(0)
    return [
        call
        for n in rng.sample(range(N_SITES), N_SITES)
        for call in site_calls(
            "s", str(n % 3), n // 3 * 100, rng.randrange(1, 15), n % 101.0
        )
    ]


@pytest.fixture(scope="module")
def sites(spark):
    return spark.range(2 * N_SITES).selectExpr(
        "string(id % 3) AS chr",
        "id div 3 * 50 AS start_pos",
        "id div 3 * 50 + 2 AS end_pos",
    )


@pytest.fixture(scope="module")
def stored(spark, calls, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("store")
    write_bed(store_dir / "in/s.bed", calls)
    write_bed(store_dir / "in/t.bed", calls[:200])
    return load_folder(spark, str(store_dir / "in"), str(store_dir))


def test_sample_files_hold_sorted_non_overlapping_ranges(stored):
    tables = [
        pq.read_table(file)
        for file in Path(stored.path).glob("sample_name=s/*.parquet")
    ]
    sites_by_file = sorted(
        [*zip(t["chr"].to_pylist(), t["start_pos"].to_pylist())] for t in tables
    )
    all_sites = [site for file_sites in sites_by_file for site in file_sites]
    assert len(sites_by_file) > 1 and len(all_sites) == N_SITES
    assert all(previous < current for previous, current in pairwise(all_sites))


def test_range_filter_scans_small_fraction_of_rows(stored, frame, conf):
    conf("spark.sql.adaptive.enabled", "false")
    range_filter = covering_filter(frame([("1", 900_000, 905_000)], schemas.CATALOGUE))
    actual_df = stored.read(frame(["s"], "sample_name string")).filter(range_filter)
    assert rows(actual_df, "chr", "start_pos") == [
        ("1", pos) for pos in range(900_000, 905_000, 100)
    ]
    assert 50 <= count_scanned_rows(actual_df, "methylation") < N_SITES / 8


@pytest.mark.parametrize("max_distance", [250, 0])
def test_region_imputation_matches_full_sample_imputation(
    stored, sites, frame, conf, max_distance
):
    conf("spark.sql.adaptive.enabled", "false")
    regions = [("1", 900_050, 903_050), ("1", 901_000, 901_001), ("2", -9, 751)]
    regions.append(("9", 0, 2**63 - 1))
    regions_df = frame(
        [*regions, ("0", 70, 70), (None, 0, 99), ("0", None, 99)], schemas.CATALOGUE
    )
    options = ImputeOptions(max_distance=max_distance)
    actual_df = impute_regions(stored.read(), sites, regions_df, options)

    predicates = [
        f"chr = '{chrom}' AND start_pos >= {start} AND start_pos < {end}"
        for chrom, start, end in regions
    ]
    full_df = Cohort.from_prepared(stored.read(), sites, options).interpolated
    assert_same_rows(actual_df, full_df.filter(" OR ".join(predicates)))
    assert actual_df.filter("imputed").count() > 30
    if max_distance:
        assert 0 < count_scanned_rows(actual_df, "coverage_excess") < N_SITES / 6


def test_incremental_refresh_scans_small_fraction_of_large_sample(
    spark, calls, sites, frame, conf, tmp_path
):
    store = CallStore(spark, str(tmp_path / "calls"))
    store.load(frame(calls, schemas.CALLS))
    results = RevisedImputation(store, sites, str(tmp_path / "results"))
    results.rebuild()
    store.merge(
        frame([make_revision(1, "s", 1_000_000, day=1, coverage=11)], schemas.REVISIONS)
    )

    conf("spark.sql.adaptive.enabled", "false")
    n_scanned = {"percent_methylated": 0, "sample_label": 0}
    original_write = DataFrameWriter.parquet

    def count_and_write(writer, *args, **kwargs):
        if any(str(tmp_path) in file for file in writer._df.inputFiles()):
            for column in n_scanned:
                n_scanned[column] += count_scanned_rows(writer._df, column)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", count_and_write)
        changes_df = results.changes_of(results.refresh())
    assert 1 < changes_df.count() < 40
    assert all(0 < n < 2 * N_SITES / 8 for n in n_scanned.values()), n_scanned
    assert_same_rows(results.read(), store.cohort(sites).interpolated)


@pytest.mark.parametrize("max_listed_bins", [20_000, 40])
def test_regions_are_merged_into_bounded_number_of_ranges(
    frame, monkeypatch, max_listed_bins
):
    monkeypatch.setattr(stretches, "MAX_STRETCHES", 6)
    monkeypatch.setattr(stretches, "MAX_LISTED_BINS", max_listed_bins)
    clusters = [(chrom, start) for chrom in "12" for start in (0, 10**9, 3 * 10**9)]
    regions = [
        (chrom, pos + n * 5000, pos + n * 5000 + 99)
        for chrom, pos in clusters
        for n in range(200)
    ]
    ranges = compute_covering_ranges(frame(regions, schemas.CATALOGUE))
    assert ranges == [(chrom, start, start + 995_099) for chrom, start in clusters]

    scattered_df = frame([(str(chrom), 0, 1) for chrom in range(7)], schemas.CATALOGUE)
    assert scattered_df.filter(covering_filter(scattered_df)).count() == 7
    assert scattered_df.filter(covering_filter(scattered_df.limit(0))).count() == 0


def test_sparse_panel_read_scans_small_fraction_of_rows(spark, frame, conf, tmp_path):
    n_sites = 2_000_000
    schema = "sample_name string, chr string, start_pos long, reads long"
    table = SampleTable(spark, str(tmp_path / "deep"), schema, by_site=True)
    sites_df = spark.range(n_sites).selectExpr(
        "'s'", "string(id % 2)", "id * 100", "id"
    )
    table.append(sites_df.toDF(*table.columns))
    target_ids = [
        n * 10_001 + random.Random(n).randrange(0, 2000, 2) for n in range(190)
    ]
    panel_df = frame(
        [(str(n % 2), n * 100, n * 100 + 1) for n in target_ids], schemas.CATALOGUE
    )

    conf("spark.sql.adaptive.enabled", "false")
    actual_df = read_covering(table.read(), panel_df)
    assert rows(actual_df, "reads") == [(n,) for n in target_ids]
    assert count_scanned_rows(actual_df, "reads") < n_sites / 5
    assert table.read().filter(covering_filter(panel_df)).count() > n_sites / 2


def test_multi_region_scans_do_not_drop_or_duplicate_rows(spark, frame, monkeypatch):
    monkeypatch.setattr(stretches, "MAX_STRETCHES", 2)
    monkeypatch.setattr(stretches, "MAX_SCANS", 3)
    sites_df = spark.range(700).selectExpr(
        "string(id % 7) AS chr", "id * 100000 AS start_pos"
    )
    regions = [
        (chrom, pos, pos + 2 * 10**6)
        for chrom in "012"
        for pos in (0, 10**6, 10**7, 5 * 10**7)
    ]
    actual = rows(read_covering(sites_df, frame(regions, schemas.CATALOGUE)))
    sites_in_regions = {
        (chrom, pos)
        for chrom, pos in rows(sites_df)
        for region_chrom, start, end in regions
        if chrom == region_chrom and start <= pos < end
    }
    assert sites_in_regions <= set(actual) and len(set(actual)) == len(actual) < 70

    all_chroms_df = frame([(str(chrom), 0, 1) for chrom in range(7)], schemas.CATALOGUE)
    assert read_covering(sites_df, all_chroms_df).count() == 700
    assert read_covering(sites_df, all_chroms_df.limit(0)).count() == 0
