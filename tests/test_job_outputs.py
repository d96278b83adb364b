"""Tests for the outputs that the built-in jobs write to a caller-specified directory."""

from __future__ import annotations

import pandas as pd
import pytest

from methylmend import Cohort, load_sites
from methylmend.analysis.sketches import estimate_covered_sites
from methylmend.queries import comparison, modelling, quality
from methylmend.queries.study import Study
from methylmend.runtime.scratch import scratch_scope
from tests.support import assert_same_rows, rows, study_dir


@pytest.fixture
def study(spark) -> Study:
    return Study(spark, study_dir("sf0.001"))


@pytest.fixture
def run(spark, study, tmp_path):
    """Return a job runner that cleans up scratch space afterwards, as on application exit."""

    def run_job(job):
        with scratch_scope():
            return job(spark, study.data_dir, str(tmp_path)).toArrow()

    return run_job


def test_methylation_matrix_persists_sample_order(spark, study, run, tmp_path):
    run(comparison.methylation_matrix)
    names = [name for (name,) in rows(study.calls().select("sample_name").distinct())]
    sample_order = spark.read.parquet(f"{tmp_path}/matrix_samples")
    assert rows(sample_order, "sample_no", "sample_name") == list(enumerate(names))


def test_method_comparison_reports_mae_for_both_methods(run, tmp_path):
    result = run(modelling.model_vs_interpolation).to_pandas()
    errors = result[["interpolated", "predicted"]].sub(result.methylation, axis=0).abs()
    report = pd.read_parquet(tmp_path / "method_comparison").sort_values("sample_name")
    expected = errors.groupby(result.sample_name).mean().to_numpy()
    assert report[["interpolation_mae", "model_mae"]].to_numpy() == pytest.approx(
        expected
    )


def test_stored_sketches_reproduce_the_estimates(spark, study, run, tmp_path):
    estimates = run(quality.approx_covered_sites)
    sketches = spark.read.parquet(f"{tmp_path}/site_sketches")
    assert_same_rows(estimate_covered_sites(sketches, study.sample_sheet()), estimates)
    with pytest.raises(FileExistsError):
        run(quality.approx_covered_sites)


def test_proposed_blacklist_excludes_sites_from_imputation(spark, study, run, tmp_path):
    blacklist = run(quality.propose_blacklist).to_pandas()
    proposed = set(zip(blacklist.chr, blacklist.start_pos))
    sites = load_sites(spark, study.path("cpg_sites"), f"{tmp_path}/proposed_blacklist")
    imputed = set(
        rows(Cohort.from_calls(study.calls(), sites).values, "chr", "start_pos")
    )
    assert proposed & set(rows(study.catalogue(), "chr", "start_pos"))
    assert imputed and not proposed & imputed
