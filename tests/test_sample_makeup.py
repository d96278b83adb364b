"""Test tissue deconvolution and sample clustering against dense-matrix reference computations."""

from __future__ import annotations

from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest

from methylmend.analysis.clustering import cluster_by_methylation
from methylmend.analysis.deconvolution import estimate_tissue_proportions
from methylmend.columns import SITE_KEY
from methylmend.queries import comparison, interpolation_sql
from tests.support import run_sql, study_dir

VALUES_SCHEMA = "sample_name string, chr string, start_pos bigint, methylation double"


@pytest.fixture(scope="module")
def data_dir() -> str:
    return study_dir("sf0.01")


@pytest.fixture(scope="module")
def captured(data_dir) -> pd.DataFrame:
    imputed_pdf = run_sql(
        interpolation_sql.IMPUTE_PREPARED_SAMPLES, data_dir
    ).to_pandas()
    return imputed_pdf.pivot(
        index=SITE_KEY, columns="sample_name", values="methylation"
    )


@pytest.fixture(scope="module")
def as_values(frame):
    """Return a function that unpivots a site-by-sample matrix, dropping missing values."""
    return lambda matrix: frame(
        [
            (name, "1", pos, x)
            for name, column in matrix.items()
            for pos, x in column.dropna().items()
        ],
        VALUES_SCHEMA,
    )


def lowest_rmse(profiles: np.ndarray, sample: np.ndarray) -> float:
    """Return the minimum mixture RMSE; the optimum is the unbounded fit on some tissue subset."""
    tissues, errors = range(profiles.shape[1]), []
    for first, *others in (c for n in tissues for c in combinations(tissues, n + 1)):
        contrasts = profiles[:, others] - profiles[:, [first]]
        target = sample - profiles[:, first]
        proportions = np.linalg.lstsq(contrasts, target, rcond=None)[0]
        if (proportions >= 0).all() and proportions.sum() <= 1:
            errors.append(np.sqrt(np.mean((contrasts @ proportions - target) ** 2)))
    return min(errors)


def assert_optimal_shares(
    actual: pd.DataFrame, matrix: pd.DataFrame, profiles: pd.DataFrame
) -> None:
    matrix = matrix.reindex(profiles.dropna().index)
    assert set(actual.sample_name) == set(matrix.columns[matrix.count() >= 20])
    for name, sample_pdf in actual.groupby("sample_name"):
        sample = matrix[name].dropna()
        proportions = sample_pdf.set_index("tissue").tissue_share
        reference = profiles.loc[sample.index]
        assert proportions.min() >= 0 and proportions.sum() == pytest.approx(
            1, abs=1e-12
        )
        assert set(sample_pdf.n_sites) == {len(sample)}
        (rmse,) = set(sample_pdf.rmse)
        assert rmse == pytest.approx(
            np.sqrt(((reference @ proportions - sample) ** 2).mean()), abs=1e-9
        )
        assert rmse <= lowest_rmse(reference.to_numpy(), sample.to_numpy()) + 1e-8


def compute_cluster_costs(matrix: pd.DataFrame, labels: np.ndarray) -> np.ndarray:
    """Return the squared distance from each sample (row) to each cluster centroid (column)."""
    means = (matrix.loc[:, labels == label].mean(axis=1) for label in np.unique(labels))
    centroids = [mean.fillna(matrix.mean(axis=1)) for mean in means]
    return np.array(
        [(matrix.sub(centroid, axis=0) ** 2).sum() for centroid in centroids]
    ).T


def assert_clusters_converged(actual: pd.DataFrame, matrix: pd.DataFrame) -> float:
    matrix = matrix.loc[:, matrix.count() >= 20]
    actual = actual.sort_values("sample_name")
    assert actual.sample_name.tolist() == list(matrix.columns)
    assert actual.n_sites.tolist() == matrix.count().tolist()
    assert actual.cluster_no.unique().tolist() == [1, 2, 3][: len(actual)]
    costs = compute_cluster_costs(matrix, actual.cluster_no.to_numpy())
    assert actual.cost.to_numpy() == pytest.approx(
        costs[range(len(actual)), actual.cluster_no - 1]
    )
    assert (actual.cost <= costs.min(axis=1) * (1 + 1e-6) + 1e-6).all()
    return actual.cost.sum()


@pytest.mark.parametrize("job", [comparison.tissue_deconvolution])
def test_tissue_deconvolution(result, captured, data_dir):
    labelled_sql = (
        f"FROM ({interpolation_sql.IMPUTE_FAST}) JOIN sample_sheet USING (sample_name)"
    )
    profiles = (
        run_sql(labelled_sql, data_dir)
        .to_pandas()
        .pivot_table("methylation", SITE_KEY, "tissue")
    )
    assert_optimal_shares(result.to_pandas(), captured, profiles)


@pytest.mark.parametrize("job", [comparison.cluster_samples])
def test_cluster_samples(result, captured):
    total_cost = assert_clusters_converged(result.to_pandas(), captured)
    matrix = captured.loc[:, captured.count() >= 20]
    rng = np.random.default_rng(0)
    for labels in rng.integers(3, size=(5, matrix.shape[1])):
        for _ in range(8):
            labels = compute_cluster_costs(matrix, labels).argmin(axis=1)
        assert (
            total_cost
            <= 1.001 * compute_cluster_costs(matrix, labels).min(axis=1).sum()
        )


def test_deconvolution_recovers_known_mixtures_with_collinear_profiles(as_values):
    rng = np.random.default_rng(1)
    profiles = pd.DataFrame(rng.uniform(0, 100, (60, 4)), columns=["", "A", "a", "b"])
    profiles = profiles.assign(twin=profiles.b, part=(profiles.A + profiles.b)[10:] / 2)
    mixture = 0.3 * profiles[""] + 0.7 * profiles.a
    matrix = pd.DataFrame(
        {
            "mixed": mixture,
            "pure": profiles.b,
            "alien": 100 - mixture,
            "few": mixture[:29],
        }
    ).assign(enough=mixture[:30] + rng.normal(size=30))
    profiles_df = as_values(profiles).withColumnRenamed("sample_name", "tissue")

    actual = estimate_tissue_proportions(as_values(matrix), profiles_df).toPandas()
    assert_optimal_shares(actual, matrix, profiles)
    proportions = actual.set_index(["sample_name", "tissue"]).tissue_share
    assert [proportions["mixed", ""], proportions["mixed", "a"]] == pytest.approx(
        [0.3, 0.7]
    )
    assert estimate_tissue_proportions(
        as_values(matrix), profiles_df.limit(0)
    ).isEmpty()


def test_clustering_finds_global_optimum_with_missing_sites(as_values):
    rng = np.random.default_rng(2)
    levels = rng.uniform(10, 90, (60, 3))[:, [0, 1, 1, 2, 0, 2]] + rng.normal(
        0, 5, (60, 6)
    )
    matrix = pd.DataFrame(levels, columns=list("BZ_aéü")).mask(
        rng.random((60, 6)) < 0.3
    )
    with_sparse_sample = matrix.assign(sparse=pd.Series(100.0, range(19)))
    actual = cluster_by_methylation(as_values(with_sparse_sample)).toPandas()

    assignments = (
        np.array([0, *c]) for c in product(range(3), repeat=5) if {1, 2} <= set(c)
    )
    min_cost = min(
        compute_cluster_costs(matrix, labels)[range(6), labels].sum()
        for labels in assignments
    )
    assert assert_clusters_converged(actual, with_sparse_sample) == pytest.approx(
        min_cost
    )
    assert actual.sort_values("sample_name").cluster_no.tolist() == [1, 2, 2, 3, 1, 3]


@pytest.mark.parametrize("names", ["", "ab", "abc"])
def test_few_identical_samples_produce_no_empty_clusters(as_values, names):
    matrix = pd.DataFrame(50.0, range(20), list(names))
    actual = cluster_by_methylation(as_values(matrix), n_runs=2).collect()
    assert sorted(actual) == [
        (name, cluster_no, 20, 0) for cluster_no, name in enumerate(names, 1)
    ]
