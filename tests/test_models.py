"""Test the models on synthetic training data with a known target function."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from methylmend import SearchOptions
from methylmend.columns import FEATURES
from methylmend.models import scoring
from methylmend.models.absolute_boosting import convert_mllib_tree
from methylmend.models.constrained import solve_non_negative_weights
from methylmend.models.explain import permutation_importance
from methylmend.models.least_absolute import fit_least_absolute, minimise_absolute_error
from methylmend.models.linear import (
    WEIGHT_NAMES,
    describe_linear_fits,
    aggregate_moments,
    solve_moments,
)
from methylmend.models.low_rank import complete_matrix
from methylmend.models.scoring import predict
from methylmend.models.search import ModelSearch
from methylmend.models.shared import SharedSearch, pool_samples
from methylmend.models.trees import Hyperparameters, fit_trees, sum_tree_predictions

SCHEMA = (
    "sample_name string, chr string, start_pos bigint, methylation double, "
    "b_dist bigint, f_dist bigint, b_meth double, f_meth double"
)


def sample(
    name: str, n_rows: int, target_fn, noise: float = 2.0, seed: int = 0
) -> pd.DataFrame:
    rng = np.random.default_rng([seed, n_rows])
    pdf = pd.DataFrame(
        {"sample_name": name, "chr": "1", "start_pos": np.arange(n_rows)}
    )
    pdf["methylation"] = 0.0
    pdf[["b_dist", "f_dist"]] = np.exp(rng.uniform(1, 6.9, (n_rows, 2))).astype(int)
    pdf[["b_meth", "f_meth"]] = rng.uniform(0, 100, (n_rows, 2))
    pdf["methylation"] = target_fn(pdf) + noise * rng.standard_t(3, n_rows)
    return pdf


def linear_target(pdf):
    return 15 + 0.6 * pdf.b_meth + 0.1 * pdf.f_meth


def step_target(pdf):
    return 20 + 60 * ((pdf.b_meth >= 50) & (pdf.f_dist < 120))


def group_trainable_samples(df):
    return df.where("sample_name != 'too small'").toPandas().groupby("sample_name")


def build_design_matrix(pdf: pd.DataFrame) -> np.ndarray:
    return np.column_stack([np.ones(len(pdf)), pdf[FEATURES]])


@pytest.fixture(scope="module")
def training(frame):
    def build_training_df(*samples: pd.DataFrame):
        pdf = pd.concat(samples).assign(
            methylation=lambda t: t.methylation.clip(0, 100)
        )
        return frame(pdf.itertuples(index=False), SCHEMA)

    return build_training_df


@pytest.fixture(scope="module")
def search(training) -> ModelSearch:
    return ModelSearch(
        training(
            sample("straight", 3000, linear_target),
            sample("stepped", 3001, step_target),
            sample("constant", 20, lambda pdf: 100.0, noise=0),
            sample("too small", 19, linear_target),
        )
    )


@pytest.fixture(scope="module")
def awkward(training):
    return training(
        sample("plain", 4000, step_target),
        sample("small", 20, linear_target),
        sample("constant feature", 60, linear_target).assign(b_dist=7),
        sample("equal features", 61, linear_target).assign(
            f_meth=lambda pdf: pdf.b_meth
        ),
        sample("exact", 62, linear_target, noise=0),
        sample("ties", 900, lambda pdf: 30 + 2 * pdf.b_meth),
        sample("too small", 19, linear_target),
    )


def test_least_squares_matches_numpy_lstsq(awkward):
    fits = describe_linear_fits(awkward).toPandas().set_index("sample_name")
    assert len(fits) == 6
    for name, pdf in group_trainable_samples(awkward):
        x = build_design_matrix(pdf)
        y = pdf.methylation.to_numpy()
        expected = x @ np.linalg.lstsq(x, y, rcond=None)[0]
        assert x @ fits.loc[name, WEIGHT_NAMES].to_numpy(float) == pytest.approx(
            expected, abs=1e-7
        )
        assert fits.mae[name] == pytest.approx(np.abs(expected - y).mean(), abs=1e-7)


def test_non_negative_fit_zeroes_negative_coefficient(frame):
    pdf = pd.DataFrame(
        np.random.default_rng(0).normal(size=(500, 2)), columns=["a", "b"]
    )
    pdf = pdf.assign(methylation=3 + 2 * pdf.a - pdf.b, fold=pdf.index % 2)
    df = frame(
        pdf.itertuples(index=False), "a double, b double, methylation double, fold int"
    )
    moments = dict(df.groupBy("fold").agg(aggregate_moments(["a", "b"])).collect())
    for folds in ([0], [1], [0, 1]):
        pooled = np.sum([moments[n] for n in folds], axis=0)
        subset = pdf[pdf.fold.isin(folds)]
        assert solve_moments(pooled) == pytest.approx([3, 2, -1])
        weights_without_b = [*np.polyfit(subset.a, subset.methylation, 1)[::-1], 0]
        assert solve_moments(pooled, non_negative=True) == pytest.approx(
            weights_without_b
        )


def test_absolute_error_solver_matches_brute_force_optimum():
    pdf = sample("s", 14, linear_target)
    x = build_design_matrix(pdf)
    y = pdf.methylation.to_numpy()
    planes = (
        np.linalg.solve(x[list(c)], y[list(c)]) for c in combinations(range(14), 5)
    )
    min_error = min(np.abs(y - x @ plane).sum() for plane in planes)
    weights, lower_bound = minimise_absolute_error(x, y)
    assert min_error * (1 - 1e-5) <= lower_bound <= min_error * (1 + 1e-12)
    assert np.abs(y - x @ weights).sum() == pytest.approx(min_error, rel=1e-5)


def test_least_absolute_fit_is_within_tolerance_of_optimum(awkward):
    fits = fit_least_absolute(awkward).toPandas().set_index("sample_name")
    assert len(fits) == 6
    for name, pdf in group_trainable_samples(awkward):
        x = build_design_matrix(pdf)
        y = pdf.methylation.to_numpy()
        mae = np.abs(y - x @ fits.loc[name, WEIGHT_NAMES].to_numpy(float)).mean()
        assert fits.mae[name] == pytest.approx(mae, abs=1e-9)
        assert mae <= 1.0005 * minimise_absolute_error(x, y)[1] / len(y) + 1e-6


def test_tree_on_binned_aggregates_matches_mllib_tree_on_raw_rows(frame):
    rng = np.random.default_rng(5)
    bins = rng.integers(0, (3, 3, 12, 12), (4000, 4))
    labels = np.sin(bins[:, 2]) * 20 + bins[:, 0] * bins[:, 3] + rng.normal(size=4000)
    cells, cell_index, counts = np.unique(
        bins, axis=0, return_inverse=True, return_counts=True
    )
    params = Hyperparameters("boosted", depth=4, min_leaf_rows=30, n_trees=1)
    actual = sum_tree_predictions(
        fit_trees(params, cells.T, counts, np.bincount(cell_index, labels) / counts),
        cells.T,
    )

    df = frame(
        [(n, *row, y) for n, (row, y) in enumerate(zip(bins.tolist(), labels))],
        "n int, a int, b int, c int, d int, label double",
    )
    df = VectorAssembler(inputCols=list("abcd"), outputCol="features").transform(df)
    model = DecisionTreeRegressor(maxDepth=4, minInstancesPerNode=30).fit(df)
    expected = (
        model.transform(df).orderBy("n").select("prediction").toPandas().prediction
    )
    assert actual[cell_index] == pytest.approx(expected.to_numpy())


def test_leaderboard_ranks_twenty_models_and_both_ensembles(search):
    leaderboard = search.leaderboard.toPandas().sort_values(
        ["sample_name", "mae", "model_id"]
    )
    assert set(leaderboard.sample_name) == {"straight", "stepped", "constant"}
    for _, models in leaderboard.groupby("sample_name"):
        assert models.model_rank.tolist() == list(range(1, 23))
        assert {"linear", "linear_absolute", "ensemble", "ensemble_all"} <= set(
            models.model_id
        )
        assert set(models.family) == {"linear", "forest", "boosted", "ensemble"}
        assert models.n_train.nunique() == 1
    assert np.isfinite(leaderboard[["mae", "mse", "rmse", "rmsle", "fit_seconds"]]).all(
        axis=None
    )
    assert (leaderboard.mae <= leaderboard.rmse).all()
    latency_ms = (
        leaderboard[leaderboard.sample_name == "stepped"]
        .groupby("family")
        .predict_ms_per_row.min()
    )
    assert 0 < latency_ms.linear < min(latency_ms.forest, latency_ms.ensemble) < 1

    best_mae = leaderboard.groupby(["sample_name", "family"]).mae.min()
    assert best_mae["straight", "linear"] < best_mae["straight", "forest"]
    assert best_mae["stepped", "boosted"] < best_mae["stepped", "linear"] / 3


def test_best_model_holdout_mae_matches_leaderboard(search, training):
    holdout_df = training(
        sample("straight", 2000, linear_target, seed=1),
        sample("stepped", 2000, step_target, seed=1),
        sample("too small", 5, linear_target),
    )
    actual = predict(holdout_df, search.leaders).toPandas()
    holdout_mae = (
        (actual.prediction - actual.methylation)
        .abs()
        .groupby(actual.sample_name)
        .mean()
    )
    best_models_df = search.leaderboard.where(
        "model_rank = 1 AND sample_name != 'constant'"
    )
    assert holdout_mae.to_dict() == pytest.approx(
        dict(best_models_df.select("sample_name", "mae").collect()), rel=0.15
    )


def test_predicts_rows_with_missing_neighbours(search, frame):
    feature_rows = [
        (None, None, None, None),
        (None, 10, None, 90.0),
        (10, None, 10.0, None),
    ]
    df = frame(
        [("straight", "1", n, None, *row) for n, row in enumerate(feature_rows)], SCHEMA
    )
    actual = predict(df, search.leaders).orderBy("start_pos").toPandas()
    assert actual.prediction.to_numpy() == pytest.approx([50, 78, 22], abs=2)


def test_out_of_fold_predictions_have_no_label_leakage(training):
    options = SearchOptions(max_models=7)
    pdf = sample("s", 600, step_target)

    def predict_out_of_fold() -> pd.DataFrame:
        search = ModelSearch(training(pdf), options)
        all_models_df = search.out_of_fold_by_model.withColumnRenamed(
            "ensemble_pred", "all_pred"
        )
        return search.out_of_fold.toPandas().merge(all_models_df.toPandas(), sort=True)

    before = predict_out_of_fold()
    in_fold = (before.fold == 0).to_numpy()
    pdf.loc[in_fold, "methylation"] = 0.0
    after = predict_out_of_fold()
    pred_cols = [
        f"{name}_pred" for name in "linear forest boosted ensemble absolute all".split()
    ]
    assert after[pred_cols][in_fold].to_numpy() == pytest.approx(
        before[pred_cols][in_fold].to_numpy()
    )
    assert (
        after[pred_cols][~in_fold].mean() < before[pred_cols][~in_fold].mean() - 5
    ).all()


def test_least_absolute_fit_is_best_base_model_on_heavy_tailed_data(training):
    pdf = sample("s", 6000, lambda pdf: 5 + 0.3 * pdf.b_meth, noise=0.5)
    pdf.loc[np.random.default_rng(3).random(6000) < 0.2, "methylation"] = 100.0
    search = ModelSearch(training(pdf))

    mae = search.leaderboard.toPandas().set_index("model_id").mae
    lower_bound = (
        minimise_absolute_error(
            build_design_matrix(pdf), pdf.methylation.clip(0).to_numpy()
        )[1]
        / 6000
    )
    assert (
        mae.linear_absolute < 1.005 * lower_bound
        and mae.ensemble_all < 1.005 * lower_bound
    )
    assert (
        mae.drop(["linear_absolute", "ensemble", "ensemble_all"]).min()
        > 1.3 * lower_bound
    )
    holdout_pdf = predict(
        training(sample("s", 200, linear_target, seed=1)), search.leaders
    ).toPandas()
    assert holdout_pdf.prediction.to_numpy() == pytest.approx(
        5 + 0.3 * holdout_pdf.b_meth, abs=1
    )


def test_absolute_boosting_is_best_base_model_on_heavy_tailed_nonlinear_data(training):
    samples = [
        sample(name, 3000, step_target, seed=seed) for seed, name in enumerate("ab")
    ]
    for seed, pdf in enumerate(samples):
        pdf.loc[np.random.default_rng(seed).random(3000) < 0.2, "methylation"] = 100.0
    search = SharedSearch(pool_samples(training(*samples)), SearchOptions(max_models=8))

    trials = (
        search.trials.where("family != 'ensemble'").toPandas().set_index("settings")
    )
    assert len(trials) == 8 and set(trials.n_train) == {6000}
    assert trials.mae.drop("absolute loss").min() > 1.15 * trials.mae["absolute loss"]
    holdout_df = pool_samples(training(sample("c", 400, step_target, seed=5)))
    actual = predict(holdout_df, search.leaders, search.key).toPandas()
    assert (actual.prediction - step_target(actual)).abs().median() < 3


def test_absolute_boosting_has_no_label_leakage(training):
    def predict_out_of_fold(pdf: pd.DataFrame) -> pd.DataFrame:
        options = SearchOptions(max_models=5, shared_boosting_rounds=2)
        preds = SharedSearch(
            pool_samples(training(pdf)), options
        ).out_of_fold_by_model.toPandas()
        return preds.sort_values("start_pos", ignore_index=True)

    pdf = sample("s", 600, step_target)
    before = predict_out_of_fold(pdf)
    after = predict_out_of_fold(
        pdf.assign(methylation=pdf.methylation.mask(before.fold == 0, 100.0))
    )
    pred_diff = np.abs(np.stack(after.model_preds) - np.stack(before.model_preds))[
        :, -1
    ]
    assert (
        pred_diff[before.fold == 0].max() < 1e-9
        and pred_diff[before.fold != 0].mean() > 10
    )


def test_converting_unbalanced_mllib_tree_preserves_predictions(frame):
    bins = np.random.default_rng(0).integers(0, 8, (4, 300)) * 2
    labels = np.where(bins[0] > 8, 90.0, bins[2] * 1e-5 - bins[3] * (bins[1] > 2))
    df = frame(
        zip(*bins.tolist(), labels.tolist()), "a int, b int, c int, d int, label double"
    )
    df = VectorAssembler(inputCols=list("abcd"), outputCol="features").transform(df)
    model = DecisionTreeRegressor(maxDepth=4).fit(df)
    expected = model.transform(df).select("prediction").toPandas().prediction
    assert model.numNodes < 31
    assert (
        sum_tree_predictions([convert_mllib_tree(model)], bins.astype(np.int8)).tolist()
        == expected.tolist()
    )


def test_ensemble_all_is_non_negative_blend_of_ranked_base_models(search):
    actual = search.out_of_fold_by_model.where("sample_name = 'stepped'").toPandas()
    trials = search.trials.where("sample_name = 'stepped'").toPandas()
    mae_by_model_no = trials.set_index("model_no").mae.sort_index()
    base_preds = np.stack(actual.model_preds)
    base_mae = np.abs(base_preds - actual[["methylation"]].to_numpy()).mean(axis=0)
    assert base_mae == pytest.approx(mae_by_model_no.loc[1:].to_numpy())

    mae_by_model_id = trials.set_index("model_id").mae
    for column, model_id in (
        ("absolute_pred", "linear_absolute"),
        ("ensemble_pred", "ensemble_all"),
    ):
        assert (actual[column] - actual.methylation).abs().mean() == pytest.approx(
            mae_by_model_id[model_id]
        )
    for _, fold_pdf in actual.groupby("fold"):
        design_matrix = np.column_stack(
            [np.ones(len(fold_pdf)), np.stack(fold_pdf.model_preds)]
        )
        weights = np.linalg.lstsq(design_matrix, fold_pdf.ensemble_pred, rcond=None)[0]
        assert design_matrix @ weights == pytest.approx(
            fold_pdf.ensemble_pred.to_numpy()
        )
        assert weights[1:].min() > -1e-9 and (weights[1:] > 1e-6).sum() > 1


@settings(deadline=None, database=None)
@given(st.integers(0, 2**32), st.integers(1, 12), st.integers(1, 6))
def test_non_negative_weights_match_brute_force_optimum(seed, n_rows, n_columns):
    data = (
        np.random.default_rng(seed)
        .integers(-2, 3, (n_rows, n_columns + 1))
        .astype(float)
    )
    x, y = data[:, :-1], data[:, -1]
    min_sse = y @ y
    for size in range(1, n_columns + 1):
        for subset in map(list, combinations(range(n_columns), size)):
            ols_weights = np.linalg.lstsq(x[:, subset], y, rcond=None)[0]
            if (ols_weights >= 0).all():
                min_sse = min(min_sse, np.sum((x[:, subset] @ ols_weights - y) ** 2))
    weights = solve_non_negative_weights(x.T @ x, x.T @ y)
    assert weights.min() >= 0 and np.sum((x @ weights - y) ** 2) == pytest.approx(
        min_sse, abs=1e-9
    )


def test_small_samples_have_no_empty_folds(training):
    samples = [sample(f"s{i}", 15, linear_target, seed=i) for i in range(400)]
    search = ModelSearch(training(*samples), SearchOptions(max_models=1, min_rows=15))
    assert search.census.where("fold_draw > 0").count() > 0
    assert search.out_of_fold.select(
        "sample_name", "fold"
    ).distinct().count() == 3 * len(samples)


@pytest.mark.parametrize(
    ("options", "families"),
    [
        (SearchOptions(max_runtime_secs=1e-9), ["linear"]),
        (SearchOptions(max_models=2), ["ensemble", "forest", "linear"]),
    ],
)
def test_search_stops_at_runtime_or_model_limit(training, options, families):
    training_df = training(sample("s", 300, step_target))
    search = ModelSearch(training_df, options)
    assert sorted(search.leaderboard.toPandas().family) == families
    assert predict(training_df, search.leaders).dropna().count() == 300


def test_resumed_search_reaches_forty_distinct_models_and_refits_only_changed_samples(
    search,
):
    options = SearchOptions(max_models=40)
    training_df = search.stored_training
    updated_df = training_df.where(
        "sample_name = 'stepped' OR (sample_name = 'straight' AND start_pos > 0)"
    )
    resumed_search = ModelSearch(updated_df, options, earlier=search.new_fits)
    before, after = (
        run.trials.where("sample_name = 'stepped' AND model_no > 0")
        .sort("model_no")
        .toPandas()
        for run in (search, resumed_search)
    )
    assert after.run_no.tolist() == [1] * 20 + [2] * 20
    assert after.mae.nunique() == after.settings.nunique() == 40
    unchanged_cols = ["mae", "fit_seconds"]
    pd.testing.assert_frame_equal(after[unchanged_cols][:20], before[unchanged_cols])
    fit_counts = dict(resumed_search.new_fits.groupBy("sample_name").count().collect())
    assert fit_counts == {"stepped": 3 * 20, "straight": 3 * 40}


def test_learns_step_in_long_tail_of_distance_feature(training):
    pdf = sample("s", 6000, lambda pdf: 80.0)
    pdf.loc[:399, "f_dist"] = np.geomspace(1000, 30_000, 400).astype(int)
    pdf.loc[pdf.f_dist >= 5000, "methylation"] -= 60
    best_models_df = ModelSearch(training(pdf), SearchOptions(max_models=3)).leaders
    scoring_df = training(
        sample("s", 3, linear_target).assign(f_dist=[2000, 3000, 15_000])
    )
    actual = predict(scoring_df, best_models_df).orderBy("f_dist").toPandas()
    assert actual.prediction.to_numpy() == pytest.approx([80, 80, 20], abs=6)


def test_predict_avoids_partition_skew_from_hot_cell_or_large_sample(
    spark, search, conf, monkeypatch
):
    conf("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(scoring, "ROWS_PER_SLICE", 200)
    skewed_df = spark.range(45_000).selectExpr(
        "string(if(id % 3 = 0, 0, id div 6 % 50)) AS sample_name",
        "'1' AS chr",
        "id AS start_pos",
        *[f"id % 2 * (id % {97 - 7 * i}) AS {name}" for i, name in enumerate(FEATURES)],
    )
    sample_names = F.explode(F.sequence(F.lit(0), F.lit(49)).cast("array<string>"))
    models_df = search.leaders.where("sample_name = 'stepped'").withColumn(
        "sample_name", sample_names
    )
    partition_sizes = (
        predict(skewed_df, models_df)
        .select(F.spark_partition_id())
        .toPandas()
        .value_counts()
    )
    assert (
        partition_sizes.sum() == 45_000
        and partition_sizes.max() < 2 * partition_sizes.median()
    )


def test_permutation_importance_identifies_informative_features(search):
    actual = permutation_importance(search.stored_training, search.leaders).toPandas()
    importance = actual.set_index(["sample_name", "feature"]).importance
    assert importance["straight", "b_meth"] > 0.8
    assert importance["stepped", "b_meth"] + importance["stepped", "f_dist"] > 0.97
    assert importance["stepped"].sum() == pytest.approx(1)


def test_low_rank_completion_learns_two_tissues_and_skips_cells_without_training_data(
    frame,
):
    rng = np.random.default_rng(1)
    baseline = rng.uniform(30, 70, 300)
    effect = rng.uniform(-25, 25, 300)
    expected = {
        (f"s{n:02}", pos): baseline[pos] + (-1) ** n * effect[pos]
        for n, pos in np.ndindex(12, 300)
    }
    observed_rows = [
        (name, "1", pos, value)
        for (name, pos), value in expected.items()
        if rng.random() < 0.8
    ]
    holdout_only_rows = [("s00", "2", 10, 50.0), ("t", "1", 8, 50.0)]
    schema = "sample_name string, chr string, start_pos bigint, methylation double"
    observed_df = frame(observed_rows + holdout_only_rows, schema)
    actual = (
        complete_matrix(observed_df, observed_df)
        .toPandas()
        .set_index(["sample_name", "start_pos"])
    )
    assert sorted(actual.index) == sorted(expected)
    errors = (
        actual.estimate - pd.Series(expected).rename_axis(actual.index.names)
    ).abs()
    assert errors.groupby(actual.cell_role).mean().max() < np.abs(effect).mean() / 3
