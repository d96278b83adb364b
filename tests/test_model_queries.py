"""Test the modelling queries against their expected invariants and holdout accuracy."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from methylmend import Cohort, ModelFolder, SearchOptions
from methylmend.columns import FEATURES, SAMPLE_SITE_KEY
from methylmend.models.least_absolute import minimise_absolute_error
from methylmend.models.linear import WEIGHT_NAMES
from methylmend.models.scoring import predict
from methylmend.queries import modelling, stages
from methylmend.queries.study import Study
from tests.model_rules import (
    assert_model_result,
    interpolate,
    run_sql_stage,
    filter_trainable_samples,
)
from tests.support import assert_same_rows, study_dir


@pytest.fixture(scope="module")
def data_dir() -> str:
    return study_dir("sf0.01")


@pytest.fixture(scope="module")
def training(data_dir) -> pd.DataFrame:
    return filter_trainable_samples(
        run_sql_stage(data_dir, "training"), run_sql_stage(data_dir, "training")
    )


@pytest.fixture(scope="module")
def scoring(data_dir, training) -> pd.DataFrame:
    return filter_trainable_samples(run_sql_stage(data_dir, "scoring"), training)


@pytest.fixture(scope="module")
def least_squares(training) -> pd.DataFrame:
    def fit_sample(sample_pdf):
        weights = np.linalg.lstsq(
            build_design_matrix(sample_pdf), sample_pdf.methylation, rcond=None
        )[0]
        errors = build_design_matrix(sample_pdf) @ weights - sample_pdf.methylation
        return [
            len(sample_pdf),
            *weights,
            errors.abs().mean(),
            np.sqrt((errors**2).mean()),
        ]

    fits = {
        name: fit_sample(sample_pdf)
        for name, sample_pdf in training.groupby("sample_name")
    }
    return pd.DataFrame(fits, index=["n_train", *WEIGHT_NAMES, "mae", "rmse"]).T


@pytest.fixture(scope="module")
def linear_predictions(scoring, least_squares) -> pd.Series:
    weights = least_squares.loc[
        scoring.index.get_level_values("sample_name"), WEIGHT_NAMES
    ]
    return pd.Series(
        (build_design_matrix(scoring) * weights.to_numpy()).sum(axis=1), scoring.index
    )


def parametrize_job(job):
    return pytest.mark.parametrize("job", [job])


def build_design_matrix(pdf: pd.DataFrame) -> np.ndarray:
    return np.column_stack([np.ones(len(pdf)), pdf[FEATURES]])


def by_site(result) -> pd.DataFrame:
    return result.to_pandas().set_index(SAMPLE_SITE_KEY).sort_index()


@parametrize_job(modelling.linear_model_fit)
def test_linear_model_fit(result, least_squares):
    fits = result.to_pandas().set_index("sample_name").sort_index()
    np.testing.assert_allclose(fits, least_squares, rtol=1e-8)


@parametrize_job(modelling.least_absolute_error_fit)
def test_least_absolute_error_fit(result, training):
    fits = result.to_pandas().set_index("sample_name")
    assert set(fits.index) == set(training.index.get_level_values("sample_name"))
    for name, sample_pdf in training.groupby("sample_name"):
        errors = (
            build_design_matrix(sample_pdf)
            @ fits.loc[name, WEIGHT_NAMES].to_numpy(float)
            - sample_pdf.methylation
        )
        lower_bound = minimise_absolute_error(
            build_design_matrix(sample_pdf), sample_pdf.methylation.to_numpy()
        )[1] / len(sample_pdf)
        assert errors.abs().mean() == pytest.approx(fits.mae[name])
        assert lower_bound <= fits.mae[name] <= 1.001 * lower_bound


@parametrize_job(modelling.impute_linear)
def test_impute_linear(result, data_dir, linear_predictions):
    predicted = assert_model_result(result, data_dir).methylation[
        linear_predictions.index
    ]
    np.testing.assert_allclose(predicted, linear_predictions.clip(0, 100), rtol=1e-8)


@pytest.mark.parametrize(
    "job",
    [
        stages.key_predictions,
        stages.merge_predictions,
        stages.fill_prediction,
        stages.clip_percent,
    ],
)
def test_prediction_postprocessing_stages(job, result, data_dir, linear_predictions):
    masked = run_sql_stage(data_dir, "masked").methylation
    expected = {
        stages.key_predictions: {"prediction": linear_predictions},
        stages.merge_predictions: {
            "methylation": masked,
            "prediction": linear_predictions,
        },
        stages.fill_prediction: {"methylation": masked.fillna(linear_predictions)},
        stages.clip_percent: {
            "methylation": masked.fillna(linear_predictions).clip(0, 100)
        },
    }
    pd.testing.assert_frame_equal(
        by_site(result), pd.DataFrame(expected[job]), rtol=1e-8
    )


@parametrize_job(modelling.impute_model)
def test_impute_model(result, data_dir):
    assert_model_result(result, data_dir)


@parametrize_job(modelling.model_leaderboard)
def test_model_leaderboard(result, least_squares):
    leaderboard = result.to_pandas()
    best_models = (
        leaderboard[leaderboard.model_rank == 1].set_index("sample_name").sort_index()
    )
    assert best_models.n_train.to_dict() == least_squares.n_train.to_dict()
    assert (leaderboard.groupby("sample_name").family.nunique() == 4).all()
    mae_ratio = (best_models.mae / least_squares.mae)[best_models.n_train >= 2000]
    assert len(mae_ratio) > 0 and mae_ratio.between(0.7, 1.02).all()


@parametrize_job(modelling.stacked_ensemble)
def test_stacked_ensemble(result, training):
    actual = by_site(result)
    pd.testing.assert_series_equal(actual.methylation, training.methylation)
    assert np.isfinite(actual).all(axis=None)
    for _, sample_pdf in actual.groupby("sample_name"):
        assert set(sample_pdf.fold) == {0, 1, 2}
        if len(sample_pdf) >= 2000:
            mae = (
                sample_pdf.filter(like="_pred")
                .sub(sample_pdf.methylation, axis=0)
                .abs()
                .mean()
            )
            assert (
                mae.max()
                < (sample_pdf.methylation - sample_pdf.methylation.mean()).abs().mean()
            )
            assert mae.ensemble_pred <= 1.05 * mae.min()


@parametrize_job(modelling.ensemble_all_models)
def test_ensemble_all_models(result, training, least_squares):
    actual = by_site(result)
    pd.testing.assert_series_equal(actual.methylation, training.methylation)
    base_preds = pd.DataFrame(np.stack(actual.pop("model_preds")), actual.index)
    assert base_preds.shape[1] == 20 and np.isfinite(actual.join(base_preds)).all(
        axis=None
    )
    assert base_preds.eq(actual.absolute_pred, axis=0).all().any()

    large_samples = least_squares[least_squares.n_train >= 2000]
    actual = actual.loc[large_samples.index]
    base_preds = base_preds.loc[large_samples.index]
    assert 0.48 <= (actual.methylation > actual.absolute_pred).mean() <= 0.52
    ensemble_error = (actual.ensemble_pred - actual.methylation).abs().sum()
    base_errors = (
        base_preds.sub(actual.methylation, axis=0).abs().groupby("sample_name").sum()
    )
    assert ensemble_error < base_errors.min(axis=1).sum()
    assert 0.7 < ensemble_error / (large_samples.n_train * large_samples.mae).sum() < 1


@parametrize_job(modelling.predict_missing)
def test_predict_missing(result, scoring):
    actual = by_site(result)
    pd.testing.assert_frame_equal(actual[FEATURES], scoring[FEATURES])
    assert np.isfinite(actual.prediction).all()
    assert (actual.groupby("sample_name").model_id.nunique() == 1).all()
    assert (actual.prediction - interpolate(actual)).abs().mean() < 15


@parametrize_job(stages.model_search)
def test_returned_and_stored_models_give_same_predictions(
    spark, result, started, data_dir
):
    future = started.get(modelling.predict_missing)
    expected = (
        future.result()
        if future
        else modelling.predict_missing(spark, data_dir).toArrow()
    )
    scoring_df = spark.createDataFrame(expected).drop("model_id", "prediction")
    assert_same_rows(predict(scoring_df, spark.createDataFrame(result)), expected)


@parametrize_job(modelling.extend_model_search)
def test_extend_model_search(result, least_squares):
    trials = result.to_pandas().sort_values("model_no").groupby("sample_name")
    assert list(trials.groups) == list(least_squares.index)
    for name, models in trials:
        assert models.model_no.tolist() == list(range(1, 41))
        assert models.run_no.tolist() == [1] * 20 + [2] * 20
        assert models.best_mae.tolist() == models.mae.cummin().tolist()
        if least_squares.n_train[name] >= 2000:
            assert models.mae.nunique() == 40
            assert 0.7 <= models.mae.min() / least_squares.mae[name] <= 1.05


def test_stored_models_are_not_retrained(spark, tmp_path):
    cohort = Study(spark, study_dir("sf0.001")).cohort()
    largest_sample = (
        cohort.training_rows.groupBy("sample_name")
        .count()
        .orderBy("count")
        .tail(1)[0][0]
    )
    single_sample_cohort = replace(
        cohort,
        measurements=cohort.measurements.where(f"sample_name = '{largest_sample}'"),
    )
    model_folder = ModelFolder(spark, str(tmp_path))
    model_folder.train_missing(single_sample_cohort, SearchOptions(max_models=1))
    (model_file,) = model_folder.leaders.read().inputFiles()

    model_folder.train_missing(cohort, SearchOptions(max_models=2), samples_per_batch=8)
    assert model_file in model_folder.leaders.read().inputFiles()
    model_counts = dict(
        model_folder.leaderboard.read().groupBy("sample_name").count().collect()
    )
    assert model_counts.pop(largest_sample) == 1
    assert set(model_counts.values()) == {3}


def test_best_model_is_removed_when_sample_falls_below_min_rows(spark, tmp_path):
    def build_cohort(n_sites_in_b: int) -> Cohort:
        sites_df = spark.range(60).selectExpr(
            "'1' AS chr", "10 * id AS start_pos", "id AS end_pos"
        )
        measurements_df = sites_df.selectExpr(
            "explode(array('a', 'b')) AS sample_name",
            *["chr", "start_pos", "'+/-' AS strand", "start_pos / 10 AS methylation"],
            *["20L AS total_coverage", "-1L AS coverage_excess"],
        ).where(f"sample_name = 'a' OR start_pos < {10 * n_sites_in_b}")
        return Cohort.from_prepared(measurements_df, sites_df)

    model_folder = ModelFolder(spark, str(tmp_path))
    for n_sites, expected_samples in ((60, [("a",), ("b",)]), (10, [("a",)])):
        model_folder.extend(build_cohort(n_sites), SearchOptions(max_models=1))
        assert (
            sorted(model_folder.leaders.read().select("sample_name").collect())
            == expected_samples
        )


@parametrize_job(modelling.model_vs_interpolation)
def test_model_vs_interpolation(result, training):
    actual = by_site(result)
    is_holdout = training.index.get_level_values("start_pos") // 1000 % 5 == 2
    expected = filter_trainable_samples(training[is_holdout], training[~is_holdout])
    pd.testing.assert_series_equal(
        actual.interpolated, interpolate(expected), check_names=False
    )
    assert actual.predicted.between(0, 100).all()
    mae = (
        actual[["predicted", "interpolated"]]
        .sub(actual.methylation, axis=0)
        .abs()
        .mean()
    )
    assert 0.7 < mae.predicted / mae.interpolated < 1.1


@parametrize_job(modelling.feature_importance)
def test_feature_importance(result):
    actual = result.to_pandas()
    importance = actual.groupby("feature").importance.mean()
    assert (actual.groupby("sample_name").feature_rank.sum() == 1 + 2 + 3 + 4).all()
    assert min(importance.b_meth, importance.f_meth) > max(
        importance.b_dist, importance.f_dist
    )


@parametrize_job(modelling.low_rank_completion)
def test_low_rank_completion(result, data_dir):
    actual = by_site(result)
    cells = run_sql_stage(data_dir, "masked").reset_index()
    sample_index = cells.sample_name.rank(method="dense").astype(int) - 1
    is_holdout = (cells.start_pos + sample_index) % 10 == 0
    is_missing = cells.methylation.isna()
    cells["cell_role"] = np.select(
        [is_missing, is_holdout], ["gap", "holdout"], "train"
    )
    train_values = cells.methylation.where(cells.cell_role == "train")
    cells["site_mean"] = train_values.groupby([cells.chr, cells.start_pos]).transform(
        "mean"
    )
    has_training_data = cells.site_mean.notna() & (
        train_values.groupby(cells.sample_name).transform("count") > 0
    )
    cells = cells[has_training_data].set_index(SAMPLE_SITE_KEY)

    input_cols = ["cell_role", "methylation"]
    pd.testing.assert_frame_equal(actual[input_cols], cells[input_cols])
    assert actual.estimate.between(0, 100).all()
    holdout_values = cells.methylation[cells.cell_role == "holdout"]
    mae_ratio = (actual.estimate - holdout_values).abs().mean() / (
        cells.site_mean - holdout_values
    ).abs().mean()
    assert 0.6 < mae_ratio < 0.95
