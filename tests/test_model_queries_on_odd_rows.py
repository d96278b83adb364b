"""Test model mode on the smallest study with edge cases: tiny samples, huge gaps, unusual names."""

from __future__ import annotations

import numpy as np
import pytest

from methylmend.queries import modelling, stages
from tests.model_rules import (
    assert_model_result,
    run_sql_stage,
    filter_trainable_samples,
)


@pytest.fixture(scope="module")
def data_dir(odd_study) -> str:
    return odd_study


@pytest.mark.parametrize(
    ("job", "rules"),
    [
        (modelling.impute_model_unlimited, {"max_distance": None, "blacklist": False}),
        (modelling.impute_shared_model, {"shared": True}),
    ],
)
def test_result_satisfies_imputation_rules(result, data_dir, rules):
    assert_model_result(result, data_dir, **rules)


@pytest.mark.parametrize(
    ("job", "numbers"),
    [(stages.model_search, "weights"), (stages.leaderboard, "rmsle")],
)
def test_models_cover_exactly_the_trainable_samples_with_finite_values(
    result, data_dir, numbers
):
    training_pdf = run_sql_stage(data_dir, "training")
    actual = result.to_pandas()
    assert set(actual.sample_name) == set(
        filter_trainable_samples(training_pdf, training_pdf).reset_index().sample_name
    )
    assert np.isfinite(np.stack(actual[numbers])).all()
