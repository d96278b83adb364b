from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from methylmend.llm.pu_learning import (
    estimate_best_bin_prior,
    fit_pu_model,
    mean_loss,
    risk_terms,
)
from methylmend.llm.quality import QualityClassifier, extract_document_features
from tests.llm.corpus import DOCS_SCHEMA, generate_low_quality_text, prose
from tests.support import rows


@pytest.fixture(scope="module")
def classifier(frame):
    corpus = [
        (i, generate_low_quality_text(i) if i % 4 == 0 else prose(i, 20 + i))
        for i in range(400)
    ]
    features_df = extract_document_features(frame(corpus, DOCS_SCHEMA))
    return QualityClassifier.fit(
        features_df.filter("doc_id % 2 = 1"), features_df, max_positives=150
    )


@pytest.mark.parametrize("prior, clamped", [(0.3, False), (0.99, True)])
def test_non_negative_risk_gradient_matches_finite_differences(prior, clamped):
    rng = np.random.default_rng(0)
    samples = (rng.normal(1, 1, (50, 3)), rng.normal(size=(80, 3)))
    weights = np.ones(3)

    def compute_risks(w):
        positive_mean, unlabelled_mean = (
            np.mean(1 / (1 + np.exp(-x @ w))) for x in samples
        )
        return prior * (1 - positive_mean), max(
            0, unlabelled_mean - prior * positive_mean
        )

    assert (compute_risks(weights)[1] == 0) == clamped
    numerical_gradient = [
        (sum(compute_risks(weights + h)) - sum(compute_risks(weights - h))) / 2e-6
        for h in 1e-6 * np.eye(3)
    ]
    positive_risk, negative_risk = risk_terms(
        weights, samples[0], mean_loss(samples[1], weights), prior
    )
    assert (positive_risk.value, max(negative_risk.value, 0)) == pytest.approx(
        compute_risks(weights)
    )
    gradient = (
        positive_risk.gradient + (negative_risk.value > 0) * negative_risk.gradient
    )
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-7)


def test_estimates_prior_from_bins_without_negatives():
    positives = np.array([0, 1000, 4000, 5000])
    unlabelled = 6 * positives + np.array([30_000, 10_000, 0, 0])
    assert estimate_best_bin_prior(positives, unlabelled) == pytest.approx(
        0.6, abs=0.01
    )


def test_pu_model_recovers_prior_and_separates_classes(frame):
    rng = np.random.default_rng(0)
    positives = rng.normal(size=(3000, 2))
    negatives = rng.normal([7, 0], 1, (3000, 2))
    unlabelled = [
        (row,) for row in [*positives[:1200].tolist(), *negatives[:1800].tolist()]
    ]
    model = fit_pu_model(
        positives[1200:2000], frame(unlabelled, "features array<float>")
    )

    assert model.prior == pytest.approx(0.4, abs=0.04)
    assert (model.predict(positives[2000:]) > 0.5).mean() > 0.98
    assert (model.predict(negatives[2000:]) < 0.5).mean() > 0.98


@pytest.mark.parametrize("prior", [0.35, 0.6])
def test_weights_minimise_global_risk_regardless_of_partitioning(frame, prior):
    rng = np.random.default_rng(1)
    positives = rng.normal(size=(400, 2))
    unlabelled = np.vstack(
        [rng.normal(size=(800, 2)), rng.normal([4, -2], 1.5, (1200, 2))]
    )
    unlabelled_df = frame(zip(unlabelled.tolist()), "features array<double>")
    model, partitioned_model = (
        fit_pu_model(positives, unlabelled_df.repartition(n), prior) for n in (1, 5)
    )
    assert model.predict(unlabelled) == pytest.approx(
        partitioned_model.predict(unlabelled), abs=1e-8
    )

    def compute_risk(weights: np.ndarray) -> float:
        predict = replace(model, weights=weights).predict
        positive_mean = predict(positives).mean()
        unlabelled_mean = predict(unlabelled).mean()
        penalty = 0.05 / len(positives) * weights @ weights
        return (
            prior * (1 - positive_mean)
            + max(0, unlabelled_mean - prior * positive_mean)
            + penalty
        )

    perturbations = (
        rng.normal(size=(600, len(model.weights))) * np.logspace(-2, 0, 600)[:, None]
    )
    assert (
        compute_risk(model.weights)
        < min(map(compute_risk, model.weights + perturbations)) + 5e-5
    )


def test_filters_held_out_documents_by_quality(frame, classifier):
    good = [(i, prose(i), 0.0) for i in range(1000, 1050)] + [(None, prose(1), 0.0)] * 2
    bad = [(i, generate_low_quality_text(i), 1.0) for i in range(2000, 2030)] + [
        (1, None, 1.0),
        (2, " \n", 1.0),
    ]
    schema = f"{DOCS_SCHEMA}, score double"
    assert rows(classifier.keep_good(frame(good + bad, schema))) == rows(
        frame(good, schema)
    )


def test_score_accounts_for_end_of_long_text(frame, classifier):
    prefix = prose(5, 400)
    docs_df = frame(
        [(1, prefix), (2, prefix + generate_low_quality_text(1) * 2000)], DOCS_SCHEMA
    )
    (_, clean_score), (_, low_quality_score) = rows(
        docs_df.select("doc_id", classifier.score(F.col("text")))
    )
    assert clean_score > 0.9 and low_quality_score < 0.3


def test_empty_training_set_yields_neutral_score(frame):
    empty_df, features_df = (
        extract_document_features(frame(r, DOCS_SCHEMA))
        for r in ([], [(1, "word"), (2, None)])
    )
    for positive_df, unlabelled_df in [
        (empty_df, features_df),
        (features_df, empty_df),
    ]:
        neutral_classifier = QualityClassifier.fit(positive_df, unlabelled_df)
        assert rows(neutral_classifier.score_measured(features_df)) == [
            (1, 0.5),
            (2, 0.0),
        ]
    assert rows(neutral_classifier.score_measured(empty_df)) == []
