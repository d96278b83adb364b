"""Positive-unlabelled (PU) learning: train a logistic model without labelled negatives.

Training minimises the non-negative risk of Kiryo et al. (2017). The class prior (the fraction of
unlabelled rows that are positive) comes from the best-bin estimator of Garg et al. (2021).

At each step Spark sums the loss and its derivatives over all unlabelled rows, so the model is
independent of partitioning. Only a bounded set of positives is held in memory.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from methylmend.llm.tasks import as_matrix, map_vectors, sum_over_batches
from methylmend.runtime.scratch import materialise

# Start points of the ramp features, in standard deviations from the median of the positives.
_KNOTS = (2.0, 4.0)
_MIN_SPREAD, _MIN_PRIOR = 0.02, 0.01
_RIDGE, _MAX_STEPS = 0.1, 200
_STEP_LENGTHS = (2, 1, 0.3, 0.05, 4, 8, 16)
_SCORE_BINS = 200


@dataclass(frozen=True)
class PUModel:
    """A logistic model on each feature's signed deviation from the median of the positives.

    ``prior`` is the estimated fraction of positives among the unlabelled rows.
    """

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    @classmethod
    def undecided(cls, centre: np.ndarray, spread: np.ndarray) -> PUModel:
        """Return a zero-weight model that predicts 0.5 for every row."""
        return cls(centre, spread, np.zeros(1 + 2 * len(_KNOTS) * len(centre)), 0.5)

    def inputs(self, features: np.ndarray) -> np.ndarray:
        z_scores = ((features - self.centre) / self.spread).astype(np.float32)
        ramps = [
            np.clip((s * z_scores - knot) / knot, 0, 1)
            for s in (1, -1)
            for knot in _KNOTS
        ]
        return np.hstack([np.ones((len(features), 1), np.float32), *ramps])

    def predict(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid((self.inputs(features) * self.weights).sum(axis=1))


class LossStats(NamedTuple):
    """The mean loss over a set of rows, with its gradient and a bound on its curvature."""

    value: float
    gradient: np.ndarray
    curvature: np.ndarray

    def plus(self, scale: float, other: LossStats) -> LossStats:
        scales = scale, scale, abs(scale)
        return LossStats(
            *(left + s * right for left, s, right in zip(self, scales, other))
        )


def fit_pu_model(
    positives: np.ndarray,
    unlabelled: DataFrame,
    prior: float | None = None,
    tolerance: float = 1e-5,
) -> PUModel:
    """Fit a model to a non-empty matrix of positives and a DataFrame with a ``features`` column.

    Training stops at the first step that reduces the risk by less than ``tolerance``.
    """
    spread = np.maximum(positives.std(axis=0), _MIN_SPREAD)
    model = PUModel.undecided(np.median(positives, axis=0), spread)
    unlabelled = materialise(unlabelled.select("features").hint("rebalance"))
    if unlabelled.isEmpty():
        return model
    # The initial model only ranks rows. It is evaluated on the held-out half of the positives.
    ranker = _minimise_risk(model, positives[::2], unlabelled, None, 100 * tolerance)
    if prior is None:
        held_out_bins = _score_bins(ranker.predict(positives[1::2]))
        prior = estimate_best_bin_prior(
            held_out_bins, _count_score_bins(ranker, unlabelled)
        )
    return replace(
        _minimise_risk(ranker, positives, unlabelled, prior, tolerance), prior=prior
    )


def risk_terms(
    weights: np.ndarray,
    positive_inputs: np.ndarray,
    unlabelled_loss: LossStats,
    prior: float,
) -> tuple[LossStats, LossStats]:
    """Return ``prior * R+(P)`` and ``R-(U) - prior * R-(P)`` under the sigmoid loss.

    The second term is an unbiased estimate of the loss on negatives. It only falls below zero
    through overfitting, so the optimiser clamps it at zero.
    """
    loss_as_negatives = mean_loss(positive_inputs, weights)
    return LossStats(prior, 0, 0).plus(-prior, loss_as_negatives), unlabelled_loss.plus(
        -prior, loss_as_negatives
    )


def mean_loss(
    inputs: np.ndarray, weights: np.ndarray, logistic: bool = False
) -> LossStats:
    """Return the mean sigmoid or logistic loss, treating every row as a negative."""
    return _average_loss_sums(
        _loss_sums(inputs, weights[None], logistic), 1, len(weights)
    )[0]


def estimate_best_bin_prior(
    positive_bins: np.ndarray, unlabelled_bins: np.ndarray
) -> float:
    """Estimate the class prior from positive and unlabelled histograms in ascending score order.

    Above any threshold, the fraction of unlabelled rows is at least the prior times the fraction
    of positives, with equality once no negatives remain. The estimate is the ratio of these tail
    fractions at the threshold that minimises its upper confidence bound. Remaining negatives can
    only bias it upwards, so one standard error is subtracted. Returns 0.5 without positives.
    """
    if not positive_bins.sum():
        return 0.5
    histograms = (positive_bins, unlabelled_bins)
    positive_tail, unlabelled_tail = (
        np.cumsum(bins[::-1]) / bins.sum() for bins in histograms
    )
    positive_tail, unlabelled_tail = (
        positive_tail[positive_tail > 0],
        unlabelled_tail[positive_tail > 0],
    )
    margin = sum(math.sqrt(math.log(40) / (2 * bins.sum())) for bins in histograms)
    best_bin = np.argmin((unlabelled_tail + margin) / positive_tail)
    fractions = (positive_tail[best_bin], unlabelled_tail[best_bin])
    std_error = math.sqrt(
        sum(q * (1 - q) / bins.sum() for q, bins in zip(fractions, histograms))
    )
    return float(
        np.clip(
            (unlabelled_tail[best_bin] - std_error) / positive_tail[best_bin],
            _MIN_PRIOR,
            1,
        )
    )


def _minimise_risk(
    model: PUModel,
    positives: np.ndarray,
    unlabelled: DataFrame,
    prior: float | None,
    tolerance: float,
) -> PUModel:
    """Minimise the PU risk by Newton's method, or the P-vs-U logistic loss if ``prior`` is None.

    The line search evaluates several step lengths in one pass over the rows. The ridge penalty is
    inversely proportional to the number of positives.
    """
    positive_inputs = model.inputs(positives)
    n_weights = len(model.weights)
    ridge = _RIDGE / len(positive_inputs) * np.eye(n_weights)
    logistic = prior is None

    def compute_terms(
        weights: np.ndarray, unlabelled_loss: LossStats
    ) -> tuple[LossStats, LossStats]:
        penalty = LossStats(weights @ ridge @ weights / 2, ridge @ weights, ridge)
        if logistic:
            return (
                penalty.plus(1, mean_loss(-positive_inputs, weights, logistic)),
                unlabelled_loss,
            )
        positive_risk, negative_risk = risk_terms(
            weights, positive_inputs, unlabelled_loss, prior
        )
        return penalty.plus(1, positive_risk), negative_risk

    candidates, risk = model.weights[None], math.inf
    for _ in range(_MAX_STEPS):
        sums = sum_over_batches(
            unlabelled, partial(_sum_batch, model, candidates, logistic)
        )
        terms = [
            *map(compute_terms, candidates, _average_loss_sums(sums, *candidates.shape))
        ]
        risks = [
            positive.value + max(negative.value, 0) for positive, negative in terms
        ]
        best = int(np.argmin(risks))
        if risks[best] < risk:
            model = replace(model, weights=candidates[best])
        if risks[best] > risk - tolerance:
            break
        risk = risks[best]
        candidates = model.weights + np.outer(_STEP_LENGTHS, _newton_step(*terms[best]))
    return model


def _newton_step(positive: LossStats, negative: LossStats) -> np.ndarray:
    """Return the Newton step for ``positive + max(0, negative)``, stopping at ``negative = 0``."""
    curvature = positive.curvature + negative.curvature
    positive_step, negative_step = np.linalg.solve(
        curvature, np.transpose([positive.gradient, negative.gradient])
    ).T
    multiplier = (negative.value - negative.gradient @ positive_step) / max(
        negative.gradient @ negative_step, 1e-300
    )
    return -positive_step - min(max(multiplier, 0), 1) * negative_step


def _sum_batch(
    model: PUModel, candidates: np.ndarray, logistic: bool, batch: pa.RecordBatch
) -> np.ndarray:
    return _loss_sums(model.inputs(as_matrix(batch["features"])), candidates, logistic)


def _loss_sums(
    inputs: np.ndarray, candidates: np.ndarray, logistic: bool
) -> np.ndarray:
    """Sum the loss statistics for each candidate weight vector into a flat array.

    The layout is the row count, all losses, all gradients, then the first candidate's curvature.
    """
    inputs = inputs.astype(float)
    logits = candidates @ inputs.T
    probs = _sigmoid(logits)
    sigmoid_grads = probs * (1 - probs)
    losses, loss_grads = (
        (np.logaddexp(0, logits), probs) if logistic else (probs, sigmoid_grads)
    )
    sums = (
        len(inputs),
        losses.sum(axis=1),
        loss_grads @ inputs,
        inputs.T * sigmoid_grads[0] @ inputs,
    )
    return np.concatenate([np.ravel(part) for part in sums])


def _average_loss_sums(
    sums: np.ndarray, n_candidates: int, n_weights: int
) -> list[LossStats]:
    losses, derivatives = np.split(sums[1:] / sums[0], [n_candidates])
    gradients, curvature = np.split(derivatives.reshape(-1, n_weights), [n_candidates])
    return [
        LossStats(loss, gradient, curvature)
        for loss, gradient in zip(losses, gradients)
    ]


def _score_bins(scores: np.ndarray) -> np.ndarray:
    return np.bincount((scores * _SCORE_BINS).astype(int), minlength=_SCORE_BINS + 1)


def _count_score_bins(model: PUModel, df: DataFrame) -> np.ndarray:
    bin_index = F.floor(map_vectors(F.col("features"), model.predict) * _SCORE_BINS)
    counts = dict(df.select(bin_index.alias("bin")).groupBy("bin").count().collect())
    return np.array([counts.get(i, 0) for i in range(_SCORE_BINS + 1)])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
