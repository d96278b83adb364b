"""Per-fold model search and final refit, each run in Python on one sample's summary table.

Regardless of the number of training rows, a summary has one row per fold and cell, one per fold
and band (see ``cells``), and one per fold with the linear moments.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from methylmend.columns import LABEL
from methylmend.models.cells import FILLED_FEATURES
from methylmend.models.least_absolute import (
    fit_blend_weights,
    column_blocks,
    minimise_absolute_error,
)
from methylmend.models.linear import solve_moments
from methylmend.models.scoring import TREES_TYPE, deserialise_models
from methylmend.models.trees import (
    Hyperparameters,
    Tree,
    distinct_cells,
    sample_hyperparameters,
    fit_trees,
    sum_tree_predictions,
)
from methylmend.options import SearchOptions

# Base models are numbered from 1 in search order. All but these two are tree models, so the first
# three cover three different families. Ensembles are numbered outside this sequence.
LINEAR_NO, ABSOLUTE_NO = 1, 4
FAMILY_ENSEMBLE_NO, FULL_ENSEMBLE_NO = 0, -1
# The tree model that ``BoostedFolds`` replaces when the search has pretrained trees.
ABSOLUTE_BOOSTED_NO = 5

# A fold's model is ``offset`` plus the base models listed in ``parts``, weighted by ``shares``.
# Only base models have weights and trees. The ``trial_*`` fields hold an inner fit that also
# excludes the next fold, which serves as its validation set.
REFIT_FIELDS = f"weights array<double>, trees {TREES_TYPE}"
FIT_FIELDS = (
    f"model_no int, run_no int, family string, settings string, seconds double, {REFIT_FIELDS}, "
    f"trial_weights array<double>, trial_trees {TREES_TYPE}, "
    "offset double, parts array<int>, shares array<double>"
)

_SETTINGS_BY_MODEL_NO = {
    LINEAR_NO: "least squares",
    ABSOLUTE_NO: "least absolute error",
    FAMILY_ENSEMBLE_NO: "best of each family",
    FULL_ENSEMBLE_NO: "all models",
}
_ABSOLUTE_BOOSTED_METADATA = {"family": "boosted", "settings": "absolute loss"}
_SUM_COLUMNS = ["n", *FILLED_FEATURES, LABEL]
_ZERO_WEIGHTS = np.zeros(len(FILLED_FEATURES) + 1)


@dataclass(frozen=True)
class BoostedFolds:
    """Boosted trees pretrained separately on each fold, and the total training time in seconds."""

    trees: Sequence[Sequence[Tree]] = ()
    seconds: float = 0.0

    def mean_of(self, folds: Sequence[int]) -> list[Tree]:
        selected = [
            fold_trees for fold, fold_trees in enumerate(self.trees) if fold in folds
        ]
        return [
            tree.scaled(1 / len(selected))
            for fold_trees in selected
            for tree in fold_trees
        ]


@dataclass(frozen=True)
class _GroupAggregates:
    """Aggregated row groups, each in one cell. ``sums`` holds counts and feature and label sums."""

    bins: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(
        cls, summary: pa.Table, rows: np.ndarray, options: SearchOptions
    ) -> _GroupAggregates:
        """Aggregate the given summary rows by cell and band, copying one column at a time."""
        cells, bands = (
            summary[name].fill_null(0).to_numpy()[rows] for name in ("cell", "band")
        )
        keys = cells.astype(np.int64) << 32 | bands.astype(np.uint32)
        _, first_idx, group_idx = np.unique(
            keys, return_index=True, return_inverse=True
        )
        sums = np.empty((len(_SUM_COLUMNS), len(first_idx)))
        for total, name in zip(sums, _SUM_COLUMNS):
            total[:] = np.bincount(group_idx, summary[name].to_numpy()[rows])
        return cls(
            np.array(np.unravel_index(cells[first_idx], options.grid_shape), np.int8),
            sums,
        )

    @property
    def count(self) -> np.ndarray:
        return self.sums[0]

    @property
    def label(self) -> np.ndarray:
        return self.sums[-1] / self.count

    def predict(self, models: list[tuple[np.ndarray, list[Tree]]]) -> np.ndarray:
        """Return each model's mean prediction for each group."""
        (cells, cell_idx), terms = (
            distinct_cells(self.bins),
            self.sums[:-1] / self.count,
        )
        predictions = np.empty((len(models), len(cell_idx)))
        for model_preds, (weights, trees) in zip(predictions, models):
            model_preds[:] = (
                weights @ terms + sum_tree_predictions(trees, cells)[cell_idx]
            )
        return predictions


@dataclass(frozen=True)
class _PooledFolds:
    """Summary statistics pooled over a subset of folds."""

    cells: _GroupAggregates
    bands: _GroupAggregates
    moments: np.ndarray
    boosted: list[Tree]

    @classmethod
    def pool(
        cls,
        summary: pa.Table,
        folds: Sequence[int],
        options: SearchOptions,
        boosted: BoostedFolds,
    ) -> _PooledFolds:
        source_fold = summary["own_fold"].to_numpy()
        rows = np.concatenate([np.flatnonzero(source_fold == fold) for fold in folds])
        has_cell, is_band = (
            summary[name].is_valid().to_numpy()[rows] for name in ("cell", "band")
        )
        moments = np.array(
            [summary["moments"][row].as_py() for row in rows[~has_cell]], float
        )
        fold_moments = moments.reshape(
            -1, len(_SUM_COLUMNS) * (len(_SUM_COLUMNS) + 1) // 2
        )
        masks = has_cell & ~is_band, is_band
        cells, bands = (
            _GroupAggregates.of(summary, rows[mask], options) for mask in masks
        )
        trees = boosted.mean_of(np.unique(source_fold[rows]).tolist())
        return cls(cells, bands, fold_moments.sum(axis=0), trees)

    def fit(self, model_no: int, seed: int) -> tuple[np.ndarray, list[Tree]]:
        cells, bands = self.cells, self.bands
        if model_no == ABSOLUTE_BOOSTED_NO and self.boosted:
            return _ZERO_WEIGHTS, self.boosted
        if params := _get_hyperparameters(model_no, seed):
            return _ZERO_WEIGHTS, fit_trees(
                params, cells.bins, cells.count, cells.label
            )
        if model_no == ABSOLUTE_NO and len(bands.count):
            return (
                minimise_absolute_error(bands.sums[:-1].T, bands.sums[-1], 1e-4)[0],
                [],
            )
        return solve_moments(self.moments), []


def search_fold(
    summary: pa.Table, earlier: pa.Table, options: SearchOptions, boosted: BoostedFolds
) -> list[dict]:
    """Fit models missing from ``earlier`` up to the time or model limit, then fit the ensembles.

    ``summary`` contains only the other folds, so a fold's labels cannot leak into its own models.
    Ensemble members and weights are selected on the next fold, using inner fits that exclude it.
    """
    folds = range(options.folds)
    next_fold = (summary["fold"][0].as_py() + 1) % options.folds
    splits = folds, [fold for fold in folds if fold != next_fold], [next_fold]
    train, inner_train, validation = (
        _PooledFolds.pool(summary, s, options, boosted) for s in splits
    )
    fits = {fit["model_no"]: fit for fit in deserialise_models(earlier)}
    existing = set(fits)
    run_no = 1 + max((fit["run_no"] for fit in fits.values()), default=0)

    # The folds and the final refit run in separate tasks, so split the time budget evenly.
    deadline = time.monotonic() + (options.max_runtime_secs - boosted.seconds) / (
        options.folds + 1
    )
    for model_no in range(LINEAR_NO, options.max_models + 1):
        if model_no > LINEAR_NO and time.monotonic() >= deadline:
            break
        if model_no not in existing:
            fits[model_no] = _fit_candidate(model_no, train, inner_train, options.seed)
            if model_no == ABSOLUTE_BOOSTED_NO and boosted.trees:
                fits[model_no] |= _ABSOLUTE_BOOSTED_METADATA | {
                    "seconds": boosted.seconds / options.folds
                }
    new_fits = [fit for model_no, fit in fits.items() if model_no not in existing]
    new_fits += _fit_ensembles(
        [fits[model_no] for model_no in sorted(fits)], validation.bands
    )
    return [fit | {"run_no": run_no} for fit in new_fits]


def refit_best_model(
    summary: pa.Table, winners: pa.Table, options: SearchOptions, boosted: BoostedFolds
) -> list[dict]:
    """Refit a sample's best model on all folds, averaging ensemble weights across folds.

    The weighted sum of models is flattened into one set of linear weights and one list of trees.
    """
    pooled = _PooledFolds.pool(summary, range(options.folds), options, boosted)
    blend = {}
    for fit in winners.sort_by("fold").to_pylist():
        for model_no, coef in zip(fit["parts"], fit["shares"]):
            blend[model_no] = blend.get(model_no, 0) + coef / len(winners)
    members = [
        (coef, *pooled.fit(model_no, options.seed))
        for model_no, coef in blend.items()
        if coef
    ]
    weights = sum((coef * linear for coef, linear, _ in members), _ZERO_WEIGHTS.copy())
    weights[0] += pc.mean(winners["offset"]).as_py()
    trees = [
        tree.scaled(coef) for coef, _, member_trees in members for tree in member_trees
    ]
    return [{"weights": weights, "trees": trees}]


def _get_hyperparameters(model_no: int, seed: int) -> Hyperparameters | None:
    if model_no in _SETTINGS_BY_MODEL_NO:
        return None
    return sample_hyperparameters(
        model_no - LINEAR_NO - 1 - (model_no > ABSOLUTE_NO), seed
    )


def _fit_candidate(
    model_no: int, train: _PooledFolds, inner_train: _PooledFolds, seed: int
) -> dict:
    start_time = time.monotonic()
    params = _get_hyperparameters(model_no, seed)
    fitted = *train.fit(model_no, seed), *inner_train.fit(model_no, seed)
    return dict(zip(["weights", "trees", "trial_weights", "trial_trees"], fitted)) | {
        "model_no": model_no,
        "family": params.family if params else "linear",
        "settings": repr(params) if params else _SETTINGS_BY_MODEL_NO[model_no],
        "offset": 0.0,
        "parts": [model_no],
        "shares": [1.0],
        "seconds": time.monotonic() - start_time,
    }


def _fit_ensembles(fits: list[dict], validation: _GroupAggregates) -> list[dict]:
    """Fit the best-of-family and all-models ensembles on the validation fold.

    The first requires multiple families, and the second a family with more than one model.
    """
    preds = validation.predict(
        [(fit["trial_weights"], fit["trial_trees"]) for fit in fits]
    )
    label = validation.label
    errors = np.zeros(len(fits))
    best_by_family = {}
    for block in column_blocks(len(label)):
        errors += np.abs(preds[:, block] - label[block]) @ validation.count[block]
    for idx in np.argsort(errors, kind="stable"):
        best_by_family.setdefault(fits[idx]["family"], idx)

    def blend(model_no: int, indices: list[int]) -> dict:
        start_time = time.monotonic()
        member_preds = preds if indices == list(range(len(fits))) else preds[indices]
        offset, *blend_weights = fit_blend_weights(
            member_preds, label, validation.count
        )
        return dict.fromkeys(
            ["weights", "trees", "trial_weights", "trial_trees"], []
        ) | {
            "model_no": model_no,
            "family": "ensemble",
            "settings": _SETTINGS_BY_MODEL_NO[model_no],
            "offset": offset,
            "parts": [fits[idx]["model_no"] for idx in indices],
            "shares": blend_weights,
            "seconds": time.monotonic() - start_time,
        }

    ensembles = (
        [blend(FAMILY_ENSEMBLE_NO, list(best_by_family.values()))]
        if len(best_by_family) > 1
        else []
    )
    if len(fits) > len(best_by_family):
        ensembles.append(blend(FULL_ENSEMBLE_NO, list(range(len(fits)))))
    return ensembles
