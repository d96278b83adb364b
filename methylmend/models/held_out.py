"""Out-of-fold predictions and error metrics for a batch of rows from one held-out fold."""

from __future__ import annotations

import time
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from methylmend.columns import LABEL, SAMPLE_SITE_KEY
from methylmend.models.fitting import ABSOLUTE_NO, FAMILY_ENSEMBLE_NO, LINEAR_NO
from methylmend.models.scoring import make_predictor

LABELLED_COLUMNS = [*SAMPLE_SITE_KEY, LABEL, "fold"]

ERROR_SUM_FIELDS = (
    "fold int, model_no int, run_no int, family string, settings string, seconds double, "
    "predict_seconds double, n bigint, absolute double, squared double, logarithmic double"
)
_FAMILIES = ["linear", "forest", "boosted", "ensemble"]
FAMILY_PREDICTION_FIELDS = ", ".join(f"{family}_pred double" for family in _FAMILIES)
MODEL_PREDICTION_FIELDS = (
    "model_preds array<double>, absolute_pred double, ensemble_pred double"
)


def compute_error_sums(key: str, rows: pa.Table, models: list[dict]) -> pa.Table:
    """Return one row per model with ``key`` and ``ERROR_SUM_FIELDS``."""
    label, error_sums = rows[LABEL].to_numpy(), []
    for model, preds, seconds in _iter_predictions(rows, models):
        log_error = np.log1p(np.maximum(preds, 0)) - np.log1p(label)
        error_sums.append(
            {name: model[name] for name in (key, "family", "settings", "seconds")}
            | {name: np.int32(model[name]) for name in ("fold", "model_no", "run_no")}
            | {"predict_seconds": seconds, "n": len(label)}
            | {"absolute": np.abs(preds - label).sum()}
            | {
                "squared": np.sum((preds - label) ** 2),
                "logarithmic": np.sum(log_error**2),
            }
        )
    return pa.Table.from_pylist(error_sums)


def predict_by_family(rows: pa.Table, models: list[dict]) -> pa.Table:
    """Predict with the best model of each family and with their ensemble.

    Returns ``LABELLED_COLUMNS`` and ``FAMILY_PREDICTION_FIELDS``, with nulls for missing families.
    """
    ensemble = next(
        (model for model in models if model["model_no"] == FAMILY_ENSEMBLE_NO), None
    )
    model_nos = [FAMILY_ENSEMBLE_NO, *ensemble["parts"]] if ensemble else [LINEAR_NO]
    selected = [model for model in models if model["model_no"] in model_nos]
    by_family = {
        model["family"]: preds for model, preds, _ in _iter_predictions(rows, selected)
    }
    return _beside_labels(
        rows, {f"{family}_pred": by_family.get(family) for family in _FAMILIES}
    )


def predict_by_model(rows: pa.Table, models: list[dict]) -> pa.Table:
    """Predict with each model and return ``LABELLED_COLUMNS`` and ``MODEL_PREDICTION_FIELDS``.

    ``model_preds`` is ordered by model number, up to ``n_finished``.
    """
    by_model = {
        model["model_no"]: preds for model, preds, _ in _iter_predictions(rows, models)
    }
    matrix = np.column_stack(
        [by_model[n] for n in range(LINEAR_NO, models[0]["n_finished"] + 1)]
    )
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    columns = {
        "model_preds": pa.ListArray.from_arrays(offsets, matrix.ravel()),
        "absolute_pred": by_model.get(ABSOLUTE_NO),
        # The lowest-numbered model has the most members and covers every base model.
        "ensemble_pred": by_model[min(by_model)],
    }
    return _beside_labels(rows, columns)


def _beside_labels(rows: pa.Table, columns: dict) -> pa.Table:
    nulls = pa.nulls(len(rows), pa.float64())
    filled = {
        name: nulls if column is None else column for name, column in columns.items()
    }
    return pa.table({name: rows[name] for name in LABELLED_COLUMNS} | filled)


def _iter_predictions(
    rows: pa.Table, models: list[dict]
) -> Iterator[tuple[dict, np.ndarray, float]]:
    """Yield each model with its predictions and prediction time in seconds.

    Ensemble predictions are accumulated as the base models are scored. An ensemble's time is the
    total for its members with non-zero weight.
    """
    predict = make_predictor(rows, models[0])
    ensembles = [model for model in models if model["model_no"] < LINEAR_NO]
    ensemble_preds = [np.full(len(rows), ensemble["offset"]) for ensemble in ensembles]
    ensemble_seconds = np.zeros(len(ensembles))
    for model in sorted(models, key=lambda model: model["model_no"])[len(ensembles) :]:
        start_time = time.perf_counter()
        preds = predict(model)
        seconds = time.perf_counter() - start_time
        yield model, preds, seconds
        for idx, ensemble in enumerate(ensembles):
            if weight := dict(zip(ensemble["parts"], ensemble["shares"])).get(
                model["model_no"]
            ):
                ensemble_preds[idx] += weight * preds
                ensemble_seconds[idx] += seconds
    yield from zip(ensembles, ensemble_preds, ensemble_seconds)
