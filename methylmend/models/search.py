"""A cross-validated search for each sample's best regressor."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from methylmend.columns import FEATURES, LABEL, SAMPLE, SAMPLE_SITE_KEY
from methylmend.models import held_out
from methylmend.models.cells import (
    FILLED_FEATURES,
    compute_bin_edges,
    aggregate_cells_and_bands,
    with_model_inputs,
)
from methylmend.models.fitting import (
    ABSOLUTE_NO,
    FIT_FIELDS,
    FULL_ENSEMBLE_NO,
    LINEAR_NO,
    REFIT_FIELDS,
    BoostedFolds,
    refit_best_model,
    search_fold,
)
from methylmend.models.linear import aggregate_moments
from methylmend.models.scoring import apply_models
from methylmend.options import SearchOptions
from methylmend.runtime.scratch import materialise
from methylmend.runtime.sizing import (
    broadcast_if_small,
    cache_or_materialise,
    create_local_dataframe,
    spread,
)

_FOLD_DRAWS = 8
# Fit times vary widely, so schedule several tasks per core to balance the load.
_FITTING_WAVES = 4


@dataclass(frozen=True)
class ModelSearch:
    """Fits linear, forest and boosted models and two ensembles, and ranks them by held-out error.

    One ensemble combines the best model of each family, and the other combines all models. Both
    minimise absolute error, the ranking metric, as does one of the linear models.

    The training rows are scanned six times regardless of the number of samples, models and folds:
    once each for the per-sample statistics, bins, linear moments, cells, bands and errors. The
    rows are never subsampled.

    Attributes:
        training: Training data in the format of ``Cohort.training_rows``.
        options: The search budgets, applied separately to each value of ``key``.
        key: The string column that groups the rows for fitting.
        earlier: The ``new_fits`` of previous runs. Fits with the same rows, folds and grid are
            reused and count towards ``max_models``.
    """

    training: DataFrame
    options: SearchOptions = SearchOptions()
    key: str = SAMPLE
    earlier: DataFrame | None = None

    @cached_property
    def stored_training(self) -> DataFrame:
        """The materialised training rows, sorted by key within partitions to speed up scoring."""
        return materialise(self.training.sortWithinPartitions(self.key))

    @cached_property
    def census(self) -> DataFrame:
        """Per-sample statistics: ``n_train``, ``n_complete`` (both neighbours) and ``has_model``.

        A random split of a very small sample can leave a fold empty, so several splits are tried
        and the first with no empty fold is used.
        """
        options = self.options
        distinct_fold_counts = [
            F.bit_count(
                F.bit_or(
                    F.call_function("shiftleft", F.lit(1), self._fold(F.lit(draw)))
                )
            )
            for draw in range(_FOLD_DRAWS)
        ]
        valid_draws = [
            F.when(n_folds == options.folds, draw)
            for draw, n_folds in enumerate(distinct_fold_counts)
        ]
        n_complete = F.count(F.col("b_dist") + F.col("f_dist"))
        data_hash = F.bit_xor(F.xxhash64(*SAMPLE_SITE_KEY, LABEL, *FEATURES))
        search_config = F.lit(
            repr((options.seed, options.folds, options.grid_shape, FIT_FIELDS))
        )
        return cache_or_materialise(
            self.stored_training.groupBy(self.key).agg(
                F.count("*").alias("n_train"),
                n_complete.alias("n_complete"),
                (n_complete >= options.min_rows).alias("has_model"),
                F.array(*[F.avg(feature) for feature in FEATURES]).alias(
                    "feature_means"
                ),
                F.coalesce(*valid_draws, F.lit(0)).alias("fold_draw"),
                F.xxhash64(data_hash, search_config).alias("search_id"),
            )
        )

    @cached_property
    def new_fits(self) -> DataFrame:
        """The fits this run adds to ``earlier``, with one row per sample, fold and model."""
        return self._made.where(F.col("model_no") >= LINEAR_NO).join(
            self._modelled.select(self.key, "search_id"), self.key
        )

    @cached_property
    def out_of_fold(self) -> DataFrame:
        """The training rows with their out-of-fold predictions.

        Predictions come from the best linear, forest and boosted models, and their ensemble.
        """
        return self._beside_labels(
            held_out.predict_by_family, held_out.FAMILY_PREDICTION_FIELDS, self._fits
        )

    @cached_property
    def out_of_fold_by_model(self) -> DataFrame:
        """Like ``out_of_fold``, with each individual model's prediction in ``model_preds``.

        The array is ordered by ``model_no`` and covers the models that finished on every fold.
        ``absolute_pred`` repeats the prediction of the absolute-error model, and is null if the
        budget ran out before it was fitted. ``ensemble_pred`` comes from the all-model ensemble.
        """
        last_model_no = F.max("model_no").over(Window.partitionBy(self.key, "fold"))
        n_finished = F.min("last").over(Window.partitionBy(self.key))
        fits = self._fits.repartition(self.key).withColumn("last", last_model_no)
        fits = fits.withColumn("n_finished", n_finished)
        return self._beside_labels(
            held_out.predict_by_model, held_out.MODEL_PREDICTION_FIELDS, fits
        )

    @cached_property
    def trials(self) -> DataFrame:
        """The ``leaderboard`` plus each model's ``model_no``, ``run_no`` and ``settings``."""
        key, n_train = self.key, F.sum("n")
        error_sums = self._on_held_out(
            partial(held_out.compute_error_sums, key),
            f"{key} string, {held_out.ERROR_SUM_FIELDS}",
            self._fits,
        )
        fold_seconds = [
            F.max(F.when(F.col("fold") == fold, F.col("seconds")))
            for fold in self._folds
        ]
        rank_window = Window.partitionBy(key).orderBy("mae", "model_id")
        return cache_or_materialise(
            error_sums.repartition(key)
            .groupBy(key, "model_no", "family", "settings")
            .agg(
                F.max("run_no").alias("run_no"),
                n_train.alias("n_train"),
                (F.sum("absolute") / n_train).alias("mae"),
                (F.sum("squared") / n_train).alias("mse"),
                F.sqrt(F.sum("logarithmic") / n_train).alias("rmsle"),
                sum(map(F.zeroifnull, fold_seconds)).alias("fit_seconds"),
                (1000 * F.sum("predict_seconds") / n_train).alias("predict_ms_per_row"),
            )
            # Drop models that did not finish on every fold, as they were not evaluated on all rows.
            .join(self._modelled.select(key, "n_train"), [key, "n_train"])
            .withColumns(
                {"model_id": _model_id(), "rmse": F.greatest(F.sqrt("mse"), "mae")}
            )
            .withColumn("model_rank", F.row_number().over(rank_window))
        )

    @property
    def leaderboard(self) -> DataFrame:
        """Every finished model with its held-out errors, ranked by mean absolute error.

        ``fit_seconds`` is the total fit time across folds. ``predict_ms_per_row`` is the single-core
        prediction time per held-out row, which for an ensemble includes its members.
        """
        metrics = [
            "n_train",
            "mae",
            "mse",
            "rmse",
            "rmsle",
            "fit_seconds",
            "predict_ms_per_row",
        ]
        return self.trials.select(
            self.key, "model_id", "family", "model_rank", *metrics
        )

    @cached_property
    def winners(self) -> DataFrame:
        """The ``model_id``, ``model_no`` and ``search_id`` of each sample's best model."""
        best = self.trials.where(F.col("model_rank") == 1).select(
            self.key, "model_id", "model_no"
        )
        return best.join(self._modelled.select(self.key, "search_id"), self.key)

    @cached_property
    def leaders(self) -> DataFrame:
        """Each sample's best model, refitted on all its rows, in the schema ``scoring`` expects."""
        return self.fit_on_all_rows(self.winners)

    def fit_on_all_rows(self, best_models: DataFrame) -> DataFrame:
        """Refit a subset of ``winners`` on all their training rows, in the schema of ``leaders``."""
        key = self.key
        best_models = broadcast_if_small(best_models)
        fold_fits = self._fits.join(
            best_models.select(key, "model_no"), [key, "model_no"]
        )
        refitted = _fit_per_group(
            self._summary.join(best_models.select(key), key),
            fold_fits.select(key, "fold", "offset", "parts", "shares"),
            [key],
            partial(refit_best_model, options=self.options, boosted=self._boosted),
            REFIT_FIELDS,
        )
        with_metadata = refitted.join(best_models.select(key, "model_id"), key).join(
            self._modelled, key
        )
        output_columns = [
            key,
            "model_id",
            "search_id",
            "feature_means",
            "edges",
            "weights",
            "trees",
        ]
        return materialise(with_metadata.select(*output_columns))

    @property
    def _folds(self) -> list[int]:
        return list(range(self.options.folds))

    def _fold(self, draw: Column) -> Column:
        site_hash = F.xxhash64(*SAMPLE_SITE_KEY, F.lit(self.options.seed))
        return F.pmod(F.xxhash64(site_hash, draw), F.lit(self.options.folds)).cast(
            "int"
        )

    @cached_property
    def _modelled(self) -> DataFrame:
        """The ``census`` rows and bin ``edges`` of samples with enough data to fit a model."""
        edges = compute_bin_edges(
            self.stored_training, self.key, self.options.grid_shape
        )
        return broadcast_if_small(edges.join(self.census.where("has_model"), self.key))

    @cached_property
    def _rows(self) -> DataFrame:
        rows = self.stored_training.join(self._modelled, self.key)
        return rows.withColumn("fold", self._fold(F.col("fold_draw")))

    @cached_property
    def _summary(self) -> DataFrame:
        """Cell and band aggregates, plus one row of moments, per sample and ``own_fold``."""
        shape = self.options.grid_shape
        keys = [self.key, "own_fold"]
        rows = with_model_inputs(self._rows, shape).withColumnRenamed(
            "fold", "own_fold"
        )
        cells = aggregate_cells_and_bands(rows, keys, shape)
        moments = rows.groupBy(*keys).agg(
            aggregate_moments(FILLED_FEATURES).alias("moments")
        )
        # Use empty arrays: Spark's Arrow writer takes quadratic time on a long run of null arrays.
        cells = cells.withColumn("moments", F.array())
        return materialise(cells.unionByName(moments, allowMissingColumns=True))

    @property
    def _boosted(self) -> BoostedFolds:
        """Empty for per-sample searches, as MLlib would run a separate series of jobs per sample."""
        return BoostedFolds()

    @cached_property
    def _reused(self) -> DataFrame:
        schema = f"{self.key} string, fold int, {FIT_FIELDS}"
        empty_df = create_local_dataframe(self.training.sparkSession, [], schema)
        if self.earlier is None:
            return empty_df
        matching_fits = self.earlier.join(
            self._modelled, [self.key, "search_id"], "left_semi"
        )
        within_budget = matching_fits.where(
            F.col("model_no") <= self.options.max_models
        )
        return within_budget.select(*empty_df.columns)

    @cached_property
    def _made(self) -> DataFrame:
        """This run's models for each ``fold``, fitted on the summaries of the other folds."""
        other_folds = F.explode(F.array_remove(F.lit(self._folds), F.col("own_fold")))
        summaries = self._summary.withColumn("fold", other_folds)
        fit = partial(search_fold, options=self.options, boosted=self._boosted)
        return materialise(
            _fit_per_group(
                summaries,
                self._reused,
                [self.key, "fold"],
                fit,
                FIT_FIELDS,
                _FITTING_WAVES,
            )
        )

    @property
    def _fits(self) -> DataFrame:
        return self._made.unionByName(self._reused).drop("trial_weights", "trial_trees")

    def _beside_labels(self, func: Callable, fields: str, fits: DataFrame) -> DataFrame:
        labelled_fields = self._rows.select(*held_out.LABELLED_COLUMNS).schema.toDDL()
        return self._on_held_out(func, f"{labelled_fields}, {fields}", fits)

    def _on_held_out(self, func: Callable, schema: str, fits: DataFrame) -> DataFrame:
        key = self.key
        return apply_models(
            self._rows.select(*self.stored_training.columns, "fold"),
            self._modelled.select(
                key, (F.col("n_train") / self.options.folds).alias("count")
            ),
            fits.join(self._modelled.select(key, "feature_means", "edges"), key),
            [key, "fold"],
            func,
            schema,
        )


def _fit_per_group(
    summaries: DataFrame,
    models: DataFrame,
    keys: list[str],
    fit: Callable[..., list[dict]],
    fields: str,
    waves: int = 1,
) -> DataFrame:
    """Cogroup summaries and models by ``keys``, and return the output of ``fit`` with the keys."""
    schema = StructType(
        [*summaries.select(*keys).schema, *StructType.fromDDL(fields)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def fit_group(summary: pa.Table, group_models: pa.Table) -> pa.Table:
        key_rows = summary.select(keys)[:1].to_pylist()
        rows = [
            key_row | row for key_row in key_rows for row in fit(summary, group_models)
        ]
        return pa.Table.from_pylist(rows, arrow_schema)

    left, right = (
        spread(df, *keys, waves=waves).groupBy(*keys) for df in (summaries, models)
    )
    return left.cogroup(right).applyInArrow(fit_group, schema)


def _model_id() -> Column:
    numbered_id = F.format_string("%s_%03d", "family", "model_no")
    model_no = F.col("model_no")
    return (
        F.when(model_no == FULL_ENSEMBLE_NO, "ensemble_all")
        .when(model_no == ABSOLUTE_NO, "linear_absolute")
        .when(model_no > LINEAR_NO, numbered_id)
        .otherwise(F.col("family"))
    )
