"""Imputation using trained regression models."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from methylmend.columns import SAMPLE
from methylmend.models.fitting import FIT_FIELDS
from methylmend.models.linear import fit_linear, predict_linear
from methylmend.models.scoring import MODEL_SCHEMA, predict, predict_in_place
from methylmend.models.search import ModelSearch
from methylmend.models.shared import SharedSearch, pool_samples
from methylmend.operators.filling import fill_from_predictions
from methylmend.options import SearchOptions
from methylmend.plans.cohort import Cohort
from methylmend.runtime.concurrency import run_concurrently
from methylmend.runtime.scratch import materialise, scratch_scope
from methylmend.runtime.sizing import broadcast_if_small, cache_or_materialise
from methylmend.sources.sample_table import SampleTable, find_samples_without_rows

logger = logging.getLogger(__name__)

_LEADERBOARD_SCHEMA = (
    "sample_name string, model_id string, family string, model_rank int, n_train bigint, "
    "mae double, mse double, rmse double, rmsle double, "
    "fit_seconds double, predict_ms_per_row double"
)
_SIZES_SCHEMA = (
    "sample_name string, n_train bigint, n_complete bigint, has_model boolean"
)


@dataclass(frozen=True)
class ModelFolder:
    """Tables that store model search reports and, optionally, the trained models."""

    spark: SparkSession
    path: str

    @property
    def leaderboard(self) -> SampleTable:
        """Every evaluated model, with its error metrics and its fitting and prediction times."""
        return self._table("leaderboard", _LEADERBOARD_SCHEMA)

    @property
    def training_sizes(self) -> SampleTable:
        """Training row counts per sample; ``has_model`` is false if there are too few rows."""
        return self._table("training_sizes", _SIZES_SCHEMA)

    @property
    def leaders(self) -> SampleTable:
        return self._table("leaders", MODEL_SCHEMA)

    @property
    def _fits(self) -> SampleTable:
        return self._table(
            "fits", f"sample_name string, search_id bigint, fold int, {FIT_FIELDS}"
        )

    def report(self, search: ModelSearch, samples: DataFrame) -> None:
        """Overwrite the reports for ``samples``, including samples with no training rows."""
        sample_names = samples.select(F.col(search.key).alias(SAMPLE)).distinct()
        row_counts = search.census.withColumnRenamed(search.key, SAMPLE)
        sizes = cache_or_materialise(
            sample_names.join(row_counts, SAMPLE, "left").fillna(0).fillna(False)
        )
        leaderboard = search.leaderboard.withColumnRenamed(search.key, SAMPLE)
        self.leaderboard.replace(
            leaderboard, find_samples_without_rows(sample_names, leaderboard)
        )
        self.training_sizes.replace(sizes)
        n_too_small = sizes.filter(~F.col("has_model")).count()
        logger.info(
            "reports are in %s; %d samples are too small for a model",
            self.path,
            n_too_small,
        )

    def train_missing(
        self,
        cohort: Cohort,
        options: SearchOptions = SearchOptions(),
        samples_per_batch: int = 250,
    ) -> None:
        """Run a model search for each sample without a stored model, and save its best model.

        Models are saved in batches of about ``samples_per_batch``, so an interruption loses at
        most one batch of work.
        """
        training_df = cohort.training_rows
        samples = cohort.samples
        if self.leaders.exists():
            trained_samples = broadcast_if_small(self.leaders.read().select(SAMPLE))
            training_df = training_df.join(trained_samples, SAMPLE, "left_anti")
            samples = samples.join(trained_samples, SAMPLE, "left_anti")
        n_batches = math.ceil(samples.count() / samples_per_batch)
        batch_col = F.pmod(F.hash(SAMPLE), F.lit(n_batches))
        training_df = training_df.withColumn("batch", batch_col)
        if n_batches > 1:
            training_df = materialise(training_df, partition_by=["batch"])
        for batch_id in range(n_batches):
            with scratch_scope():
                search = ModelSearch(
                    training_df.filter(f"batch = {batch_id}").drop("batch"), options
                )
                self.report(search, samples.filter(batch_col == batch_id))
                self.leaders.replace(search.leaders)

    def extend(
        self, cohort: Cohort, options: SearchOptions = SearchOptions()
    ) -> ModelSearch:
        """Start or resume each sample's persisted search, up to the budgets in ``options``.

        Existing fits are reused. The search restarts for a sample whose training rows have changed.
        Reports are overwritten, as is each best model that has changed. If a sample now has too few
        rows for a model, its stored best model is deleted.
        """
        search = ModelSearch(cohort.training_rows, options, earlier=self._fits.read())
        self._fits.append(search.new_fits)
        self.report(search, cohort.samples)
        join_keys = [SAMPLE, "model_id", "search_id"]
        reusable_models = (
            self.leaders.read()
            .select(*join_keys)
            .filter(~F.col("model_id").startswith("ensemble"))
        )
        changed_models = search.winners.join(reusable_models, join_keys, "left_anti")
        samples_without_model = find_samples_without_rows(
            cohort.samples, search.winners
        )
        self.leaders.replace(
            search.fit_on_all_rows(changed_models), samples_without_model
        )
        return search

    def score(self, cohort: Cohort) -> DataFrame:
        """Predict gap values for samples that have a stored model, without training."""
        return predict(cohort.scoring_rows, self.leaders.read())

    def _table(self, name: str, schema: str) -> SampleTable:
        return SampleTable(self.spark, f"{self.path}/{name}", schema, few_rows=True)


def impute_with_search(
    cohort: Cohort,
    options: SearchOptions = SearchOptions(),
    reports: ModelFolder | None = None,
) -> DataFrame:
    """Impute each sample's gaps with the best model from a search on its own trusted sites.

    The result includes every eligible site; gaps that cannot be predicted have a null value.
    """
    search = ModelSearch(cohort.training_rows, options)
    predictions = _search_and_predict(
        search, cohort.aligned_for_scoring, cohort.samples, reports
    )
    return fill_from_predictions(predictions)


def impute_with_shared_model(
    cohort: Cohort,
    options: SearchOptions = SearchOptions(),
    reports: ModelFolder | None = None,
) -> DataFrame:
    """Impute all samples, even low-coverage ones, with one model selected on pooled trusted sites."""
    search = SharedSearch(pool_samples(cohort.training_rows), options)
    aligned_df = pool_samples(cohort.aligned_for_scoring)
    samples = pool_samples(cohort.samples)
    return fill_from_predictions(
        _search_and_predict(search, aligned_df, samples, reports)
    )


def predict_least_squares(cohort: Cohort) -> DataFrame:
    """Predict the gaps that have both neighbours, using each sample's least-squares model."""
    return predict_linear(cohort.scoring_rows, fit_linear(cohort.training_rows))


def impute_with_least_squares(cohort: Cohort) -> DataFrame:
    """Impute with least-squares models fitted deterministically in one aggregation, with no search."""
    predictions = predict_linear(
        cohort.aligned_for_scoring, fit_linear(cohort.training_rows), "left"
    )
    masked_prediction = F.when(F.col("scored"), F.col("prediction"))
    return fill_from_predictions(
        predictions.withColumn("prediction", masked_prediction)
    )


def _search_and_predict(
    search: ModelSearch,
    aligned_df: DataFrame,
    samples: DataFrame,
    reports: ModelFolder | None,
) -> DataFrame:
    """Refit the best models while writing any reports concurrently, then predict ``scored`` rows."""
    spark = aligned_df.sparkSession
    best_candidates = search.winners
    steps = [lambda: search.fit_on_all_rows(best_candidates)]
    if reports:
        steps.append(lambda: reports.report(search, samples))
    best_models, *_ = run_concurrently(spark, *steps)
    return predict_in_place(aligned_df, best_models, F.col("scored"), search.key)
