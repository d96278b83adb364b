"""A text quality classifier trained on trusted and unlabelled texts, with no negative labels."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from methylmend.llm.pu_learning import PUModel, fit_pu_model
from methylmend.llm.tasks import as_matrix, map_vectors
from methylmend.llm.text_features import FEATURE_NAMES, text_features
from methylmend.runtime.scratch import materialise

DEFAULT_THRESHOLD = 0.3


def extract_document_features(
    documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Materialise each row's ``doc_id`` and ``features`` in a single scan of the texts."""
    features = text_features(F.col(text_column)).alias("features")
    return materialise(documents.select(F.col(id_column).alias("doc_id"), features))


@dataclass(frozen=True)
class QualityClassifier:
    """Scores a text from 0 to 1 as the probability that it belongs to the trusted class.

    The score depends only on the full text, so duplicate rows get the same score and null ids have
    no effect. A text that is null or has no words scores 0.
    """

    model: PUModel

    @classmethod
    def fit(
        cls,
        trusted: DataFrame,
        unlabelled: DataFrame,
        *,
        prior: float | None = None,
        max_positives: int = 20_000,
    ) -> QualityClassifier:
        """Train on two outputs of ``extract_document_features``.

        If either is empty, every text that contains words scores 0.5.

        Args:
            trusted: Known high-quality documents. They may also appear in ``unlabelled``.
            unlabelled: The unfiltered corpus, which is used in full.
            prior: Fraction of high-quality documents in ``unlabelled``. Estimated if omitted.
            max_positives: Maximum number of rows to sample from ``trusted``, selected by hash.
        """
        if prior is not None and not 0 < prior <= 1:
            raise ValueError("prior must be above 0 and at most 1")
        sample = trusted.orderBy(F.xxhash64("doc_id", "features")).limit(max_positives)
        positives = sample.select("features").toArrow()["features"]
        if not len(positives):
            return cls(
                PUModel.undecided(
                    np.zeros(len(FEATURE_NAMES)), np.ones(len(FEATURE_NAMES))
                )
            )
        return cls(fit_pu_model(as_matrix(positives), unlabelled, prior))

    def score(self, text: Column) -> Column:
        return map_vectors(text_features(text), partial(_predict, self.model))

    def score_measured(self, features_df: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` for the output of ``extract_document_features``."""
        score = map_vectors(F.col("features"), partial(_predict, self.model))
        return features_df.select("doc_id", score.alias("score"))

    def keep_good(
        self,
        documents: DataFrame,
        threshold: float = DEFAULT_THRESHOLD,
        *,
        text_column: str = "text",
    ) -> DataFrame:
        """Filter to rows scoring at least ``threshold``, keeping all columns, without a shuffle."""
        return documents.filter(self.score(F.col(text_column)) >= threshold)


def _predict(model: PUModel, features: np.ndarray) -> np.ndarray:
    has_words = features[:, FEATURE_NAMES.index("length")] > 0
    return model.predict(features) * has_words
