"""Model search for a single model shared by all samples."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from methylmend.columns import SAMPLE
from methylmend.models.absolute_boosting import fit_boosted_folds
from methylmend.models.fitting import ABSOLUTE_BOOSTED_NO, BoostedFolds
from methylmend.models.search import ModelSearch

# Placeholder sample name used in reports on the shared model.
WHOLE_COHORT = "all samples"


def pool_samples(df: DataFrame) -> DataFrame:
    """Add a ``pool`` column that assigns all samples to one group."""
    # A plain literal would be constant-folded, leaving joins on this column without a join key.
    return df.withColumn("pool", F.when(F.col(SAMPLE).isNotNull(), WHOLE_COHORT))


@dataclass(frozen=True)
class SharedSearch(ModelSearch):
    """A model search over the output of ``pool_samples``.

    The fifth candidate is an MLlib boosted model with absolute-error loss. It is ranked on the
    same held-out rows as the other models and included in their ensembles. Its fit time counts
    against the budget, but once started it always runs to completion.
    """

    key: str = "pool"

    @cached_property
    def _boosted(self) -> BoostedFolds:
        options = self.options
        if (
            not options.shared_boosting_rounds
            or options.max_models < ABSOLUTE_BOOSTED_NO
        ):
            return BoostedFolds()
        return fit_boosted_folds(self._summary, options)
