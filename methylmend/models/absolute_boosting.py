"""MLlib gradient-boosted trees with absolute loss, used as a candidate in the model search.

The other tree models estimate means, which are sensitive to outliers. These estimate medians.
Boosting makes about a hundred passes over its input, so it trains on the weighted bands of a
summary (see ``cells``), whose count does not grow with the number of training rows.

One model is trained independently on each fold. A multi-fold model is the average of the per-fold
models, so cross-validation and the final fit need no further boosting.
"""

from __future__ import annotations

import math
import re
import time
from functools import partial

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from methylmend.columns import FEATURES, LABEL
from methylmend.models.fitting import BoostedFolds
from methylmend.models.trees import NO_SPLIT, Tree
from methylmend.options import SearchOptions
from methylmend.runtime.concurrency import run_concurrently

_MAX_DEPTH = 4
# Maximum change to a prediction per boosting round, in percentage points. MLlib caps the step size
# at 1, so labels are divided by this factor before training.
_STEP_SCALE = 3.0
_NODE = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


def fit_boosted_folds(summary: DataFrame, options: SearchOptions) -> BoostedFolds:
    """Fit one GBT model per fold of a sample or pool summary. Runs several Spark jobs per round."""
    start_time = time.monotonic()
    grid_shape = options.grid_shape
    bin_cols = [
        F.expr(f"cell div {math.prod(grid_shape[i + 1 :])} % {grid_shape[i]}").alias(
            name
        )
        for i, name in enumerate(FEATURES)
    ]
    label_col = (F.col(LABEL) / F.col("n") / _STEP_SCALE).alias("label")
    bands = summary.filter(F.col("band").isNotNull()).select(
        "own_fold", "n", label_col, *bin_cols
    )
    bands = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(bands)
    fold_dfs = [
        bands.filter(F.col("own_fold") == fold) for fold in range(options.folds)
    ]
    trees = run_concurrently(
        summary.sparkSession,
        *[partial(_fit_boosted_trees, fold_df, options) for fold_df in fold_dfs],
    )
    return BoostedFolds(trees, time.monotonic() - start_time)


def convert_mllib_tree(model: DecisionTreeRegressionModel) -> Tree:
    """Convert an MLlib tree trained on binned features to a ``Tree`` for storage and scoring."""
    depth = model.depth
    node_matches = _NODE.finditer(model.toDebugString)
    n_splits = (1 << depth) - 1
    features = np.zeros(n_splits, np.int8)
    thresholds = np.full(n_splits, NO_SPLIT, np.int8)
    leaves = np.zeros(n_splits + 1)

    def parse_subtree(position: int, level: int) -> None:
        feature, threshold, prediction = next(node_matches).groups()
        if prediction:
            # A leaf above full depth has no splits below it, so its rows all reach its leftmost descendant.
            leaves[position << (depth - level)] = float(prediction)
            return
        node_index = (1 << level) - 1 + position
        features[node_index], thresholds[node_index] = int(feature), math.floor(
            float(threshold)
        )
        parse_subtree(2 * position, level + 1)
        parse_subtree(2 * position + 1, level + 1)

    parse_subtree(0, 0)
    return Tree(features, thresholds, leaves)


def _fit_boosted_trees(bands: DataFrame, options: SearchOptions) -> list[Tree]:
    if bands.isEmpty():
        return []
    estimator = GBTRegressor(
        lossType="absolute",
        weightCol="n",
        maxIter=options.shared_boosting_rounds,
        stepSize=1.0,
        maxDepth=_MAX_DEPTH,
        maxBins=max(options.grid_shape),
        seed=options.seed,
    )
    # The grid limits the bands to a few megabytes, so they fit in one partition. Sort them because
    # row order determines the candidate split thresholds.
    model = estimator.fit(bands.repartition(1).sortWithinPartitions(*FEATURES, "label"))
    weighted_trees = zip(model.trees, model.treeWeights)
    return [
        convert_mllib_tree(tree).scaled(_STEP_SCALE * weight)
        for tree, weight in weighted_trees
    ]
