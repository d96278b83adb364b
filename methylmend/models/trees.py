"""Random forests and boosted trees fitted on cell summaries aggregated by Spark (see ``cells``).

``bins`` has one row per feature and one column per cell. A model is a list of trees, and its
prediction is the sum of their predictions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

NO_SPLIT = np.iinfo(np.int8).max


class Tree(NamedTuple):
    """A complete binary tree in level order. Bins above a node's threshold go to the right child."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def scaled(self, factor: float) -> Tree:
        return self._replace(leaves=factor * self.leaves)


@dataclass(frozen=True)
class Hyperparameters:
    """Tree model settings. Every ``distance_step`` adjacent distance bins are merged into one."""

    family: str
    depth: int
    min_leaf_rows: int
    n_trees: int
    learning_rate: float = 1.0
    distance_step: int = 1
    seed: int = 0


def sample_hyperparameters(trial_no: int, seed: int) -> Hyperparameters:
    """Return the hyperparameters for the zero-based ``trial_no``, which has no upper bound.

    Trials alternate between forests and boosted trees. Each family starts with sensible defaults.
    Later trials are random: cheap at first, with more trees and finer bins as the search goes on.
    """
    rng = np.random.default_rng([abs(seed), trial_no])
    model_seed = int(rng.integers(1 << 31))
    min_rows = round(2 ** rng.uniform(1.5, 6.5))
    size_factor = rng.uniform(0.6, 1.2) * math.sqrt(max(1, trial_no / 12))
    step = int(rng.choice([2, 4, 4] if trial_no < 20 else [1, 2, 4]))
    if trial_no == 0:
        return Hyperparameters("forest", 7, 20, 8, seed=model_seed)
    if trial_no == 1:
        return Hyperparameters("boosted", 4, 10, 16, 0.3)
    if trial_no % 2 == 0:
        depth = int(rng.integers(5, 8))
        return Hyperparameters(
            "forest", depth, min_rows, round(8 * size_factor), 1.0, step, model_seed
        )
    n_trees = round(14 * size_factor)
    learning_rate = round(rng.uniform(3, 6) / n_trees, 6)
    return Hyperparameters(
        "boosted", int(rng.integers(2, 6)), min_rows, n_trees, learning_rate, step
    )


def fit_trees(
    params: Hyperparameters,
    bins: np.ndarray,
    counts: np.ndarray,
    label_means: np.ndarray,
) -> list[Tree]:
    """Fit a forest or boosted model from each cell's training row count and mean label."""
    # Represent merged bins by their highest bin, so thresholds also apply to the original bins.
    steps = np.array([[params.distance_step]] * 2 + [[1]] * 2, np.int8)
    bins, cell_index = distinct_cells((bins // steps + 1) * steps - 1)
    counts, label_sums = np.bincount(cell_index, counts), np.bincount(
        cell_index, counts * label_means
    )
    builder = _TreeBuilder(params, bins)
    if params.family == "forest":
        rng, label_means = np.random.default_rng(params.seed), label_sums / counts
        bootstrap_counts = (
            rng.poisson(counts).astype(float) for _ in range(params.n_trees)
        )
        fits = (
            builder.tree(n if n.any() else counts, label_means, rng)
            for n in bootstrap_counts
        )
        return [tree.scaled(1 / params.n_trees) for tree, _ in fits]

    base_score = label_sums.sum() / max(counts.sum(), 1)
    no_splits = np.empty(0, np.int8)
    trees = [Tree(no_splits, no_splits, np.array([base_score]))]
    residual = label_sums / counts - base_score
    for _ in range(params.n_trees):
        tree, leaf_index = builder.tree(counts, residual)
        trees.append(tree.scaled(params.learning_rate))
        residual -= trees[-1].leaves.take(leaf_index)
    return trees


def distinct_cells(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct columns of ``bins`` and the inverse indices that reconstruct it."""
    packed = np.ascontiguousarray(bins.T, np.int8).view(np.int32).ravel()
    cells, inverse = np.unique(packed, return_inverse=True)
    return np.ascontiguousarray(cells.view(np.int8).reshape(-1, len(bins)).T), inverse


def sum_tree_predictions(trees: Sequence[Tree], bins: np.ndarray) -> np.ndarray:
    cells = np.arange(bins.shape[1])
    predictions = np.zeros(bins.shape[1])
    for features, thresholds, leaves in trees:
        node = np.zeros_like(cells)
        offsets = features.astype(np.intp) * len(cells)
        for depth in range(len(features).bit_length()):
            level = slice((1 << depth) - 1, None)
            node = _descend(node, offsets[level], thresholds[level], bins, cells)
        predictions += leaves.take(node)
    return predictions


def _descend(
    node: np.ndarray,
    offsets: np.ndarray,
    thresholds: np.ndarray,
    bins: np.ndarray,
    cells: np.ndarray,
) -> np.ndarray:
    """Return each cell's child node. ``offsets`` locates each node's feature in flattened ``bins``."""
    return node + node + (bins.take(offsets.take(node) + cells) > thresholds.take(node))


class _TreeBuilder:
    """Builds trees level by level on a fixed set of cells."""

    def __init__(self, params: Hyperparameters, bins: np.ndarray) -> None:
        self.recipe = params
        self.bins = bins
        self.cells = np.arange(bins.shape[1])
        self.shape = len(bins), int(bins.max(initial=0)) + 1
        self.slots = bins + self.shape[1] * np.arange(len(bins))[:, None]

    def tree(
        self,
        counts: np.ndarray,
        target: np.ndarray,
        rng: np.random.Generator | None = None,
    ) -> tuple[Tree, np.ndarray]:
        """Fit one tree and return it with each cell's leaf index.

        If ``rng`` is given, each node excludes one random feature from its candidate splits.
        """
        (n_features, n_bins), target_sums = self.shape, counts * target
        weights = [
            np.concatenate([stat] * n_features) for stat in (counts, target_sums)
        ]
        node, splits = np.zeros_like(self.cells), []
        for level in range(self.recipe.depth):
            n_nodes = 1 << level
            histogram_index = (self.slots + node * (n_features * n_bins)).ravel()
            histograms = np.array(
                [
                    np.bincount(histogram_index, w, n_nodes * n_features * n_bins)
                    for w in weights
                ]
            )
            cumulative = histograms.reshape(2, n_nodes, n_features, n_bins).cumsum(
                axis=3
            )
            (n_left, left_sum), (n_right, right_sum) = (
                cumulative,
                cumulative[..., -1:] - cumulative,
            )

            gain = left_sum**2 / np.maximum(n_left, 1) + right_sum**2 / np.maximum(
                n_right, 1
            )
            gain[np.minimum(n_left, n_right) < self.recipe.min_leaf_rows] = -1
            if rng is not None:
                gain[np.arange(n_nodes), rng.integers(n_features, size=n_nodes)] = -1
            gain = gain.reshape(n_nodes, -1)
            feature, threshold = np.divmod(gain.argmax(1), n_bins)
            threshold[gain.max(1) < 0] = NO_SPLIT
            splits.append((feature, threshold))
            node = _descend(node, feature * len(node), threshold, self.bins, self.cells)

        n_leaves = 1 << self.recipe.depth
        leaf_counts = np.bincount(node, counts, n_leaves)
        leaves = np.bincount(node, target_sums, n_leaves) / np.maximum(leaf_counts, 1)
        return Tree(*np.hstack(splits).astype(np.int8), leaves), node
