"""Inner product bounds from the means and standard deviations of vector segments.

Over a segment of n components, the inner product is n * (product of the means + covariance), and
the absolute covariance is at most the product of the standard deviations. Shorter segments give
tighter bounds at a higher cost, so pairs are pruned level by level, from coarse to fine (Hwang, Han
and Ahn, 2012).

The bounds are tight when the variance within a segment is low, which is not true of learned
embeddings. Rotation preserves inner products, so vectors are first rotated to reduce that variance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Number of subsegments each segment is split into at the next level.
_BRANCHING_FACTOR = 4
# Tolerance for rounding error in a bound, relative to the product of the two norms.
_BOUND_TOLERANCE = 1e-9
# Fraction of all pairs at which a full matrix product becomes cheaper than per-pair products.
_DENSITY_THRESHOLD = 1 / 32


@dataclass(frozen=True)
class SummarisedVectors:
    """Integer vectors with their segment summaries, coarsest level first.

    Each level holds the segment means followed by the standard deviations, both scaled by the
    square root of the segment length, so that a bound is a plain inner product of two summaries.
    """

    vectors: np.ndarray
    levels: tuple[np.ndarray, ...]

    @classmethod
    def of(
        cls, vectors: np.ndarray, rotated: np.ndarray | None = None
    ) -> SummarisedVectors:
        """Build summaries, from ``rotated`` if given. Compared vectors must share one rotation."""
        rotated = vectors.astype(float) if rotated is None else rotated
        return cls(
            vectors,
            tuple(
                _summarise(rotated, width)
                for width in _segment_widths(rotated.shape[1])
            ),
        )

    def __getitem__(self, rows: slice) -> SummarisedVectors:
        return SummarisedVectors(
            self.vectors[rows], tuple(level[rows] for level in self.levels)
        )

    @property
    def norms(self) -> np.ndarray:
        return np.linalg.norm(self.levels[0], axis=1)


def fit_smoothing_rotation(sample: np.ndarray) -> np.ndarray:
    """Fit an orthogonal matrix that concentrates the sample vectors' norms in their segment means.

    The leading principal components map to the means of the longest segments, the next ones to the
    differences between their subsegment means, and only the weakest to the standard deviations.
    """
    sample, dims = sample.astype(float), np.arange(sample.shape[1])
    segment_masks = [
        dims // width == (dims // width)[:, None]
        for width in _segment_widths(len(dims))
    ]
    # Each eigenvalue of this sum counts the levels whose segment means capture its eigenvector.
    projection_sum = sum(mask / mask.sum(axis=1) for mask in segment_masks)
    return np.linalg.eigh(sample.T @ sample)[1] @ np.linalg.eigh(projection_sum)[1].T


def find_candidate_pairs(
    left: SummarisedVectors,
    right: SummarisedVectors,
    mask: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right indices of pairs whose score may lie in [``low``, ``high``].

    The range is given per left row, and there are no false negatives. ``mask`` is a boolean matrix,
    left rows by right rows, that selects the pairs to consider.
    """
    tolerance = _BOUND_TOLERANCE * left.norms * right.norms.max(initial=0)
    low, high = low - tolerance, high + tolerance
    row, column = np.nonzero(
        mask & (left.levels[0] @ right.levels[0].T >= low[:, None])
    )
    for depth, (left_level, right_level) in enumerate(zip(left.levels, right.levels)):
        left_negated_std = left_level * np.repeat([1, -1], left_level.shape[1] // 2)
        is_candidate = (
            _inner_products(left_negated_std, right_level, row, column) <= high[row]
        )
        if depth:
            is_candidate &= (
                _inner_products(left_level, right_level, row, column) >= low[row]
            )
        row = row[is_candidate]
        column = column[is_candidate]
    return row, column


def exact_scores(
    left: SummarisedVectors,
    right: SummarisedVectors,
    row: np.ndarray,
    column: np.ndarray,
) -> np.ndarray:
    """Compute the exact inner products of the given pairs.

    Doubles are used where possible: they are faster, and exact as long as no sum reaches 2 ** 53.
    """
    dtype = (
        float
        if left.norms.max(initial=0) * right.norms.max(initial=0) < 2**52
        else np.int64
    )
    left_vectors = left.vectors.astype(dtype)
    right_vectors = right.vectors.astype(dtype)
    return _inner_products(left_vectors, right_vectors, row, column).astype(np.int64)


def _inner_products(
    left: np.ndarray, right: np.ndarray, row: np.ndarray, column: np.ndarray
):
    if len(row) >= _DENSITY_THRESHOLD * len(left) * len(right):
        return (left @ right.T)[row, column]
    return np.einsum("ij,ij->i", left[row], right[column])


def _segment_widths(n_dims: int) -> list[int]:
    widths = [_BRANCHING_FACTOR]
    while _BRANCHING_FACTOR**2 * widths[0] <= n_dims:
        widths.insert(0, _BRANCHING_FACTOR * widths[0])
    return widths


def _summarise(vectors: np.ndarray, width: int) -> np.ndarray:
    starts = np.arange(0, vectors.shape[1], width)
    lengths = np.diff(starts, append=vectors.shape[1])
    means = np.add.reduceat(vectors, starts, axis=1) / lengths
    sum_sq = np.add.reduceat(
        (vectors - np.repeat(means, lengths, axis=1)) ** 2, starts, axis=1
    )
    return np.hstack([means * np.sqrt(lengths), np.sqrt(sum_sq)])
