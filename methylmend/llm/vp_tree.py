"""A vantage-point tree for batched maximum inner product search (MIPS).

Inner products do not satisfy the triangle inequality, so vectors are divided by the maximum norm
and augmented with an extra dimension that places them on the unit sphere. Euclidean distance to a
query then decreases as the inner product increases (Bachrach et al., 2014).
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

# Floating-point tolerances for distances on the unit sphere and inner products of unit vectors.
_DISTANCE_TOLERANCE = 1e-6
_SCORE_TOLERANCE = 1e-10
_COMPONENTS_PER_BATCH = 1 << 18


class NeighbourSearchResult(NamedTuple):
    """Search results, one entry per query-neighbour pair, and the number of pairs compared."""

    query_ids: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    n_compared: int


class VantagePointTree(NamedTuple):
    """A balanced tree whose leaves are evenly sized slices of ``ids`` and ``vectors``.

    Internal node i has two children: 2i + 1 holds the points within ``radii[i]`` of
    ``vantages[i]``, and 2i + 2 holds those at least that far away.
    """

    ids: np.ndarray
    vectors: np.ndarray
    vantages: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int
    ) -> VantagePointTree:
        norms = _norms(vectors)
        max_norm = norms.max()
        points = np.column_stack(
            [vectors / max_norm, np.sqrt(1 - (norms / max_norm) ** 2)]
        )
        n_internal = 2 ** max(0, math.ceil(math.log2(len(ids) / leaf_size))) - 1
        vantages = np.empty((n_internal, points.shape[1]))
        radii = np.empty(n_internal)
        order, spans = np.argsort(ids), [(0, len(ids))]
        for node in range(n_internal):
            start, stop = spans[node]
            mid = (start + stop) // 2
            members = order[start:stop]
            # Pick the point farthest from the parent's vantage point, as it lies on the boundary.
            vantages[node] = points[members[-1]]
            distances = _chord_distance(points[members] @ vantages[node])
            distance_order = np.argsort(distances, kind="stable")
            order[start:stop] = members[distance_order]
            radii[node] = distances[distance_order[mid - start]]
            spans += [(start, mid), (mid, stop)]
        return cls(ids[order], vectors[order], vantages, radii)

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        relaxation: float = 1.0,
        exclude_self: bool = True,
    ) -> NeighbourSearchResult:
        """Find each query's top ``k`` neighbours by inner product, breaking ties by smallest id.

        The first pass scans the leaf containing each query. The second prunes any subtree whose
        distance lower bound, times ``relaxation``, exceeds the current k-th best distance.
        """
        top_k = _TopKCandidates(self, query_ids, queries, k, exclude_self)
        unit_queries = top_k.queries / _norms(queries)[:, None]

        def visit(
            node: int, start: int, stop: int, rows, bounds, first_pass: bool
        ) -> None:
            """Search a subtree. ``bounds`` are distance lower bounds, or -1 for queries in it."""
            is_leaf = node >= len(self.radii)
            if first_pass:
                should_visit = bounds < 0
            else:
                should_visit = (
                    bounds - _DISTANCE_TOLERANCE
                ) * relaxation <= top_k.reach(rows)
                if is_leaf:
                    should_visit &= bounds >= 0
            rows = rows[should_visit]
            bounds = bounds[should_visit]
            if not len(rows):
                return
            if is_leaf:
                top_k.scan(rows, slice(start, stop))
                return
            margin = (
                _chord_distance(unit_queries[rows] @ self.vantages[node, :-1])
                - self.radii[node]
            )
            far_bounds = np.maximum(bounds, np.abs(margin))
            mid = (start + stop) // 2
            visit(
                2 * node + 1,
                start,
                mid,
                rows,
                np.where(margin < 0, bounds, far_bounds),
                first_pass,
            )
            visit(
                2 * node + 2,
                mid,
                stop,
                rows,
                np.where(margin < 0, far_bounds, bounds),
                first_pass,
            )

        for first_pass in (True, False):
            visit(
                0,
                0,
                len(self.ids),
                np.arange(len(queries)),
                np.full(len(queries), -1.0),
                first_pass,
            )
        return top_k.neighbours()


class _TopKCandidates:
    """The current top ``k`` candidates for each query, sorted by descending score."""

    def __init__(
        self,
        tree: VantagePointTree,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        exclude_self: bool,
    ) -> None:
        self.tree = tree
        self.query_ids = query_ids
        self.k = k
        self.exclude_self = exclude_self
        self.queries = queries.astype(np.float64)
        self.ceilings = _norms(queries) * _norms(tree.vectors).max()
        self.scores = np.full((len(queries), k), -np.inf)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.n_compared = 0

    def reach(self, rows: np.ndarray) -> np.ndarray:
        """Return each query's search radius, within which a point can still enter the top k."""
        return _chord_distance(self.scores[rows, -1] / self.ceilings[rows])

    def scan(self, rows: np.ndarray, leaf: slice) -> None:
        """Prefilter a leaf with a matrix product, then rescore the candidate pairs exactly."""
        ids = self.tree.ids[leaf]
        vectors = self.tree.vectors[leaf].astype(np.float64)
        approx_scores = self.queries[rows] @ vectors.T
        self.n_compared += approx_scores.size
        threshold = self.scores[rows, -1]
        if len(ids) > self.k and (unfilled := np.isinf(threshold)).any():
            threshold[unfilled] = np.partition(approx_scores[unfilled], -self.k - 1)[
                :, -self.k - 1
            ]
        row, column = np.nonzero(
            approx_scores
            >= (threshold - _SCORE_TOLERANCE * self.ceilings[rows])[:, None]
        )
        row = rows[row]
        if self.exclude_self:
            is_not_self = self.query_ids[row] != ids[column]
            row = row[is_not_self]
            column = column[is_not_self]
        batch_size = max(1, _COMPONENTS_PER_BATCH // vectors.shape[1])
        for start in range(0, len(row), batch_size):
            query_idx = row[start : start + batch_size]
            point_idx = column[start : start + batch_size]
            # Sum left to right so identical vectors get identical scores regardless of position.
            scores = np.cumsum(self.queries[query_idx] * vectors[point_idx], axis=1)[
                :, -1
            ]
            self._admit(query_idx, ids[point_idx], scores)

    def neighbours(self) -> NeighbourSearchResult:
        row, rank = np.nonzero(self.scores > -np.inf)
        results = self.query_ids[row], self.ids[row, rank], self.scores[row, rank]
        return NeighbourSearchResult(*results, self.n_compared)

    def _admit(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        unique_rows = np.unique(rows)
        rows = np.append(np.repeat(unique_rows, self.k), rows)
        ids = np.append(self.ids[unique_rows], ids)
        scores = np.append(self.scores[unique_rows], scores)
        order = np.lexsort((ids, -scores, rows))
        top_k_idx = order[
            np.searchsorted(rows[order], unique_rows)[:, None] + np.arange(self.k)
        ]
        self.ids[unique_rows], self.scores[unique_rows] = (
            ids[top_k_idx],
            scores[top_k_idx],
        )


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors.astype(np.float64), axis=1)


def _chord_distance(cosines: np.ndarray) -> np.ndarray:
    """Convert cosine similarities to Euclidean distances between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
