"""Burkhard-Keller trees over 64-bit fingerprints, built and searched breadth-first."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Edge IDs are ``parent * _N_DISTANCES + distance``, so each node's edges sort by distance.
_N_DISTANCES = 65
_NO_EDGE = -1


def hamming(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


class BKForest(NamedTuple):
    """A forest with one BK-tree per bucket of fingerprints that share the same ``mask`` bits.

    Each edge is labelled with the Hamming distance between child and parent. ``fingerprints`` is
    sorted by bucket, with each bucket's root first. ``edges`` holds each node's incoming edge ID.
    """

    mask: np.ndarray
    fingerprints: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray, mask: int) -> BKForest:
        fingerprints = fingerprints[np.lexsort((fingerprints, fingerprints & mask))]
        buckets = fingerprints & mask
        edges = np.full(len(fingerprints), _NO_EDGE, np.int32)
        pending = np.arange(len(fingerprints))
        parent = np.searchsorted(buckets, buckets)
        while (unplaced := pending != parent).any():
            pending = pending[unplaced]
            parent = parent[unplaced]
            edge_ids = parent * _N_DISTANCES + hamming(
                fingerprints[pending], fingerprints[parent]
            )
            # Attach the first node for each edge ID and make it the parent of the others.
            unique_ids, first, inverse = np.unique(
                edge_ids, return_index=True, return_inverse=True
            )
            edges[pending[first]] = unique_ids
            parent = pending[first][inverse]
        return cls(np.array(mask, np.int64), fingerprints, edges)

    def search(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Find all same-bucket (query, fingerprint) pairs within Hamming distance ``radius``.

        By the triangle inequality, a query at distance d from a node can match only in subtrees
        whose edge distance is between d - radius and d + radius.
        """
        children = np.argsort(self.edges)
        edges = self.edges[children]
        buckets = self.fingerprints & self.mask
        queries = queries[np.isin(queries & self.mask, buckets)]
        nodes = np.searchsorted(buckets, queries & self.mask)
        matched_queries = [queries[:0]]
        matched_fingerprints = [queries[:0]]
        while len(queries):
            distance = hamming(queries, self.fingerprints[nodes])
            within_radius = distance <= radius
            matched_queries.append(queries[within_radius])
            matched_fingerprints.append(self.fingerprints[nodes[within_radius]])
            min_edge = nodes * _N_DISTANCES + np.maximum(distance - radius, 0)
            max_edge = nodes * _N_DISTANCES + np.minimum(
                distance + radius, _N_DISTANCES - 1
            )
            start = np.searchsorted(edges, min_edge)
            n_edges = np.searchsorted(edges, max_edge, side="right") - start
            queries = np.repeat(queries, n_edges)
            offsets = np.repeat(start + n_edges - np.cumsum(n_edges), n_edges)
            nodes = children[np.arange(len(queries)) + offsets]
        return np.concatenate(matched_queries), np.concatenate(matched_fingerprints)
