"""Brute-force reference implementation of connected components."""

from __future__ import annotations


def smallest_reachable(edges: list[tuple[int, int]]) -> dict[int, int]:
    labels = {node: node for edge in edges for node in edge}
    while unmerged_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for src, dst in unmerged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels
