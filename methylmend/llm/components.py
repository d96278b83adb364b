"""Distributed connected components for graphs too large for one machine."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from methylmend.llm.joins import lookup_join
from methylmend.runtime.scratch import materialise

STAR_EDGE_SCHEMA = "node long, root long"


def contract_to_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Contract an edge list to one star per connected component, rooted at its smallest node.

    Returns the non-root nodes and their roots, a minimal edge list with the same connectivity.
    """
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    parent = np.arange(len(nodes))
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        src, dst = parent[src], parent[dst]
    non_root = parent != np.arange(len(nodes))
    return nodes[non_root], nodes[parent[non_root]]


def connected_components(edges: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Merge the per-task output of ``contract_to_stars`` into one star per component.

    Each iteration partitions the edges by node, contracts each partition, and then applies
    pointer jumping to replace each edge's root with that root's own root. Edges are never
    partitioned by root, so even very large components stay distributed across all tasks. The
    number of iterations is logarithmic in the length of the longest chain.
    """
    edges = materialise(edges)
    n_tasks = max(1, math.ceil(edges.count() / links_per_task))
    while True:
        edges = materialise(
            edges.repartition(n_tasks, "node").mapInArrow(
                _contract_partition, STAR_EDGE_SCHEMA
            )
        )
        unconverged = materialise(_find_unconverged_nodes(edges))
        if not unconverged.count():
            return edges
        edges = lookup_join(edges, F.col("root"), unconverged, "next").select(
            "node", F.coalesce("next", "root").alias("root")
        )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if buffered_batches := list(batches):
        edges = pa.Table.from_batches(buffered_batches)
        star_edges = contract_to_stars(
            edges["node"].to_numpy(), edges["root"].to_numpy()
        )
        yield pa.record_batch(list(star_edges), ["node", "root"])


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return the smallest root of each node that has multiple roots or is itself used as a root."""
    as_member = edges.select(F.col("node").alias("key"), "root")
    as_root = edges.select(F.col("root").alias("key"), F.lit(None).alias("root"))
    n_members = F.count_if(F.col("root").isNull())
    min_root = F.min("root")
    return (
        as_member.unionByName(as_root)
        .groupBy("key")
        .agg(
            n_members.alias("n_rows"),
            min_root.alias("value"),
            F.max("root").alias("highest"),
        )
        .filter(F.col("value").isNotNull())
        .filter((F.col("n_rows") > 0) | (F.col("value") != F.col("highest")))
    )
