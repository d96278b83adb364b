"""Near-duplicate document detection using BK-trees of SimHash fingerprints.

Fingerprints are deduplicated first, so a group of exact duplicates costs as much as one document.
The distinct fingerprints are split into blocks of bits. Two close fingerprints must match in some
of the blocks, so searching only within buckets of matching fingerprints misses no pairs. Buckets
are packed into shards of bounded size, and an oversized bucket is split across several shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from methylmend.llm.bk_tree import BKForest
from methylmend.llm.components import (
    STAR_EDGE_SCHEMA,
    connected_components,
    contract_to_stars,
)
from methylmend.llm.joins import unique_column_name, lookup_join
from methylmend.llm.tasks import map_texts, pack, unpack
from methylmend.runtime.scratch import materialise
from methylmend.runtime.sizing import spread

HASH_SEED = 42

_SHINGLES_PER_STEP = 1 << 16
_PROBES_PER_STEP = 512
_SHARD_KEY = ["mask", "group", "part", "n_parts"]


@dataclass(frozen=True)
class SimHashOptions:
    """SimHash settings. The first two define near duplicates; the rest only affect the plan.

    Attributes:
        shingle_words: Words per shingle.
        max_distance: Maximum Hamming distance between linked fingerprints.
        bucket_size: Mean bucket size above which more blocks are required to match.
        shard_size: Fingerprints per shard.
        max_broadcast_nodes: Maximum total node count, at 12 bytes per node, for broadcasting the
            shard trees. Above it, each tree is shuffled only to the tasks that probe it.
    """

    shingle_words: int = 4
    max_distance: int = 4
    bucket_size: int = 256
    shard_size: int = 4096
    max_broadcast_nodes: int = 500_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance < 64:
            raise ValueError(
                "shingle_words must be positive, and max_distance from 0 to 63"
            )


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute a text's fingerprint: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z are lower-cased. A text with too few words forms
    a single shingle. A null text, or one without words, has the fingerprint 0.
    """
    return map_texts(
        text, lambda: partial(_fingerprint, shingle_words=shingle_words), "long"
    )


def group_near_duplicates(
    documents: DataFrame,
    options: SimHashOptions = SimHashOptions(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its component.

    Links are transitive. Null and empty texts are duplicates of each other. Every input row
    produces one output row, including duplicate rows. Rows with a null id are linked like any
    other, and a component with only null ids has a null ``component_id``. Other columns are
    ignored, and an empty input gives an empty result.
    """
    fingerprint = simhash(F.col(text_column), options.shingle_words).alias(
        "fingerprint"
    )
    members = documents.select(F.col(id_column).alias("member"), fingerprint)
    return _with_component_ids(members, options).select(
        F.col("member").alias(id_column),
        "fingerprint",
        F.col("leader").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    options: SimHashOptions = SimHashOptions(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each ``group_near_duplicates`` group.

    The row with the smallest id is kept, with null ids ordered last. Ties between rows with the
    same id and text are broken arbitrarily.
    """
    doc_id = F.col(id_column)
    text = F.col(text_column)
    row_key = F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        F.xxhash64(text).alias("digest"),
    )
    members = documents.select(
        row_key.alias("member"),
        simhash(text, options.shingle_words).alias("fingerprint"),
    )
    # Flag the rows to drop (false) and the exact duplicates to keep one copy of (true).
    duplicate_flags = materialise(
        _with_component_ids(members, options)
        .groupBy(F.col("member").alias("key"))
        .agg(
            F.count("*").alias("n_rows"),
            F.expr("bool_or(member = leader)").alias("value"),
        )
        .filter(~F.col("value") | (F.col("n_rows") > 1))
    )
    keep_column = unique_column_name(documents, "stays")
    flagged = lookup_join(documents, row_key, duplicate_flags, keep_column, wide=True)
    unique_rows = flagged.filter(F.col(keep_column).isNull()).drop(keep_column)
    if not duplicate_flags.filter("value").count():
        return unique_rows
    exact_duplicates = flagged.filter(F.col(keep_column)).withColumn(
        keep_column, row_key
    )
    return unique_rows.union(
        exact_duplicates.dropDuplicates([keep_column]).drop(keep_column)
    )


def link_fingerprints(fingerprints: DataFrame, options: SimHashOptions) -> DataFrame:
    """Find the connected components of distinct ``fingerprint`` values.

    Returns each non-root ``node`` with its ``root``, the smallest fingerprint in its component.
    """
    n_fingerprints = fingerprints.count()
    masks = block_masks(options.max_distance, n_fingerprints / options.bucket_size)
    shards = _build_shard_trees(fingerprints, masks, n_fingerprints, options.shard_size)

    # Each part of a group probes its own tree and those of the parts before it.
    join_keys = ["mask", "group", "part"]
    probes = spread(
        shards.select(*join_keys, F.col("forest").alias("probes")), *join_keys
    )
    probing_part = F.explode(F.sequence("part", F.col("n_parts") - 1))
    trees = shards.select("mask", "group", probing_part.alias("part"), "forest")
    n_nodes = shards.agg(F.expr("sum(n_nodes * (n_parts - part))")).first()[0] or 0
    if n_nodes <= options.max_broadcast_nodes:
        trees = F.broadcast(trees)
    else:
        trees = spread(trees, *join_keys).hint("merge")
    pairs = probes.join(trees, join_keys).select("probes", "forest")
    return connected_components(
        pairs.mapInArrow(
            partial(_search_forests, radius=options.max_distance), STAR_EDGE_SCHEMA
        )
    )


def block_masks(max_distance: int, n_buckets: float, max_masks: int = 128) -> list[int]:
    """Return signed masks such that fingerprints within ``max_distance`` match under at least one.

    By the pigeonhole principle, at least n of ``max_distance + n`` blocks must be identical. A
    larger n gives more and smaller buckets, but also more masks.
    """
    n_matching = 1
    while (
        2 ** (64 * n_matching / (max_distance + n_matching)) < n_buckets
        and math.comb(max_distance + n_matching + 1, max_distance) <= max_masks
    ):
        n_matching += 1
    n_blocks = max_distance + n_matching
    boundaries = [1 << (64 * i // n_blocks) for i in range(n_blocks + 1)]
    blocks = [high - low for low, high in zip(boundaries, boundaries[1:])]
    masks = [sum(subset) for subset in combinations(blocks, n_matching)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _with_component_ids(members: DataFrame, options: SimHashOptions) -> DataFrame:
    """Add ``leader``, the component's smallest member, to (``member``, ``fingerprint``) rows."""
    members = materialise(members)
    fingerprints = materialise(
        members.groupBy("fingerprint").agg(
            F.count("*").alias("n_rows"), F.min("member").alias("first")
        )
    )
    roots = link_fingerprints(fingerprints, options).withColumnRenamed(
        "node", "fingerprint"
    )
    fingerprints = materialise(
        fingerprints.join(roots, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )
    leaders_by_root = (
        fingerprints.groupBy(F.col("root").alias("key"))
        .agg(F.count("*").alias("n_rows"), F.min("first").alias("value"))
        .filter(F.col("n_rows") > 1)
    )
    # Single-document components need no lookup entry.
    leaders_by_fingerprint = (
        lookup_join(fingerprints, F.col("root"), leaders_by_root, "leader")
        .filter(F.col("leader").isNotNull() | (F.col("n_rows") > 1))
        .withColumns(
            {"key": F.col("fingerprint"), "value": F.coalesce("leader", "first")}
        )
    )
    joined = lookup_join(
        members, F.col("fingerprint"), leaders_by_fingerprint, "leader"
    )
    return joined.withColumn("leader", F.coalesce("leader", "member"))


def _build_shard_trees(
    fingerprints: DataFrame, masks: list[int], n_fingerprints: int, shard_size: int
) -> DataFrame:
    """Hash-partition each mask's buckets into groups, split oversized groups, and build trees."""
    n_groups = max(1, math.ceil(n_fingerprints / (0.75 * shard_size)))
    bucket = F.col("fingerprint").bitwiseAND(F.col("mask"))
    assignments = fingerprints.select(
        "fingerprint", F.explode(F.lit(masks).cast("array<long>")).alias("mask")
    ).withColumn("group", F.pmod(F.xxhash64(bucket), F.lit(n_groups)))
    group_key = F.struct("mask", "group")
    oversized_groups = (
        assignments.groupBy("mask", "group")
        .agg(F.count("*").alias("n_rows"))
        .withColumns({"key": group_key, "value": F.ceil(F.col("n_rows") / shard_size)})
        .filter(F.col("value") > 1)
    )
    parts = (
        lookup_join(assignments, group_key, oversized_groups, "n_parts")
        .fillna({"n_parts": 1})
        .withColumn("part", F.pmod(F.xxhash64("fingerprint", "group"), "n_parts"))
    )
    schema = (
        ", ".join(f"{name} long" for name in [*_SHARD_KEY, "n_nodes"])
        + ", forest binary"
    )
    return materialise(
        spread(parts, *_SHARD_KEY)
        .groupBy(*_SHARD_KEY)
        .applyInArrow(_build_forest, schema)
    )


def _build_forest(shard: pa.Table) -> pa.Table:
    forest = BKForest.build(shard["fingerprint"].to_numpy(), shard["mask"][0].as_py())
    keys = {name: shard[name][:1] for name in _SHARD_KEY}
    return pa.table({**keys, "n_nodes": [shard.num_rows], "forest": [pack(*forest)]})


def _search_forests(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield matches as star edges, contracted incrementally so dense groups never emit all pairs."""
    for batch in batches:
        for packed_probes, packed_forest in zip(batch["probes"], batch["forest"]):
            probes = BKForest(*unpack(packed_probes.as_py())).fingerprints
            forest = BKForest(*unpack(packed_forest.as_py()))
            nodes = roots = probes[:0]
            for start in range(0, len(probes), _PROBES_PER_STEP):
                left, right = forest.search(
                    probes[start : start + _PROBES_PER_STEP], radius
                )
                nodes, roots = contract_to_stars(
                    np.append(nodes, left), np.append(roots, right)
                )
            yield pa.record_batch([nodes, roots], ["node", "root"])


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *[islice(words, i, None) for i in range(min(shingle_words, len(words)))]
    )
    digests = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    hashes = np.fromiter(digests, "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )
