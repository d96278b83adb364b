"""Triplets for contrastive training: an anchor, a row of its label, and others almost as near.

Vectors are scaled to integers, so that scores and ties are the same on every machine. Each shard
stores their segment summaries, by which pairs are ruled out before they are scored. The result is
that of scoring every pair.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from methylmend.llm.segment_bounds import (
    SummarisedVectors,
    exact_scores,
    find_candidate_pairs,
    fit_smoothing_rotation,
)
from methylmend.llm.shard_search import TopK, Shards
from methylmend.llm.tasks import as_matrix
from methylmend.runtime.scratch import materialise

# No inner product of two usable vectors reaches this.
_SCORE_LIMIT = 2**62
_ROWS_PER_STEP = 512
# The rotation of vectors of this length takes 32 MB, and is sent to every executor.
_MAX_ROTATION_DIMS = 2048


@dataclass(frozen=True)
class SegmentIndex:
    """Labelled vectors in shards. Each component ``x`` has become ``floor(scale * x)``.

    A row takes no part, as a candidate or as an anchor, if its id, label or vector is null, if a
    component is null or not finite, or if its scaled norm nears 2 ** 31, where scores could
    overflow. Zero and empty vectors do take part. Only vectors of equal length are compared. Of
    rows that share an id, the one whose vector and then label sort first is used. Other columns
    are ignored, and an empty index or table of anchors gives an empty result.
    """

    shards: Shards
    scale: float
    columns: tuple[str, str, str]
    rotation: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        scale: float = 256,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        label_column: str = "label",
        shard_components: int = 1 << 20,
        n_sample_rows: int = 4096,
    ) -> SegmentIndex:
        """Index integer ids with their vectors and labels, in shards of ``shard_components``.

        Vectors of the commonest length are summarised after a ``smoothing_rotation``, which is
        fitted on at most ``n_sample_rows``. It only saves work and never changes a result.
        """
        if not 0 < scale < math.inf:
            raise ValueError("scale must be positive and finite")
        columns = id_column, vector_column, label_column
        length = F.array_size(vector_column)
        n_components, usual_length = vectors.agg(
            F.sum(length + 1), F.mode(length)
        ).first()
        rotation = _fit_rotation(
            _quantise_vectors(vectors, scale, *columns), usual_length, n_sample_rows
        )
        rows = _prepare_vectors(vectors, scale, *columns).withColumn(
            "n_dims", F.size("vector")
        )
        n_shards = math.ceil((n_components or 0) / shard_components)
        shards = Shards.deal(
            rows, n_shards, partial(_build_shard_arrays, rotation), apart=["n_dims"]
        )
        return cls(shards, scale, columns, rotation)

    def mine(
        self,
        anchors: DataFrame,
        *,
        n_positives: int = 5,
        n_negatives: int = 5,
        band: tuple[int, int] = (80, 100),
        block_size: int = 1024,
    ) -> DataFrame:
        """The hardest negatives for each anchor and each of its positives.

        The columns are ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
        ``positive_score`` and ``negative_score``. A score is the inner product with the anchor.
        Higher ones come first, and ties go to the smaller id. Where there are too few rows all are
        returned, and a positive without a negative gives no row.

        Args:
            anchors: Rows with the columns of the index. They need not be in it.
            n_positives: The best other rows with the anchor's label that are used.
            n_negatives: The best rows with another label that each positive gets.
            band: The lowest and highest score of a negative, in percent of the positive's. What
                scores higher is probably labelled wrongly. A score below 0 has an empty band.
            block_size: Anchors that are searched together.
        """
        if min(n_positives, n_negatives) < 1 or not 0 <= band[0] < band[1] < 200:
            raise ValueError(
                "counts must be positive, and the band a range within 0..199"
            )
        usable = _prepare_vectors(anchors, self.scale, *self.columns)
        turned = usable.withColumn(
            "turned", _rotate_vectors(F.col("vector"), self.rotation)
        )
        queries = materialise(turned.withColumnRenamed("id", "query"))
        search = partial(self.shards.search, block_size=block_size)

        any_score = _score_band(F.lit(0), F.lit(-_SCORE_LIMIT), F.lit(_SCORE_LIMIT))
        unbounded = queries.withColumn("bands", F.array(any_score))
        positives = search(unbounded, n_positives, partial(ShardSearch, True)).select(
            "query",
            (F.col("rank") - 1).alias("slot"),
            F.col("id").alias("positive_id"),
            F.col("score").alias("positive_score"),
        )

        low, high = (
            F.col("positive_score").cast("decimal(19)") * share / 100 for share in band
        )
        own_band = _score_band(F.col("slot"), F.ceil(low), F.floor(high))
        bands = positives.groupBy("query").agg(F.collect_list(own_band).alias("bands"))
        negatives = search(
            queries.join(bands, "query"),
            n_negatives,
            partial(ShardSearch, False),
            n_slots=n_positives,
        )
        return negatives.join(positives, ["query", "slot"]).select(
            F.col("query").alias("anchor_id"),
            "positive_id",
            "rank",
            F.col("id").alias("negative_id"),
            "positive_score",
            F.col("score").alias("negative_score"),
        )


class ShardSearch:
    """Offers each anchor the rows of one shard that have its label, or those that have another."""

    def __init__(
        self,
        same_label: bool,
        ids: np.ndarray,
        labels: np.ndarray,
        label_numbers: np.ndarray,
        vectors: np.ndarray,
        *levels: np.ndarray,
    ) -> None:
        self._same_label = same_label
        self._ids = ids
        self._label_numbers = label_numbers
        self._labels = {label: number for number, label in enumerate(labels.tolist())}
        self._rows = SummarisedVectors(vectors, levels)

    def __call__(self, block: pa.Table, best: TopK) -> int:
        """Fill a list for each of the anchors' ``bands``, and count the pairs that were scored."""
        n_slots = len(best.bars) // len(block)
        lengths = pc.list_value_length(block["vector"])
        comparable = np.flatnonzero(lengths.to_numpy() == self._rows.vectors.shape[1])
        if not len(comparable):
            return 0
        block, lists = block.take(comparable), comparable[
            :, None
        ] * n_slots + np.arange(n_slots)
        anchors = SummarisedVectors.of(
            as_matrix(block["vector"]), as_matrix(block["turned"])
        )
        low, high = _get_score_bounds(block, n_slots)
        ids = block["query"].to_numpy()[:, None]
        labels = np.array(
            [[self._labels.get(label, -1)] for label in block["label"].to_pylist()]
        )
        n_scored = 0
        for start in range(0, len(self._ids), _ROWS_PER_STEP):
            step = slice(start, start + _ROWS_PER_STEP)
            rows, row_ids = self._rows[step], self._ids[step]
            wanted = ((labels == self._label_numbers[step]) == self._same_label) & (
                ids != row_ids
            )
            floor = np.maximum(low, best.bars[lists]).min(axis=1)
            anchor, row = find_candidate_pairs(
                anchors, rows, wanted, floor, high.max(axis=1)
            )
            scores = exact_scores(anchors, rows, anchor, row)
            n_scored += len(scores)
            near = scores >= floor[anchor]
            anchor = anchor[near]
            row = row[near]
            scores = scores[near, None]
            pair, slot = np.nonzero((low[anchor] <= scores) & (scores <= high[anchor]))
            best.admit(lists[anchor[pair], slot], row_ids[row[pair]], scores[pair, 0])
        return n_scored


def _prepare_vectors(rows: DataFrame, scale: float, *columns: str) -> DataFrame:
    first = F.min(F.struct("vector", "label")).alias("row")
    return (
        _quantise_vectors(rows, scale, *columns)
        .groupBy("id")
        .agg(first)
        .select("id", "row.*")
    )


def _quantise_vectors(
    rows: DataFrame, scale: float, id_column: str, vector_column: str, label_column: str
) -> DataFrame:
    named = rows.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
        F.col(label_column).cast("string").alias("label"),
    ).dropna()
    # A null component makes this sum null, and NaN counts as larger than any number.
    squared_norm = (
        F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x) * scale**2
    )
    scaled = F.transform("vector", lambda x: F.floor(x * scale)).alias("vector")
    return named.filter(squared_norm < 0.99 * _SCORE_LIMIT).select(
        "id", scaled, "label"
    )


def _fit_rotation(
    rows: DataFrame, n_dims: int | None, n_sample_rows: int
) -> np.ndarray:
    """An empty matrix where there is nothing to turn."""
    if not n_dims or n_dims > _MAX_ROTATION_DIMS:
        return np.eye(0)
    drawn = (
        rows.filter(F.size("vector") == n_dims)
        .orderBy(F.xxhash64("id"))
        .limit(n_sample_rows)
    )
    sample = drawn.toArrow()["vector"]
    return fit_smoothing_rotation(as_matrix(sample)) if len(sample) else np.eye(0)


def _rotate_vectors(vectors: Column, rotation: np.ndarray) -> Column:
    """Anchors are turned once, and not for each shard. Those of another length stay as they are."""

    def turn(batch: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(batch).to_numpy()
        starts = np.append(0, lengths.cumsum())
        flat = batch.flatten().to_numpy().astype(float)
        places = starts[:-1][lengths == len(rotation), None] + np.arange(len(rotation))
        flat[places] = flat[places] @ rotation
        return pa.ListArray.from_arrays(starts.astype(np.int32), flat)

    return F.arrow_udf(turn, "array<double>")(vectors)


def _build_shard_arrays(rotation: np.ndarray, shard: pa.Table) -> list[np.ndarray]:
    vectors = as_matrix(shard["vector"])
    narrowest = np.min_scalar_type(-1 - np.abs(vectors).max(initial=0))
    labels = np.unique(np.array(shard["label"].to_pylist(), str), return_inverse=True)
    turned = vectors @ rotation if vectors.shape[1] == len(rotation) else None
    levels = SummarisedVectors.of(vectors, turned).levels
    return [shard["id"].to_numpy(), *labels, vectors.astype(narrowest), *levels]


def _score_band(slot: Column, low: Column, high: Column) -> Column:
    return F.struct(slot, low, high).cast("struct<slot: int, low: long, high: long>")


def _get_score_bounds(block: pa.Table, n_slots: int) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and highest score by anchor and slot. A slot without a band admits nothing."""
    bands = block["bands"].combine_chunks()
    slot, given_low, given_high = (
        field.to_numpy() for field in bands.flatten().flatten()
    )
    proper = given_low <= given_high
    place = pc.list_parent_indices(bands).to_numpy()[proper], slot[proper]
    low, high = (
        np.full((len(block), n_slots), sign * _SCORE_LIMIT) for sign in (1, -1)
    )
    low[place], high[place] = given_low[proper], given_high[proper]
    return low, high
