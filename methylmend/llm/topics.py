"""Assign topics to an unlabelled corpus using k-means over feature-hashed word vectors.

Centroids are initialised from a sample, then refined with passes over the full dataset. The vectors
hold small integers, so Spark's sums are exact and the topics are independent of partitioning.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from methylmend.llm.tasks import map_text_lists, sum_over_batches
from methylmend.llm.token_counts import PieceCounter, UnigramVocabulary

N_BUCKETS = 256

# Shorter words are mostly stop words.
_MIN_WORD_BYTES = 4
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()
_N_STARTS = 8
_STEPS_PER_START = 15
_MAX_PASSES = 50


def word_profile(text: Column, vocabulary: UnigramVocabulary | None = None) -> Column:
    """Compute each full text's ``n_tokens`` and a ``sketch`` of its distinct words in one pass.

    Without a vocabulary, tokens are whitespace-separated words. The sketch is null if the text
    has no word of at least four bytes, which includes null and empty text.
    """

    def make_profiler() -> Callable[[list[bytes]], Iterable]:
        count_fn = PieceCounter(vocabulary).count_texts if vocabulary else _count_words
        return lambda texts: zip(count_fn(texts), map(_sketch_text, texts))

    return map_text_lists(text, make_profiler, "struct<n_tokens: long, sketch: binary>")


@dataclass(frozen=True)
class TopicModel:
    """A k-means model mapping each sketch to its nearest centroid's index, the lowest on ties."""

    centres: np.ndarray

    @classmethod
    def fit(
        cls,
        sketches_df: DataFrame,
        n_topics: int,
        n_seed_rows: int = 4000,
        tolerance: float = 0.02,
    ) -> TopicModel:
        """Fit up to ``n_topics`` clusters to the ``sketch`` column of a materialised DataFrame.

        Iteration stops when the relative gain in explained variance is at most ``tolerance``.
        Duplicate rows count once per occurrence. Empty input produces a single topic.
        """
        sketches_df = sketches_df.select("sketch").dropna()
        seed_rows = (
            sketches_df.orderBy(F.xxhash64("sketch")).limit(n_seed_rows).toArrow()
        )
        if not len(seed_rows):
            return cls(np.zeros((1, N_BUCKETS)))
        points = _decode_sketches(seed_rows["sketch"])
        rng = np.random.default_rng(0)
        candidates = [cls._start(points, n_topics, rng) for _ in range(_N_STARTS)]
        model = max(
            candidates, key=lambda m: _between_cluster_sum_of_squares(m._sums(points))
        )
        explained_ss = -1.0
        for _ in range(_MAX_PASSES):
            sums = sum_over_batches(sketches_df, model._sum_batch).reshape(
                -1, 1 + N_BUCKETS
            )
            model, explained_ss, previous_ss = (
                cls._of_sums(sums),
                _between_cluster_sum_of_squares(sums),
                explained_ss,
            )
            if explained_ss - previous_ss <= tolerance * explained_ss:
                break
        return model

    def topic(self, sketch: Column) -> Column:
        """Predict the topic of each sketch, or null if the sketch is null."""

        def predict_topics(batch: pa.Array) -> pa.Array:
            return self._topics(batch)

        return F.arrow_udf(predict_topics, "int")(sketch)

    def topic_of_text(self, text: Column) -> Column:
        """Sketch each full text and predict its topic in a single Python UDF."""

        def predict_topics(texts: list[bytes]) -> list[int | None]:
            return self._topics(
                pa.array(map(_sketch_text, texts), pa.binary())
            ).to_pylist()

        return map_text_lists(text, lambda: predict_topics, "int")

    def _topics(self, sketches: pa.Array) -> pa.Array:
        topic_ids = self._nearest(
            _decode_sketches(sketches.fill_null(bytes(N_BUCKETS)))
        )
        return pa.array(topic_ids, pa.int32(), mask=np.asarray(sketches.is_null()))

    @classmethod
    def _start(
        cls, points: np.ndarray, n_topics: int, rng: np.random.Generator
    ) -> TopicModel:
        """Fit an initial model, seeding centroids by squared-distance sampling (k-means++)."""
        centres = []
        sq_distances = np.full(len(points), 1e30)
        while len(centres) < n_topics and sq_distances.any():
            centres.append(rng.choice(points, p=sq_distances / sq_distances.sum()))
            sq_distances = np.minimum(
                sq_distances, ((points - centres[-1]) ** 2).sum(axis=1)
            )
        model = cls(np.array(centres))
        for _ in range(_STEPS_PER_START):
            model = cls._of_sums(model._sums(points))
        return model

    @classmethod
    def _of_sums(cls, sums: np.ndarray) -> TopicModel:
        non_empty_sums = sums[sums[:, 0] > 0]
        return cls(non_empty_sums[:, 1:] / non_empty_sums[:, :1])

    def _nearest(self, points: np.ndarray) -> np.ndarray:
        return (2 * points @ self.centres.T - (self.centres**2).sum(axis=1)).argmax(
            axis=1
        )

    def _sums(self, points: np.ndarray) -> np.ndarray:
        """Return one row per cluster: its point count followed by the sum of its points."""
        membership = np.eye(len(self.centres))[self._nearest(points)].T
        return np.column_stack([membership.sum(axis=1), membership @ points])

    def _sum_batch(self, batch: pa.RecordBatch) -> np.ndarray:
        return self._sums(_decode_sketches(batch["sketch"]))


def _count_words(texts: list[bytes]) -> list[int]:
    return [len(text.split()) for text in texts]


def _sketch_text(text: bytes) -> bytes | None:
    words = [
        word
        for word in set(text.translate(_LETTERS).split())
        if len(word) >= _MIN_WORD_BYTES
    ]
    hashes = np.fromiter(map(zlib.crc32, words), np.int64, len(words))
    # Use signed hashing so that bucket collisions cancel out on average.
    vector = np.bincount(hashes % N_BUCKETS, (hashes >> 31) - 0.5, N_BUCKETS)
    quantised = np.rint(vector * (127 / (np.linalg.norm(vector) or 1))).astype(np.int8)
    return quantised.tobytes() if words else None


def _decode_sketches(sketches: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = np.frombuffer(b"".join(sketches.to_pylist()), np.int8)
    return flat.reshape(-1, N_BUCKETS).astype(float)


def _between_cluster_sum_of_squares(sums: np.ndarray) -> float:
    counts = sums[sums[:, 0] > 0, :1]
    totals = sums[sums[:, 0] > 0, 1:]
    return float(
        (counts * (totals / counts - totals.sum(axis=0) / counts.sum()) ** 2).sum()
    )
