"""Maximum inner product search using one vantage-point tree per shard of vectors.

The trees are never shuffled. Each task reads the queries in blocks and emits only the candidates
that improve on the current top k (see ``shard_search``).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from methylmend.llm.shard_search import TopK, BlockSearch, Shards
from methylmend.llm.tasks import as_matrix
from methylmend.llm.vp_tree import VantagePointTree
from methylmend.runtime.scratch import materialise

RELAXATION_FACTORS = (1.25, 1.5, 2.0, 3.0, 4.0, 5.0, 6.0, 8.0)


@dataclass(frozen=True)
class VantageIndex:
    """A sharded vantage-point tree index over all valid vectors.

    A row is excluded, both as a candidate and as a query, if its id is null or its vector is null,
    empty, all zeros, or has a null or non-finite component. Rows are deduplicated by id, keeping
    the vector that sorts first. Only vectors of the same dimension are compared. Other columns are
    ignored, and an empty index or query table returns an empty result.
    """

    shards: Shards

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        shard_size: int = 16_384,
        leaf_size: int = 128,
    ) -> VantageIndex:
        """Index vectors by integer id, in shards of up to roughly ``shard_size`` rows."""
        if leaf_size < 2:
            raise ValueError("leaf_size must be at least 2")
        valid_vectors = _filter_valid_vectors(vectors, id_column, vector_column)
        n_shards = math.ceil(valid_vectors.count() / shard_size)
        rows = _deduplicate_by_id(valid_vectors).withColumn("n_dims", F.size("vector"))
        return cls(
            Shards.deal(
                rows, n_shards, partial(_build_tree, leaf_size), apart=["n_dims"]
            )
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        relaxation: float = 1.0,
        exclude_self: bool = True,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        block_size: int = 4096,
    ) -> DataFrame:
        """Return the ``k`` nearest neighbours of each query.

        The result has ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. The score is the
        inner product in double precision, with ties broken by the smaller id. A query with fewer
        than ``k`` candidates returns all of them.

        Args:
            queries: Query ids and vectors.
            k: Number of neighbours per query.
            relaxation: Pruning factor, where 1 is an exact search and larger values prune more. A
                missed neighbour is closer than the last one returned by at most this factor,
                measured on its tree's sphere.
            exclude_self: Whether to exclude the candidate with the same id as the query.
            block_size: Number of queries searched per block.
        """
        if k < 1 or relaxation < 1:
            raise ValueError("k and relaxation must be at least 1")
        valid_queries = _filter_valid_vectors(queries, id_column, vector_column)
        return self._nearest(
            valid_queries, k, [relaxation], exclude_self, block_size
        ).drop("relaxation")

    def recall_by_factor(
        self,
        queries: DataFrame,
        k: int,
        *,
        factors: Sequence[float] = RELAXATION_FACTORS,
        n_trials: int = 128,
        exclude_self: bool = True,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> DataFrame:
        """Estimate mean ``recall`` and its ``error`` at ``relaxation`` 1 and each of ``factors``.

        Samples ``n_trials`` queries by id hash and searches the full index with every factor.
        ``error`` is the standard error of the mean over the sample. The result is empty if no
        sampled query has a candidate.
        """
        factors = sorted({1.0, *map(float, factors)})
        if k < 1 or n_trials < 1 or factors[0] < 1:
            raise ValueError("k, n_trials and all factors must be at least 1")
        valid_queries = _filter_valid_vectors(queries, id_column, vector_column)
        sampled_ids = (
            valid_queries.select("id")
            .distinct()
            .orderBy(F.hash("id"), "id")
            .limit(n_trials)
        )
        sample = valid_queries.filter(
            F.col("id").isin([row.id for row in sampled_ids.collect()])
        )
        return (
            self._nearest(sample, k, factors, exclude_self, n_trials)
            .groupBy("query_id", "vec_id")
            .agg(F.collect_set("relaxation").alias("found_by"))
            .filter(F.array_contains("found_by", 1.0))
            .withColumn("relaxation", F.explode(F.lit(factors)))
            .groupBy("relaxation", "query_id")
            .agg(
                F.expr("avg(int(array_contains(found_by, relaxation)))").alias("share")
            )
            .groupBy("relaxation")
            .agg(
                F.avg("share").alias("recall"),
                F.sqrt(F.var_pop("share") / F.count("*")).alias("error"),
            )
        )

    def tune(self, queries: DataFrame, k: int, min_recall: float, **options) -> float:
        """Return the largest relaxation factor up to which recall reliably meets ``min_recall``.

        Recall must be at least two standard errors above ``min_recall``. The recall loss depends on
        the data: a factor of 4 may miss nothing on high-dimensional vectors of equal norm, but half
        the neighbours on low-dimensional ones. Returns 1 if no factor qualifies or recall cannot be
        measured. ``options`` are passed to ``recall_by_factor``.
        """
        if not 0 < min_recall <= 1:
            raise ValueError("min_recall must be above 0 and at most 1")
        best_factor = 1.0
        # A sample cannot prove perfect recall, so min_recall=1 requires an exact search.
        if min_recall < 1:
            for estimate in sorted(
                self.recall_by_factor(queries, k, **options).collect()
            ):
                if estimate.recall - 2 * estimate.error < min_recall:
                    break
                best_factor = estimate.relaxation
        return best_factor

    def _nearest(
        self,
        queries: DataFrame,
        k: int,
        factors: Sequence[float],
        exclude_self: bool,
        block_size: int,
    ) -> DataFrame:
        """Return the ``search`` results for each ``relaxation`` in ``factors``."""
        neighbours = self.shards.search(
            materialise(_deduplicate_by_id(queries).withColumnRenamed("id", "query")),
            k,
            partial(_open_tree, k, factors, exclude_self),
            block_size=block_size,
            n_slots=len(factors),
            score_type="double",
        )
        relaxation = F.get(F.lit([*map(float, factors)]), F.col("slot").cast("int"))
        result = neighbours.select(relaxation, "query", "rank", "id", "score")
        return result.toDF("relaxation", "query_id", "rank", "vec_id", "score")


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours in ``retrieved``, or 1 if ``exact`` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined = exact.select(*join_keys).join(
        retrieved.select(*join_keys, F.lit(1).alias("hit")), join_keys, "left"
    )
    n_hits, n_expected = joined.agg(F.count("hit"), F.count("*")).first()
    return n_hits / n_expected if n_expected else 1.0


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    is_finite = F.forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    return df.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")
    ).filter(F.col("id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0))


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    return df.groupBy("id").agg(F.min("vector").alias("vector"))


def _build_tree(leaf_size: int, shard: pa.Table) -> VantagePointTree:
    return VantagePointTree.build(
        shard["id"].to_numpy(), as_matrix(shard["vector"]), leaf_size
    )


def _open_tree(
    k: int, factors: Sequence[float], exclude_self: bool, *arrays: np.ndarray
) -> BlockSearch:
    tree = VantagePointTree(*arrays)

    def search_block(block: pa.Table, top_k: TopK) -> None:
        n_dims = pc.list_value_length(block["vector"]).to_numpy()
        indices = np.flatnonzero(n_dims == tree.vectors.shape[1])
        query_ids = block["query"].to_numpy()
        if len(indices):
            indices = indices[query_ids[indices].argsort()]
            vectors = as_matrix(block["vector"].take(indices))
            for slot, factor in enumerate(factors):
                neighbours = tree.search(
                    query_ids[indices], vectors, k, factor, exclude_self
                )
                query_indices = indices[
                    query_ids[indices].searchsorted(neighbours.query_ids)
                ]
                top_k.admit(
                    query_indices * len(factors) + slot,
                    neighbours.ids,
                    neighbours.scores,
                )

    return search_block
