"""k-means clustering of samples with missing values at different sites.

A sample is too large for one task, so the matrix stays in long format. Each iteration runs two
aggregations: by site for the centroids, and by sample for the distances. Several randomly
initialised runs are computed together as extra columns, and the lowest-cost run is returned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from methylmend.columns import SAMPLE, SAMPLE_SITE_KEY, SITE_KEY
from methylmend.operators.joins import join_sites
from methylmend.runtime.scratch import materialise
from methylmend.runtime.sizing import (
    broadcast_if_small,
    create_local_dataframe,
    prepare_lookup_with_count,
)

# After _SHARED_STEPS iterations, only the lowest-cost run needs to converge.
_SHARED_STEPS, _MAX_STEPS = 6, 500
_RESULT_SCHEMA = f"{SAMPLE} string, cluster_no int, n_sites bigint, cost double"


def cluster_by_methylation(
    values: DataFrame,
    n_clusters: int = 3,
    min_sites: int = 20,
    n_runs: int = 12,
    seed: int = 1234,
) -> DataFrame:
    """Return each sample's ``cluster_no``, ``n_sites`` and ``cost`` (squared distance to centroid).

    At each site, a centroid is the mean of the members with a value, falling back to the mean over
    all samples. Missing sites do not contribute to a sample's cost. No cluster is empty, and every
    sample is assigned to its nearest centroid. Clusters are numbered from 1, ordered by their first
    sample name. Samples with fewer than ``min_sites`` values are excluded from the fit and output.
    """
    if n_clusters < 1 or n_runs < 1:
        raise ValueError("n_clusters and n_runs must be positive")
    rows = materialise(values.select(*SAMPLE_SITE_KEY, "methylation").dropna())
    site_counts = rows.groupBy(SAMPLE).agg(F.count("*").alias("n_sites"))
    samples, n_samples = prepare_lookup_with_count(
        site_counts.filter(F.col("n_sites") >= min_sites)
    )
    if not n_samples:
        return create_local_dataframe(values.sparkSession, [], _RESULT_SCHEMA)

    runs = _KMeansRuns(rows, min(n_clusters, n_samples), n_runs)
    initial_clusters = [
        F.pmod(F.hash(SAMPLE, F.lit(seed + run)), F.lit(runs.k))
        for run in range(n_runs)
    ]
    assignments = samples.withColumn("clusters", F.array(*initial_clusters))
    for step in range(1, _MAX_STEPS + 1):
        scored = broadcast_if_small(runs.judge(assignments))
        states = runs.states(scored)
        best_run = min(range(n_runs), key=lambda run: (states[run].cost, run))
        if states[best_run].at_rest and (
            step >= _SHARED_STEPS or all(s.at_rest for s in states)
        ):
            assigned_cluster = F.col("clusters")[best_run]
            cluster_no = F.array_position(
                F.lit(states[best_run].order), assigned_cluster
            ).cast("int")
            cost = F.col("costs")[best_run][assigned_cluster]
            return scored.select(
                SAMPLE, cluster_no.alias("cluster_no"), "n_sites", cost.alias("cost")
            )
        next_clusters = [
            state.next_cluster(F.col("nearest")[run])
            for run, state in enumerate(states)
        ]
        assignments = scored.select(
            SAMPLE, "n_sites", F.array(*next_clusters).alias("clusters")
        )
    raise RuntimeError(f"the clusters still changed after {_MAX_STEPS} steps")


@dataclass(frozen=True)
class _RunState:
    """State of one run after an iteration.

    ``flows`` aggregates the samples by current (``own``) and ``nearest`` cluster.
    """

    flows: list[Row]
    k: int

    @property
    def cost(self) -> float:
        # Round so that Spark's floating-point summation order does not break ties between runs.
        return float(f"{sum(flow.cost for flow in self.flows):.9g}")

    @property
    def order(self) -> list[int]:
        """The non-empty clusters, ordered by their first sample name."""
        return list(
            dict.fromkeys(
                f.own for f in sorted(self.flows, key=lambda flow: flow.first)
            )
        )

    @property
    def at_rest(self) -> bool:
        return len(self.order) == self.k and all(
            flow.own == flow.nearest for flow in self.flows
        )

    def next_cluster(self, nearest: Column) -> Column:
        """Assign each sample to its nearest cluster, reseeding the first empty cluster if any.

        The empty cluster gets the worst-fitting sample among clusters with more than one member.
        """
        sizes = [
            sum(flow.n for flow in self.flows if flow.nearest == c)
            for c in range(self.k)
        ]
        if all(sizes):
            return nearest
        _, worst_sample = max(
            flow.worst for flow in self.flows if sizes[flow.nearest] > 1
        )
        return F.when(F.col(SAMPLE) == worst_sample, sizes.index(0)).otherwise(nearest)


@dataclass(frozen=True)
class _KMeansRuns:
    rows: DataFrame
    k: int
    n_runs: int

    def judge(self, assignments: DataFrame) -> DataFrame:
        """Add ``costs`` by run and cluster, and ``nearest`` by run. Ties keep the assignment."""
        pairs = [
            (run, cluster) for run in range(self.n_runs) for cluster in range(self.k)
        ]
        mean_exprs = [
            f"avg(if(clusters[{r}] = {c}, methylation, NULL)) AS at_{r}_{c}"
            for r, c in pairs
        ]
        centroids = (
            self.rows.join(assignments, SAMPLE)
            .groupBy(*SITE_KEY)
            .agg(F.avg("methylation").alias("overall"), *map(F.expr, mean_exprs))
        )

        def build_costs_sql(run: int) -> str:
            diffs = (
                f"(methylation - coalesce(at_{run}_{c}, overall))"
                for c in range(self.k)
            )
            return f"array({', '.join(f'sum({diff} * {diff})' for diff in diffs)})"

        costs = F.expr(
            f"array({', '.join(map(build_costs_sql, range(self.n_runs)))})"
        ).alias("costs")
        sample_costs = (
            join_sites(self.rows, centroids, "inner", SITE_KEY)
            .groupBy(SAMPLE)
            .agg(costs)
        )
        nearest = F.zip_with("costs", "clusters", _nearest)
        return sample_costs.join(assignments, SAMPLE).withColumn("nearest", nearest)

    def states(self, scored: DataFrame) -> list[_RunState]:
        """Return the state of each run, collecting at most ``k ** 2`` rows per run."""
        by_run = F.posexplode(F.arrays_zip("clusters", "nearest", "costs")).alias(
            "run", "entry"
        )
        cost = F.col("costs")[F.col("clusters")]
        flows = (
            scored.select(SAMPLE, by_run)
            .select(SAMPLE, "run", "entry.*")
            .groupBy("run", F.col("clusters").alias("own"), "nearest")
            .agg(
                F.count("*").alias("n"),
                F.sum(cost).alias("cost"),
                F.min(SAMPLE).alias("first"),
                F.max(F.struct(F.array_min("costs"), SAMPLE)).alias("worst"),
            )
            .collect()
        )
        return [
            _RunState([f for f in flows if f.run == run], self.k)
            for run in range(self.n_runs)
        ]


def _nearest(costs: Column, own: Column) -> Column:
    min_cost = F.array_min(costs)
    is_better = min_cost * (1 + 1e-9) + 1e-9 < costs[own]
    return F.when(
        is_better, F.array_position(costs, min_cost).cast("int") - 1
    ).otherwise(own)
