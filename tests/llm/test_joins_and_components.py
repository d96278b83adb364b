import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from methylmend.llm.components import (
    STAR_EDGE_SCHEMA,
    connected_components,
    contract_to_stars,
)
from methylmend.llm.joins import lookup_join
from tests.llm.graphs import smallest_reachable
from tests.support import rows


def test_hot_key_is_spread_across_partitions_without_aqe(spark, conf):
    conf("spark.sql.adaptive.enabled", "false")
    conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    join_key = F.when(F.col("id") % 3 > 0, F.col("id") % 50)
    facts = spark.range(9000).withColumns({"key": join_key, "_salt": F.lit("mine")})
    lookup = facts.groupBy("key").agg(
        F.count("*").alias("n_rows"), F.min("id").alias("value")
    )

    joined = lookup_join(facts, F.col("key"), lookup, "first").withColumn(
        "task", F.spark_partition_id()
    )
    joined = joined.toPandas()

    assert list(joined.columns) == ["id", "key", "_salt", "first", "task"]
    assert len(joined) == 9000 and set(joined["_salt"]) == {"mine"}
    assert (
        joined["first"] == joined.groupby("key", dropna=False)["id"].transform("min")
    ).all()
    assert joined[joined["key"].isna()]["task"].nunique() > 1


@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20))))
def test_star_contraction_preserves_connectivity(edges):
    nodes, roots = contract_to_stars(*np.array(edges, np.int64).reshape(-1, 2).T)
    expected = {
        node: root for node, root in smallest_reachable(edges).items() if node != root
    }
    assert dict(zip(nodes.tolist(), roots.tolist())) == expected


def test_chains_are_merged_across_tasks(frame):
    nodes = random.Random(1).sample(range(-60, 60), 120)
    edges = [
        (max(pair), min(pair))
        for i, pair in enumerate(zip(nodes, nodes[1:]))
        if i != 40
    ]
    expected = [
        pair for pair in smallest_reachable(edges).items() if pair[0] != pair[1]
    ]
    assert rows(
        connected_components(frame(edges, STAR_EDGE_SCHEMA), links_per_task=30)
    ) == sorted(expected)
