import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from methylmend.llm.shard_search import TopK, Shards
from tests.support import rows


@given(
    st.lists(
        st.lists(st.tuples(st.integers(0, 2), st.integers(-5, 5), st.integers(-2, 2)))
    )
)
def test_top_k_keeps_highest_scores_and_breaks_ties_by_smaller_id(batches):
    top_k = TopK(3, 4)
    for batch in batches:
        top_k.admit(*np.array(batch, np.int64).reshape(-1, 3).T)
    ranked = sorted(sum(batches, []), key=lambda hit: (-hit[2], hit[1]))
    expected = [
        hit
        for query_idx in range(3)
        for hit in [h for h in ranked if h[0] == query_idx][:4]
    ]
    assert list(zip(*top_k.hits())) == expected


def test_top_k_returns_only_hits_ranked_above_previous_cutoff():
    top_k = TopK(1, 3)
    top_k.start_from(np.array([0]), np.array([5]), np.array([10]))
    top_k.admit(np.zeros(4, int), np.array([4, 6, 7, 1]), np.array([10, 10, 11, 9]))
    assert list(zip(*top_k.hits())) == [(0, 7, 11), (0, 4, 10)]


def test_candidate_count_grows_sublinearly_with_shard_count(spark):
    """Use synthetic scores from the query and row IDs; a third of the rows tie for first in query 0."""
    n_rows = 12_000
    n_shards = 300
    n_queries = 20
    k = 3
    n_candidates = spark.sparkContext.accumulator(0)

    def score(query_id, ids):
        return np.where(
            (query_id == 0) & (ids % 3 == 0), 99_991, (query_id + 1) * ids**2 % 99_991
        )

    def open_shard(ids):
        def search(block, top_k):
            query_idx, row_idx = np.divmod(np.arange(len(block) * len(ids)), len(ids))
            top_k.admit(
                query_idx,
                ids[row_idx],
                score(block["query"].to_numpy()[query_idx], ids[row_idx]),
            )
            n_candidates.add(len(top_k.hits()[0]))

        return search

    shards = Shards.deal(
        spark.range(n_rows), n_shards, lambda shard: [shard["id"].to_numpy()]
    )
    result_df = shards.search(
        spark.range(n_queries).toDF("query"), k, open_shard, block_size=8
    )

    expected = [
        (query_id, rank, int(row_id))
        for query_id in range(n_queries)
        for rank, row_id in enumerate(
            (-score(query_id, np.arange(n_rows))).argsort(stable=True)[:k], 1
        )
    ]
    assert rows(result_df, "query", "rank", "id") == expected
    assert shards.wave_sizes == [8, 120, 172]
    assert n_candidates.value < 0.15 * n_shards * n_queries * k
