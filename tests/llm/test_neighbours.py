import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from methylmend.llm.neighbours import VantageIndex
from methylmend.llm.vp_tree import VantagePointTree
from tests.support import rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(
    vectors: dict[int, list[float]], query_ids, k: int
) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        scored = [
            (-float(np.cumsum(np.multiply(vectors[query_id], vector))[-1]), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id and len(vector) == len(vectors[query_id])
        ]
        top_k = enumerate(sorted(scored)[:k], start=1)
        neighbours += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in top_k
        ]
    return neighbours


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(-3, 3), min_size=3, max_size=3).filter(any), min_size=1
    ),
    st.integers(1, 6),
    st.integers(2, 9),
)
def test_unrelaxed_search_matches_brute_force_with_ties(points, k, leaf_size):
    ids = np.arange(len(points))
    vectors = np.array(points, float)
    result = VantagePointTree.build(ids, vectors, leaf_size).search(ids, vectors, k)
    expected = brute_force_neighbours(dict(enumerate(vectors)), ids, k)
    assert list(zip(*result[:3])) == [
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    ]


def test_higher_relaxation_trades_recall_for_fewer_comparisons():
    vectors = np.random.default_rng(0).normal(size=(8000, 6))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = np.arange(len(vectors))
    tree = VantagePointTree.build(ids, vectors, leaf_size=16)
    exact, relaxed = (
        tree.search(ids[:200], vectors[:200], 10, relaxation) for relaxation in (1, 1.5)
    )

    assert relaxed.n_compared < 0.7 * exact.n_compared < 0.3 * 200 * len(ids)
    hits = set(zip(*exact[:2])) & set(zip(*relaxed[:2]))
    assert 0.9 * 2000 <= len(hits) < 2000


def test_sharded_block_search_matches_brute_force(frame):
    rng = np.random.default_rng(1)
    valid = {i: (rng.normal(size=5) * rng.uniform(0.1, 9)).tolist() for i in range(200)}
    valid |= {i: valid[0] for i in range(200, 300)} | {
        300: [1.0, 2.0],
        301: [-3.0, 1.0],
    }
    invalid = [
        None,
        [],
        [0.0] * 5,
        [1.0, None, 1.0, 1.0, 1.0],
        [math.nan] * 5,
        [-math.inf] * 5,
    ]
    input_rows = [
        *valid.items(),
        *enumerate(invalid, 400),
        (None, [9.0] * 5),
        (7, valid[7]),
    ]
    vectors_df = frame(
        [(*row, 1, 2) for row in input_rows], f"{VECTORS_SCHEMA}, id int, score int"
    )

    index = VantageIndex.build(vectors_df, shard_size=70, leaf_size=8)
    result_df = index.search(
        vectors_df.filter("vec_id % 10 = 0 or vec_id > 399"), k=12, block_size=12
    )
    assert rows(result_df) == brute_force_neighbours(valid, range(0, 301, 10), 12)


@pytest.mark.parametrize(("n_dims", "equal_norms"), [(8, False), (32, True)])
def test_tuned_relaxation_meets_min_recall_on_held_out_queries(
    frame, n_dims, equal_norms
):
    vectors = np.random.default_rng(2).normal(size=(6000, n_dims))
    if equal_norms:
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = vectors[:600] @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    exact = {
        (query_id, vec_id)
        for query_id, row in enumerate(scores)
        for vec_id in row.argsort()[-10:]
    }
    vectors_df = frame(enumerate(vectors.tolist()), VECTORS_SCHEMA)
    index = VantageIndex.build(vectors_df, shard_size=3000, leaf_size=32)

    def compute_recall(relaxation: float) -> float:
        result_df = index.search(
            vectors_df.filter("vec_id < 600"), 10, relaxation=relaxation
        )
        return len(exact.intersection(rows(result_df, "query_id", "vec_id"))) / len(
            exact
        )

    relaxation = index.tune(vectors_df.filter("vec_id >= 600"), 10, min_recall=0.93)
    assert relaxation > 1 and (relaxation > 2) == equal_norms
    assert compute_recall(relaxation) >= 0.93 > compute_recall(2 * relaxation)


def test_empty_input_returns_no_neighbours(frame):
    empty_df = frame([], VECTORS_SCHEMA)
    single_row_df = frame([(1, [2.0])], VECTORS_SCHEMA)
    assert rows(VantageIndex.build(empty_df).search(single_row_df, 3)) == []
    index = VantageIndex.build(single_row_df)
    assert rows(index.search(empty_df, 3)) == []
    assert index.tune(empty_df, 3, 0.9) == index.tune(single_row_df, 3, 0.9) == 1
    assert index.tune(single_row_df, 3, min_recall=1, exclude_self=False) == 1
    assert rows(index.search(single_row_df, 3, exclude_self=False)) == [(1, 1, 1, 4.0)]
