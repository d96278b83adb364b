import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from methylmend.llm.hard_negatives import SegmentIndex
from methylmend.llm.segment_bounds import (
    SummarisedVectors,
    exact_scores,
    find_candidate_pairs,
    fit_smoothing_rotation,
)
from tests.support import rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_triplets(
    records, anchor_ids, n_positives=5, n_negatives=5, band=(80, 100)
) -> list[tuple]:
    quantised = {
        i: ([math.floor(256 * x) for x in vector], label)
        for i, vector, label in records
    }
    triplets = []
    for anchor in anchor_ids:
        anchor_vector, anchor_label = quantised[anchor]
        ranked = sorted(
            (
                -sum(x * y for x, y in zip(anchor_vector, vector)),
                candidate,
                label == anchor_label,
            )
            for candidate, (vector, label) in quantised.items()
            if candidate != anchor and len(vector) == len(anchor_vector)
        )
        for positive_score, positive in [
            (-s, i) for s, i, same_label in ranked if same_label
        ][:n_positives]:
            negatives = [
                (candidate, -negated_score)
                for negated_score, candidate, same_label in ranked
                if not same_label
                and band[0] * positive_score
                <= -100 * negated_score
                <= band[1] * positive_score
            ]
            for rank, (negative, score) in enumerate(negatives[:n_negatives], 1):
                triplets.append(
                    (anchor, positive, rank, negative, positive_score, score)
                )
    return sorted(triplets)


@settings(deadline=None, max_examples=200)
@given(
    st.data(), st.sampled_from([0, 1, 5, 64, 70, 300]), st.sampled_from([2, 300, 10**8])
)
def test_pruning_keeps_pairs_on_score_range_boundary(data, n_dims, max_abs):
    vectors = data.draw(
        arrays(np.int64, (6, n_dims), elements=st.integers(-max_abs, max_abs))
    )
    summarised = SummarisedVectors.of(vectors)
    scores = vectors.astype(object) @ vectors.T.astype(object)
    for col in range(6):
        col_scores = scores[:, col].astype(np.int64)
        pairs = find_candidate_pairs(
            summarised, summarised, np.ones((6, 6), bool), col_scores, col_scores
        )
        assert {(row, col) for row in range(6)} <= set(zip(*pairs))
        assert (
            exact_scores(summarised, summarised, *pairs).tolist()
            == scores[pairs].tolist()
        )


def test_each_level_prunes_more_when_adjacent_components_are_correlated():
    walks = np.random.default_rng(0).normal(size=(1500, 256)).cumsum(axis=1)
    vectors = np.floor(
        256 * walks / np.linalg.norm(walks, axis=1, keepdims=True)
    ).astype(int)
    summarised = SummarisedVectors.of(vectors)
    scores = np.sort(vectors[:40] @ vectors.T)
    n_candidates = []
    for depth in range(1, len(summarised.levels) + 1):
        truncated = SummarisedVectors(vectors, summarised.levels[:depth])
        pair_mask = np.ones(scores.shape, bool)
        n_candidates.append(
            len(
                find_candidate_pairs(
                    truncated[:40], truncated, pair_mask, *scores.T[[-210, -200]]
                )[0]
            )
        )
    assert (
        len(n_candidates) == 3
        and n_candidates[0] > 2 * n_candidates[1] > 4 * n_candidates[2]
    )
    assert 11 * 40 <= n_candidates[2] < 0.03 * scores.size


@settings(deadline=None, max_examples=60)
@given(st.data(), st.sampled_from([1, 5, 64, 70]), st.sampled_from([2, 300, 10**8]))
def test_rotation_rounding_error_does_not_drop_pairs(data, n_dims, max_abs):
    vectors = data.draw(
        arrays(np.int64, (6, n_dims), elements=st.integers(-max_abs, max_abs))
    )
    rotated = SummarisedVectors.of(
        vectors, vectors @ fit_smoothing_rotation(vectors[:3])
    )
    for col, col_scores in enumerate(vectors @ vectors.T):
        pairs = find_candidate_pairs(
            rotated, rotated, np.ones((6, 6), bool), col_scores, col_scores
        )
        assert {(row, col) for row in range(6)} <= set(zip(*pairs))


def generate_embeddings(n_rows: int, n_dims: int) -> np.ndarray:
    """Generate unit vectors whose variance decays across random, non-axis-aligned directions."""
    rng = np.random.default_rng(0)
    directions = np.linalg.qr(rng.normal(size=(n_dims, n_dims)))[0]
    vectors = (
        rng.normal(size=(n_rows, n_dims)) / np.sqrt(1 + np.arange(n_dims)) @ directions
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_rotation_enables_pruning_when_adjacent_components_are_uncorrelated():
    vectors = np.floor(256 * generate_embeddings(4000, 256)).astype(int)
    scores = np.sort(vectors[:40] @ vectors.T)

    def compute_candidate_fraction(summarised: SummarisedVectors) -> float:
        pairs = find_candidate_pairs(
            summarised[:40],
            summarised,
            np.ones(scores.shape, bool),
            *scores.T[[-12, -2]],
        )
        return len(pairs[0]) / scores.size

    assert compute_candidate_fraction(SummarisedVectors.of(vectors)) > 0.9
    assert (
        compute_candidate_fraction(
            SummarisedVectors.of(
                vectors, vectors @ fit_smoothing_rotation(vectors[2000:])
            )
        )
        < 0.15
    )


def test_triplets_match_brute_force_with_rotation(frame):
    records = [
        (i, vector, i % 4)
        for i, vector in enumerate(generate_embeddings(600, 70).tolist())
    ]
    vectors = frame(records, VECTORS_SCHEMA)
    index = SegmentIndex.build(vectors, shard_components=15_000, n_sample_rows=200)
    assert index.rotation.shape == (70, 70)
    triplets = index.mine(vectors.filter("vec_id % 50 = 0"))
    assert rows(triplets) == brute_force_triplets(records, range(0, 600, 50))


@pytest.mark.parametrize(
    ("shard_components", "options"),
    [(1 << 20, {}), (150, {"n_positives": 2, "n_negatives": 7, "band": (30, 120)})],
    ids=["one shard", "two waves"],
)
def test_triplets_match_brute_force_on_edge_cases(frame, shard_components, options):
    rng = np.random.default_rng(1)
    valid_rows = [
        (i, (rng.integers(-3, 4, 6) / 7).tolist(), i % 3) for i in range(-20, 180)
    ]
    valid_rows += [(i, valid_rows[0][1], i % 4) for i in range(200, 300)]
    valid_rows += [
        (300, [0.0] * 6, 1),
        (310, [9e5] * 6, 2),
        (311, [8e5] * 6, 2),
        (312, [7e5] * 6, 0),
    ]
    valid_rows += [
        (320, [1.0], 5),
        (321, [-1.0], 5),
        (322, [-0.9], 6),
        (330, [1.0] * 6, 77),
    ]
    valid_rows += [(340, [], 1), (341, [], 1), (342, [], 2)]
    invalid_vectors = [
        None,
        [1.0, None, 1.0, 1.0, 1.0, 1.0],
        [math.nan] * 6,
        [math.inf] * 6,
        [1e30] * 6,
    ]
    ignored_rows = [
        (400 + 10 * i, vector, 0) for i, vector in enumerate(invalid_vectors)
    ]
    ignored_rows += [
        (500, [1.0] * 6, None),
        (None, [1.0] * 6, 0),
        valid_rows[30],
        valid_rows[30],
    ]
    colliding_schema = f"{VECTORS_SCHEMA}, id int, vector int, query int, rank int"
    vectors = frame(
        [(*row, 1, 2, 3, 4) for row in valid_rows + ignored_rows], colliding_schema
    )

    index = SegmentIndex.build(vectors, shard_components=shard_components)
    triplets = index.mine(
        vectors.filter("vec_id % 10 = 0 OR vec_id IS NULL"), block_size=9, **options
    )

    expected = brute_force_triplets(
        valid_rows, [i for i, *_ in valid_rows if i % 10 == 0], **options
    )
    assert rows(triplets) == expected
    assert {-20, 200, 300, 310, 340} <= {row[0] for row in expected}


def test_empty_tables_return_no_triplets(frame):
    empty_df = frame([], VECTORS_SCHEMA)
    vectors = frame([(1, [2.0], 0), (2, [2.0], 1)], VECTORS_SCHEMA)
    assert rows(SegmentIndex.build(empty_df).mine(vectors)) == []
    index = SegmentIndex.build(vectors)
    assert rows(index.mine(empty_df)) == []
    assert rows(index.mine(frame([(9, [1.0], 0)], VECTORS_SCHEMA))) == [
        (9, 1, 1, 2, 131072, 131072)
    ]
