import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from methylmend.llm.mixing import Tempered, fit_mixture
from methylmend.llm.raking import rake, allocate_budget
from methylmend.llm.topics import TopicModel, word_profile
from methylmend.runtime.scratch import materialise
from tests.llm.corpus import DOCS_SCHEMA, generate_words
from tests.support import rows

PROFILES_SCHEMA = "doc_id long, source string, lang string, topic int, n_tokens long"

parametrize_execution_mode = pytest.mark.parametrize(
    "plan", [{}, {"max_local_cells": 0}]
)


def test_raking_matches_margins_and_preserves_odds_ratio():
    tokens = np.array([400.0, 100, 200, 300])
    margins = [([0, 0, 1, 1], [60.0, 140]), ([0, 1, 0, 1], [100.0, 100])]
    probabilities, max_error = rake(
        tokens, [tuple(map(np.array, m)) for m in margins], 1e-9, 1000
    )
    fitted = (tokens * probabilities).reshape(2, 2)
    assert max_error <= 1e-9
    assert [*fitted.sum(axis=1), *fitted.sum(axis=0)] == pytest.approx(
        [60, 140, 100, 100]
    )
    assert fitted[0, 0] * fitted[1, 1] / (fitted[0, 1] * fitted[1, 0]) == pytest.approx(
        6
    )


@settings(deadline=None)
@given(st.integers(0, 10**6), st.floats(0.01, 1))
def test_raking_returns_valid_probabilities_and_exact_max_error(seed, budget_share):
    rng = np.random.default_rng(seed)
    tokens = np.floor(rng.lognormal(3, 4, 30))
    margins = []
    for n_values in (8, 3, 2):
        codes = np.unique(rng.integers(0, n_values, 30), return_inverse=True)[1]
        available_tokens = np.bincount(codes, tokens)
        weights = rng.integers(0, 9, len(available_tokens)).astype(float)
        margins.append(
            (
                codes,
                allocate_budget(budget_share * tokens.sum(), weights, available_tokens),
            )
        )
    with np.errstate(over="raise", invalid="raise"):
        probabilities, max_error = rake(tokens, margins, 0, 2000)
    assert ((0 <= probabilities) & (probabilities <= 1)).all()
    residuals = [
        np.bincount(codes, tokens * probabilities) - target for codes, target in margins
    ]
    assert max_error == np.abs(np.concatenate(residuals)).max()


def test_budget_shortfall_is_reallocated_to_other_categories():
    allocations = allocate_budget(
        100, np.array([2.0, 1, 1, 0]), np.array([10.0, 30, 500, 500])
    )
    assert allocations.tolist() == [10, 30, 60, 0]


def test_sample_matches_three_margins_simultaneously(frame):
    rng = np.random.default_rng(0)
    source = rng.choice(["web", "books", None], 30_000, p=[0.7, 0.2, 0.1])
    lang = np.where(
        rng.random(30_000) < np.where(source == "web", 0.8, 0.5), "en", "de"
    )
    columns = [source, lang, rng.integers(0, 3, 30_000), rng.integers(1, 200, 30_000)]
    documents = frame(
        zip(range(30_000), *(column.tolist() for column in columns)), PROFILES_SCHEMA
    )
    targets = {"source": {"web": 5, "books": 3, None: 2}, "lang": {"en": 1, "de": 1}}
    mixture = fit_mixture(
        documents, {**targets, "topic": Tempered(0)}, budget_share=0.4
    )

    assigned = mixture.assign(documents).toPandas().fillna("none")
    token_share = assigned.n_tokens / (0.4 * assigned.n_tokens.sum())
    expected = {"source": [0.3, 0.2, 0.5], "lang": [0.5, 0.5], "topic": [1 / 3] * 3}
    for dimension, shares in expected.items():
        for column, tolerance in [("probability", 1e-6), ("selected", 0.015)]:
            actual = (token_share * assigned[column]).groupby(assigned[dimension]).sum()
            assert actual.tolist() == pytest.approx(shares, abs=tolerance)
    assert assigned.probability.between(0, 1).all() and mixture.miss < 1e-6
    resampled = mixture.sample(documents.repartition(5))
    assert rows(resampled, "doc_id") == [
        (i,) for i in sorted(assigned.doc_id[assigned.selected])
    ]


def test_distributed_raking_matches_local_raking(frame, conf):
    conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = np.random.default_rng(1)
    hosts = [f"host{n}" if n % 3 else None for n in rng.integers(0, 400, 6000)]
    lang = rng.choice(["en", "de", None], 6000, p=[0.6, 0.3, 0.1]).tolist()
    topics = rng.integers(0, 3, 6000).tolist()
    tokens = rng.integers(1, 200, 6000).tolist()
    documents = frame(zip(range(6000), hosts, lang, topics, tokens), PROFILES_SCHEMA)
    targets = {
        "lang": {"en": 5, "de": 4, None: 1},
        "source": Tempered(0.3),
        "topic": Tempered(0),
    }
    local, distributed = (
        fit_mixture(documents, targets, budget_share=0.45, max_local_cells=limit)
        for limit in (10_000, 100)
    )
    assert local.few_cells and not distributed.few_cells and distributed.miss < 1e-6
    expected, actual = (
        dict(rows(mixture.assign(documents), "doc_id", "probability"))
        for mixture in (local, distributed)
    )
    assert actual == pytest.approx(expected, abs=1e-5) and max(actual.values()) == 1
    assert rows(distributed.sample(documents)) == rows(local.sample(documents))


def test_balances_sources_above_broadcast_limit(spark):
    documents = spark.range(210_000).selectExpr(
        "id doc_id", "id source", "1 + id % 3 * 4 n_tokens"
    )
    mixture = fit_mixture(documents, {"source": Tempered(0)}, budget_share=0.6)
    assigned = mixture.assign(documents).select("n_tokens", F.round("probability", 9))
    assert not mixture.few_cells and mixture.miss < 1e-9
    assert rows(assigned.distinct()) == [(1, 1), (5, 0.8), (9, round(4 / 9, 9))]


@parametrize_execution_mode
def test_conflicting_targets_are_reported(frame, caplog, plan):
    documents = frame([(1, "a", "en", 0, 100), (2, "b", "de", 0, 100)], PROFILES_SCHEMA)
    targets = {"source": {"a": 9, "b": 1}, "lang": {"en": 1, "de": 9}}
    mixture = fit_mixture(documents, targets, budget_share=0.5, **plan)
    assert mixture.miss == pytest.approx(0.8)
    assert "misses a target" in caplog.text
    actual = rows(mixture.assign(documents), "doc_id", "probability")
    assert dict(actual) == pytest.approx({1: 0.1, 2: 0.9})


@parametrize_execution_mode
def test_conflicting_targets_prioritise_highest_cardinality_dimension(frame, plan):
    cells = [(1, "a", "en", 0, 100), (2, "b", "de", 0, 100), (3, "c", "de", 0, 100)]
    targets = {"source": {"a": 8, "b": 1, "c": 1}, "lang": {"en": 1, "de": 9}}
    mixture = fit_mixture(
        frame(cells, PROFILES_SCHEMA), targets, budget_share=1 / 3, **plan
    )
    actual = rows(mixture.cells, "cell.source", "probability")
    assert dict(actual) == pytest.approx({"a": 0.8, "b": 0.1, "c": 0.1})


def test_raking_matches_dense_iterative_proportional_fitting():
    rng = np.random.default_rng(2)
    tokens = rng.uniform(100, 900, (4, 3, 5))
    targets = [50 * rng.dirichlet(np.ones(size)) for size in tokens.shape]
    fitted = tokens.copy()
    for axis in [0, 1, 2] * 200:
        axis_view = np.moveaxis(fitted, axis, -1)
        axis_view *= targets[axis] / axis_view.sum(axis=(0, 1))
    margins = list(zip(np.indices(tokens.shape).reshape(3, -1), targets))
    assert rake(tokens.ravel(), margins, 1e-10, 999)[0] == pytest.approx(
        (fitted / tokens).ravel()
    )


@parametrize_execution_mode
def test_sampling_preserves_input_columns_on_edge_cases(frame, plan):
    retained_rows = [
        (None, "a", None, None, 5),
        (1, "a", "en", 0, 7),
        (1, "a", "en", 0, 7),
    ]
    retained_rows += [(2, "a", "en", 0, None), (3, "a", "en", 0, -4)]
    input_rows = [
        (*row, "own") for row in [*retained_rows, (4, "unwanted", "en", 0, 9)]
    ]
    documents = frame(input_rows, f"{PROFILES_SCHEMA}, probability string")
    mixture = fit_mixture(
        documents, {"source": {"a": 1, "absent": 1}}, budget_share=1, **plan
    )
    assert rows(mixture.sample(documents)) == input_rows[:-1]

    empty_df = frame([], PROFILES_SCHEMA)
    empty_mixture = fit_mixture(
        empty_df, {"source": Tempered(0.5)}, budget_share=0.5, **plan
    )
    assert (
        rows(empty_mixture.sample(empty_df))
        == rows(empty_mixture.sample(documents))
        == []
    )


def test_recovers_synthetic_topics_regardless_of_partitioning(frame):
    rng = random.Random(0)
    common_words = generate_words(99, 300)
    topic_vocabs = [
        [word + letter for word in generate_words(1, 150)] for letter in "klmn"
    ] * 100
    texts = [
        " ".join(rng.choices(common_words, k=60) + rng.choices(vocab, k=50))
        for vocab in topic_vocabs
    ]
    texts += [f"{'so ' * 200_000}{texts[0].upper()}", "so it is", "", None]
    profiles = frame(enumerate(texts), DOCS_SCHEMA).withColumn(
        "p", word_profile(F.col("text"))
    )
    profiles = materialise(profiles.select("doc_id", "p.*"))

    model, multi_partition_model = (
        TopicModel.fit(profiles.repartition(n), 4, n_seed_rows=120) for n in (1, 7)
    )
    assert np.array_equal(model.centres, multi_partition_model.centres)
    _, n_words, topics = zip(
        *rows(profiles.withColumn("sketch", model.topic(F.col("sketch"))))
    )
    assert set(topics[:4]) == {0, 1, 2, 3}
    assert np.mean(np.equal(topics[:400], topics[:4] * 100)) > 0.98
    assert topics[400:] == (topics[0], None, None, None) and n_words[400:] == (
        200_110,
        3,
        0,
        0,
    )
    topics_from_text = frame(enumerate(texts), DOCS_SCHEMA).withColumn(
        "text", model.topic_of_text(F.col("text"))
    )
    assert rows(topics_from_text) == [*enumerate(topics)]
