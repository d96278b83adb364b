import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from methylmend.llm import sharded_filter
from methylmend.llm.cuckoo import CuckooFilter
from methylmend.llm.line_dedup import LineIndex, LineOptions, drop_duplicate_lines
from methylmend.llm.sharded_filter import ShardedFilter
from methylmend.llm.tasks import unpack
from tests.llm.corpus import DOCS_SCHEMA
from tests.support import rows

RESULT_COLUMNS = ["doc_id", "text", "n_lines", "n_dropped"]


def brute_force_dedup(documents: list[tuple]) -> list[tuple]:
    def normalise(line: str) -> str:
        return re.sub(
            "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\v\f\r")
        )

    doc_lines = [(i, (text or "").split("\n")) for i, text in documents]
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in doc_lines:
        for line in lines:
            doc_ids_by_line[normalise(line)].add(doc_id)
    result = []
    for i, lines in doc_lines:
        retained_lines = [
            x
            for x in lines
            if len(normalise(x)) < 10 or i == min(doc_ids_by_line[normalise(x)])
        ]
        result.append(
            (i, "\n".join(retained_lines), len(lines), len(lines) - len(retained_lines))
        )
    return sorted(result)


def generate_corpus(ids) -> list[tuple]:
    """Generate documents with a unique line, two from a shared pool, and often a common footer."""
    shared_lines = {
        i: [f"pooled line {n}" for n in random.Random(i).sample(range(150), 2)]
        for i in ids
    }
    footers = ["The very common footer", "", "short"]
    return [
        (i, "\n".join([f"own line of {i}", *shared_lines[i], footers[i % 3]]))
        for i in ids
    ]


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.booleans(), st.lists(st.integers(0, 40)))), st.integers(1, 4)
)
def test_cuckoo_filter_has_no_false_negatives_even_over_capacity(
    operations, bucket_bits
):
    """Use only eight distinct fingerprints to force frequent collisions."""
    hashes = np.random.default_rng(0).integers(-(2**62), 2**62, 41) & ~0xFFF8
    cuckoo, counts = CuckooFilter.empty(bucket_bits), Counter()
    for is_insert, indices in operations:
        delta = Counter(indices) if is_insert else Counter(indices) & counts
        (cuckoo.add if is_insert else cuckoo.remove)(hashes[list(delta.elements())])
        counts = counts + delta if is_insert else counts - delta
        assert (cuckoo.count(hashes) >= [counts[i] for i in range(41)]).all()
        assert np.count_nonzero(cuckoo.slots) + len(cuckoo.stash) == counts.total()


def test_full_cuckoo_filter_has_few_false_positives_and_supports_removal():
    inserted, absent = np.random.default_rng(1).integers(
        -(2**63), 2**63 - 1, (2, 58_000)
    )
    cuckoo = CuckooFilter.empty(14)
    cuckoo.add(inserted)
    assert cuckoo.count(inserted).all() and len(cuckoo.stash) == 0
    assert np.count_nonzero(cuckoo.count(absent)) < 20
    cuckoo.remove(inserted[::2])
    assert (
        cuckoo.count(inserted[1::2]).all()
        and np.count_nonzero(cuckoo.count(inserted[::2])) < 10
    )
    with pytest.raises(KeyError):
        cuckoo.remove(absent)


def test_hot_key_probes_are_spread_across_partitions(spark, conf, monkeypatch):
    monkeypatch.setattr(sharded_filter, "PROBES_PER_SLICE", 200)
    conf("spark.sql.adaptive.coalescePartitions.enabled", "false")

    def build_hashed_keys(n_rows: int, key_expr: str):
        hash_exprs = [
            f"xxhash64({key_expr}) AS high",
            f"xxhash64({key_expr}, 1) AS low",
        ]
        return spark.range(n_rows).selectExpr("id", *hash_exprs)

    changes = build_hashed_keys(100, "id").withColumn("change", F.lit(1))
    key_filter = ShardedFilter.empty(spark, 5, room_for=100).changed(changes, 100)
    matches = key_filter.passing(build_hashed_keys(9000, "if(id % 3 = 0, 0L, id)"))
    matches = matches.withColumn("task", F.spark_partition_id()).toPandas()
    assert {i for i in range(9000) if i < 100 or i % 3 == 0} <= set(matches.id)
    assert 2 * matches.task.value_counts().max() < len(matches) < 3080


def test_line_dedup_matches_brute_force_on_edge_cases(frame):
    edge_cases = [
        None,
        "",
        "\n\n",
        " \tTHE very common FOOTER\r\v\f",
        "ééééééééé\néééééééééé\nÉÉÉÉÉÉÉÉÉÉ\ntwice in one document\ntwice in one document",
        "ééééééééé\néééééééééé\néééééééééé\n éééééééééé\n",
        "\n".join(f"pooled line {i % 300}" for i in range(60_000)),
        "one very long line " * 100_000,
        "ONE very long line " * 100_000,
    ]
    documents = [*generate_corpus(range(-5, 90)), *enumerate(edge_cases, 100)]
    documents += [
        documents[40],
        (7, "same id, another text\nown line of 7\nown line of 6"),
    ]
    extra_columns = "n_lines string, key int, _lost int, _lines int"
    input_rows = [(*row, "x", 1, 2, 3) for row in [*documents, (None, "own line of 3")]]

    result = drop_duplicate_lines(
        frame(input_rows, f"{DOCS_SCHEMA}, {extra_columns}"), LineOptions(bucket_bits=4)
    )

    assert rows(result, *RESULT_COLUMNS) == [
        (None, "own line of 3", 1, 0),
        *brute_force_dedup(documents),
    ]
    assert set(rows(result, "key", "_lost", "_lines")) == {(1, 2, 3)}


def test_incremental_inserts_and_deletes_match_full_recompute(spark, frame, tmp_path):
    index, expected = LineIndex.empty(spark, LineOptions(bucket_bits=5)), {}
    steps = [
        (LineIndex.insert, range(50, 80)),
        (LineIndex.insert, [*range(40, 44), 50]),
        (LineIndex.insert, [*range(30), *range(80, 150)]),
        (LineIndex.delete, [*range(10), *range(40, 70), 999]),
        (LineIndex.insert, range(5, 8)),
    ]
    shard_counts = []
    for step, (update, ids) in enumerate(steps):
        index, previous = (
            update(index, frame(generate_corpus(ids), DOCS_SCHEMA)),
            expected,
        )
        if step % 2:
            index = index.save(str(tmp_path / str(step)))
        indexed_ids = (
            {*previous, *ids} if update is LineIndex.insert else previous.keys() - ids
        )
        expected = {
            row[0]: row for row in brute_force_dedup(generate_corpus(indexed_ids))
        }
        assert rows(
            index.deduplicate(frame(generate_corpus(indexed_ids), DOCS_SCHEMA))
        ) == list(expected.values())
        changed = [(i,) for i, row in expected.items() if previous.get(i, row) != row]
        assert rows(index.affected) == changed and bool(changed) == bool(step)
        shard_counts.append(index.filter.n_shards)
    assert shard_counts[0] == shard_counts[1] < shard_counts[2] == shard_counts[4]

    empty_index = index.delete(spark.range(150).toDF("doc_id"))
    assert empty_index.counts.isEmpty() and empty_index.references.isEmpty()
    assert empty_index.filter.n_marks == 0
    assert not any(
        a.any()
        for row in empty_index.filter.shards.collect()
        for a in unpack(row.packed)
    )


def test_small_delete_decrements_counts_and_rewrites_few_shards(spark, frame):
    """Document 30 has a unique line and is neither the first nor the last to contain the footer."""
    empty_index = LineIndex.empty(spark, LineOptions(bucket_bits=2))
    index = empty_index.insert(frame(generate_corpus(range(60)), DOCS_SCHEMA))
    updated_index = index.delete(frame([(30,), (None,), (999,)], "doc_id long"))
    rebuilt_index = empty_index.insert(
        frame(generate_corpus({*range(60)} - {30}), DOCS_SCHEMA)
    )
    assert rows(updated_index.counts) == rows(rebuilt_index.counts)
    assert updated_index.filter.n_marks == rebuilt_index.filter.n_marks

    before = index.filter.shards
    after = updated_index.filter.shards
    new_tables = map(pq.read_table, {*after.inputFiles()} - {*before.inputFiles()})
    assert (
        1
        <= sum(len(table) for table in new_tables if "packed" in table.column_names)
        <= 3
    )
    assert rows(after, "shard") == rows(before, "shard") and index.filter.n_shards > 20
    assert rows(index.delete(frame([], "doc_id long")).counts) == rows(index.counts)


def test_empty_input_returns_no_rows(frame):
    assert rows(drop_duplicate_lines(frame([], DOCS_SCHEMA)), *RESULT_COLUMNS) == []
