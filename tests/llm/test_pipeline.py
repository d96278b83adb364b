from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from methylmend.runtime.scratch import materialise
from tests.llm.corpus import generate_low_quality_text, prose
from tests.support import rows

CONFLICTING_COLUMNS = (
    "score key value n_rows n_tokens row _row _key fingerprint selected meta.a".split()
)
DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, source string, topic string, "
    + ", ".join(f"`{name}` long" for name in CONFLICTING_COLUMNS)
)
BENCHMARK_ITEM = prose(999, 30)


@pytest.fixture
def corpus_dir(tmp_path) -> str:
    labels = {
        "doc_id": [*range(0, 300, 2), 301, None],
        "quality": [1] * 150 + [None, 1],
    }
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_each_stage_removes_only_targeted_documents(spark, frame, corpus_dir):
    clean = {i: prose(i, 60 + 3 * i) for i in range(300)} | {None: prose(500)}
    low_quality = {i: generate_low_quality_text(i) for i in range(1000, 1060)} | {
        1060: None,
        1061: "",
    }
    duplicates = {2000: clean[5], 2001: clean[299] + " Again.", 2002: clean[None]}
    contaminated = {3000: f"{prose(600)}\n{BENCHMARK_ITEM}"}
    texts = [*(clean | low_quality | duplicates | contaminated).items(), (7, clean[7])]
    extra_values = range(len(CONFLICTING_COLUMNS))
    input_rows = [
        (
            i,
            text,
            [None, "en", "en"][n % 3],
            "big" if n % 5 else "small",
            "own",
            *extra_values,
        )
        for i, text in texts
        for n in [i or 0]
    ]

    docs_df = frame(input_rows, DOCUMENTS_SCHEMA)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialise(stage(spark, docs_df, corpus_dir))
        stage_outputs.append(rows(docs_df))
    filtered_ids, deduped_ids, decontaminated_ids, sampled_ids = (
        [row[0] for row in output] for output in stage_outputs
    )

    assert filtered_ids == [None, *sorted([*range(300), 7, *duplicates, *contaminated])]
    assert deduped_ids == [*range(300), 2002, 3000]
    assert decontaminated_ids == [*range(300), 2002]
    assert set(stage_outputs[3]) < set(stage_outputs[2]) < set(input_rows)
    assert (
        0.4 < len(sampled_ids) / 301 < 0.6
        and sum(i % 5 == 0 for i in sampled_ids) / len(sampled_ids) > 0.26
    )


@pytest.mark.parametrize(
    ("stage", "lost"),
    [
        (corpus_pipeline.filter_by_quality, [500, 501, 501, 502]),
        (corpus_pipeline.deduplicate_documents, [7, 501, 501, 502, 503, 505]),
        (corpus_pipeline.decontaminate_documents, [504, 505, 505]),
        (corpus_pipeline.sample_balanced_mixture, None),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, frame, corpus_dir, stage, lost
):
    texts = [(i, prose(i, 60 + 40 * i)) for i in range(120)]
    texts += [
        texts[7],
        (500, None),
        (501, ""),
        (501, ""),
        (502, " \n"),
        (503, texts[9][1]),
    ]
    texts += [
        (504, f"{prose(700, 60_000)}\n{BENCHMARK_ITEM}"),
        *[(505, f"{prose(701)}\n{BENCHMARK_ITEM}")] * 2,
    ]
    input_rows = [
        (i, text, None, f"s{i % 2}", None, *range(len(CONFLICTING_COLUMNS)))
        for i, text in texts
    ]
    docs_df = frame(input_rows, DOCUMENTS_SCHEMA).drop("topic")

    result_df = stage(spark, docs_df, corpus_dir)
    assert result_df.dtypes == docs_df.dtypes
    before = Counter(rows(docs_df))
    after = Counter(rows(result_df))
    assert after <= before
    if lost:
        assert sorted(row[0] for row in (before - after).elements()) == lost
    else:
        assert 40 < after.total() < 90 and all(
            before[row] == n for row, n in after.items()
        )


def test_mixture_uses_existing_topic_and_token_count_columns(spark, corpus_dir):
    docs_df = spark.range(4000).selectExpr(
        *["id AS doc_id", "'same words' AS text", "'en' AS lang", "'web' AS source"],
        *["id % 2 AS topic", "1 + id % 2 * 3 AS n_tokens"],
    )
    sampled_df = corpus_pipeline.sample_balanced_mixture(spark, docs_df, corpus_dir)
    tokens_by_topic = dict(rows(sampled_df.groupBy("topic").sum("n_tokens")))
    assert tokens_by_topic[1] / tokens_by_topic[0] == pytest.approx(4**0.7, rel=0.08)


def test_empty_corpus_returns_empty_result(spark, frame, corpus_dir):
    empty_df = frame([], DOCUMENTS_SCHEMA)
    empty_df.write.parquet(f"{corpus_dir}/documents.parquet")
    result_df = corpus_pipeline.run(spark, corpus_dir)
    assert result_df.dtypes == empty_df.dtypes and rows(result_df) == []
