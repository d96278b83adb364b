"""End-to-end tests of the built-in jobs on a full corpus directory."""

import html
import re
import zlib

import pandas as pd
import pytest

from methylmend.llm import queries, queries_sql
from methylmend.llm.edit_matching import tokenize_words
from methylmend.llm.neighbours import recall
from tests.support import assert_same_rows, run_sql, study_dir


@pytest.fixture(scope="module")
def data_dir() -> str:
    return study_dir("sf0.01")


@pytest.fixture
def table(data_dir):
    return lambda name: pd.read_parquet(f"{data_dir}/{name}.parquet")


def of(job):
    return pytest.mark.parametrize("job", [job])


@of(queries.find_near_duplicate_groups)
def test_duplicates_share_a_component(result, table):
    groups = table("documents").merge(result.to_pandas(), on="doc_id", validate="1:1")
    assert groups.fingerprint.str.fullmatch("[0-9a-f]{16}").all()
    assert (groups.groupby("text").component_id.nunique() == 1).all()
    assert (
        groups.groupby("component_id").doc_id.transform("min") == groups.component_id
    ).all()
    assert 0.8 * len(groups) < groups.component_id.nunique() < groups.text.nunique()


@of(queries.classify_page_urls)
def test_url_verdicts_match_sql(result, data_dir):
    expected = run_sql(queries_sql.URL_RULE_VERDICTS, data_dir)
    columns = ["page_id", "host", "path", "rule"]
    assert_same_rows(result.select(columns), expected.select(columns))
    assert_same_rows(
        result.select([*columns, "verdict"]).drop_null(), expected.drop_null()
    )


@of(queries.extract_page_texts)
def test_extracted_text_matches_article_element(result, table):
    def extract_article_text(markup: str) -> str:
        blocks = re.split(
            "</?(?:h1|p|br)>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        lines = [
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        ]
        return "\n".join(filter(None, lines))

    pages = table("pages").merge(result.to_pandas(), how="left", validate="1:1")
    assert pages.text.tolist() == pages.html.map(extract_article_text).tolist()
    assert (
        pages.n_chars == pages.text.str.len()
    ).all() and pages.by_consensus.mean() > 0.8


@of(queries.find_nearest_neighbours)
def test_neighbours_against_brute_force(spark, result, data_dir):
    exact = run_sql(queries_sql.EXACT_NEIGHBOURS, data_dir)
    assert result.num_rows == exact.num_rows
    assert recall(spark.createDataFrame(result), spark.createDataFrame(exact)) >= 0.95
    assert_same_rows(
        queries.find_nearest_neighbours(spark, data_dir, relaxation=1), exact
    )


@of(queries.score_document_quality)
def test_held_out_labels_are_predicted(result, table):
    scores = result.to_pandas()
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % i) % 5 == 0 for i in scores.doc_id
    ]
    assert len(scores) == len(table("documents")) and scores.score.between(0, 1).all()
    held_out = scores[scores.held_out].merge(table("labels"))
    assert (
        (held_out.predicted == held_out.quality).groupby(held_out.quality).mean() >= 0.9
    ).all()


@of(queries.count_document_tokens)
def test_every_document_has_a_plausible_token_count(result, table):
    documents = table("documents").merge(result.to_pandas(), how="left", validate="1:1")
    n_bytes = documents.text.str.encode("utf-8").str.len()
    assert documents.n_tokens.between(documents.text.str.count(" "), n_bytes + 1).all()


@of(queries.find_benchmark_leaks)
def test_detects_verbatim_leaks_and_flags_few_documents(result, table):
    items = table("benchmark")
    item_texts = dict(
        zip(items.item_id, (" ".join(tokenize_words(text)) for text in items.text))
    )
    leaks = table("documents").merge(result.to_pandas(), how="left", validate="1:1")
    for text, item_ids in zip(leaks.text, leaks.item_ids):
        normalised = f" {' '.join(tokenize_words(text))} "
        assert {
            i for i, item_text in item_texts.items() if f" {item_text} " in normalised
        } <= {*item_ids}
    assert 0 < leaks.contaminated.mean() < 0.1


@of(queries.label_licences)
def test_licence_phrases_match_sql(result, data_dir):
    expected = run_sql(queries_sql.LICENCE_PHRASES, data_dir)
    assert_same_rows(result.select(expected.column_names), expected)
    labelled = result.to_pandas()
    assert ((labelled.score > 0) == (labelled.labels != "")).all()
    assert {"mit", "apache-2.0", "gpl", "cc-by,cc-by-nc"} <= {*labelled.labels}


@of(queries.archive_pages)
def test_archived_pages_match_sql(result, data_dir):
    assert_same_rows(result, run_sql(queries_sql.ARCHIVED_PAGES, data_dir))


@of(queries.compute_source_mixture)
def test_mixture_samples_half_the_tokens_with_tempered_shares(result):
    mixture = result.to_pandas()
    expected_tokens = mixture.n_tokens * mixture.probability
    assert expected_tokens.sum() == pytest.approx(mixture.n_tokens.sum() / 2)
    tempered = mixture.groupby("lang").n_tokens.sum() ** 0.7
    shares = expected_tokens.groupby(mixture.lang).sum() / expected_tokens.sum()
    assert shares.tolist() == pytest.approx(
        (tempered / tempered.sum()).tolist(), abs=1e-5
    )


@of(queries.compute_source_mixture)
def test_mixture_weights_documents_by_token_count(spark, result, data_dir):
    token_counts = queries.count_document_tokens(spark, data_dir)
    assert_same_rows(result.select(token_counts.columns), token_counts)


@of(queries.rank_benchmark_matches)
def test_document_ranking_matches_sql(result, data_dir):
    assert_same_rows(result, run_sql(queries_sql.RANKED_DOCUMENTS, data_dir))


@of(queries.summarise_line_dedup)
def test_line_dedup_matches_sql(result, data_dir):
    assert 0 < sum(result["n_dropped"].to_pylist()) < sum(result["n_lines"].to_pylist())
    assert_same_rows(result, run_sql(queries_sql.DEDUPLICATED_LINES, data_dir))
