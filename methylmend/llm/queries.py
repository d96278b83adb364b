"""Predefined jobs over a corpus directory containing one ``<table>.parquet`` per input.

| Table | Columns |
| --- | --- |
| ``documents`` | doc_id, text, lang, source |
| ``labels`` | doc_id, quality (1 for good), for a subset of the documents |
| ``benchmark`` | item_id, text |
| ``pages`` | page_id, url, html |
| ``embeddings`` | vec_id, embedding |
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from methylmend.llm.decontamination import Benchmark, find_contamination
from methylmend.llm.html_extraction import extract_main_text, extract_single_page_text
from methylmend.llm.lexical_search import BM25, rank_documents
from methylmend.llm.licences import distinct_labels, scan_licences
from methylmend.llm.line_dedup import drop_duplicate_lines
from methylmend.llm.mixing import (
    SamplingMixture,
    Tempered,
    fit_mixture,
    compute_nested_weights,
)
from methylmend.llm.neighbours import VantageIndex
from methylmend.llm.quality import (
    DEFAULT_THRESHOLD,
    QualityClassifier,
    extract_document_features,
)
from methylmend.llm.simhash import group_near_duplicates
from methylmend.llm.token_counts import UnigramVocabulary, count_tokens
from methylmend.llm.topics import TopicModel, word_profile
from methylmend.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from methylmend.llm.warc import (
    parse_archived_pages,
    read_index,
    read_records,
    write_archives,
)
from methylmend.llm.warc_normaliser import normalise_archives
from methylmend.runtime.files import escape_glob
from methylmend.runtime.scratch import materialise, scratch_path, scratch_scope
from methylmend.runtime.session import RECOMMENDED_SETTINGS

N_NEIGHBOURS, MIN_RECALL = 20, 0.97
VOCABULARY_FILE = "piece_bpe_32k.model"
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
MIXTURE_TARGETS = {
    "source": Tempered(0.5),
    "lang": Tempered(0.7),
    "topic": Tempered(0.7),
}
MIXTURE_BUDGET_SHARE = 0.5
N_TOPICS = 8
N_RANKED = 20
RANKING = BM25(k1_tenths=12, b_percent=25)

_PROFILE_COLUMNS = ["doc_id", *MIXTURE_TARGETS, "n_tokens"]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Apply the recommended Arrow batch size limit unless the session already sets one.

    With Spark's default, text batches can use an extra gigabyte of memory per executor.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, RECOMMENDED_SETTINGS[config_key])


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table. Like every job here, this calls ``limit_arrow_batch_size``."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "path",
        "by_consensus",
    )


def find_nearest_neighbours(
    spark: SparkSession, data_dir: str, relaxation: float | None = None
) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth vector, excluding itself.

    If ``relaxation`` is omitted, use the largest factor whose measured recall meets ``MIN_RECALL``.
    """
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % 20 == 0)
    index = VantageIndex.build(vectors)
    if relaxation is None:
        relaxation = index.tune(queries, N_NEIGHBOURS, MIN_RECALL)
    return index.search(queries, N_NEIGHBOURS, relaxation=relaxation)


def find_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag the 20% held out from training."""
    features_df = extract_document_features(
        read_corpus_table(spark, data_dir, "documents")
    )
    classifier = train_quality_classifier(
        features_df, read_corpus_table(spark, data_dir, "labels")
    )
    return classifier.score_measured(features_df).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
    )


def count_document_tokens(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Count unigram tokens per document, using the vocabulary in ``TOKENIZER_DIR`` by default."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return count_tokens(documents, _vocabulary(model_file)).select("doc_id", "n_tokens")


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document and their minimum edit distance."""
    benchmark = Benchmark(read_corpus_table(spark, data_dir, "benchmark"))
    return find_contamination(
        read_corpus_table(spark, data_dir, "documents"), benchmark
    ).select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.col("matches.item_id").alias("item_ids"),
        F.array_min("matches.distance").alias("distance"),
    )


def label_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licences by exact phrase (the base labels) and by template matching.

    The score is the highest template containment, 1 if only a phrase matches, and 0 otherwise.
    """
    n_phrase_matches = F.size("places").cast("long")
    return scan_licences(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        n_phrase_matches.alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        F.array_join(distinct_labels("places"), ",").alias("base_labels"),
        F.array_join(distinct_labels("places", "notices"), ",").alias("labels"),
        F.coalesce(
            F.array_max("notices.containment"), F.signum(n_phrase_matches)
        ).alias("score"),
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to indexed WARC files, then read them back and return the record metadata."""
    output_dir = output_dir or scratch_path(spark, "archives")
    with scratch_scope():
        staging_dir = scratch_path(spark, "streams")
        write_archives(read_corpus_table(spark, data_dir, "pages"), staging_dir)
        normalise_archives(spark, staging_dir, output_dir)
    return parse_archived_pages(
        read_records(read_index(spark, output_dir), output_dir)
    ).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def classify_page_urls(
    spark: SparkSession, data_dir: str, page_labels: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page by ``URL_RULES``, falling back to its host's fraction of bad pages.

    ``page_labels`` has ``page_id`` and ``bad`` for a subset of pages; conflicts resolve to bad.
    If omitted, a page is labelled bad when a classifier trained on the trusted documents rejects
    its main text. These generated labels are independent of the URL.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    if page_labels is None:
        page_labels = _label_articles(spark, data_dir, pages)
    deduplicated_labels = page_labels.groupBy("page_id").agg(F.max("bad").alias("bad"))
    labelled = pages.select("page_id", "url").join(
        deduplicated_labels, "page_id", "left"
    )
    return classify_urls(labelled, F.col("bad"), URL_RULES)


def compute_source_mixture(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Return each document's sampling probability and selection flag for a balanced 50% sample."""
    profiles, _ = profile_documents(
        read_corpus_table(spark, data_dir, "documents"), model_file
    )
    return fit_balanced_mixture(profiles).assign(profiles)


def rank_benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    documents, items = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return rank_documents(documents, items, N_RANKED, RANKING)


def summarise_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines dropped as duplicates of earlier documents, and hash the rest."""
    return drop_duplicate_lines(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def train_quality_classifier(
    features_df: DataFrame, labels: DataFrame
) -> QualityClassifier:
    """Train with documents labelled good as positives, holding out 20% of all for evaluation."""
    train_df = features_df.filter(~_is_held_out() | F.col("doc_id").isNull())
    positive_ids = labels.filter(F.col("quality") == 1).select("doc_id")
    return QualityClassifier.fit(
        train_df.join(positive_ids, "doc_id", "left_semi"), train_df
    )


def profile_documents(
    documents: DataFrame, model_file: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames with each document's id, source, language and topic.

    The first is materialised and includes ``n_tokens``; the second includes the original ``row``.
    Existing topic and token count columns are reused. Otherwise topics are assigned by clustering
    and tokens are counted as in ``count_document_tokens``. The second DataFrame recomputes each
    topic to avoid passing the texts through a join, and does not count tokens.
    """
    existing_columns = [name for name in _PROFILE_COLUMNS if name in documents.columns]
    text = F.col("row.text")
    profiles = rows = documents.select(*existing_columns, F.struct("*").alias("row"))
    if existing_columns != _PROFILE_COLUMNS:
        vocabulary = None if "n_tokens" in existing_columns else _vocabulary(model_file)
        profiles = materialise(
            rows.select(
                *existing_columns, word_profile(text, vocabulary).alias("words")
            )
        )
    if "n_tokens" not in existing_columns:
        profiles = profiles.withColumn("n_tokens", F.col("words.n_tokens"))
    if "topic" not in existing_columns:
        model = TopicModel.fit(profiles.select("words.sketch"), N_TOPICS)
        profiles = profiles.withColumn("topic", model.topic(F.col("words.sketch")))
        rows = rows.withColumn("topic", model.topic_of_text(text))
    return materialise(profiles.select(*_PROFILE_COLUMNS)), rows


def fit_balanced_mixture(profiles: DataFrame) -> SamplingMixture:
    """Fit a mixture that balances topics within each language, as most are language-specific."""
    nested_targets = {name: MIXTURE_TARGETS[name] for name in ("lang", "topic")}
    topic_weights = compute_nested_weights(
        profiles, nested_targets, budget_share=MIXTURE_BUDGET_SHARE
    )
    targets = MIXTURE_TARGETS | {"topic": topic_weights}
    return fit_mixture(profiles, targets, budget_share=MIXTURE_BUDGET_SHARE)


def _label_articles(spark: SparkSession, data_dir: str, pages: DataFrame) -> DataFrame:
    """Label pages using a quality classifier trained only on the documents.

    Using the page texts as unlabelled data would train it to separate pages from documents instead.
    """
    documents, labels = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "labels")
    )
    classifier = train_quality_classifier(extract_document_features(documents), labels)
    texts = pages.select(
        "page_id", extract_single_page_text(F.col("html")).alias("text")
    )
    scores = classifier.score_measured(
        extract_document_features(texts, id_column="page_id")
    )
    return scores.select("doc_id", F.col("score") < DEFAULT_THRESHOLD).toDF(
        "page_id", "bad"
    )


def _vocabulary(model_file: str | None) -> UnigramVocabulary:
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return UnigramVocabulary.from_sentencepiece(path)


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
