"""Build a training mixture: quality filtering, deduplication, decontamination and sampling.

Each stage takes ``(spark, docs, sf_dir)`` and returns a subset of the rows of ``docs``, with all
columns unchanged. ``sf_dir`` is a corpus directory, as in ``methylmend.llm.queries``. Every stage
processes text without truncation, treats null text as empty, accepts extra columns with any
name, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from methylmend.llm.decontamination import Benchmark, drop_contaminated
from methylmend.llm.quality import extract_document_features
from methylmend.llm.queries import (
    fit_balanced_mixture,
    limit_arrow_batch_size,
    profile_documents,
    read_corpus_table,
    train_quality_classifier,
)
from methylmend.llm.simhash import SimHashOptions, drop_near_duplicates
from methylmend.runtime.scratch import materialise


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the trusted documents.

    Documents with no words are always dropped. If there are no trusted documents, all others are
    kept. A score exactly at the threshold passes, and duplicate rows get the same result.
    """
    limit_arrow_batch_size(spark)
    labels = read_corpus_table(spark, sf_dir, "labels")
    return train_quality_classifier(extract_document_features(docs), labels).keep_good(
        docs
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id from each group of exact or near duplicates.

    All documents with no words form a single group.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, SimHashOptions(shingle_words=4, max_distance=4))


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item with up to 20% of its words changed.

    Empty text never matches, and duplicate rows are kept or dropped together.
    """
    limit_arrow_batch_size(spark)
    return drop_contaminated(
        docs, Benchmark(read_corpus_table(spark, sf_dir, "benchmark"))
    )


def sample_balanced_mixture(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample half of the tokens, balancing sources, languages and topics, including null values.

    Uses the ``topic`` and ``n_tokens`` columns if present. Duplicate rows share a random draw.
    """
    limit_arrow_batch_size(spark)
    profiles, rows = profile_documents(docs)
    return fit_balanced_mixture(profiles).sample(rows).select("row.*")


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate_documents),
    ("source_mixing", sample_balanced_mixture),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
