"""Exact BM25 top-k search over a corpus for a large set of queries.

The corpus is scanned once, and each text is reduced map-side to a sparse term-frequency vector over
the query vocabulary. Spark aggregates the corpus statistics and partitions the vectors into shards,
where a dual-tree search scores them against one block of queries at a time. Nothing is broadcast and
no global posting lists are built, so task size stays bounded even with many queries or skewed terms.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from methylmend.llm.blocks import read_block, write_blocks
from methylmend.llm.dual_tree import DocumentTree, SparseRows
from methylmend.llm.joins import lookup_join
from methylmend.llm.shard_search import BlockSearch, Shards
from methylmend.llm.tasks import split_batch_by_bytes, map_texts, to_utf8
from methylmend.runtime.scratch import materialise

VOCABULARY_BLOCK_TERMS = 1_000_000

# Translation table that replaces non-alphanumeric ASCII bytes with spaces and lowercases A-Z.
_TERM_BYTES = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()
_TERM_VECTOR_SCHEMA = "struct<length: long, terms: array<int>, counts: array<int>>"


@dataclass(frozen=True)
class BM25:
    """Fixed-point BM25 scoring, so that scores and ties do not depend on summation order.

    Attributes:
        k1_tenths: The term-frequency saturation parameter k1, scaled by 10.
        b_percent: The document-length normalisation parameter b, scaled by 100.
    """

    k1_tenths: int = 12
    b_percent: int = 75

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1_tenths must not be negative, and b_percent must lie in 0..100"
            )

    def weight(self, doc_freq: Column, n_documents: int) -> Column:
        """Return a term's inverse document frequency, scaled by 1000 and never negative."""
        return F.floor(1000 * F.ln((2 * n_documents + 2) / (2 * doc_freq + 1)))

    def damping(self, length: Column, n_documents: int, total_length: int) -> Column:
        """Return the length normalisation ``k1 * (1 - b + b * dl / avgdl)``, scaled by 1000."""
        scaled_length = length.cast("decimal(19)") * (self.b_percent * n_documents)
        relative_length = F.call_function(
            "div", scaled_length, F.lit(max(total_length, 1))
        )
        return self.k1_tenths * (100 - self.b_percent + relative_length)

    @staticmethod
    def saturation(counts: np.ndarray, damping: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies, scaled by 10 ** 6."""
        counts = counts.astype(np.int64)
        return 1_000_000_000 * counts // (1000 * counts + damping)


def rank_documents(
    documents: DataFrame,
    queries: DataFrame,
    k: int,
    scoring: BM25 = BM25(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_entries: int = 1 << 20,
    block_size: int = 2048,
) -> DataFrame:
    """Return the top ``k`` documents for each query, ranked by BM25.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Texts are
    never truncated, and repeated query terms count once per occurrence. Ties are broken by the
    smaller document id. Only positive scores are returned, so a query may get fewer than ``k`` rows,
    or none.

    Null and empty texts have no terms. Documents with no terms or a null id are excluded from both
    the results and the corpus statistics. Duplicate document rows are counted and ranked separately.
    Duplicate query rows are searched once, and a null ``item_id`` is preserved. Other columns are
    ignored. The result is empty if either input is empty.

    Args:
        documents: The corpus, with integer ids.
        queries: The search queries, with columns ``item_id`` and ``text``.
        k: Maximum number of documents per query.
        scoring: The BM25 parameters. Scores are scaled by 10 ** 9.
        shard_entries: Target number of (document, term) pairs per shard.
        block_size: Number of queries searched per block.

    Returns:
        A DataFrame with columns ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    distinct_queries = queries.select("item_id", "text").distinct()
    queries = materialise(
        distinct_queries.withColumn("query", F.monotonically_increasing_id())
    )
    query_terms = F.explode(
        map_texts(F.col("text"), lambda: _distinct_terms, "array<binary>")
    )
    terms = queries.select(query_terms.alias("term")).distinct()
    vectorise = partial(_term_vector, write_blocks(terms, VOCABULARY_BLOCK_TERMS))

    corpus = documents.select(F.col(id_column).cast("long"), F.col(text_column)).toDF(
        "id", "text"
    )
    vectorised = corpus.dropna(subset="id").select(
        "id", vectorise(F.col("text")).alias("vector")
    )
    vectors = materialise(vectorised.select("id", "vector.*"))
    stats = vectors.filter("length > 0").agg(
        F.count("*"), F.sum("length"), F.sum(F.size("terms"))
    )
    n_documents, total_length, n_entries = (total or 0 for total in stats.first())

    damping = scoring.damping(F.col("length"), n_documents, total_length)
    candidates = (
        vectors.filter(F.size("terms") > 0)
        .withColumn("damping", damping)
        .drop("length")
    )
    shards = Shards.deal(
        candidates, math.ceil(n_entries / shard_entries), _build_shard_arrays
    )
    doc_freqs = vectors.select(F.explode("terms").alias("key")).groupBy("key").count()
    weights = doc_freqs.select(
        "key", scoring.weight(F.col("count"), n_documents).alias("value")
    )
    weighted_queries = _weight_query_terms(
        queries.select("query", vectorise(F.col("text")).alias("vector")), weights
    )
    top_k = shards.search(weighted_queries, k, _open_shard, block_size=block_size)
    return top_k.join(queries, "query").select(
        "item_id", "rank", F.col("id").alias("doc_id"), "score"
    )


def _weight_query_terms(queries: DataFrame, weights: DataFrame) -> DataFrame:
    """Return each ``query`` with its positively weighted ``terms`` and their TF-IDF ``weights``."""
    entries = materialise(
        queries.select("query", "vector.*").select(
            "query", F.inline(F.arrays_zip("terms", "counts"))
        )
    )
    key_counts = entries.groupBy(F.col("terms").alias("key")).agg(
        F.count("*").alias("n_rows")
    )
    entry = F.struct("terms", (F.col("counts") * F.col("weight")).alias("weights"))
    return materialise(
        lookup_join(
            entries, F.col("terms"), key_counts.join(weights, "key", "left"), "weight"
        )
        .filter(F.col("weight") > 0)
        .groupBy("query")
        .agg(F.collect_list(entry).alias("entries"))
        .select("query", "entries.terms", "entries.weights")
    )


def _distinct_terms(text: bytes) -> list[bytes]:
    return list(dict.fromkeys(text.translate(_TERM_BYTES).split()))


def _term_vector(vocabulary: Sequence[str], text: Column) -> Column:
    """Return a text's ``length`` in terms, and the ids and counts of its in-vocabulary terms."""

    def vectorise(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        read_cached = lru_cache(maxsize=1)(read_block)
        for batch in batches:
            vectors = [
                _count_terms(texts, map(read_cached, vocabulary))
                for texts in split_batch_by_bytes(batch)
            ]
            yield pa.concat_arrays(vectors)

    return F.arrow_udf(vectorise, _TERM_VECTOR_SCHEMA)(to_utf8(text))


def _count_terms(texts: pa.Array, vocabulary: Iterable[pa.Table]) -> pa.StructArray:
    """Build sparse term-frequency vectors. A term's id is its index across all vocabulary blocks."""
    normalised = [
        text.translate(_TERM_BYTES).strip() or None for text in texts.to_pylist()
    ]
    words = pc.ascii_split_whitespace(
        pa.array(normalised, pa.binary()).view(pa.string())
    )
    lengths = words.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    encoded = words.flatten().view(pa.binary()).dictionary_encode()
    term_ids = np.full(len(encoded.dictionary), -1)
    block_offset = 0
    for block in vocabulary:
        indices = (
            pc.index_in(block["term"], encoded.dictionary).fill_null(-1).to_numpy()
        )
        term_ids[indices[indices >= 0]] = block_offset + np.flatnonzero(indices >= 0)
        block_offset += len(block)
    row_keys = np.arange(len(texts) + 1) << 32
    terms = term_ids[encoded.indices.to_numpy()]
    keys, counts = np.unique(
        (row_keys[:-1].repeat(lengths) | terms)[terms >= 0], return_counts=True
    )
    offsets = np.searchsorted(keys, row_keys).astype(np.int32)
    lists = [
        pa.ListArray.from_arrays(offsets, values.astype(np.int32))
        for values in (keys, counts)
    ]
    return pa.StructArray.from_arrays([lengths, *lists], ["length", "terms", "counts"])


def _flatten_list_columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    """Return per-row list sizes and the flattened columns. Lists in a row must be equal in length."""
    sizes = pc.list_value_length(table[names[0]])
    return [
        column.to_numpy()
        for column in (sizes, *(pc.list_flatten(table[n]) for n in names))
    ]


def _build_shard_arrays(shard: pa.Table) -> list[np.ndarray]:
    downcast = [
        a.astype(np.min_scalar_type(a.max()))
        for a in _flatten_list_columns(shard, "terms", "counts")
    ]
    return [shard["id"].to_numpy(), shard["damping"].to_numpy(), *downcast]


def _open_shard(
    ids: np.ndarray,
    damping: np.ndarray,
    sizes: np.ndarray,
    terms: np.ndarray,
    counts: np.ndarray,
) -> BlockSearch:
    values = BM25.saturation(counts, damping.repeat(sizes))
    tree = DocumentTree(ids, SparseRows.of_sizes(sizes, terms, values))
    return lambda queries, top_k: tree.search(
        SparseRows.of_sizes(*_flatten_list_columns(queries, "terms", "weights")), top_k
    )
