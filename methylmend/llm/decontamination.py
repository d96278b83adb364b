"""Find and remove documents that contain an exact or fuzzy match of a benchmark item.

Benchmark items are broadcast, so documents are never replicated. A benchmark too large for one
broadcast is matched in blocks, at the cost of one scan of the documents per block, plus one join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from methylmend.llm.edit_matching import EditMatcher
from methylmend.llm.joins import unique_column_name, lookup_join
from methylmend.llm.tasks import map_texts, to_utf8
from methylmend.runtime.scratch import materialise

# Per-item overhead added to the text length, which also bounds the number of tiny items per block.
_ITEM_OVERHEAD = 32


@dataclass(frozen=True)
class Benchmark:
    """A table of test items, with the columns ``item_id`` and ``text``.

    Texts are compared word by word, ignoring case and punctuation. Items with null text or no
    words never match, duplicate items count once, and a null ID is reported as null.

    Attributes:
        max_error_rate: Maximum word insertions, deletions and substitutions, as a fraction of
            the item's word count. The resulting number of edits is rounded down.
        max_block_chars: Maximum characters of item text per broadcast, unless a single item is
            longer. A task needs about 60 bytes of memory per character.
    """

    items: DataFrame
    max_error_rate: float = 0.2
    max_block_chars: int = 4_000_000

    def __post_init__(self) -> None:
        if not 0 <= self.max_error_rate < 1:
            raise ValueError("max_error_rate must be at least 0 and below 1")

    def blocks(self) -> Iterator[DataFrame]:
        """Deduplicate the items and hash-partition them into blocks that meet the size limit."""
        items = (
            self.items.select("item_id", "text").filter(F.length("text") > 0).distinct()
        )
        size = F.sum(F.length("text") + _ITEM_OVERHEAD)
        n_blocks = 1
        while True:
            block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
            block_sizes = items.groupBy(block_id).agg(
                F.when(F.count("*") > 1, size).alias("size")
            )
            largest_size = block_sizes.agg(F.max("size")).first()[0] or 0
            if largest_size <= self.max_block_chars:
                return (items.filter(block_id == i) for i in range(n_blocks))
            n_blocks = math.ceil(1.1 * n_blocks * largest_size / self.max_block_chars)


def find_contamination(
    documents: DataFrame,
    benchmark: Benchmark,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's ID and ``matches``, one per matched item, sorted by ``item_id``.

    Each match has the minimum word-level edit ``distance`` and the ``last_word`` index of the
    first passage at that distance. Null or empty texts have no matches. There is one output row
    per input row regardless of ID, so empty input gives empty output. Other columns are ignored.
    """
    texts = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    )
    return _with_matches(texts, benchmark, F.col("text"), "matches").select(
        F.col("id").alias(id_column), F.sort_array("matches").alias("matches")
    )


def drop_contaminated(
    documents: DataFrame, benchmark: Benchmark, *, text_column: str = "text"
) -> DataFrame:
    """Drop rows for which ``find_contamination`` reports a match, preserving all columns."""
    matches_column = unique_column_name(documents, "matches")
    annotated = _with_matches(documents, benchmark, F.col(text_column), matches_column)
    return annotated.filter(F.size(matches_column) == 0).drop(matches_column)


def _with_matches(
    df: DataFrame, benchmark: Benchmark, text: Column, output_col: str
) -> DataFrame:
    """Add the benchmark matches for ``text`` as ``output_col``.

    The last block is matched lazily. For earlier blocks, only the matches are materialised.
    """
    *earlier_blocks, last_block = benchmark.blocks()
    digest = F.sha2(to_utf8(text), 256)
    match_counts = []
    for block in earlier_blocks:
        hits = _match_block(text, block, benchmark.max_error_rate)
        # With plain explode, Spark would infer a filter that runs the matcher again on each text.
        exploded = df.select(
            digest.alias("key"), F.explode_outer(hits).alias("match")
        ).dropna()
        match_counts.append(materialise(exploded.groupBy("key", "match").count()))
    matches = _match_block(text, last_block, benchmark.max_error_rate)
    if match_counts:
        by_text = reduce(DataFrame.unionByName, match_counts).groupBy("key")
        lookup = by_text.agg(
            F.max("count").alias("n_rows"), F.collect_list("match").alias("value")
        )
        df = lookup_join(df, digest, lookup, output_col, wide=True)
        matches = F.concat(F.coalesce(output_col, F.array()), matches)
    return df.withColumn(output_col, matches)


def _match_block(text: Column, block: DataFrame, max_error_rate: float) -> Column:
    items = block.sparkSession.sparkContext.broadcast(
        [tuple(row) for row in block.collect()]
    )
    id_type = block.schema["item_id"].dataType.simpleString()
    return map_texts(
        text,
        lambda: EditMatcher(items.value, max_error_rate).matches,
        f"array<struct<item_id: {id_type}, distance: int, last_word: long>>",
    )
