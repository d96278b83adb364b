"""Incremental cross-document line deduplication, with support for inserts and deletes.

The index maps lines to hash keys and keeps an exact reference count per key. A sharded cuckoo filter
pre-filters lookups in the counts table. It stores one fingerprint (mark) for a key found in a single
document and two for a key found in several, so new keys can be inserted and unique lines kept without
a lookup. The table resolves the remaining candidates and ensures that only fingerprints that were
previously added are removed.

The index never stores or modifies texts, so deleting documents fully reverts their insertion. When
the first document containing a line is deleted, the line is restored in the next one.
"""

from __future__ import annotations

import json
import struct
from dataclasses import asdict, dataclass
from functools import partial
from hashlib import blake2b

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from methylmend.llm.joins import unique_column_name, lookup_join
from methylmend.llm.sharded_filter import KEY_COLUMNS, ShardedFilter
from methylmend.llm.tasks import map_texts
from methylmend.runtime.files import Folder, escape_glob
from methylmend.runtime.scratch import materialise
from methylmend.runtime.sizing import create_local_dataframe

_REFERENCE_SCHEMA = "doc_id long, text_hash long, line_no int, high long, low long"
_SETTINGS_FILE = "settings.json"


@dataclass(frozen=True)
class LineOptions:
    """Input and sharding options for a line index.

    Attributes:
        min_chars: Minimum length, in code points, for a normalised line to be deduplicated.
        bucket_bits: Each filter shard has ``2 ** bucket_bits`` eight-byte buckets.
    """

    min_chars: int = 10
    id_column: str = "doc_id"
    text_column: str = "text"
    bucket_bits: int = 16

    def __post_init__(self) -> None:
        if self.min_chars < 1 or not 1 <= self.bucket_bits <= 20:
            raise ValueError(
                "min_chars must be positive, and bucket_bits must lie in 1..20"
            )


@dataclass(frozen=True)
class LineIndex:
    """Immutable index of the lines in a corpus. Updates return a new index and leave this one valid.

    Texts of any length are split on line feeds, and a null text is treated as one empty line. A
    line's key is its 128-bit BLAKE2 digest after trimming ASCII whitespace and lowercasing A-Z.
    Rows with the same integer id count as one document, however often they are inserted. Rows with
    a null id are not indexed and keep all their lines. Updating with an empty DataFrame is a no-op.

    Updates write the changed shards and counts to scratch storage. Call ``save`` to persist the
    index, and after every few dozen updates to truncate lineage, as each one extends the query plans.

    Attributes:
        references: The document, ``line_no`` and key of every line that meets ``min_chars``.
        counts: The ``n_references``, ``first_doc`` and ``last_doc`` of each key.
        affected: The ids of previously indexed documents that lost or regained a line in the last
            update. Only these need to be deduplicated again.
    """

    options: LineOptions
    references: DataFrame
    counts: DataFrame
    filter: ShardedFilter
    affected: DataFrame

    @classmethod
    def empty(
        cls, spark: SparkSession, options: LineOptions = LineOptions()
    ) -> LineIndex:
        empty_df = create_local_dataframe(spark, [], _REFERENCE_SCHEMA)
        empty_filter = ShardedFilter.empty(spark, options.bucket_bits)
        return cls(
            options,
            empty_df,
            _count_references(empty_df),
            empty_filter,
            empty_df.select("doc_id"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LineIndex:
        settings = json.loads(Folder(spark, path).read_note(_SETTINGS_FILE))
        references, counts, shards, affected = (
            spark.read.parquet(escape_glob(f"{path}/{name}"))
            for name in ("references", "counts", "filter", "affected")
        )
        options = LineOptions(**settings.pop("options"))
        cuckoo_filter = ShardedFilter(
            shards, bucket_bits=options.bucket_bits, **settings
        )
        return cls(options, references, counts, cuckoo_filter, affected)

    def save(self, path: str) -> LineIndex:
        """Write the index to a new directory and return it reloaded from that path.

        The settings file is written last, so a partially written index cannot be loaded.
        """
        spark = self.counts.sparkSession
        tables = {
            "references": self.references,
            "counts": self.counts,
            "affected": self.affected,
        }
        for name, table in (tables | {"filter": self.filter.shards}).items():
            table.write.parquet(f"{path}/{name}")
        sizes = {"n_shards": self.filter.n_shards, "n_marks": self.filter.n_marks}
        settings = json.dumps(sizes | {"options": asdict(self.options)})
        Folder(spark, path).write_note(_SETTINGS_FILE, settings)
        return self.load(spark, path)

    def insert(self, documents: DataFrame) -> LineIndex:
        """Add documents to the index, in any id order. To update a text, delete its document first."""
        return self._with(self._references_of(documents))

    def delete(self, documents: DataFrame) -> LineIndex:
        """Remove documents by id. Only the id column is required; unknown and null ids are ignored.

        Reference counts are decremented. The remaining references are scanned only if a key that
        is still referenced has lost its first or last document.
        """
        ids = materialise(documents.select(self._id.alias("doc_id")).distinct())
        # Unlike the join, a range predicate is pushed down to the scan and can skip row groups.
        in_range = F.col("doc_id").between(
            *ids.agg(F.min("doc_id"), F.max("doc_id")).first()
        )
        deleted = materialise(
            _count_references(
                self.references.filter(in_range).join(ids, "doc_id", "semi")
            )
        )
        matched = materialise(
            _as_struct(self.counts, "old").join(
                _as_struct(deleted, "gone"), KEY_COLUMNS
            )
        )

        n_remaining = F.col("old.n_references") - F.col("gone.n_references")
        bounds_unchanged = F.expr(
            "old.first_doc < gone.first_doc AND gone.last_doc < old.last_doc"
        )
        stale_keys = materialise(
            matched.filter((n_remaining > 0) & ~bounds_unchanged).select(*KEY_COLUMNS)
        )
        remaining = self.references.join(ids, "doc_id", "left_anti")
        to_scan = remaining.limit(0) if stale_keys.isEmpty() else remaining
        recounted = _as_struct(
            _count_references(to_scan).join(stale_keys, KEY_COLUMNS, "left_semi"), "new"
        )

        decremented = F.when(
            bounds_unchanged, F.col("old").withField("n_references", n_remaining)
        )
        changes = matched.join(recounted, KEY_COLUMNS, "left").withColumn(
            "new", F.coalesce(decremented, "new")
        )
        return self._updated(remaining, changes.drop("gone"))

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Drop lines shared by multiple indexed documents from all but the one with the lowest id.

        All rows and other columns are preserved, and the text is rebuilt from the remaining lines.
        Lines repeated only within a single document are kept. Adds ``n_lines`` and ``n_dropped``,
        overwriting any existing columns with those names.
        """
        return self._without_shared_lines(documents, self._references_of(documents))

    def absorb(self, documents: DataFrame) -> tuple[LineIndex, DataFrame]:
        """Run ``insert`` and then ``deduplicate`` on the same documents, hashing lines only once."""
        references = self._references_of(documents)
        index = self._with(references)
        return index, index._without_shared_lines(documents, references)

    @property
    def _id(self) -> Column:
        return F.col(self.options.id_column).cast("long")

    @property
    def _text(self) -> Column:
        return F.coalesce(F.col(self.options.text_column).cast("string"), F.lit(""))

    @property
    def _row(self) -> list[Column]:
        """Composite key that distinguishes rows with the same id but different texts."""
        return [self._id.alias("doc_id"), F.xxhash64(self._text).alias("text_hash")]

    def _references_of(self, documents: DataFrame) -> DataFrame:
        hash_lines = partial(_hash_lines, self.options.min_chars)
        schema = "array<struct<line_no: int, high: long, low: long>>"
        lines = map_texts(self._text, lambda: hash_lines, schema).alias("lines")
        hashed = documents.filter(self._id.isNotNull()).select(*self._row, lines)
        # With a non-outer generator, Spark would infer a filter that evaluates the UDF a second time.
        exploded = materialise(
            hashed.select("doc_id", "text_hash", F.inline_outer("lines"))
        )
        return exploded.filter(F.col("line_no").isNotNull())

    def _with(self, references: DataFrame) -> LineIndex:
        added = _count_references(references)
        existing = self.counts.limit(0)
        if self.filter.n_marks:
            added = materialise(added)
            candidates = materialise(self.filter.passing(added.select(*KEY_COLUMNS)))
            existing = materialise(
                self.counts.join(candidates, KEY_COLUMNS, "left_semi")
            )
        n_references = F.col("new.n_references") + F.zeroifnull("old.n_references")
        merged = F.struct(
            n_references.alias("n_references"),
            F.least("old.first_doc", "new.first_doc").alias("first_doc"),
            F.greatest("old.last_doc", "new.last_doc").alias("last_doc"),
        )
        changes = _as_struct(added, "new").join(
            _as_struct(existing, "old"), KEY_COLUMNS, "left"
        )
        all_references = self.references.unionByName(references)
        return self._updated(all_references, changes.withColumn("new", merged))

    def _updated(self, references: DataFrame, changes: DataFrame) -> LineIndex:
        """Apply per-key count changes. ``old`` is null for new keys, ``new`` for removed keys."""
        changes = materialise(changes).withColumn(
            "change", _n_marks("new.") - _n_marks("old.")
        )
        superseded = changes.filter(F.col("old").isNotNull()).select(*KEY_COLUMNS)
        upserts = changes.filter(F.col("new").isNotNull()).select(*KEY_COLUMNS, "new.*")
        counts = self.counts.join(superseded, KEY_COLUMNS, "left_anti").unionByName(
            upserts
        )

        net_change = changes.agg(F.sum("change")).first()[0] or 0
        if self.filter.has_room(net_change):
            cuckoo_filter = self.filter.changed(changes, net_change)
        else:
            # Keys cannot be recovered from fingerprints, so resize by rebuilding from the counts.
            n_fingerprints = self.filter.n_marks + net_change
            resized = ShardedFilter.empty(
                counts.sparkSession, self.options.bucket_bits, n_fingerprints
            )
            cuckoo_filter = resized.changed(
                counts.withColumn("change", _n_marks()), n_fingerprints
            )

        # The larger of the old and new first_doc is the one indexed both before and after the update.
        owner_changes = changes.filter(F.col("old.first_doc") != F.col("new.first_doc"))
        affected = owner_changes.select(
            F.greatest("old.first_doc", "new.first_doc").alias("doc_id")
        )
        return LineIndex(
            self.options, references, counts, cuckoo_filter, affected.distinct()
        )

    def _without_shared_lines(
        self, documents: DataFrame, references: DataFrame
    ) -> DataFrame:
        key = F.struct(*KEY_COLUMNS)
        candidates = materialise(self.filter.passing(references, min_marks=2))
        owners = (
            candidates.groupBy(*KEY_COLUMNS)
            .agg(F.count("*").alias("n_rows"))
            .join(self.counts.filter(_n_marks() == 2), KEY_COLUMNS)
            .withColumns({"key": key, "value": F.col("first_doc")})
        )
        duplicates = (
            lookup_join(candidates, key, owners, "owner")
            .filter(F.col("owner") < F.col("doc_id"))
            .groupBy(F.struct("doc_id", "text_hash").alias("key"))
            .agg(F.collect_set("line_no").alias("value"), F.lit(1).alias("n_rows"))
        )
        dropped_column = unique_column_name(documents, "lost")
        lines_column = unique_column_name(documents, "lines")
        keep_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines_column) - 1), dropped_column
        )
        deduplicated_text = F.array_join(
            F.transform(keep_indices, lambda i: F.get(lines_column, i)), "\n"
        )
        output_columns = {
            self.options.text_column: F.coalesce(deduplicated_text, self._text),
            "n_lines": F.size(lines_column).cast("long"),
            "n_dropped": F.zeroifnull(F.array_size(dropped_column)).cast("long"),
        }
        return (
            lookup_join(
                documents, F.struct(*self._row), duplicates, dropped_column, wide=True
            )
            .withColumn(lines_column, F.split(self._text, "\n"))
            .withColumns(output_columns)
            .drop(dropped_column, lines_column)
        )


def drop_duplicate_lines(
    documents: DataFrame, options: LineOptions = LineOptions()
) -> DataFrame:
    """Deduplicate lines across a complete corpus in one batch. See ``LineIndex.deduplicate``."""
    return LineIndex.empty(documents.sparkSession, options).absorb(documents)[1]


def _hash_lines(min_chars: int, text: bytes) -> list[tuple[int, int, int]]:
    return [
        (line_no, *struct.unpack("<2q", blake2b(line, digest_size=16).digest()))
        for line_no, line in enumerate(map(bytes.strip, text.lower().split(b"\n")))
        if len(line) >= 4 * min_chars or len(line.decode(errors="replace")) >= min_chars
    ]


def _count_references(references: DataFrame) -> DataFrame:
    return references.groupBy(*KEY_COLUMNS).agg(
        F.count("*").alias("n_references"),
        F.min("doc_id").alias("first_doc"),
        F.max("doc_id").alias("last_doc"),
    )


def _as_struct(counts: DataFrame, name: str) -> DataFrame:
    return counts.select(
        *KEY_COLUMNS, F.struct("n_references", "first_doc", "last_doc").alias(name)
    )


def _n_marks(prefix: str = "") -> Column:
    first = F.col(f"{prefix}first_doc")
    last = F.col(f"{prefix}last_doc")
    return F.when(first < last, 2).when(first == last, 1).otherwise(0)
