"""Licence notice detection using an exact set-containment join against templates.

A text block matches a template if it contains a given fraction of the template's distinct words, in
any order. Words are ranked by block frequency across the corpus, rarest first. Candidate pairs are
generated by joining on the prefixes of the ranked token sets, and the prefix, length and positional
filters of Xiao et al. (2008) prune pairs without false negatives.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from methylmend.llm.licence_notices import PHRASES, TEMPLATES
from methylmend.llm.tasks import map_texts
from methylmend.runtime.scratch import materialise
from methylmend.runtime.sizing import create_local_dataframe, prepare_bounded_lookup

# Matches a sentence boundary or a blank line. Punctuation before a digit ("v. 2.0") does not split.
_BLOCK_END = re.compile(rb"[.!?\n](?:(?<!\n)\s++(?![0-9])|(?<=\n)[ \t\r]*+\n)")
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALISATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_SCAN_SCHEMA = (
    "struct<n_words: long, places: array<struct<word: long, label: string>>, "
    "blocks: array<struct<word: long, tokens: array<int>>>>"
)


def scan_licences(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    *,
    threshold: float = 0.9,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_words``, phrase matches (``places``) and template matches (``notices``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Blocks
    end at sentence boundaries or blank lines, regardless of line wrapping. A phrase match holds the
    offset of its first ``word`` and its ``label``. A template match holds the offset of the block's
    first ``word``, the ``label``, the ``template`` index and the ``containment`` score. Both arrays
    are sorted and include every match.

    Null texts are treated as empty, and phrases or templates with no words never match. Each input
    row produces one output row regardless of its id, so an empty input gives an empty result. Other
    columns are ignored.

    Args:
        documents: The corpus, which is scanned once.
        templates: (label, sentence) pairs. Double-quote a sentence to also match on word order.
        phrases: Mapping from exact-match phrase to label.
        threshold: Minimum fraction of a template's distinct words that a block must contain.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    template_words = [_tokenize_template(text) for _, text in templates]
    vocabulary = {
        word: token for token, word in enumerate(sorted(set().union(*template_words)))
    }
    phrase_words = [
        (_tokenize(phrase.encode()), label) for phrase, label in phrases.items()
    ]
    patterns = [(_join_padded(words), label) for words, label in phrase_words if words]
    scan = partial(
        _scan_text,
        vocabulary,
        [token for token in vocabulary if b" " in token],
        patterns,
    )
    scan_column = map_texts(F.col(text_column), lambda: scan, _SCAN_SCHEMA)
    scanned = materialise(
        documents.select(
            F.col(id_column).alias("id"), scan_column.alias("reading")
        ).select(F.monotonically_increasing_id().alias("row"), "id", "reading.*")
    )
    blocks = scanned.select("row", F.inline("blocks"))
    token_sets = [[vocabulary[word] for word in words] for words in template_words]
    label = F.lit([label for label, _ in templates]).cast("array<string>")[
        F.col("template")
    ]
    notice = F.struct("word", label.alias("label"), "template", "containment")
    notices = (
        containment_join(blocks, token_sets, len(vocabulary), threshold)
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(notice)).alias("notices"))
    )
    return scanned.join(notices, "row", "left").select(
        F.col("id").alias(id_column),
        "n_words",
        "places",
        F.coalesce("notices", F.array()).alias("notices"),
    )


def containment_join(
    blocks: DataFrame,
    templates: Sequence[Sequence[int]],
    n_tokens: int,
    threshold: float,
) -> DataFrame:
    """Return one row per matching (block, template) pair, adding ``template`` and ``containment``.

    Each block's ``tokens`` and each template must be a set of token ids below ``n_tokens``.
    """
    ranks = _rank_tokens_by_frequency(blocks, n_tokens)
    entries = list(_prefix_entries(templates, ranks, threshold))
    prefix_index = create_local_dataframe(
        blocks.sparkSession,
        entries,
        "rank int, template int, wanted array<int>, n_needed int, n_wanted_left int",
    )
    min_overlap = min((entry[3] for entry in entries), default=1)
    rank_lookup = F.lit(ranks)
    block_size = F.size("tokens")
    required_overlap = F.col("n_needed")
    prefix = F.slice("tokens", 1, F.greatest(block_size - min_overlap + 1, F.lit(0)))
    overlap = F.array_intersect("wanted", "tokens")

    length_filter = block_size >= required_overlap
    positional_filter = (
        F.least(block_size - F.col("position"), F.col("n_wanted_left"))
        >= required_overlap
    )
    # Emit each pair only at its rarest shared token, which avoids a shuffle to deduplicate.
    is_match = (F.size(overlap) >= required_overlap) & (
        F.array_min(overlap) == F.col("rank")
    )
    return (
        blocks.filter(block_size >= min_overlap)
        .withColumn(
            "tokens",
            F.sort_array(F.transform("tokens", lambda token: rank_lookup[token])),
        )
        .select("*", F.posexplode(prefix).alias("position", "rank"))
        .join(prepare_bounded_lookup(prefix_index, len(entries)), "rank")
        .filter(F.when(length_filter & positional_filter, is_match))
        .withColumn("containment", F.size(overlap) / F.size("wanted"))
        .select(
            *[name for name in blocks.columns if name != "tokens"],
            "template",
            "containment",
        )
    )


def distinct_labels(*columns: str) -> Column:
    """Return the sorted, distinct labels in the given columns (``places``, ``notices`` or both)."""
    return F.sort_array(
        F.array_distinct(F.concat(*[F.col(name)["label"] for name in columns]))
    )


def _rank_tokens_by_frequency(blocks: DataFrame, n_tokens: int) -> np.ndarray:
    """Rank tokens by the number of blocks that contain them, rarest first."""
    frequencies = np.zeros(n_tokens, np.int64)
    token_counts = (
        blocks.select(F.explode("tokens").alias("token")).groupBy("token").count()
    )
    for token, count in token_counts.collect():
        frequencies[token] = count
    return np.argsort(np.argsort(frequencies, kind="stable")).astype(np.int32)


def _prefix_entries(
    templates: Sequence[Sequence[int]], ranks: np.ndarray, threshold: float
) -> Iterator[tuple]:
    """Yield an index entry for each token in each template's prefix.

    A block that contains none of a template's prefix tokens cannot reach the threshold.
    """
    for template_id, tokens in enumerate(templates):
        token_ranks = sorted(int(ranks[token]) for token in tokens)
        required_overlap = max(1, math.ceil(threshold * len(token_ranks) - 1e-9))
        for position, rank in enumerate(
            token_ranks[: len(token_ranks) - required_overlap + 1]
        ):
            yield rank, template_id, token_ranks, required_overlap, len(
                token_ranks
            ) - position


def _tokenize_template(template: str) -> set[bytes]:
    """Return a template's distinct words, plus the whole phrase as a token if it is double-quoted."""
    words = _tokenize(template.encode())
    is_quoted = template.startswith('"') and template[-1] == '"'
    return {*words, _join_padded(words)} if is_quoted and words else set(words)


def _scan_text(
    vocabulary: dict[bytes, int],
    quoted_phrases: list[bytes],
    phrases: list[tuple[bytes, str]],
    text: bytes,
) -> tuple:
    """Return a text's word count, phrase matches and blocks. Blocks keep only template tokens."""
    sentences = [_tokenize(sentence) for sentence in _BLOCK_END.split(text)]
    padded_text = _join_padded([b" ".join(words) for words in sentences if words])
    quoted_matches = [quoted for quoted in quoted_phrases if quoted in padded_text]
    blocks = []
    n_words = 0
    for words in sentences:
        tokens = vocabulary.keys() & words
        if quoted_matches:
            tokens.update(
                quoted for quoted in quoted_matches if quoted in _join_padded(words)
            )
        if tokens:
            blocks.append((n_words, [vocabulary[token] for token in tokens]))
        n_words += len(words)
    matches = [
        (offset, label)
        for phrase, label in phrases
        for offset in _find_phrase_offsets(phrase, padded_text)
    ]
    return n_words, sorted(matches), blocks


def _find_phrase_offsets(phrase: bytes, padded_text: bytes) -> Iterator[int]:
    word_offset, prev_pos = 0, 0
    pos = padded_text.find(phrase)
    while pos >= 0:
        word_offset += padded_text.count(b" ", prev_pos, pos)
        yield word_offset
        prev_pos = pos
        pos = padded_text.find(phrase, pos + 1)


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALISATION_TABLE).split()


def _join_padded(words: list[bytes]) -> bytes:
    return b" " + b" ".join(words) + b" "
