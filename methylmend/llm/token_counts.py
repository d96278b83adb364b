"""Count tokens with a unigram tokenizer, without materialising the tokens.

Counts match the ``tokenizers`` library's Unigram model, including tie-breaking. A vocabulary
loaded from a unigram tokenizer file uses that file's normalisation and pre-tokenization rules.
No special tokens are added, and special token strings in the input are treated as plain text.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from methylmend.llm.tasks import map_text_lists

WORD_BOUNDARY_MARKER = "▁"

# Penalty subtracted from the lowest piece score to score an unknown character.
_UNKNOWN_PENALTY = 10.0
_BYTE_PIECE = r"<0x[0-9A-F]{2}>"
_CACHED_WORDS, _CACHED_WORD_CHARS = 500_000, 40


@dataclass(frozen=True)
class UnigramVocabulary:
    """A vocabulary of subword pieces and their log-probabilities.

    Attributes:
        scores: Log-probability of each piece.
        byte_fallback: Count an unknown character as one token per UTF-8 byte. Otherwise,
            consecutive unknown characters count as a single token.
        split: Pre-tokenizer that returns words in the same normalised form as the pieces. If None,
            text is not normalised, and words begin at the start of the text and at every space.
        spans_words: Treat the text as a single word, splitting only at positions that no piece
            can span.
    """

    scores: dict[str, float]
    byte_fallback: bool = False
    split: Callable[[str], Iterable[str]] | None = field(default=None, compare=False)
    spans_words: bool = False

    @classmethod
    def from_sentencepiece(cls, path: str) -> UnigramVocabulary:
        """Load a SentencePiece model's regular pieces and, for a unigram model, its normaliser.

        SentencePiece uses the same tie-breaking rule, but its counts can differ when its
        single-precision sums cannot distinguish two segmentations.

        BPE models store ranks instead of scores, so their pieces are assigned probabilities using
        Zipf's law. The resulting counts are those of a unigram tokenizer with the same pieces, and
        only approximate the BPE tokenizer's counts.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        reserved_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in reserved_checks)
        ]
        scores = [model.get_score(i) for i in ids]
        is_ranked = all(score.is_integer() for score in scores)
        if is_ranked:
            ranks = range(1, len(ids) + 1)
            harmonic_sum = math.fsum(1 / rank for rank in ranks)
            scores = [-math.log(rank * harmonic_sum) for rank in ranks]

        pieces = dict(zip(map(model.id_to_piece, ids), scores))
        word_start = re.compile(
            f"{_negative_lookbehind(_chars_before_marker(pieces))}(?={WORD_BOUNDARY_MARKER})"
        )

        def split(text: str) -> Iterable[str]:
            return filter(None, word_start.split(model.normalize(text)))

        byte_fallback = any(map(model.is_byte, range(len(model))))
        return cls(
            pieces, byte_fallback, None if is_ranked else split, spans_words=True
        )

    @classmethod
    def from_tokenizer_json(cls, path: str) -> UnigramVocabulary:
        """Load a ``tokenizers`` Unigram file's regular pieces, normaliser and pre-tokenizer."""
        config = json.loads(Path(path).read_bytes())
        model = config["model"]
        if model.get("type") != "Unigram":
            raise ValueError(f"{path} holds no Unigram model")
        special_ids = {token["id"] for token in config["added_tokens"]} | {
            model["unk_id"]
        }
        scores = {
            piece: score
            for i, (piece, score) in enumerate(model["vocab"])
            if i not in special_ids and not re.fullmatch(_BYTE_PIECE, piece)
        }
        tokenizer = tokenizers.Tokenizer.from_file(str(path))
        normaliser = tokenizer.normalizer
        pre_tokenizer = tokenizer.pre_tokenizer

        def split(text: str) -> list[str]:
            if normaliser is not None:
                text = normaliser.normalize_str(text)
            if pre_tokenizer is None:
                return [text] if text else []
            return [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]

        return cls(scores, model.get("byte_fallback", False), split)


def token_count(text: Column, vocabulary: UnigramVocabulary) -> Column:
    """Return the token count of each full text, or 0 if it is null or empty."""
    if not vocabulary.scores:
        raise ValueError("the vocabulary has no pieces")
    return map_text_lists(text, lambda: PieceCounter(vocabulary).count_texts, "long")


def count_tokens(
    documents_df: DataFrame,
    vocabulary: UnigramVocabulary,
    *,
    text_column: str = "text",
    output_column: str = "n_tokens",
) -> DataFrame:
    """Add or replace ``output_column`` with each row's ``token_count``, without a shuffle.

    Other columns, nulls and duplicate rows are preserved. Empty input produces an empty
    DataFrame.
    """
    return documents_df.withColumn(
        output_column, token_count(F.col(text_column), vocabulary)
    )


class PieceCounter(dict):
    """A mapping from word to token count, with a bounded cache for short words."""

    def __init__(self, vocabulary: UnigramVocabulary) -> None:
        super().__init__()
        self._vocabulary = vocabulary
        self._alphabet = frozenset(
            piece for piece in vocabulary.scores if len(piece) == 1
        )
        self._unknown_score = min(vocabulary.scores.values()) - _UNKNOWN_PENALTY
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()
        self._cuts = _build_split_table(vocabulary)

    def count_text(self, utf8_text: bytes) -> int:
        return self.count_texts([utf8_text])[0]

    def count_texts(self, utf8_texts: Sequence[bytes]) -> list[int]:
        texts = (text.decode(errors="replace") for text in utf8_texts)
        split = self._vocabulary.split
        if split:
            return [
                sum(map(self.__getitem__, split(text))) if text else 0 for text in texts
            ]
        return self._count_spaced([*map(_normalise_word_markers, texts)])

    def _count_spaced(self, texts: list[bytes]) -> list[int]:
        """Count tokens per text, splitting in bulk so only distinct words become Python strings."""
        data = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts[_byte_pairs(data)]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_string(), len(word_offsets) - 1, buffers)
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        counts = np.fromiter(
            map(self.__getitem__, distinct_words), np.int64, len(distinct_words)
        )
        cumulative_counts = np.append(0, counts[encoded.indices.to_numpy()].cumsum())
        return np.diff(
            cumulative_counts[word_offsets.searchsorted(text_offsets)]
        ).tolist()

    def __missing__(self, word: str) -> int:
        count = self._viterbi(
            word if self._vocabulary.split else word.replace(" ", WORD_BOUNDARY_MARKER)
        )
        if len(word) <= _CACHED_WORD_CHARS:
            if len(self) >= _CACHED_WORDS:
                self.clear()
            self[word] = count
        return count

    def _viterbi(self, word: str) -> int:
        """Return the token count of the highest-scoring segmentation of ``word``.

        Tracks the best score and its token count at each character, so no backpointers are needed.
        Matches are ordered by end position, longest first, and must strictly improve the score.
        Ties therefore go to the segmentation with the longest final piece.
        """
        matches = self._automaton.iter(word)
        if not self._alphabet.issuperset(word):
            matches = sorted(
                [*matches, *self._unknowns(word)], key=lambda match: match[0]
            )
        # The last element of each list (index -1) represents the empty prefix.
        best_scores = [-math.inf] * len(word) + [0.0]
        counts = [0] * (len(word) + 1)
        unknown_run_end = None
        for end, (length, score, n_tokens) in matches:
            score += best_scores[end - length]
            if score > best_scores[end]:
                if not n_tokens:
                    n_tokens = int(unknown_run_end != end - 1)
                    unknown_run_end = end
                best_scores[end] = score
                counts[end] = counts[end - length] + n_tokens
        return counts[-2]

    def _unknowns(self, word: str) -> list[tuple[int, tuple[int, float, int]]]:
        """Return matches for unknown characters. A token count of 0 marks those to be merged."""
        byte_fallback = self._vocabulary.byte_fallback
        return [
            (end, (1, self._unknown_score, len(char.encode()) if byte_fallback else 0))
            for end, char in enumerate(word)
            if char not in self._alphabet
        ]


def _normalise_word_markers(text: str) -> bytes:
    """Encode text with word boundary markers as spaces, ensuring a leading space if non-empty."""
    return (
        (" " + text.replace(WORD_BOUNDARY_MARKER, " ").removeprefix(" ")).encode()
        if text
        else b""
    )


def _byte_pairs(data: bytes) -> np.ndarray:
    codes = np.frombuffer(data, np.uint8)
    return codes[:-1].astype(np.uint16) << 8 | codes[1:]


def _build_split_table(vocabulary: UnigramVocabulary) -> np.ndarray:
    """Build a lookup table of the byte pairs between which space-delimited text can be split.

    Also splitting at punctuation greatly reduces the number of distinct words. This would break
    up runs of unknown characters, so it is only done when byte fallback is enabled.
    """
    second_byte = np.arange(1 << 16) & 0xFF
    if not vocabulary.spans_words:
        return second_byte == ord(" ")
    is_char_start = second_byte >> 6 != 0b10
    can_split = is_char_start if vocabulary.byte_fallback else second_byte == ord(" ")
    # 0xFF never occurs in valid UTF-8, so it is a safe delimiter between pieces.
    pieces = b"\xff".join(
        piece.replace(WORD_BOUNDARY_MARKER, " ").encode() for piece in vocabulary.scores
    )
    can_split[_byte_pairs(pieces)] = False
    return can_split


def _chars_before_marker(pieces: Iterable[str]) -> str:
    """Return the characters that directly precede a word boundary marker in any piece."""
    chars = {
        char
        for piece in pieces
        for char in re.findall(f"(?s).(?={WORD_BOUNDARY_MARKER})", piece)
    }
    return "".join(sorted(chars))


def _negative_lookbehind(characters: str) -> str:
    return f"(?<![{re.escape(characters)}])" if characters else ""
