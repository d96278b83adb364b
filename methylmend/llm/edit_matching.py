"""Approximate matching of known items against a text using word-level edit distance."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple

import ahocorasick

# Kana and Han characters, each of which counts as a word.
_CJK_RANGES = "\u3040-\u30ff\u3400-\u9fff"
_WORD = re.compile(rf"[^\W_{_CJK_RANGES}]+|[{_CJK_RANGES}]")


class Match(NamedTuple):
    """An item's best match, with its word-level edit distance and the index of its last word."""

    item_id: Hashable
    distance: int
    last_word: int


def tokenize_words(text: str) -> list[str]:
    """Split text into alphanumeric tokens after NFKC normalisation and case folding."""
    return _WORD.findall(unicodedata.normalize("NFKC", text).casefold())


def find_best_match(pattern: Sequence[str], text: Sequence[str]) -> tuple[int, int]:
    """Return the edit distance and end index of the span of ``text`` closest to ``pattern``.

    Ties go to the earliest end index. Uses Myers' bit-parallel algorithm (1999): bit i of
    ``v_pos`` or ``v_neg`` is set when row i of the distance matrix's current column has a vertical
    delta of +1 or -1, respectively.
    """
    word_masks: dict[str, int] = {}
    for i, word in enumerate(pattern):
        word_masks[word] = word_masks.get(word, 0) | 1 << i
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << (len(pattern) - 1)
    v_pos, v_neg = all_rows_mask, 0
    distance = best_distance = len(pattern)
    best_end = -1
    for end, word in enumerate(text):
        match_mask = word_masks.get(word, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        if h_pos & last_row_mask:
            distance += 1
        elif h_neg & last_row_mask:
            distance -= 1
            if distance < best_distance:
                best_distance, best_end = distance, end
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & all_rows_mask
        v_neg = h_pos << 1 & diag_zero & all_rows_mask
    return best_distance, best_end


class EditMatcher:
    """Match texts against items, allowing up to ``max_error_rate`` edits per item word.

    An item that allows k edits is split into k + 1 segments. By the pigeonhole principle, every
    match contains at least one segment unchanged. A single Aho-Corasick scan finds the segments
    of all items, and only the windows around those hits are verified.
    """

    def __init__(
        self, items: Iterable[tuple[Hashable, str]], max_error_rate: float
    ) -> None:
        ids_by_pattern = defaultdict(list)
        for item_id, text in items:
            if words := tuple(tokenize_words(text)):
                ids_by_pattern[words].append(item_id)
        self._items = [
            (words, int(max_error_rate * len(words) + 1e-9), ids)
            for words, ids in ids_by_pattern.items()
        ]
        postings_by_segment = defaultdict(list)
        for item_idx, (words, max_edits, _) in enumerate(self._items):
            boundaries = [
                len(words) * i // (max_edits + 1) for i in range(max_edits + 2)
            ]
            for start, stop in zip(boundaries, boundaries[1:]):
                postings_by_segment[_join_padded(words[start:stop])].append(
                    (item_idx, stop)
                )
        self._pieces = ahocorasick.Automaton()
        for segment, postings in postings_by_segment.items():
            self._pieces.add_word(segment, postings)
        self._pieces.make_automaton()

    def matches(self, utf8: bytes) -> list[Match]:
        if not self._items:
            return []
        words = tokenize_words(utf8.decode(errors="replace"))
        results = []
        for item_idx, starts in self._likely_starts(words).items():
            pattern, max_edits, ids = self._items[item_idx]
            best = (max_edits + 1, -1)
            for start, stop in _merge_windows(
                starts, before=max_edits, after=len(pattern) + max_edits
            ):
                distance, end = find_best_match(pattern, words[start:stop])
                best = min(best, (distance, start + end))
                if not distance:
                    break
            if best[0] <= max_edits:
                results += [Match(item_id, *best) for item_id in ids]
        return results

    def _likely_starts(self, words: list[str]) -> dict[int, set[int]]:
        """Map each item index to the candidate start positions implied by its segment hits."""
        text = _join_padded(words)
        starts = defaultdict(set)
        n_words = prev_end = 0
        for end, postings in self._pieces.iter(text):
            n_words += text.count(" ", prev_end, end)
            prev_end = end
            for item_idx, segment_stop in postings:
                starts[item_idx].add(n_words - segment_stop)
        return starts


def _join_padded(words: Sequence[str]) -> str:
    return f" {' '.join(words)} "


def _merge_windows(
    starts: set[int], before: int, after: int
) -> Iterator[tuple[int, int]]:
    """Yield the windows around ``starts``, merging overlaps so no word is verified twice."""
    first = last = min(starts)
    for start in sorted(starts):
        if start - before > last + after:
            yield max(0, first - before), last + after
            first = start
        last = start
    yield max(0, first - before), last + after
