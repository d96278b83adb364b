"""Document-level text quality features for any language with whitespace-delimited words."""

from __future__ import annotations

import math
import string
from collections import Counter
from operator import eq

import numpy as np
from pyspark.sql import Column

from methylmend.llm.tasks import map_texts

# Byte classes whose relative frequencies are used as features.
_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "blanks": b" \t",
    "line_breaks": b"\n",
    "stops": b".,;:",
    "exclamations": b"!?",
    "brackets": b"()[]{}<>",
    "separators": b"|/\\_=~",
    "symbols": b"#$%&*+@^`",
    "controls": bytes([*range(9), *range(14, 32), 127]),
}
_MEMBERSHIP = np.array(
    [[b in chars for b in range(256)] for chars in _BYTE_CLASSES.values()], float
)

FEATURE_NAMES = [
    *_BYTE_CLASSES,
    "doubled_words",
    "top_word",
    "repeated_lines",
    "unfinished_lines",
    "poor_vocabulary",
    "length",
]

# Smoothing terms added to denominators, so one occurrence in a tiny text gives no extreme ratio.
_SPARE_BYTES = 20
_SPARE_WORDS = 5
_SPARE_LINES = 2


def text_features(text: Column) -> Column:
    """Compute the ``FEATURE_NAMES`` values, each roughly 0 to 1. Null or empty text gives zeros."""
    return map_texts(text, lambda: compute_text_features, "array<float>")


def compute_text_features(text: bytes) -> np.ndarray:
    words = text.lower().split()
    word_counts = Counter(words)
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    histogram = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    n_words = len(words) + _SPARE_WORDS
    n_lines = len(lines) + _SPARE_LINES
    ratios = [
        *(_MEMBERSHIP @ histogram / (len(text) + _SPARE_BYTES)).tolist(),
        sum(map(eq, words, words[1:])) / n_words,
        (max(word_counts.values(), default=1) - 1) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
        sum(line[-1] not in b".!?\"')" for line in lines) / n_lines,
        1 - math.log(len(word_counts) + _SPARE_WORDS, n_words),
        math.log1p(len(words)) / 12,
    ]
    # The square root stabilises the variance across small and large ratios.
    return np.sqrt(np.maximum(ratios, 0), dtype=np.float32)
