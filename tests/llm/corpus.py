"""Generators for small synthetic test corpora."""

from __future__ import annotations

import random

DOCS_SCHEMA = "doc_id long, text string"

_SYLLABLES = (
    "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu lé ñan".split()
)


def generate_words(seed: int, n_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def prose(seed: int, n_words: int = 120) -> str:
    """Generate text with ten words per sentence and three sentences per line."""
    words = generate_words(seed, n_words)
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def generate_low_quality_text(seed: int) -> str:
    """Generate text with one of three quality defects, selected by the seed."""
    words = generate_words(seed, 80)
    variants = [
        "!!! ".join(words).upper(),
        " ## ".join(words),
        " ".join(words[:2] * 40),
    ]
    return variants[seed % 3]
