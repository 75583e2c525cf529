"""Small made-up documents for the corpus tests."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    """Invented words, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(["ka", "lo", "mi", "ten", "ür", "so"], k=3)) for _ in range(words))


def documents(spark, texts, sources=("a",)):
    """Documents numbered from 0; sources take turns."""
    rows = [
        (i, text, "en", sources[i % len(sources)], None if text is None else len(text)) for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCS)


def odd_texts() -> list:
    """Null, empty, blank, very short, very long, repeated and non-ASCII texts."""
    return [None, "", " \t\n", "x", "é", prose(1, 30_000), prose(2, 50), prose(2, 50), "\0\0 a", "<s> <|endoftext|>"]
