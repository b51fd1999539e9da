"""Made-up texts and tables for the tests of the corpus operators."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, source string, lang string, text string"


def words(rng: random.Random, count: int, letters: str = "abcdefghij") -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(count)]


def documents(spark, texts: list[str | None], sources: list[str | None] = ("a",), partitions: int = 3):
    """A documents table with these texts, ids from 0, and the sources in turn."""
    rows = [(i, sources[i % len(sources)], "en", text) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(partitions)
