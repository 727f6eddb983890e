"""Small made-up tables for the corpus operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, source string, score string, size string"


def sentences(seed: int, words: int) -> str:
    rng = random.Random(seed)
    vocabulary = [a + b for a in ("ka", "lo", "mi", "ne", "tu", "ri") for b in ("ban", "der", "fil", "gos", "hum")]
    return " ".join(rng.choice(vocabulary) + str(rng.randrange(40)) for _ in range(words))


def documents(spark: SparkSession, texts: list[str | None], sources: list[str | None] | None = None) -> DataFrame:
    """Numbered documents; ``score`` and ``size`` stand for extra columns whose names clash with results."""
    sources = sources or ["web"] * len(texts)
    return spark.createDataFrame([(i, t, s, "x", "y") for i, (t, s) in enumerate(zip(texts, sources, strict=True))], DOCUMENTS)


ODD_TEXTS = [None, "", " \n\t ", "one", "é 漢字 🙂", "a  b\n\n\n c\t", "x" * 5000, "same words again", "same words again"]
