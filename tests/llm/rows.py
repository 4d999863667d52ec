"""Small made-up documents with odd rows, and helpers to compare results with plain Python."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORDS = "the of river stone cloud marble engine quiet harvest lantern signal orbit copper meadow thread".split()


def prose(rng: random.Random, n_words: int) -> str:
    """Made-up text with lines and sentences."""
    return "".join(rng.choice(WORDS) + str(rng.randrange(40)) + rng.choice([" ", " ", " ", ". ", "\n"]) for _ in range(n_words))


def odd_texts() -> list[str | None]:
    """Texts that break careless code: null, empty, blank, one character, long, wide characters."""
    return [None, "", " ", "\n", "a", " \t\n\x0b\f\r ", "é", "İstanbul ß ﬁ 한국어 🙂 " * 3, "x" * 5000, "word " * 4000, "A\nB\n\n"]


def documents(spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None) -> DataFrame:
    ids = list(range(len(texts))) if ids is None else ids
    rows = [(i, t, "en", [None, "a", "b", "é"][n % 4], None) for n, (i, t) in enumerate(zip(ids, texts, strict=True))]
    return spark.createDataFrame(rows, SCHEMA)


def by_id(df: DataFrame) -> dict:
    rows = df.collect()
    out = {row["doc_id"]: row for row in rows}
    assert len(out) == len(rows)
    return out
