"""Finds benchmark items inside documents, also where they were edited lightly.

An item may differ by a number of edits that grows with its length. Cut into one
piece more than that, at least one piece is unharmed in any match. So an
automaton looks for exact pieces, and only around its hits the edit distance is
computed, with Myers' bit vectors. Case and the kind of white space don't count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.llm.tables import read_table


def normalise(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def pieces(text: str, budget: int) -> list[tuple[int, str]]:
    """The text cut into ``budget`` + 1 pieces of like length, with their starts."""
    cuts = [round(k * len(text) / (budget + 1)) for k in range(budget + 2)]
    return [(start, text[start:end]) for start, end in zip(cuts[:-1], cuts[1:], strict=True)]


class Pattern:
    """A text to find within a number of edits."""

    def __init__(self, text: str):
        self.size, self.places = len(text), {}
        for k, char in enumerate(text):
            self.places[char] = self.places.get(char, 0) | 1 << k

    def distance(self, text: str) -> int:
        """The least number of edits between the pattern and any part of ``text``.

        Bit k of ``up`` (``down``) says that the column of the edit table rises
        (falls) by one from row k to k + 1.
        """
        every, last = (1 << self.size) - 1, 1 << self.size - 1
        up, down, score = every, 0, self.size
        least = score
        for char in text:
            equal = self.places.get(char, 0)
            across = ((equal & up) + up ^ up) | equal | down
            rises, falls = down | ~(across | up) & every, up & across
            if rises & last:
                score += 1
            elif falls & last:
                score -= 1
                least = min(least, score)
            rises, falls, diagonal = rises << 1 & every, falls << 1 & every, equal | down
            up, down = falls | ~(diagonal | rises) & every, rises & diagonal
        return least


class ItemFinder:
    """Finds items in texts within ``error_rate`` edits per character."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        import ahocorasick

        self.items, self.automaton, found = {}, ahocorasick.Automaton(), {}
        for item_id, text in items:
            budget = int(len(text) * error_rate)
            self.items[item_id] = (Pattern(text), budget)
            for start, piece in pieces(text, budget):
                found.setdefault(piece, []).append((item_id, start + len(piece)))
        for piece, places in found.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def find(self, text: str | None) -> list[tuple[int, int]]:
        """(item, distance) of every item in the text, the closest match of each."""
        text, tried, found = normalise(text), set(), {}
        if not self.items:
            return []
        for at, places in self.automaton.iter(text):
            for item_id, end in places:
                pattern, budget = self.items[item_id]
                start = at + 1 - end
                # Hits of one match lie within the budget of each other, so windows on a grid of that width serve all.
                grid = start // (budget + 1)
                if (item_id, grid) in tried or found.get(item_id) == 0:
                    continue
                tried.add((item_id, grid))
                low = max(0, grid * (budget + 1) - budget)
                distance = pattern.distance(text[low:(grid + 1) * (budget + 1) + pattern.size + budget])
                if distance <= min(budget, found.get(item_id, budget)):
                    found[item_id] = distance
        return sorted(found.items())


def mark_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.07, min_chars: int = 40, block_chars: int = 5_000_000,
    text_col: str = "text",
) -> DataFrame:
    """Adds ``benchmark_items``, an array of (item_id, distance), to the documents.

    An item is in a document if a part of it is within ``error_rate`` edits per
    character of the item. Items shorter than ``min_chars``, empty and null ones
    aren't looked for: they'd be found in clean text. Null and empty documents
    have no items. The benchmark is read to the driver in blocks of about
    ``block_chars``, and every block is searched for in all documents.
    """
    matches = "array<struct<item_id:bigint,distance:int>>"
    items = benchmark.select(F.col("item_id").cast("bigint"), "text")
    total = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    n_blocks = math.ceil(total / block_chars) or 1
    found = []
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block).distinct().collect()
        texts = [(r["item_id"], normalise(r["text"])) for r in rows]
        texts = sorted(t for t in texts if t[0] is not None and len(t[1]) >= min_chars)
        found.append(_finder(texts, error_rate, matches)(F.col(text_col)))
    return docs.withColumn("benchmark_items", F.concat(*found))


def _finder(items: list[tuple[int, str]], error_rate: float, result: str):
    @F.pandas_udf(result)
    def find(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = ItemFinder(items, error_rate)
        for batch in texts:
            yield pd.Series([[{"item_id": i, "distance": d} for i, d in finder.find(text)] for text in batch], dtype=object)

    return find


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in all documents: one row per document and item, with their edit distance."""
    marked = mark_benchmark_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return marked.select("doc_id", F.explode("benchmark_items").alias("match")).select("doc_id", "match.item_id", "match.distance")
