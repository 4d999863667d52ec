"""Shows how quality filters overlap: what each removes in every order of applying them.

A document is removed by the first filter of an order that it fails. So only the set
of filters that it fails matters, and documents are counted by that set. In the
lexicographic list of all orders, those that begin alike stand next to each other.
A set of failures is therefore removed at a given step in whole intervals of ranks.
Its count is added where an interval starts and taken away where it ends; a running
sum over the ranks then gives the removals of all orders at once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtrail.llm.tables import id_order, read_table

WORD_GAP = r"[\x20\x09-\x0D]+"
COUNTS = ["removed", "good_lost", "toxic_lost"]


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, WORD_GAP), "")


#: Conditions on a text that make it fail.
TEXT_FILTERS: dict[str, Callable[[Column], Column]] = {
    "A": lambda text: F.size(words(text)) < 50,
    "B": lambda text: 100 * F.size(F.array_distinct(words(text))) < 65 * F.size(words(text)),
    "C": lambda text: 100 * F.octet_length(F.regexp_replace(text, "[^A-Z]+", "")) > 5 * F.char_length(text),
    "D": lambda text: F.rlike(text, F.lit("[#$%&*|]")),
}


def rank_of(start: tuple[int, ...], n: int) -> int:
    """The rank of the first order of ``n`` filters that begins with the given ones.

    Each filter counts how many smaller ones come after it, in the factorial number system.
    """
    smaller = (sum(other < one for other in range(n) if other not in start[:k]) for k, one in enumerate(start))
    return sum(digit * factorial(n - 1 - k) for k, digit in enumerate(smaller))


def removal_ends(n: int) -> list[tuple[int, int, int, int]]:
    """Rows (failed, step, rank, sign): where the intervals of each set of failures start (1) and end (-1).

    ``failed`` has a bit for every filter. At the last rank nothing has to be taken away.
    """
    ends = []
    for step in range(1, n + 1):
        for start in permutations(range(n), step):
            low = rank_of(start, n)
            high = low + factorial(n - step)
            later = [other for other in range(n) if other not in start]
            for chosen in range(1 << len(later)):
                failed = 1 << start[-1] | sum(1 << other for k, other in enumerate(later) if chosen >> k & 1)
                ends += [(failed, step, low, 1)] + ([(failed, step, high, -1)] if high < factorial(n) else [])
    return ends


def count_failures(
    docs: DataFrame, labels: DataFrame, filters: Mapping[str, Callable[[Column], Column]],
    part_col: str, id_col: str, text_col: str,
) -> DataFrame:
    """Documents by (part, failed): n, good and toxic. The filter after the given ones drops copies of smaller ids.

    Copies are counted by text, part and labels before they meet, so a text that many documents have stays a few rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    failed = sum((F.when(fails(F.col("__text")), 1 << k).otherwise(0) for k, fails in enumerate(filters.values())), F.lit(0))
    rows = docs.select(id_order(id_col).alias("__id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), text.alias("__text"))
    rows = rows.select("__id", "part", F.unhex(F.md5("__text")).alias("__key"), failed.alias("failed"))
    marks = labels.groupBy(id_order("doc_id").alias("__id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    marked = rows.join(marks, "__id", "left").fillna(0, ["good", "toxic"])
    same = ["part", "__key", "failed", "good", "toxic"]
    # Rows that share the smallest id aren't copies of one another.
    by_id = marked.groupBy("__id", *same).agg(F.count("*").alias("n"))
    groups = by_id.groupBy(same).agg(F.sum("n").alias("n"), F.min(F.struct("__id", "n")).alias("first"))
    smallest = F.min("first.__id").over(Window.partitionBy("__key"))
    groups = groups.withColumn("kept", F.when(F.col("first.__id") == smallest, F.col("first.n")).otherwise(0))
    split = F.explode(F.array(
        F.struct(F.col("failed"), F.col("kept").alias("n")),
        F.struct((F.col("failed") + (1 << len(filters))).alias("failed"), (F.col("n") - F.col("kept")).alias("n"))))
    return groups.select("part", "good", "toxic", split.alias("s")).groupBy("part", "s.failed").agg(
        F.sum("s.n").alias("removed"), F.sum(F.col("s.n") * F.col("good")).alias("good_lost"),
        F.sum(F.col("s.n") * F.col("toxic")).alias("toxic_lost"))


def audit_filters(
    docs: DataFrame, labels: DataFrame, filters: Mapping[str, Callable[[Column], Column]] = TEXT_FILTERS, copies: str = "E",
    part_col: str = "source", id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per part, order of the filters and step: what the step's filter removes there.

    ``filters`` are conditions on texts by name, in alphabetical order; ``copies``, which comes
    after them, fails texts that a document with a smaller id has too. Names are single letters.
    Null texts and parts count as empty. Rows that share an id aren't copies of one another, and
    rows without an id come last. Of repeated labels the highest counts. Without documents there
    are no rows. Other columns are ignored. The number of rows grows with the factorial of the
    number of filters, so use a handful.
    """
    names = [*filters, copies]
    n = len(names)
    counts = count_failures(docs, labels, filters, part_col, id_col, text_col)
    orders = F.array(*[F.lit("".join(order)) for order in permutations(names)])
    per_filter = lambda test: F.array(*[F.coalesce(F.sum(F.when(test(1 << k), F.col("removed"))), F.lit(0)) for k in range(n)])
    parts = counts.groupBy("part").agg(
        F.sum("removed").alias("total"), per_filter(lambda bit: F.col("failed").bitwiseAND(bit) != 0).alias("fails"),
        per_filter(lambda bit: F.col("failed") == bit).alias("only"))
    grid = parts.withColumn("rank", F.explode(F.sequence(F.lit(0), F.lit(factorial(n) - 1)))).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(n))))
    ends = docs.sparkSession.createDataFrame(removal_ends(n), "failed int, step int, rank int, sign int")
    # The table of interval ends depends on the number of filters alone.
    changes = counts.join(F.broadcast(ends), "failed").groupBy("part", "step", "rank").agg(
        *[F.sum(F.col(c) * F.col("sign")).alias(c) for c in COUNTS])
    rows = grid.join(changes, ["part", "step", "rank"], "left").repartition("part")
    so_far = Window.partitionBy("part", "step").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select(
        "part", F.get(orders, F.col("rank")).alias("filter_order"), "step", "total", "fails", "only",
        *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in COUNTS])
    place = F.instr(F.lit("".join(names)), F.substr("filter_order", F.col("step"), F.lit(1))) - 1
    earlier = Window.partitionBy("part", "filter_order").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("place", place)
    return rows.select(
        "part", "filter_order", "step", (F.col("total") - F.sum("removed").over(earlier)).alias("kept"), "removed",
        (F.get("fails", F.col("place")) - F.col("removed")).alias("redundant"), F.get("only", F.col("place")).alias("unique_fails"),
        "good_lost", "toxic_lost", F.sum("removed").over(Window.partitionBy("part", "place")).alias("shapley"))


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How five quality filters overlap on all documents, by source."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
