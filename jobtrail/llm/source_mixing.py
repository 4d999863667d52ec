"""Mixes documents of several sources to target weights along a training curriculum.

Every source has a schedule: its weight at given moments of training, linear in
between. The integral of the schedule says how much of the source's words are due
by any moment. Inverting it turns a document's place among its source's words
into a training position, and sorting all documents by position gives the mix.

Running totals come in two steps, within hashed buckets of a source and over a
small table of bucket totals, so that no source is sorted in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtrail.llm.tables import read_table, row_key

WORD = r"[^\x20\x09-\x0D]+"
ROWS_PER_BUCKET = 20_000


def capped_targets(sources: DataFrame, max_repeats: int) -> DataFrame:
    """Adds ``target`` to rows of (source_size, weight): shares of all words by weight, capped.

    No target exceeds ``max_repeats`` times its source's size; what is over goes
    to the other sources by weight. The sources that reach their cap are those
    with the least room per weight, so one pass over the sources in that order
    finds them. There is one row per source.
    """
    everything = Window.partitionBy(F.lit(0))
    by_room = everything.orderBy("__room", "__source")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    cap = F.col("source_size") * F.lit(float(max_repeats))
    level = (F.col("__total") - F.col("__capped")) / F.col("__open_weight")
    return (
        sources.withColumn("__room", cap / F.col("weight"))
        .withColumn("__total", F.sum("source_size").over(everything).cast("double"))
        .withColumn("__capped", F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
        .withColumn("__open_weight", F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing)))
        # The first source with room for its share ends the capping; later levels are lower.
        .withColumn("__level", F.max(F.when(F.col("__room") >= level, level)).over(everything))
        .withColumn("target", F.least(cap, F.coalesce(F.col("weight") * F.col("__level"), cap)))
        .drop("__room", "__total", "__capped", "__open_weight", "__level")
    )


def position_of(share: Column, schedule: Column, steps: int) -> Column:
    """The moment (0 to 1) by which ``share`` of a source's words is due.

    ``schedule`` is an array of ``steps`` + 1 weights at evenly spaced moments.
    The weight is linear between them, so the demand is quadratic there.
    """
    width = 1.0 / steps
    areas = [(schedule[k] + schedule[k + 1]) * (width / 2) for k in range(steps)]
    total = sum(areas[1:], areas[0])
    due = share * total
    out, passed = None, F.lit(0.0)
    for k in range(steps):
        rest = due - passed
        slope = (schedule[k + 1] - schedule[k]) / width
        root = F.sqrt(F.greatest(schedule[k] * schedule[k] + 2 * slope * rest, F.lit(0.0)))
        divisor = schedule[k] + root
        inside = F.when(divisor > 0, 2 * rest / divisor).otherwise(F.lit(0.0))
        here = F.least(F.lit(1.0), k * width + F.least(inside, F.lit(width)))
        passed = passed + areas[k]
        out = F.when(due <= passed, here) if out is None else out.when(due <= passed, here)
    return F.when(share.isNotNull(), out.otherwise(F.lit(1.0)))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (1.0, 2.0, 3.0),
    ramps: Sequence[float] = (-0.5, 0.0, 0.5),
    max_repeats: int = 3,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """The documents in training order, with repeats; adds columns with the prefix ``mix_``.

    Sources in code-point order, null last, take ``weights`` and ``ramps`` in
    turn. A ramp r makes the weight go from (1 - r) to (1 + r) times its mean
    over training. Each source gives ``mix_target`` words: it repeats from the
    start once all its documents are used, and its last document is cut at the
    target (``mix_words`` is what this copy gives). A document is never used
    more than ``max_repeats`` times. ``mix_taken`` sums its copies.

    A document that isn't used (also an empty one) keeps one row, with a null
    ``mix_position`` and 0 words, sorted first. Repeated rows are documents of
    their own. Order within a source is by a hash, so reruns agree.
    """
    size = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD)).cast("bigint")
    n_buckets = max(1, math.ceil(docs.count() / ROWS_PER_BUCKET))
    rows = (
        docs.withColumn("mix_size", size)
        .withColumn("__key", row_key(id_col, text_col))
        # A prefix keeps a null source apart from all others and sorts it last.
        .withColumn("__source", F.coalesce(F.concat(F.lit("0"), F.col(source_col).cast("string")), F.lit("1")))
        .withColumn("__bucket", F.pmod("__key", F.lit(n_buckets)))
    )
    buckets = rows.groupBy("__source", "__bucket").agg(F.sum("mix_size").alias("__words"))
    sources = buckets.groupBy("__source").agg(F.sum("__words").alias("source_size"))
    place = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("__source")) - 1
    turn = lambda values: F.element_at(F.array(*map(F.lit, map(float, values))), F.pmod(place, F.lit(len(values))) + 1)
    targets = capped_targets(sources.withColumn("weight", turn(weights)).withColumn("__ramp", turn(ramps)), max_repeats)
    earlier = Window.partitionBy("__source").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        buckets.withColumn("__offset", F.coalesce(F.sum("__words").over(earlier), F.lit(0)))
        .join(targets, "__source")
        .select("__source", "__bucket", "__offset", "__ramp", F.col("source_size").alias("mix_source_size"),
                F.col("target").alias("mix_target"))
    )
    within = Window.partitionBy("__source", "__bucket").orderBy("__key").rowsBetween(Window.unboundedPreceding, -1)
    goal = F.round("mix_target").cast("bigint")
    # Pass p of a source starts after p times its size; a document gives what the goal leaves it.
    given = lambda p: F.greatest(F.lit(0), F.least(F.col("mix_size"), goal - p * F.col("mix_source_size") - F.col("__start")))
    ramp, start = F.col("__ramp"), F.col("mix_copy") * F.col("mix_source_size") + F.col("__start")
    copies = (
        rows.withColumn("__before", F.coalesce(F.sum("mix_size").over(within), F.lit(0)))
        .join(offsets, ["__source", "__bucket"])
        .withColumn("__start", F.col("__offset") + F.col("__before"))
        .withColumn("__given", F.filter(F.array(*[given(p) for p in range(max_repeats)]), lambda words: words > 0))
        .withColumn("mix_taken", F.aggregate("__given", F.lit(0).cast("bigint"), lambda total, words: total + words))
        .select("*", F.posexplode_outer("__given").alias("mix_copy", "__words"))
        .withColumn("mix_position", position_of(start / F.col("mix_target"), F.array(1 - ramp, 1 + ramp), 1))
        .withColumn("mix_words", F.coalesce("__words", F.lit(0)))
    )
    return (
        copies.repartitionByRange("mix_position", "__key")
        .sortWithinPartitions("mix_position", "__key")
        .select(*[docs[c] for c in docs.columns], "mix_size", "mix_source_size", "mix_target", "mix_taken", "mix_copy",
                "mix_words", "mix_position")
    )


def mixed_documents(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The documents as training takes them: repeated, left out or cut, in order of position."""
    mixed = mix_sources(docs, text_col=text_col, **options).where("mix_position is not null")
    words = F.slice(F.regexp_extract_all(text_col, F.lit(WORD), F.lit(0)), 1, F.col("mix_words").cast("int"))
    cut = F.when(F.col("mix_words") < F.col("mix_size"), F.array_join(words, " ")).otherwise(F.col(text_col))
    return mixed.withColumn(text_col, cut).select(docs.columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents, one row per document with what it gives."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.where(F.coalesce("mix_copy", F.lit(0)) == 0).select(
        "doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"), F.col("mix_taken").alias("taken"),
    )
