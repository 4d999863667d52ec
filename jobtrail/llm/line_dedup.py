"""Removes lines that many documents share, such as menus, notices and licences.

Lines are exploded with their position, normalised and hashed; the distinct
documents of every hash are counted; a document is rebuilt without the lines
whose hash is over the threshold. Only hashes travel in the search for repeats,
and a line that very many documents hold is first reduced to one row per
document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.llm.tables import id_order, read_table, row_key
from jobtrail.session import materialize

BLANKS = " \t\n\x0b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """A line without ASCII white space at its ends, with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), _UPPER, _LOWER)


def drop_repeated_lines(
    docs: DataFrame, min_docs: int = 2, min_chars: int = 10, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: id, kept text, ``n_lines`` before and ``n_dropped``.

    A line goes if its key has at least ``min_chars`` characters and is found in
    at least ``min_docs`` documents, unless this document has the smallest id
    of those. A null or empty text is one empty line and stays. Rows repeated
    with their id are one document, so they don't make each other's lines
    repeated; rows without an id count as one document after all others.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"), id_order(id_col).alias("__id"), row_key(id_col, text_col).alias("__row"),
        F.split(F.coalesce(F.col(text_col), F.lit("")), "\n", -1).alias("__lines"),
    )
    lines = rows.select("__id", "__row", F.posexplode("__lines").alias("__at", "__line"))
    lines = lines.withColumn("__key", line_key(F.col("__line"))).where(F.char_length("__key") >= min_chars)
    # Two seeds make 128 bits, so that different lines don't meet even in very large corpora.
    lines = lines.select(
        "__id", "__row", "__at",
        F.xxhash64("__key").alias("__h1"), F.xxhash64(F.lit(1), "__key").alias("__h2"),
    )
    # Written once, as both the counts and the join below read it.
    held = materialize(lines.groupBy("__h1", "__h2", "__id", "__row").agg(F.collect_list("__at").alias("__ats")), "lines")
    repeated = (
        held.groupBy("__h1", "__h2")
        .agg(F.count_distinct("__id").alias("__docs"), F.min("__id").alias("__keeper"))
        .where(F.col("__docs") >= min_docs)
    )
    dropped = (
        held.join(repeated, ["__h1", "__h2"])
        .where(F.col("__id") != F.col("__keeper"))
        .groupBy("__row").agg(F.array_distinct(F.flatten(F.collect_list("__ats"))).alias("__dropped"))
    )
    stays = F.filter("__lines", lambda _, i: ~F.array_contains("__dropped", i))
    kept = F.when(F.col("__dropped").isNull(), F.col("__lines")).otherwise(stays)
    return (
        rows.join(dropped, "__row", "left")
        .select(
            "doc_id", F.array_join(kept, "\n").alias("text"), F.size("__lines").cast("bigint").alias("n_lines"),
            F.coalesce(F.size("__dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
        )
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line dedup of all documents: line counts and the digest of what is kept."""
    out = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return out.select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )
