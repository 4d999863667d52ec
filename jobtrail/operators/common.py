"""Small DataFrame building blocks shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of every key by ``order``.

    Written as ``row_number() = 1`` so Spark plans a window group limit: each
    map task keeps one row per key before the shuffle, which keeps a hot key
    (or a large group of copies) from landing whole in one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """Rows ranked 1..n per key by ``order`` (window group limit, as above)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def near_newest(df: DataFrame, key: str, time: str, n: int, max_hot: int = 100_000) -> DataFrame:
    """Leave out old rows of keys that hold a large share of all rows; the newest ``n`` of every key stay.

    A window ranks a key in one task. For keys with more than one row in
    ``max_hot`` of the table, counts by minute show since when the key had ``n``
    rows, and older rows are dropped where they are read. So the ranking gets
    ``n`` rows and at most a minute's more of such a key. There can't be more
    than ``max_hot`` of them, which bounds what is broadcast.
    """
    minutes = df.groupBy(key, F.date_trunc("minute", time).alias("__minute")).agg(F.count("*").alias("__n"))
    newest_first = Window.partitionBy(key).orderBy(F.col("__minute").desc())
    since = minutes.withColumn("__newer", F.sum("__n").over(newest_first)).groupBy(key).agg(
        F.sum("__n").alias("__total"), F.max(F.when(F.col("__newer") >= n, F.col("__minute"))).alias("__since"))
    hot = since.where((F.col("__total") > n) & (F.col("__total") * max_hot > df.select(F.count("*")).scalar()))
    rows = df.join(F.broadcast(hot.select(key, "__since")), key, "left")
    return rows.where(F.col("__since").isNull() | (F.col(time) >= F.col("__since"))).select(*df.columns)


def number_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], out: str) -> DataFrame:
    """All rows, numbered from 1 per key by ``order``; for keys that have few rows by nature."""
    return df.withColumn(out, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def as_of_filter(df: DataFrame, as_of, column: str = "ingest_ts") -> DataFrame:
    """Rows that had arrived by ``as_of`` (all rows when ``as_of`` is None)."""
    if as_of is None:
        return df
    return df.where(F.col(column) <= to_ts(as_of))


def to_ts(value) -> Column:
    """A timestamp literal from a string, datetime or Column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    return F.lit(value).cast("timestamp")


def ids_frame(spark, values, column: str = "job_id") -> DataFrame:
    """A one-column DataFrame of requested ids; a DataFrame is passed through."""
    if isinstance(values, DataFrame):
        return values.select(F.col(column).cast("string").alias(column))
    return spark.createDataFrame([(v,) for v in values], f"{column} string")


def only_ids(df: DataFrame, values, column: str = "job_id") -> DataFrame:
    """Rows of the requested ids (all rows for None); a list becomes a filter that reaches the Parquet scan."""
    if values is None:
        return df
    if isinstance(values, DataFrame):
        return df.join(ids_frame(df.sparkSession, values, column), column, "left_semi")
    return df.where(F.col(column).isin(*values))


def number_within(
    df: DataFrame, key: str, order: str, tiebreak: Sequence[str] = (), out: str = "position",
    buckets: int = 1024, bounds: DataFrame | None = None,
) -> DataFrame:
    """Number rows 1, 2, ... per ``key`` in ``(order, *tiebreak)`` order, skew-safe.

    A plain ``row_number`` over ``key`` sorts every key in one task. Here the
    numeric ``order`` column is cut into ``buckets`` equal ranges; rows are
    numbered within ``(key, bucket)`` (a hot key spreads over many tasks), and
    each bucket is shifted by the row counts of the key's earlier buckets,
    summed over a small table of per-bucket counts. ``bounds`` (any DataFrame
    with the ``order`` column covering ``df``'s values) lets a caller take the
    range from a cheaper source than ``df`` itself.
    """
    bounds = (df if bounds is None else bounds).select(F.min(order).alias("lo"), F.max(order).alias("hi"))
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    width = F.greatest((hi - lo) / F.lit(buckets), F.lit(1.0))
    rows = df.withColumn("__bucket", F.floor((F.col(order) - lo) / width).cast("bigint"))
    local = Window.partitionBy(key, "__bucket").orderBy(order, *tiebreak)
    rows = rows.withColumn("__local", F.row_number().over(local))
    counts = rows.groupBy(key, "__bucket").agg(F.count("*").alias("__n"))
    earlier = Window.partitionBy(key).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__offset", F.coalesce(F.sum("__n").over(earlier), F.lit(0))).drop("__n")
    return (
        rows.join(offsets, [key, "__bucket"], "inner")
        .withColumn(out, (F.col("__offset") + F.col("__local")).cast("int"))
        .drop("__bucket", "__local", "__offset")
    )


def previous_per_key(df: DataFrame, key: str, order: str | list[str], cols: Sequence[str]) -> DataFrame:
    """Add ``prev_<col>``, the value on the previous row of the key; for keys that have few rows by nature."""
    before = Window.partitionBy(key).orderBy(order)
    return df.withColumns({f"prev_{c}": F.lag(c).over(before) for c in cols})
