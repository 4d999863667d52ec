"""Reading the document tables, and the rules they share for odd rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NO_ID = (1 << 63) - 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def id_order(id_col: str) -> Column:
    """Document ids as integers that sort rows without an id last."""
    return F.coalesce(F.col(id_col).cast("bigint"), F.lit(NO_ID))


def row_key(id_col: str, text_col: str) -> Column:
    """A 64-bit key of (id, text): equal only for repeated rows, whatever the partitioning."""
    return F.xxhash64(id_order(id_col), F.coalesce(F.col(text_col), F.lit("")))
