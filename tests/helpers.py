"""Comparison helpers: run reference SQL on DuckDB and compare with a DataFrame."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = [
    "docker_events", "docker_snapshots", "k8s_jobs", "k8s_pods", "log_events", "log_chunks",
    "status_events", "stream_entries", "delivery_attempts", "submissions", "step_results",
    "subscriptions",
]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def spark_rows(df, cols):
    return [tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def assert_same(df, sql: str, folder: str, cols=None):
    sql_cols, rows = duckdb_rows(sql, folder)
    cols = cols or sql_cols
    expected = Counter(tuple(norm(v) for v in r) for r in rows)
    got = Counter(spark_rows(df, cols))
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing sample {list(missing)[:3]}; extra sample {list(extra)[:3]}"
    )


def make(spark, table: str, rows: list[dict]):
    """A DataFrame of ``table``'s schema from partial rows (missing columns are null)."""
    from jobtrail.sources.tables import SCHEMAS

    schema = spark.createDataFrame([], SCHEMAS[table]).schema
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def ts(text: str) -> dt.datetime:
    """A UTC timestamp literal for hand-made rows (naive, read in the UTC session)."""
    return dt.datetime.fromisoformat(text)
