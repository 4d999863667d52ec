"""Replay to subscribers and pages of noisy jobs against plain Python. All events here are made up for the tests."""

import datetime as dt
import random

from pyspark.sql import functions as F
from jobtrail.operators.common import near_newest
from tests.helpers import ts

START = ts("2026-03-02T00:00:00")
MOVES = "job_id string, position int, event_id string, timestamp timestamp"


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def expected(status, moves, logs, sub, max_lines):
    """(history ids in order, live ids as a sorted list) of one subscription."""
    kinds = {"status", "workflow", "logs"} if "all" in sub["kinds"] else set(sub["kinds"])
    opened, closed = sub["opened_at"], sub["closed_at"] or at(10**6)
    mine = [[r for r in rows if r["job_id"] == sub["job_id"]] for rows in (status, moves, logs)]
    history = []
    if "status" in kinds:
        current = {}
        for row in mine[0]:
            best = current.get(row["job_type"])
            if row["ingest_ts"] < opened and (best is None or row["timestamp"] > best["timestamp"]):
                current[row["job_type"]] = row
        history += [r["event_id"] for r in sorted(current.values(), key=lambda r: (r["timestamp"], r["job_type"]))]
    if "workflow" in kinds:
        history += [r["event_id"] for r in mine[1] if r["timestamp"] < opened]
    if "logs" in kinds:
        history += [r["event_id"] for r in mine[2] if r["ingest_ts"] < opened and not r["eos"]][-max_lines:]
    live = []
    for kind, time, rows in zip(("status", "workflow", "logs"), ("ingest_ts", "timestamp", "ingest_ts"), mine, strict=True):
        for row in rows if kind in kinds else []:
            new = row["event_id"] == "" or row["event_id"] not in history + live
            if opened <= row[time] < closed and new:
                live.append(row["event_id"])
    return history, sorted(live)


def test_old_lines_of_noisy_jobs_are_left_out(spark):
    lines = spark.range(6000).select(
        F.when(F.col("id") % 100 == 0, "quiet").otherwise("noisy").alias("job_id"), "id",
        F.timestamp_seconds(F.when(F.col("id") % 997 != 0, F.col("id"))).alias("timestamp"))
    kept = near_newest(lines, "job_id", "timestamp", 50, max_hot=3)
    rows = {r["job_id"]: r["count"] for r in kept.groupBy("job_id").count().collect()}
    assert rows["quiet"] == 60 and 50 <= rows["noisy"] <= 50 + 60
    newest = lambda df: {r["id"] for r in df.where("job_id = 'noisy'").orderBy(F.desc("timestamp")).limit(50).collect()}
    assert newest(kept) == newest(lines)
    assert near_newest(lines.limit(0), "job_id", "timestamp", 50).count() == 0
