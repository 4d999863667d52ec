"""Batch sinks: sharded status stream, day-partitioned log store, ledgers and histories.

Log lines, ledgers, registrations and histories grow by runs: each run's rows are
published at once under the run's id, so a failed run can be repeated. Sinks
never delete what a caller points them at; expiry hides old days from readers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.functions.ids import shard_of
from jobtrail.functions.vocab import NUM_SHARDS
from jobtrail.operators.common import to_ts
from jobtrail.operators.status import latest_status, merge_status
from jobtrail.sources.commits import append_run, folders, has_run, publish, read_runs

# Wire format of timestamps in encoded events: microseconds and an offset.
WIRE_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def encode_events(events: DataFrame, num_shards: int = NUM_SHARDS, kind: str = "status") -> DataFrame:
    """Encode events as one JSON object each (every field, nulls kept) with their shard."""
    fields = [c for c in events.columns if c not in ("ingest_ts",)]
    payload = F.to_json(
        F.struct(*fields), {"ignoreNullFields": "false", "timestampFormat": WIRE_TIMESTAMP}
    )
    shard = shard_of(F.col("job_id"), num_shards)
    return events.select(
        "seq",
        F.concat(F.lit(f"{kind}:"), shard.cast("string")).alias("stream"),
        payload.cast("binary").alias("data"),
        shard.alias("shard"),
    )


def decode_events(encoded: DataFrame, schema: str) -> DataFrame:
    """The typed columns of events that ``encode_events`` encoded."""
    event = F.from_json(F.col("data").cast("string"), schema, {"timestampFormat": WIRE_TIMESTAMP})
    return encoded.select(event.alias("e")).select("e.*")


def write_events(events: DataFrame, path: str, num_shards: int = NUM_SHARDS, kind: str = "status") -> None:
    """Append encoded events partitioned by shard, so one job always lands in one shard."""
    encode_events(events, num_shards, kind).write.mode("append").partitionBy("shard").parquet(path)


def store_log_lines(logs: DataFrame, path: str, run_id: str) -> bool:
    """Add the stored lines of a run, partitioned by UTC day, sorted by job and time within files.

    Returns False (and writes nothing) when there are no lines to store or the
    run's lines are stored already.
    """
    if has_run(logs.sparkSession, path, run_id):
        return False
    lines = logs.where(~F.col("eos")).drop("eos").withColumn("day", F.to_date("timestamp"))
    if lines.isEmpty():
        return False
    # Range partitioning splits a busy day (or a noisy job) over many tasks and
    # leaves each file sorted by job and time, for min/max skipping on reads.
    ordered = lines.repartitionByRange("day", "job_id", "timestamp").sortWithinPartitions("day", "job_id", "timestamp")
    return append_run(ordered, path, run_id, ("day",))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The flush ledger: latest ``flushed_at`` per step over the rows of all runs."""
    return read_runs(spark, path).groupBy("job_id", "job_type").agg(F.max("flushed_at").alias("flushed_at"))


def ingest_logs(logs: DataFrame, ledger: DataFrame, lines_path: str, ledger_path: str, run_id: str) -> bool:
    """Store lines, then (only after they are published) the ledger rows they justify.

    ``run_id`` names the input, for example its hour. A run that failed anywhere
    is simply repeated under the same id: what it had published stays and isn't
    stored twice. Returns whether this call stored lines.
    """
    stored = store_log_lines(logs, lines_path, run_id)
    append_run(ledger, ledger_path, run_id)
    return stored


def retention_cut(spark: SparkSession, store_path: str) -> dt.datetime | None:
    """The time before which lines have expired; None if nothing has."""
    cuts = [int(path.rsplit("=", 1)[1]) for path in folders(spark, f"{store_path}/_expired/before=*")]
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=max(cuts)) if cuts else None


def read_log_store(spark: SparkSession, store_path: str) -> DataFrame | None:
    """The stored lines that haven't expired; None before the first run.

    Expired days are pruned as partitions; only the day of the cut is filtered line by line.
    """
    lines, cut = read_runs(spark, store_path), retention_cut(spark, store_path)
    if lines is None or cut is None:
        return lines
    return lines.where(F.col("day") >= F.lit(cut.date())).where(F.col("timestamp") >= F.lit(cut))


def expire_log_store(spark: SparkSession, store_path: str, as_of, days: int = 90) -> list[str]:
    """Expire the lines older than ``days`` at ``as_of``; returns the day folders that hold only such lines.

    Nothing is rewritten: the cut is recorded beside the runs, and
    ``read_log_store`` applies the latest one. The returned folders are no
    longer read, so whoever owns the storage can delete them at any time.
    """
    moment = spark.range(1).select(F.unix_micros(to_ts(as_of) - F.make_interval(days=F.lit(days))).alias("cut"))
    publish(moment, f"{store_path}/_expired", f"before={moment.first()['cut']}")
    last_day = retention_cut(spark, store_path).date().isoformat()
    return [path for path in folders(spark, f"{store_path}/run_id=*/day=*-*") if path.rsplit("=", 1)[1] < last_day]


def append_registrations(plans: DataFrame, path: str, run_id: str) -> DataFrame:
    """Add the jobs that a run of submissions registers; returns all registrations.

    A job that an earlier run registered keeps that registration, and repeating
    a run adds nothing. Runs of one table are written one after the other.
    """
    spark = plans.sparkSession
    if not has_run(spark, path, run_id):
        new, known = plans.where(F.col("outcome") == "registered"), read_runs(spark, path)
        if known is not None:
            new = new.join(known.select("job_id"), "job_id", "left_anti")
        append_run(new, path, run_id)
    return read_runs(spark, path)


def append_workflow_history(events: DataFrame, path: str, run_id: str) -> bool:
    """Add the workflow events whose id isn't in the history yet; a repeated run adds nothing."""
    known = read_runs(events.sparkSession, path)
    if known is not None:
        events = events.join(known.select("event_id"), "event_id", "left_anti")
    return append_run(events, path, run_id)


def write_status_version(current: DataFrame | None, changes: DataFrame, out_path: str) -> None:
    """Write the next job_status version: rows replaced only by strictly newer events."""
    if current is None:
        table = latest_status(changes)
    else:
        table = merge_status(current, changes)
    table.write.mode("errorifexists").parquet(out_path)
