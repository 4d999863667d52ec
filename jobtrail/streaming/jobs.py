"""Streaming jobs: each takes streaming inputs, starts a query and returns it.

Sinks are restart-safe: ``foreachBatch`` sinks overwrite their own batch
folder (a replayed batch replaces itself), file sinks commit through Spark's
sink log, and keyed state lives in the checkpoint. Readers of the sinks
(``*_table`` functions) give the current result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.functions.identity import job_id_of
from jobtrail.functions.ids import status_content_id
from jobtrail.operators import docker as dk
from jobtrail.operators import kubernetes as k8s
from jobtrail.operators import logs as lg
from jobtrail.operators.common import first_per_key
from jobtrail.operators.replay import live_events, subscription_kinds
from jobtrail.operators.status import JOB_STATUS_COLUMNS, confirm_terminals, drop_confirmations, with_status_ids
from jobtrail.operators.workflow import required_steps
from jobtrail.sources.commits import path_exists
from jobtrail.sources.entries import dead_letters, entry_reasons, good_entries
from jobtrail.sources.sinks import decode_events, encode_events
from jobtrail.streaming.common import read_batches, use_rocksdb_state, write_batch
from jobtrail.streaming.processors import ContainerLifecycle, FirstArrival, JobWatch, ReadTracker, WorkflowWatch
from jobtrail.streaming.revisions import as_history_rows, current_events, revised_events

STATUS_ROW = [
    "seq", "job_id", "job_type", "status", "image", "cmd", "message", "exit_code", "source", "event_id", "timestamp",
]


# --- status upsert -----------------------------------------------------------------------

def status_upsert(status: DataFrame, out_dir: str, checkpoint: str, trigger=None):
    """Keep job_status current: a keyed max by (timestamp, first arrival) in the state store.

    Each batch appends the steps whose row changed; ``status_table`` merges
    them. Confirmation echoes never enter state. Returns the query.
    """
    rows = drop_confirmations(status)
    newest = F.max_by(F.struct(*STATUS_ROW), F.struct(F.col("timestamp"), -F.col("seq")))
    agg = rows.groupBy("job_id", "job_type").agg(newest.alias("r")).select("r.*")

    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(with_status_ids(df).drop("minted"), f"{out_dir}/changes", batch_id)

    writer = agg.writeStream.outputMode("update").foreachBatch(sink)
    return _start(writer, checkpoint, trigger)


def status_confirmations(status: DataFrame, out_dir: str, checkpoint: str, confirm_message: str = "confirmed", trigger=None):
    """Append one confirmation per terminal event of the kept stream (file sink, exactly once)."""
    rows = confirm_terminals(drop_confirmations(status), confirm_message)
    writer = rows.writeStream.format("parquet").option("path", f"{out_dir}/confirmations").outputMode("append")
    return _start(writer, checkpoint, trigger)


def status_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current job_status table from the change batches."""
    changes = read_batches(spark, f"{out_dir}/changes")
    newest = first_per_key(changes, ["job_id", "job_type"], [F.col("timestamp").desc(), F.col("seq")])
    return newest.withColumnRenamed("timestamp", "updated_at").select(*JOB_STATUS_COLUMNS)


# --- log store ---------------------------------------------------------------------------

LINE_COLUMNS = [
    "seq", "ingest_ts", "event_id", "job_id", "job_type", "container_name", "line", "stream", "timestamp",
]


def log_store(logs: DataFrame, step_results: DataFrame, out_dir: str, checkpoint: str, trigger=None):
    """Store lines by day, then the flush ledger of the same batch; skip empty batches.

    Lines are written before the ledger rows they justify, so a flush flag is
    never visible ahead of its lines. A replayed batch overwrites itself.
    """
    cols = LINE_COLUMNS + ["eos"]
    tagged = logs.select(F.lit("log").alias("kind"), *cols).unionByName(
        step_results.select(
            F.lit("result").alias("kind"), "seq", "ingest_ts", F.lit(None).cast("string").alias("event_id"),
            "job_id", F.col("step").alias("job_type"), *[F.lit(None).cast("string").alias(c) for c in
                                                         ("container_name", "line", "stream")],
            F.lit(None).cast("timestamp").alias("timestamp"), F.lit(None).cast("boolean").alias("eos"),
        )
    )

    def sink(df: DataFrame, batch_id: int) -> None:
        if df.isEmpty():
            return
        lines = df.where((F.col("kind") == "log") & ~F.col("eos")).select(
            *LINE_COLUMNS, F.to_date("timestamp").alias("day")
        )
        write_batch(lines.sortWithinPartitions("job_id", "timestamp"), f"{out_dir}/lines", batch_id, ("day",))
        marks = df.where(((F.col("kind") == "log") & F.col("eos")) | (F.col("kind") == "result"))
        ledger = marks.groupBy("job_id", "job_type").agg(F.max("ingest_ts").alias("flushed_at"))
        write_batch(ledger, f"{out_dir}/ledger", batch_id)

    return _start(tagged.writeStream.foreachBatch(sink), checkpoint, trigger)


def stored_lines_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every stored line with its day."""
    return read_batches(spark, f"{out_dir}/lines").select(*LINE_COLUMNS, "day")


def ledger_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The flush ledger over all committed batches."""
    rows = read_batches(spark, f"{out_dir}/ledger")
    return rows.groupBy("job_id", "job_type").agg(F.max("flushed_at").alias("flushed_at"))


# --- status dedup ------------------------------------------------------------------------

DEDUP_COLUMNS = ["seq", "event_id", "job_id", "job_type", "status", "timestamp"]
DEDUP_SCHEMA = (
    "seq BIGINT, event_id STRING, job_id STRING, job_type STRING, status STRING, timestamp TIMESTAMP, day DATE"
)


def status_dedup(status: DataFrame, out_dir: str, checkpoint: str, horizon_seconds: int = 3600, trigger=None):
    """Drop redelivered status events, remembering each id for at least ``horizon_seconds`` of arrival time.

    A batch keeps the first arrival of every id and drops ids that earlier batches
    wrote. Rows are stored by arrival day, and only the days that the horizon
    reaches are looked at. No row is dropped for being late.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first = first_per_key(with_status_ids(batch), ["event_id"], [F.col("seq")]).select(
            *DEDUP_COLUMNS, F.to_date("ingest_ts").alias("day"))
        if path_exists(spark, f"{out_dir}/rows/batch_id=0"):
            since = batch.agg(F.to_date(F.min("ingest_ts") - F.make_dt_interval(secs=F.lit(horizon_seconds)))).first()[0]
            known = read_batches(spark, f"{out_dir}/rows", DEDUP_SCHEMA)
            if since is not None:
                known = known.where(F.col("day") >= F.lit(since))
            first = first.join(known.select("event_id"), "event_id", "left_anti").select(first.columns)
        write_batch(first, f"{out_dir}/rows", batch_id, ("day",))

    return _start(status.writeStream.foreachBatch(store), checkpoint, trigger)


def deduped_status_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The status events that ``status_dedup`` kept."""
    return read_batches(spark, f"{out_dir}/rows", DEDUP_SCHEMA).select(DEDUP_COLUMNS)


# --- Docker forwarding -------------------------------------------------------------------

DOCKER_COLUMNS = [
    "seq", "container_id", "job_id", "job_type", "status", "event_image", "message", "exit_code", "timestamp",
]
DOCKER_EVENT = (
    "event_id string, seq bigint, job_id string, job_type string, status string, image string, "
    "cmd string, message string, exit_code int, timestamp timestamp, source string"
)


def docker_forwarding(events: DataFrame, snapshots: DataFrame, out_dir: str, checkpoint: str, trigger=None):
    """The Docker forwarder as a stream: per-container lifecycle state, then id dedup, then shards by job.

    ``snapshots`` is static: container configs, and what containers last reported. Every
    event comes with the newest snapshot before it.
    """
    rows = dk.with_last_snapshot(dk.lifecycle_rows(events), snapshots).select(
        *[c for c in DOCKER_COLUMNS if c != "status"], "own_status", F.unix_micros("ingest_ts").alias("arrived"),
        F.unix_micros("last_seen.ingest_ts").alias("seen_at"), F.col("last_seen.seq").alias("seen_seq"),
        F.col("last_seen.status").alias("seen_status"))
    use_rocksdb_state(events.sparkSession)
    # Containers and ids have a row or a few, for which a data frame each would take most of the time.
    statuses = rows.groupBy("container_id").transformWithState(
        ContainerLifecycle(DOCKER_COLUMNS),
        outputStructType=(
            "seq bigint, container_id string, job_id string, job_type string, status string, "
            "event_image string, message string, exit_code int, timestamp timestamp"
        ),
        outputMode="Append",
        timeMode="None",
    )
    deduped = dk.as_status_events(statuses, snapshots).groupBy("event_id").transformWithState(
        FirstArrival(dk.STATUS_EVENT_COLUMNS), outputStructType=DOCKER_EVENT, outputMode="Append", timeMode="None",
    )
    writer = encode_events(deduped).writeStream.format("parquet").partitionBy("shard").option("path", f"{out_dir}/events")
    return _start(writer.outputMode("append"), checkpoint, trigger)


def docker_status_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The status events that ``docker_forwarding`` published."""
    return decode_events(spark.read.parquet(f"{out_dir}/events"), DOCKER_EVENT)


# --- log forwarding ----------------------------------------------------------------------

def log_forwarding(chunks: DataFrame, out_dir: str, checkpoint: str, trigger=None):
    """Raw reads -> log events as a stream; re-read suppression kept per source."""
    rows = lg.attribute_chunks(chunks).select(
        "seq", "ingest_ts", "source_id", "read_id", "name", "job_id", "job_type", "chunk", "outcome"
    )
    use_rocksdb_state(chunks.sparkSession)
    kept = rows.groupBy("source_id").transformWithStateInPandas(
        ReadTracker(rows.columns),
        outputStructType=(
            "seq bigint, ingest_ts timestamp, source_id string, read_id int, name string, job_id string, "
            "job_type string, chunk binary, outcome string"
        ),
        outputMode="Append",
        timeMode="None",
    )
    carry = ("source_id", "read_id", "name", "job_id", "job_type")
    lines = lg.parse_chunks(kept.where(F.col("outcome").isNull()), carry)
    markers = lg.end_markers(kept.where(F.col("outcome") == "eof"), carry)
    out = lg.as_log_events(lines.unionByName(markers))
    writer = out.writeStream.format("parquet").option("path", f"{out_dir}/rows").outputMode("append")
    return _start(writer, checkpoint, trigger)


# --- Kubernetes watch --------------------------------------------------------------------

K8S_EVENT = (
    "event_id string, seq bigint, origin string, job_id string, job_type string, status string, previous_status string, "
    "image string, cmd string, message string, exit_code int, timestamp timestamp, source string"
)
WATCH_EVENT = (
    "seq bigint, origin string, job_name string, job_id string, job_type string, status string, previous_status string, "
    "message string, exit_code int, timestamp timestamp"
)


def _watch_rows(jobs: DataFrame, pods: DataFrame, namespace: str) -> DataFrame:
    """Job events and pod failures as rows of their job's history."""
    rows = k8s.job_rows(jobs, namespace, include_deleted=True).withColumn("message", F.lit(""))
    failures = k8s.pod_failures(pods).withColumn("ingest_ts", F.col("timestamp"))
    out = None
    for origin, part in (("job", rows), ("pod", failures)):
        part = part.drop("source", "pod_name").withColumns({
            "origin": F.lit(origin), "arrived": F.unix_micros("ingest_ts"), "source": F.lit("kubernetes"),
            "event_id": status_content_id(F.col("job_id"), F.col("job_type"), F.col("status"), F.col("timestamp")),
        })
        part = as_history_rows(part, F.col("job_id"))
        out = part if out is None else out.unionByName(part)
    return out


def k8s_forwarding(jobs: DataFrame, pods: DataFrame, out_dir: str, checkpoint: str, namespace: str = "default", trigger=None):
    """The Kubernetes forwarder as a stream; Jobs and pods may arrive at different times and out of order.

    Events that later rows complete or prove wrong are corrected or withdrawn.
    """
    codes = k8s.exit_code_rows(pods).withColumn("origin", F.lit("code"))
    rows = _watch_rows(jobs, pods, namespace).unionByName(as_history_rows(codes, job_id_of(F.col("job_name"))))
    return _start(revised_events(rows, JobWatch(["event_id"]), f"{out_dir}/events"), checkpoint, trigger)


def k8s_status_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The status events of ``k8s_forwarding`` as they stand."""
    return current_events(spark, f"{out_dir}/events", K8S_EVENT, ["event_id"])


def pod_failure_watch(jobs: DataFrame, pods: DataFrame, out_dir: str, checkpoint: str,
                      namespace: str = "default", trigger=None):
    """Job status changes with at most one pod failure per Job lifetime, as a stream."""
    rows = _watch_rows(jobs, pods, namespace)
    return _start(revised_events(rows, JobWatch(["origin", "seq"]), f"{out_dir}/events"), checkpoint, trigger)


def pod_failure_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows of ``pod_failure_watch`` as they stand."""
    return current_events(spark, f"{out_dir}/events", WATCH_EVENT, ["origin", "seq"])


# --- quarantine and fan-out --------------------------------------------------------------

def quarantine(entries: DataFrame, out_dir: str, checkpoint: str, trigger=None):
    """Good entries onward and dead letters aside, both written in the same batch commit."""

    def sink(df: DataFrame, batch_id: int) -> None:
        judged = entry_reasons(df).persist()
        write_batch(good_entries(judged), f"{out_dir}/good", batch_id)
        write_batch(dead_letters(judged), f"{out_dir}/dead", batch_id)
        judged.unpersist()

    return _start(entries.writeStream.foreachBatch(sink), checkpoint, trigger)


def live_fanout(status: DataFrame, logs: DataFrame, subscriptions: DataFrame, out_dir: str, checkpoint: str,
                trigger=None):
    """Live status and log events delivered to every matching subscriber (stream-static join)."""
    events = live_events(status, logs).alias("e")
    subs = subscription_kinds(subscriptions).alias("s")
    cond = (
        (F.col("s.job_id") == F.col("e.job_id"))
        & (F.col("s.kind") == F.col("e.kind"))
        & (F.col("e.ingest_ts") >= F.col("s.opened_at"))
        & (F.col("s.closed_at").isNull() | (F.col("e.ingest_ts") < F.col("s.closed_at")))
    )
    out = events.join(subs, cond, "inner").select("s.subscriber_id", "e.kind", "e.seq", "e.job_id", "e.event_id")
    writer = out.writeStream.format("parquet").option("path", f"{out_dir}/rows").outputMode("append")
    return _start(writer, checkpoint, trigger)


def _start(writer, checkpoint: str, trigger):
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(**trigger)
    return writer.start()



# --- workflow tracker --------------------------------------------------------------------

WORKFLOW_EVENT = (
    "job_id string, position int, current_step string, current_step_status string, workflow_status string, "
    "error string, trigger_seq bigint, timestamp timestamp"
)


def workflow_tracker(submissions: DataFrame, status: DataFrame, step_results: DataFrame, logs: DataFrame,
                     out_dir: str, checkpoint: str, requires_copy_job=None, requires_upload_job=None,
                     trigger=None):
    """Advance every workflow live, from registration to verdict.

    The sources may lag behind each other: moves that late rows prove wrong are
    corrected or withdrawn. So is a completion if rows arrive before it is due.
    """
    none = F.lit(None).cast("string")
    sources = {
        "submission": (submissions.where(F.col("image").isNotNull() & F.col("entrypoint").isNotNull()), none, none, none),
        "status": (drop_confirmations(status), F.col("job_type"), F.col("status"), none),
        "result": (step_results, F.col("step"), F.col("status"), F.col("error")),
        "flush": (logs.where("eos"), F.col("job_type"), none, none),
    }
    rows = None
    for kind, (source, step, state, error) in sources.items():
        time = F.col("timestamp" if kind == "status" else "ingest_ts")
        part = as_history_rows(source.select(
            F.lit(kind).alias("kind"), "job_id", "seq", "ingest_ts", step.alias("step"), state.alias("status"),
            error.alias("error"), time.alias("timestamp")), F.col("job_id"))
        rows = part if rows is None else rows.unionByName(part)
    watch = WorkflowWatch(required_steps(requires_copy_job, requires_upload_job))
    return _start(revised_events(rows, watch, f"{out_dir}/events", kind="workflow"), checkpoint, trigger)


def workflow_moves(spark: SparkSession, out_dir: str) -> DataFrame:
    """The moves of ``workflow_tracker`` as they stand."""
    return current_events(spark, f"{out_dir}/events", WORKFLOW_EVENT, ["job_id", "position"])
