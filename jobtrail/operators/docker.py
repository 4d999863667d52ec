"""Docker operators: managed container events and snapshots -> status events.

Lifecycle events map to statuses: ``create`` -> notStarted, ``start`` ->
started, ``die`` -> success on exit code 0 else error, ``kill``/``oom`` ->
error. A ``destroy`` reports a vanished container as ``undefined`` unless the
container's previous status (since its last destroy) was already terminal;
snapshots tell that status as well as events do.
Snapshots (inspect results) map their state the same way and are emitted only
when a container's status drifts from its previous snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrail.functions.identity import job_id_of, job_type_of
from jobtrail.functions.ids import status_content_id
from jobtrail.functions.text import parse_rfc3339
from jobtrail.functions.vocab import (
    DOCKER_ACTIONS, DOCKER_ROLE_LABEL, DOCKER_TYPE_LABEL, ERR, NOT_STARTED, OK, ROLE_VALUE,
    STARTED, TERMINAL, UNDEFINED,
)
from jobtrail.operators.common import first_per_key, previous_per_key

NEVER = "0001-01-01T00:00:00Z"

STATUS_EVENT_COLUMNS = [
    "event_id", "seq", "job_id", "job_type", "status", "image", "cmd", "message", "exit_code",
    "timestamp", "source",
]


def select_managed(events: DataFrame, label: str = DOCKER_ROLE_LABEL, value: str = ROLE_VALUE) -> DataFrame:
    """Container lifecycle events of managed job containers (exact label match)."""
    attrs = F.col("Actor.Attributes")
    return events.where(
        (F.col("Type") == "container")
        & (F.try_element_at(attrs, F.lit(label)) == value)
        & F.col("Action").isin(*DOCKER_ACTIONS)
    )


def snapshot_configs(snapshots: DataFrame) -> DataFrame:
    """Image and command of every container from its newest snapshot (one row per Id).

    A partial aggregate: every task reduces its snapshots before the shuffle.
    """
    newest = F.max_by(F.struct(F.col("Config.Image").alias("image"), F.col("Config.Cmd").alias("cmd")), "seq")
    return snapshots.groupBy(F.col("Id").alias("container_id")).agg(newest.alias("__cfg")).select(
        "container_id",
        F.col("__cfg.image").alias("snapshot_image"),
        F.array_join(F.col("__cfg.cmd"), " ").alias("snapshot_cmd"),
    )


def event_status() -> F.Column:
    """Status that a lifecycle event reports by itself (null for destroy)."""
    code = F.try_element_at(F.col("Actor.Attributes"), F.lit("exitCode")).try_cast("int")
    action = F.col("Action")
    return (
        F.when(action == "create", F.lit(NOT_STARTED))
        .when(action == "start", F.lit(STARTED))
        .when(action == "die", F.when(code == 0, F.lit(OK)).otherwise(F.lit(ERR)))
        .when(action.isin("kill", "oom"), F.lit(ERR))
    )


def lifecycle_rows(events: DataFrame) -> DataFrame:
    """Managed container events with all that their status rows need but the destroy rule."""
    attrs = F.col("Actor.Attributes")
    name = F.try_element_at(attrs, F.lit("name"))
    code = F.try_element_at(attrs, F.lit("exitCode")).try_cast("int")
    nano = F.col("timeNano")
    return select_managed(events).select(
        "seq", "ingest_ts",
        F.col("Actor.ID").alias("container_id"),
        job_id_of(name).alias("job_id"),
        job_type_of(name, attrs, [DOCKER_TYPE_LABEL]).alias("job_type"),
        event_status().alias("own_status"),
        F.try_element_at(attrs, F.lit("image")).alias("event_image"),
        F.col("Action").alias("message"),
        F.when(F.col("Action") == "die", F.coalesce(code, F.lit(-1))).alias("exit_code"),
        F.when(nano.isNull() | (nano == 0), F.col("ingest_ts"))
        .otherwise(F.timestamp_micros(F.expr("timeNano div 1000")))
        .alias("timestamp"),
    )


def with_last_snapshot(rows: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add ``last_seen`` (ingest_ts, seq, status): the container's newest snapshot before each row, null if none."""
    seen = snapshot_statuses(snapshots).groupBy("container_id").agg(
        F.collect_list(F.struct("ingest_ts", "seq", "status")).alias("seen"))
    earlier = F.filter("seen", lambda s: F.struct(s["ingest_ts"], s["seq"]) < F.struct("ingest_ts", "seq"))
    return rows.join(seen, "container_id", "left").withColumn("last_seen", F.array_max(earlier)).drop("seen")


def docker_event_statuses(events: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Managed container events -> status rows (before enrichment and dedup).

    Copies stored twice (same ``seq``) count once. The destroy rule needs what
    the container last reported, by event or snapshot, in (ingest_ts, seq)
    order. A container has a handful of either.
    """
    rows = lifecycle_rows(events)
    # Copies stored twice are one row; a partial aggregate drops them before any shuffle.
    rows = rows.groupBy("container_id", "seq").agg(F.first(F.struct(*rows.columns)).alias("copy")).select("copy.*")
    rows = with_last_snapshot(rows, snapshots)
    rows = previous_per_key(rows, "container_id", ["ingest_ts", "seq"], ["ingest_ts", "seq", "own_status"])
    seen = F.col("last_seen")
    by_snapshot = seen.isNotNull() & (
        F.col("prev_seq").isNull() | (F.struct(seen["ingest_ts"], seen["seq"]) > F.struct("prev_ingest_ts", "prev_seq")))
    # A destroy has no status of its own, so nothing before it counts for the next one.
    before = F.when(by_snapshot, seen["status"]).otherwise(F.col("prev_own_status"))
    vanished = F.when(before.isNull() | ~before.isin(*TERMINAL), F.lit(UNDEFINED))
    status = F.when(F.col("message") == "destroy", vanished).otherwise(F.col("own_status"))
    return rows.withColumn("status", status).where(F.col("status").isNotNull()).drop(
        "own_status", "last_seen", "ingest_ts", "prev_ingest_ts", "prev_seq", "prev_own_status")


def enrich_containers(statuses: DataFrame, configs: DataFrame) -> DataFrame:
    """Add the command (and the image, when the event has none) from the container's snapshot."""
    joined = statuses.join(configs, "container_id", "left")
    has_image = F.col("event_image").isNotNull() & (F.col("event_image") != "")
    return joined.withColumn(
        "image",
        F.when(has_image, F.col("event_image")).otherwise(F.coalesce(F.col("snapshot_image"), F.lit(""))),
    ).withColumn("cmd", F.coalesce(F.col("snapshot_cmd"), F.lit("")))


def docker_status_forwarding(events: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Deduplicated status events of managed containers, ready for the status stream."""
    rows = as_status_events(docker_event_statuses(events, snapshots), snapshots)
    return first_per_key(rows, ["event_id"], [F.col("seq")])


def as_status_events(statuses: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Status rows with image, command and content id, before redelivered ids are dropped."""
    return enrich_containers(statuses, snapshot_configs(snapshots)).withColumn(
        "event_id",
        status_content_id(F.col("job_id"), F.col("job_type"), F.col("status"), F.col("timestamp")),
    ).withColumn("source", F.lit("docker")).select(*STATUS_EVENT_COLUMNS)


def snapshot_status() -> F.Column:
    """Status of a container snapshot, first match wins."""
    state = F.col("State")

    def flag(name: str) -> F.Column:
        return F.coalesce(state[name], F.lit(False))

    return (
        F.when(flag("Running") | flag("Paused"), F.lit(STARTED))
        .when(state["Status"] == "created", F.lit(NOT_STARTED))
        .when(flag("OOMKilled") | flag("Dead"), F.lit(ERR))
        .when(state["Status"] == "exited",
              F.when(state["ExitCode"] == 0, F.lit(OK)).otherwise(F.lit(ERR)))
        .otherwise(F.lit(UNDEFINED))
    )


def snapshot_statuses(snapshots: DataFrame) -> DataFrame:
    """Managed container snapshots -> status rows."""
    managed = snapshots.where(F.try_element_at(F.col("Config.Labels"), F.lit(DOCKER_ROLE_LABEL)) == ROLE_VALUE)
    name = F.regexp_replace(F.col("Name"), "^/+", "")
    finished = F.col("State.FinishedAt")
    when_text = F.when(finished == NEVER, F.col("State.StartedAt")).otherwise(finished)
    return managed.select(
        "seq",
        "ingest_ts",
        F.col("Id").alias("container_id"),
        job_id_of(name).alias("job_id"),
        job_type_of(name, F.col("Config.Labels"), [DOCKER_TYPE_LABEL]).alias("job_type"),
        snapshot_status().alias("status"),
        F.col("State.ExitCode").alias("exit_code"),
        F.col("State.Status").alias("message"),
        F.col("Config.Image").alias("image"),
        F.coalesce(F.array_join(F.col("Config.Cmd"), " "), F.lit("")).alias("cmd"),
        F.coalesce(parse_rfc3339(when_text), F.col("ingest_ts")).alias("timestamp"),
        F.lit("docker").alias("source"),
    )


def reconcile_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshots whose status differs from the container's previous snapshot (first always)."""
    rows = snapshot_statuses(snapshots).drop("ingest_ts")
    rows = previous_per_key(rows, "container_id", "seq", ["status"])
    changed = F.col("prev_status").isNull() | (F.col("prev_status") != F.col("status"))
    return rows.where(changed).drop("prev_status")
