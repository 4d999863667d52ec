"""Status-stream queries over a folder of telemetry tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.functions.ids import shard_of
from jobtrail.functions.vocab import NUM_SHARDS
from jobtrail.operators import status as st
from jobtrail.operators.common import ids_frame, number_per_key
from jobtrail.operators.logs import steps_missing_logs as missing_logs
from jobtrail.sources.tables import Tables

DEFAULT_STUCK_AS_OF = "2026-03-30T00:00:00Z"


def status_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job_status table: current row of every step, confirmations ignored."""
    return st.latest_status(Tables(spark, data_dir).status_events)


def status_confirmations(spark: SparkSession, data_dir: str, confirm_message: str = "confirmed") -> DataFrame:
    """Side output of the upsert: confirmations of terminal events of the kept stream."""
    kept = st.drop_confirmations(Tables(spark, data_dir).status_events)
    return st.confirm_terminals(kept, confirm_message)


def latest_status_terminal_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current row per step where a terminal status wins a timestamp tie."""
    rows = st.latest_status(Tables(spark, data_dir).status_events, ties="terminal")
    return rows.select("job_id", "job_type", "status", "exit_code", "message", "event_id", "updated_at")


def dedup_status_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """First arrival of every status event id, with the id filled in."""
    rows = st.dedup_status(Tables(spark, data_dir).status_events)
    return rows.select(
        "seq", "event_id", "job_id", "job_type", "status", "previous_status", "image", "cmd",
        "message", "exit_code", "timestamp", "source",
    )


def confirm_terminals(spark: SparkSession, data_dir: str, confirm_message: str = "confirmed") -> DataFrame:
    """One confirmation event per terminal status event (redeliveries included)."""
    return st.confirm_terminals(Tables(spark, data_dir).status_events, confirm_message)


def fingerprint_status_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every status event with its id, minted from content where it was empty."""
    return st.with_status_ids(Tables(spark, data_dir).status_events).select("seq", "event_id", "minted")


def shard_status_events(spark: SparkSession, data_dir: str, num_shards: int = NUM_SHARDS) -> DataFrame:
    """Shard of every status event by its job id."""
    rows = Tables(spark, data_dir).status_events
    return rows.select("seq", "job_id", shard_of(F.col("job_id"), num_shards).alias("shard"))


def late_status_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status events that arrived after a newer event of the same step."""
    return st.late_updates(Tables(spark, data_dir).status_events)


def step_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run time of every finished step from its first start to its final status."""
    rows = st.step_durations(Tables(spark, data_dir).status_events)
    return rows.select("job_id", "job_type", "status", "started_at", "ended_at", "seconds")


def step_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 step run time per step type and image."""
    return st.duration_quantiles(st.step_durations(Tables(spark, data_dir).status_events))


def step_outcomes_by_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current steps per image, step type and status, with shares."""
    return st.outcomes_by_image(Tables(spark, data_dir).status_events)


def exit_code_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exit codes of finished steps by step type and final status."""
    return st.exit_code_distribution(Tables(spark, data_dir).status_events)


def stuck_steps(spark: SparkSession, data_dir: str, as_of=DEFAULT_STUCK_AS_OF, idle_seconds: float = 3600.0) -> DataFrame:
    """Steps without a final status long after their last update."""
    return st.stuck_steps(Tables(spark, data_dir).status_events, as_of, idle_seconds)


def orphan_status_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs with status events but no valid submission."""
    t = Tables(spark, data_dir)
    return st.orphan_jobs(t.status_events, t.submissions)


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily repeated deliveries on the status and log streams."""
    t = Tables(spark, data_dir)
    return st.redelivery_report(t.status_events, t.log_events)


def steps_missing_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished steps whose log was never marked complete."""
    t = Tables(spark, data_dir)
    return missing_logs(t.status_events, t.log_events, t.step_results)


def status_history(spark: SparkSession, data_dir: str, jobs=None) -> DataFrame:
    """Per job, the current row of each step ordered by update time."""
    current = st.latest_status(Tables(spark, data_dir).status_events)
    if jobs is not None:
        current = current.join(ids_frame(spark, jobs), "job_id", "left_semi")
    ranked = number_per_key(current, ["job_id"], [F.col("updated_at"), F.col("job_type")], "position")
    return ranked.select(
        "job_id", F.col("position").cast("int").alias("position"), "job_type", "status", "image",
        "cmd", "message", "exit_code", "updated_at",
    )


def step_failure_rate_by_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished steps per image and step type, and the share that failed."""
    return st.failure_rate_by_image(Tables(spark, data_dir).status_events)
