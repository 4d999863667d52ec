"""Operators that explain failures and usage: causes, recurring errors, drifted statuses, reserved resources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrail.functions.vocab import ERR, OK, SUBMISSION_DEFAULTS, TERMINAL
from jobtrail.operators.logs import classify, with_log_ids
from jobtrail.operators.status import current_rows, drop_confirmations, step_durations
from jobtrail.operators.workflow import FAILED

STEP = ["job_id", "job_type"]


def diagnose_failures(
    verdicts: DataFrame, steps: Sequence[str], status: DataFrame, step_results: DataFrame, logs: DataFrame
) -> DataFrame:
    """For every unsuccessful job: the first of ``steps`` that didn't succeed, and what is known of it.

    The newest error line and the launch error are picked by partial aggregates,
    so a task hands on one row per step, however much the step logged.
    """
    failed = verdicts.where(F.col("verdict").isin(ERR, FAILED))
    cause = F.coalesce(*[
        F.when(~F.coalesce(F.col(f"{step}_status") == OK, F.lit(False)), F.lit(step)) for step in steps])
    failed = failed.select("job_id", "verdict", cause.alias("job_type"))
    current = current_rows(status).select(*STEP, F.col("status").alias("cause_status"), "exit_code", "message")
    launches = step_results.where(F.col("error") != "").groupBy("job_id", F.col("step").alias("job_type")).agg(
        F.max_by("error", "seq").alias("launch_error"))
    lines = classify(logs).where(F.col("severity") == "error").groupBy(*STEP).agg(
        F.max_by(F.struct("line", "timestamp"), F.struct("timestamp", "seq")).alias("last"))
    return (
        failed.join(current, STEP, "left").join(launches, STEP, "left").join(lines, STEP, "left")
        .select(
            "job_id", "verdict", F.col("job_type").alias("cause_step"), "cause_status", "exit_code", "message",
            "launch_error", F.col("last.line").alias("last_error_line"), F.col("last.timestamp").alias("last_error_at"),
        )
    )


def error_signatures(logs: DataFrame) -> DataFrame:
    """Logged errors grouped by their text with every run of digits as one ``#``."""
    errors = classify(with_log_ids(logs)).where(F.col("severity") == "error")
    signature = F.regexp_replace(F.btrim("line", F.lit(" \t")), "[0-9]+", "#")
    return errors.groupBy(signature.alias("signature")).agg(
        F.count_distinct("event_id").alias("events"),
        F.count_distinct("job_id").alias("jobs"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def newest_status(rows: DataFrame) -> DataFrame:
    """The newest row (status, timestamp, source) of every step.

    On equal times a final status counts before others, then the lowest ``seq``, then the lowest ``place``.
    """
    final = F.col("status").isin(*TERMINAL)
    return rows.groupBy(*STEP).agg(
        F.max_by(F.struct("status", "timestamp", "source"), F.struct("timestamp", final, -F.col("seq"), -F.col("place"))).alias("at"))


def audit_statuses(reports: Sequence[DataFrame], status: DataFrame) -> DataFrame:
    """Steps whose stored status is missing or differs from what the runtimes last reported.

    ``reports`` are status rows of different sources, those to trust first in front.
    """
    columns = [*STEP, "status", "timestamp", "source", "seq"]
    reported = None
    for place, rows in enumerate(reports):
        rows = rows.select(*columns, F.lit(place).alias("place"))
        reported = rows if reported is None else reported.unionByName(rows)
    stored = newest_status(drop_confirmations(status).select(*columns, F.lit(0).alias("place")))
    pairs = newest_status(reported).join(stored.withColumnRenamed("at", "stored"), STEP, "left")
    return pairs.where(~F.col("at.status").eqNullSafe(F.col("stored.status"))).select(
        *STEP, F.col("at.status").alias("reported_status"), F.col("at.timestamp").alias("reported_at"), F.col("at.source").alias("source"),
        F.col("stored.status").alias("stored_status"), F.col("stored.timestamp").alias("stored_at"))


def compute_usage(submissions: DataFrame, status: DataFrame) -> DataFrame:
    """CPU, memory and GPU time that the finished steps of each user's jobs reserved, by the day they ended.

    A job's first valid submission tells its user and limits. Only the plugin step runs on several workers and has GPUs.
    """
    limits = ["cpu_limit", "memory_limit", "gpu_limit", "number_of_workers"]
    valid = submissions.where(F.col("image").isNotNull() & F.col("entrypoint").isNotNull())
    first = valid.groupBy("job_id").agg(F.min_by(F.struct("auid", *limits), "seq").alias("s")).select(
        "job_id", "s.auid", *[F.coalesce(F.col(f"s.{c}"), F.lit(SUBMISSION_DEFAULTS[c])).alias(c) for c in limits])
    hours = F.greatest(F.col("seconds"), F.lit(0.0)) / 3600
    plugin = F.col("job_type") == "plugin"
    workers = F.when(plugin, F.col("number_of_workers")).otherwise(1)
    steps = step_durations(status).join(first, "job_id")
    return steps.groupBy("auid", F.to_date("ended_at").alias("day")).agg(
        F.count_distinct("job_id").alias("jobs"),
        F.count("*").alias("steps"),
        F.sum(F.col("cpu_limit") / 1000 * workers * hours).alias("cpu_core_hours"),
        F.sum(F.col("memory_limit") / 1024 * workers * hours).alias("memory_gib_hours"),
        F.sum(F.when(plugin, F.col("gpu_limit") * workers * hours).otherwise(0.0)).alias("gpu_hours"),
    )
