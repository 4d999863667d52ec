"""Status-stream operators: current state per step, ids, confirmations, reports.

The current row of a step ``(job_id, job_type)`` is its newest status event by
event time; on equal timestamps the first arrival (lowest ``seq``) wins because
an update must be strictly newer. Confirmation echoes (``confirmed_*``) never
take part in state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtrail.functions.ids import keep_or_mint, status_content_id
from jobtrail.functions.vocab import CONFIRMED_PREFIX, NOT_STARTED, OK, STARTED, TERMINAL
from jobtrail.operators.common import first_per_key, seconds_between, to_ts

STEP_KEY = ["job_id", "job_type"]

JOB_STATUS_COLUMNS = [
    "job_id", "job_type", "status", "image", "cmd", "message", "exit_code", "source",
    "event_id", "updated_at",
]


def drop_confirmations(status: DataFrame) -> DataFrame:
    """Remove confirmation echoes so they cannot replace the real status."""
    return status.where(~F.col("status").startswith(CONFIRMED_PREFIX))


def with_status_ids(status: DataFrame) -> DataFrame:
    """Replace empty ``event_id`` values by the content id and flag them as ``minted``."""
    minted = status_content_id(F.col("job_id"), F.col("job_type"), F.col("status"), F.col("timestamp"))
    empty = F.col("event_id").isNull() | (F.col("event_id") == "")
    return status.withColumn("minted", empty).withColumn(
        "event_id", keep_or_mint(F.col("event_id"), minted)
    )


def current_rows(status: DataFrame, ties: str = "first") -> DataFrame:
    """The newest non-confirmation row of every step, all input columns kept.

    ``ties="first"`` keeps the first arrival among equal timestamps;
    ``ties="terminal"`` lets a terminal status win such a tie first, so a
    failure stamped with its start time is not lost.
    """
    order = [F.col("timestamp").desc()]
    if ties == "terminal":
        order.append(F.col("status").isin(*TERMINAL).desc())
    elif ties != "first":
        raise ValueError("ties must be 'first' or 'terminal'")
    order.append(F.col("seq").asc())
    return first_per_key(drop_confirmations(status), STEP_KEY, order)


def latest_status(status: DataFrame, ties: str = "first") -> DataFrame:
    """The job_status table: one current row per step, with ``updated_at``."""
    rows = with_status_ids(current_rows(status, ties))
    return rows.withColumnRenamed("timestamp", "updated_at").select(*JOB_STATUS_COLUMNS)


def merge_status(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge new status rows into an existing job_status table.

    A row replaces the stored one only if strictly newer; otherwise the stored
    row stays. ``changes`` are status events, ``current`` a job_status table.
    """
    stored = current.select(
        *[F.col(c) for c in JOB_STATUS_COLUMNS if c != "updated_at"],
        F.col("updated_at").alias("timestamp"),
        F.lit(-1).cast("bigint").alias("seq"),
        F.lit(0).alias("__new"),
    )
    incoming = with_status_ids(drop_confirmations(changes)).select(
        *[F.col(c) for c in JOB_STATUS_COLUMNS if c != "updated_at"],
        F.col("timestamp"),
        F.col("seq"),
        F.lit(1).alias("__new"),
    )
    both = stored.unionByName(incoming)
    order = [F.col("timestamp").desc(), F.col("__new").asc(), F.col("seq").asc()]
    winner = first_per_key(both, STEP_KEY, order)
    return winner.withColumnRenamed("timestamp", "updated_at").select(*JOB_STATUS_COLUMNS)


def confirm_terminals(status: DataFrame, confirm_message: str = "confirmed") -> DataFrame:
    """One ``confirmed_*`` event per terminal status event, same timestamp, own id."""
    terminal = status.where(F.col("status").isin(*TERMINAL))
    new_status = F.concat(F.lit(CONFIRMED_PREFIX), F.col("status"))
    return terminal.select(
        F.col("seq").alias("source_seq"),
        status_content_id(F.col("job_id"), F.col("job_type"), new_status, F.col("timestamp")).alias("event_id"),
        "job_id",
        "job_type",
        new_status.alias("status"),
        F.col("status").alias("previous_status"),
        "image",
        "cmd",
        F.lit(confirm_message).alias("message"),
        "exit_code",
        "timestamp",
        "source",
    )


def dedup_status(status: DataFrame) -> DataFrame:
    """The first arrival (lowest ``seq``) of every status event id."""
    with_ids = with_status_ids(status).drop("minted")
    return first_per_key(with_ids, ["event_id"], [F.col("seq").asc()])


def late_updates(status: DataFrame) -> DataFrame:
    """Rows that arrived after an earlier-arriving row of the same step with a newer time."""
    rows = drop_confirmations(status)
    w = Window.partitionBy(*STEP_KEY).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    newest_before = F.max("timestamp").over(w)
    return (
        rows.withColumn("__newest_before", newest_before)
        .where(F.col("__newest_before") > F.col("timestamp"))
        .select(
            "seq", "job_id", "job_type", "status", "timestamp",
            seconds_between(F.col("__newest_before"), F.col("timestamp")).alias("lag_seconds"),
        )
    )


def step_durations(status: DataFrame) -> DataFrame:
    """Run time of finished steps: first ``started`` time to the final status time."""
    current = current_rows(status).where(F.col("status").isin(*TERMINAL))
    starts = (
        drop_confirmations(status)
        .where(F.col("status") == STARTED)
        .groupBy(*STEP_KEY)
        .agg(F.min("timestamp").alias("started_at"))
    )
    return current.join(starts, STEP_KEY, "inner").select(
        "job_id", "job_type", "status", "image", "started_at",
        F.col("timestamp").alias("ended_at"),
        seconds_between(F.col("timestamp"), F.col("started_at")).alias("seconds"),
    )


def duration_quantiles(durations: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50, p90, p99 of step run time per (job_type, image); counts and extremes exact.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches across tasks, so a large group never has to be sorted in one task.
    """
    q = F.percentile_approx("seconds", [0.5, 0.9, 0.99], accuracy)
    return (
        durations.groupBy("job_type", "image")
        .agg(
            F.count("*").alias("steps"),
            q.alias("__q"),
            F.min("seconds").alias("min_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
        .select(
            "job_type", "image", "steps",
            F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99"),
            "min_seconds", "max_seconds",
        )
    )


def outcomes_by_image(status: DataFrame) -> DataFrame:
    """Current steps per (image, job_type, status) and their share of the (image, job_type)."""
    counts = current_rows(status).groupBy("image", "job_type", "status").agg(F.count("*").alias("steps"))
    per_image = Window.partitionBy("image", "job_type")
    return counts.withColumn("share", F.col("steps") / F.sum("steps").over(per_image))


def exit_code_distribution(status: DataFrame) -> DataFrame:
    """Finished current steps per (job_type, status, exit_code)."""
    return (
        current_rows(status)
        .where(F.col("status").isin(*TERMINAL))
        .groupBy("job_type", "status", "exit_code")
        .agg(F.count("*").alias("steps"))
    )


def stuck_steps(status: DataFrame, as_of, idle_seconds: float = 3600.0) -> DataFrame:
    """Steps still notStarted or started whose last update is at least ``idle_seconds`` old."""
    as_of_ts = to_ts(as_of)
    current = current_rows(status.where(F.col("ingest_ts") <= as_of_ts))
    idle = seconds_between(as_of_ts, F.col("timestamp"))
    return (
        current.where(F.col("status").isin(NOT_STARTED, STARTED))
        .where(idle >= idle_seconds)
        .select(
            "job_id", "job_type", "status",
            F.col("timestamp").alias("updated_at"), idle.alias("idle_seconds"),
        )
    )


def orphan_jobs(status: DataFrame, submissions: DataFrame) -> DataFrame:
    """Jobs that report statuses but have no valid submission (exact job id)."""
    registered = submissions.where(
        F.col("image").isNotNull() & F.col("entrypoint").isNotNull()
    ).select("job_id")
    per_job = status.groupBy("job_id").agg(
        F.count("*").alias("events"),
        F.min("ingest_ts").alias("first_seen"),
        F.max("ingest_ts").alias("last_seen"),
    )
    return per_job.join(registered, "job_id", "left_anti")


def redelivery_report(status: DataFrame, logs: DataFrame) -> DataFrame:
    """Per stream kind and arrival day: rows, first arrivals of ids, and repeats."""

    def per_kind(df: DataFrame, kind: str) -> DataFrame:
        rows = df.where(F.col("event_id") != "").select(
            "event_id", "seq", F.to_date("ingest_ts").alias("day")
        )
        totals = rows.groupBy("day").agg(F.count("*").alias("rows"))
        firsts = (
            rows.groupBy("event_id")
            .agg(F.min_by("day", "seq").alias("day"))
            .groupBy("day")
            .agg(F.count("*").alias("ids"))
        )
        return (
            totals.join(firsts, "day", "left")
            .select(
                F.lit(kind).alias("kind"), "day", "rows",
                F.coalesce("ids", F.lit(0)).cast("bigint").alias("ids"),
            )
            .withColumn("repeats", F.col("rows") - F.col("ids"))
        )

    return per_kind(status, "status").unionByName(per_kind(logs, "logs"))


def failure_rate_by_image(status: DataFrame) -> DataFrame:
    """Per (image, job_type): finished steps and the share that ended in error or undefined.

    Spots broken images: the current row of every finished step is counted
    once, in one partial aggregate.
    """
    finished = current_rows(status).where(F.col("status").isin(*TERMINAL))
    bad = F.col("status") != OK
    return finished.groupBy("image", "job_type").agg(
        F.count("*").alias("finished"),
        F.sum(bad.cast("bigint")).alias("failed"),
    ).withColumn("failure_rate", F.col("failed") / F.col("finished"))
