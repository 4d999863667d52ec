"""Workflow operators: intake, transitions, verdicts, cleanup and current state.

A job runs ``copy -> plugin -> upload -> delete -> cleanup -> completed``.
``copy`` and ``upload`` may be switched off by site configuration; ``plugin``
and ``delete`` always run. The workflow is rebuilt from what was recorded:
submissions register jobs, terminal status events and containerless step
results move them on, and cleanup completes them once their logs are drained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtrail.functions.ids import workflow_content_id
from jobtrail.functions.vocab import (
    DEFAULT_AUID, ERR, OK, STAGES, STARTED, STEPS, SUBMISSION_DEFAULTS, TERMINAL,
)
from jobtrail.operators.common import first_per_key, seconds_between, to_ts
from jobtrail.operators.status import current_rows

RUNNING = "running"
FAILED = "failed"


def _required(step: str, requires_copy_job, requires_upload_job) -> bool:
    if step == "copy":
        return requires_copy_job is not False
    if step == "upload":
        return requires_upload_job is not False
    return True


def required_steps(requires_copy_job=None, requires_upload_job=None) -> list[str]:
    """Steps a job runs under the site flags (a missing flag means required)."""
    return [s for s in STEPS if _required(s, requires_copy_job, requires_upload_job)]


def plan_submissions(
    submissions: DataFrame,
    requires_copy_job=None,
    requires_upload_job=None,
    default_auid: str = DEFAULT_AUID,
) -> DataFrame:
    """Validate submissions, fill defaults, attach required steps and label each row.

    ``outcome`` is ``invalid`` (no image or no entrypoint), ``registered`` for
    the first valid submission of a job id (lowest ``seq``), else
    ``already_started``. The first valid ``seq`` per job comes from a partial
    aggregate joined back, so a job submitted very often is never one task.
    """
    steps = required_steps(requires_copy_job, requires_upload_job)
    valid = F.col("image").isNotNull() & F.col("entrypoint").isNotNull()
    firsts = (
        submissions.where(valid).groupBy("job_id").agg(F.min("seq").alias("__first_seq"))
    )
    rows = submissions.join(firsts, "job_id", "left")
    outcome = (
        F.when(~valid, F.lit("invalid"))
        .when(F.col("seq") == F.col("__first_seq"), F.lit("registered"))
        .otherwise(F.lit("already_started"))
    )

    def default(col: str, value) -> F.Column:
        return F.when(valid, F.coalesce(F.col(col), value)).otherwise(F.col(col))

    empty = F.array().cast("array<string>")
    return rows.select(
        "seq",
        "ingest_ts",
        "job_id",
        outcome.alias("outcome"),
        "image",
        "entrypoint",
        default("type", F.lit(SUBMISSION_DEFAULTS["type"])).alias("type"),
        "input_dirs",
        "output_dir",
        default("args", empty).alias("args"),
        *[default(c, F.lit(SUBMISSION_DEFAULTS[c])).alias(c)
          for c in ("cpu_limit", "memory_limit", "gpu_limit", "number_of_workers")],
        default("env", empty).alias("env"),
        default("auid", F.lit(default_auid)).alias("auid"),
        F.when(valid, F.array(*[F.lit(s) for s in steps])).alias("required_steps"),
        F.when(valid, F.lit(steps[0])).alias("first_step"),
    )


def registrations(plans: DataFrame) -> DataFrame:
    """One row per registered job: its registration arrival and first step."""
    return plans.where(F.col("outcome") == "registered").select(
        "job_id",
        F.col("ingest_ts").alias("registered_at"),
        F.col("seq").alias("registered_seq"),
        "first_step",
        F.array_contains("required_steps", "upload").alias("upload_required"),
        "required_steps",
    )


def registered_jobs(submissions: DataFrame, requires_copy_job=None, requires_upload_job=None) -> DataFrame:
    """The registrations straight from submissions: the first valid one per job.

    One partial aggregate (``min_by`` on ``seq``); equal to
    ``registrations(plan_submissions(...))`` without labelling every row.
    """
    steps = required_steps(requires_copy_job, requires_upload_job)
    valid = submissions.where(F.col("image").isNotNull() & F.col("entrypoint").isNotNull())
    firsts = valid.groupBy("job_id").agg(
        F.min("seq").alias("registered_seq"), F.min_by("ingest_ts", "seq").alias("registered_at")
    )
    return firsts.select(
        "job_id",
        "registered_at",
        "registered_seq",
        F.lit(steps[0]).alias("first_step"),
        F.lit("upload" in steps).alias("upload_required"),
        F.array(*[F.lit(s) for s in steps]).alias("required_steps"),
    )


def _candidates(status: DataFrame, step_results: DataFrame) -> DataFrame:
    """Rows that can move a workflow: terminal status events and step results.

    Every other row is discarded by the workflow, so it is dropped up front.
    A step result with a non-empty error counts as an error.
    """
    from_status = status.where(F.col("status").isin(*TERMINAL)).select(
        "job_id",
        F.col("job_type").alias("step"),
        "status",
        F.lit(None).cast("string").alias("error"),
        "seq",
        "ingest_ts",
        F.lit(0).alias("origin"),
    )
    has_error = F.col("error").isNotNull() & (F.col("error") != "")
    from_results = step_results.where(has_error | F.col("status").isin(*TERMINAL)).select(
        "job_id",
        "step",
        F.when(has_error, F.lit(ERR)).otherwise(F.col("status")).alias("status"),
        F.when(has_error, F.col("error")).alias("error"),
        "seq",
        "ingest_ts",
        F.lit(1).alias("origin"),
    )
    return from_status.unionByName(from_results)


def _next_step(step: F.Column, status: F.Column, upload_required: F.Column) -> F.Column:
    ok = status == OK
    return (
        F.when(step == "copy", F.when(ok, F.lit("plugin")).otherwise(F.lit("delete")))
        .when(step == "plugin", F.when(ok & upload_required, F.lit("upload")).otherwise(F.lit("delete")))
        .when(step == "upload", F.lit("delete"))
        .when(step == "delete", F.lit("cleanup"))
    )


TRANSITION_COLUMNS = [
    "job_id", "position", "current_step", "current_step_status", "workflow_status", "error",
    "trigger_seq", "timestamp",
]


def _move(position, step, step_status, error, seq, ts) -> F.Column:
    return F.struct(
        position.cast("int").alias("position"),
        step.alias("current_step"),
        step_status.alias("current_step_status"),
        F.lit(RUNNING).alias("workflow_status"),
        error.cast("string").alias("error"),
        seq.alias("trigger_seq"),
        ts.alias("timestamp"),
    )


def workflow_transitions(regs: DataFrame, status: DataFrame, step_results: DataFrame) -> DataFrame:
    """Every recorded workflow move, numbered per job from 1.

    Registration emits ``(first step, started, running)``. Afterwards only a
    terminal row of the current step counts, in arrival order ``(ingest_ts,
    seq)``; a step result with an error first emits ``(step, ERR, running,
    error)``. Each move emits ``(next step, started, running)``.

    A job makes at most four moves, so the fold is four rounds of "first
    counting row after the previous move". Each job's frontier row carries
    its current step, the arrival position of its last move and the moves
    emitted so far (at most nine). Every round left-joins the frontier to the
    candidate rows (terminal rows only, filtered before any shuffle) on
    ``job_id`` alone -- the step match is a range condition, so Spark keeps the
    job partitioning -- and keeps the earliest match per job. After the first
    shuffle all rounds run in the same stage: the candidates' shuffle is
    reused and the frontier never moves again.
    """
    cand = _candidates(status, step_results).alias("c")
    frontier = regs.select(
        "job_id",
        F.col("first_step").alias("step"),
        F.col("registered_at").alias("after_ts"),
        F.col("registered_seq").alias("after_seq"),
        F.lit(2).alias("next_position"),
        "upload_required",
        F.lit(True).alias("active"),
        F.array(
            _move(F.lit(1), F.col("first_step"), F.lit(STARTED), F.lit(None), F.col("registered_seq"),
                  F.col("registered_at"))
        ).alias("moves"),
    )
    for _ in range(len(STEPS)):
        f = frontier.alias("f")
        later = (F.col("c.ingest_ts") > F.col("f.after_ts")) | (
            (F.col("c.ingest_ts") == F.col("f.after_ts")) & (F.col("c.seq") > F.col("f.after_seq"))
        )
        same_step = (F.col("c.step") >= F.col("f.step")) & (F.col("c.step") <= F.col("f.step"))
        cond = (F.col("c.job_id") == F.col("f.job_id")) & F.col("f.active") & same_step & later
        joined = f.join(cand, cond, "left").select(
            "f.*",
            F.col("c.status").alias("c_status"),
            F.col("c.error").alias("c_error"),
            F.col("c.seq").alias("c_seq"),
            F.col("c.ingest_ts").alias("c_ts"),
            F.col("c.origin").alias("c_origin"),
        )
        pick = first_per_key(joined, ["job_id"], [F.col("c_ts"), F.col("c_seq"), F.col("c_origin")])
        hit = F.col("c_seq").isNotNull()
        err = hit & F.col("c_error").isNotNull()
        nxt = _next_step(F.col("step"), F.col("c_status"), F.col("upload_required"))
        error_move = _move(F.col("next_position"), F.col("step"), F.lit(ERR), F.col("c_error"), F.col("c_seq"),
                           F.col("c_ts"))
        step_move = _move(F.col("next_position") + err.cast("int"), nxt, F.lit(STARTED), F.lit(None),
                          F.col("c_seq"), F.col("c_ts"))
        emitted = F.when(err, F.array(error_move, step_move)).otherwise(F.array(step_move))
        frontier = pick.select(
            "job_id",
            F.when(hit, nxt).otherwise(F.col("step")).alias("step"),
            F.when(hit, F.col("c_ts")).otherwise(F.col("after_ts")).alias("after_ts"),
            F.when(hit, F.col("c_seq")).otherwise(F.col("after_seq")).alias("after_seq"),
            (F.col("next_position") + F.when(hit, 1 + err.cast("int")).otherwise(0)).alias("next_position"),
            "upload_required",
            (hit & (nxt != "cleanup")).alias("active"),
            F.when(hit, F.concat(F.col("moves"), emitted)).otherwise(F.col("moves")).alias("moves"),
        )
    return frontier.select("job_id", F.explode("moves").alias("m")).select("job_id", "m.*").select(
        *TRANSITION_COLUMNS
    )


def step_status_columns(status: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Current status of each container step per job, one column per step."""
    current = current_rows(status) if current is None else current
    return current.groupBy("job_id").agg(
        *[F.max(F.when(F.col("job_type") == s, F.col("status"))).alias(f"{s}_status") for s in STEPS]
    )


def workflow_verdicts(
    regs: DataFrame, status: DataFrame, requires_copy_job=None, requires_upload_job=None,
    current: DataFrame | None = None,
) -> DataFrame:
    """Final verdict per registered job from the newest status of each required step.

    ``failed`` if a required step other than plugin is missing or not a
    success, or if plugin is missing or neither success nor error; otherwise
    the plugin's status.
    """
    steps = required_steps(requires_copy_job, requires_upload_job)
    joined = regs.select("job_id").join(step_status_columns(status, current), "job_id", "left")
    bad = F.lit(False)
    for s in steps:
        col = F.col(f"{s}_status")
        if s == "plugin":
            bad = bad | ~F.coalesce(col.isin(OK, ERR), F.lit(False))
        else:
            bad = bad | ~F.coalesce(col == OK, F.lit(False))
    verdict = F.when(bad, F.lit(FAILED)).otherwise(F.col("plugin_status"))
    return joined.select(
        "job_id", verdict.alias("verdict"), *[f"{s}_status" for s in STEPS]
    )


def verdict_causes(verdicts: DataFrame, requires_copy_job=None, requires_upload_job=None) -> DataFrame:
    """For jobs that did not succeed: the step that decided the verdict and its status."""
    steps = required_steps(requires_copy_job, requires_upload_job)
    failing = verdicts.where(F.col("verdict").isin(ERR, FAILED))
    cause = None
    for s in steps:
        col = F.col(f"{s}_status")
        fails = ~F.coalesce(col.isin(OK, ERR) if s == "plugin" else (col == OK), F.lit(False))
        cause = F.when(fails, F.lit(s)) if cause is None else cause.when(fails, F.lit(s))
    step = F.when(F.col("verdict") == ERR, F.lit("plugin")).otherwise(cause)
    rows = failing.withColumn("cause_step", step)
    status_of = None
    for s in STEPS:
        hit = F.col("cause_step") == s
        val = F.col(f"{s}_status")
        status_of = F.when(hit, val) if status_of is None else status_of.when(hit, val)
    return (
        rows.withColumn("cause_status", status_of)
        .groupBy("verdict", "cause_step", "cause_status")
        .agg(F.count("*").alias("jobs"))
    )


def last_transitions(transitions: DataFrame) -> DataFrame:
    """The newest transition of every job (highest position)."""
    return first_per_key(transitions, ["job_id"], [F.col("position").desc()])


def cleanup_readiness(
    transitions: DataFrame,
    status: DataFrame,
    ledger: DataFrame,
    as_of,
    flush_ttl_seconds: float = 3600.0,
    quiet_seconds: float = 10.0,
    force_after_seconds: float = 60.0,
    current: DataFrame | None = None,
) -> DataFrame:
    """Per job in cleanup: which steps still wait, and whether it is ready or forced.

    Only steps with a status row are waited on. A step is drained when its log
    was marked complete less than ``flush_ttl_seconds`` ago, or when it is
    terminal and quiet for ``quiet_seconds``. Inputs are assumed cut to rows
    that arrived by ``as_of``.
    """
    as_of_ts = to_ts(as_of)
    in_cleanup = last_transitions(transitions).where(F.col("current_step") == "cleanup").select(
        "job_id", F.col("timestamp").alias("cleanup_started")
    )
    current = current_rows(status) if current is None else current
    steps = current.select("job_id", "job_type", "status", F.col("timestamp").alias("updated_at"))
    steps = steps.join(in_cleanup.select("job_id"), "job_id", "left_semi")
    steps = steps.join(ledger.select("job_id", "job_type", "flushed_at"), ["job_id", "job_type"], "left")
    flushed = F.coalesce(seconds_between(as_of_ts, F.col("flushed_at")) < flush_ttl_seconds, F.lit(False))
    quiet = F.col("status").isin(*TERMINAL) & (seconds_between(as_of_ts, F.col("updated_at")) >= quiet_seconds)
    steps = steps.withColumn("__drained", flushed | quiet)
    per_job = steps.groupBy("job_id").agg(
        F.bool_and("__drained").alias("__all_drained"),
        F.sort_array(F.collect_list(F.when(~F.col("__drained"), F.col("job_type")))).alias("waiting_on"),
    )
    out = in_cleanup.join(per_job, "job_id", "left")
    ready = F.coalesce(F.col("__all_drained"), F.lit(True))
    forced = ~ready & (seconds_between(as_of_ts, F.col("cleanup_started")) >= force_after_seconds)
    return out.select(
        "job_id",
        "cleanup_started",
        F.coalesce(F.col("waiting_on"), F.array().cast("array<string>")).alias("waiting_on"),
        ready.alias("ready"),
        forced.alias("forced"),
    )


def workflow_state(
    regs: DataFrame, transitions: DataFrame, readiness: DataFrame, verdicts: DataFrame, as_of
) -> DataFrame:
    """Current workflow row per registered job; ready or forced jobs are completed."""
    last = last_transitions(transitions).select(
        "job_id", F.col("current_step").alias("__step"), F.col("timestamp").alias("__last_ts")
    )
    done = readiness.where(F.col("ready") | F.col("forced")).select("job_id", F.lit(True).alias("__done"))
    rows = (
        regs.select("job_id", F.col("registered_at").alias("created_at"))
        .join(last, "job_id", "left")
        .join(done, "job_id", "left")
        .join(verdicts.select("job_id", "verdict"), "job_id", "left")
    )
    completed = F.coalesce(F.col("__done"), F.lit(False)) & (F.col("__step") == "cleanup")
    return rows.select(
        "job_id",
        F.when(completed, F.lit("completed")).otherwise(F.col("__step")).alias("current_step"),
        F.when(completed, F.col("verdict")).otherwise(F.lit(RUNNING)).alias("status"),
        "created_at",
        F.when(completed, to_ts(as_of)).otherwise(F.col("__last_ts")).alias("updated_at"),
    )


def final_events(state: DataFrame, transitions: DataFrame) -> DataFrame:
    """The closing ``(completed, OK, verdict)`` event of every completed job."""
    last_pos = transitions.groupBy("job_id").agg(F.max("position").alias("__last"))
    return (
        state.where(F.col("current_step") == "completed")
        .join(last_pos, "job_id", "inner")
        .select(
            "job_id",
            (F.col("__last") + 1).alias("position"),
            F.lit("completed").alias("current_step"),
            F.lit(OK).alias("current_step_status"),
            F.col("status").alias("workflow_status"),
            F.lit(None).cast("string").alias("error"),
            F.lit(None).cast("bigint").alias("trigger_seq"),
            F.col("updated_at").alias("timestamp"),
        )
    )


EVENT_LOG_COLUMNS = [
    "event_id", "job_id", "id", "current_step", "current_step_status", "workflow_status", "error",
    "created_at",
]


def workflow_event_log(moves: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Workflow history: each move once, keyed by a time-independent content id.

    ``moves`` are transitions (plus final events) with a per-job ``position``.
    An empty error becomes null. The first row per id in position order is
    kept; ids already in ``existing`` are dropped. ``id`` numbers the kept rows
    per job in insertion order, after the job's greatest id in ``existing``.
    """
    rows = moves.withColumn("error", F.when(F.col("error") != "", F.col("error"))).withColumn(
        "event_id",
        workflow_content_id(
            F.col("job_id"), F.col("current_step"), F.col("current_step_status"),
            F.col("workflow_status"), F.col("error"),
        ),
    )
    rows = first_per_key(rows, ["event_id"], [F.col("position")])
    number = F.row_number().over(Window.partitionBy("job_id").orderBy("position"))
    if existing is not None:
        rows = rows.join(existing.select("event_id"), "event_id", "left_anti")
        rows = rows.join(existing.groupBy("job_id").agg(F.max("id").alias("__last")), "job_id", "left")
        number = number + F.coalesce("__last", F.lit(0))
    return rows.withColumn("id", number).select(
        "event_id", "job_id", "id", "current_step", "current_step_status", "workflow_status",
        "error", F.col("timestamp").alias("created_at"),
    )


def workflow_history(event_log: DataFrame, jobs: DataFrame | None = None) -> DataFrame:
    """Transitions per job in insertion order, as served to clients."""
    rows = event_log if jobs is None else event_log.join(jobs.select("job_id"), "job_id", "left_semi")
    return rows.select(
        "job_id", F.col("id").alias("position"), "event_id", "current_step", "current_step_status",
        "workflow_status", "error", F.col("created_at").alias("timestamp"),
    )


def lookup_workflows(state: DataFrame, jobs: DataFrame) -> DataFrame:
    """Step, status and times of each requested job id; unknown ids are ``not_found``."""
    wanted = jobs.select("job_id").distinct()
    found = wanted.join(state, "job_id", "left")
    known = F.col("status").isNotNull()
    return found.select(
        "job_id",
        "current_step",
        F.when(known, F.col("status")).otherwise(F.lit("not_found")).alias("status"),
        "created_at",
        "updated_at",
    )


def step_progress(state: DataFrame) -> DataFrame:
    """Six rows per job, one per stage: done, active, error or pending."""
    stages = F.array(*[F.lit(s) for s in STAGES])
    rows = state.select("job_id", "current_step", "status", F.posexplode(stages).alias("__i", "stage"))
    current = F.array_position(stages, F.col("current_step")) - 1
    here = F.when(F.col("status").isin(ERR, FAILED), F.lit("error")).when(
        F.col("current_step") == "completed", F.lit("done")
    ).otherwise(F.lit("active"))
    state_col = (
        F.when(F.col("__i") < current, F.lit("done"))
        .when(F.col("__i") == current, here)
        .otherwise(F.lit("pending"))
    )
    return rows.select(
        "job_id", (F.col("__i") + 1).cast("int").alias("position"), "stage", state_col.alias("state")
    )


def stage_funnel(spark, transitions: DataFrame, state: DataFrame) -> DataFrame:
    """Jobs reaching each stage; always six rows."""
    reached = transitions.select("job_id", F.col("current_step").alias("stage")).unionByName(
        state.where(F.col("current_step") == "completed").select(
            "job_id", F.col("current_step").alias("stage")
        )
    )
    counts = reached.groupBy("stage").agg(F.countDistinct("job_id").alias("jobs"))
    dims = spark.createDataFrame(
        [(i + 1, s) for i, s in enumerate(STAGES)], "position int, stage string"
    )
    return dims.join(counts, "stage", "left").select(
        "position", "stage", F.coalesce(F.col("jobs"), F.lit(0)).cast("bigint").alias("jobs")
    )


def daily_summary(regs: DataFrame, state: DataFrame) -> DataFrame:
    """Per registration day: registered jobs and how they stand."""
    rows = regs.select("job_id", F.to_date("registered_at").alias("day")).join(
        state.select("job_id", "current_step", "status"), "job_id", "left"
    )
    completed = F.col("current_step") == "completed"

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return rows.groupBy("day").agg(
        F.count("*").alias("registered"),
        count_if(completed & (F.col("status") == OK)).alias("succeeded"),
        count_if(completed & (F.col("status") == ERR)).alias("errored"),
        count_if(completed & (F.col("status") == FAILED)).alias("failed"),
        count_if(~F.coalesce(completed, F.lit(False))).alias("running"),
    )
