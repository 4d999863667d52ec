"""Workflow queries over a folder of telemetry tables.

Each function takes ``(spark, data_dir)`` plus keyword parameters and returns a
DataFrame. Site flags ``requires_copy_job`` / ``requires_upload_job`` default
to None, which means the step is required. Queries that depend on time take
``as_of`` and only see rows that had arrived by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.operators import workflow as wf
from jobtrail.operators.common import as_of_filter, ids_frame, only_ids
from jobtrail.operators.logs import flush_ledger
from jobtrail.operators.status import current_rows
from jobtrail.session import materialize
from jobtrail.sources.commits import append_run, has_run, read_runs, run_folder
from jobtrail.sources.sinks import append_registrations, append_workflow_history
from jobtrail.sources.tables import Tables

DEFAULT_AS_OF = "2026-03-29T00:00:00Z"


class WorkflowRun:
    """The workflow tables of one folder as of one moment, built lazily and shared.

    With ``jobs``, only rows of those job ids are read.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        as_of=DEFAULT_AS_OF,
        requires_copy_job=None,
        requires_upload_job=None,
        default_auid: str = wf.DEFAULT_AUID,
        jobs=None,
    ):
        t = Tables(spark, data_dir)
        self.spark = spark
        self.as_of = as_of
        self.flags = (requires_copy_job, requires_upload_job)
        self.submissions = only_ids(as_of_filter(t.submissions, as_of), jobs)
        self.status = only_ids(as_of_filter(t.status_events, as_of), jobs)
        self.step_results = only_ids(as_of_filter(t.step_results, as_of), jobs)
        self.logs = only_ids(as_of_filter(t.log_events, as_of), jobs)
        self.default_auid = default_auid

        self._transitions = None
        self._current = None
        self._regs = None

    def plans(self) -> DataFrame:
        return wf.plan_submissions(self.submissions, *self.flags, default_auid=self.default_auid)

    def registrations(self) -> DataFrame:
        if self._regs is None:
            self._regs = wf.registered_jobs(self.submissions, *self.flags)
        return self._regs

    def current(self) -> DataFrame:
        """Current status row of every step, written once and shared by its readers."""
        if self._current is None:
            self._current = materialize(current_rows(self.status), "current_status")
        return self._current

    def transitions(self, shared: bool = True) -> DataFrame:
        """The fold's moves; with ``shared`` written once to the shared folder.

        Cleanup readiness, state, final events and the history all read the
        moves, so the fold runs once per run instead of once per reader.
        """
        if not shared:
            return wf.workflow_transitions(self.registrations(), self.status, self.step_results)
        if self._transitions is None:
            self._transitions = materialize(
                wf.workflow_transitions(self.registrations(), self.status, self.step_results),
                "workflow_transitions",
            )
        return self._transitions

    def verdicts(self, shared: bool = False) -> DataFrame:
        current = self.current() if shared else None
        return wf.workflow_verdicts(self.registrations(), self.status, *self.flags, current=current)

    def ledger(self) -> DataFrame:
        return flush_ledger(self.logs, self.step_results)

    def readiness(self, shared: bool = True) -> DataFrame:
        """Cleanup readiness; ``shared=False`` when it is the only reader of the moves."""
        current = self.current() if shared else None
        return wf.cleanup_readiness(
            self.transitions(shared), self.status, self.ledger(), self.as_of, current=current
        )

    def state(self) -> DataFrame:
        return wf.workflow_state(
            self.registrations(), self.transitions(), self.readiness(), self.verdicts(shared=True), self.as_of
        )

    def event_log(self, existing: DataFrame | None = None) -> DataFrame:
        moves = self.transitions()
        moves = moves.unionByName(wf.final_events(self.state(), moves))
        return wf.workflow_event_log(moves, existing)


def submission_intake(
    spark: SparkSession, data_dir: str, requires_copy_job=None, requires_upload_job=None,
    default_auid: str = wf.DEFAULT_AUID,
) -> DataFrame:
    """Every submission validated, defaulted and labelled registered / already_started / invalid."""
    run = WorkflowRun(spark, data_dir, None, requires_copy_job, requires_upload_job, default_auid)
    return run.plans().drop("ingest_ts", "input_dirs", "output_dir")


def workflow_verdicts(spark: SparkSession, data_dir: str, requires_copy_job=None, requires_upload_job=None) -> DataFrame:
    """Final verdict of every registered job, with the current status of each step."""
    return WorkflowRun(spark, data_dir, None, requires_copy_job, requires_upload_job).verdicts()


def verdict_counts(spark: SparkSession, data_dir: str, requires_copy_job=None, requires_upload_job=None) -> DataFrame:
    """How did every job end: registered jobs counted by verdict."""
    verdicts = workflow_verdicts(spark, data_dir, requires_copy_job, requires_upload_job)
    return verdicts.groupBy("verdict").agg(F.count("*").alias("jobs"))


def verdict_causes(spark: SparkSession, data_dir: str, requires_copy_job=None, requires_upload_job=None) -> DataFrame:
    """Jobs that did not succeed, grouped by verdict, deciding step and its status."""
    verdicts = workflow_verdicts(spark, data_dir, requires_copy_job, requires_upload_job)
    return wf.verdict_causes(verdicts, requires_copy_job, requires_upload_job)


def workflow_transitions(spark: SparkSession, data_dir: str, requires_copy_job=None, requires_upload_job=None) -> DataFrame:
    """Every job's recorded path through its steps, numbered per job."""
    return WorkflowRun(spark, data_dir, None, requires_copy_job, requires_upload_job).transitions(shared=False)


def cleanup_readiness(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, **flags) -> DataFrame:
    """For each job in cleanup at ``as_of``: steps still waited on, ready, forced."""
    return WorkflowRun(spark, data_dir, as_of, **flags).readiness(shared=False)


def workflow_state(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, **flags) -> DataFrame:
    """Current workflow row of every registered job at ``as_of``."""
    return WorkflowRun(spark, data_dir, as_of, **flags).state()


def workflow_event_log(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, existing=None, **flags) -> DataFrame:
    """Workflow history with time-independent ids, final events included."""
    return WorkflowRun(spark, data_dir, as_of, **flags).event_log(existing)


def workflow_history(spark: SparkSession, data_dir: str, jobs=None, as_of=DEFAULT_AS_OF, **flags) -> DataFrame:
    """Each job's workflow history in insertion order."""
    run = WorkflowRun(spark, data_dir, as_of, jobs=jobs, **flags)
    wanted = None if jobs is None else ids_frame(spark, jobs)
    return wf.workflow_history(run.event_log(), wanted)


def lookup_workflows(spark: SparkSession, data_dir: str, jobs=None, as_of=DEFAULT_AS_OF, **flags) -> DataFrame:
    """Step, status and times per requested job id; unknown ids are not_found.

    Without ``jobs``, every job id seen in submissions or status events is looked
    up exactly as written (so ids with stray blanks come back not_found).
    """
    run = WorkflowRun(spark, data_dir, as_of, jobs=jobs, **flags)
    if jobs is None:
        t = Tables(spark, data_dir)
        wanted = t.submissions.select("job_id").unionByName(t.status_events.select("job_id"))
    else:
        wanted = ids_frame(spark, jobs)
    return wf.lookup_workflows(run.state(), wanted)


def step_progress(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, **flags) -> DataFrame:
    """Six progress rows per job: done, active, error or pending."""
    return wf.step_progress(WorkflowRun(spark, data_dir, as_of, **flags).state())


def stage_funnel(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, **flags) -> DataFrame:
    """Registered jobs reaching each stage, copy to completed."""
    transitions = WorkflowRun(spark, data_dir, None, **flags).transitions(shared=False)
    state = WorkflowRun(spark, data_dir, as_of, **flags).state()
    return wf.stage_funnel(spark, transitions, state)


def daily_workflow_summary(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, **flags) -> DataFrame:
    """Per registration day: registered jobs, completed by verdict, still running."""
    regs = WorkflowRun(spark, data_dir, None, **flags).registrations()
    state = WorkflowRun(spark, data_dir, as_of, **flags).state()
    return wf.daily_summary(regs, state)


def workflow_orchestration(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, **flags) -> DataFrame:
    """The whole workflow rebuild in one table: every job's state with its path.

    One row per registered job: current step and status (completed with a
    verdict once cleanup is done), registration time, number of history
    events, and the ordered list of steps it went through.
    """
    run = WorkflowRun(spark, data_dir, as_of, **flags)
    log = run.event_log()
    paths = log.groupBy("job_id").agg(
        F.count("*").alias("events"),
        F.transform(
            F.array_sort(F.collect_list(F.struct("id", "current_step", "current_step_status"))),
            lambda e: F.concat(e["current_step"], F.lit(":"), e["current_step_status"]),
        ).alias("path"),
    )
    return run.state().join(paths, "job_id", "left")


def publish_workflow(
    spark: SparkSession, data_dir: str, out_dir: str, run_id: str, as_of=DEFAULT_AS_OF, **flags
) -> dict[str, str]:
    """Write the outputs of a workflow run below ``out_dir``; returns their paths.

    * ``state``: the workflow table as of ``as_of`` (a version for each run, one row per job);
    * ``ledger``: the flush ledger without the rows of jobs that completed, whose flags are spent;
    * ``registrations``: every job once, as first registered by any run;
    * ``history``: the workflow events of all runs, each id once, numbered on per job.

    A run that failed is repeated under the same ``run_id`` and completes what is missing.
    """
    run = WorkflowRun(spark, data_dir, as_of, **flags)
    tables = {k: f"{out_dir.rstrip('/')}/{k}" for k in ("state", "ledger", "registrations", "history")}
    versions = {k: f"{tables[k]}/{run_folder(run_id)}" for k in ("state", "ledger")}
    append_registrations(run.plans(), tables["registrations"], run_id)
    append_run(run.state(), tables["state"], run_id)
    completed = spark.read.parquet(versions["state"]).where(F.col("current_step") == "completed").select("job_id")
    append_run(run.ledger().join(completed, "job_id", "left_anti"), tables["ledger"], run_id)
    if not has_run(spark, tables["history"], run_id):
        append_workflow_history(run.event_log(read_runs(spark, tables["history"])), tables["history"], run_id)
    return tables | versions
