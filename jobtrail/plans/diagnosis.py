"""Queries that explain failures and usage over a folder of telemetry tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobtrail.operators import diagnosis as dg
from jobtrail.operators.docker import docker_status_forwarding, reconcile_snapshots
from jobtrail.operators.kubernetes import k8s_status_forwarding
from jobtrail.operators.workflow import required_steps
from jobtrail.plans.workflow import workflow_verdicts
from jobtrail.sources.tables import Tables


def failed_job_diagnosis(spark: SparkSession, data_dir: str, requires_copy_job=None, requires_upload_job=None) -> DataFrame:
    """Why every unsuccessful job failed: its first bad step, exit code and last logged error."""
    t = Tables(spark, data_dir)
    flags = (requires_copy_job, requires_upload_job)
    return dg.diagnose_failures(
        workflow_verdicts(spark, data_dir, *flags), required_steps(*flags), t.status_events, t.step_results, t.log_events)


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors that differ only in numbers, with the events and jobs they hit."""
    return dg.error_signatures(Tables(spark, data_dir).log_events)


def runtime_status_audit(spark: SparkSession, data_dir: str, namespace: str = "default") -> DataFrame:
    """Steps whose stored status disagrees with what Docker or Kubernetes last reported."""
    t = Tables(spark, data_dir)
    reports = [
        docker_status_forwarding(t.docker_events, t.docker_snapshots),
        reconcile_snapshots(t.docker_snapshots),
        k8s_status_forwarding(t.k8s_jobs, t.k8s_pods, namespace),
    ]
    return dg.audit_statuses(reports, t.status_events)


def compute_usage_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """CPU, memory and GPU hours that each user's jobs reserved per day."""
    t = Tables(spark, data_dir)
    return dg.compute_usage(t.submissions, t.status_events)
