"""Runtime queries: Docker and Kubernetes captures turned into status events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.functions.vocab import DOCKER_ROLE_LABEL, ROLE_VALUE
from jobtrail.operators import docker as dk
from jobtrail.operators import kubernetes as k8s
from jobtrail.sources.tables import Tables


def select_managed_docker_events(
    spark: SparkSession, data_dir: str, label: str = DOCKER_ROLE_LABEL, value: str = ROLE_VALUE
) -> DataFrame:
    """Lifecycle events of managed job containers (copies stored twice stay twice)."""
    rows = dk.select_managed(Tables(spark, data_dir).docker_events, label, value)
    return rows.select(
        "seq",
        F.col("Action").alias("action"),
        F.col("Actor.ID").alias("container_id"),
        F.try_element_at(F.col("Actor.Attributes"), F.lit("name")).alias("name"),
    )


def docker_status_forwarding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated status events of managed containers, vanished containers included."""
    t = Tables(spark, data_dir)
    return dk.docker_status_forwarding(t.docker_events, t.docker_snapshots)


def docker_snapshot_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot statuses that differ from the container's previous snapshot."""
    return dk.reconcile_snapshots(Tables(spark, data_dir).docker_snapshots)


def k8s_job_statuses(spark: SparkSession, data_dir: str, namespace: str = "default") -> DataFrame:
    """Managed Kubernetes Job watch events as status events."""
    rows = k8s.job_rows(Tables(spark, data_dir).k8s_jobs, namespace)
    return rows.select(
        "seq", "type", "job_name", "job_id", "job_type", "status", "image", "cmd", "timestamp", "source"
    )


def pod_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pods stuck on image or config errors, reported against their Job's step."""
    return k8s.pod_failures(Tables(spark, data_dir).k8s_pods)


def attach_exit_codes(spark: SparkSession, data_dir: str, namespace: str = "default") -> DataFrame:
    """Exit codes of terminal Job statuses, from the pods labelled with the Job's name."""
    t = Tables(spark, data_dir)
    rows = k8s.attach_exit_codes(k8s.job_rows(t.k8s_jobs, namespace), t.k8s_pods)
    return rows.select("seq", "job_name", "status", "exit_code")


def status_changes(spark: SparkSession, data_dir: str, namespace: str = "default") -> DataFrame:
    """Job statuses emitted only when they change per Job name."""
    rows = k8s.job_rows(Tables(spark, data_dir).k8s_jobs, namespace, include_deleted=True)
    return k8s.status_changes(rows).select(
        "seq", "job_name", "job_id", "job_type", "status", "previous_status", "image", "cmd", "timestamp"
    )


def merge_pod_failures(spark: SparkSession, data_dir: str, namespace: str = "default") -> DataFrame:
    """Job change stream with at most one pod failure per Job lifetime."""
    t = Tables(spark, data_dir)
    jobs = k8s.job_rows(t.k8s_jobs, namespace, include_deleted=True)
    merged = k8s.merge_pod_failures(jobs, k8s.pod_failures(t.k8s_pods))
    return merged.drop("image", "cmd")


def k8s_status_forwarding(spark: SparkSession, data_dir: str, namespace: str = "default") -> DataFrame:
    """The Kubernetes forwarder: change-detected Job statuses with exit codes, one pod
    failure per Job lifetime, as deduplicated status events with content ids."""
    t = Tables(spark, data_dir)
    return k8s.k8s_status_forwarding(t.k8s_jobs, t.k8s_pods, namespace)


def loggable_pods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pod events whose output can be read, and their log name."""
    return k8s.loggable_pods(Tables(spark, data_dir).k8s_pods)


def image_pull_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pod failures per image and reason: distinct Jobs and pods, first and last seen."""
    t = Tables(spark, data_dir)
    fails = k8s.pod_failures(t.k8s_pods).select(
        "image", F.substring_index(F.col("message"), ": ", 1).alias("reason"),
        "job_name", "pod_name", F.col("timestamp").alias("seen"),
    )
    return fails.groupBy("image", "reason").agg(
        F.countDistinct("job_name").alias("jobs"),
        F.countDistinct("pod_name").alias("pods"),
        F.min("seen").alias("first_seen"),
        F.max("seen").alias("last_seen"),
    )
