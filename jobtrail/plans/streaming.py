"""Streaming queries run over the tables as landing locations.

Each function streams the tables (a folder of files, or one file), runs the
streaming job until everything available is processed, and returns the
resulting table. Output and checkpoints go to a fresh folder below
``spark.checkpoint.dir``; running the same job again on the same folders
resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobtrail.session import new_run_dir
from jobtrail.sources.tables import Tables, table_path
from jobtrail.streaming import jobs
from jobtrail.streaming.common import read_batches, stream_table


def _src(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_table(spark, table_path(data_dir, name), name)


def streaming_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """job_status kept current from the live status stream."""
    run = new_run_dir(spark, "status_upsert")
    jobs.status_upsert(_src(spark, data_dir, "status_events"), run, f"{run}/_checkpoint").awaitTermination()
    jobs.status_confirmations(
        _src(spark, data_dir, "status_events"), run, f"{run}/_checkpoint_confirm"
    ).awaitTermination()
    return jobs.status_table(spark, run)


def streaming_log_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live log lines stored by day, with the flush ledger written after them."""
    run = new_run_dir(spark, "log_store")
    jobs.log_store(
        _src(spark, data_dir, "log_events"), _src(spark, data_dir, "step_results"), run, f"{run}/_checkpoint"
    ).awaitTermination()
    return jobs.stored_lines_table(spark, run)


def streaming_status_dedup(spark: SparkSession, data_dir: str, horizon_seconds: int = 3600) -> DataFrame:
    """Redelivered status events dropped on the live stream within a time horizon."""
    run = new_run_dir(spark, "status_dedup")
    jobs.status_dedup(_src(spark, data_dir, "status_events"), run, f"{run}/_checkpoint", horizon_seconds).awaitTermination()
    return jobs.deduped_status_table(spark, run)


def streaming_docker_forwarding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Docker forwarder run continuously; snapshots read as a static table."""
    run = new_run_dir(spark, "docker_forwarding")
    snapshots = Tables(spark, data_dir).docker_snapshots
    jobs.docker_forwarding(_src(spark, data_dir, "docker_events"), snapshots, run, f"{run}/_checkpoint").awaitTermination()
    return jobs.docker_status_table(spark, run)


def streaming_log_forwarding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log forwarder run continuously with per-source read state."""
    run = new_run_dir(spark, "log_forwarding")
    jobs.log_forwarding(_src(spark, data_dir, "log_chunks"), run, f"{run}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/rows")


def streaming_k8s_forwarding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kubernetes forwarder run continuously; late rows correct what was published."""
    run = new_run_dir(spark, "k8s_forwarding")
    jobs.k8s_forwarding(
        _src(spark, data_dir, "k8s_jobs"), _src(spark, data_dir, "k8s_pods"), run, f"{run}/_checkpoint"
    ).awaitTermination()
    return jobs.k8s_status_table(spark, run)


def streaming_pod_failure_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kubernetes Job and Pod watch run continuously with the history of every job."""
    run = new_run_dir(spark, "pod_failure_watch")
    jobs.pod_failure_watch(
        _src(spark, data_dir, "k8s_jobs"), _src(spark, data_dir, "k8s_pods"), run, f"{run}/_checkpoint"
    ).awaitTermination()
    return jobs.pod_failure_table(spark, run)


def streaming_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live broker entries decoded; dead letters written with the good entries."""
    run = new_run_dir(spark, "quarantine")
    jobs.quarantine(_src(spark, data_dir, "stream_entries"), run, f"{run}/_checkpoint").awaitTermination()
    return read_batches(spark, f"{run}/dead").select("origin_id", "origin_stream", "data", "reason", "ts")


def streaming_live_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live status and log events delivered to subscribers continuously."""
    run = new_run_dir(spark, "live_fanout")
    subs = Tables(spark, data_dir).subscriptions
    jobs.live_fanout(
        _src(spark, data_dir, "status_events"), _src(spark, data_dir, "log_events"), subs, run, f"{run}/_checkpoint"
    ).awaitTermination()
    return spark.read.parquet(f"{run}/rows").select("subscriber_id", "kind", "seq", "job_id", "event_id")


def streaming_workflow_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workflows advanced live from submissions, statuses, step results and log ends."""
    run = new_run_dir(spark, "workflow_tracker")
    jobs.workflow_tracker(
        _src(spark, data_dir, "submissions"), _src(spark, data_dir, "status_events"),
        _src(spark, data_dir, "step_results"), _src(spark, data_dir, "log_events"), run, f"{run}/_checkpoint",
    ).awaitTermination()
    return jobs.workflow_moves(spark, run)
