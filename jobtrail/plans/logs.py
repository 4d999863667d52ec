"""Log queries over a folder of telemetry tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.operators import logs as lg
from jobtrail.operators.common import ids_frame
from jobtrail.sources.tables import Tables

DEFAULT_EXPIRE_AS_OF = "2026-06-15T00:00:00Z"
# Default searches: words and a phrase that operators look for in failing steps.
DEFAULT_TERMS = ("error", "request")
DEFAULT_PHRASE = "header request"


def log_forwarding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw output reads turned into log events, with end-of-stream markers."""
    return lg.forward_logs(Tables(spark, data_dir).log_chunks)


def log_store_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored lines with their day partition value (no dedup)."""
    rows = lg.stored_lines(Tables(spark, data_dir).log_events)
    return rows.select(
        "seq", "ingest_ts", "event_id", "job_id", "job_type", "container_name", "line", "stream",
        "timestamp", F.to_date("timestamp").alias("day"),
    )


def flush_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per step, the time its log became complete."""
    t = Tables(spark, data_dir)
    return lg.flush_ledger(t.log_events, t.step_results)


def dedup_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """First arrival of every log event id (opt-in log dedup)."""
    return lg.dedup_logs(Tables(spark, data_dir).log_events).select(
        "seq", "event_id", "job_id", "job_type", "container_name", "line", "stream", "eos", "timestamp"
    )


def fingerprint_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log event with its id, minted from content where it was empty."""
    return lg.with_log_ids(Tables(spark, data_dir).log_events).select("seq", "event_id", "minted")


def classify_log_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity label of every stored line."""
    return lg.classify(Tables(spark, data_dir).log_events).select("seq", "job_id", "severity")


def log_page(spark: SparkSession, data_dir: str, limit: int = 1000, offset: int = 0, jobs=None) -> DataFrame:
    """One page of every job's log from the newest line, oldest first, with totals."""
    wanted = None if jobs is None else ids_frame(spark, jobs)
    return lg.log_page(Tables(spark, data_dir).log_events, limit, offset, wanted)


def search_log_terms(spark: SparkSession, data_dir: str, terms=DEFAULT_TERMS, **filters) -> DataFrame:
    """Stored lines containing every search word, with optional exact filters."""
    return lg.search_terms(Tables(spark, data_dir).log_events, list(terms), **filters)


def search_log_phrase(spark: SparkSession, data_dir: str, phrase: str = DEFAULT_PHRASE, job_id=None) -> DataFrame:
    """Stored lines containing the phrase as consecutive tokens."""
    return lg.search_phrase(Tables(spark, data_dir).log_events, phrase, job_id)


def expire_logs(spark: SparkSession, data_dir: str, as_of=DEFAULT_EXPIRE_AS_OF, days: int = 90) -> DataFrame:
    """Stored lines still within the retention period."""
    rows = lg.expire_logs(Tables(spark, data_dir).log_events, as_of, days)
    return rows.select("seq", "job_id", "job_type", "container_name", "line", "timestamp")


def log_volume_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, bytes and time span of every step's log."""
    return lg.volume_by_step(Tables(spark, data_dir).log_events)


def top_noisy_jobs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k jobs with the most stored lines."""
    return lg.top_noisy_jobs(Tables(spark, data_dir).log_events, k)


def severity_counts_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error and warning line counts per step."""
    return lg.severity_counts(Tables(spark, data_dir).log_events)


def log_gaps(spark: SparkSession, data_dir: str, threshold_seconds: int = 300) -> DataFrame:
    """Steps whose log fell silent for longer than the threshold, a sign of a stalled container."""
    return lg.log_gaps(Tables(spark, data_dir).log_events, threshold_seconds)
