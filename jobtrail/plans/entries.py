"""Broker-entry queries: reading shards, decoding, quarantine, triage, backlog, retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobtrail.operators import maintenance as mt
from jobtrail.sources import entries as en
from jobtrail.sources.tables import Tables

DEFAULT_TRIAGE_AS_OF = "2026-03-30T00:00:00Z"


def read_stream_after(spark: SparkSession, data_dir: str, kind: str = "status", after_seq=None) -> DataFrame:
    """Entries of every shard of one stream kind after an arrival position."""
    return en.read_stream_after(Tables(spark, data_dir).stream_entries, kind, after_seq)


def decode_status_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed status records from the status streams, with reasons for bad payloads."""
    return en.decode_entries(Tables(spark, data_dir).stream_entries, "status")


def decode_log_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed log records from the log streams, with reasons for bad payloads."""
    return en.decode_entries(Tables(spark, data_dir).stream_entries, "logs")


def decode_workflow_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed workflow records from the workflow streams, with reasons for bad payloads."""
    return en.decode_entries(Tables(spark, data_dir).stream_entries, "workflow")


def quarantine_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead letters of the status and log streams: raw bytes, reason, origin."""
    _, dead = en.quarantine(Tables(spark, data_dir).stream_entries)
    return dead


def triage_failed_deliveries(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_TRIAGE_AS_OF, min_idle_seconds: float = 30.0,
    max_attempts: int = 5,
) -> DataFrame:
    """Failed entries labelled wait, retry or dead."""
    return mt.triage_failures(Tables(spark, data_dir).delivery_attempts, as_of, min_idle_seconds, max_attempts)


def stream_backlog_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored, pending and dead entries per pipeline and shard."""
    t = Tables(spark, data_dir)
    return mt.backlog_report(spark, t.stream_entries, t.delivery_attempts)


def retain_newest_entries(spark: SparkSession, data_dir: str, limits: dict | None = None) -> DataFrame:
    """Every stream shard trimmed to its newest entries by the pipeline limits."""
    return mt.retain_newest(Tables(spark, data_dir).stream_entries, limits)
