"""Explicit schemas of the telemetry tables and a reader that never infers.

Every stream table carries ``seq`` (arrival order, increasing per job) and
``ingest_ts`` (arrival time). Event time and arrival time differ, so operators
that follow arrival order sort by ``seq`` and operators that rank by event time
use the event's own timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_CONTAINER_STATUS = (
    "STRUCT<name: STRING, image: STRING, state: STRUCT<"
    "running: STRUCT<started_at: TIMESTAMP>, "
    "terminated: STRUCT<exit_code: INT>, "
    "waiting: STRUCT<reason: STRING, message: STRING>>>"
)

SCHEMAS: dict[str, str] = {
    "docker_events": (
        "seq BIGINT, ingest_ts TIMESTAMP, Type STRING, Action STRING, timeNano BIGINT, "
        "Actor STRUCT<ID: STRING, Attributes: MAP<STRING, STRING>>"
    ),
    "docker_snapshots": (
        "seq BIGINT, ingest_ts TIMESTAMP, Id STRING, Name STRING, "
        "Config STRUCT<Labels: MAP<STRING, STRING>, Cmd: ARRAY<STRING>, Image: STRING>, "
        "State STRUCT<Status: STRING, Running: BOOLEAN, Paused: BOOLEAN, OOMKilled: BOOLEAN, "
        "Dead: BOOLEAN, ExitCode: INT, StartedAt: STRING, FinishedAt: STRING>"
    ),
    "k8s_jobs": (
        "seq BIGINT, ingest_ts TIMESTAMP, type STRING, "
        "metadata STRUCT<name: STRING, namespace: STRING, labels: MAP<STRING, STRING>, "
        "creation_timestamp: TIMESTAMP>, "
        "spec STRUCT<template: STRUCT<metadata: STRUCT<labels: MAP<STRING, STRING>>, "
        "spec: STRUCT<containers: ARRAY<STRUCT<image: STRING, command: ARRAY<STRING>>>>>>, "
        "status STRUCT<conditions: ARRAY<STRUCT<type: STRING, status: STRING>>, active: INT, "
        "succeeded: INT, failed: INT, start_time: TIMESTAMP, completion_time: TIMESTAMP>"
    ),
    "k8s_pods": (
        "seq BIGINT, ingest_ts TIMESTAMP, type STRING, "
        "metadata STRUCT<name: STRING, namespace: STRING, labels: MAP<STRING, STRING>, "
        "owner_references: ARRAY<STRUCT<kind: STRING, name: STRING>>>, "
        f"status STRUCT<container_statuses: ARRAY<{_CONTAINER_STATUS}>, "
        f"init_container_statuses: ARRAY<{_CONTAINER_STATUS}>>"
    ),
    "log_events": (
        "seq BIGINT, ingest_ts TIMESTAMP, event_id STRING, job_id STRING, job_type STRING, "
        "container_name STRING, line STRING, stream STRING, eos BOOLEAN, timestamp TIMESTAMP"
    ),
    "log_chunks": (
        "seq BIGINT, ingest_ts TIMESTAMP, source_id STRING, name STRING, "
        "labels MAP<STRING, STRING>, read_id INT, chunk BINARY, outcome STRING"
    ),
    "status_events": (
        "seq BIGINT, ingest_ts TIMESTAMP, event_id STRING, job_id STRING, job_type STRING, "
        "status STRING, previous_status STRING, image STRING, cmd STRING, message STRING, "
        "exit_code INT, timestamp TIMESTAMP, source STRING"
    ),
    "stream_entries": (
        "seq BIGINT, ingest_ts TIMESTAMP, stream STRING, entry_id STRING, data BINARY"
    ),
    "delivery_attempts": (
        "origin_stream STRING, origin_id STRING, data BINARY, attempted_at TIMESTAMP"
    ),
    "submissions": (
        "seq BIGINT, ingest_ts TIMESTAMP, job_id STRING, image STRING, "
        "entrypoint ARRAY<STRING>, type STRING, input_dirs STRING, output_dir STRING, "
        "args ARRAY<STRING>, cpu_limit INT, memory_limit INT, gpu_limit INT, "
        "number_of_workers INT, env ARRAY<STRING>, auid STRING"
    ),
    "step_results": (
        "seq BIGINT, ingest_ts TIMESTAMP, job_id STRING, step STRING, status STRING, "
        "error STRING"
    ),
    "subscriptions": (
        "subscriber_id STRING, job_id STRING, kinds ARRAY<STRING>, "
        "opened_at TIMESTAMP, closed_at TIMESTAMP"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one telemetry table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, d).status_events``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
