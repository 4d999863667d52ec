"""Streaming plumbing: sources with explicit schemas, state store, idempotent batch sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobtrail.sources.commits import publish
from jobtrail.sources.tables import SCHEMAS

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keyed state lives in RocksDB (spills to disk, checkpointed incrementally)."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landing location of Parquet files as a stream with the table's schema.

    ``path`` may be a folder of files or a single file (a table stored as one
    file is matched by a one-file glob, since a file source watches folders).
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = path.rstrip("/")
    if source.endswith(".parquet"):
        source = source[:-1] + "[t]"
    return reader.parquet(source)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> bool:
    """Write one micro-batch to ``<path>/batch_id=<n>``, once; a batch replayed after its publication is skipped."""
    return publish(df, path, f"batch_id={batch_id}", partition_by)


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All committed batches of a sink written by ``write_batch`` (batch column dropped)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema + ", batch_id BIGINT")
    return reader.parquet(path).drop("batch_id")


def run_available(query_writer, checkpoint: str):
    """Start a query that processes everything available, then stops; wait for it."""
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
