"""Event streams that correct themselves when rows arrive late or out of order.

Some events depend on rows of several sources that arrive in any order: a pod's exit
code after its Job's end, or a change of status older than one already reported. So
the few rows of every job are kept in the state store. When new ones arrive, the job's
events are worked out with them and without them, and the difference is published: new
events, events with other values, and events withdrawn.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from jobtrail.functions.ids import shard_of
from jobtrail.functions.vocab import NUM_SHARDS
from jobtrail.operators.common import first_per_key
from jobtrail.sources.sinks import WIRE_TIMESTAMP, decode_events
from jobtrail.streaming.common import use_rocksdb_state

KEEP_DAYS = 30

#: Turns the rows of a job into its events, by their ids.
Fold = Callable[[list[dict]], dict[tuple, dict]]


class JobHistory(StatefulProcessor):
    """Keeps the rows of a job and gives out how its events change whenever new ones arrive.

    Equal rows count once. A job is forgotten when the watermark passes its newest row.
    """

    def __init__(self, fold: Fold):
        self.fold = fold

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.kept = handle.getValueState("rows", StructType([StructField("rows", ArrayType(StringType())), StructField("newest", LongType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        known, newest = self.kept.get() if self.kept.exists() else ([], 0)
        arrived, known = pd.concat(list(rows)), list(known)
        new = sorted(set(arrived["row"]) - set(known))
        if not new:
            return
        newest = max(newest, int(arrived["ingest_ts"].max().value // 1_000_000))
        self.kept.update((known + new, newest))
        self.handle.registerTimer(newest)
        before, after = (self.fold([json.loads(row) for row in texts]) for texts in (known, known + new))
        changes = [event | {"withdrawn": False} for ids, event in after.items() if event != before.get(ids)]
        changes += [event | {"withdrawn": True} for ids, event in before.items() if ids not in after]
        if changes:
            # The number of rows kept grows with every revision, so it tells which is newer.
            texts = [json.dumps(event | {"revision": len(known + new)}) for event in changes]
            yield pd.DataFrame({"job_id": key[0], "seq": [event["seq"] for event in changes], "data": texts})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        if self.kept.exists() and self.kept.get()[1] <= expiredTimerInfo.getExpiryTimeInMs():
            self.kept.clear()
        return iter([])

    def close(self) -> None:
        pass


def as_history_rows(rows: DataFrame, job_id: Column, keep_days: int = KEEP_DAYS) -> DataFrame:
    """Rows (job_id, ingest_ts, row) of one source as the state store keeps them; timestamps are in the published form.

    Rows count if they arrive within ``keep_days`` of the newest one of the source that lags most.
    """
    row = F.to_json(F.struct(*rows.columns), {"timestampFormat": WIRE_TIMESTAMP})
    return rows.select(job_id.alias("job_id"), "ingest_ts", row.alias("row")).withWatermark("ingest_ts", f"{keep_days} days")


def revised_events(
    rows: DataFrame, fold: Fold, out_dir: str, kind: str = "status", num_shards: int = NUM_SHARDS,
):
    """A stream writer that publishes what ``fold`` makes of each job's rows, and every later correction.

    Events go to ``out_dir``, encoded and dealt to shards by job. One whose ``withdrawn`` is true
    takes back the earlier one of the same ids; else the greatest ``revision`` holds. ``rows`` is a
    union of ``as_history_rows``; jobs that no source can add to any more leave the state.
    """
    use_rocksdb_state(rows.sparkSession)
    events = rows.groupBy("job_id").transformWithStateInPandas(
        JobHistory(fold), outputStructType="job_id string, seq bigint, data string", outputMode="Append", timeMode="EventTime")
    shard = shard_of(F.col("job_id"), num_shards)
    encoded = events.select(
        "seq", F.concat(F.lit(f"{kind}:"), shard.cast("string")).alias("stream"), F.col("data").cast("binary").alias("data"), shard.alias("shard"))
    return encoded.writeStream.format("parquet").partitionBy("shard").option("path", out_dir).outputMode("append")


def current_events(spark: SparkSession, out_dir: str, schema: str, ids: list[str]) -> DataFrame:
    """The events that hold now: the newest revision of each, without those withdrawn."""
    versions = decode_events(spark.read.parquet(out_dir), schema + ", withdrawn boolean, revision bigint")
    return first_per_key(versions, ids, [F.desc("revision")]).where(~F.col("withdrawn")).drop("withdrawn", "revision")
