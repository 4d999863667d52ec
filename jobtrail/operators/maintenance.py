"""Stream maintenance: failed-delivery triage, backlog report, exact retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtrail.functions.vocab import NUM_SHARDS, PIPELINES, RETENTION_LIMITS
from jobtrail.operators.common import seconds_between, to_ts

DEAD_REASON = "max_deliveries_exceeded"


def attempt_counts(attempts: DataFrame) -> DataFrame:
    """Per stream entry: distinct attempts (copies count once), last attempt, its payload."""
    return attempts.groupBy("origin_stream", "origin_id").agg(
        F.count_distinct("attempted_at").alias("attempts"),
        F.max("attempted_at").alias("last_attempt"),
        # Latest attempt's payload; among copies of that attempt, a present one.
        F.max_by("data", F.struct("attempted_at", F.col("data").isNotNull())).alias("data"),
    )


def triage_failures(attempts: DataFrame, as_of, min_idle_seconds: float = 30.0, max_attempts: int = 5) -> DataFrame:
    """Label each failed entry ``wait`` (idle under the minimum), ``dead`` or ``retry``."""
    rows = attempt_counts(attempts)
    idle = seconds_between(to_ts(as_of), F.col("last_attempt"))
    state = (
        F.when(idle < min_idle_seconds, F.lit("wait"))
        .when(F.col("attempts") >= max_attempts, F.lit("dead"))
        .otherwise(F.lit("retry"))
    )
    return rows.withColumn("state", state).select(
        "origin_stream", "origin_id", "attempts", "last_attempt", "state",
        F.when(F.col("state") == "dead", F.lit(DEAD_REASON)).alias("reason"),
        "data",
    )


def _pipeline_shard(stream: F.Column) -> tuple[F.Column, F.Column]:
    pipeline = F.substring_index(stream, ":", 1)
    shard = F.substring_index(stream, ":", -1).try_cast("int")
    return pipeline, shard


def backlog_report(
    spark: SparkSession, entries: DataFrame, attempts: DataFrame, max_attempts: int = 5,
    pipelines=tuple(PIPELINES), num_shards: int = NUM_SHARDS,
) -> DataFrame:
    """Per pipeline and shard: stored entries, entries pending redelivery, dead entries.

    Every (pipeline, shard) pair appears, with zeros where empty. Attempts of
    entries that are not stored are ignored.
    """
    pipeline, shard = _pipeline_shard(F.col("stream"))
    stored = entries.select("stream", "entry_id", pipeline.alias("pipeline"), shard.alias("shard"))
    tries = attempts.groupBy("origin_stream", "origin_id").agg(F.count_distinct("attempted_at").alias("n"))
    failed = stored.join(
        tries,
        (F.col("stream") == F.col("origin_stream")) & (F.col("entry_id") == F.col("origin_id")),
        "inner",
    )
    stored_counts = stored.groupBy("pipeline", "shard").agg(F.count("*").alias("stored_rows"))
    failed_counts = failed.groupBy("pipeline", "shard").agg(
        F.sum(((F.col("n") >= 1) & (F.col("n") < max_attempts)).cast("bigint")).alias("pending_rows"),
        F.sum((F.col("n") >= max_attempts).cast("bigint")).alias("dead_rows"),
    )
    grid = spark.createDataFrame(
        [(p, s) for p in pipelines for s in range(num_shards)], "pipeline string, shard int"
    )
    out = grid.join(stored_counts, ["pipeline", "shard"], "left").join(failed_counts, ["pipeline", "shard"], "left")
    return out.select(
        "pipeline", "shard",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("stored_rows", "pending_rows", "dead_rows")],
    )


def retain_newest(entries: DataFrame, limits: dict | None = None, grid_points: int = 1000,
                  accuracy: int = 100_000) -> DataFrame:
    """Keep the newest entries (highest ``seq``) of every stream up to its pipeline's limit. Exact.

    Whole rows are only filtered, without a shuffle: the cut-off ``seq`` of every
    stream is found first, on (stream, seq) alone. A full sort of a shard in one
    task is avoided there, too: an approximate quantile sketch per stream (merged
    across tasks) brackets the cut-off within one grid step either side, and only
    rows inside the bracket are ranked. The sketch's rank error (``n / accuracy``)
    is far below a grid step (``n / grid_points``), so the true cut-off always lies
    in the bracket. What is broadcast has one row per stream. Streams of unknown
    pipelines keep all rows.
    """
    limits = dict(RETENTION_LIMITS if limits is None else limits)
    pipeline = F.substring_index(F.col("stream"), ":", 1)
    limit = None
    for name, value in limits.items():
        cond = pipeline == name
        limit = F.when(cond, F.lit(value)) if limit is None else limit.when(cond, F.lit(value))
    keys = entries.select("stream", "seq").withColumn("__limit", limit.cast("bigint")).where("__limit is not null")
    grid = [i / grid_points for i in range(grid_points + 1)]
    stats = keys.groupBy("stream", "__limit").agg(
        F.count("*").alias("__n"),
        F.percentile_approx("seq", grid, accuracy).alias("__q"),
    ).where(F.col("__n") > F.col("__limit"))
    drop_frac = F.greatest((F.col("__n") - F.col("__limit")) / F.col("__n"), F.lit(0.0))
    lo_i = F.greatest(F.floor(drop_frac * grid_points) - 1, F.lit(0)).cast("int")
    hi_i = F.least(F.ceil(drop_frac * grid_points) + 1, F.lit(grid_points)).cast("int")
    stats = stats.select(
        "stream", F.col("__limit").alias("__keep"),
        F.element_at("__q", lo_i + 1).alias("__lo"),
        F.element_at("__q", hi_i + 1).alias("__hi"),
    )
    cut = keys.join(F.broadcast(stats), "stream")
    above = cut.where(F.col("seq") > F.col("__hi")).groupBy("stream").agg(F.count("*").alias("__above"))
    newest_first = Window.partitionBy("stream").orderBy(F.col("seq").desc())
    band = cut.where(F.col("seq").between(F.col("__lo"), F.col("__hi"))).select(
        "stream", "seq", F.row_number().over(newest_first).alias("__row"), F.rank().over(newest_first).alias("__rank"))
    # The last row kept; of repeated rows with its seq, as many stay as the limit has room for.
    limits_met = stats.join(F.broadcast(above), "stream", "left").withColumn(
        "__row", F.col("__keep") - F.coalesce(F.col("__above"), F.lit(0)))
    last = band.join(F.broadcast(limits_met), ["stream", "__row"]).select(
        "stream", F.col("seq").alias("__last"), (F.col("__row") - F.col("__rank") + 1).alias("__room"))
    cutoffs = stats.select("stream", F.lit(True).alias("__trimmed")).join(F.broadcast(last), "stream", "left")
    rows = entries.join(F.broadcast(cutoffs), "stream", "left")
    whole = rows.where(F.col("__trimmed").isNull() | (F.col("seq") > F.col("__last")))
    repeats = Window.partitionBy("stream").orderBy("entry_id")
    edge = rows.where(F.col("seq") == F.col("__last")).withColumn("__row", F.row_number().over(repeats)).where(
        F.col("__row") <= F.col("__room"))
    return whole.select(*entries.columns).unionByName(edge.select(*entries.columns))


def retry_entries(triaged: DataFrame) -> DataFrame:
    """Entries labelled ``retry`` in the shape of stream entries, ready to decode again.

    They arrive anew, so ``seq`` follows the time of their last attempt.
    """
    return triaged.where(F.col("state") == "retry").select(
        F.unix_micros("last_attempt").alias("seq"),
        F.col("origin_stream").alias("stream"),
        F.col("origin_id").alias("entry_id"),
        "data",
        F.col("last_attempt").alias("ingest_ts"),
    )
