"""Spark session settings the operators rely on, and shared-folder helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall clock (content ids and day partitions are
# defined in UTC), adaptive execution for runtime join and skew decisions.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "jobtrail",
    shuffle_partitions: int | None = None,
    extra_conf: dict | None = None,
) -> SparkSession:
    """Create or reuse a session configured for the jobtrail operators."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(REQUIRED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, sinks and lineage cuts go below it, because it is the
    one location every executor and a restarted driver can see.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store or HDFS path) before running jobs "
            "that keep state or write sinks"
        )
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of ``name``."""
    return f"{shared_dir(spark)}/jobtrail/{name}/{uuid.uuid4().hex}"


def materialize(df, name: str):
    """Write ``df`` to a fresh folder below the shared folder and read it back.

    Cuts the lineage (a lost executor re-reads the files instead of recomputing
    the plan) with a single job, where an eager ``checkpoint()`` would compute
    the plan twice.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
