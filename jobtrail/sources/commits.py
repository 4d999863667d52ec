"""Tables that grow by whole runs: a run's rows are published at once, and only once."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """A path and its file system, on whatever storage the path names."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    hpath, files = hadoop_path(spark, path)
    return bool(files.exists(hpath))


def folders(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match a glob pattern; none where its parent doesn't exist."""
    hpath, files = hadoop_path(spark, pattern)
    return sorted(str(found.getPath()) for found in files.globStatus(hpath) or [])


def publish(df: DataFrame, path: str, folder: str, partition_by: tuple[str, ...] = ()) -> bool:
    """Write ``df`` to ``<path>/<folder>``, once; returns whether this call wrote it.

    Each try writes a folder of its own below ``_attempts``, which readers pass
    over, and is published by renaming it. So a crash in the middle of a write
    leaves nothing that a reader sees or that stops the next try, and what was
    published before is left as it is.
    """
    target = f"{path}/{folder}"
    spark = df.sparkSession
    if path_exists(spark, target):
        return False
    attempt = f"{path}/_attempts/{folder.split('=')[-1]}-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(attempt)
    source, files = hadoop_path(spark, attempt)
    if not files.rename(source, hadoop_path(spark, target)[0]):
        raise RuntimeError(f"could not publish {attempt} as {target}")
    return True


def run_folder(run_id: str) -> str:
    """The folder of a run's rows. Ids are letters, digits, ``_``, ``.`` and ``-``, so that no path needs escapes."""
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", run_id):
        raise ValueError(f"not a run id: {run_id!r}")
    return f"run_id={run_id}"


def has_run(spark: SparkSession, path: str, run_id: str) -> bool:
    """Whether the run's rows are in the table."""
    return path_exists(spark, f"{path}/{run_folder(run_id)}")


def append_run(df: DataFrame, path: str, run_id: str, partition_by: tuple[str, ...] = ()) -> bool:
    """Add the rows of a run to a table; a run that is already in it adds nothing."""
    return publish(df, path, run_folder(run_id), partition_by)


def read_runs(spark: SparkSession, path: str) -> DataFrame | None:
    """All published rows of a table, or None before its first run."""
    if not folders(spark, f"{path}/run_id=*"):
        return None
    return spark.read.parquet(path).drop("run_id")
