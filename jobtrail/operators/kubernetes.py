"""Kubernetes operators: Job and Pod watch events -> status events.

A managed Job's status: a ``Failed`` condition means error; a completion time
with a non-zero success count means success; a non-zero active count, or no
counts at all, means started; anything else is ``undefined`` (null and 0
differ). Pods stuck on image or configuration errors report their Job as
failed, at most once per Job lifetime.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtrail.functions.identity import job_id_of, job_type_of
from jobtrail.functions.ids import status_content_id
from jobtrail.functions.vocab import (
    DOCKER_TYPE_LABEL, ERR, K8S_ROLE_LABEL, K8S_TYPE_LABEL, OK, POD_FAILURE_REASONS, ROLE_VALUE,
    STARTED, TERMINAL, UNDEFINED,
)
from jobtrail.operators.common import first_per_key, previous_per_key

TYPE_LABELS = [DOCKER_TYPE_LABEL, K8S_TYPE_LABEL]


def _empty_map() -> F.Column:
    return F.create_map().cast("map<string,string>")


def _managed(df: DataFrame, namespace: str | None) -> DataFrame:
    rows = df.where(F.try_element_at(F.col("metadata.labels"), F.lit(K8S_ROLE_LABEL)) == ROLE_VALUE)
    if namespace is not None:
        rows = rows.where(F.col("metadata.namespace") == namespace)
    return rows


def job_status() -> F.Column:
    """Status of a Kubernetes Job object, first match wins."""
    st = F.col("status")
    failed = F.coalesce(
        F.exists(st["conditions"], lambda c: (c["type"] == "Failed") & (c["status"] == "True")),
        F.lit(False),
    )
    return (
        F.when(failed, F.lit(ERR))
        .when(st["completion_time"].isNotNull() & st["succeeded"].isNotNull() & (st["succeeded"] != 0), F.lit(OK))
        .when(st["active"].isNotNull() & (st["active"] != 0), F.lit(STARTED))
        .when(st["active"].isNull() & st["succeeded"].isNull() & st["failed"].isNull(), F.lit(STARTED))
        .otherwise(F.lit(UNDEFINED))
    )


def job_rows(jobs: DataFrame, namespace: str | None = "default", include_deleted: bool = False) -> DataFrame:
    """Managed Job watch events mapped to status rows (``DELETED`` rows kept on request)."""
    types = ["ADDED", "MODIFIED", "LISTED"] + (["DELETED"] if include_deleted else [])
    rows = _managed(jobs, namespace).where(F.col("type").isin(*types))
    labels = F.map_zip_with(
        F.coalesce(F.col("metadata.labels"), _empty_map()),
        F.coalesce(F.col("spec.template.metadata.labels"), _empty_map()),
        lambda k, job_value, template_value: F.coalesce(template_value, job_value),
    )
    name = F.col("metadata.name")
    first = F.get(F.col("spec.template.spec.containers"), 0)
    return rows.select(
        "seq",
        "ingest_ts",
        "type",
        name.alias("job_name"),
        job_id_of(name).alias("job_id"),
        job_type_of(name, labels, TYPE_LABELS).alias("job_type"),
        job_status().alias("status"),
        F.coalesce(first["image"], F.lit("")).alias("image"),
        F.coalesce(F.array_join(first["command"], " "), F.lit("")).alias("cmd"),
        F.coalesce(
            F.col("status.completion_time"), F.col("status.start_time"),
            F.col("metadata.creation_timestamp"), F.col("ingest_ts"),
        ).alias("timestamp"),
        F.lit("kubernetes").alias("source"),
    )


def pod_failures(pods: DataFrame) -> DataFrame:
    """Pods stuck on an image or container-config error, reported as their Job's failure."""
    rows = _managed(pods, None).where(F.col("type").isin("ADDED", "MODIFIED"))
    owner = F.get(F.filter(F.col("metadata.owner_references"), lambda o: o["kind"] == "Job"), 0)
    empty = F.array().cast(pods.schema["status"].dataType["container_statuses"].dataType.simpleString())
    scan = F.concat(
        F.coalesce(F.col("status.container_statuses"), empty),
        F.coalesce(F.col("status.init_container_statuses"), empty),
    )
    stuck = F.get(F.filter(scan, lambda c: c["state"]["waiting"]["reason"].isin(*POD_FAILURE_REASONS)), 0)
    codes = F.filter(F.transform(scan, lambda c: c["state"]["terminated"]["exit_code"]), lambda e: e.isNotNull())
    rows = rows.select(
        "seq", "ingest_ts",
        F.col("metadata.name").alias("pod_name"),
        F.col("metadata.labels").alias("labels"),
        owner["name"].alias("job_name"),
        stuck.alias("__c"),
        F.get(codes, 0).alias("exit_code"),
    ).where(F.col("job_name").isNotNull() & F.col("__c").isNotNull())
    reason = F.col("__c.state.waiting.reason")
    msg = F.col("__c.state.waiting.message")
    return rows.select(
        "seq",
        "pod_name",
        "job_name",
        job_id_of(F.col("job_name")).alias("job_id"),
        job_type_of(F.col("job_name"), F.col("labels"), TYPE_LABELS).alias("job_type"),
        F.lit(ERR).alias("status"),
        F.coalesce(F.col("__c.image"), F.lit("")).alias("image"),
        F.lit("").alias("cmd"),
        F.when(msg.isNull() | (msg == ""), F.concat(reason, F.lit(": pod "), reason))
        .otherwise(F.concat(reason, F.lit(": "), msg)).alias("message"),
        "exit_code",
        F.col("ingest_ts").alias("timestamp"),
    )


def exit_code_rows(pods: DataFrame) -> DataFrame:
    """Exit codes of terminated main containers, under the Job name that labels the pod."""
    rows = pods.select(
        F.try_element_at(F.col("metadata.labels"), F.lit("job-name")).alias("job_name"),
        F.col("metadata.name").alias("pod_name"),
        "seq",
        "ingest_ts",
        F.posexplode(F.col("status.container_statuses")).alias("pos", "cs"),
    )
    return rows.select("job_name", "pod_name", "pos", "seq", "ingest_ts", F.col("cs.state.terminated.exit_code").alias("exit_code")).where(
        F.col("job_name").isNotNull() & F.col("exit_code").isNotNull())


def job_exit_codes(pods: DataFrame) -> DataFrame:
    """Per Job name: the first terminated exit code among its pods' main containers.

    Pods are ordered by name, then container position, then ``seq``; the pick is
    a ``min_by`` aggregate, reduced in every task before the shuffle.
    """
    return exit_code_rows(pods).groupBy("job_name").agg(
        F.min_by("exit_code", F.struct("pod_name", "pos", "seq")).alias("pod_exit_code")
    )


def attach_exit_codes(statuses: DataFrame, pods: DataFrame) -> DataFrame:
    """Terminal Job status rows get the exit code of their pods; others get null."""
    joined = statuses.join(job_exit_codes(pods), "job_name", "left")
    return joined.withColumn(
        "exit_code", F.when(F.col("status").isin(*TERMINAL), F.col("pod_exit_code")).cast("int")
    ).drop("pod_exit_code")


def status_changes(rows: DataFrame) -> DataFrame:
    """Job rows emitted only on a change of status per Job name, with ``previous_status``.

    ``LISTED`` (a start-up listing) always emits; ``DELETED`` emits nothing and
    clears the Job's memory. Every other row compares with the row before it. A
    Job has a handful of events, so one window over its name does.
    """
    rows = previous_per_key(rows, "job_name", "seq", ["type", "status"])
    last = F.when(F.col("prev_type") == "DELETED", F.lit(None)).otherwise(F.col("prev_status"))
    rows = rows.withColumn("previous_status", last).drop("prev_type", "prev_status")
    emit = (F.col("type") == "LISTED") | (
        F.col("type").isin("ADDED", "MODIFIED")
        & (F.col("previous_status").isNull() | (F.col("previous_status") != F.col("status")))
    )
    return rows.where(emit)


def merge_pod_failures(rows: DataFrame, failures: DataFrame) -> DataFrame:
    """Job change stream with pod failures merged in, per Job name in (ingest_ts, seq) order.

    Per Job lifetime (between deletions) at most one pod failure is emitted, and
    none once the last status is a success or an error. An emitted failure
    becomes the last status, so a later Job error is not repeated. The first
    eligible failure of a lifetime is the only one emitted, which makes the
    fold expressible with running window aggregates.
    """
    jobs = rows.select(
        "seq", "ingest_ts", "type", "job_name", "job_id", "job_type", "status", "timestamp",
        F.lit("").alias("message"),
        (F.col("exit_code") if "exit_code" in rows.columns else F.lit(None).cast("int")).alias("exit_code"),
        "image", "cmd", F.lit("job").alias("origin"),
    )
    pods = failures.select(
        "seq", F.col("timestamp").alias("ingest_ts"), F.lit("POD").alias("type"), "job_name",
        "job_id", "job_type", "status", "timestamp", "message", "exit_code", "image", "cmd",
        F.lit("pod").alias("origin"),
    )
    both = jobs.unionByName(pods)
    order = [F.col("ingest_ts"), F.col("seq"), F.col("origin")]
    by_name = Window.partitionBy("job_name").orderBy(*order)
    both = both.withColumn(
        "__life", F.sum((F.col("type") == "DELETED").cast("int")).over(by_name.rowsBetween(Window.unboundedPreceding, 0))
    )
    life = Window.partitionBy("job_name", "__life").orderBy(*order)
    before = life.rowsBetween(Window.unboundedPreceding, -1)
    is_job = F.col("type").isin("ADDED", "MODIFIED", "LISTED")
    job_status = F.last(F.when(is_job, F.col("status")), ignorenulls=True).over(before)
    both = both.withColumn(
        "__eligible",
        (F.col("type") == "POD") & ~F.coalesce(job_status.isin(OK, ERR), F.lit(False)),
    )
    first_eligible = F.sum(F.col("__eligible").cast("int")).over(life.rowsBetween(Window.unboundedPreceding, 0))
    both = both.withColumn("__pod_emit", F.col("__eligible") & (first_eligible == 1))
    setter = F.when(is_job, F.col("status")).when(F.col("__pod_emit"), F.lit(ERR))
    both = both.withColumn("__setter", setter)
    last = F.last("__setter", ignorenulls=True).over(before)
    both = both.withColumn("__last", last)
    job_emit = (F.col("type") == "LISTED") | (
        F.col("type").isin("ADDED", "MODIFIED") & (F.col("__last").isNull() | (F.col("__last") != F.col("status")))
    )
    out = both.where(job_emit | F.col("__pod_emit"))
    return out.select(
        "seq", "origin", "job_name", "job_id", "job_type", "status",
        F.when(F.col("origin") == "job", F.col("__last")).alias("previous_status"),
        "message", "exit_code", "timestamp", "image", "cmd",
    )


def k8s_status_forwarding(jobs: DataFrame, pods: DataFrame, namespace: str = "default") -> DataFrame:
    """Status events of Jobs and their stuck pods, with exit codes; one row per content id."""
    rows = attach_exit_codes(job_rows(jobs, namespace, include_deleted=True), pods)
    merged = merge_pod_failures(rows, pod_failures(pods)).withColumn(
        "event_id", status_content_id(F.col("job_id"), F.col("job_type"), F.col("status"), F.col("timestamp"))
    ).withColumn("source", F.lit("kubernetes"))
    return first_per_key(merged, ["event_id"], [F.col("seq"), F.col("origin")]).select(
        "event_id", "seq", "origin", "job_id", "job_type", "status", "previous_status", "image", "cmd",
        "message", "exit_code", "timestamp", "source",
    )


def loggable_pods(pods: DataFrame) -> DataFrame:
    """Pod events whose first container runs or ran, and the name their log is filed under."""
    first = F.get(F.col("status.container_statuses"), 0)
    running = first["state"]["running"].isNotNull()
    terminated = first["state"]["terminated"].isNotNull()
    owner = F.get(
        F.filter(
            F.col("metadata.owner_references"),
            lambda o: (o["kind"] == "Job") & o["name"].isNotNull() & (o["name"] != ""),
        ),
        0,
    )
    return pods.where(F.coalesce(running | terminated, F.lit(False))).select(
        "seq",
        F.col("metadata.name").alias("pod_name"),
        F.coalesce(owner["name"], F.col("metadata.name")).alias("log_name"),
        F.when(running, F.lit("running")).otherwise(F.lit("terminated")).alias("first_state"),
    )
