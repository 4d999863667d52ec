"""Streaming jobs equal their batch forms, also when restarted halfway from the checkpoint."""

import os

import pytest
from pyspark.sql import functions as F

from jobtrail.operators import docker as dk
from jobtrail.operators import kubernetes as k8s
from jobtrail.operators import logs as lg
from jobtrail.operators import status as st
from jobtrail.sources import entries as en
from jobtrail.sources.tables import read_table
from jobtrail.streaming import jobs
from jobtrail.streaming.common import read_batches, stream_table, write_batch
from tests.helpers import data_dir

PARTS = 4


def land(spark, tmp, name, order="seq", bounds=None):
    """Write a table as PARTS files cut by ``order`` (the landing folder of a stream)."""
    df = read_table(spark, data_dir("sf0.01"), name)
    if bounds is None:
        bounds = df.approxQuantile(order if order != "ingest_ts" else "seq", [i / PARTS for i in range(1, PARTS)], 0)
    folder = os.path.join(tmp, name)
    col = F.col(order) if order != "ingest_ts" else F.unix_micros("ingest_ts")
    edges = [None] + list(bounds) + [None]
    for i in range(PARTS):
        part = df
        if edges[i] is not None:
            part = part.where(col > edges[i])
        if edges[i + 1] is not None:
            part = part.where(col <= edges[i + 1])
        part.orderBy("seq").coalesce(1).write.parquet(os.path.join(tmp, f"_{name}_{i}"))
    return folder, bounds


def release(tmp, name, upto):
    """Move landed parts 0..upto-1 into the watched folder (each part is one file)."""
    folder = os.path.join(tmp, name)
    os.makedirs(folder, exist_ok=True)
    for i in range(upto):
        src = os.path.join(tmp, f"_{name}_{i}")
        for f in sorted(os.listdir(src)):
            if f.endswith(".parquet"):
                target = os.path.join(folder, f"part-{i:03d}.parquet")
                if not os.path.exists(target):
                    os.link(os.path.join(src, f), target)


def same(a, b, cols):
    a, b = a.select(*cols), b.select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def run_twice(tmp, names, start):
    """Run with half the files, then restart from the checkpoint with all of them."""
    for name in names:
        release(tmp, name, PARTS // 2)
    start().awaitTermination()
    for name in names:
        release(tmp, name, PARTS)
    start().awaitTermination()


def test_docker_forwarding_parity(spark, tmp_path):
    tmp = str(tmp_path)
    folder, _ = land(spark, tmp, "docker_events")
    snaps = read_table(spark, data_dir("sf0.01"), "docker_snapshots")
    out = os.path.join(tmp, "out")
    run_twice(tmp, ["docker_events"], lambda: jobs.docker_forwarding(
        stream_table(spark, folder, "docker_events", 1), snaps, out, os.path.join(tmp, "ck")))
    want = dk.docker_status_forwarding(read_table(spark, data_dir("sf0.01"), "docker_events"), snaps)
    same(jobs.docker_status_table(spark, out), want, dk.STATUS_EVENT_COLUMNS)
    shards = spark.read.parquet(f"{out}/events").select("stream", "shard").distinct().collect()
    assert len(shards) == 8 and all(r["stream"] == f"status:{r['shard']}" for r in shards)


def test_log_forwarding_parity(spark, tmp_path):
    tmp = str(tmp_path)
    folder, _ = land(spark, tmp, "log_chunks")
    out = os.path.join(tmp, "out")
    run_twice(tmp, ["log_chunks"], lambda: jobs.log_forwarding(
        stream_table(spark, folder, "log_chunks", 1), out, os.path.join(tmp, "ck")))
    want = lg.forward_logs(read_table(spark, data_dir("sf0.01"), "log_chunks"))
    same(spark.read.parquet(f"{out}/rows"), want, want.columns)


def test_status_upsert_and_dedup_parity(spark, tmp_path):
    tmp = str(tmp_path)
    folder, _ = land(spark, tmp, "status_events")
    out = os.path.join(tmp, "out")
    run_twice(tmp, ["status_events"], lambda: jobs.status_upsert(
        stream_table(spark, folder, "status_events", 1), out, os.path.join(tmp, "ck")))
    status = read_table(spark, data_dir("sf0.01"), "status_events")
    same(jobs.status_table(spark, out), st.latest_status(status), st.JOB_STATUS_COLUMNS)
    dd = os.path.join(tmp, "dd")
    jobs.status_dedup(stream_table(spark, folder, "status_events", 1), dd, os.path.join(tmp, "ck2"),
                      horizon_seconds=10 ** 8).awaitTermination()
    same(jobs.deduped_status_table(spark, dd), st.dedup_status(status), jobs.DEDUP_COLUMNS)


def test_status_dedup_keeps_late_files(spark, tmp_path):
    """Files split by job land out of arrival order; every id must still come out once."""
    status = read_table(spark, data_dir("sf0.001"), "status_events")
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    for part in range(5):
        status.where(F.pmod(F.xxhash64("job_id"), F.lit(5)) == part).coalesce(1).write.mode("append").parquet(folder)
    jobs.status_dedup(stream_table(spark, folder, "status_events", 1), out, str(tmp_path / "ck"),
                      horizon_seconds=10 ** 8).awaitTermination()
    same(jobs.deduped_status_table(spark, out), st.dedup_status(status), jobs.DEDUP_COLUMNS)


def test_restart_after_a_torn_write(spark, tmp_path):
    """A try that died leaves part files without being published; the next try must succeed and count alone."""
    rows, path = spark.range(10), str(tmp_path / "sink")
    rows.write.parquet(f"{path}/_attempts/0-torn")
    os.remove(f"{path}/_attempts/0-torn/_SUCCESS")
    assert write_batch(rows, path, 0) and not write_batch(rows, path, 0)
    assert read_batches(spark, path).count() == 10


def released_apart(tmp, late, early, start):
    """Run as one table's rows come batches after the other's, with a restart in between."""
    release(tmp, early, PARTS)
    os.makedirs(os.path.join(tmp, late), exist_ok=True)
    start().awaitTermination()
    for part in (PARTS // 2, PARTS):
        release(tmp, late, part)
        start().awaitTermination()


def test_k8s_forwarding_parity(spark, tmp_path):
    tmp = str(tmp_path)
    jobs_folder, pods_folder = land(spark, tmp, "k8s_jobs")[0], land(spark, tmp, "k8s_pods")[0]
    out = os.path.join(tmp, "out")
    released_apart(tmp, "k8s_pods", "k8s_jobs", lambda: jobs.k8s_forwarding(
        stream_table(spark, jobs_folder, "k8s_jobs", 2), stream_table(spark, pods_folder, "k8s_pods", 2),
        out, os.path.join(tmp, "ck")))
    d = data_dir("sf0.01")
    want = k8s.k8s_status_forwarding(read_table(spark, d, "k8s_jobs"), read_table(spark, d, "k8s_pods"))
    same(jobs.k8s_status_table(spark, out), want, want.columns)


def test_pod_failure_watch_parity(spark, tmp_path):
    tmp = str(tmp_path)
    jobs_folder, pods_folder = land(spark, tmp, "k8s_jobs")[0], land(spark, tmp, "k8s_pods")[0]
    out = os.path.join(tmp, "out")
    released_apart(tmp, "k8s_jobs", "k8s_pods", lambda: jobs.pod_failure_watch(
        stream_table(spark, jobs_folder, "k8s_jobs", 2), stream_table(spark, pods_folder, "k8s_pods", 2),
        out, os.path.join(tmp, "ck")))
    d = data_dir("sf0.01")
    want = k8s.merge_pod_failures(
        k8s.job_rows(read_table(spark, d, "k8s_jobs"), include_deleted=True),
        k8s.pod_failures(read_table(spark, d, "k8s_pods")),
    )
    same(jobs.pod_failure_table(spark, out), want, [c for c in want.columns if c not in ("image", "cmd")])


@pytest.mark.parametrize("which", ["quarantine", "log_store"])
def test_batch_sink_parity(spark, tmp_path, which):
    tmp = str(tmp_path)
    d = data_dir("sf0.01")
    out = os.path.join(tmp, "out")
    if which == "quarantine":
        folder, _ = land(spark, tmp, "stream_entries")
        run_twice(tmp, ["stream_entries"], lambda: jobs.quarantine(
            stream_table(spark, folder, "stream_entries", 1), out, os.path.join(tmp, "ck")))
        _, want = en.quarantine(read_table(spark, d, "stream_entries"))
        same(read_batches(spark, f"{out}/dead"), want, want.columns)
        good = read_batches(spark, f"{out}/good").count()
        assert good + want.count() == read_table(spark, d, "stream_entries").where(
            F.col("stream").rlike("^(status|logs):")).count()
    else:
        logs_folder, _ = land(spark, tmp, "log_events")
        res_folder, _ = land(spark, tmp, "step_results")
        run_twice(tmp, ["log_events", "step_results"], lambda: jobs.log_store(
            stream_table(spark, logs_folder, "log_events", 1), stream_table(spark, res_folder, "step_results", 1),
            out, os.path.join(tmp, "ck")))
        logs = read_table(spark, d, "log_events")
        want = lg.stored_lines(logs).withColumn("day", F.to_date("timestamp"))
        same(jobs.stored_lines_table(spark, out), want, jobs.LINE_COLUMNS + ["day"])
        same(jobs.ledger_table(spark, out), lg.flush_ledger(logs, read_table(spark, d, "step_results")),
             ["job_id", "job_type", "flushed_at"])


def test_workflow_tracker_equals_batch_when_submissions_come_late(spark, tmp_path):
    from jobtrail.plans.workflow import WorkflowRun

    tmp, d = str(tmp_path), data_dir("sf0.01")
    subs_folder, status_folder = land(spark, tmp, "submissions")[0], land(spark, tmp, "status_events")[0]
    out = os.path.join(tmp, "out")
    released_apart(tmp, "submissions", "status_events", lambda: jobs.workflow_tracker(
        stream_table(spark, subs_folder, "submissions", 1), stream_table(spark, status_folder, "status_events", 2),
        stream_table(spark, f"{d}/step_results.parquet", "step_results"), stream_table(spark, f"{d}/log_events.parquet", "log_events"),
        out, os.path.join(tmp, "ck")))
    live = jobs.workflow_moves(spark, out).cache()
    run = WorkflowRun(spark, d, "2026-06-01T00:00:00Z")
    same(live.where("current_step <> 'completed'"), run.transitions(), [
        "job_id", "position", "current_step", "current_step_status", "workflow_status", "error", "trigger_seq", "timestamp"])
    done = live.where("current_step = 'completed'").select("job_id", "timestamp", F.col("workflow_status").alias("status"))
    want = run.state().where("current_step = 'completed'").select("job_id", "status")
    assert done.count() > 0
    same(done, want, ["job_id"])
    # Statuses that arrive after a job completed don't change its verdict any more.
    last = run.status.groupBy("job_id").agg(F.max("ingest_ts").alias("last"))
    settled = done.join(last, "job_id").where(F.col("last") <= F.col("timestamp")).select("job_id", "status")
    assert settled.count() > 0 and settled.exceptAll(want).isEmpty()


def test_workflow_completes_when_drained_or_forced():
    from jobtrail.functions.vocab import ERR, OK
    from jobtrail.streaming.processors import WorkflowWatch

    def row(second, kind, step=None, status=None, ended=None):
        time = lambda s: f"2026-03-01T00:{s // 60:02}:{s % 60:02}.000000Z"
        return {"job_id": "j", "seq": second, "kind": kind, "ingest_ts": time(second), "step": step, "status": status,
                "timestamp": time(second if ended is None else ended)}

    watch = WorkflowWatch(["plugin", "delete"])
    rows = [row(0, "submission"), row(5, "status", "plugin", ERR), row(9, "status", "delete", OK)]
    closing = lambda rows: list(watch(rows).values())[-1]
    assert (closing(rows)["workflow_status"], closing(rows)["timestamp"][14:19]) == (ERR, "00:19")
    # Both logs have ended, so nothing is waited for.
    assert closing([*rows, row(10, "flush", "plugin"), row(11, "flush", "delete")])["timestamp"][14:19] == "00:11"
    # A step that runs again holds the job up until the deadline; then its verdict counts it.
    again = [*rows, row(12, "status", "delete", "started")]
    assert (closing(again)["workflow_status"], closing(again)["timestamp"][14:19]) == ("failed", "01:09")
    # What arrives after the completion changes nothing.
    assert watch([*rows, row(40, "status", "plugin", OK)]) == watch(rows)
    assert watch(rows[1:]) == {} and closing(rows[:2])["current_step"] == "delete"
