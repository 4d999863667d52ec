"""Causes of failures, drifted statuses and reserved resources on small tables. All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from jobtrail.operators import diagnosis as dg
from jobtrail.operators import workflow as wf
from tests.helpers import make, ts


def status(seq, job, step, state, minute=0, **more):
    return {"seq": seq, "ingest_ts": ts("2026-03-02 12:00:00"), "job_id": job, "job_type": step, "status": state, "event_id": f"e{seq}",
            "timestamp": ts(f"2026-03-02 10:{minute:02}:00"), "image": "i", "cmd": "", "message": "", "source": "docker", **more}


def log(seq, job, step, line, minute=0, eos=False):
    return {"seq": seq, "job_id": job, "job_type": step, "line": line, "eos": eos, "timestamp": ts(f"2026-03-02 10:{minute:02}:00"),
            "event_id": f"l{seq}", "container_name": job, "stream": ""}


def submission(seq, job, **more):
    return {"seq": seq, "ingest_ts": ts("2026-03-02 09:00:00"), "job_id": job, "image": "i", "entrypoint": ["run"], **more}


ALL_OK = ["copy", "plugin", "upload", "delete"]


def test_causes_of_failures(spark):
    done, bad = "finishedSuccessfully", "finishedWithError"
    events = [status(n, "good", step, done) for n, step in enumerate(ALL_OK)]
    events += [status(10 + n, "plugin", step, done) for n, step in enumerate(["copy", "upload", "delete"])]
    events += [status(20, "plugin", "plugin", bad, 5, exit_code=3, message="die"), status(21, "plugin", "plugin", "started", 1),
               status(22, "plugin", "plugin", "confirmed_" + bad, 9)]
    events += [status(30, "launch", "copy", bad)]
    results = [{"seq": n, "job_id": "launch", "step": "copy", "status": bad, "error": error} for n, error in enumerate(["old", "no image", "", None])]
    logs = [log(1, "plugin", "plugin", "[ERROR] first", 1), log(2, "plugin", "plugin", "  [error] last 7 ", 2), log(3, "plugin", "plugin", "fine", 3),
            log(4, "plugin", "copy", "[ERROR] other step", 4)]
    logs.append(logs[1])
    st = make(spark, "status_events", events)
    jobs = [submission(n, job) for n, job in enumerate(["good", "plugin", "launch", "silent"])]
    verdicts = wf.workflow_verdicts(wf.registered_jobs(make(spark, "submissions", jobs)), st)
    got = dg.diagnose_failures(verdicts, ALL_OK, st, make(spark, "step_results", results), make(spark, "log_events", logs))
    assert sorted(map(tuple, got.collect())) == [
        ("launch", "failed", "copy", bad, None, "", "no image", None, None),
        ("plugin", bad, "plugin", bad, 3, "die", None, "  [error] last 7 ", ts("2026-03-02 10:02:00")),
        ("silent", "failed", "copy", None, None, None, None, None, None),
    ]


def test_error_signatures(spark):
    lines = ["ValueError: slice 12 of 340", "ValueError: slice 7 of 9 \t", "valueerror: slice 1 of 2", "ValueError:  slice 1 of 2", "fine 1"]
    rows = [log(n, f"j{n % 2}", "plugin", line, n) for n, line in enumerate(lines)]
    rows += [rows[0], rows[0] | {"seq": 99}, log(100, "j9", "plugin", "[ERROR]", eos=True)]
    got = dg.error_signatures(make(spark, "log_events", rows)).collect()
    assert {r.signature: (r.events, r.jobs, r.first_seen, r.last_seen) for r in got} == {
        "ValueError: slice # of #": (2, 2, ts("2026-03-02 10:00:00"), ts("2026-03-02 10:01:00")),
        "ValueError:  slice # of #": (1, 1, ts("2026-03-02 10:03:00"), ts("2026-03-02 10:03:00"))}


def test_audit_finds_drifted_and_missing_steps(spark):
    stored = make(spark, "status_events", [
        status(1, "same", "copy", "finishedSuccessfully", 5), status(2, "lost", "copy", "started", 1), status(3, "only-stored", "copy", "started"),
        status(4, "tie", "copy", "started", 5), status(5, "confirmed", "copy", "started", 1),
        status(6, "confirmed", "copy", "confirmed_finishedSuccessfully", 5)])
    events = make(spark, "status_events", [
        status(9, "same", "copy", "started", 1), status(8, "same", "copy", "finishedSuccessfully", 5), status(7, "lost", "copy", "finishedWithError", 4),
        status(6, "tie", "copy", "started", 5), status(5, "new", "plugin", "started", 2), status(3, "order", "copy", "started", 3)])
    snapshots = make(spark, "status_events", [
        status(9, "tie", "copy", "undefined", 5), status(2, "confirmed", "copy", "finishedSuccessfully", 5), status(3, "order", "copy", "notStarted", 3)])
    got = dg.audit_statuses([events, snapshots], stored).select("job_id", "job_type", "reported_status", "stored_status").collect()
    assert sorted(map(tuple, got), key=str) == [
        ("confirmed", "copy", "finishedSuccessfully", "started"), ("lost", "copy", "finishedWithError", "started"),
        ("new", "plugin", "started", None), ("order", "copy", "started", None), ("tie", "copy", "undefined", "started")]
    again = dg.audit_statuses([events.union(events), snapshots], stored.union(stored).orderBy(F.desc("seq")))
    assert again.count() == len(got)


def test_compute_usage(spark):
    jobs = [submission(1, "a", auid="ann", cpu_limit=2000, memory_limit=2048, gpu_limit=1, number_of_workers=3),
            submission(2, "a", auid="bob"), submission(3, "b"), submission(0, "c", image=None)]
    events = []
    for n, (job, step, start, end) in enumerate([("a", "plugin", 0, 30), ("a", "copy", 0, 30), ("b", "copy", 0, 6), ("c", "copy", 0, 9)]):
        events += [status(2 * n, job, step, "started", start), status(2 * n + 1, job, step, "undefined", end)]
    got = {r.auid: r for r in dg.compute_usage(make(spark, "submissions", jobs), make(spark, "status_events", events)).collect()}
    assert set(got) == {"ann", None} and got[None].cpu_core_hours == pytest.approx(0.1)
    ann = got["ann"]
    assert (ann.jobs, ann.steps) == (1, 2)
    assert ann.cpu_core_hours == pytest.approx(2 * 3 * 0.5 + 2 * 0.5)
    assert ann.memory_gib_hours == pytest.approx(2 * 3 * 0.5 + 2 * 0.5)
    assert ann.gpu_hours == pytest.approx(3 * 0.5)
