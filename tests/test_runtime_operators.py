"""Docker and Kubernetes operators on small hand-made event tables."""

from pyspark.sql import functions as F

from jobtrail.operators import docker as dk
from jobtrail.operators import kubernetes as k8s
from jobtrail.streaming import jobs
from jobtrail.streaming.common import stream_table
from tests.helpers import make, ts

ROLE = {"io.jobhub.role": "jobstep"}


# All events below are made up for the tests (invented containers, Jobs and pods).
def dev(seq, action, cid="c1", name="j1-copy", code=None, nano=1_700_000_000_000_000_000 + 1, **extra):
    attrs = dict(ROLE, name=name, image="img:1", **extra)
    if code is not None:
        attrs["exitCode"] = code
    return {"seq": seq, "ingest_ts": ts("2026-03-02 00:00:00"), "Type": "container", "Action": action,
            "timeNano": nano + seq * 1000 if nano else nano, "Actor": {"ID": cid, "Attributes": attrs}}


def test_docker_event_statuses(spark):
    rows = [
        dev(1, "create"), dev(2, "start"), dev(3, "die", code="0"), dev(4, "destroy"),
        dev(5, "create", cid="c2", name="j2"), dev(6, "start", cid="c2", name="j2"), dev(6, "start", cid="c2", name="j2"),
        dev(7, "destroy", cid="c2", name="j2"), dev(8, "destroy", cid="c2", name="j2"),
        dev(9, "die", cid="c3", name="j3-upload", code="1"), dev(10, "die", cid="c4", name="j4", code=None),
        dev(11, "die", cid="c5", name="j5", code="abc"), dev(12, "kill", cid="c6", name="j6"),
        dev(13, "pause", cid="c7", name="j7"), dev(14, "oom", cid="c8", name="j8", nano=-1_700_000_000_000_000_000),
    ]
    unmanaged = dev(15, "start", cid="c9", name="j9")
    unmanaged["Actor"]["Attributes"]["io.jobhub.role"] = "other"
    events = make(spark, "docker_events", rows + [unmanaged])
    none = make(spark, "docker_snapshots", [])
    got = {r.seq: r for r in dk.docker_event_statuses(events, none).collect()}
    assert got[1].status == "notStarted" and got[2].status == "started"
    assert got[3].status == "finishedSuccessfully" and got[3].exit_code == 0 and got[3].job_id == "j1"
    assert 4 not in got  # destroy after a terminal status: nothing to report
    assert got[7].status == "undefined" and got[7].exit_code is None  # vanished while started
    assert got[8].status == "undefined"  # destroy after destroy: no last status
    assert got[9].status == "finishedWithError" and got[9].exit_code == 1 and got[9].job_type == "upload"
    assert got[10].status == "finishedWithError" and got[10].exit_code == -1
    assert got[11].status == "finishedWithError" and got[11].exit_code == -1
    assert got[12].status == "finishedWithError" and 13 not in got and 15 not in got
    assert sum(1 for r in dk.docker_event_statuses(events, none).collect() if r.seq == 6) == 1  # copies count once


def test_docker_forwarding_dedups_and_enriches(spark):
    events = make(spark, "docker_events", [dev(1, "start", nano=0), dev(2, "start", nano=0, cid="c1b")])
    snaps = make(spark, "docker_snapshots", [
        {"seq": 1, "ingest_ts": ts("2026-03-02 00:00:00"), "Id": "c1", "Name": "/j1-copy",
         "Config": {"Labels": ROLE, "Cmd": ["python", "-m", "x"], "Image": "snap:1"}, "State": {"Status": "running"}},
    ])
    out = dk.docker_status_forwarding(events, snaps).collect()
    # Both rows map to the same content id (same job, step, status and time): the first arrival stays.
    assert len(out) == 1 and out[0].seq == 1 and out[0].cmd == "python -m x" and out[0].image == "img:1"
    assert out[0].timestamp == ts("2026-03-02 00:00:00")


def snap(seq, cid="c1", **state):
    return {"seq": seq, "ingest_ts": ts("2026-03-03 00:00:00"), "Id": cid, "Name": "/j1-delete",
            "Config": {"Labels": ROLE, "Cmd": None, "Image": "i"},
            "State": dict({"StartedAt": "2026-03-02T00:00:00.1234567Z", "FinishedAt": "0001-01-01T00:00:00Z"}, **state)}


def test_snapshots_count_for_the_destroy_rule(spark, tmp_path):
    """A snapshot between the last event and the destroy tells how the container ended."""
    def at(minute, row):
        return row | {"ingest_ts": ts(f"2026-03-02 00:{minute:02}:00")}

    done = {"Status": "exited", "ExitCode": 0}
    events = [
        at(1, dev(1, "start", cid="a", name="ja")), at(5, dev(9, "destroy", cid="a", name="ja")),
        at(1, dev(2, "start", cid="b", name="jb")), at(5, dev(10, "destroy", cid="b", name="jb")),
        at(1, dev(3, "die", cid="c", name="jc", code="0")), at(5, dev(11, "destroy", cid="c", name="jc")),
        at(3, dev(4, "start", cid="d", name="jd")), at(5, dev(12, "destroy", cid="d", name="jd")),
        at(1, dev(5, "destroy", cid="e", name="je")), at(5, dev(13, "destroy", cid="e", name="je")),
    ]
    snapshots = [
        at(2, snap(1, "a", **done)),
        at(6, snap(2, "b", **done)),  # after the destroy: tells nothing about it
        at(2, snap(3, "c", Running=True)),  # newer than the end: running again
        at(2, snap(4, "d", **done)),  # older than the start
        at(0, snap(5, "e", **done)),  # before the first destroy, which it silences; the second has nothing before it
    ]
    events, snapshots = make(spark, "docker_events", events), make(spark, "docker_snapshots", snapshots)
    vanished = {r.seq for r in dk.docker_event_statuses(events, snapshots).collect() if r.message == "destroy"}
    assert vanished == {10, 11, 12, 13}
    events.coalesce(1).write.parquet(str(tmp_path / "in"))
    jobs.docker_forwarding(
        stream_table(spark, str(tmp_path / "in"), "docker_events"), snapshots, str(tmp_path / "out"), str(tmp_path / "ck")).awaitTermination()
    live = jobs.docker_status_table(spark, str(tmp_path / "out")).where("message = 'destroy'").collect()
    assert {r.seq for r in live} == vanished


def test_streamed_destroy_tells_long_seqs_apart(spark, tmp_path):
    """A snapshot that comes right after the start, at the same time, is newer by its seq alone."""
    seq = 226_868_569_895_858_944
    event = lambda minute, n, action: dev(seq + n, action, nano=0) | {"ingest_ts": ts(f"2026-03-02 00:{minute:02}:00")}
    make(spark, "docker_events", [event(1, 0, "create"), event(3, 1, "start"), event(5, 3, "destroy")]).coalesce(1).write.parquet(
        str(tmp_path / "in"))
    done = snap(seq + 2, "c1", Status="exited", ExitCode=0) | {"ingest_ts": ts("2026-03-02 00:03:00")}
    jobs.docker_forwarding(
        stream_table(spark, str(tmp_path / "in"), "docker_events"), make(spark, "docker_snapshots", [done]),
        str(tmp_path / "out"), str(tmp_path / "ck")).awaitTermination()
    assert {r.message for r in jobs.docker_status_table(spark, str(tmp_path / "out")).collect()} == {"create", "start"}


def test_snapshot_statuses_and_reconcile(spark):
    rows = [
        snap(1, "a", Paused=True, Status="paused"),
        snap(2, "b", Status="exited", ExitCode=137, FinishedAt="2026-03-02T01:00:00Z"),
        snap(3, "c", Status="exited", ExitCode=None),
        snap(4, "d"),
        snap(5, "e", Running=True, Status="running"), snap(6, "e", Status="removing"), snap(7, "e", Status="removing"),
        snap(8, "f", Status="created", FinishedAt="garbage"),
    ]
    df = make(spark, "docker_snapshots", rows)
    st = {r.seq: r for r in dk.snapshot_statuses(df).collect()}
    assert st[1].status == "started" and st[1].job_type == "delete" and st[1].job_id == "j1" and st[1].cmd == ""
    assert st[2].status == "finishedWithError" and st[2].timestamp == ts("2026-03-02 01:00:00")
    assert st[3].status == "finishedWithError" and st[4].status == "undefined"
    assert st[1].timestamp == ts("2026-03-02 00:00:00.123456")
    assert st[8].status == "notStarted" and st[8].timestamp == ts("2026-03-03 00:00:00")
    rec = sorted(r.seq for r in dk.reconcile_snapshots(df).collect())
    assert rec == [1, 2, 3, 4, 5, 6, 8]


def kjob(seq, name="j1-upload", typ="MODIFIED", ns="default", **status):
    return {"seq": seq, "ingest_ts": ts("2026-03-02 00:00:00"), "type": typ,
            "metadata": {"name": name, "namespace": ns, "labels": {"jobhub.io/role": "jobstep"},
                         "creation_timestamp": ts("2026-03-01 00:00:00")},
            "spec": {"template": {"metadata": {"labels": {"jobhub.io/job-type": "copy"}},
                                  "spec": {"containers": [{"image": "img", "command": ["run", "it"]}]}}},
            "status": status}


def test_k8s_job_statuses(spark):
    rows = [
        kjob(1),  # all counts null
        kjob(2, active=0, succeeded=0, failed=1),
        kjob(3, conditions=[{"type": "Failed", "status": "True"}], start_time=ts("2026-03-01 01:00:00")),
        kjob(4, succeeded=1, completion_time=ts("2026-03-01 02:00:00")),
        kjob(5, active=1), kjob(6, ns="other", active=1), kjob(7, typ="DELETED"),
    ]
    got = {r.seq: r for r in k8s.job_rows(make(spark, "k8s_jobs", rows)).collect()}
    assert got[1].status == "started" and got[2].status == "undefined"
    assert got[3].status == "finishedWithError" and got[3].timestamp == ts("2026-03-01 01:00:00")
    assert got[4].status == "finishedSuccessfully" and got[5].status == "started"
    assert got[1].job_id == "j1" and got[1].job_type == "copy" and got[1].cmd == "run it"
    assert got[1].timestamp == ts("2026-03-01 00:00:00")
    assert 6 not in got and 7 not in got


def pod(seq, name="j1-upload-x1", job="j1-upload", statuses=None, init=None, typ="MODIFIED", owners="Job"):
    return {"seq": seq, "ingest_ts": ts("2026-03-02 00:00:00"), "type": typ,
            "metadata": {"name": name, "namespace": "default",
                         "labels": {"jobhub.io/role": "jobstep", "job-name": job},
                         "owner_references": [{"kind": owners, "name": job}] if owners else None},
            "status": {"container_statuses": statuses, "init_container_statuses": init}}


def cs(image="img", running=False, code=None, reason=None, message=None):
    return {"name": "main", "image": image, "state": {
        "running": {"started_at": ts("2026-03-02 00:00:00")} if running else None,
        "terminated": {"exit_code": code} if code is not None else None,
        "waiting": {"reason": reason, "message": message} if reason else None}}


def test_pod_failures_and_exit_codes(spark):
    pods = make(spark, "k8s_pods", [
        pod(1, statuses=[cs(reason="ErrImagePull", message="")]),
        pod(2, statuses=None, init=[cs(image="init", code=3), cs(image="bad", reason="InvalidImageName", message="no")]),
        pod(3, statuses=[cs(reason="CrashLoopBackOff")]),
        pod(4, statuses=[cs(reason="ErrImagePull")], owners=None),
        pod(5, name="j2-x", job="j2", statuses=[cs(code=137)], typ="DELETED"),
    ])
    got = {r.seq: r for r in k8s.pod_failures(pods).collect()}
    assert sorted(got) == [1, 2]
    assert got[1].message == "ErrImagePull: pod ErrImagePull" and got[1].exit_code is None
    assert got[2].message == "InvalidImageName: no" and got[2].image == "bad" and got[2].exit_code == 3
    jobs = make(spark, "k8s_jobs", [kjob(10, name="j2", active=0, succeeded=0, failed=1), kjob(11, name="j2", active=1)])
    codes = {r.seq: r.exit_code for r in k8s.attach_exit_codes(k8s.job_rows(jobs), pods).collect()}
    assert codes == {10: 137, 11: None}


def test_status_changes_and_pod_failure_merge(spark):
    jobs = make(spark, "k8s_jobs", [
        kjob(1, active=1), kjob(2, active=1), kjob(3, typ="LISTED", active=1),
        kjob(5, conditions=[{"type": "Failed", "status": "True"}]),
        kjob(6, typ="DELETED"), kjob(7, typ="ADDED", active=1),
    ])
    rows = k8s.job_rows(jobs, include_deleted=True)
    changes = {r.seq: r.previous_status for r in k8s.status_changes(rows).collect()}
    assert changes == {1: None, 3: "started", 5: "started", 7: None}
    pods = make(spark, "k8s_pods", [
        pod(4, statuses=[cs(reason="ErrImagePull")]),  # before the Job failure: emitted
        pod(4, statuses=[cs(reason="ErrImagePull")]) | {"seq": 5},
        pod(4, statuses=[cs(reason="ErrImagePull")]) | {"seq": 8},  # new lifetime after DELETED: emitted
    ])
    merged = k8s.merge_pod_failures(rows, k8s.pod_failures(pods)).collect()
    got = sorted((r.origin, r.seq, r.status, r.previous_status) for r in merged)
    # The pod failure becomes the last status, so the later Job error is not repeated,
    # and a second pod failure in the same lifetime is not emitted.
    assert got == [("job", 1, "started", None), ("job", 3, "started", "started"),
                   ("job", 7, "started", None), ("pod", 4, "finishedWithError", None),
                   ("pod", 8, "finishedWithError", None)]


def test_loggable_pods(spark):
    pods = make(spark, "k8s_pods", [
        pod(1, statuses=[cs(reason="ContainerCreating"), cs(running=True)]),
        pod(2, statuses=[cs(running=True)]),
        pod(3, statuses=[cs(code=0)], owners=None),
        pod(4, statuses=[]),
    ])
    got = {r.seq: (r.log_name, r.first_state) for r in k8s.loggable_pods(pods).collect()}
    assert got == {2: ("j1-upload", "running"), 3: ("j1-upload-x1", "terminated")}
