"""Status state and workflow rules on small hand-made tables."""

import pytest

from jobtrail.operators import status as st
from jobtrail.operators import workflow as wf
from tests.helpers import make, ts

T0 = "2026-03-02 00:00:"


# All events below are made up for the tests (invented jobs and submissions).
def ev(seq, job, step, status, at, arrived=None, event_id=""):
    return {"seq": seq, "ingest_ts": ts(arrived or at), "event_id": event_id, "job_id": job, "job_type": step,
            "status": status, "image": "img", "cmd": "", "message": "", "timestamp": ts(at), "source": "docker"}


def sub(seq, job, at, image="img", entrypoint=("run",)):
    return {"seq": seq, "ingest_ts": ts(at), "job_id": job, "image": image,
            "entrypoint": list(entrypoint) if entrypoint is not None else None, "input_dirs": "in", "output_dir": "out"}


def test_latest_status_rules(spark):
    rows = make(spark, "status_events", [
        ev(1, "j", "plugin", "finishedSuccessfully", T0 + "05"),
        ev(2, "j", "plugin", "started", T0 + "00"),  # late and older: does not replace
        ev(3, "j", "plugin", "confirmed_finishedSuccessfully", T0 + "09"),  # echo: ignored
        ev(4, "k", "copy", "started", T0 + "01"), ev(5, "k", "copy", "finishedWithError", T0 + "01"),
    ])
    first = {(r.job_id, r.job_type): r.status for r in st.latest_status(rows).collect()}
    assert first == {("j", "plugin"): "finishedSuccessfully", ("k", "copy"): "started"}
    terminal = {(r.job_id, r.job_type): r.status for r in st.latest_status(rows, ties="terminal").collect()}
    assert terminal[("k", "copy")] == "finishedWithError"


def test_merge_status_is_strictly_newer(spark):
    events = make(spark, "status_events", [ev(1, "j", "plugin", "started", T0 + "05")])
    table = st.latest_status(events)
    later = make(spark, "status_events", [
        ev(2, "j", "plugin", "finishedSuccessfully", T0 + "05"),  # equal time: stored row stays
        ev(3, "j", "copy", "started", T0 + "01"),
    ])
    merged = {(r.job_id, r.job_type): r.status for r in st.merge_status(table, later).collect()}
    assert merged == {("j", "plugin"): "started", ("j", "copy"): "started"}


def verdict_of(spark, statuses, flags=(None, None)):
    subs = make(spark, "submissions", [sub(1, "j", T0 + "00")])
    status = make(spark, "status_events", [ev(i + 2, "j", s, v, T0 + "10") for i, (s, v) in enumerate(statuses)])
    regs = wf.registrations(wf.plan_submissions(subs, *flags))
    return wf.workflow_verdicts(regs, status, *flags).collect()[0].verdict


OK, ERR = "finishedSuccessfully", "finishedWithError"
ALL_OK = [("copy", OK), ("plugin", OK), ("upload", OK), ("delete", OK)]


@pytest.mark.parametrize("statuses,flags,want", [
    (ALL_OK, (None, None), OK),
    ([("copy", OK), ("plugin", ERR), ("upload", OK), ("delete", OK)], (None, None), ERR),
    ([("copy", OK), ("plugin", "undefined"), ("upload", OK), ("delete", OK)], (None, None), "failed"),
    ([("copy", OK), ("upload", OK), ("delete", OK)], (None, None), "failed"),
    ([("copy", ERR), ("plugin", OK), ("upload", OK), ("delete", OK)], (None, None), "failed"),
    ([("copy", OK), ("plugin", OK), ("delete", OK)], (None, False), OK),
    ([("plugin", OK), ("upload", OK), ("delete", OK)], (False, None), OK),
    ([("copy", OK), ("plugin", ERR), ("delete", OK)], (None, None), "failed"),  # plugin error skips upload
])
def test_verdicts(spark, statuses, flags, want):
    assert verdict_of(spark, statuses, flags) == want


def test_intake_labels(spark):
    subs = make(spark, "submissions", [
        sub(1, "j", T0 + "00"), sub(2, "j", T0 + "01"), sub(3, "k", T0 + "02", image=None),
        sub(4, "k", T0 + "03"), sub(5, " j", T0 + "04", entrypoint=None),
    ])
    got = {r.seq: (r.outcome, r.first_step, r.cpu_limit, r.auid) for r in wf.plan_submissions(subs, False).collect()}
    assert got[1] == ("registered", "plugin", 1000, "cube") and got[2][0] == "already_started"
    assert got[3][0] == "invalid" and got[3][1] is None and got[3][2] is None
    assert got[4][0] == "registered" and got[5][0] == "invalid"


def transitions(spark, status_rows, results=(), flags=(None, None), subs=None):
    subs = make(spark, "submissions", subs or [sub(1, "j", T0 + "00")])
    regs = wf.registrations(wf.plan_submissions(subs, *flags))
    status = make(spark, "status_events", status_rows)
    step_results = make(spark, "step_results", list(results))
    rows = wf.workflow_transitions(regs, status, step_results).orderBy("job_id", "position").collect()
    return [(r.position, r.current_step, r.current_step_status, r.error, r.trigger_seq) for r in rows]


def test_transitions_happy_path(spark):
    got = transitions(spark, [
        ev(2, "j", "copy", "started", T0 + "01"), ev(3, "j", "copy", OK, T0 + "02"),
        ev(4, "j", "plugin", OK, T0 + "03"), ev(5, "j", "plugin", OK, T0 + "03"),  # redelivery ignored
        ev(6, "j", "upload", OK, T0 + "04"), ev(7, "j", "delete", ERR, T0 + "05"),
    ])
    assert got == [
        (1, "copy", "started", None, 1), (2, "plugin", "started", None, 3), (3, "upload", "started", None, 4),
        (4, "delete", "started", None, 6), (5, "cleanup", "started", None, 7),
    ]


def test_transitions_discard_out_of_turn_and_early_rows(spark):
    got = transitions(spark, [
        ev(0, "j", "copy", OK, T0 + "00", arrived="2026-03-01 23:59:59"),  # before registration
        ev(2, "j", "plugin", OK, T0 + "01"),  # not the current step: discarded, not buffered
        ev(3, "j", "copy", "undefined", T0 + "02"), ev(4, "j", "plugin", OK, T0 + "03"),
    ])
    assert got == [(1, "copy", "started", None, 1), (2, "delete", "started", None, 3)]


def test_transitions_with_step_results(spark):
    results = [
        {"seq": 3, "ingest_ts": ts(T0 + "03"), "job_id": "j", "step": "plugin", "status": ERR, "error": "launch failed"},
        {"seq": 5, "ingest_ts": ts(T0 + "05"), "job_id": "j", "step": "delete", "status": OK, "error": ""},
    ]
    got = transitions(spark, [ev(2, "j", "copy", OK, T0 + "02")], results)
    assert got == [
        (1, "copy", "started", None, 1), (2, "plugin", "started", None, 2),
        (3, "plugin", ERR, "launch failed", 3), (4, "delete", "started", None, 3),
        (5, "cleanup", "started", None, 5),
    ]


def test_cleanup_readiness_and_state(spark):
    subs = make(spark, "submissions", [sub(1, "j", T0 + "00"), sub(2, "k", T0 + "00")])
    regs = wf.registrations(wf.plan_submissions(subs, False, False))
    status = make(spark, "status_events", [
        ev(3, "j", "plugin", OK, T0 + "01"), ev(4, "j", "delete", OK, T0 + "02"),
        ev(5, "k", "plugin", OK, T0 + "01"), ev(6, "k", "delete", OK, "2026-03-02 00:10:00"),
    ])
    results = make(spark, "step_results", [])
    moves = wf.workflow_transitions(regs, status, results)
    ledger = make(spark, "log_events", []).select("job_id", "job_type", "ingest_ts").withColumnRenamed(
        "ingest_ts", "flushed_at")
    as_of = "2026-03-02T00:10:05Z"
    ready = {r.job_id: (r.ready, r.forced, r.waiting_on) for r in wf.cleanup_readiness(moves, status, ledger, as_of).collect()}
    # j: both steps terminal and quiet long enough; k: delete ended 5 s ago and cleanup began 5 s ago.
    assert ready == {"j": (True, False, []), "k": (False, False, ["delete"])}
    verdicts = wf.workflow_verdicts(regs, status, False, False)
    state = {r.job_id: (r.current_step, r.status)
             for r in wf.workflow_state(regs, moves, wf.cleanup_readiness(moves, status, ledger, as_of), verdicts, as_of).collect()}
    assert state == {"j": ("completed", OK), "k": ("cleanup", "running")}
    later = "2026-03-02T00:11:06Z"
    forced = {r.job_id: r.forced for r in wf.cleanup_readiness(moves, status, ledger, later).collect()}
    assert forced == {"j": False, "k": False}  # both drained by then
