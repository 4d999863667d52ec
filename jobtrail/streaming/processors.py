"""Keyed stateful processors for ``transformWithStateInPandas``, and for ``transformWithState`` where keys have few rows.

Each processor sees, per key and micro-batch, the key's new rows; it sorts
them into arrival order and folds them into a small state kept in RocksDB, so
the fold continues across batch boundaries and restarts. Python runs here only
per key and batch; parsing and attribution happen in Spark before and after.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import Row
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from jobtrail.functions.vocab import ERR, OK, STARTED, TERMINAL, UNDEFINED


def _frames(rows) -> pd.DataFrame:
    parts = list(rows)
    return pd.concat(parts, ignore_index=True) if len(parts) > 1 else parts[0]


class FirstArrival(StatefulProcessor):
    """Keep the first arrival (lowest ``seq``) of every key; later rows are dropped.

    With ``horizon_ms`` the memory of a key is cleared by an event-time timer
    once the watermark passes the first arrival plus the horizon.
    """

    def __init__(self, columns: list[str], horizon_ms: int | None = None):
        self.columns = columns
        self.horizon_ms = horizon_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.seen = handle.getValueState("seen", StructType([StructField("seen", BooleanType())]))

    def handleInputRows(self, key, rows, timerValues):
        if self.seen.exists():
            return
        first = min(rows, key=lambda row: (row["seq"] is None, row["seq"]))
        self.seen.update((True,))
        if self.horizon_ms is not None:
            self.handle.registerTimer(int(first["ingest_ts"].timestamp() * 1000) + self.horizon_ms)
        yield Row(*self.columns)(*(first[name] for name in self.columns))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        self.seen.clear()
        return iter([])

    def close(self) -> None:
        pass


class ContainerLifecycle(StatefulProcessor):
    """Per container: drop copies, and turn ``destroy`` into ``undefined`` when it vanished.

    Input rows carry the status that the event itself reports (null for destroy)
    and the newest snapshot before it. A destroy is reported unless the newest
    event or snapshot since the last destroy was terminal.
    """

    def __init__(self, columns: list[str]):
        self.columns = columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        schema = StructType([
            StructField("arrived", LongType()),
            StructField("seq", LongType()),
            StructField("status", StringType()),
        ])
        self.state = handle.getValueState("last", schema)

    def handleInputRows(self, key, rows, timerValues):
        last = self.state.get()
        for row in sorted(rows, key=lambda row: (row["arrived"], row["seq"])):
            at = (row["arrived"], row["seq"])
            if last is not None and at == tuple(last[:2]):
                continue
            status = row["own_status"]
            if row["message"] == "destroy":
                seen = row["seen_at"] is not None and (last is None or (row["seen_at"], row["seen_seq"]) > tuple(last[:2]))
                before = row["seen_status"] if seen else last and last[2]
                status = None if before in TERMINAL else UNDEFINED
            last = (*at, row["own_status"])
            if status is not None:
                yield Row(*self.columns)(*(status if name == "status" else row[name] for name in self.columns))
        self.state.update(tuple(last))

    def close(self) -> None:
        pass


class ReadTracker(StatefulProcessor):
    """Per log source: drop re-reads of a finished log and mark clean ends.

    A read is dropped when an earlier read ended with ``eof`` and no
    ``deleted`` outcome came since. Kept data chunks pass through; a kept
    read's ``eof`` row passes through as its end marker.
    """

    def __init__(self, columns: list[str]):
        self.columns = columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        schema = StructType([
            StructField("finished", BooleanType()),
            StructField("read_id", LongType()),
            StructField("dropped", BooleanType()),
        ])
        self.state = handle.getValueState("source", schema)

    def handleInputRows(self, key, rows, timerValues):
        pdf = _frames(rows).sort_values("seq", kind="stable")
        finished, cur_read, dropped = self.state.get() if self.state.exists() else (False, None, False)
        keep = []
        for read_id, outcome in zip(pdf["read_id"], pdf["outcome"]):
            if cur_read is None or read_id != cur_read:
                cur_read, dropped = int(read_id), bool(finished)
            if outcome == "deleted":
                finished = False
                keep.append(False)
            elif outcome == "eof":
                keep.append(not dropped)
                finished = True
            elif isinstance(outcome, str):
                keep.append(False)
            else:
                keep.append(not dropped)
        self.state.update((bool(finished), cur_read, bool(dropped)))
        out = pdf[keep]
        if len(out):
            yield out[self.columns]

    def close(self) -> None:
        pass


class JobWatch:
    """The status events of a job's Kubernetes Jobs: changes of status, and one pod failure per lifetime.

    Rows are Job events (ADDED, MODIFIED, LISTED, DELETED), pod failures and exit
    codes of pods, told apart by ``origin``. Per Job name they are folded in
    (arrived, seq) order with the last status and a failure flag; DELETED clears
    both. Of events with equal ``ids`` the one with the lowest seq counts.
    """

    def __init__(self, ids: list[str]):
        self.ids = ids

    def __call__(self, rows: list[dict]) -> dict[tuple, dict]:
        codes = {}
        for row in sorted((r for r in rows if r["origin"] == "code"), key=lambda r: (r["pod_name"], r["pos"], r["seq"])):
            codes.setdefault(row["job_name"], row["exit_code"])
        last, failed, events = {}, set(), []
        for row in sorted((r for r in rows if r["origin"] != "code"), key=lambda r: (r["arrived"], r["seq"], r["origin"])):
            name, kind, status = row["job_name"], row.get("type"), row["status"]
            before, event = last.get(name), None
            if row["origin"] == "pod":
                if name not in failed and before not in (OK, ERR):
                    event = row
                    failed.add(name)
                    last[name] = ERR
            elif kind == "DELETED":
                last.pop(name, None)
                failed.discard(name)
            else:
                if kind == "LISTED" or status != before:
                    code = codes.get(name) if status in TERMINAL else None
                    event = row | {"previous_status": before, "exit_code": code}
                last[name] = status
            if event is not None:
                events.append(event)
        out = {}
        for event in sorted(events, key=lambda e: (e["seq"], e["origin"])):
            out.setdefault(tuple(event[name] for name in self.ids), event)
        return out


class WorkflowWatch:
    """The moves of a job's workflow, from its registration to its verdict.

    Rows are valid submissions, statuses, step results (of steps that ended
    without a container) and log ends, told apart by ``kind`` and taken in order
    of (ingest_ts, seq). A job in cleanup completes as soon as every step with a
    status is drained: its log has ended less than ``flush_ttl`` seconds ago, or
    it ended ``quiet`` seconds ago; at the latest it completes ``force`` seconds
    after entering cleanup. The closing event carries the time at which it is due.
    """

    def __init__(self, steps: list[str], quiet: float = 10, flush_ttl: float = 3600, force: float = 60):
        self.steps = steps
        self.quiet, self.flush_ttl, self.force = (dt.timedelta(seconds=s) for s in (quiet, flush_ttl, force))

    def __call__(self, rows: list[dict]) -> dict[tuple, dict]:
        registered = min((r for r in rows if r["kind"] == "submission"), key=lambda r: r["seq"], default=None)
        if registered is None:
            return {}
        rows = sorted((r for r in rows if r["kind"] != "submission"), key=lambda r: (r["ingest_ts"], r["seq"], r["kind"] == "result"))
        moves, current, flushed = [], {}, {}

        def move(step, status, row, error=None):
            moves.append({
                "job_id": row.get("job_id"), "position": len(moves) + 1, "current_step": step, "current_step_status": status,
                "workflow_status": "running", "error": error, "trigger_seq": row["seq"], "seq": row["seq"], "timestamp": row["ingest_ts"]})

        move(self.steps[0], STARTED, registered)
        for n, row in enumerate([registered, *rows]):
            step, status, error, last = row.get("step"), row.get("status"), row.get("error"), moves[-1]
            if row["kind"] == "status":
                best = current.get(step)
                if best is None or (row["timestamp"], -row["seq"]) > (best["timestamp"], -best["seq"]):
                    current[step] = row
            elif row["kind"] in ("flush", "result"):
                flushed[step] = _time(row["ingest_ts"])
            later = (row["ingest_ts"], row["seq"]) > (last["timestamp"], last["seq"])
            if later and step == last["current_step"] != "cleanup" and (error or status in TERMINAL):
                if error:
                    move(step, ERR, row, error)
                move(self._next(step, ERR if error else status), STARTED, row)
            if moves[-1]["current_step"] == "cleanup":
                due = self._due(_time(moves[-1]["timestamp"]), _time(row["ingest_ts"]), current, flushed)
                if n == len(rows) or due < _time(rows[n]["ingest_ts"]):
                    closing = {"current_step": "completed", "current_step_status": OK, "workflow_status": self._verdict(current)}
                    moves.append(moves[-1] | closing | {
                        "position": len(moves) + 1, "trigger_seq": None, "timestamp": due.strftime("%Y-%m-%dT%H:%M:%S.%fZ")})
                    break
        return {(event["position"],): event for event in moves}

    def _next(self, step: str, status: str) -> str:
        if step == "delete":
            return "cleanup"
        if step == "copy" and status == OK:
            return "plugin"
        return "upload" if step == "plugin" and status == OK and "upload" in self.steps else "delete"

    def _due(self, cleanup: dt.datetime, now: dt.datetime, current: dict, flushed: dict) -> dt.datetime:
        """When the job completes if nothing more arrives after ``now``."""
        now, forced = max(now, cleanup), max(now, cleanup + self.force)
        drained = [now]
        for step, row in current.items():
            if step not in flushed or now - flushed[step] >= self.flush_ttl:
                drained.append(_time(row["timestamp"]) + self.quiet if row["status"] in TERMINAL else forced)
        return min(max(drained), forced)

    def _verdict(self, current: dict) -> str:
        ends = {step: current[step]["status"] if step in current else None for step in self.steps}
        failed = any(end != OK and not (step == "plugin" and end == ERR) for step, end in ends.items())
        return "failed" if failed else ends["plugin"]


def _time(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)
