"""Log parsing, paging and search; entry decoding; replay and numbering."""

import json

from pyspark.sql import Window
from pyspark.sql import functions as F

from jobtrail.operators import logs as lg
from jobtrail.operators.common import number_within
from jobtrail.sources import entries as en
from tests.helpers import data_dir, make, ts


# All rows below are made up for the tests: invented log text, corrupted bytes and payloads.
def chunk(seq, read_id, data=None, outcome=None, source="p1", name="j1-upload"):
    return {"seq": seq, "ingest_ts": ts(f"2026-03-02 00:00:{seq:02d}"), "source_id": source, "name": name,
            "labels": {"jobhub.io/job-type": "copy"}, "read_id": read_id, "chunk": data, "outcome": outcome}


def test_forward_logs(spark):
    rows = [
        chunk(1, 1, b"2026-01-15T12:01:02.123456789Z hello\r\n\r\nnot-a-timestamp hi\x0bthere\xff\n"),
        chunk(2, 1, outcome="eof"),
        chunk(3, 2, b"2026-01-15T12:00:00Z again\n"),  # re-read of a finished log: dropped
        chunk(4, 2, outcome="eof"),
        chunk(5, 3, outcome="deleted"),
        chunk(6, 4, b"2026-01-15T12:00:00Z after delete"), chunk(7, 4, outcome="error"),
    ]
    got = lg.forward_logs(make(spark, "log_chunks", rows)).orderBy("seq", "line_no").collect()
    lines = [(r.seq, r.line_no, r.line, r.eos, r.job_id, r.job_type) for r in got]
    assert lines == [
        (1, 0, "hello", False, "j1", "copy"), (1, 1, "not-a-timestamp hi", False, "j1", "copy"),
        (1, 2, "there�", False, "j1", "copy"), (2, 0, "", True, "j1", "copy"),
        (6, 0, "after delete", False, "j1", "copy"),
    ]
    assert got[0].timestamp == ts("2026-01-15 12:01:02.123456")
    assert got[1].timestamp == ts("2026-03-02 00:00:01") and got[3].timestamp == ts("2026-03-02 00:00:02")


def test_log_pages_tile_the_log(spark):
    logs = spark.read.parquet(f"{data_dir('sf0.01')}/log_events.parquet")
    stored = logs.where(~F.col("eos"))
    pages = [lg.log_page(logs, 7, off) for off in (0, 7, 14, 21)]
    first_pages = pages[0]
    for p in pages[1:]:
        first_pages = first_pages.unionByName(p)
    w = Window.partitionBy("job_id").orderBy(F.col("timestamp").desc(), F.col("seq").desc())
    want = stored.withColumn("r", F.row_number().over(w)).where("r <= 28").select("job_id", "seq")
    assert first_pages.select("job_id", "seq").exceptAll(want).count() == 0
    assert want.exceptAll(first_pages.select("job_id", "seq")).count() == 0
    page = {r.position: r for r in pages[0].where("job_id = 'jid-000000001'").collect()}
    assert sorted(page) == list(range(1, 8)) and page[1].timestamp <= page[7].timestamp


def test_search(spark):
    rows = [{"seq": i, "ingest_ts": ts("2026-03-02 00:00:00"), "event_id": "", "job_id": "j", "job_type": "plugin",
             "container_name": "j", "line": line, "stream": "", "eos": False, "timestamp": ts("2026-03-02 00:00:00")}
            for i, line in enumerate(["Header REQUEST failed", "request, header!", "headers request", "header-request x"])]
    logs = make(spark, "log_events", rows)
    assert sorted(r.seq for r in lg.search_terms(logs, ["REQUEST", "header"]).collect()) == [0, 1, 3]
    assert sorted(r.seq for r in lg.search_phrase(logs, "header, request").collect()) == [0, 3]
    assert lg.search_terms(logs, ["request"], job_type="copy").count() == 0


def test_decode_status_entries(spark):
    good = {"job_id": "j", "job_type": "copy", "status": "started", "exit_code": "3",
            "timestamp": "2026-03-02T00:00:01.5Z"}
    payloads = [
        json.dumps(good), None, json.dumps(dict(good, job_id=5)), '{"job_id": "j"', "[1]",
        json.dumps(dict(good, status="STARTED")), json.dumps(dict(good, exit_code=2.0)),
        json.dumps(dict(good, exit_code=True)), json.dumps(dict(good, previous_status=None, image=None)),
        json.dumps({"job_id": "j", "job_type": "plugin", "status": "undefined"}),
        json.dumps(dict(good, timestamp="not a time")),
    ]
    rows = [{"seq": i, "ingest_ts": ts("2026-03-02 00:00:00"), "stream": "status:1", "entry_id": f"e{i}",
             "data": p.encode() if p is not None else None} for i, p in enumerate(payloads)]
    rows.append({"seq": 99, "ingest_ts": ts("2026-03-02 00:00:00"), "stream": "status:1", "entry_id": "bad",
                 "data": b'{"job_id": "\xff"}'})
    got = {r.seq: r for r in en.decode_entries(make(spark, "stream_entries", rows), "status").collect()}
    assert got[0].reason is None and got[0].exit_code == 3 and got[0].source == "docker"
    assert got[0].timestamp == ts("2026-03-02 00:00:01.5")
    assert got[1].reason == en.MISSING
    assert [got[i].reason for i in (2, 3, 4, 5, 7, 8, 10, 99)] == [en.INVALID] * 8
    assert got[6].reason is None and got[6].exit_code == 2
    assert got[9].reason is None and got[9].timestamp == ts("2026-03-02 00:00:00") and got[9].image == ""
    assert got[2].job_id is None
    good_rows, dead = en.quarantine(make(spark, "stream_entries", rows))
    assert good_rows.count() + dead.count() == len(rows)
    assert {r.origin_id: r.data for r in dead.collect()}["e1"] == bytearray(b"")


def test_number_within_matches_row_number(spark):
    logs = spark.read.parquet(f"{data_dir('sf0.01')}/log_events.parquet").select("job_id", "seq", "line")
    got = number_within(logs, "job_id", "seq", ["line"], "position", buckets=7)
    w = Window.partitionBy("job_id").orderBy("seq", "line")
    want = logs.withColumn("position", F.row_number().over(w))
    cols = ["job_id", "position"]
    assert got.select(cols).exceptAll(want.select(cols)).count() == 0
    assert want.select(cols).exceptAll(got.select(cols)).count() == 0


def test_retention_trims_to_the_limits(spark):
    from jobtrail.operators.maintenance import retain_newest

    entries = spark.read.parquet(f"{data_dir('sf0.01')}/stream_entries.parquet").select("stream", "seq", "entry_id")
    # The newest entry of a stream is stored three times, so a limit can cut through repeats.
    newest = entries.where("stream = 'logs:3'").orderBy(F.desc("seq")).limit(1)
    entries = entries.union(newest).union(newest)
    for limits in ({"status": 7, "logs": 2, "workflow": 0}, {"status": 100, "logs": 10_000}):
        got, rows = {}, {}
        for r in retain_newest(entries, limits).collect():
            got.setdefault(r.stream, []).append(r.seq)
        for r in entries.collect():
            rows.setdefault(r.stream, []).append(r.seq)
        want = {s: sorted(seqs, reverse=True)[:limits.get(s.split(":")[0], len(seqs))] for s, seqs in rows.items()}
        assert {s: sorted(seqs, reverse=True) for s, seqs in got.items()} == {s: seqs for s, seqs in want.items() if seqs}


def test_log_gaps(spark):
    from jobtrail.operators.logs import log_gaps

    def row(job, time, eos=False):
        return {"job_id": job, "job_type": "plugin", "eos": eos, "timestamp": ts(f"2026-03-02 {time}")}

    rows = [
        # Exactly the threshold is no gap; of two equal gaps the earlier is told; rows after the marker don't count.
        row("a", "00:00:00"), row("a", "00:05:00"), row("a", "00:12:00"), row("a", "00:19:00", True), row("a", "03:00:00"),
        row("b", "00:00:01"), row("b", "00:04:59"), row("b", "00:09:00"),
        row("c", "00:30:00"), row("c", "00:00:00"), row("c", "00:00:00"),
    ]
    got = {r.job_id: r for r in log_gaps(make(spark, "log_events", rows)).collect()}
    assert set(got) == {"a", "c"}
    a, c = got["a"], got["c"]
    assert (a.gaps, a.longest_seconds, a.gap_start, a.gap_end, a.ended) == (
        2, 420.0, ts("2026-03-02 00:05:00"), ts("2026-03-02 00:12:00"), True)
    assert (c.gaps, c.longest_seconds, c.ended) == (1, 1800.0, False)


def test_payload_is_exactly_one_object(spark):
    from jobtrail.sources.entries import decode_entries

    good = '{"job_id": "j1", "job_type": "plugin", "status": "started", "event_id": "e"}'
    # Made-up payloads: only the first holds one object and nothing else.
    payloads = [good, good + " trailing", f"{good}, {good}", good + "]", good + '], [1', f"[{good}]", good + ",0"]
    rows = [{"seq": n, "stream": "status:0", "entry_id": f"{n}-0", "data": p.encode(), "ingest_ts": ts("2026-03-02 00:00:00")}
            for n, p in enumerate(payloads)]
    got = {r["seq"]: r["reason"] for r in decode_entries(make(spark, "stream_entries", rows), "status").collect()}
    assert got[0] is None and all(got[n] is not None for n in range(1, len(payloads)))


def test_retry_rows_decode_again(spark):
    from jobtrail.operators.maintenance import retry_entries
    from jobtrail.sources.entries import decode_entries

    triaged = spark.createDataFrame(
        [("status:1", "5-0", b'{"job_id": "j1", "job_type": "plugin", "status": "started"}', "retry", ts("2026-03-02 00:00:01"))],
        "origin_stream string, origin_id string, data binary, state string, last_attempt timestamp")
    row = decode_entries(retry_entries(triaged), "status").first()
    assert row["job_id"] == "j1" and row["reason"] is None
