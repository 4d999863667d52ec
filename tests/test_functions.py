"""Column rules: content ids, shards, job identity, time parsing, severity, tokens."""

import pytest
from pyspark.sql import functions as F

from jobtrail.functions.identity import job_id_of, job_type_of
from jobtrail.functions.ids import log_content_id, shard_of, status_content_id, workflow_content_id
from jobtrail.functions.text import parse_iso8601, parse_rfc3339, severity, tokens
from tests.helpers import ts


def one(spark, col, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(col).collect()]


def test_status_content_ids(spark):
    rows = [
        ("test-job-1", "plugin", "started", ts("2026-01-15 12:00:00"), "f84837d061c84916a7810ce0"),
        ("test-job-1", "plugin", "started", ts("2026-01-15 12:00:00.120000"), "42e958812da7497b381b5610"),
        ("test-job-1", "plugin", "finishedSuccessfully", ts("2026-01-15 12:05:00"), "c5fcb1b0dfdc0c15a3b39916"),
        ("test-job-1", "plugin", "confirmed_finishedSuccessfully", ts("2026-01-15 12:05:00"), "894bcd8ff4e7b7d71d702010"),
    ]
    df = spark.createDataFrame(rows, "j string, t string, s string, ts timestamp, want string")
    got = df.select(status_content_id(F.col("j"), F.col("t"), F.col("s"), F.col("ts")).alias("id"), "want").collect()
    assert [r.id for r in got] == [r.want for r in got]


def test_log_and_workflow_content_ids(spark):
    df = spark.createDataFrame(
        [("test-job-1", "plugin", "test-job-1", "stdout", ts("2026-01-15 12:01:00"), "Processing file 1/10..."),
         ("test-job-1", "plugin", "", "stdout", ts("2026-01-15 12:06:00"), "")],
        "j string, t string, c string, s string, ts timestamp, l string",
    )
    ids = [r[0] for r in df.select(log_content_id(*[F.col(c) for c in ["j", "t", "c", "s", "ts", "l"]])).collect()]
    assert ids == ["588aa0e93c83aa4749a33bea", "04865fb320104d10fe719e40"]
    wf = spark.createDataFrame(
        [("job-x", "plugin", "started", "running", None), ("job-x", "plugin", "finishedWithError", "running", "oh no")],
        "j string, a string, b string, c string, e string",
    )
    ids = [r[0] for r in wf.select(workflow_content_id(*[F.col(c) for c in "jabce"])).collect()]
    assert ids == ["9b9a9a1fec74e330b8b7ffc8", "a5f299b0e1141c0da2466d5e"]


@pytest.mark.parametrize("n,expected", [(8, [1, 6, 3, 6]), (7, [0, 0, 0, 4])])
def test_shards(spark, n, expected):
    got = one(spark, shard_of(F.col("j"), n), [("test-job-1",), ("job-1",), ("job-2",), ("job-abc",)], "j string")
    assert got == expected


def test_shard_matches_python_hash(spark):
    import hashlib

    ids = [f"jid-{i:09d}" for i in range(200)] + ["", " lead", "ünï"]
    got = one(spark, shard_of(F.col("j"), 13), [(i,) for i in ids], "j string")
    want = [int.from_bytes(hashlib.md5(i.encode()).digest()[:8], "big") % 13 for i in ids]
    assert got == want


def test_job_identity(spark):
    rows = [
        ("abc-123-copy", {}, "abc-123", "copy"),
        ("mycopy", {}, "mycopy", "plugin"),
        ("abc-123-copy", {"io.jobhub.job_type": "delete"}, "abc-123", "delete"),
        ("abc-upload", {"io.jobhub.job_type": "sidecar", "jobhub.io/job-type": "copy"}, "abc", "upload"),
        ("abc-delete", {"io.jobhub.job_type": "", "jobhub.io/job-type": "copy"}, "abc", "copy"),
        ("x-copy-copy", {}, "x-copy", "copy"),
        ("-copy", None, "", "copy"),
    ]
    df = spark.createDataFrame(rows, "n string, l map<string,string>, id string, t string")
    keys = ["io.jobhub.job_type", "jobhub.io/job-type"]
    got = df.select(job_id_of(F.col("n")).alias("a"), job_type_of(F.col("n"), F.col("l"), keys).alias("b"), "id", "t")
    for r in got.collect():
        assert (r.a, r.b) == (r.id, r.t)


def test_rfc3339(spark):
    never = one(spark, F.unix_micros(parse_rfc3339(F.col("s"))), [("0001-01-01T00:00:00Z",)], "s string")
    assert never == [-62135596800000000]
    got = one(
        spark, F.when(F.year(parse_rfc3339(F.col("s"))) > 1, parse_rfc3339(F.col("s"))),
        [("2026-01-15T12:01:02.123456789Z",), ("not-a-timestamp",), ("2026-01-15T12:01:02+02:00",),
         ("0001-01-01T00:00:00Z",), ("2026-02-30T00:00:00Z",), ("2026-01-15",)],
        "s string",
    )
    assert got[0] == ts("2026-01-15 12:01:02.123456")
    assert got[1] is None
    assert got[2] == ts("2026-01-15 10:01:02")
    assert got[4] is None and got[5] is None


def test_iso8601(spark):
    got = one(
        spark, parse_iso8601(F.col("s")),
        [("2026-03-02T00:18:34.404103+00:00",), ("2026-03-02T00:18:34Z",), ("2026-03-02 00:18:34",),
         ("not a time",), ("",), ("2026-03-02T01:18:34.5+0100",)],
        "s string",
    )
    assert got[:3] == [ts("2026-03-02 00:18:34.404103"), ts("2026-03-02 00:18:34"), ts("2026-03-02 00:18:34")]
    assert got[3] is None and got[4] is None
    assert got[5] == ts("2026-03-02 00:18:34.5")


def test_severity_rules(spark):
    cases = [
        ("[error] disk", "error"), ("x [Critical] y", "error"), ("[warning] low", "warn"), ("[WARN]", "warn"),
        ("Traceback (most recent call last):", "error"), ("ValueError: bad", "error"),
        ("KeyError: volume", "error"), ("DeprecationWarning: old", "warn"), ("  ERROR step", "error"),
        ("FATAL: x", "error"), ("\tWARNING low", "warn"), (" WARN: x", "warn"), ("error lower", None),
        ("valueError: x", None), ("ERRORS here", None), ("", None), ("all good", None),
        ("[warn] then [error]", "error"), ("WARNING: [ERROR]", "error"),
    ]
    got = one(spark, severity(F.col("l")), [(c,) for c, _ in cases], "l string")
    assert got == [want for _, want in cases]


def test_tokens(spark):
    got = one(spark, tokens(F.col("l")), [("Héllo, WORLD_x 12!",), ("",)], "l string")
    assert got == [["héllo", "world", "x", "12"], []]


def test_tokens_are_cut_before_they_are_lower_cased(spark):
    got = one(spark, tokens(F.col("l")), [("İstanbul 2½ kg",)], "l string")
    assert [[len(t) for t in row] for row in got] == [[9, 1, 2]]
