"""Sinks round-trip: what is written reads back (and decodes) to the same rows."""

import os

import pytest
from pyspark.sql import functions as F

from jobtrail.operators import logs as lg
from jobtrail.sources import sinks
from jobtrail.sources.commits import read_runs
from jobtrail.sources.entries import decode_entries
from jobtrail.sources.tables import read_table
from tests.helpers import data_dir, make, ts

STATUS_FIELDS = ["event_id", "job_id", "job_type", "status", "previous_status", "image", "cmd", "message",
                 "exit_code", "timestamp", "source"]


def test_status_events_round_trip_through_shards(spark, tmp_path):
    events = read_table(spark, data_dir("sf0.01"), "status_events")
    path = str(tmp_path / "status_stream")
    sinks.write_events(events, path, num_shards=8)
    written = spark.read.parquet(path)
    assert written.select("shard").distinct().count() <= 8
    entries = written.select("seq", F.lit(None).cast("timestamp").alias("ingest_ts"), "stream",
                             F.col("seq").cast("string").alias("entry_id"), "data")
    decoded = decode_entries(entries, "status")
    assert decoded.where(F.col("reason").isNotNull()).count() == 0
    cols = ["seq"] + STATUS_FIELDS
    assert decoded.select(cols).exceptAll(events.select(cols)).count() == 0
    assert events.select(cols).exceptAll(decoded.select(cols)).count() == 0
    per_job = written.groupBy(F.get_json_object(F.col("data").cast("string"), "$.job_id")).agg(
        F.countDistinct("shard").alias("n"))
    assert per_job.where("n > 1").count() == 0


def test_log_store_repeats_runs_and_expires_days(spark, tmp_path):
    d = data_dir("sf0.01")
    logs = read_table(spark, d, "log_events")
    ledger = lg.flush_ledger(logs, read_table(spark, d, "step_results"))
    lines_path, ledger_path = str(tmp_path / "lines"), str(tmp_path / "ledger")
    assert sinks.read_log_store(spark, lines_path) is None
    early, late = logs.where("crc32(job_id) % 2 = 0"), logs.where("crc32(job_id) % 2 = 1")
    # The first run fails between the lines and the ledger and is repeated.
    assert sinks.store_log_lines(early, lines_path, "a")
    assert not sinks.ingest_logs(early, ledger, lines_path, ledger_path, "a")
    assert sinks.ingest_logs(late, ledger, lines_path, ledger_path, "b")
    assert not sinks.ingest_logs(late, ledger, lines_path, ledger_path, "b")
    stored, expected = sinks.read_log_store(spark, lines_path), lg.stored_lines(logs)
    cols = ["seq", "event_id", "job_id", "line", "timestamp"]
    assert stored.select(cols).exceptAll(expected.select(cols)).isEmpty() and stored.count() == expected.count()
    assert sinks.read_ledger(spark, ledger_path).exceptAll(ledger).isEmpty()
    assert not sinks.store_log_lines(logs.where(F.col("eos")), str(tmp_path / "empty"), "a")
    assert not os.path.exists(str(tmp_path / "empty"))

    middle = stored.agg(F.expr("percentile(unix_micros(timestamp), 0.5)")).first()[0]
    as_of = F.timestamp_micros(F.lit(int(middle))) + F.expr("interval 90 days")
    before = {str(p): p.stat().st_mtime_ns for p in (tmp_path / "lines").rglob("*.parquet")}
    unused = [path.removeprefix("file:") for path in sinks.expire_log_store(spark, lines_path, as_of, 90)]
    assert all(os.stat(path).st_mtime_ns == at for path, at in before.items())
    kept, expected = sinks.read_log_store(spark, lines_path), lg.expire_logs(logs, as_of, 90)
    assert 0 < kept.count() == expected.count() < stored.count()
    read = {r[0].removeprefix("file://") for r in kept.select(F.input_file_name()).distinct().collect()}
    assert unused and not any(file.startswith(folder + "/") for file in read for folder in unused)
    # An earlier cut brings nothing back.
    sinks.expire_log_store(spark, lines_path, as_of, 900)
    assert sinks.read_log_store(spark, lines_path).count() == expected.count()


def test_run_ids_are_plain_names(spark, tmp_path):
    with pytest.raises(ValueError):
        sinks.append_run(spark.range(1), str(tmp_path), "../x")


def test_registrations_survive_a_restart(spark, tmp_path):
    from jobtrail.operators.workflow import plan_submissions

    made = lambda seq, job, image="img": {
        "seq": seq, "job_id": job, "image": image, "entrypoint": ["run"], "ingest_ts": ts(f"2026-03-01T00:00:0{seq}")}
    path = str(tmp_path / "registrations")
    first = plan_submissions(make(spark, "submissions", [made(1, "a"), made(2, "a"), made(3, "b", None)]))
    later = plan_submissions(make(spark, "submissions", [made(4, "a"), made(5, "b"), made(6, "c")]))
    sinks.append_registrations(first, path, "1")
    for _ in range(2):
        rows = sinks.append_registrations(later, path, "2")
        assert sorted((r["job_id"], r["seq"]) for r in rows.collect()) == [("a", 1), ("b", 5), ("c", 6)]


def test_publish_workflow_in_runs(spark, tmp_path):
    from jobtrail.plans import workflow

    d, out = data_dir("sf0.001"), str(tmp_path / "out")
    early = "2026-03-10T00:00:00Z"
    first = workflow.publish_workflow(spark, d, out, "early", early)
    n_early = read_runs(spark, first["history"]).count()
    assert n_early == workflow.workflow_event_log(spark, d, early).count()
    for _ in range(2):
        later = workflow.publish_workflow(spark, d, out, "late")
        history = read_runs(spark, later["history"])
        assert history.count() == history.select("event_id").distinct().count() > n_early
        per_job = history.groupBy("job_id").agg(F.count("*").alias("n"), F.max("id").alias("last"), F.countDistinct("id").alias("ids"))
        assert per_job.where("n <> last or n <> ids").isEmpty()
    state, ledger = spark.read.parquet(later["state"]), spark.read.parquet(later["ledger"])
    assert state.count() == workflow.workflow_state(spark, d).count() == read_runs(spark, later["registrations"]).count()
    assert ledger.join(state.where("current_step = 'completed'"), "job_id").isEmpty()
