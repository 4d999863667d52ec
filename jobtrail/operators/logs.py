"""Log operators: parse container output, mark complete logs, page, search, report.

Stored lines are log events without the end-of-stream flag. Rows stored twice
count twice everywhere (log ingest does not deduplicate unless asked to).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtrail.functions.identity import job_id_of, job_type_of
from jobtrail.functions.ids import keep_or_mint, log_content_id
from jobtrail.functions.text import LINE_BREAKS, parse_rfc3339, severity, tokens
from jobtrail.functions.vocab import DOCKER_TYPE_LABEL, K8S_TYPE_LABEL, TERMINAL
from jobtrail.operators.common import first_per_key, near_newest, to_ts, top_per_key
from jobtrail.operators.status import current_rows

STEP_KEY = ["job_id", "job_type"]


def stored_lines(logs: DataFrame) -> DataFrame:
    """Log lines that are stored: every row without the end-of-stream flag."""
    return logs.where(~F.col("eos"))


def kept_reads(chunks: DataFrame) -> DataFrame:
    """Reads of each source that are not re-reads of an already finished log.

    A read is dropped when an earlier read of the same source ended cleanly
    (``eof``) and no ``deleted`` outcome came after that end. The decision is
    made on one summary row per read, so a source with very many chunks never
    has to be handled in one task.
    """
    reads = chunks.groupBy("source_id", "read_id").agg(
        F.max(F.when(F.col("outcome") == "eof", F.col("seq"))).alias("eof_seq"),
        F.max(F.when(F.col("outcome") == "deleted", F.col("seq"))).alias("deleted_seq"),
    )
    before = Window.partitionBy("source_id").orderBy("read_id").rowsBetween(Window.unboundedPreceding, -1)
    last_eof = F.max("eof_seq").over(before)
    last_deleted = F.max("deleted_seq").over(before)
    finished = last_eof.isNotNull() & (last_deleted.isNull() | (last_deleted < last_eof))
    return reads.withColumn("__dropped", finished).where(~F.col("__dropped")).select(
        "source_id", "read_id"
    )


def parse_chunks(chunks: DataFrame, carry=("source_id", "read_id", "name", "labels")) -> DataFrame:
    """Split data chunks into one log event per non-empty line.

    Chunks are decoded as UTF-8 with replacement and split at every line break
    Python recognises, each chunk on its own. A leading RFC 3339 time followed
    by a space gives the line's time (cut to microseconds); otherwise the whole
    text is the line and the chunk's arrival time is used. ``carry`` columns
    are passed through.
    """
    data = chunks.where(F.col("chunk").isNotNull())
    text = F.make_valid_utf8(F.col("chunk").cast("string"))
    pieces = F.filter(F.split(text, LINE_BREAKS), lambda s: s != "")
    lines = data.select(
        "seq", "ingest_ts", *carry, F.posexplode(pieces).alias("line_no", "__raw"),
    )
    head = F.substring_index(F.col("__raw"), " ", 1)
    rest = F.when(
        F.instr(F.col("__raw"), " ") > 0,
        F.expr("substring(__raw, instr(__raw, ' ') + 1)"),
    ).otherwise(F.lit(""))
    parsed = parse_rfc3339(head)
    return lines.select(
        "seq", F.col("line_no").cast("int").alias("line_no"), *carry,
        F.when(parsed.isNotNull(), rest).otherwise(F.col("__raw")).alias("line"),
        F.lit(False).alias("eos"),
        F.coalesce(parsed, F.col("ingest_ts")).alias("timestamp"),
    )


def end_markers(eof_rows: DataFrame, carry=("source_id", "read_id", "name", "labels")) -> DataFrame:
    """One end-of-stream event per clean end of a read, at the outcome row's arrival."""
    return eof_rows.select(
        "seq", F.lit(0).alias("line_no"), *carry,
        F.lit("").alias("line"), F.lit(True).alias("eos"), F.col("ingest_ts").alias("timestamp"),
    )


def attribute_chunks(chunks: DataFrame) -> DataFrame:
    """Add ``job_id`` / ``job_type`` to raw reads from the source name and labels."""
    keys = [DOCKER_TYPE_LABEL, K8S_TYPE_LABEL]
    return chunks.withColumn("job_id", job_id_of(F.col("name"))).withColumn(
        "job_type", job_type_of(F.col("name"), F.col("labels"), keys)
    )


def as_log_events(events: DataFrame) -> DataFrame:
    """Final log-event columns of parsed lines and markers."""
    return events.select(
        "seq", "line_no", "source_id", "read_id", "job_id", "job_type",
        F.col("name").alias("container_name"), "line", F.lit("").alias("stream"), "eos", "timestamp",
    )


def forward_logs(chunks: DataFrame) -> DataFrame:
    """Raw output reads -> log events, with one end-of-stream marker per clean read."""
    keep = kept_reads(chunks)
    rows = attribute_chunks(chunks.join(keep, ["source_id", "read_id"], "left_semi"))
    carry = ("source_id", "read_id", "name", "job_id", "job_type")
    lines = parse_chunks(rows, carry)
    markers = end_markers(rows.where(F.col("outcome") == "eof"), carry)
    return as_log_events(lines.unionByName(markers))


def with_log_ids(logs: DataFrame) -> DataFrame:
    """Replace empty ``event_id`` values by the log content id; flag them as ``minted``."""
    minted = log_content_id(
        F.col("job_id"), F.col("job_type"), F.col("container_name"), F.col("stream"),
        F.col("timestamp"), F.col("line"),
    )
    empty = F.col("event_id").isNull() | (F.col("event_id") == "")
    return logs.withColumn("minted", empty).withColumn("event_id", keep_or_mint(F.col("event_id"), minted))


def dedup_logs(logs: DataFrame) -> DataFrame:
    """The first arrival (lowest ``seq``) of every log event id."""
    return first_per_key(with_log_ids(logs).drop("minted"), ["event_id"], [F.col("seq").asc()])


def flush_ledger(logs: DataFrame, step_results: DataFrame) -> DataFrame:
    """Time each step's log became complete: an end-of-stream marker or a containerless end."""
    markers = logs.where(F.col("eos")).select("job_id", "job_type", "ingest_ts")
    ended = step_results.select("job_id", F.col("step").alias("job_type"), "ingest_ts")
    return (
        markers.unionByName(ended)
        .groupBy("job_id", "job_type")
        .agg(F.max("ingest_ts").alias("flushed_at"))
    )


def classify(logs: DataFrame) -> DataFrame:
    """Every stored line with its severity label (error, warn or null)."""
    return stored_lines(logs).withColumn("severity", severity(F.col("line")))


def log_page(logs: DataFrame, limit: int = 1000, offset: int = 0, jobs: DataFrame | None = None) -> DataFrame:
    """A page of each job's log counted from the newest line, returned oldest first.

    Old lines of very noisy jobs are left out before the ranking, so such a job
    costs no more than a quiet one. Totals come from a partial aggregate.
    """
    rows = stored_lines(logs)
    if jobs is not None:
        rows = rows.join(jobs.select("job_id"), "job_id", "left_semi")
    order = [F.col("timestamp").desc(), F.col("seq").desc()]
    recent = near_newest(rows, "job_id", "timestamp", offset + limit)
    ranked = top_per_key(recent, ["job_id"], order, offset + limit, "__rank").where(F.col("__rank") > offset)
    totals = rows.groupBy("job_id").agg(F.count("*").alias("total"))
    page = ranked.join(totals, "job_id", "inner")
    size = F.least(F.lit(limit).cast("bigint"), F.col("total") - F.lit(offset))
    return page.select(
        "job_id",
        (size - (F.col("__rank") - F.lit(offset)) + 1).cast("int").alias("position"),
        "seq", "timestamp", "line", "total",
    )


def _query_tokens(words: Sequence[str]) -> F.Column:
    """Tokens of the search words, tokenised exactly like the lines."""
    return F.flatten(F.array(*[tokens(F.lit(w)) for w in words]))


def search_terms(
    logs: DataFrame,
    terms: Sequence[str],
    job_id: str | None = None,
    job_type: str | None = None,
    container_name: str | None = None,
    stream: str | None = None,
    start=None,
    end=None,
) -> DataFrame:
    """Stored lines whose tokens include every search token, with optional exact filters."""
    if not terms:
        raise ValueError("at least one search term is required")
    rows = stored_lines(logs)
    for col, value in (("job_id", job_id), ("job_type", job_type),
                       ("container_name", container_name), ("stream", stream)):
        if value is not None:
            rows = rows.where(F.col(col) == value)
    if start is not None:
        rows = rows.where(F.col("timestamp") >= to_ts(start))
    if end is not None:
        rows = rows.where(F.col("timestamp") < to_ts(end))
    wanted = _query_tokens(terms)
    line_tokens = tokens(F.col("line"))
    hit = (F.size(wanted) > 0) & F.forall(wanted, lambda t: F.array_contains(line_tokens, t))
    return rows.where(hit).select("seq", "job_id", "job_type", "timestamp", "line")


def search_phrase(logs: DataFrame, phrase: str, job_id: str | None = None) -> DataFrame:
    """Stored lines whose token sequence contains the phrase's tokens contiguously."""
    rows = stored_lines(logs)
    if job_id is not None:
        rows = rows.where(F.col("job_id") == job_id)
    wanted = tokens(F.lit(phrase))
    padded_line = F.concat(F.lit(" "), F.array_join(tokens(F.col("line")), " "), F.lit(" "))
    padded_phrase = F.concat(F.lit(" "), F.array_join(wanted, " "), F.lit(" "))
    hit = (F.size(wanted) > 0) & F.contains(padded_line, padded_phrase)
    return rows.where(hit).select("seq", "job_id", "timestamp", "line")


def expire_logs(logs: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Stored lines within the retention period; older lines are dropped."""
    cut = to_ts(as_of) - F.make_interval(days=F.lit(days))
    return stored_lines(logs).where(F.col("timestamp") >= cut)


def volume_by_step(logs: DataFrame) -> DataFrame:
    """Lines, bytes and time span per step, and whether its log was closed."""
    stored = ~F.col("eos")
    return (
        logs.groupBy(*STEP_KEY)
        .agg(
            F.sum(stored.cast("bigint")).alias("lines"),
            F.sum(F.when(stored, F.octet_length("line"))).cast("bigint").alias("bytes"),
            F.min(F.when(stored, F.col("timestamp"))).alias("first_ts"),
            F.max(F.when(stored, F.col("timestamp"))).alias("last_ts"),
            F.bool_or(F.col("eos")).alias("has_eos"),
        )
        .where(F.col("lines") > 0)
    )


def top_noisy_jobs(logs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` jobs with the most stored lines and their share of all lines.

    Counts are a partial aggregate; the top k is a bounded ordered take whose
    k rows are ranked by sorting one array of k entries; the grand total is a
    scalar subquery, so nothing is cross-joined and no window runs unpartitioned.
    """
    rows = stored_lines(logs)
    per_job = rows.groupBy("job_id").agg(F.count("*").alias("lines"))
    total = rows.select(F.count("*")).scalar()
    top = per_job.orderBy(F.col("lines").desc(), F.col("job_id").asc()).limit(k)
    ranked = top.agg(
        F.array_sort(F.collect_list(F.struct((-F.col("lines")).alias("neg"), "job_id", "lines"))).alias("__top")
    ).select(F.posexplode("__top").alias("__i", "__r"))
    return ranked.select(
        (F.col("__i") + 1).cast("int").alias("rank"),
        F.col("__r.job_id").alias("job_id"),
        F.col("__r.lines").alias("lines"),
        (F.col("__r.lines") / total).alias("share"),
    )


def severity_counts(logs: DataFrame) -> DataFrame:
    """Error and warning line counts per step, and the first error time."""
    rows = classify(logs)
    is_error = F.col("severity") == "error"
    return rows.groupBy(*STEP_KEY).agg(
        F.count("*").alias("lines"),
        F.sum(is_error.cast("bigint")).alias("errors"),
        F.sum((F.col("severity") == "warn").cast("bigint")).alias("warnings"),
        F.min(F.when(is_error, F.col("timestamp"))).alias("first_error_ts"),
    ).select(
        "job_id", "job_type", "lines",
        F.coalesce("errors", F.lit(0)).cast("bigint").alias("errors"),
        F.coalesce("warnings", F.lit(0)).cast("bigint").alias("warnings"),
        "first_error_ts",
    )


def steps_missing_logs(status: DataFrame, logs: DataFrame, step_results: DataFrame) -> DataFrame:
    """Finished steps whose log was never marked complete, with their stored line count."""
    finished = current_rows(status).where(F.col("status").isin(*TERMINAL))
    ledger = flush_ledger(logs, step_results)
    open_steps = finished.join(ledger, STEP_KEY, "left_anti")
    counts = stored_lines(logs).groupBy(*STEP_KEY).agg(F.count("*").alias("lines"))
    return open_steps.join(counts, STEP_KEY, "left").select(
        "job_id", "job_type", "status", F.col("timestamp").alias("updated_at"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
    )


def log_gaps(logs: DataFrame, threshold_seconds: int = 300) -> DataFrame:
    """Steps whose log fell silent for longer than a threshold before its end marker.

    Time is cut into ranges as long as the threshold. Rows of one range can't be
    further apart, so a gap lies between the last row of a range and the first of
    the next one that has any. Only these two times of each range are compared,
    which are found before the shuffle, however long a step's log is.
    """
    micros = F.unix_micros("timestamp")
    width = threshold_seconds * 1_000_000
    ranges = logs.where(F.col("timestamp").isNotNull()).groupBy(
        *STEP_KEY, F.floor(micros / width).alias("range")
    ).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"),
        F.max(F.when(F.col("eos"), F.col("timestamp"))).alias("marker"),
    )
    step = Window.partitionBy(*STEP_KEY)
    ranges = ranges.withColumns({
        "gap_start": F.lag("last").over(step.orderBy("range")), "end": F.max("marker").over(step),
    })
    silence = F.unix_micros("first") - F.unix_micros("gap_start")
    # Rows after the marker don't count; in its own range, the first row is never after it.
    gaps = ranges.withColumn("silence", silence).where(
        (F.col("silence") > width) & (F.col("end").isNull() | (F.col("first") <= F.col("end"))))
    longest = F.max_by(F.struct("gap_start", "first"), F.struct("silence", -F.unix_micros("gap_start")))
    return gaps.groupBy(*STEP_KEY).agg(
        F.count("*").alias("gaps"), (F.max("silence") / 1_000_000).alias("longest_seconds"),
        longest.alias("longest"), F.max("end").isNotNull().alias("ended"),
    ).select(
        *STEP_KEY, "gaps", "longest_seconds", F.col("longest.gap_start").alias("gap_start"),
        F.col("longest.first").alias("gap_end"), "ended",
    )
