"""Content ids and shard numbers as Column expressions.

Content ids let events without an id be deduplicated and replayed: the id is
the first 24 lower-case hex digits of the SHA-256 of a text made from the
event's fields. Timestamps enter that text the way Python prints a UTC
datetime: ``2026-01-15 12:00:00+00:00``, with ``.ffffff`` only when the
microseconds are non-zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_HEX_DIGITS = 24


def py_utc_text(ts: Column) -> Column:
    """Render a timestamp as Python's ``str()`` of the UTC datetime."""
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    fraction = F.when(micros == 0, F.lit("")).otherwise(
        F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    )
    return F.concat(F.date_format(ts, "yyyy-MM-dd HH:mm:ss"), fraction, F.lit("+00:00"))


def content_id(*parts: Column, sep: str = ":") -> Column:
    """First 24 hex digits of SHA-256 over the parts joined by ``sep``."""
    text = F.concat_ws(sep, *parts)
    return F.substring(F.sha2(text, 256), 1, ID_HEX_DIGITS)


def status_content_id(job_id: Column, job_type: Column, status: Column, ts: Column) -> Column:
    """Id of a status event: ``job_id:job_type:status:ts``."""
    return content_id(job_id, job_type, status, py_utc_text(ts))


def log_content_id(
    job_id: Column, job_type: Column, container_name: Column, stream: Column, ts: Column, line: Column
) -> Column:
    """Id of a log event: ``job_id:job_type:container_name:stream:ts:line``."""
    return content_id(job_id, job_type, container_name, stream, py_utc_text(ts), line)


def workflow_content_id(
    job_id: Column, step: Column, step_status: Column, workflow_status: Column, error: Column
) -> Column:
    """Id of a workflow event; it ignores time, so a repeated move has the same id."""
    return content_id(
        job_id, step, step_status, workflow_status, F.coalesce(error, F.lit("")), sep="|"
    )


def keep_or_mint(event_id: Column, minted: Column) -> Column:
    """Keep a non-empty supplied id, else use the minted content id."""
    return F.when(event_id.isNull() | (event_id == ""), minted).otherwise(event_id)


def shard_of(job_id: Column, num_shards: int) -> Column:
    """Shard of a job: first 8 bytes of MD5(job_id), unsigned big-endian, modulo N.

    The 64-bit value is split into two 32-bit halves so the modulo stays in
    BIGINT arithmetic: (hi * 2^32 + lo) mod N.
    """
    if num_shards < 1:
        raise ValueError("num_shards must be at least 1")
    digest = F.md5(job_id)
    hi = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    lo = F.conv(F.substring(digest, 9, 8), 16, 10).cast("bigint")
    n = F.lit(num_shards).cast("bigint")
    two32 = F.lit((1 << 32) % num_shards).cast("bigint")
    return F.pmod(F.pmod(hi, n) * two32 + F.pmod(lo, n), n).cast("int")
