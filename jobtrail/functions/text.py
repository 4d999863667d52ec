"""Text rules as Column expressions: RFC 3339 times, line splitting, severity, tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An RFC 3339 date-time: date, 'T' (or a space), time, optional fraction of any
# length, and a 'Z' or numeric offset.
RFC3339_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})[Tt ](\d{2}:\d{2}:\d{2})(?:\.(\d+))?([Zz]|[+-]\d{2}:\d{2})$"
)

# An ISO 8601 date-time as JSON payloads carry it: 'T' or a space, optional
# seconds and fraction, optional 'Z' or offset (none means UTC).
ISO8601_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})[Tt ](\d{2}:\d{2})(:\d{2})?(?:\.(\d+))?"
    r"([Zz]|[+-]\d{2}(?::?\d{2})?)?$"
)

# Line breaks as Python's str.splitlines sees them.
LINE_BREAKS = "[\\n\\r\\x0B\\x0C\\x1C\\x1D\\x1E\\x85\\u2028\\u2029]"

# White space as JavaScript's \s sees it (used by the severity rules).
_JS_SPACE = "[\\t\\n\\x0B\\f\\r \\u00a0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000\\ufeff]"

# Severity rules, first match wins; only the first two ignore case.
SEVERITY_RULES = [
    ("error", r"(?i)\[(ERROR|CRITICAL|FATAL)\]"),
    ("warn", r"(?i)\[(WARN|WARNING)\]"),
    ("error", r"^Traceback \(most recent call last\):"),
    ("error", r"^[A-Z][A-Za-z0-9_]*(?:Error|Exception):"),
    ("warn", r"^[A-Z][A-Za-z0-9_]*Warning:"),
    ("error", r"^S*(ERROR|CRITICAL|FATAL)(S|:)".replace("S", _JS_SPACE)),
    ("warn", r"^S*(WARN|WARNING)(S|:)".replace("S", _JS_SPACE)),
]

# Token characters for log search: Unicode letters and decimal digits.
TOKEN_SPLIT = r"[^\p{L}\p{Nd}]+"


def _normalised(text: Column, pattern: str, date: int, clock: int, seconds: int | None, fraction: int,
                offset: int) -> Column:
    """Rebuild a matched date-time as ``yyyy-MM-dd HH:mm:ss.ffffff+hh:mm`` and parse it."""

    def part(i: int) -> Column:
        return F.regexp_extract(text, pattern, i)

    secs = F.lit("") if seconds is None else F.when(part(seconds) == "", F.lit(":00")).otherwise(part(seconds))
    frac = F.rpad(F.substring(part(fraction), 1, 6), 6, "0")
    off = part(offset)
    digits = F.regexp_replace(off, ":", "")
    zone = (
        F.when((off == "") | (F.upper(off) == "Z"), F.lit("+00:00"))
        .when(F.length(digits) == 3, F.concat(digits, F.lit(":00")))
        .otherwise(F.concat(F.substring(digits, 1, 3), F.lit(":"), F.substring(digits, 4, 2)))
    )
    normal = F.concat(part(date), F.lit(" "), part(clock), secs, F.lit("."), frac, zone)
    return F.try_to_timestamp(normal, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSXXX"))


def parse_rfc3339(text: Column) -> Column:
    """Parse an RFC 3339 date-time, cut (not rounded) to microseconds; null if invalid.

    The common forms go through Spark's own timestamp cast (which truncates
    extra fraction digits); only matched text the cast rejects is rebuilt
    field by field.
    """
    slow = _normalised(text, RFC3339_PATTERN, 1, 2, None, 3, 4)
    return F.when(text.rlike(RFC3339_PATTERN), F.coalesce(text.try_cast("timestamp"), slow))


def parse_iso8601(text: Column) -> Column:
    """Parse an ISO 8601 date-time to a UTC timestamp cut to microseconds; null if invalid.

    Text without an offset is UTC. Fast path and fallback as in ``parse_rfc3339``.
    """
    slow = _normalised(text, ISO8601_PATTERN, 1, 2, 3, 4, 5)
    return F.when(text.rlike(ISO8601_PATTERN), F.coalesce(text.try_cast("timestamp"), slow))


def severity(line: Column) -> Column:
    """'error', 'warn' or null for a log line, by the first matching rule."""
    expr = None
    for label, pattern in SEVERITY_RULES:
        cond = line.rlike(pattern)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when((line.isNull()) | (line == ""), F.lit(None).cast("string")).otherwise(expr)


def tokens(text: Column) -> Column:
    """Maximal runs of letters and digits in order, lower-cased once they are cut out."""
    parts = F.filter(F.split(text, TOKEN_SPLIT), lambda t: t != "")
    return F.transform(parts, F.lower)
