"""Broker stream entries: read by position, decode strictly, quarantine bad payloads.

Every entry holds one JSON object in ``data``. Decoding parses it as a Spark
VARIANT so each field's JSON type can be checked exactly (a number is not a
string, a boolean is not an integer), then applies the record defaults. An
entry is ``missing data field`` when ``data`` is null and ``invalid payload``
when it is not UTF-8 JSON holding one object with correctly typed fields,
present required fields and known enum values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtrail.functions.text import parse_iso8601
from jobtrail.functions.vocab import STATUSES, STEPS

MISSING = "missing data field"
INVALID = "invalid payload"


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # "string", "nullable_string", "int", "bool", "timestamp"
    required: bool = False
    default: object = None
    allowed: tuple | None = None


STATUS_FIELDS = [
    Field("event_id", "string", default=""),
    Field("job_id", "string", required=True),
    Field("job_type", "string", required=True, allowed=tuple(STEPS)),
    Field("status", "string", required=True, allowed=tuple(STATUSES)),
    Field("previous_status", "nullable_string", allowed=tuple(STATUSES)),
    Field("image", "string", default=""),
    Field("cmd", "string", default=""),
    Field("message", "string", default=""),
    Field("exit_code", "int"),
    Field("timestamp", "timestamp"),
    Field("source", "string", default="docker"),
]

LOG_FIELDS = [
    Field("event_id", "string", default=""),
    Field("job_id", "string", required=True),
    Field("job_type", "string", required=True, allowed=tuple(STEPS)),
    Field("container_name", "string", default=""),
    Field("line", "string", default=""),
    Field("stream", "string", default="stdout"),
    Field("eos", "bool", default=False),
    Field("timestamp", "timestamp"),
]

WORKFLOW_FIELDS = [
    Field("event_id", "string", default=""),
    Field("job_id", "string", required=True),
    Field("current_step", "string", required=True),
    Field("current_step_status", "string", required=True),
    Field("workflow_status", "string", required=True),
    Field("error", "nullable_string"),
    Field("timestamp", "timestamp"),
]

FIELDS = {"status": STATUS_FIELDS, "logs": LOG_FIELDS, "workflow": WORKFLOW_FIELDS}

_INT_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def read_stream_after(entries: DataFrame, kind: str, after_seq: int | None = None) -> DataFrame:
    """Entries of every shard of one stream kind, after an arrival position.

    Shards are named ``<kind>:<n>``; the match on ``kind`` is exact. With a
    streaming DataFrame the same filter is the source of a restartable query,
    its position kept by the checkpoint.
    """
    rows = entries.where(F.col("stream").rlike(f"^{kind}:[0-9]+$"))
    if after_seq is not None:
        rows = rows.where(F.col("seq") > F.lit(after_seq))
    return rows


def _extract(v: Column, fields: list[Field]) -> list[Column]:
    """Per field: its JSON type and its raw values, each looked up once."""
    cols = []
    for f in fields:
        path = f"$.{f.name}"
        cols.append(F.schema_of_variant(F.variant_get(v, path, "variant")).alias(f"__t_{f.name}"))
        cols.append(F.try_variant_get(v, path, "string").alias(f"__s_{f.name}"))
        if f.kind == "int":
            cols.append(F.try_variant_get(v, path, "double").alias(f"__d_{f.name}"))
        if f.kind == "bool":
            cols.append(F.try_variant_get(v, path, "boolean").alias(f"__b_{f.name}"))
    return cols


def _field_checks(f: Field) -> tuple[Column, Column]:
    """(valid, value) of one field, from the columns made by ``_extract``."""
    jtype = F.col(f"__t_{f.name}")
    as_string = F.col(f"__s_{f.name}")
    present = jtype.isNotNull()
    if f.kind == "string":
        ok = jtype == "STRING"
        value = as_string
    elif f.kind == "nullable_string":
        ok = jtype.isin("STRING", "VOID")
        value = F.when(jtype == "STRING", as_string)
    elif f.kind == "bool":
        ok = jtype == "BOOLEAN"
        value = F.col(f"__b_{f.name}")
    elif f.kind == "int":
        as_double = F.col(f"__d_{f.name}")
        integral = as_double.isNotNull() & (as_double == F.floor(as_double))
        number = jtype.isin("BIGINT", "DOUBLE") | jtype.startswith("DECIMAL")
        text = (jtype == "STRING") & as_string.rlike(_INT_TEXT)
        value = F.when(number & integral, as_double.try_cast("int")).when(
            text, F.trim(as_string).try_cast("int")
        )
        ok = (jtype == "VOID") | ((number & integral) | text) & value.isNotNull()
    elif f.kind == "timestamp":
        parsed = parse_iso8601(as_string)
        ok = (jtype == "STRING") & parsed.isNotNull()
        value = parsed
    else:
        raise ValueError(f.kind)
    if f.allowed is not None:
        in_list = value.isin(*f.allowed)
        ok = ok & (in_list | (value.isNull() & (jtype == "VOID")))
    valid = (present & ok) if f.required else (~present | ok)
    return F.coalesce(valid, F.lit(False)), value


def _parsed(data: Column) -> Column:
    """The one JSON value that the bytes hold, or null.

    The parser stops after the first value. So the text is parsed as the first of two
    elements, and the second must be the mark put there.
    """
    text = data.cast("string")
    pair = F.when(F.is_valid_utf8(text), F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]"))))
    alone = (F.try_variant_get(pair, "$[1]", "int") == 0) & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(pair, "$[0]", "variant"))


def _judged(entries: DataFrame, kind: str) -> tuple[DataFrame, list]:
    """Entries of one kind with ``reason`` and the extracted field columns; plus (field, value) pairs."""
    fields = FIELDS[kind]
    rows = entries.where(F.col("stream").startswith(f"{kind}:")).withColumn("__v", _parsed(F.col("data")))
    rows = rows.select(
        "*", F.coalesce(F.schema_of_variant("__v").startswith("OBJECT<"), F.lit(False)).alias("__object"),
        *_extract(F.col("__v"), fields),
    ).drop("__v")
    checks = [_field_checks(f) for f in fields]
    valid = F.col("__object")
    for ok, _ in checks:
        valid = valid & ok
    reason = F.when(F.col("data").isNull(), F.lit(MISSING)).when(~valid, F.lit(INVALID))
    return rows.withColumn("reason", reason), [(f, value) for f, (_, value) in zip(fields, checks)]


def decode_entries(entries: DataFrame, kind: str) -> DataFrame:
    """Typed records of one stream kind, with a ``reason`` for missing or invalid payloads.

    Valid rows take defaults for absent fields (the timestamp defaults to the
    arrival time); invalid rows have null in every typed column. Each field's
    JSON type and raw value are looked up once, then validated.
    """
    rows, values = _judged(entries, kind)
    out = [F.col("seq"), F.col("entry_id"), F.col("reason")]
    for f, value in values:
        if f.kind == "timestamp":
            typed = F.coalesce(value, F.col("ingest_ts"))
        elif f.default is not None:
            typed = F.coalesce(value, F.lit(f.default))
        else:
            typed = value
        cast = {"int": "int", "bool": "boolean", "timestamp": "timestamp"}.get(f.kind, "string")
        out.append(F.when(F.col("reason").isNull(), typed).cast(cast).alias(f.name))
    return rows.select(*out)


def entry_reasons(entries: DataFrame, kinds: tuple[str, ...] = ("status", "logs")) -> DataFrame:
    """Entries of the judged kinds with their ``reason`` (null when good).

    Each kind is judged on its own filtered scan with only its own field
    checks; the disjoint parts are unioned.
    """
    out = None
    for kind in kinds:
        rows, _ = _judged(entries, kind)
        part = rows.select(*entries.columns, "reason")
        out = part if out is None else out.unionByName(part)
    return out


def keep_rows(df: DataFrame, cond: Column) -> DataFrame:
    """Rows where ``cond`` holds, selected without a filter predicate.

    ``reason`` stands for a large validation expression. As a filter, Catalyst
    pushes it below the projection and expands its constraints, which can
    exhaust the optimizer once the result is combined further (``exceptAll``,
    unions). Selecting through a zero-or-one element ``explode`` keeps the
    expression in a projection, where it is evaluated once per row.
    """
    marker = F.when(cond, F.array(F.lit(1))).otherwise(F.array().cast("array<int>"))
    return df.withColumn("__keep", F.explode(marker)).drop("__keep")


def good_entries(judged: DataFrame) -> DataFrame:
    """Judged entries that decoded cleanly, without the reason column."""
    return keep_rows(judged, F.col("reason").isNull()).drop("reason")


def dead_letters(judged: DataFrame) -> DataFrame:
    """Dead-letter rows of judged entries: raw bytes (empty when absent), reason, origin."""
    return keep_rows(judged, F.col("reason").isNotNull()).select(
        F.col("entry_id").alias("origin_id"),
        F.col("stream").alias("origin_stream"),
        F.coalesce(F.col("data"), F.lit(bytearray()).cast("binary")).alias("data"),
        "reason",
        F.col("ingest_ts").alias("ts"),
    )


def quarantine(entries: DataFrame, kinds: tuple[str, ...] = ("status", "logs")) -> tuple[DataFrame, DataFrame]:
    """Split judged entries into (good, dead letters); together they are exactly the judged rows."""
    judged = entry_reasons(entries, kinds)
    return good_entries(judged), dead_letters(judged)
