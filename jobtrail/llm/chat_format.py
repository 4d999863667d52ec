"""Rebuilds conversations from their event logs and renders them for training.

A chat service records what happens, not what a conversation looks like in the end:
answers arrive as streamed pieces, messages are edited, answers are generated again.
The log is dealt out by conversation. Each message is what its last edit or new
generation says, with the pieces that came after. Messages stand in the order in
which they began.

Rendered turns read ``### role: text</turn>`` and a line break. A backslash inside
``##`` and ``</`` keeps these marks out of texts, and backslashes are doubled, so
every text can be read back. All work is done by DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEAD, AFTER_ROLE, TURN_END = "### ", ": ", "</turn>\n"
LAST = (1 << 63) - 1


def escape(text: Column) -> Column:
    """The text without any mark that the template uses."""
    for mark, safe in [("\\", "\\\\"), ("##", "#\\#"), ("</", "<\\/")]:
        text = F.replace(text, F.lit(mark), F.lit(safe))
    return text


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, at, role, text, message_id) of a log.

    Events are (conv_id, message_id, seq, role, kind, text). A ``delta`` adds to its
    message, an ``edit`` or ``regenerate`` replaces what it said so far. Events equal in
    message, seq, kind and text are one event that was delivered again. Null texts are
    empty; events without seq come last. A message has the role of its first event with one.
    """
    seq = F.coalesce("seq", F.lit(LAST))
    event = F.struct(
        seq.alias("seq"), F.coalesce(F.col("kind") == "delta", F.lit(True)).alias("adds"), F.coalesce("text", F.lit("")).alias("text"))
    # Both groupings below find a conversation's rows together, so texts are dealt out once.
    folded = events.repartition("conv_id").groupBy("conv_id", "message_id").agg(
        F.min(seq).alias("at"),
        F.coalesce(F.min_by("role", F.when(F.col("role").isNotNull(), seq)), F.lit("")).alias("role"),
        F.coalesce(F.max(F.when(F.col("kind") != "delta", seq)), F.lit(-LAST)).alias("since"),
        F.sort_array(F.collect_list(event)).alias("events"),
    )
    first = lambda e, n: (n == 0) | (e != F.get("events", n - 1))
    pieces = F.filter("events", lambda e, n: (e["seq"] >= F.col("since")) & first(e, n))
    return folded.select(
        "conv_id", "at", "role", F.array_join(F.transform(pieces, lambda e: e["text"]), "").alias("text"), "message_id")


def format_conversations(events: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id and ``segments``, an array of (text, loss).

    The texts of all segments joined are the rendered conversation; the loss counts on
    those with ``loss``, which are the texts of the role ``learn_from`` without their
    marks. Messages that began at the same seq are ordered by role and text. Repeated
    messages stay if they have ids of their own. Events without a conversation form one
    of their own. Other columns are ignored. A conversation is one row, so it must fit in one.
    """
    turns = fold_events(events).groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("at", "role", "text", "message_id"))).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def render(turn: Column) -> Column:
        role = F.replace(escape(turn["role"]), F.lit(":"), F.lit("\\:"))
        return F.array(
            segment(F.concat(F.lit(HEAD), role, F.lit(AFTER_ROLE)), F.lit(False)),
            segment(escape(turn["text"]), turn["role"] == learn_from),
            segment(F.lit(TURN_END), F.lit(False)),
        )

    return turns.select("conv_id", F.flatten(F.transform("turns", render)).alias("segments"))


def rendered_text(segments: str = "segments") -> Column:
    """The whole rendered conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: str = "segments") -> Column:
    """What the loss counts on, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(rendered: Column) -> Column:
    """The turns of a rendered conversation as an array of (role, text)."""
    head = r"(?s)^### ((?:[^\\:]++|\\.)*+): "

    def turn(piece: Column) -> Column:
        role = F.regexp_extract(piece, head, 1)
        text = F.substr(piece, F.char_length(role) + len(HEAD) + len(AFTER_ROLE) + 1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    pieces = F.split(rendered, TURN_END, -1)
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)
