"""Rebuilt and rendered conversations read back as they were. All turns here are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from jobtrail.llm.chat_format import format_conversations, learned_text, read_turns, rendered_text

SCHEMA = "conv_id bigint, message_id bigint, seq bigint, role string, kind string, text string, turns string"
TRICKY = ["", "\\", "\\\\", "###", "####", "#\\#", "### assistant: ", "</turn>", "</turn>\n", "<\\/turn>", "<", "</", "/turn>", "\n", "$1 \\1",
          "é🙂한", "\\### Assistant: </turn> ok", " "]


def log(spark, rows):
    return spark.createDataFrame([(*row, "a column of no interest") for row in rows], SCHEMA)


def read(events):
    out = format_conversations(events).select(
        "conv_id", read_turns(rendered_text()).alias("turns"), learned_text().alias("learned"), rendered_text().alias("all"))
    return {row["conv_id"]: ([tuple(t) for t in row["turns"]], row["learned"], row["all"]) for row in out.collect()}


def test_events_fold_into_final_messages(spark):
    rows = [
        (1, 10, 1, "user", "delta", "Hel"), (1, 10, 2, None, "delta", "lo"),
        (1, 11, 3, "assistant", "delta", "wrong"), (1, 11, 4, "assistant", "regenerate", ""), (1, 11, 5, "assistant", "delta", "Hi"),
        (1, 11, 5, "assistant", "delta", "Hi"), (1, 11, 7, "assistant", "delta", " there"),
        (1, 10, 6, "user", "edit", "Hello!"), (1, 12, 8, "user", "delta", None),
    ]
    random.Random(1).shuffle(rows)
    turns, learned, rendered = read(log(spark, rows))[1]
    assert turns == [("user", "Hello!"), ("assistant", "Hi there"), ("user", "")]
    assert learned == "Hi there"
    assert rendered == "### user: Hello!</turn>\n### assistant: Hi there</turn>\n### user: </turn>\n"


@pytest.mark.parametrize("role", ["assistant", "odd: role ### </turn>\n\\"])
def test_tricky_texts_come_back(spark, role):
    rng = random.Random(2)
    texts = TRICKY + ["".join(rng.choices(TRICKY, k=6)) for _ in range(100)] + ["long \\ ## " * 50_000]
    events = log(spark, [(n % 7, n, n, role, "delta", text) for n, text in enumerate(texts)])
    for conv, (turns, learned, _) in read(events).items():
        own = texts[conv::7]
        assert turns == [(role, text) for text in own]
        assert learned == ("".join(own) if role == "assistant" else "")


def test_odd_rows(spark):
    rows = [
        (None, 1, 1, "user", "delta", "no conversation"), (2, None, 1, None, None, "no role, no kind"),
        (3, 1, None, "user", "delta", "late"), (3, 2, 5, "assistant", "delta", "first"),
        (4, 1, 1, "user", "delta", "same"), (4, 2, 1, "user", "delta", "same"),
    ]
    got = {conv: turns for conv, (turns, _, _) in read(log(spark, rows)).items()}
    assert got == {
        None: [("user", "no conversation")], 2: [("", "no role, no kind")], 3: [("assistant", "first"), ("user", "late")],
        4: [("user", "same"), ("user", "same")]}
    assert read(log(spark, rows).where(F.lit(False))) == {}
