"""Source mixing: targets against an iterative rule, places against a numeric integral."""

import random
import re

import pytest
from pyspark.sql import functions as F

from jobtrail.llm.source_mixing import mix_sources, position_of
from tests.llm.rows import SCHEMA, documents, odd_texts, prose

KEY = lambda source: (source is None, (source or "").encode())


def reshared(sizes, weights, cap):
    """Targets by giving out the excess again and again."""
    full, target = set(), {}
    while True:
        open_weight = sum(weights[s] for s in sizes if s not in full)
        left = sum(sizes.values()) - sum(cap * sizes[s] for s in full)
        target = {s: cap * sizes[s] if s in full else left * weights[s] / open_weight for s in sizes}
        over = {s for s in sizes if s not in full and target[s] > cap * sizes[s] + 1e-9}
        if not over:
            return target
        full |= over


def check(rows, texts_by_id, cap=3):
    sources, sizes = {}, {}
    for row in rows:
        assert row["mix_size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts_by_id[row["doc_id"]] or ""))
        if (row["mix_copy"] or 0) == 0:
            sizes[row["source"]] = sizes.get(row["source"], 0) + row["mix_size"]
            sources.setdefault(row["source"], []).append(row)
    order = sorted(sizes, key=KEY)
    target = reshared(sizes, {s: 1 + n % 3 for n, s in enumerate(order)}, cap)
    for source, own in sources.items():
        assert own[0]["mix_target"] == pytest.approx(target[source])
        assert abs(sum(r["mix_taken"] for r in own) - target[source]) <= 0.5 + 1e-6
        assert all(r["mix_taken"] <= cap * r["mix_size"] and r["mix_source_size"] == sizes[source] for r in own)


def test_targets_and_taken_words(spark):
    rng = random.Random(2)
    texts = odd_texts() + [prose(rng, rng.randrange(1, 80)) for _ in range(120)]
    rows = [(n, t, "en", rng.choice([None, "a", "a", "a", "a", "Z", "é", "b"]), 0) for n, t in enumerate(texts)]
    mixed = mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    check(mixed, {r[0]: r[1] for r in rows})
    assert all((r["mix_position"] is None) == (r["mix_words"] == 0) for r in mixed)
    used = [r["mix_position"] for r in mixed if r["mix_position"] is not None]
    assert used == sorted(used) and 0 <= used[0] and used[-1] <= 1
    words = {}
    for r in mixed:
        words[r["doc_id"]] = words.get(r["doc_id"], 0) + r["mix_words"]
    assert words == {r["doc_id"]: r["mix_taken"] for r in mixed}
    assert sorted(mixed, key=str) == sorted(mix_sources(spark.createDataFrame(rows[::-1], SCHEMA)).collect(), key=str)


def test_positions_invert_the_schedule(spark):
    schedule = [0.0, 2.0, 0.5, 1.5]
    shares = [k / 20 for k in range(21)]
    frame = spark.createDataFrame([(s,) for s in shares], "share double")
    got = [r[0] for r in frame.select(position_of(F.col("share"), F.array(*map(F.lit, schedule)), 3)).collect()]
    weight = lambda t: schedule[min(int(t * 3), 2)] + (t * 3 - min(int(t * 3), 2)) * (schedule[min(int(t * 3), 2) + 1] - schedule[min(int(t * 3), 2)])
    steps = 30_000
    total = sum(weight((k + 0.5) / steps) for k in range(steps))
    for share, position in zip(shares, got):
        done = sum(weight((k + 0.5) / steps) for k in range(round(position * steps)))
        assert done / total == pytest.approx(share, abs=1e-3)


def test_heavier_sources_come_later(spark):
    texts = ["w " * 50] * 400
    rows = mix_sources(documents(spark, texts)).where("mix_position is not null").collect()
    mean = lambda source: sum(r["mix_position"] for r in rows if r["source"] == source) / sum(r["source"] == source for r in rows)
    assert mean("a") < mean("b") < mean("é")


def test_without_words(spark):
    assert mix_sources(documents(spark, [])).count() == 0
    assert [r["mix_taken"] for r in mix_sources(documents(spark, ["", None])).collect()] == [0, 0]
