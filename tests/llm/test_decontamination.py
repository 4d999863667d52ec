"""Decontamination: bit vectors against the plain edit table, and planted items."""

import random

from jobtrail.llm.decontamination import Pattern, mark_benchmark_items, normalise, pieces
from tests.llm.rows import documents, odd_texts, prose


def table_distance(pattern, text):
    row = list(range(len(pattern) + 1))
    least = row[-1]
    for char in text:
        before, row = row, [0]
        for k, own in enumerate(pattern):
            row.append(min(before[k] + (own != char), before[k + 1] + 1, row[k] + 1))
        least = min(least, row[-1])
    return least


def test_distance_equals_the_edit_table():
    rng = random.Random(11)
    for _ in range(400):
        pattern, text = ("".join(rng.choices("abc", k=n)) for n in (rng.randrange(1, 90), rng.randrange(0, 120)))
        assert Pattern(pattern).distance(text) == table_distance(pattern, text)


def test_pieces_cover_the_text():
    for n in range(40, 60):
        cut = pieces("x" * n, 4)
        assert len(cut) == 5 and "".join(p for _, p in cut) == "x" * n and min(len(p) for _, p in cut) >= n // 5


def edit(rng, text, n):
    for _ in range(n):
        at = rng.randrange(len(text))
        text = text[:at] + rng.choice(["", "q", text[at] + "z"]) + text[at + 1:]
    return text


def test_planted_items(spark):
    rng = random.Random(12)
    items = [prose(rng, 25) for _ in range(20)]
    benchmark = spark.createDataFrame([*enumerate(items), (50, None), (51, ""), (52, "short"), (None, items[0])], "item_id bigint, text string")
    texts, planted = odd_texts(), {}
    for n in range(90):
        k = rng.randrange(20)
        item = items[k]
        if n % 3:
            planted[len(texts)] = k
            item = edit(rng, item.upper().replace(" ", "\n"), rng.randrange(int(len(normalise(item)) * 0.07) + 1))
            texts.append(prose(rng, 30) + " " + item + " " + prose(rng, 30))
        else:
            texts.append(prose(rng, 60) + item[:len(item) // 2])
    whole = mark_benchmark_items(documents(spark, texts), benchmark).collect()
    assert {r["doc_id"]: [m["item_id"] for m in r["benchmark_items"]] for r in whole if r["benchmark_items"]} == {d: [k] for d, k in planted.items()}
    blocks = mark_benchmark_items(documents(spark, texts), benchmark, block_chars=1_000).collect()
    assert sorted(map(str, blocks)) == sorted(map(str, whole))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert [r["benchmark_items"] for r in mark_benchmark_items(documents(spark, ["a b"]), none).collect()] == [[]]
    assert mark_benchmark_items(documents(spark, []), none).count() == 0
