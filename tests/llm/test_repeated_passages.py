"""Repeated passages against a search of all passages, and suffix arrays against sorting."""

import random

import pytest

from jobtrail.llm.repeated_passages import MAX_SEGMENTS, deal_segments, find_repeated, remove_repeated_passages
from jobtrail.llm.suffix_array import suffix_array
from tests.llm.rows import documents, odd_texts, prose


def test_suffix_array_equals_sorting():
    rng = random.Random(16)
    for _ in range(1_500):
        text = [rng.randrange(1, rng.choice([3, 4, 7])) for _ in range(rng.randrange(50))] + [0]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda k: text[k:])


def expected(pairs, size=50):
    first = {}
    for i, text in sorted(pairs):
        for k in range(len(text) - size + 1):
            first.setdefault(text[k:k + size], i)
    out = {}
    for i, text in pairs:
        gone = [False] * (len(text) + 1)
        for k in range(len(text) - size + 1):
            if first[text[k:k + size]] < i:
                gone[k:k + size] = [True] * size
        out[i] = (bytes(b for b, g in zip(text, gone) if not g), len(text), sum(g and not gone[k + 1] for k, g in enumerate(gone[:-1])))
    return out


@pytest.mark.parametrize("max_segments", [MAX_SEGMENTS, 1_000, 20])
def test_equals_search_of_all_passages(spark, max_segments):
    rng = random.Random(17)
    passages = [prose(rng, rng.randrange(4, 40)) for _ in range(12)] + ["é" * 40, "ab" * 60, "x" * 300]
    texts = odd_texts()
    for _ in range(120):
        parts = [rng.choice([prose(rng, rng.randrange(1, 12)), rng.choice(passages)]) for _ in range(rng.randrange(1, 7))]
        text = "".join(parts)
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(text))
            text = text[:at] + "~" + text[at + 1:]
        texts.append(text)
    texts += texts[20:30]
    ids = rng.sample(range(-500, 500), len(texts))
    got = remove_repeated_passages(documents(spark, texts, ids), max_segments=max_segments).collect()
    want = expected([(i, (t or "").encode()) for i, t in zip(ids, texts)])
    assert len(got) == len(texts) and {r["doc_id"]: (bytes(r["kept"]), r["n_bytes"], r["n_spans"]) for r in got} == want


def test_repeated_rows_and_rows_without_id(spark):
    text = prose(random.Random(18), 30)
    got = remove_repeated_passages(documents(spark, [text, text, text, text], [3, 3, None, None])).collect()
    assert sorted((r["doc_id"] or 99, len(r["kept"]) > 0) for r in got) == [(3, True), (3, True), (99, False), (99, False)]
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_rows_do_not_depend_on_the_number_of_buckets(spark):
    rng = random.Random(19)
    text = prose(rng, 400)
    rows = spark.createDataFrame([(k, k, text) for k in range(6)], "id bigint, row bigint, text string").coalesce(1)
    found = lambda n: find_repeated(deal_segments(rows, n, 50).repartition("bucket").sortWithinPartitions("bucket"), 50, MAX_SEGMENTS).count()
    assert found(1) == found(40) > 0
