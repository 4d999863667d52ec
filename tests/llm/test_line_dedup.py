"""Line dedup against plain Python."""

import random

from jobtrail.llm.line_dedup import drop_repeated_lines
from tests.llm.rows import by_id, documents, odd_texts, prose

BLANKS = " \t\n\x0b\f\r"


def expected(texts, ids, min_docs=2, min_chars=10):
    key = lambda line: line.strip(BLANKS).translate({c: c + 32 for c in range(65, 91)})
    holders = {}
    for i, text in zip(ids, texts):
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders.setdefault(key(line), set()).add(i)
    repeated = {k: min(v) for k, v in holders.items() if len(v) >= min_docs}
    out = {}
    for i, text in zip(ids, texts):
        lines = (text or "").split("\n")
        kept = [line for line in lines if repeated.get(key(line), i) == i]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def test_equals_plain_python(spark):
    rng = random.Random(1)
    shared = ["All rights reserved by nobody", "  ALL RIGHTS reserved by nobody\t", "Ünïcode header line", "short", "ünïcode header line"]
    texts = [prose(rng, 40) + "\n" + "\n".join(rng.choices(shared, k=3)) + "\n" for _ in range(60)] + odd_texts()
    ids = rng.sample(range(-50, 1000), len(texts))
    for min_docs in (2, 5):
        got = by_id(drop_repeated_lines(documents(spark, texts, ids), min_docs))
        assert {i: (r["text"], r["n_lines"], r["n_dropped"]) for i, r in got.items()} == expected(texts, ids, min_docs)


def test_repeated_rows_and_rows_without_id(spark):
    line = "a line that stands in many rows"
    rows = drop_repeated_lines(documents(spark, [line, line, line, line], [7, 7, None, None])).collect()
    assert sorted((r["doc_id"] or 99, r["n_dropped"]) for r in rows) == [(7, 0), (7, 0), (99, 1), (99, 1)]


def test_no_documents(spark):
    assert drop_repeated_lines(documents(spark, [])).count() == 0
