"""Fingerprints: the edited texts exactly, the estimates against true containment."""

import hashlib
import random

import numpy as np
import pyarrow as pa

from jobtrail.llm.fingerprints import compare_edited, edited, fingerprint_documents, from_text, likeness, sketch_texts
from tests.llm.rows import documents, odd_texts, prose


def test_edited_texts(spark):
    rng = random.Random(6)
    texts = odd_texts() + [prose(rng, rng.randrange(1, 90)) for _ in range(70)]
    ids = rng.sample(range(-100, 100), len(texts))
    rows = {r["doc_id"]: r for r in compare_edited(documents(spark, texts, ids)).collect()}
    order = sorted(zip(ids, [t or "" for t in texts]))
    assert len(rows) == len(texts)
    for (doc_id, text), (_, following) in zip(order, [*order[1:], order[0]]):
        n = len(text) // 4
        copy = text[:len(text) - n] + following[:n]
        row = rows[doc_id]
        assert row["n_chars"] == len(text) and row["edited_sha256"] == hashlib.sha256(copy.encode()).hexdigest()
        own, other, after = (sketch_texts(pa.array([t]))[0] for t in (text, copy, following))
        assert row["near_edited"] == likeness(own, other) and row["near_next"] == likeness(own, after)
        assert from_text(row["fingerprint"]).tolist() == own.tolist()


def test_repeated_ids_and_few_rows(spark):
    assert compare_edited(documents(spark, [])).count() == 0
    assert [r["near_next"] for r in compare_edited(documents(spark, ["one two"])).collect()] == [1.0]
    rows = compare_edited(documents(spark, ["a b", "a b", "c d", None], [1, 1, 1, None])).collect()
    assert sorted(r["n_chars"] for r in rows) == [0, 3, 3, 3]


def test_containment_of_a_short_text_in_a_long_one():
    rng = random.Random(7)
    long = prose(rng, 20_000)
    short = " ".join(long.split()[5_000:6_000])
    half = short[:len(short) // 2] + prose(rng, 500)
    sketches = sketch_texts(pa.array([long, short, half, prose(rng, 1_000)]), fraction=1 / 8)
    assert likeness(sketches[0], sketches[1]) > 0.97
    assert abs(likeness(sketches[0], sketches[2]) - 0.5) < 0.15
    assert likeness(sketches[0], sketches[3]) < 0.05


def test_short_texts_against_edited_copies():
    rng = random.Random(9)
    texts = [prose(rng, rng.randrange(12, 40)) for _ in range(400)]
    copies = [edited(text, following) for text, following in zip(texts, [*texts[1:], texts[0]])]
    every = 1 - 2**-40
    alike = lambda **options: np.array([likeness(*pair) for pair in zip(*(sketch_texts(pa.array(t), **options) for t in (texts, copies)))])
    true, estimated = alike(fraction=every), alike()
    assert abs(estimated - true).mean() < 0.12 and (estimated[true >= 0.5] == 0).mean() < 0.01


def test_united_fingerprints_are_those_of_the_whole():
    rng = random.Random(8)
    words = prose(rng, 2_000).split()
    whole, one, other = sketch_texts(pa.array([" ".join(words), " ".join(words[:1_004]), " ".join(words[1_000:])]))
    assert np.union1d(one, other).tolist() == whole.tolist()


def test_column_on_documents(spark):
    rows = fingerprint_documents(documents(spark, ["A b c d e f", "a  b\nC d e f", None, ""])).collect()
    assert rows[0]["fingerprint"] == rows[1]["fingerprint"] != "" and rows[2]["fingerprint"] == rows[3]["fingerprint"] == ""
