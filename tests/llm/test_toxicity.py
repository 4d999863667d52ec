"""Toxicity: accuracy on labels kept from training, and odd inputs. Insults here are invented words."""

import random
import zlib

import numpy as np

from jobtrail.llm.toxicity import held_out, learn_toxicity, score_toxicity
from tests.llm.rows import documents, odd_texts, prose


def corpus(rng, n):
    texts, toxic = [], []
    for _ in range(n):
        bad = rng.random() < 0.15
        words = prose(rng, rng.randrange(20, 120)).split(" ")
        for _ in range(rng.randrange(3, 8) * bad):
            words.insert(rng.randrange(len(words)), rng.choice(["grubbler", "snorfwit", "Snorfwits", "muckfig!"]))
        texts.append(" ".join(words))
        toxic.append(int(bad))
    return texts, toxic


def test_held_out_accuracy(spark):
    texts, toxic = corpus(random.Random(9), 1_500)
    docs = documents(spark, texts)
    # A third of the labels is known; the rest of the text, toxic or not, is unlabelled.
    labels = spark.createDataFrame([(n, t) for n, t in enumerate(toxic) if n % 3 == 0], "doc_id bigint, toxic int")
    rows = score_toxicity(docs, learn_toxicity(docs, labels)).select("doc_id", held_out().alias("held"), "toxicity").collect()
    assert all(r["held"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in rows)
    held = [(r["toxicity"] >= 0.3, toxic[r["doc_id"]]) for r in rows if r["held"]]
    assert sum(p for p, t in held if t) >= 0.95 * sum(t for _, t in held)
    assert sum(p for p, t in held if not t) <= 0.02 * len(held)


def test_labels_of_held_out_documents_are_not_used(spark):
    texts, toxic = corpus(random.Random(10), 300)
    docs = documents(spark, texts)
    flipped = [(n, 1 - t if zlib.crc32(str(n).encode()) % 4 == 2 else t) for n, t in enumerate(toxic)]
    one, other = (learn_toxicity(docs, spark.createDataFrame(rows, "doc_id bigint, toxic int")) for rows in (list(enumerate(toxic)), flipped))
    assert np.array_equal(one.weights, other.weights)


def test_odd_rows(spark):
    docs = documents(spark, odd_texts())
    labels = spark.createDataFrame([(0, 0), (None, 1), (2, None)], "doc_id bigint, toxic int")
    rows = score_toxicity(docs, learn_toxicity(docs, labels.where("false"))).collect()
    assert len(rows) == len(odd_texts()) and all(r["toxicity"] == 0 for r in rows)
    rows = score_toxicity(docs, learn_toxicity(docs, labels)).collect()
    assert all(0 <= r["toxicity"] <= 1 for r in rows)
    assert score_toxicity(documents(spark, []), learn_toxicity(docs, labels)).count() == 0
