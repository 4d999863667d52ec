"""Similarity join against a comparison of all pairs."""

import random
import re

import pyarrow as pa
import pytest

from jobtrail.llm.components import connected_components
from jobtrail.llm.similar_documents import describe_sets, group_similar_documents, mostly_wanted, pairs_apart, shared_keys, small_batches
from tests.llm.rows import documents, odd_texts, prose


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


def brute_force(pairs, width, percent):
    sets = {i: shingles(t, width) for i, t in pairs}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for n, i in enumerate(ids):
        for j in ids[n + 1:]:
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                one, other = find(i), find(j)
                root[max(one, other)] = min(one, other)
    return {i: (len(sets[i]), find(i)) for i in ids}


def edited(rng, text, n):
    words = text.split()
    for _ in range(n):
        words[rng.randrange(len(words))] = rng.choice(["new", "words", "here"]) + str(rng.randrange(99))
    return " ".join(words)


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80)])
def test_equals_all_pairs(spark, width, percent):
    rng = random.Random(13)
    passage = prose(rng, 60)
    texts = odd_texts()
    for size in (5, 9, 14, 30, 60, 200, 500):
        for _ in range(6):
            base = prose(rng, size)
            texts += [edited(rng, base, rng.randrange(0, size // 40 + 2)) for _ in range(rng.randrange(1, 9))]
    texts += [passage + " " + prose(rng, 40) for _ in range(60)] + [edited(rng, passage, rng.randrange(3)) for _ in range(40)]
    ids = rng.sample(range(-500, 5_000), len(texts))
    got = group_similar_documents(documents(spark, texts, ids), width, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == brute_force(list(zip(ids, texts)), width, percent)
    assert len(got) == len(texts)


def test_repeated_rows_and_rows_without_id(spark):
    text = "one two three four five six"
    got = group_similar_documents(documents(spark, [text, text, text, None, None], [4, 4, None, None, 9])).collect()
    assert sorted(((r["doc_id"], r["component_id"]) for r in got), key=str) == [(4, 4), (4, 4), (9, 9), (None, 4), (None, None)]
    assert group_similar_documents(documents(spark, [])).count() == 0


def test_a_shared_passage_alone_hardly_brings_sets_together(spark):
    rng = random.Random(15)
    passage = prose(rng, 20)
    rows = [(k, k, f"{passage} {prose(rng, 100)}") for k in range(60)]
    # Spread thinly, so that no task can tell that the passage is common.
    docs = spark.createDataFrame(rows, "row bigint, id bigint, text string").repartition(20, "row")
    # A few parts hold nothing else by chance.
    assert shared_keys(describe_sets(docs, 5, 80)).count() < len(rows)


def test_near_copies_that_are_not_alike_make_few_pairs(spark):
    rng = random.Random(16)
    base = prose(rng, 150)
    texts = [edited(rng, base, 8) for _ in range(150)]
    sets = describe_sets(spark.createDataFrame([(k, k, t) for k, t in enumerate(texts)], "row bigint, id bigint, text string"), 4, 85).cache()
    member = shared_keys(sets).selectExpr("key", "class a", "n n_a")
    groups = spark.createDataFrame([], "node bigint, component bigint")
    got = {frozenset(pair) for pair in pairs_apart(member, groups, sets, 85).collect()}
    by_class = {r["class"]: shingles(texts[r["row"]], 4) for r in sets.collect()}
    links = {
        frozenset((a, b)) for a, one in by_class.items() for b, other in by_class.items()
        if a < b and 100 * len(one & other) >= 85 * len(one | other)
    }
    assert links <= got and len(got) < len(texts)


def test_hardly_any_text_is_fetched_that_is_not_wanted(spark):
    docs = spark.range(20_000).selectExpr("xxhash64(id) row", "string(id) text")
    wanted = docs.where("text % 10 = 0").select("row")
    got = mostly_wanted(docs, wanted)
    assert got.columns == docs.columns and got.join(wanted, "row").count() == 2_000
    assert got.count() < 3_500


def test_components_of_a_long_chain(spark):
    order = random.Random(14).sample(range(300), 300)
    links = [*zip(order[:-1], order[1:]), (1000, 1001), (5, 5)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {n: 0 for n in range(300)} | {1000: 1000, 1001: 1000}


def test_sets_are_described_in_small_batches():
    texts = pa.array(["x" * 100_000] * 20)
    batches = list(small_batches(iter([pa.record_batch([texts], names=["text"])]), 0))
    assert sum(map(len, batches)) == 20 and max(map(len, batches)) <= 3
