"""The audit of filters against applying them one after the other in every order."""

import random
import re
from collections import Counter
from itertools import permutations

from jobtrail.llm.filter_audit import audit_filters, rank_of
from tests.llm.rows import documents, odd_texts, prose

COLUMNS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def failures(docs):
    """The filters that each document fails."""
    out = []
    for doc_id, text, _ in docs:
        text = text or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        earlier = any((t or "") == text and order(i) < order(doc_id) for i, t, _ in docs)
        out.append({
            name for name, fails in zip("ABCDE", [
                len(found) < 50, 100 * len(set(found)) < 65 * len(found), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                bool(re.search("[#$%&*|]", text)), earlier], strict=True) if fails})
    return out


def order(doc_id):
    return float("inf") if doc_id is None else doc_id


def expected(docs, labels):
    out, failed = {}, failures(docs)
    for part in {source or "" for _, _, source in docs}:
        own = [(doc_id, f) for (doc_id, _, source), f in zip(docs, failed, strict=True) if (source or "") == part]
        shapley = Counter()
        for names in permutations("ABCDE"):
            left = own
            for step, name in enumerate(names, 1):
                gone = [one for one in left if name in one[1]]
                before = [one for one in own if name in one[1] and one not in left]
                left = [one for one in left if name not in one[1]]
                shapley[name] += len(gone)
                marks = [labels.get(doc_id, (0, 0)) for doc_id, _ in gone]
                out[part, "".join(names), step] = [
                    len(left), len(gone), len(before), sum(f == {name} for _, f in own), sum(m[0] == 1 for m in marks), sum(m[1] == 1 for m in marks)]
        for (at, names, step), row in out.items():
            if at == part:
                row.append(shapley[names[step - 1]])
    return out


def test_equals_applying_filters_in_turn(spark):
    rng = random.Random(5)
    texts = odd_texts() + [prose(rng, rng.choice([20, 60, 80])) + rng.choice(["", "$", "SHOUT " * 12, "same " * 90]) for _ in range(60)]
    texts += rng.choices(texts, k=30)
    ids = [*rng.sample(range(1000), len(texts) - 2), None, None]
    df = documents(spark, texts, ids)
    docs = [(row["doc_id"], row["text"], row["source"]) for row in df.collect()]
    labels = {i: (rng.choice([0, 1, None]), rng.randrange(2)) for i in ids[::2] if i is not None}
    rows = [(i, q, t, "clash") for i, (q, t) in labels.items()]
    marks = spark.createDataFrame([*rows, rows[0], (None, 0, 0, "")], "doc_id bigint, quality int, toxic int, part string")
    got = audit_filters(df, marks).collect()
    assert {(r["part"], r["filter_order"], r["step"]): [r[c] for c in COLUMNS] for r in got} == expected(docs, labels)
    assert len(got) == 600 * len({d[2] or "" for d in docs})


def test_ranks_follow_the_list_of_orders():
    assert [rank_of(order, 4) for order in permutations(range(4))] == list(range(24))


def test_no_rows_and_repeated_ids(spark):
    marks = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert audit_filters(documents(spark, []), marks).count() == 0
    text = " ".join(f"w{n}" for n in range(60))
    got = audit_filters(documents(spark, [text] * 3, [1, 1, 2]), marks).where("filter_order = 'EABCD' and step = 1")
    assert sum(r["removed"] for r in got.collect()) == 1
