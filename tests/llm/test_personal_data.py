"""Personal data: plain finds against the bare expressions, disguised ones by example. All of it is made up."""

import random
import re
import time

import pytest

from jobtrail.llm.personal_data import KINDS, Rewritten, detect_personal_data, find_personal_data, find_plain, passes_luhn
from tests.llm.rows import documents, odd_texts, prose


def found(text):
    return [(KINDS[kind], text[start:end]) for start, kind, end in find_personal_data(text)[1]]


@pytest.mark.parametrize("text, expected", [
    ("write to a.b+c@mail.example.com.", [("email", "a.b+c@mail.example.com")]),
    ("at 10.0.0.1 and 300.1.1.1", [("ip", "10.0.0.1")]),
    ("card 4111 1111-1111 1111 ok, 4111 1111 1111 1112 not", [("card", "4111 1111-1111 1111")]),
    ("+1 (988) 555-2485", [("phone", "+1 (988) 555-2485")]),
    ("mail john dot doe at example dot com now", [("email", "john dot doe at example dot com")]),
    ("mail j (at) mail [dot] example.com!", [("email", "j (at) mail [dot] example.com")]),
    ("ｊｏｅ＠ｅｘａｍｐｌｅ．ｃｏｍ", [("email", "ｊｏｅ＠ｅｘａｍｐｌｅ．ｃｏｍ")]),
    ("jоhn@exаmple.com", [("email", "jоhn@exаmple.com")]),
    ("plus one five five five one two three four five six seven", [("phone", "plus one five five five one two three four five six seven")]),
    ("call +one five five five one two three four five six seven", [("phone", "+one five five five one two three four five six seven")]),
    ("call +1 nine eight eight 555 2485 now", [("phone", "+1 nine eight eight 555 2485")]),
    ("in 2020 " + "four " + "one " * 14 + "one", [("card", "four " + "one " * 14 + "one")]),
    ("host 192[.]168[.]1[.]10 is up", [("ip", "192[.]168[.]1[.]10")]),
    ("ping 10 dot 0 dot 0 dot 1, not 300 dot 1 dot 1 dot 1", [("ip", "10 dot 0 dot 0 dot 1")]),
    ("one two: 12.5, 13.7, 14.1, 15.2, 16.9, 17.3 and one 12.5, 13.7, 14.1, 15.2, 16.8", []),
    ("look at example.com, at noon. Dot the i, one two three", []),
    ("meet at 3.30 or at the office", []),
])
def test_examples(text, expected):
    assert found(text) == expected


def test_positions_survive_rewriting():
    text = Rewritten("ab (at) cd", 10)
    text.replace([(2, 8, "@")])
    assert text.text == "ab@cd" and text.source_span(0, 3) == (10, 18) and text.source_span(3, 5) == (18, 20)


def test_luhn():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112") and passes_luhn("79927398713")


def test_spark_gives_the_same(spark):
    rng = random.Random(4)
    parts = ["x.y@example.org", "10.1.2.3", "+49 30 1234 5678", "5500005555555559", "amy at example dot net", "🙂"]
    texts = odd_texts() + [prose(rng, 6) + " " + rng.choice(parts) + " " + prose(rng, 3) for _ in range(60)]
    rows = detect_personal_data(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        plain, every = find_personal_data(row["text"])
        assert [tuple(s) for s in row["plain_spans"]] == [(KINDS[k], s, e) for s, k, e in plain]
        assert [tuple(s) for s in row["pii_spans"]] == [(KINDS[k], s, e) for s, k, e in every]
    assert detect_personal_data(documents(spark, [])).count() == 0


BARE = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def bare_search(text):
    """Plain spans by the bare expressions, judged match by match."""
    out = []
    for kind, pattern in enumerate(BARE):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = [True, all(int(part) <= 255 for part in m[0].split(".")) if kind == 1 else None,
                    14 <= len(digits) <= 19 and passes_luhn(digits), 10 <= len(digits) <= 15][kind]
            out += [(m.start(), kind, m.end())] if good else []
    return sorted(out)


def test_plain_spans_equal_the_bare_expressions():
    rng = random.Random(8)
    parts = ["a", "b.c", "@", "@", ".", "1", "10", "255", "256", "4111111111111111", "+", " ", "-", "(", "x@y.z", "1.2.3.4", "é", "%", "+49 30 123456"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 14)))
        assert find_plain(text) == bare_search(text), text


@pytest.mark.parametrize("text", ["a" * 1_000_000 + "@", "1" * 1_000_000, "12 " * 300_000 + "one 1", "a@" * 300_000, "1." * 400_000])
def test_long_runs_take_linear_time(text):
    began = time.process_time()
    find_personal_data(text)
    assert time.process_time() - began < 10
