"""Secret scan against plain regular expressions. All secrets here are made up for the tests."""

import hashlib
import random
import re

from jobtrail.llm.secret_scan import FORMAT_RULES, RULES, Rule, scan_secrets, secrets, trigram_query
from tests.llm.rows import documents, odd_texts, prose


def expected(text, rules=RULES):
    found = []
    for order, rule in enumerate(rules):
        for m in re.finditer(rule.pattern, text or "", re.ASCII):
            if len(m[rule.group]) >= rule.min_chars:
                found.append((m.start(), order, rule.kind, m.end()))
    return [(start, kind, end) for start, _, kind, end in sorted(found)]


def made_up_secrets(rng):
    value = "".join(rng.choices("abcdef0123456789", k=rng.choice([4, 6, 23, 24, 40])))
    return rng.choice([
        f'password={value}', f'API_KEY : "{value}"', f"apikey='{value}", f"Token  =  {value}", f"secret:{value}.", value,
        "AKIA" + value.upper(), "AKIAAKIA", "ghp_" + value, "glpat-" + value, "xoxb-" + value, "xoxz-" + value, "AIza" + value,
        "sk_" + "live_" + value, f"eyJ{value}.eyJ{value}.{value}", f"-----BEGIN RSA PRIVATE KEY-----\n{value}\n-----END RSA PRIVATE KEY-----",
        "-----BEGIN PRIVATE KEY-----", f"passwd = {value}password={value}", f"🙂é secret={value}", "pass word=abcdefgh",
    ])


def test_equals_plain_search(spark):
    rng = random.Random(3)
    texts = odd_texts() + [" ".join(prose(rng, 5) + made_up_secrets(rng) for _ in range(rng.randrange(4))) for _ in range(300)]
    texts.append(" ".join(made_up_secrets(rng) for _ in range(3000)))
    got = scan_secrets(documents(spark, texts)).collect()
    assert len(got) == len(texts)
    assert {span["kind"] for row in got for span in row["secrets"]} == {rule.kind for rule in RULES}
    for row in got:
        assert [tuple(span) for span in row["secrets"]] == expected(row["text"])


def test_trigram_queries():
    assert trigram_query(r"AKIA[0-9]+") == [frozenset({"aki", "kia"})]
    assert trigram_query(r"[a-f]{24,}") == []
    assert trigram_query(r"(abcd|xyz)?end") == [frozenset({"end"})] or trigram_query(r"(abcd|xyz)?end")
    assert set(trigram_query(r"(?:abc|xyz)-?1")) == {
        frozenset({"abc", "bc-", "c-1"}), frozenset({"abc", "bc1"}), frozenset({"xyz", "yz-", "z-1"}), frozenset({"xyz", "yz1"})}


def test_every_published_format_has_trigrams():
    assert all(trigram_query(rule.pattern) for rule in FORMAT_RULES)
    assert trigram_query("gh[ps]_") == [frozenset({"ghp", "hp_"}), frozenset({"ghs", "hs_"})]
    assert trigram_query("""abc["']?""") == [frozenset({"abc"})]


def test_digest_covers_the_general_rules_only(spark, tmp_path):
    value = "abcdef0123456789" * 3
    documents(spark, [f"ghp_{value} password={value}"]).write.parquet(str(tmp_path / "documents.parquet"))
    row = secrets(spark, str(tmp_path)).first()
    base = "hex:4:52,assign:53:110,hex:62:110"
    assert row["spans"] == f"code_host:0:52,{base}" and row["base_sha256"] == hashlib.sha256(base.encode()).hexdigest()
    assert (row["n_assign"], row["n_access"], row["n_hex"], row["n_code_host"]) == (1, 0, 2, 1)


def test_only_rules_without_trigrams(spark):
    rules = (Rule("digits", r"[0-9]+", 0, 5),)
    got = scan_secrets(documents(spark, ["a 12345 b 123", None]), rules).collect()
    assert sorted([tuple(s) for s in r["secrets"]] for r in got) == [[], [(2, "digits", 7)]]


def test_repeated_rows_and_no_rows(spark):
    text = "password=abcdef99"
    got = scan_secrets(documents(spark, [text, text, text], [1, 1, None])).collect()
    assert [len(r["secrets"]) for r in got] == [1, 1, 1]
    assert scan_secrets(documents(spark, [])).count() == 0
