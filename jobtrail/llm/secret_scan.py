"""Finds secrets with a trigram index: only documents that can match a rule are searched.

Every rule is a regular expression. From it a Boolean query over trigrams is
derived, as "any of these sets of trigrams, all of a set". The index holds
postings (trigram, document) for the trigrams that rules ask for, in lower case.
Intersecting postings leaves the candidates of a rule, and only those run its
expression. A rule without mandatory trigrams is run on every document. All work
on documents is done by DataFrame functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.llm.tables import read_table, row_key

MAX_ALTERNATIVES = 64
# Matches are placed in blocks of this many, as adding to a long array copies it.
BLOCK = 256


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, and the least length of a group of the match."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
)
# Published formats of keys and tokens: PEM private keys, signed web tokens, and those of code hosts, chats, clouds and payments.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN\x20[A-Z0-9\x20]*PRIVATE\x20KEY-----([A-Za-z0-9+/=\x0A\x0D]+-----END\x20[A-Z0-9\x20]*PRIVATE\x20KEY-----)?"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 40),
    Rule("code_host", r"(gh[pousr]_|github_pat_|glpat-)[A-Za-z0-9_-]+", 0, 26),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]+", 0, 20),
    Rule("cloud", r"AIza[A-Za-z0-9_-]+", 0, 39),
    Rule("payment", r"[rs]k_live_[A-Za-z0-9]+", 0, 24),
)
RULES = BASE_RULES + FORMAT_RULES


def _literals(parsed) -> list[set[str] | None]:
    """An expression as a sequence of exact string sets, None where text is open."""
    out: list[set[str] | None] = []
    for op, value in parsed:
        name = str(op)
        if name == "LITERAL":
            out.append({chr(value).lower()})
        elif name == "IN" and all(str(kind) == "LITERAL" for kind, _ in value):
            out.append({chr(char).lower() for _, char in value})
        elif name == "SUBPATTERN":
            out += _literals(value[-1])
        elif name == "BRANCH":
            options = [_joined(_literals(option)) for option in value[1]]
            out.append(None if None in options else set().union(*options))
        elif name == "MAX_REPEAT" and value[:2] == (0, 1):
            inner = _joined(_literals(value[2]))
            out.append(None if inner is None else inner | {""})
        elif name == "MAX_REPEAT" and value[0] >= 1:
            inner = _joined(_literals(value[2]))
            out += [inner, None]
        elif name != "AT":
            out.append(None)
    return out


def _joined(parts: list[set[str] | None]) -> set[str] | None:
    if None in parts:
        return None
    return {"".join(choice) for choice in product(*parts)}


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams of which a match has one whole set; empty if it may have none.

    Runs of literal text give the trigrams; of several runs the one whose
    shortest alternative is longest is taken, which is a necessary condition by itself.
    """
    runs: list[list[set[str]]] = [[]]
    for part in _literals(re._parser.parse(pattern)):
        if part is None:
            runs.append([])
        else:
            runs[-1].append(part)
    best: set[str] = set()
    for run in runs:
        texts = _joined(run) if run and reduce(lambda n, part: n * len(part), run, 1) <= MAX_ALTERNATIVES else {""}
        if min(map(len, texts)) >= max(3, min(map(len, best), default=0)):
            best = texts
    clauses = [frozenset(text[i:i + 3] for i in range(len(text) - 2)) for text in sorted(best)]
    return [clause for n, clause in enumerate(clauses) if not any(c < clause for c in clauses) and clause not in clauses[:n]]


def build_index(docs: DataFrame, trigrams: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Postings (trigram, doc_key) for the given lower-case trigrams."""
    folded = docs.select(row_key(id_col, text_col).alias("doc_key"), F.lower(F.col(text_col)).alias("__folded"))
    found = [F.when(F.contains(F.col("__folded"), F.lit(t)), F.lit(t)) for t in trigrams]
    return (
        folded.select("doc_key", F.explode(F.array_compact(F.array(*found))).alias("trigram"))
        .select("trigram", "doc_key")
    )


def find_candidates(index: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Documents (doc_key, rules) that can match a rule: postings intersected per set of trigrams."""
    clauses = [
        (rule.kind, f"{rule.kind}{n}", trigram, len(clause))
        for rule in rules for n, clause in enumerate(trigram_query(rule.pattern)) for trigram in sorted(clause)
    ]
    wanted = index.sparkSession.createDataFrame(clauses, "rule string, clause string, trigram string, n_wanted int")
    # One row per trigram of the rules: as small as the list of rules.
    return (
        index.join(F.broadcast(wanted), "trigram")
        .groupBy("doc_key", "clause").agg(
            F.count_distinct("trigram").alias("n_found"), F.first("n_wanted").alias("n_wanted"), F.first("rule").alias("rule"))
        .where(F.col("n_found") == F.col("n_wanted"))
        .groupBy("doc_key").agg(F.collect_set("rule").alias("rules"))
    )


def match_spans(text: Column, rule: Rule) -> Column:
    """Spans (start, kind, end) in characters of a rule's matches, leftmost and not overlapping.

    The text between matches and the matches themselves alternate, so their
    lengths add up to positions.
    """
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    judged = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    gaps = F.split(text, rule.pattern, -1)
    parts = F.zip_with(F.arrays_zip(matches.alias("m"), judged.alias("g")), gaps, lambda match, gap: F.struct(
        F.char_length(gap).alias("gap"), F.char_length(match["m"]).alias("size"), F.char_length(match["g"]).alias("judged")))
    parts = F.filter(parts, lambda part: part["size"].isNotNull())
    spans_type = "array<struct<start:int,end:int>>"
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(spans_type).alias("spans"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + part["size"]
        here = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(
            end.alias("at"),
            F.when(part["judged"] >= rule.min_chars, F.concat(state["spans"], here)).otherwise(state["spans"]).alias("spans"))

    def join(state: Column, block: Column) -> Column:
        moved = F.transform(block["spans"], lambda span: F.struct(
            (span["start"] + state["at"]).alias("start"), (span["end"] + state["at"]).alias("end")))
        return F.struct((state["at"] + block["at"]).alias("at"), F.concat(state["blocks"], F.array(moved)).alias("blocks"))

    # The array of one element names the parts, so that they are computed once and not for each block.
    blocks = F.transform(F.array(parts), lambda all_parts: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(all_parts), F.lit(1)), F.lit(BLOCK)),
        lambda first: F.aggregate(F.slice(all_parts, first, BLOCK), empty, add)))[0]
    none = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{spans_type}>").alias("blocks"))
    return F.aggregate(blocks, none, join, lambda state: F.flatten(state["blocks"]))


def scan_secrets(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its columns and ``secrets``, an array of (start, kind, end).

    Positions count characters, ends are exclusive, spans are in order of start
    and then of the rules. Null and empty texts have no spans. Repeated rows are
    searched each.
    """
    queries = {rule: trigram_query(rule.pattern) for rule in rules}
    trigrams = sorted(set().union(*(clause for query in queries.values() for clause in query)))
    keyed = docs.withColumn("__key", row_key(id_col, text_col))
    if trigrams:
        candidates = find_candidates(build_index(docs, trigrams, id_col, text_col), rules)
        keyed = keyed.join(candidates.select(F.col("doc_key").alias("__key"), F.col("rules").alias("__rules")), "__key", "left")
    else:
        keyed = keyed.withColumn("__rules", F.array().cast("array<string>"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    none = F.array().cast("array<struct<start:int,end:int>>")
    spans = []
    for n, rule in enumerate(rules):
        asked = F.coalesce(F.array_contains("__rules", rule.kind), F.lit(False)) if queries[rule] else could_match(text, rule)
        found = F.when(asked, match_spans(text, rule)).otherwise(none)
        place = F.struct(F.lit(n).alias("order"), F.lit(rule.kind).alias("kind"))
        spans.append(F.transform(found, _placed(place)))
    ordered = F.array_sort(F.concat(*spans))
    return keyed.withColumn("secrets", F.transform(ordered, lambda span: F.struct(span["start"], span["kind"], span["end"]))).drop(
        "__key", "__rules")


def _placed(place: Column):
    return lambda span: F.struct(
        span["start"].alias("start"), place["order"].alias("order"), place["kind"].alias("kind"), span["end"].alias("end"))


def could_match(text: Column, rule: Rule) -> Column:
    """Whether a rule without trigrams matches at all; spares clean texts the search for positions."""
    least = re.sub(r"\+$", f"{{{rule.min_chars},}}", rule.pattern) if rule.group == 0 else rule.pattern
    return F.regexp_like(text, F.lit(least))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents: counts by kind, a digest of the general rules' spans, and where all of them are."""
    found = scan_secrets(read_table(spark, data_dir, "documents"))
    count = lambda rule: F.size(F.filter("secrets", lambda span: span["kind"] == rule.kind)).cast("bigint").alias(f"n_{rule.kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")
    base = F.filter("secrets", lambda span: span["kind"].isin([rule.kind for rule in BASE_RULES]))
    return found.select(
        "doc_id", *map(count, BASE_RULES), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"), *map(count, FORMAT_RULES))
