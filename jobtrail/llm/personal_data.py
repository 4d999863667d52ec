"""Finds personal data, also where it is disguised, and says where it stands in the source text.

Three transducers rewrite disguised text and remember which source characters
every rewritten character came from: look-alike characters become ASCII, words
for digits become digits, and "at" and "dot" in an e-mail or IP address become "@" and ".".
The same expressions then search the plain and the rewritten text, and spans of
the rewritten text are mapped back.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.llm.tables import read_table

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# An address starts where its run of digits does, so no other place is tried.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
KINDS = ("email", "ip", "card", "phone")
_NOT_DIGIT = re.compile(r"[^0-9]")

# Cyrillic and Greek letters that look like Latin ones. Full-width and other styled forms come by rule.
LOOKALIKES = dict(zip(
    "асеорхуіјѕԁԛԝһАВСЕНКМОРТХУІЈЅαικνορτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
    "aceopxyijsdqwhABCEHKMOPTXYIJSaikvoptuxABEZHIKMNOPTYX", strict=True))

DIGIT_WORDS = {
    "zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
    "seven": "7", "eight": "8", "nine": "9",
}
_WORD = "(?:" + "|".join(DIGIT_WORDS) + ")"
_GAP = r"[\x20.,-]{1,3}"
_START = rf"(?:(?:(?<!\w)plus|\+)(?:{_GAP})?|\b)"
# At least seven digits in a row, each on its own; "plus" may stand before them.
SPELLED = re.compile(rf"{_START}(?:(?:{_WORD}|[0-9]){_GAP}){{6,}}(?:{_WORD}|[0-9])\b", re.I)
# Spelled digits among numbers of any length; no card has more than 19 digits.
PARTLY_SPELLED = re.compile(rf"{_START}(?:[0-9]+{_GAP}){{0,18}}{_WORD}(?:{_GAP}(?:{_WORD}|[0-9]+))+\b", re.I)
_SPELLED_UNIT = re.compile(rf"(plus|{_WORD}|\+|[0-9]+)({_GAP})?", re.I)

_AT_SIGN = r"(?:\s*[\[({<]\s*(?:at|@)\s*[\])}>]\s*|\s*@\s*)"
_DOT_WORD = r"(?:\s*[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*|\s+dot\s+)"
_DOT = rf"(?:{_DOT_WORD}|\.)"
_LOCAL, _LABEL = r"[A-Za-z0-9_%+-]+", r"[A-Za-z0-9-]+"
# A bare "at" is common in prose, so it counts only where a disguised dot follows.
DISGUISED = re.compile(
    rf"(?<![A-Za-z0-9._%+-]){_LOCAL}(?:{_DOT}{_LOCAL}){{0,4}}"
    rf"(?:{_AT_SIGN}{_LABEL}(?:{_DOT}{_LABEL}){{0,4}}{_DOT}|\s+at\s+{_LABEL}(?:{_DOT}{_LABEL}){{0,4}}{_DOT_WORD})[A-Za-z]{{2,}}",
    re.I)
DISGUISED_IP = re.compile(rf"(?<![0-9])[0-9]+(?:{_DOT}[0-9]+){{3}}", re.I)
_SEPARATOR = re.compile(rf"({_AT_SIGN}|\s+at\s+)|{_DOT}", re.I)
# Cheap tests on lower-case text for what no disguised address or number is without.
_BRACKETED = re.compile(r"[\[({<]\s*(?:at|@|\.)\s*[\])}>]")
_LOOSE_AT = re.compile(r"\s@|@\s")
_TWO_DIGITS = re.compile(rf"{_WORD}{_GAP}(?:{_WORD}|[0-9])|[0-9]{_GAP}{_WORD}")


def passes_luhn(digits: str) -> bool:
    """The check digit rule of payment cards."""
    doubled = digits[-2::-2].translate(str.maketrans("0123456789", "0246813579"))
    return sum(map(int, digits[-1::-2] + doubled)) % 10 == 0


def find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of e-mail addresses, found from their "@" outwards, so that long runs of letters cost one look."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", at + 1)


def find_plain(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of undisguised personal data, leftmost and not overlapping per kind."""
    found = [(start, 0, end) for start, end in find_emails(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text)
              if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split(".")))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = _NOT_DIGIT.sub("", m[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(found)


class _AsciiForms(dict):
    """Maps characters to the ASCII character they look like, worked out when first met."""

    def __missing__(self, code: int) -> int:
        char = chr(code)
        plain = LOOKALIKES.get(char)
        if plain is None and code > 127:
            digit = unicodedata.digit(char, None)
            plain = str(digit) if digit is not None and unicodedata.category(char) == "Nd" else unicodedata.normalize("NFKC", char)
        self[code] = ord(plain) if plain and len(plain) == 1 and plain.isascii() and plain != " " else code
        return self[code]


_ASCII_FORMS = _AsciiForms()


class Rewritten:
    """Text under rewriting, with the source span of each of its characters."""

    def __init__(self, text: str, at: int = 0):
        self.text = text
        self.starts = list(range(at, at + len(text)))
        self.ends = list(range(at + 1, at + len(text) + 1))

    def replace(self, edits: list[tuple[int, int, str]]) -> None:
        """Puts a text of at most one character in place of each span; spans are in order."""
        text, starts, ends, done = [], [], [], 0
        for start, end, new in [*edits, (len(self.text), len(self.text), "")]:
            text.append(self.text[done:start] + new)
            starts += self.starts[done:start] + (self.starts[start:start + 1] if new else [])
            ends += self.ends[done:start] + (self.ends[end - 1:end] if new else [])
            done = end
        self.text, self.starts, self.ends = "".join(text), starts, ends

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        return self.starts[start], self.ends[end - 1]


def _spelled_digits(text: str) -> list[tuple[int, int, str]]:
    edits, units = [], list(_SPELLED_UNIT.finditer(text))
    for m, following in zip(units, [*units[1:], None], strict=True):
        unit = m[1].lower()
        if unit.isalpha():
            edits.append((m.start(1), m.end(1), "+" if unit == "plus" else DIGIT_WORDS[unit]))
        # What stands between longer numbers tells whether they belong together, so it stays.
        numbers = following is not None and unit.isdigit() and following[1].isdigit() and len(unit + following[1]) > 2
        if m[2] and not numbers:
            edits.append((m.start(2), m.end(2), ""))
    return edits


def find_disguised(text: str) -> list[tuple[int, int, int]]:
    """Personal data that shows only after rewriting, as spans of the source text."""
    plain = text
    if not text.isascii() and any(_ASCII_FORMS[ord(char)] != ord(char) for char in set(text)):
        plain = text.translate(_ASCII_FORMS)
    found = find_plain(plain) if plain != text else []
    passages, lower = [], plain.lower()
    if "dot" in lower or _BRACKETED.search(lower) or "@" in lower and _LOOSE_AT.search(lower):
        passages += [(m, lambda t: [(s.start(), s.end(), "@" if s[1] else ".") for s in _SEPARATOR.finditer(t)])
                     for pattern in (DISGUISED, DISGUISED_IP) for m in pattern.finditer(plain)]
    if _TWO_DIGITS.search(lower):
        passages += [(m, _spelled_digits) for pattern in (SPELLED, PARTLY_SPELLED) for m in pattern.finditer(plain)]
    for m, transducer in passages:
        rewritten = Rewritten(m[0], m.start())
        rewritten.replace(transducer(m[0]))
        for start, kind, end in find_plain(rewritten.text):
            start, end = rewritten.source_span(start, end)
            found.append((start, kind, end))
    return sorted(set(found))


def find_personal_data(text: str | None) -> tuple[list, list]:
    """Plain spans, and all spans: disguised ones are added where no plain one of their kind overlaps."""
    plain = find_plain(text or "")
    # Spans of a kind don't overlap, so only the neighbours of a new one can.
    spans = [[(start, end) for start, k, end in plain if k == kind] for kind in range(len(KINDS))]
    for start, kind, end in find_disguised(text or ""):
        own = spans[kind]
        at = bisect(own, (start, end))
        if (at == 0 or own[at - 1][1] <= start) and (at == len(own) or end <= own[at][0]):
            own.insert(at, (start, end))
    return plain, sorted((start, kind, end) for kind, own in enumerate(spans) for start, end in own)


def detect_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``plain_spans`` and ``pii_spans``, arrays of (kind, start, end), to the documents.

    Positions count characters of the source text and ends are exclusive; spans
    are ordered by start, then by kind. Plain spans are those that need no
    rewriting, and all of them are in ``pii_spans``. Null and empty texts have
    no spans.
    """
    spans = "array<struct<kind:string,start:int,end:int>>"

    @F.pandas_udf(f"plain {spans}, every {spans}")
    def search(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        named = lambda found: [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in found]
        for batch in texts:
            pairs = [find_personal_data(text) for text in batch]
            yield pd.DataFrame({"plain": [named(p) for p, _ in pairs], "every": [named(e) for _, e in pairs]})

    return (
        docs.withColumn("__found", search(F.col(text_col)))
        .withColumns({"plain_spans": F.col("__found.plain"), "pii_spans": F.col("__found.every")})
        .drop("__found")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents: plain finds by kind, and where everything is."""
    found = detect_personal_data(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("plain_spans", lambda span: span["kind"] == kind)).cast("bigint")
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed("plain_spans").cast("binary"), 256).alias("base_sha256"), listed("pii_spans").alias("spans"),
    )
