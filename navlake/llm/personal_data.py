"""Find and replace personal data by expanding anchors.

One Aho-Corasick pass over a text finds anchors: at-signs, plus signs, digits,
URL schemes and words that introduce an identifier. A small parser for each kind
then grows the span around its anchor and validates it:

- ``email``: a mailbox, ``@`` and a domain of two labels or more;
- ``ip``: four numbers up to 255 joined by dots;
- ``card``: 16 to 19 digits, perhaps grouped by single spaces or hyphens, that pass the Luhn check;
- ``phone``: ``+`` and 8 to 15 digits with the usual punctuation;
- ``login``: user and password in front of a URL's host;
- ``account``: an identifier of five digits or more behind a word such as *IBAN* or *passport*.

Positions count code points and ends are exclusive. Spans of one kind never
overlap; those of different kinds may. Every parser moves forward only, so the
time is linear in the text, however long it is. A null text has no spans and
stays null when redacted. Repeated documents and extra columns need no care:
each row is judged by its text alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "login", "account")
BASE_KINDS = KINDS[:4]

#: Words that introduce an identifier, in small letters or capitals.
CUES = ("account number", "account no", "acct", "iban", "passport", "social security", "ssn", "tax id", "national id")

_MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_DIGITS = re.compile(r"[0-9]+")
_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"://([^\s/:@]{1,200}:[^\s/@]{1,200})@")
# In capitals, NO and IS also begin the account numbers of two countries; only the whole words are skipped.
_ACCOUNT = re.compile(r"(?:[ .:#]| [Nn]o| [Nn]umber| [Ii]s|(?i: no| number| is)(?![A-Za-z0-9])){0,4}([A-Z0-9](?:[ -]?[A-Z0-9]){4,33})(?![A-Za-z0-9])")

_SMALL = str.maketrans({c: c + 32 for c in range(65, 91)})  # A-Z only, so that positions stay

SPANS = "array<struct<kind:string,start:int,end:int>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


@cache
def _anchors():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for sign in "@+0123456789":
        automaton.add_word(sign, (sign if sign in "@+" else "0", 1))
    automaton.add_word("://", ("/", 3))
    for cue in CUES:
        automaton.add_word(cue, ("account", len(cue)))
    automaton.make_automaton()
    return automaton


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def find(text: str | None) -> list[tuple[str, int, int]]:
    """All spans of a text, by kind and then by position."""
    found: dict[str, list[tuple[str, int, int]]] = {kind: [] for kind in KINDS}
    past = dict.fromkeys(KINDS, 0)  # where each kind's parser may look on

    def add(kind: str, start: int, end: int, valid: bool = True) -> None:
        past[kind] = end
        if valid:
            found[kind].append((kind, start, end))

    for last, (sign, width) in _anchors().iter((text or "").translate(_SMALL)):
        at = last - width + 1
        if sign == "0":
            if at >= past["ip"]:
                if m := _IP.match(text, at):
                    add("ip", at, m.end(), all(len(x.lstrip("0")) < 4 and int(x) <= 255 for x in m[0].split(".")))
                else:
                    past["ip"] = _DIGITS.match(text, at).end()
            if at >= past["card"] and (m := _NUMBER.match(text, at)):
                digits = m[0].replace(" ", "").replace("-", "")
                add("card", at, m.end(), 16 <= len(digits) <= 19 and passes_luhn(digits))
        elif sign == "@":
            start = at
            while start > past["email"] and text[start - 1] in _MAILBOX:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                add("email", start, m.end())
        elif sign == "+":
            if m := _PHONE.match(text, at):
                add("phone", at, m.end(), 8 <= sum(map(str.isdigit, m[0])) <= 15)
        elif sign == "/":
            if m := _LOGIN.match(text, at):
                add("login", *m.span(1))
        elif at >= past["account"] and not text[at - 1 : at].isalpha() and (m := _ACCOUNT.match(text, last + 1)):
            if sum(map(str.isdigit, m[1])) >= 5:
                add("account", *m.span(1))
    return [span for kind in KINDS for span in found[kind]]


def redacted(text: str | None) -> str | None:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    if not text or not (spans := find(text)):
        return text
    out, past = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= past:
            out += [text[past:start], f"<{kind.upper()}>"]
        past = max(past, end)
    return "".join([*out, text[past:]])


def personal_spans(documents: DataFrame) -> DataFrame:
    """Return doc_id and spans (kind, start, end) of every document."""

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[{"kind": k, "start": a, "end": b} for k, a, b in find(x.as_py())] for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, _SPANS)], ["doc_id", "spans"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(searched, f"doc_id {kind}, spans {SPANS}")


def redact(documents: DataFrame) -> DataFrame:
    """Replace personal data in the text column; all other columns stay as they are."""
    at = documents.columns.index("text")

    def replaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([redacted(x.as_py()) for x in batch.column(at)], batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), texts)

    return documents.mapInArrow(replaced, documents.schema)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _number_of(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: a count for each kind, a checksum of the common kinds' spans, and all spans."""
    found = personal_spans(spark.read.parquet(f"{folder}/documents.parquet"))
    common = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    counts = [_number_of(kind).alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(common), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
