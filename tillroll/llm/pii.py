"""Finding and masking personal data.

One pass of an Aho-Corasick automaton finds anchors: at-signs, plus signs before a digit, digits
next to digits, schemes of web addresses and words that announce an account number.  From each
anchor a small parser grows the span to both sides and checks it.  Text without anchors is never
looked at twice.

Kinds: email, ip, card (14 to 19 digits with a valid check digit), phone (international form),
url (only with a user name in it) and account (an IBAN with valid check digits, or the number
after a word such as "account" or "SSN").
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillroll.llm.arrow import map_columns, slices, texts

KINDS = ("email", "ip", "card", "phone")
MORE_KINDS = ("url", "account")
CUES = ("iban", "account", "acct", "konto", "compte", "cuenta", "ssn", "social security", "passport")
DIGITS = "0123456789"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMBERS = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_USER_URL = re.compile(r"//[^\s/@:]+(?::[^\s/@]*)?@[^\s\"'<>]+")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}")
_ACCOUNT = re.compile(r"(?:\x20?(?:number|no|nr|num|n°))?\.?\x20?[:#=]?\x20?([0-9](?:[\x20-]?[0-9]){5,16})(?![0-9])", re.IGNORECASE)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def valid_iban(text: str) -> bool:
    code = text.replace(" ", "")
    return 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    """Every anchor with its kind and length."""
    found = ahocorasick.Automaton()
    words = {"@": "email", "://": "url"}
    for a in DIGITS:
        words["+" + a] = "phone"
        for b in DIGITS:
            words[f"{a}.{b}"] = "ip"
            words |= dict.fromkeys((a + b, f"{a} {b}", f"{a}-{b}"), "card")
    for cue in CUES:
        words |= dict.fromkeys((cue, cue.upper(), cue.capitalize()), "account")
    for word, kind in words.items():
        found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def _email(text: str, at: int, free: int) -> tuple[int, int, bool]:
    """Grow from the at-sign: the name to its left, not before ``free``, and the domain to its right."""
    start = at
    while start > free and text[start - 1] in _LOCAL:
        start -= 1
    domain = _DOMAIN.match(text, at + 1) if start < at else None
    return (start, domain.end(), True) if domain else (at, at + 1, False)


def _addresses(text: str, start: int) -> Iterator[tuple[int, int, bool]]:
    """The numbers joined by dots from ``start`` on, four by four; fewer than four are no address."""
    found = _NUMBERS.match(text, start)
    parts, at = found.group().split("."), start
    for i in range(0, len(parts) - 3, 4):
        four = parts[i : i + 4]
        end = at + sum(map(len, four)) + 3
        yield at, end, all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in four)
        at = end + 1
    yield found.end(), found.end(), False


def _grow(kind: str, text: str, at: int, length: int, free: int) -> Iterator[tuple[int, int, str, bool]]:
    """Spans that an anchor at ``at`` gives: start, end, kind, and whether it holds."""
    if kind == "email":
        start, end, good = _email(text, at, free)
        yield start, end, kind, good
    elif kind == "ip":
        start = at
        while start > free and text[start - 1] in DIGITS:
            start -= 1
        for a, b, good in _addresses(text, start):
            yield a, b, kind, good
    elif kind == "card":
        end = _CARD.match(text, at).end()
        digits = text[at:end].replace(" ", "").replace("-", "")
        yield at, end, kind, 14 <= len(digits) <= 19 and passes_luhn(digits)
    elif kind == "phone":
        found = _PHONE.match(text, at)
        if found:
            yield at, found.end(), kind, 10 <= sum(c in DIGITS for c in found.group()) <= 15
    elif kind == "url":
        start = at
        while start > free and text[start - 1].isalpha() and text[start - 1].isascii():
            start -= 1
        found = _USER_URL.match(text, at + 1)
        if found and start < at:
            yield start, found.end(), kind, True
    elif kind == "account":
        after = at + length
        coded = _IBAN.search(text, after, after + 45)
        number = _ACCOUNT.match(text, after)
        if coded:
            code = coded.group()
            while len(code) >= 15 and not valid_iban(code):
                code = code[:-1]
            if len(code) >= 15:
                yield coded.start(), coded.start() + len(code), kind, True
        elif number:
            yield number.start(1), number.end(1), kind, True


def find_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all personal data, by start and then by kind as listed.

    Spans of one kind never overlap; of two that would, the one further left counts.  Spans of
    different kinds may.
    """
    free = dict.fromkeys((*KINDS, *MORE_KINDS), 0)
    spans = []
    for last, (kind, length) in _anchors().iter(text):
        at = last + 1 - length
        if at < free[kind]:
            continue
        for start, end, of, good in _grow(kind, text, at, length, free[kind]):
            free[kind] = max(free[kind], end)
            if good:
                spans.append((start, end, of))
    rank = {k: i for i, k in enumerate((*KINDS, *MORE_KINDS))}
    return sorted(spans, key=lambda s: (s[0], rank[s[2]]))


def mask(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with each span replaced by its kind, as in <EMAIL>.  Of overlapping spans the first names the mask."""
    out, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            out += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def span_report(docs: DataFrame) -> DataFrame:
    """One row for every row of ``docs``: how many spans of each main kind, and where all are.

    Positions count code points, ends excluded.  A missing text has no spans; repeated rows give
    equal results.  Columns other than doc_id and text are not read.
    """

    def run(piece: pa.RecordBatch) -> dict:
        found = [find_spans(t) for t in texts(piece, "text")]
        joined = lambda spans: ",".join(f"{k}:{a}:{b}" for a, b, k in spans)
        counts = {f"n_{kind}": [sum(k == kind for _, _, k in spans) for spans in found] for kind in KINDS}
        base = [joined([s for s in spans if s[2] in KINDS]) for spans in found]
        return {
            "doc_id": piece.column("doc_id"),
            **counts,
            "base_sha256": [sha256(b.encode()).hexdigest() for b in base],
            "spans": [joined(spans) for spans in found],
        }

    schema = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    return map_columns(docs.select(F.col("doc_id").cast("long"), "text"), run, schema)


def mask_documents(docs: DataFrame, text_col: str = "text", length_col: str | None = None) -> DataFrame:
    """The rows of ``docs`` with personal data masked in the text, all other columns as they were.

    With ``length_col`` that column is set to the new length wherever a text changed.  A missing
    text stays missing.
    """
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            old = piece.column(at).to_pylist()
            new = [t and mask(t, find_spans(t)) for t in old]
            piece = piece.set_column(at, piece.schema.field(at), pa.array(new, piece.schema.field(at).type))
            if length_col:
                i = docs_columns.index(length_col)
                field = piece.schema.field(i)
                lengths = [n if a == b else len(b) for a, b, n in zip(old, new, piece.column(i).to_pylist(), strict=True)]
                piece = piece.set_column(i, field, pa.array(lengths, field.type))
            yield piece

    docs_columns = docs.columns
    return docs.mapInArrow(run, StructType([StructField(f.name, f.dataType if f.name != text_col else StringType()) for f in docs.schema]))
