import random
import re

import pytest

from tillroll.llm.pii import KINDS, find_spans, mask, mask_documents, passes_luhn, span_report

# The plain definition of each main kind; every match counts or is dropped as a whole.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain(text):
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            good = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m.group().split(".")) if kind == "ip" else False,
                "card": 14 <= len(digits) <= 19 and passes_luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }[kind]
            if good:
                found.append((m.start(), rank, m.end(), kind))
    return [(a, b, k) for a, _, b, k in sorted(found)]


def test_spans_equal_the_plain_definition():
    """Made-up strings, dense in the characters that spans begin, end and break with."""
    rng = random.Random(9)
    bits = ["@", ".", "+", "-", " ", "(", ")", "a", "b.c", "1", "2", "255", "4111 1111 1111 1111", "4111111111111111", "0", "é", "٣", "+1 (555) 123-4567", "x@y.z", "1.2.3.4", ":", "_", "%"]
    for _ in range(30_000):
        text = "".join(rng.choice(bits) for _ in range(rng.randint(1, 14)))
        assert [s for s in find_spans(text) if s[2] in KINDS] == plain(text), repr(text)


def test_real_documents(spark, data_root):
    for row in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("text").collect():
        assert [s for s in find_spans(row.text or "") if s[2] in KINDS] == plain(row.text or "")


@pytest.mark.parametrize(
    "text,kind,found",
    [  # invented numbers and names
        ("wire to IBAN DE89 3704 0044 0532 0130 00 today", "account", "DE89 3704 0044 0532 0130 00"),
        ("my account number: 12345678, thanks", "account", "12345678"),
        ("see ftp://ann:pw@files.example.com/x now", "url", "ftp://ann:pw@files.example.com/x"),
        ("see https://example.com/page now", "url", None),
        ("on account of the 12 eggs", "account", None),
    ],
)
def test_further_kinds(text, kind, found):
    assert [text[a:b] for a, b, k in find_spans(text) if k == kind] == ([found] if found else [])


def test_masking_keeps_rows_and_columns(spark):
    rows = [(1, "mail a.b@c.de or +1 555 123 4567!", 33, "x"), (2, None, None, None), (2, "clean", 5, "y"), (2, "clean", 5, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, spans string")
    got = sorted(map(tuple, mask_documents(docs, length_col="n_chars").collect()), key=str)
    text = "mail <EMAIL> or <PHONE>!"
    assert got == sorted([(1, text, len(text), "x"), *rows[1:]], key=str)
    assert mask("ab", [(0, 2, "ip"), (1, 2, "card")]) == "<IP>"
    report = {r.doc_id: r for r in span_report(docs.limit(2)).collect()}
    assert (report[1].n_email, report[1].n_phone, report[2].spans) == (1, 1, "")
    assert span_report(docs.limit(0)).count() == 0 == mask_documents(docs.limit(0)).count()
