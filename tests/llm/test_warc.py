import gzip
import random
from hashlib import sha1
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tillroll.llm import warc
from tillroll.llm.warc import archive_digest, compressed, read_archives, record, salvage, write_archives

DATE = "2024-05-01T00:00:00Z"


def brute_force(pages):
    """(payload_bytes, digest, type, refers_to) of each page, from the definition."""
    html = {page: (text or "").encode() for page, _, text in pages}
    out = {}
    for page, payload in html.items():
        last = max(p for p, other in html.items() if other == payload) if len(payload) >= 1000 else page
        out[page] = (len(payload), sha1(payload).hexdigest(), "response" if last == page else "revisit", None if last == page else last)
    return out


def made_up_pages():
    """Made-up pages: copies, odd characters, empty ones, and one that imitates an archive."""
    rng = random.Random(3)
    text = lambda n: "".join(rng.choice("abc é漢\r\n\0<>") for _ in range(n))
    copied, short = text(3000), text(400)
    fake = record("5", None, b"imitation", None, DATE).decode() * 9
    texts = [text(rng.randint(0, 5000)) for _ in range(60)] + [copied] * 30 + [short] * 5 + [None, "", fake, fake, "x" * 999, "x" * 999, "x" * 1000, "x" * 1000]
    return [(i, rng.choice([None, "", "http://a.example/é x\r\nWARC-Type: fake"]), t) for i, t in enumerate(texts)]


def test_pages_come_back_as_written(spark):
    pages = made_up_pages()
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(4)
    assert {r.page_id: tuple(r)[1:] for r in archive_digest(table).collect()} == brute_force(pages)
    path = write_archives(table)
    rows = read_archives(spark, path).collect()
    assert not [r for r in rows if r.problem]
    texts = {f"<page:{i}>": (t or "").encode() for i, _, t in pages}
    assert all(bytes(r.payload) == texts[r.record_id] for r in rows if r.record_type == "response")
    # Any gzip reader opens the files.
    files = [f.read_bytes() for f in Path(path.removeprefix("file:")).glob("part-*")]
    assert sum(gzip.decompress(f).count(b"WARC-Record-ID: <page:") for f in files) >= len(pages)


def archive(n=40):
    rng = random.Random(n)
    return [record(str(i), None, rng.randbytes(rng.randint(0, 3000)), None, DATE) for i in range(n)]


@pytest.mark.parametrize("pack", [compressed, bytes])
def test_damage_costs_only_the_records_it_hits(pack):
    parts = [pack(r) for r in archive()]
    starts = [sum(map(len, parts[:i])) for i in range(len(parts) + 1)]
    clean = b"".join(parts)
    assert [(f.offset, f.end, f.problem) for f in salvage(clean)] == [(a, b, None) for a, b in zip(starts, starts[1:])]
    rng = random.Random(1)
    for _ in range(40):
        data, hit = bytearray(clean), set()
        for _ in range(3):
            # Made-up damage: some bytes are overwritten.
            at, n = rng.randrange(len(data) - 50), rng.randint(1, 50)
            noise = rng.randbytes(n)
            hit |= {i for i in range(len(parts)) if any(starts[i] <= at + j < starts[i + 1] and data[at + j] != noise[j] for j in range(n))}
            data[at : at + n] = noise
        found = list(salvage(bytes(data)))
        whole = {f.offset for f in found if not f.problem}
        assert {starts[i] for i in range(len(parts)) if i not in hit} <= whole
        assert [f.offset for f in found[1:]] == [f.end for f in found[:-1]] and found[-1].end == len(data)
        # A flipped byte in a gzip header or in a field that no digest covers may do no harm.
        assert len(whole - {starts[i] for i in range(len(parts)) if i not in hit}) <= len(hit)


def test_cut_off_and_foreign_bytes():
    parts = [compressed(r) for r in archive(5)]
    data = b"junk" + parts[0] + parts[1][:-9] + parts[2] + b"\0\0" + archive(5)[3] + parts[4][:20]
    found = [(f.fields.get("warc-record-id"), bool(f.problem)) for f in salvage(data)]
    assert found == [(None, True), ("<page:0>", False), (None, True), ("<page:2>", False), (None, True), ("<page:3>", False), (None, True)]


def test_long_records_span_members_and_members_hold_several_records(monkeypatch):
    monkeypatch.setattr(warc, "MEMBER", 1000)
    records = archive(6)
    assert [f.problem for f in salvage(b"".join(map(compressed, records)))] == [None] * 6
    assert [f.fields["warc-record-id"] for f in salvage(gzip.compress(b"".join(records)))] == [f"<page:{i}>" for i in range(6)]


def test_missing_ids_repeated_rows_and_clashing_columns(spark):
    long = "y" * 2000
    rows = [(None, None, long), (4, "u", long), (4, "u", long), (2, None, long), (None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for name in ("page", "number", "payload", "digest", "same", "latest", "copies"):
        pages = pages.withColumn(name, F.lit("clash"))
    got = [(r.page_id, r.record_type, r.refers_to) for r in archive_digest(pages).collect()]
    assert sorted(got, key=str) == sorted([(None, "revisit", 4), (4, "response", None), (4, "response", None), (2, "revisit", 4), (None, "response", None)], key=str)


def test_empty_table(spark):
    assert archive_digest(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
