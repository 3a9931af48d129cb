import hashlib
import random

import pytest

from tillroll.llm.repeats import remove_repeats, repeat_digest


def brute_force(rows, length):
    """Every window in order of (document, start); a window seen before covers its bytes."""
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for s in range(len(data) - length + 1):
            window = data[s : s + length]
            if window in seen:
                covered[s : s + length] = b"\1" * length
            seen.add(window)
        kept = bytes(b for b, c in zip(data, covered) if not c)
        spans = sum(c and not (i and covered[i - 1]) for i, c in enumerate(covered))
        out[doc] = (len(data), sum(covered), spans, hashlib.sha256(kept).hexdigest())
    return out


def corpus(seed=1, n=60):
    """Made-up prose with copies, edited copies, shared passages and runs of one character."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    prose = lambda k: " ".join(word() for _ in range(k))
    shared = [prose(40) for _ in range(3)]
    rows = []
    for doc in range(n):
        kind = rng.random()
        if rows and kind < 0.35:
            text = rng.choice(rows)[1] or ""
            for _ in range(rng.randint(0, 3)):
                at = rng.randint(0, len(text))
                text = text[:at] + rng.choice(["", "x", "yz "]) + text[at + rng.randint(0, 2) :]
        elif kind < 0.7:
            text = prose(rng.randint(0, 80)) + rng.choice(shared) + prose(rng.randint(0, 80))
        else:
            text = prose(rng.randint(1, 150))
        rows.append((doc, text))
    rows += [(n, None), (n + 1, ""), (n + 2, "a" * 500), (n + 3, "ab" * 300 + "a" * 120), (n + 4, "x" * 99), (n + 5, "x" * 100), (n + 6, "x" * 100)]
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_brute_force(spark, seed):
    rows = corpus(seed)
    got = repeat_digest(spark.createDataFrame(rows, "doc_id long, text string").repartition(5))
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == brute_force(rows, 100)


def test_long_document_spans_buffers(spark):
    rng = random.Random(5)
    long = "".join(rng.choice("abcdefgh ") for _ in range(1_300_000))
    rows = [(1, long), (2, long[700_000:] + "!" + long[:10_000]), (3, "q" + long[:600_000])]
    got = {r.doc_id: r for r in repeat_digest(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].n_removed, got[2].n_removed, got[3].n_removed) == (0, 610_000, 600_000)


def test_repeated_rows_missing_ids_and_extra_columns(spark):
    text = " ".join(str(i * i) for i in range(60))
    rows = [(None, text, "a"), (4, text, "b"), (4, text, "b"), (5, None, None)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    size = len(text)
    assert sorted((r.doc_id or 0, sum(x.end - x.start for x in r.removed)) for r in got) == [(0, 0), (4, size), (4, size), (5, 0)]


def test_empty_table(spark):
    assert repeat_digest(spark.createDataFrame([], "doc_id long, text string")).count() == 0
