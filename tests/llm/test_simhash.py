import random

import numpy as np
import xxhash

from tillroll.llm.components import connected_components
from tillroll.llm.simhash import _laid_out, drop_near_duplicates, fingerprint, near_duplicate_report


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(g.encode(), seed=42).intdigest() for g in grams]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def components(marks):
    """Smallest id per group by comparing all pairs."""
    root = {i: i for i in marks}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(marks)
    for a in ids:
        for b in ids:
            if a < b and (marks[a] ^ marks[b]).bit_count() <= 2:
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {i: top(i) for i in ids}


def made_up_rows(n=400):
    rng = random.Random(3)
    word = lambda: rng.choice(["Ab", "ça", "É", "of", "the", "x y", "Zürich"]) + str(rng.randint(0, 30))
    rows = []
    for doc in range(n):
        if rows and rng.random() < 0.6:
            words = (rng.choice(rows)[1] or "").split(" ")
            if rng.random() < 0.7:
                words[rng.randrange(len(words))] = word()
            text = " ".join(words)
        else:
            text = rng.choice([" ", "\n"]).join(word() for _ in range(rng.choice([0, 1, 2, 3, 4, 60, 200])))
        rows.append((doc, text))
    return rows + [(n, None), (n + 1, " \t\n"), (n + 2, "one two"), (n + 3, "ONE two ")]


def test_fingerprints_and_components_match_all_pairs(spark):
    rows = made_up_rows()
    marks = {i: plain_fingerprint(t) for i, t in rows}
    assert all(fingerprint(t or "") == marks[i] for i, t in rows)
    expected = components(marks)
    got = near_duplicate_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{marks[i]:016x}", expected[i]) for i in marks}


def test_full_tiles_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr("tillroll.llm.simhash.BLOCK", 3)
    rows = made_up_rows(200)
    expected = components({i: plain_fingerprint(t) for i, t in rows})
    got = near_duplicate_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == expected


def test_rows_stay_in_proportion_in_full_tiles(spark, monkeypatch):
    """Random fingerprints with equal bit counts in all quarters, so that a single tile holds them all."""
    monkeypatch.setattr("tillroll.llm.simhash.BLOCK", 50)
    rng = random.Random(8)
    quarter = lambda: sum(1 << i for i in rng.sample(range(16), 8))
    marks = list({quarter() << 48 | quarter() << 32 | quarter() << 16 | quarter() for _ in range(4000)})
    signed = np.array(marks, np.uint64).view(np.int64).tolist()
    laid = [_laid_out(spark.createDataFrame([(m,) for m in signed[:n]], "fingerprint long"), 2).count() for n in (1000, 2000, 3900)]
    assert laid == [3 * 1000, 3 * 2000, 3 * 3900]


def test_long_chains_and_stars_are_one_component(spark):
    chain = [(i, i + 1) for i in range(300)]
    star = [(1000, 1000 + i) for i in range(1, 300)]
    got = connected_components(spark.createDataFrame(chain + star, "a long, b long")).collect()
    assert len(got) == 601 and len({r.root for r in got if r.node < 1000}) == 1 == len({r.root for r in got if r.node >= 1000})


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d", "x"), (1, "a b c d", "y"), (1, "a b c d", "y"), (7, "quite another text here", None), (None, "a b c d", "z"), (9, None, "n")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string"))
    assert kept.columns == ["doc_id", "text", "fingerprint"]
    assert sorted((r.doc_id or 0, r.fingerprint or "") for r in kept.collect()) == [(0, "z"), (1, "y"), (7, ""), (9, "n")]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_report(empty).count() == 0 == drop_near_duplicates(empty).count()
    assert np.uint64(fingerprint("")) == 0
