import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tillroll.llm.manifest import check_copy, dataset_digests

digest = lambda parts: sha256("".join(parts).encode()).hexdigest()
leaf = lambda values: digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def root_of(digests):
    while len(digests) > 1:
        digests = [digest(digests[i : i + 16]) for i in range(0, len(digests), 16)]
    return digests[0]


def siblings(digests, at):
    """All siblings of a node on its way up, from its own level to the root."""
    found = []
    while len(digests) > 1:
        first = at // 16 * 16
        found += [d for i, d in enumerate(digests[first : first + 16], first) if i != at]
        digests, at = [digest(digests[i : i + 16]) for i in range(0, len(digests), 16)], at // 16
    return found


def brute_force(rows):
    """Rows (doc_id, source, text, received): whole trees built anew for each changed row."""
    none_first = lambda v: (v is not None, v if v is None else str(v).encode())
    groups = {s: sorted((r for r in rows if r[1] == s), key=lambda r: r[0]) for s in sorted({r[1] for r in rows}, key=none_first)}
    leaves = {s: [leaf(r[:3]) for r in found] for s, found in groups.items()}
    tops = [root_of(found) for found in leaves.values()]
    out = {}
    for place, (source, found) in enumerate(groups.items()):
        for i, row in enumerate(found):
            proof = siblings(leaves[source], i) + siblings(tops, place)
            changed = leaves[source][:i] + [leaf((*row[:2], row[3]))] + leaves[source][i + 1 :]
            folded = root_of(tops[:place] + [root_of(changed)] + tops[place + 1 :])
            out[row[0]] = (leaves[source][i], tops[place], root_of(tops), digest(proof), folded, folded == root_of(tops))
    return out


@pytest.mark.parametrize("height", [1, 3])
def test_matches_whole_trees(spark, height):
    # With a height of one a block holds 16 nodes, so the trees have several storeys of blocks.
    rng = random.Random(height)
    sources = [None, "", "a", "é", "z", *(f"s{i}" for i in range(20))]
    rows = []
    for doc in range(700):
        text = rng.choice([None, "", "Text é", "漢" * 9, f"Row {doc}"])
        received = text.lower() if text and rng.random() < 0.3 else text
        rows.append((doc, "z" if doc < 350 else rng.choice(sources), text, received))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, received string").repartition(6)
    got = check_copy(docs, ["doc_id", "source", "text"], {"text": "received"}, height=height)
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == brute_force(rows)


def test_a_single_row_is_its_own_root(spark):
    docs = spark.createDataFrame([(4, "web", "x")], "doc_id long, source string, text string")
    row = check_copy(docs, ["doc_id", "text"], {}).first()
    assert row.leaf == row.subroot == row.root == row.folded_root == leaf((4, "x"))
    assert row.proof_sha256 == digest([]) and row.verified


def test_order_of_rows_missing_ids_repeats_and_clashing_columns(spark):
    rows = [(None, None, "b"), (None, None, "a"), (3, "x", "c"), (3, "x", "c"), (3, "x", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    for name in ("tree", "place", "size", "row", "mark", "digest", "of"):
        docs = docs.withColumn(name, F.lit("clash"))
    tables = [dataset_digests(d, ["doc_id", "text", "tree"]) for d in (docs, docs.orderBy(F.desc("text")).repartition(3))]
    first, second = (sorted(map(tuple, t.collect()), key=str) for t in tables)
    assert first == second and len(first) == 2
    got = check_copy(docs, ["doc_id", "text"], {"text": "mark"})
    assert got.count() == 5 and got.where("verified").count() == 0


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert check_copy(docs, ["text"], {}).count() == 0 and dataset_digests(docs, ["text"]).count() == 0
