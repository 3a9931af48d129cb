import math
import random
import re

import pytest

from tillroll.llm import search
from tillroll.llm.search import best_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def brute_force(docs, queries, k):
    """Every document scored for every query, from the definition."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = lambda text: WORD.findall((text or "").translate(lower))
    held = [(doc, found) for doc, text in docs if (found := split(text))]
    n_docs, n_words = len(held), sum(len(found) for _, found in held)
    sets = [set(found) for _, found in held]
    rows = []
    for query, text in queries:
        scores = []
        weights = {w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(w in s for s in sets) + 1))) for w in set(split(text))}
        for doc, found in held:
            length = 10 + 90 * len(found) * n_docs // n_words
            score = sum(weight * (10**9 * found.count(w) // (1000 * found.count(w) + 8 * length)) for w, weight in weights.items())
            if score > 0:
                scores.append((-score, doc))
        rows += [(query, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


def corpus(seed, n=900):
    """Made-up texts with a few common and many rare words, copies and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"{rng.choice('aBcéD漢')}{i}" for i in range(400)]
    text = lambda k: rng.choice([" ", "-", "\n"]).join(vocabulary[min(int(rng.expovariate(0.02)), 399)] for _ in range(k))
    docs = [(i, text(rng.choice([1, 5, 30, 200]))) for i in range(n)]
    docs += [(n + i, docs[7][1]) for i in range(150)]
    docs += [(n + 200, None), (n + 201, ""), (n + 202, "... !?"), (n + 203, text(20_000))]
    rng.shuffle(docs)
    queries = [(i, text(rng.choice([1, 4, 25]))) for i in range(25)] + [(30, None), (31, "--"), (32, "notthere"), (33, docs[0][1])]
    return docs, queries


@pytest.mark.parametrize("seed,leaf,tree", [(1, 64, 1 << 14), (2, 4, 1 << 14), (3, 8, 600)])
def test_matches_brute_force(spark, monkeypatch, seed, leaf, tree):
    docs, queries = corpus(seed)
    # The whole job runs in this process's workers, so the tree is also built here with small limits.
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    got = best_documents(table, spark.createDataFrame(queries, "item_id long, text string"))
    assert sorted(map(tuple, got.collect())) == brute_force(docs, queries, 10)
    monkeypatch.setattr(search, "LEAF", leaf)
    assert local_search(docs, queries, 10, tree) == brute_force(docs, queries, 10)


def local_search(docs, queries, k, tree_docs):
    """The trees alone, with limits small enough to divide them often."""
    import numpy as np

    held = [(doc, found) for doc, text in docs if (found := search.words(text or ""))]
    n_docs, n_words = len(held), sum(len(f) for _, f in held)
    names = sorted({w for _, f in held for w in f})
    frequency = {w: 0 for w in names}
    for _, found in held:
        for w in set(found):
            frequency[w] += 1
    number = {w: i for i, w in enumerate(sorted(names, key=lambda w: -frequency[w]))}
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency[w] + 1))) for w in number])
    best = {query: search.Best(k) for query, _ in queries}
    for at in range(0, len(held), tree_docs):
        part = held[at : at + tree_docs]
        counts = [(i, number[w], found.count(w)) for i, (_, found) in enumerate(part) for w in set(found)]
        lengths = np.array([10 + 90 * len(found) * n_docs // n_words for _, found in part])
        tree = search.Tree(*(np.array(c) for c in zip(*counts)), lengths, np.array([doc for doc, _ in part]))
        for query, text in queries:
            asked = [number[w] for w in set(search.words(text or "")) if w in number]
            weights = np.zeros(len(weight), np.int64)
            weights[asked] = weight[asked]
            tree.search(weights, best[query])
    return sorted((q, rank, doc, score) for q, b in best.items() for rank, (doc, score) in enumerate(zip(b.ids.tolist(), b.scores.tolist()), 1))


def test_several_blocks_of_queries(spark, monkeypatch):
    docs, queries = corpus(5, 100)
    monkeypatch.setattr(search, "PASS_BYTES", 200)
    tables = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(queries[:12], "item_id long, text string")
    assert sorted(map(tuple, best_documents(*tables, k=3).collect())) == brute_force(docs, queries[:12], 3)


def test_ties_repeated_rows_missing_ids_and_clashing_columns(spark):
    docs = [(5, "red fox", 1), (5, "red fox", 1), (None, "red fox", 2), (2, "Red FOX", 3), (9, "blue", 4)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, rank int").withColumn("query", docs_column())
    queries = spark.createDataFrame([("a", "fox"), ("a", "fox"), (None, "blue")], "item_id string, text string")
    got = [(r.item_id, r["rank"], r.doc_id) for r in best_documents(docs, queries).collect()]
    fox = [("a", 1, 2), ("a", 2, 5), ("a", 3, 5), ("a", 4, None)]
    assert sorted(got, key=str) == sorted([*fox, *fox, (None, 1, 9)], key=str)


def docs_column():
    from pyspark.sql import functions as F

    return F.lit("x")


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert best_documents(none, queries).count() == 0
    assert best_documents(docs, queries.limit(0)).count() == 0
