"""Quality and toxicity scores on held-out documents, and the quality rules against a plain count."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm.quality_rules import keep_good_documents, measures, quality_model, quality_report
from tillroll.llm.site_quality import site_quality
from tillroll.llm.toxicity import find_voters, stems, toxicity_report

LABELS = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up texts: good ones of long words, poor ones of junk, and a few with insults."""
    rng = random.Random(5)
    plain = ["".join(rng.choices("aeioulmnrst", k=rng.randint(4, 9))) for _ in range(400)]
    junk = ["".join(rng.choices("xqzkwv$#", k=rng.randint(2, 5))) for _ in range(400)]
    insults = ["idiot", "moron", "scum", "vermin", "pathetic", "worthless"]
    docs, labels = [], []
    for i in range(1200):
        poor, toxic = i % 3 == 0, i % 10 == 1
        words = rng.choices(junk if poor else plain, k=rng.randint(30, 80))
        for _ in range(4 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(insults))
        docs.append((i, " ".join(words), f"site{i % 3}", "en"))
        labels.append((i, int(not poor), int(toxic)))
    docs += [(5000, None, None, None), (5001, "", "site0", "en"), (3, "idiot " * 50_000, "site0", None)]
    return spark.createDataFrame(docs, "doc_id long, text string, source string, lang string"), spark.createDataFrame(labels, LABELS)


def brute_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    repeats = sum(line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeats, len(inside)


def test_measures_equal_a_plain_count():
    rng = random.Random(1)
    texts = ["", " \n\t", "a b c d e a b c d e", "a " * 30, "  x y\n \n "]
    texts += ["".join(rng.choices(["a", "b", "é", " ", " ", "\n", "#"], k=rng.randint(1, 300))) for _ in range(300)]
    assert [measures(t) for t in texts] == [brute_force(t) for t in texts]


def test_quality_of_documents_not_learned_from(corpus):
    docs, labels = corpus
    model = quality_model(docs, labels.where("doc_id % 5 != 0"))
    rows = [r for r in quality_report(docs, model).collect() if r.doc_id < 1200 and r.n_words < 1000]
    unseen = [r for r in rows if r.doc_id % 5 == 0]
    assert len(unseen) == 240 and sum(r.kept == (r.doc_id % 3 != 0) for r in unseen) >= 235
    clashing = docs.withColumns({"kept": F.lit("x"), "quality": F.lit(1), "n_words": F.lit(None)})
    good = keep_good_documents(clashing, model)
    assert good.columns == clashing.columns
    assert good.where("text IS NULL OR text = ''").count() == 0
    assert quality_report(docs.limit(0), model).count() == 0


def test_toxicity_of_documents_held_out(corpus):
    docs, labels = corpus
    rows = toxicity_report(docs, labels).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    unseen = [r for r in rows if r.held_out and r.doc_id < 1200 and r.doc_id != 3]
    assert len(unseen) > 150 and sum(r.predicted == (r.doc_id % 10 == 1) for r in unseen) >= 0.98 * len(unseen)


def test_every_telling_stem_is_a_voter():
    """Made-up words that only toxic texts have, each in ten of them."""
    words = [f"w{i:03}" for i in range(200)]
    rows = [[words[(20 * i + k) % 200] for k in range(20)] for i in range(100)] + [["plain"]] * 900
    voters = find_voters(rows, np.arange(1000) < 100)
    assert {s for w in words for s in stems(w)} <= set(voters)


def test_labels_of_held_out_documents_change_nothing(corpus):
    docs, labels = corpus
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    flipped = labels.withColumn("toxic", F.when(held, 1 - F.col("toxic")).otherwise(F.col("toxic")))
    scores = lambda marks: sorted((r.doc_id, r.score) for r in toxicity_report(docs, marks).collect())
    assert scores(labels) == scores(flipped)


def test_toxicity_without_labels_uses_the_lexicon(corpus, spark):
    docs, _ = corpus
    rows = {r.doc_id: r.score for r in toxicity_report(docs.where("doc_id != 3"), spark.createDataFrame([], LABELS)).collect()}
    assert min(rows[i] for i in range(11, 1200, 10)) > max(rows[i] for i in range(12, 1200, 10))


def test_sites_pull_unclear_documents_their_way(corpus, spark):
    docs, labels = corpus
    model = quality_model(docs, labels)
    same = spark.createDataFrame([(9001, "", "site0", "en"), (9002, "", "site1", "en"), (9003, "", None, None)], docs.schema)
    rows = site_quality(docs.unionByName(same), model, F.col("source"), F.col("lang")).collect()
    assert len(rows) == docs.count() + 3
    found = {r.doc_id: r for r in rows if r.doc_id > 9000}
    # All of site0 is junk and all of site1 is good; the texts are the same.
    assert found[9001].text_quality == found[9002].text_quality
    assert found[9001].quality < found[9003].quality < found[9002].quality
