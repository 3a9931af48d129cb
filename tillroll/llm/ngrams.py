"""Hashed word and character n-gram features of many texts at once, and a classifier on them.

A text is described by how often each hashed feature occurs, relative to its length: runs of
three and four bytes, words, and pairs of neighbouring words.  Texts are laid end to end in one
buffer and hashed there, so no Python code runs per word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrow import map_columns, texts
from tillroll.llm.linear import area_under_curve, calibrate, fit_logistic, sigmoid
from tillroll.llm.names import pair, substring_names

BITS = 15
SIZE = 4 << BITS
_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
_LETTERS = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_PLACES = np.random.default_rng(8).integers(1, 2**62, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _bucket(names: np.ndarray, kind: int) -> np.ndarray:
    return (names * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BITS)).astype(np.int32) + (kind << BITS)


def features(batch: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each kind of feature, the text and the bucket of every occurrence."""
    parts = [t.encode() + b"\n\n\n\n" for t in batch]
    data = np.frombuffer(b"".join(parts), np.uint8)
    owner = np.repeat(np.arange(len(parts), dtype=np.int32), [len(p) for p in parts])
    found = []
    for kind, length in enumerate((3, 4)):
        names = substring_names(data, length)
        inside = np.ones(len(names), bool)
        ends = np.cumsum([len(p) for p in parts])
        for back in range(1, 5):  # what starts in the gap between two texts belongs to neither
            inside[(ends - back)[ends - back < len(names)]] = False
        found.append((owner[: len(names)][inside], _bucket(names[inside], kind)))
    space = _SPACES[data]
    starts = np.flatnonzero(~space & np.r_[True, space[:-1]])
    if not len(starts):
        return [*found, (owner[:0], found[0][1][:0]), (owner[:0], found[0][1][:0])]
    letters = np.flatnonzero(~space)
    heads = np.searchsorted(letters, starts)
    place = np.arange(len(letters)) - np.repeat(heads, np.diff(np.r_[heads, len(letters)]))
    words = np.add.reduceat(_LETTERS[data[letters]] * _PLACES[np.minimum(place, 255)], heads)
    own = owner[starts]
    next_to = own[1:] == own[:-1]
    found.append((own, _bucket(words ^ (words >> np.uint64(29)), 2)))
    found.append((own[:-1][next_to], _bucket(pair(words[:-1], words[1:])[next_to], 3)))
    return found


def scores(batch: list[str], weights: np.ndarray, intercept: float) -> np.ndarray:
    """The linear score of each text; one without words scores the intercept alone."""
    total = np.full(len(batch), intercept)
    for owner, bucket in features(batch):
        count = np.bincount(owner, minlength=len(batch))
        total += np.bincount(owner, weights[bucket], len(batch)) / np.maximum(count, 1) * SCALE
    return total


SCALE = 30.0


def _sparse(batch: list[str]) -> list[tuple[bytes, bytes]]:
    kinds = [(np.bincount(o, minlength=len(batch)), o, b) for o, b in features(batch)]
    rows = []
    for i in range(len(batch)):
        columns, values = [], []
        for count, owner, bucket in kinds:
            a, b = np.searchsorted(owner, [i, i + 1])
            c, n = np.unique(bucket[a:b], return_counts=True)
            columns.append(c)
            values.append(n / max(count[i], 1) * SCALE)
        rows.append((np.concatenate(columns).astype(np.int32).tobytes(), np.concatenate(values).astype(np.float32).tobytes()))
    return rows


@dataclass(frozen=True)
class TextClassifier:
    """Weights of the features, and the line that turns their sum into a log-odds."""

    weights: np.ndarray
    intercept: float
    slope: float
    offset: float
    prior: float
    held_out_auc: float

    def log_odds(self, batch: list[str]) -> np.ndarray:
        return self.slope * scores(batch, self.weights, self.intercept) + self.offset

    def probability(self, batch: list[str]) -> np.ndarray:
        return sigmoid(self.log_odds(batch))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """(doc_id, text, y) for up to ``per_class`` labelled documents of each class.

    The choice goes by a hash of the id, so it is the same in every run.  At most twice
    ``per_class`` ids leave the label table, few enough to broadcast; texts are read once.
    """
    labels = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    labels = labels.select(F.col("doc_id").alias("labelled"), F.col(label).cast("int").alias("y")).dropDuplicates(["labelled"])
    pick = lambda y: labels.where(F.col("y") == y).orderBy(F.xxhash64("labelled"), "labelled").limit(per_class)
    chosen = F.broadcast(pick(0).unionByName(pick(1)))
    docs = docs.select("doc_id", "text")
    return docs.join(chosen, docs["doc_id"] == chosen["labelled"]).select("doc_id", "text", "y")


def train(docs: DataFrame, labels: DataFrame, label: str, per_class: int = 1000) -> TextClassifier:
    """Fit and calibrate a classifier of ``label`` (1 or 0) on a bounded sample of labelled rows.

    A quarter of the sample, chosen by hash, is left out of the fit and used to calibrate.
    Rows are weighted so that the classes have their shares in the whole label table.  Without
    labels of both classes every text gets the share of ones among the labels, 1 if there are none.
    """

    def run(piece) -> dict:
        rows = _sparse(texts(piece, "text"))
        return {"doc_id": piece.column("doc_id"), "y": piece.column("y"), "columns": [r[0] for r in rows], "values": [r[1] for r in rows]}

    counts = dict(labels.where(F.col(label).isin(0, 1)).groupBy(F.col(label).cast("int")).count().collect())
    prior = (counts.get(1, 0) + 1) / (sum(counts.values()) + 1 + (counts.get(0, 0) > 0))
    sample = map_columns(labelled_sample(docs, labels, label, per_class), run, "doc_id long, y int, columns binary, values binary")
    rows = sorted(sample.collect(), key=lambda r: r.doc_id)
    y = np.array([r.y for r in rows], float)
    if len(set(y.tolist())) < 2:
        odds = float(np.log(prior / max(1 - prior, 1e-6)))
        return TextClassifier(np.zeros(SIZE), 0.0, 0.0, odds, prior, float("nan"))
    share = np.where(y > 0, prior / y.mean(), (1 - prior) / (1 - y.mean()))
    apart = np.array([(r.doc_id * 2654435761 >> 7) % 4 == 0 for r in rows])
    if len(set(y[apart].tolist())) < 2 or len(set(y[~apart].tolist())) < 2:
        apart = np.zeros(len(y), bool)
    columns = [np.frombuffer(r.columns, np.int32) for r in rows]
    values = [np.frombuffer(r["values"], np.float32) for r in rows]
    del rows

    def flat(which: np.ndarray):
        at = np.flatnonzero(which)
        return np.r_[0, np.cumsum([len(columns[i]) for i in at])], np.concatenate([columns[i] for i in at]), np.concatenate([values[i] for i in at])

    weights, intercept = fit_logistic(*flat(~apart), y[~apart], SIZE, rate=0.05, penalty=1e-5, rounds=80)
    judged = apart if apart.any() else ~apart
    starts, c, v = flat(judged)
    score = np.bincount(np.repeat(np.arange(judged.sum()), np.diff(starts)), weights[c] * v, judged.sum()) + intercept
    slope, offset = calibrate(score, y[judged], share[judged])
    return TextClassifier(weights, intercept, slope, offset, prior, area_under_curve(score, y[judged]))
