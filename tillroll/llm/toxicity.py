"""Scoring documents for toxic language by weak supervision.

Many weak voters look at a text: a lexicon of insults, word stems that stand out in documents
labelled toxic, and patterns of how such words pile up.  A generative model of the hidden label
learns from the votes how often each voter speaks on toxic and on other texts, and which voters
say the same thing.  Its posterior labels, not the original ones, train a linear classifier on
words and their stems, which scores every text.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from heapq import nsmallest
from itertools import filterfalse
from math import fsum, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrow import map_columns, texts
from tillroll.llm.linear import calibrate, fit_logistic, sigmoid
from tillroll.llm.ngrams import labelled_sample

# Insults that are toxic in nearly any context.
INSULTS = (
    "asshole bastard bitch clown coward creep cretin degenerate disgusting dumbass filth fool freak fucking garbage idiot "
    "imbecile jerk loser lowlife moron pathetic pig prick psycho scum scumbag shithead slut stupid trash vermin whore worthless"
).split()
STEMS = (4, 5, 6)
# How surely a stem must part toxic texts from others: the log-likelihood ratio against chance.
# Of ten thousand stems about one passes by luck.
SURE = 10.0
KNOWN_WORDS = 300_000

_WORD = re.compile(r"[^\W\d_]{2,}")


def words_of(text: str) -> list[str]:
    """The distinct words of a text, in lower case and in order of appearance."""
    return list(dict.fromkeys(_WORD.findall(text.lower())))


def stems(word: str) -> list[str]:
    """The word itself, marked, and its beginnings."""
    return ["=" + word, *(word[:n] for n in STEMS if len(word) >= n)]


def without_copies(rows: list[list[str]]) -> list[int]:
    """The first row of each group of near copies, whose every word would look telling.

    Near copies mostly share the two smallest hashes of their runs of three words.
    """
    seen: dict[tuple, int] = {}
    for i, words in enumerate(rows):
        runs = {crc32(" ".join(run).encode()) for run in zip(words, words[1:], words[2:], strict=False)}
        seen.setdefault(tuple(nsmallest(2, runs)) or tuple(words), i)
    return list(seen.values())


def telling_stems(rows: list[list[str]], toxic: np.ndarray) -> dict[str, tuple[float, int]]:
    """The share of toxic texts among those with a stem, and their number, for stems whose share is no accident."""
    ones: Counter = Counter()
    total: Counter = Counter()
    for words, y in zip(rows, toxic.tolist(), strict=True):
        found = {s for w in words for s in stems(w)}
        total.update(found)
        if y > 0.01:
            for stem in found:
                ones[stem] += y
    share = min(max(float(toxic.mean()), 1e-6), 1 - 1e-6)
    out = {}
    for stem, n in total.items():
        rate = min(max(ones[stem] / n, 1e-9), 1 - 1e-9)
        if n * (rate * log(rate / share) + (1 - rate) * log((1 - rate) / (1 - share))) >= SURE:
            out[stem] = rate, n
    return out


def find_voters(rows: list[list[str]], toxic: np.ndarray) -> list[str]:
    """The lexicon, and all stems that occur in toxic texts and hardly in others."""
    telling = {s: n for s, (rate, n) in telling_stems(rows, toxic).items() if rate >= 0.8}
    found = sorted(telling, key=lambda s: (-telling[s], len(s), s))
    return list(dict.fromkeys(["=" + w for w in INSULTS] + found))


def cast_votes(rows: list[list[str]], voters: list[str]) -> np.ndarray:
    """One row per text: whether each voter speaks, then two patterns, several of them at once and many."""
    column = {v: i for i, v in enumerate(voters)}
    votes = np.zeros((len(rows), len(voters) + 2))
    for i, words in enumerate(rows):
        speaking = [{column[s] for s in stems(w) if s in column} for w in words]
        for found in speaking:
            votes[i, list(found)] = 1
        hits = sum(map(bool, speaking))
        votes[i, -2:] = hits >= 2, hits >= 4
    return votes


def label_model(votes: np.ndarray, prior: float, weight: np.ndarray, rounds: int = 60) -> np.ndarray:
    """The posterior chance that each text is toxic, from the votes alone.

    Expectation-maximisation with one rate of speaking per voter and class.  Voters are not
    independent, a word and its stem least of all: each counts by one over the sum of its
    correlations within the classes, so that an echo adds nothing.
    """
    votes = votes[:, votes.any(axis=0)]
    if not votes.shape[1]:
        return np.full(len(votes), prior)
    posterior = np.where(votes.any(axis=1), 0.9, 0.02)
    for _ in range(rounds):
        rates, inner = [], np.zeros((votes.shape[1],) * 2)
        for share in (1 - posterior, posterior):
            w = share * weight
            rate = (w @ votes + 0.01) / (w.sum() + 1)
            centred = (votes - rate) * np.sqrt(w)[:, None]
            inner += centred.T @ centred
            rates.append(np.clip(rate, 1e-4, 1 - 1e-4))
        deviation = np.sqrt(np.maximum(np.diag(inner), 1e-9))
        echo = 1 / np.maximum(np.clip(inner / deviation / deviation[:, None], 0, 1) ** 2, np.eye(len(inner))).sum(axis=1)
        speaks, silent = np.log(rates[1] / rates[0]), np.log((1 - rates[1]) / (1 - rates[0]))
        odds = np.log(prior / (1 - prior)) + votes @ (echo * speaks) + (1 - votes) @ (echo * silent)
        updated = sigmoid(odds)
        if np.abs(updated - posterior).max() < 1e-4:
            break
        posterior = updated
    return posterior


@dataclass
class ToxicityModel:
    """A weight for each stem that tells toxic texts from others, and a line to a probability."""

    weights: dict[str, float]
    intercept: float
    slope: float
    offset: float

    def __post_init__(self) -> None:
        self.known: dict[str, float] = {}

    def __getstate__(self) -> dict:
        return {**self.__dict__, "known": {}}

    def score(self, batch: list[str]) -> np.ndarray:
        """The chance that each text is toxic; without words it is what the intercept gives."""
        total = np.empty(len(batch))
        for i, text in enumerate(batch):
            words = set(_WORD.findall(text.lower()))
            for word in filterfalse(self.known.__contains__, words):
                self.known[word] = fsum(self.weights.get(s, 0.0) for s in stems(word))
            total[i] = fsum(map(self.known.__getitem__, words))
            if len(self.known) > KNOWN_WORDS:
                self.known.clear()
        return sigmoid(self.slope * (total + self.intercept) + self.offset)


def train_classifier(rows: list[list[str]], posterior: np.ndarray, weight: np.ndarray) -> ToxicityModel:
    """Logistic regression of the posterior labels on the stems a text has."""
    names = sorted(telling_stems(rows, posterior))
    column = {s: i for i, s in enumerate(names)}
    columns = [np.array([column[s] for w in words for s in stems(w) if s in column], np.int64) for words in rows]
    starts, flat = np.r_[0, np.cumsum([len(c) for c in columns])], np.concatenate([np.zeros(0, np.int64), *columns])
    values = np.ones(len(flat))
    weights, intercept = fit_logistic(starts, flat, values, posterior, len(names), weight, 1e-5, rounds=200, rate=0.05, sparse=0.02)
    owner = np.repeat(np.arange(len(rows)), np.diff(starts))
    score = np.bincount(owner, weights[flat], len(rows)) + intercept
    slope, offset = calibrate(score, (posterior >= 0.5).astype(float), weight)
    return ToxicityModel({n: float(w) for n, w in zip(names, weights, strict=True) if w}, intercept, slope, offset)


def train_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 1500) -> ToxicityModel:
    """Learn from at most ``per_class`` labelled documents of each class.

    Labels find telling stems and the share of toxic texts; nothing else sees them.  Without
    labels of both classes the lexicon votes alone.
    """
    run = lambda piece: {"doc_id": piece.column("doc_id"), "y": piece.column("y"), "words": ["\n".join(words_of(t)) for t in texts(piece, "text")]}
    counts = dict(labels.where(F.col("toxic").isin(0, 1)).groupBy(F.col("toxic").cast("int")).count().collect())
    rows = map_columns(labelled_sample(docs, labels, "toxic", per_class), run, "doc_id long, y int, words string").collect()
    rows.sort(key=lambda r: r.doc_id)
    if len({r.y for r in rows}) < 2:
        # Two different insults make a text toxic, one does not.
        return ToxicityModel({"=" + w: 4.0 for w in INSULTS}, -6.0, 1.0, 0.0)
    rows_words, y = [r.words.split("\n") if r.words else [] for r in rows], np.array([r.y for r in rows], float)
    single = without_copies(rows_words)
    rows_words, y = [rows_words[i] for i in single], y[single]
    prior = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
    sampled = (y.sum() + 1) / (len(y) + 2)
    weight = np.where(y > 0, prior / sampled, (1 - prior) / (1 - sampled))
    posterior = label_model(cast_votes(rows_words, find_voters(rows_words, y)), prior, weight)
    return train_classifier(rows_words, posterior, weight)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of all learning: one in five, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_report(docs: DataFrame, labels: DataFrame, per_class: int = 1500) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs``.

    The model learns only from labels of documents that are not held out.  A missing text is
    scored like an empty one, repeated rows alike; other columns are not read.
    """
    model = train_toxicity(docs, labels.where(~held_out(F.col("doc_id"))), per_class)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # some thousand stems at most

    def run(piece: pa.RecordBatch) -> dict:
        return {"doc_id": piece.column("doc_id"), "score": shared.value.score(texts(piece, "text"))}

    scored = map_columns(docs.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
