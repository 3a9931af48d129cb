"""Rules that decide which documents are fit for training.

Two fixed rules look at a text's length and at how much of it repeats itself.  What passes is
scored by a logistic regression on hashed word and character n-grams, learned from documents
labelled for quality and calibrated, and kept from a fixed probability on.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrow import keep_rows, map_columns, texts
from tillroll.llm.ngrams import TextClassifier, train

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MIN_QUALITY = 0.5
WINDOW = 5

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_SYMBOL = re.compile(r"[#*$%&|<>]")


def repeated_words(words: list[str], window: int = WINDOW) -> int:
    """How many words lie in a run of ``window`` words that the text has twice or more."""
    if len(words) <= window:
        return 0
    number = {w: i for i, w in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    runs, have = ids, 1
    # Runs are numbered by pairing the numbers of shorter ones, so that equal numbers mean equal runs.
    while have < window:
        step = min(have, window - have)
        top = int(runs.max()) + 1
        runs = runs[:-step] * top + runs[step:]
        have += step
        if have < window and int(runs.max()) >= 1 << 31:
            runs = np.unique(runs, return_inverse=True)[1]
    order = np.argsort(runs, kind="stable")
    same = runs[order][1:] == runs[order][:-1]
    starts = np.zeros(len(words) + 1, np.int64)
    twice = np.zeros(len(runs), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    starts[:-1][: len(runs)][twice] += 1
    np.subtract.at(starts, np.flatnonzero(twice) + window, 1)
    return int((np.cumsum(starts) > 0).sum())


def measures(text: str) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text."""
    words = _WORD.findall(text)
    lines = [line for line in text.split("\n") if _WORD.search(line)]
    return len(words), sum(map(len, words)), len(_SYMBOL.findall(text)), len(lines) - len(set(lines)), repeated_words(words)


def verdicts(batch: list[str], model: TextClassifier) -> dict[str, list]:
    """The measures, the fixed rules' verdict, the quality and the final verdict on each text."""
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    out = dict(zip(names, zip(*map(measures, batch), strict=True), strict=True)) if batch else {n: [] for n in names}
    failed = [n < MIN_WORDS or 100 * r > MAX_REPEATED_PERCENT * n for n, r in zip(out["n_words"], out["n_repeat_words"], strict=True)]
    quality = model.probability(batch)
    return {**out, "base_failed": failed, "quality": quality, "kept": ~np.array(failed, bool) & (quality >= MIN_QUALITY)}


def quality_report(docs: DataFrame, model: TextClassifier) -> DataFrame:
    """One row for every row of ``docs`` with its measures and verdict.

    A missing text has no words and fails.  Repeated rows are judged alike.  Columns other than
    doc_id and text are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a weight per bucket: half a megabyte
    run = lambda piece: {"doc_id": piece.column("doc_id"), **verdicts(texts(piece, "text"), shared.value)}
    schema = (
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        " base_failed boolean, kept boolean, quality double"
    )
    return map_columns(docs.select(F.col("doc_id").cast("long"), "text"), run, schema)


def keep_good_documents(docs: DataFrame, model: TextClassifier, text_col: str = "text") -> DataFrame:
    """The documents that pass, every column as it was."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(piece: pa.RecordBatch) -> list[bool]:
        return verdicts(texts(piece, text_col), shared.value)["kept"]

    return keep_rows(docs, run)


def quality_model(docs: DataFrame, labels: DataFrame, per_class: int = 1000) -> TextClassifier:
    """The classifier behind the rules, from at most ``per_class`` labelled documents of each class."""
    return train(docs, labels, "quality", per_class)
