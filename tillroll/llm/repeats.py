"""Removing passages that occur earlier in the corpus, byte for byte.

A byte goes when some string of ``length`` bytes that covers it also starts earlier: in a
document with a smaller id, or further to the front of the same one.

Sorting every suffix of a corpus moves each byte dozens of times, so this works on the
suffixes that start at chosen anchors and doubles their names from there.

1. Inside each task, names of 1, 2, 4, ... bytes are paired at growing offsets up to
   ``CORE`` bytes.  The least name in a window of ``length`` bytes is the window's anchor; it
   depends on the window's bytes alone, so equal windows have equal anchors at equal offsets.
   Neighbouring windows mostly share theirs and form one *stretch*.
2. Spark counts the anchors.  One that occurs once is unique, and its stretch leaves.  Of the
   rest, stretches equal to an earlier one are repeats.
3. Only where one anchor stands in different surroundings, at the ends of repeated passages
   and around edits, single windows are named over the full ``length`` and compared again.

Each step looks at every position that is still open; none is sampled or capped.  What is known
of a name, such as its first place, is worked out by aggregates, which tasks prepare, and joined
back to the places; Spark can split such a join, so a line that every document holds does not end
up in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrow import map_columns, slices
from tillroll.llm.names import substring_names, window_minima
from tillroll.llm.store import stored

CORE = 48
# Buffers hold 2**20 bytes at most, so that a position fits below a 44-bit anchor name.
PLACE_BITS = 20
NO_ID = -(2**63)


def _pieces(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Buffers of (document, offset, bytes) whose windows cover each document's exactly once."""
    room, most, held, size = (1 << PLACE_BITS) - 1, 1 << 19, [], 0
    for piece in slices(batches):
        for doc, text in zip(piece.column(0).to_pylist(), piece.column(1).to_pylist(), strict=True):
            data = (text or "").encode()
            for at in range(0, len(data) - length + 1, most):
                part = data[at : at + most + length - 1]
                if size + len(part) > room:
                    yield held
                    held, size = [], 0
                held.append((NO_ID if doc is None else doc, at, part))
                size += len(part)
    if held:
        yield held


def _stretches(held: list[tuple[int, int, bytes]], length: int) -> dict[str, np.ndarray]:
    """The stretches of a buffer; ``known`` ones repeat an earlier stretch of the same buffer."""
    held.sort(key=lambda x: x[:2])
    raw = b"".join(part for _, _, part in held)
    sizes = np.array([len(part) for _, _, part in held])
    ends = np.cumsum(sizes)
    names = substring_names(np.frombuffer(raw, np.uint8), CORE)
    names = (names >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | np.arange(len(names), dtype=np.uint64)
    anchors = window_minima(names, length - CORE + 1)
    owner = np.repeat(np.arange(len(held)), sizes)[: len(anchors)]
    first = np.flatnonzero(np.r_[True, (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1])])
    last = np.minimum(np.r_[first[1:], len(anchors)], ends[owner[first]] - length + 1)
    inside = last > first
    first, last = first[inside], last[inside]
    name = xxhash.xxh3_64_intdigest
    whole = np.array([name(raw[a:b]) for a, b in zip(first.tolist(), (last + length - 1).tolist(), strict=True)], np.uint64)
    core = anchors[first] >> np.uint64(PLACE_BITS)
    own = owner[first]
    doc = np.array([x[0] for x in held], np.int64)[own]
    start = first - (ends - sizes)[own] + np.array([x[1] for x in held])[own]
    order = np.lexsort((np.arange(len(core)), whole, core))
    same = np.r_[False, (core[order][1:] == core[order][:-1]) & (whole[order][1:] == whole[order][:-1])]
    head = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))] if len(order) else order
    known = np.zeros(len(core), bool)
    known[order] = same & ((doc[order] != doc[head]) | (start[order] != start[head]))
    return {"core": core.astype(np.int64), "whole": whole.view(np.int64), "doc": doc, "start": start, "n": last - first, "known": known}


def _stretch_rows(length: int):
    schema = pa.schema([("core", pa.int64()), ("whole", pa.int64()), ("doc", pa.int64()), ("start", pa.int32()), ("n", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _pieces(batches, length):
            s = _stretches(held, length)
            new = ~s["known"]
            yield pa.RecordBatch.from_arrays([pa.array(s[f.name][new], f.type) for f in schema], schema=schema)
            # Neighbouring repeats become one row.  They need no sorting: a spread key and no name.
            doc, start, n = (s[c][s["known"]] for c in ("doc", "start", "n"))
            order = np.lexsort((start, doc))
            doc, start, n = doc[order], start[order], n[order]
            heads = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + n[:-1])]) if len(doc) else np.arange(0)
            total = np.add.reduceat(n, heads) if len(heads) else n
            key = -1 - (np.abs(doc[heads]) + start[heads])
            rows = [key, pa.nulls(len(heads), pa.int64()), doc[heads], start[heads], total]
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(rows, schema, strict=True)], schema=schema)

    return run


def _place() -> Column:
    """A place in the corpus as one number, by document and offset.  Spark finds the least number
    of a group by hashing; for pairs it would sort."""
    return F.col("doc").cast("decimal(20,0)") * F.lit(1 << 31).cast("decimal(10,0)") + F.col("start").cast("decimal(10,0)")


def _anchor_rows(length: int):
    """What a buffer says about each anchor: how often it occurs, and the least and greatest stretch around it."""
    schema = pa.schema([("core", pa.int64()), ("least", pa.int64()), ("most", pa.int64()), ("n", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _pieces(batches, length):
            s = _stretches(held, length)
            order = np.lexsort((s["whole"], s["core"]))
            core, whole = s["core"][order], s["whole"][order]
            heads = np.flatnonzero(np.r_[True, core[1:] != core[:-1]]) if len(core) else np.arange(0)
            ends = np.r_[heads[1:], len(core)] if len(core) else heads
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (core[heads], whole[heads], whole[ends - 1], ends - heads)], schema=schema)

    return run


def _sorted_stretches(docs: DataFrame, length: int) -> DataFrame:
    """Runs of windows that are repeats (``open`` false) or must be looked at one by one."""
    anchors = docs.mapInArrow(_anchor_rows(length), "core long, least long, most long, n long").groupBy("core")
    anchors = anchors.agg(F.min("least").alias("least"), F.max("most").alias("most"), F.sum("n").alias("n")).where("n > 1")
    shared = stored(anchors.select(F.col("core").alias("shared"), (F.col("least") != F.col("most")).alias("mixed")), "repeats")
    rows = docs.mapInArrow(_stretch_rows(length), "core long, whole long, doc long, start int, n int")
    rows = rows.join(shared, F.col("core") == F.col("shared"), "left").where("whole IS NULL OR shared IS NOT NULL")
    rows = stored(rows.drop("shared"), "repeats")
    again = rows.where("whole IS NOT NULL").groupBy(F.col("core").alias("at"), F.col("whole").alias("like"))
    again = again.agg(F.min(_place()).alias("head"), F.count("*").alias("times")).where("times > 1")
    rows = rows.join(again, (F.col("core") == F.col("at")) & (F.col("whole") == F.col("like")), "left")
    settled = F.col("whole").isNull() | F.coalesce(F.col("head") < _place(), F.lit(False))
    return rows.where(settled | F.col("mixed")).select("doc", "start", "n", (~settled).alias("open"))


def _window_names(length: int):
    def run(piece: pa.RecordBatch) -> dict:
        docs, starts, names = [], [], []
        for doc, text, runs in zip(*(piece.column(c).to_pylist() for c in ("doc", "text", "runs")), strict=True):
            data = np.frombuffer((text or "").encode(), np.uint8)
            for run in runs:
                found = substring_names(data[run["start"] : run["start"] + run["n"] + length - 1], length)
                names.append(found.view(np.int64))
                starts.append(np.arange(run["start"], run["start"] + len(found)))
                docs.append(np.full(len(found), doc))
        join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
        return {"name": join(names), "doc": join(docs), "start": join(starts)}

    return run


def _by_document(runs: DataFrame) -> DataFrame:
    return runs.groupBy("doc").agg(F.collect_list(F.struct("start", "n")).alias("runs"))


def _cut(length: int):
    def run(piece: pa.RecordBatch) -> dict:
        out: dict[str, list] = {c: [] for c in ("doc_id", "n_bytes", "removed", "text")}
        for doc, text, runs in zip(*(piece.column(c).to_pylist() for c in ("doc_id", "text", "runs")), strict=True):
            data = (text or "").encode()
            spans: list[list[int]] = []
            for start, end in sorted((r["start"], min(r["start"] + r["n"] + length - 1, len(data))) for r in runs or ()):
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = max(end, spans[-1][1])
                elif start < end:
                    spans.append([start, end])
            edges = [0, *(x for span in spans for x in span), len(data)]
            out["doc_id"].append(doc)
            out["n_bytes"].append(len(data))
            out["removed"].append([{"start": a, "end": b} for a, b in spans])
            out["text"].append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
        return out

    return run


def remove_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document without the bytes that a repeat of ``length`` bytes covers.

    Returns doc_id, n_bytes, removed (start and end of each removed run, in bytes) and text (the
    bytes left; a cut may fall inside a character).  A missing text is empty.  Texts shorter than
    ``length`` stay whole.  Rows with equal ids count as one document, a missing id as the
    smallest.  Other columns of ``docs`` are not read.
    """
    if length < 2 * CORE:
        raise ValueError(f"length must be {2 * CORE} at least")
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    runs = stored(_sorted_stretches(docs, length), "repeats")
    singles = stored(_single_windows(docs, runs.where("open"), length), "repeats")
    found = runs.where("not open").select("doc", "start", "n").unionByName(singles)
    both = docs.join(_by_document(found), F.coalesce("doc_id", F.lit(NO_ID)) == F.col("doc"), "left")
    return map_columns(
        both.select("doc_id", "text", "runs"),
        _cut(length),
        "doc_id long, n_bytes long, removed array<struct<start: int, end: int>>, text binary",
    )


def _single_windows(docs: DataFrame, still_open: DataFrame, length: int) -> DataFrame:
    texts = docs.join(_by_document(still_open), F.coalesce("doc_id", F.lit(NO_ID)) == F.col("doc"))
    names = stored(map_columns(texts.select("doc", "text", "runs"), _window_names(length), "name long, doc long, start int"), "repeats")
    again = names.groupBy(F.col("name").alias("like")).agg(F.min(_place()).alias("head"), F.count("*").alias("times")).where("times > 1")
    again = stored(again.drop("times"), "repeats")
    return names.join(again, F.col("name") == F.col("like")).where(F.col("head") < _place()).select("doc", "start", F.lit(1).alias("n"))


def repeat_digest(docs: DataFrame, length: int = 100) -> DataFrame:
    """Per document: its bytes, how many a repeat covers, in how many runs, and a digest of the rest."""
    out = remove_repeats(docs, length)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"])
    return out.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("text", 256).alias("kept_sha256"),
    )
