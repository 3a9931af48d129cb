"""Finding benchmark items in training documents, slightly edited copies included.

An item leaks when a document holds a passage within a small edit distance of it.  Each item is
cut into pieces of ``PIECE`` bytes.  An edit spoils one piece at most, so a copy with few enough
edits keeps some of them whole, and no further out of line with each other than there are edits.
Wherever a document has that many pieces of an item in line, the exact edit distance decides.
No copy within the allowed distance is missed.  Items too short for that are looked for as they
are, as whole words.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillroll.llm.arrow import keep_rows, map_columns, texts
from tillroll.llm.names import substring_names

# From this size on an item has more pieces than allowed edits: four of eight bytes, and one edit in ten.
MIN_ITEM = 32
PIECE = 8
MAX_EDIT_SHARE = 0.1
# Item text matched in one pass over the documents; a larger benchmark takes several passes.
PASS_BYTES = 1 << 20
# Pairs of equal pieces looked at together, but for single documents with more.
PAIRS = 1 << 20

_FILTER_BITS = 22
# Case and the kind of white space make no difference; neither changes a text's length.
_PLAIN = bytes(32 if c in b"\t\n\v\f\r" else c + 32 if 65 <= c <= 90 else c for c in range(256))


def edit_match(item: bytes, text: bytes) -> tuple[int, int]:
    """The least edit distance between ``item`` and a part of ``text``, and where that part ends.

    Bit-parallel dynamic programming with one bit for each byte of the item.
    """
    top, full = 1 << (len(item) - 1), (1 << len(item)) - 1
    equal: dict[int, int] = {}
    for i, c in enumerate(item):
        equal[c] = equal.get(c, 0) | 1 << i
    more, less, distance = full, 0, len(item)
    best = (distance, 0)
    for end, c in enumerate(text, 1):
        same = equal.get(c, 0)
        across = (((same & more) + more) ^ more) | same
        up, down = less | ~(across | more) & full, more & across
        distance += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        same |= less
        more, less = down | ~(same | up) & full, up & same
        if distance < best[0]:
            best = (distance, end)
    return best


def _in_word(text: str, at: int) -> bool:
    """Whether a word goes on across the place before ``at``; every byte from 128 on counts as a letter."""
    return 0 < at < len(text) and all(c.isalnum() or c >= "\x80" for c in text[at - 1 : at + 1])


class LeakFinder:
    """An index of benchmark items that finds them in batches of documents."""

    def __init__(self, items: list[tuple[object, str]]) -> None:
        plain = [(i, t.encode().translate(_PLAIN)) for i, t in items]
        self.short = ahocorasick.Automaton()
        for i, data in plain:
            if len(data) < MIN_ITEM:
                word = data.decode("latin-1")
                self.short.add_word(word, (len(word), [*self.short.get(word, (0, []))[1], i]))
        self.short.make_automaton()
        self.ids = [i for i, data in plain if len(data) >= MIN_ITEM]
        self.data = [data for _, data in plain if len(data) >= MIN_ITEM]
        if not self.data:
            return
        sizes = np.array([len(d) for d in self.data])
        self.longest = int(sizes.max())
        self.allowed = np.array([int(n * MAX_EDIT_SHARE) for n in sizes.tolist()])
        self.needed = sizes // PIECE - self.allowed
        names = np.concatenate([substring_names(np.frombuffer(d, np.uint8), PIECE)[::PIECE] for d in self.data])
        order = np.argsort(names, kind="stable")
        self.owner = np.repeat(np.arange(len(sizes)), sizes // PIECE)[order]
        self.offset = np.concatenate([np.arange(n // PIECE) * PIECE for n in sizes.tolist()])[order]
        self.names, self.first, self.count = np.unique(names[order], return_index=True, return_counts=True)
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.names >> np.uint64(64 - _FILTER_BITS)] = True

    def find(self, batch: list[str]) -> Iterator[tuple[int, object, int, int, int]]:
        """(place in the batch, item id, edits, start, end) of the closest copy of each item in each text."""
        parts = [t.encode().translate(_PLAIN) for t in batch]
        if len(self.short):
            yield from self._find_short(parts)
        if not self.data:
            return
        data = np.frombuffer(b"\0".join([*parts, b""]), np.uint8)
        ends = np.cumsum([len(p) + 1 for p in parts]) - 1
        names = substring_names(data, PIECE)
        hits = np.flatnonzero(self.filter[names >> np.uint64(64 - _FILTER_BITS)])
        known = np.minimum(np.searchsorted(self.names, names[hits]), len(self.names) - 1)
        real = self.names[known] == names[hits]
        hits, known = hits[real], known[real]
        docs = np.searchsorted(ends, hits)
        group = (np.cumsum(np.bincount(docs, self.count[known], len(parts))) // PAIRS)[docs]
        for some in np.split(np.arange(len(hits)), np.flatnonzero(np.diff(group)) + 1):
            for (doc, item), spans in self._in_line(hits[some], known[some], docs[some], len(data)).items():
                begin = int(ends[doc]) - len(parts[doc])
                match = self._closest(item, parts[doc], [(low - begin, high - begin) for low, high in spans])
                if match:
                    edits, a, b = match
                    yield doc, self.ids[item], edits, len(parts[doc][:a].decode(errors="ignore")), len(parts[doc][:b].decode(errors="ignore"))

    def _find_short(self, parts: list[bytes]) -> Iterator[tuple[int, object, int, int, int]]:
        """The first exact copy of each short item in each text that doesn't begin or end inside a word."""
        for doc, part in enumerate(parts):
            text, seen = part.decode("latin-1"), set()
            for last, (length, items) in self.short.iter(text):
                start = last + 1 - length
                if text[start : last + 1] not in seen and not _in_word(text, start) and not _in_word(text, last + 1):
                    seen.add(text[start : last + 1])
                    a = len(part[:start].decode(errors="ignore"))
                    for item in items:
                        yield doc, item, 0, a, a + len(part[start : last + 1].decode(errors="ignore"))

    def _in_line(self, hits: np.ndarray, known: np.ndarray, docs: np.ndarray, size: int) -> dict[tuple[int, int], list[tuple[int, int]]]:
        """For each text and item, the spans of the data with enough of the item's pieces in line.

        A piece's line is where the item would start.  Lines are counted in bands one wider than
        the allowed edits, two neighbours at a time, which hold all lines of any copy.
        """
        count = self.count[known]
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        piece = np.repeat(self.first[known], count) + within
        item = self.owner[piece]
        line = np.repeat(hits, count) - self.offset[piece] + self.longest
        bands = size + self.longest + 2
        keys, found = np.unique((np.repeat(docs, count) * len(self.ids) + item) * bands + line // (self.allowed[item] + 1), return_counts=True)
        both = found.copy()
        both[:-1] += np.where(np.diff(keys) == 1, found[1:], 0)
        pair, band = np.divmod(keys, bands)
        enough = both >= self.needed[pair % len(self.ids)]
        spans: dict[tuple[int, int], list[tuple[int, int]]] = {}
        for p, b in zip(pair[enough].tolist(), band[enough].tolist(), strict=True):
            doc, i = divmod(p, len(self.ids))
            allowed = int(self.allowed[i])
            low = b * (allowed + 1) - self.longest - allowed
            high = low + 2 * (allowed + 1) + 2 * allowed + len(self.data[i])
            places = spans.setdefault((doc, i), [])
            if places and low <= places[-1][1]:
                low = places.pop()[0]
            places.append((low, high))
        return spans

    def _closest(self, item: int, text: bytes, spans: list[tuple[int, int]]) -> tuple[int, int, int] | None:
        """Edits, start and end of the first closest copy of an item within ``spans`` of a text."""
        data, allowed = self.data[item], int(self.allowed[item])
        exact = text.find(data)
        if exact >= 0:
            return 0, exact, exact + len(data)
        best = (allowed + 1, 0)
        for low, high in spans:
            low = max(low, 0)
            edits, end = edit_match(data, text[low : max(high, 0)])
            if edits < best[0]:
                best = (edits, low + end)
        edits, end = best
        if edits > allowed:
            return None
        _, length = edit_match(data[::-1], text[max(0, end - len(data) - allowed) : end][::-1])
        return edits, end - length, end


def leak_finders(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> Iterator[LeakFinder]:
    """Indexes over all items, each of bounded size."""
    block, size = [], 0
    for item, text in items.select(id_col, text_col).toLocalIterator():
        if text and not text.isspace():
            block.append((item, text))
            size += len(text)
            if size >= PASS_BYTES:
                yield LeakFinder(block)
                block, size = [], 0
    if block:
        yield LeakFinder(block)


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, edits, start, end) for each document that holds an item.

    Positions count code points.  The item's closest copy found is given, once per row of
    ``docs`` and ``items``, so repeated rows repeat.  Items of fewer than ``MIN_ITEM`` bytes are
    found as whole words and without edits only.  Missing and blank texts hold nothing and are
    found nowhere.  An empty table on either side gives no rows.
    Columns other than ids and texts are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    item_type = items.schema["item_id"].dataType
    schema = StructType.fromDDL("doc_id long, item_id long, edits int, start int, end int")
    schema = StructType([StructField(f.name, item_type if f.name == "item_id" else f.dataType) for f in schema])
    result = docs.sparkSession.createDataFrame([], schema)
    for finder in leak_finders(items):
        shared = docs.sparkSession.sparkContext.broadcast(finder)  # bounded by PASS_BYTES

        def run(piece: pa.RecordBatch, shared=shared) -> dict:
            rows = list(shared.value.find(texts(piece, "text")))
            ids = piece.column("doc_id").to_pylist()
            columns = list(zip(*rows, strict=True)) if rows else [()] * 5
            return {"doc_id": [ids[i] for i in columns[0]], **dict(zip(("item_id", "edits", "start", "end"), columns[1:], strict=True))}

        result = result.unionByName(map_columns(docs, run, schema))
    return result


def drop_leaks(docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that hold no item, every column as it was."""
    for finder in leak_finders(items):
        shared = docs.sparkSession.sparkContext.broadcast(finder)

        def run(piece: pa.RecordBatch, shared=shared) -> list[bool]:
            leaking = {found[0] for found in shared.value.find(texts(piece, text_col))}
            return [i not in leaking for i in range(piece.num_rows)]

        docs = keep_rows(docs, run)
    return docs
