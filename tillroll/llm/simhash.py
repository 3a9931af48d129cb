"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

A fingerprint has 64 bits: bit i is set when it is set in over half of the hashes of a
document's word shingles.  Documents whose fingerprints differ in at most ``radius`` bits are
linked, directly or through others.

Two fingerprints cannot be within the radius when the numbers of bits set in them differ by
more.  The same holds for each quarter of the fingerprint and for the sum over the quarters, so
distinct fingerprints are laid out in tiles by their four quarter counts, and each tile meets
only the few tiles whose counts differ by no more than the radius in total.  Within a pair of
tiles every fingerprint is compared with every other by exclusive-or and bit count.

A tile that holds too many is split into blocks by parts of the fingerprint, one more than the
radius: two fingerprints within it agree in a part at least.  Each fingerprint then stands in one
block for each part, however many blocks there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrow import map_columns, texts
from tillroll.llm.components import connected_components
from tillroll.llm.store import stored

PARTS = 4
# Fingerprints a tile compares at once; a fuller tile is split into blocks of about this size.
BLOCK = 8192
HASHES_AT_ONCE = 1 << 18

_hash = partial(xxhash.xxh64_intdigest, seed=42)


def fingerprint(text: str, shingle: int = 3) -> int:
    """The SimHash of a text, as an unsigned integer."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    starts, ends = starts[: max(1, len(words) - shingle + 1)], ends[min(shingle, len(words)) - 1 :]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), HASHES_AT_ONCE):
        pairs = zip(starts[at : at + HASHES_AT_ONCE].tolist(), ends[at : at + HASHES_AT_ONCE].tolist(), strict=True)
        hashes = np.array([_hash(joined[a:b]) for a, b in pairs], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint): the 64 bits as a signed long.  A missing text has no words."""

    def run(piece: pa.RecordBatch) -> dict:
        marks = np.array([fingerprint(t, shingle) for t in texts(piece, "text")], np.uint64)
        return {"doc_id": piece.column("doc_id"), "fingerprint": marks.view(np.int64)}

    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_columns(docs, run, "doc_id long, fingerprint long")


def _steps(radius: int) -> list[tuple[int, ...]]:
    """The differences of quarter counts that the radius allows, one of each pair d and -d."""
    near = [d for d in product(range(-radius, radius + 1), repeat=PARTS) if sum(map(abs, d)) <= radius]
    return [d for d in near if d >= (0,) * PARTS]


def _laid_out(marks: DataFrame, radius: int) -> DataFrame:
    """Rows (tile, block, guest, fingerprint).  Each fingerprint lives in its own tile and is a
    guest in the tiles near it."""
    width = 64 // PARTS
    counts = [F.bit_count(F.shiftrightunsigned("fingerprint", i * width).bitwiseAND((1 << width) - 1)) for i in range(PARTS)]
    # Counts run from 0 to width; the margin keeps the tiles next to the edge apart.
    base = width + 1 + 2 * radius
    number = lambda values: sum(v * base**i for i, v in enumerate(values))
    marks = marks.select("fingerprint", number([c + radius for c in counts]).cast("int").alias("home"))
    # At most (width + 1) ** PARTS tiles exist however many documents there are: small enough to broadcast.
    sizes = marks.groupBy("home").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    sizes = F.broadcast(sizes.select(F.col("home").alias("tile"), "blocks"))
    steps = F.explode(F.array(*(F.lit(number(d)) for d in _steps(radius))))
    rows = marks.select("fingerprint", "home", steps.alias("step")).withColumn("tile", F.col("home") + F.col("step"))
    rows = rows.join(sizes, "tile")
    edges = [i * 64 // (radius + 1) for i in range(radius + 2)]
    parts = [F.shiftrightunsigned(F.shiftleft("fingerprint", 64 - high), 64 - high + low) for low, high in zip(edges, edges[1:])]
    split = F.array(*(F.pmod(F.hash(part), F.col("blocks")) + i * F.col("blocks") for i, part in enumerate(parts)))
    block = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(split)).alias("block")
    return rows.select("tile", block, (F.col("step") != 0).alias("guest"), "fingerprint")


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of a[i] and b[i]; root[x] is the least member of x's group."""
    while len(a):
        high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
        apart = high != low
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while not np.array_equal(root, up := root[root]):
            root[:] = up


class _Tile:
    """The fingerprints that live in one block of a tile, and how they are linked so far."""

    def __init__(self, members: np.ndarray, radius: int) -> None:
        self.members, self.radius, self.root = members, radius, np.arange(len(members))
        self.rows = max(1, (1 << 20) // max(1, len(members)))
        for at in range(0, len(members), self.rows):
            a, b = self.near(members[at : at + self.rows], members[at:])
            _unite(self.root, a + at, b + at)

    def near(self, some: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.nonzero(np.bitwise_count(some[:, None] ^ others[None, :]) <= self.radius)

    def meet(self, guests: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Links of guests to members.  Members near one guest are united, one link each suffices."""
        for at in range(0, len(guests), self.rows):
            g, m = self.near(guests[at : at + self.rows], self.members)
            if len(g):
                heads = np.r_[True, g[1:] != g[:-1]]
                _unite(self.root, m[1:][~heads[1:]], m[:-1][~heads[1:]])
                yield guests[at + g[heads]], self.members[m[heads]]

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        linked = self.root != np.arange(len(self.root))
        return self.members[linked], self.members[self.root[linked]]


def _compare(radius: int):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
    table = lambda a, b: pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by tile and block, members before guests; guests are streamed."""
        key, held, tile = None, [], None
        for batch in batches:
            keys = batch.column("tile").to_numpy().astype(np.int64) << 32 | batch.column("block").to_numpy()
            guest = batch.column("guest").to_numpy(zero_copy_only=False)
            marks = batch.column("fingerprint").to_numpy().view(np.uint64)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]) | (guest[1:] != guest[:-1])) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)], strict=True):
                if a == b:
                    continue
                if keys[a] != key:
                    if held or tile:
                        yield table(*(tile or _Tile(np.concatenate(held), radius)).links())
                    key, held, tile = keys[a], [], None
                if not guest[a]:
                    held.append(marks[a:b])
                elif held or tile:
                    tile = tile or _Tile(np.concatenate(held), radius)
                    for pair in tile.meet(marks[a:b]):
                        yield table(*pair)
        if held or tile:
            yield table(*(tile or _Tile(np.concatenate(held), radius)).links())

    return run


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    component_id is the smallest id that the document reaches over links, its own included.
    Texts without words, missing ones too, have fingerprint 0 and are linked like others.
    Repeated rows are returned as often as they occur.  A missing id stays missing and is never
    a component's id unless the component has no other.  Other columns of ``docs`` are not read.
    """
    marks = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    distinct = stored(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    tiles = _laid_out(distinct.select("fingerprint"), radius).repartition("tile", "block")
    links = tiles.sortWithinPartitions("tile", "block", "guest").mapInArrow(_compare(radius), "a long, b long")
    roots = connected_components(links).select(F.col("node").alias("fingerprint"), "root")
    rooted = distinct.join(roots, "fingerprint", "left").select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    rooted = stored(rooted, "roots")
    heads = stored(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "roots")
    named = stored(rooted.join(heads, "root").select("fingerprint", "component_id"), "roots")
    return marks.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_report(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``near_duplicates`` with the fingerprint as 16 hexadecimal digits."""
    found = near_duplicates(docs, shingle, radius)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that are the first of their group, every column as it was.

    The one with the smallest id stays.  Of rows that share an id one stays; rows without an id
    cannot be told apart and all stay.
    """
    found = near_duplicates(docs, shingle, radius, id_col, text_col)
    # Joined on columns taken from their own tables, whatever the documents' columns are called.
    later = found.where("doc_id <> component_id").select(F.col("doc_id").alias("later_id")).distinct()
    kept = docs.join(later, docs[id_col] == later["later_id"], "left_anti")
    repeated = found.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1")
    repeated = stored(repeated.select(F.col("doc_id").alias("repeated_id")), "repeated")
    if repeated.isEmpty():
        return kept
    again = kept.join(repeated, kept[id_col] == repeated["repeated_id"], "left_semi")
    once = kept.join(repeated, kept[id_col] == repeated["repeated_id"], "left_anti")
    return once.unionByName(again.dropDuplicates([id_col]))
