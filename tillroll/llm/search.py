"""Ranked search: the documents that share the most telling words with each query.

Documents are cut down to the words that any query uses and laid out in prefix trees.  A
document's words stand in order of frequency, so documents that share their common words share
a path.  Every node knows, for each word, the highest count in a document below it, and the
length of the shortest one.  Together they bound every score below the node: a query follows the
most promising branch first and leaves out those that cannot reach its best documents so far.

The score of a document is the sum over the query's words of a weight, greater for rarer words,
times a share that grows with the word's count and falls with the document's length.  All of it
is integer arithmetic, so results do not depend on how the work is split.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillroll.llm.arrow import map_columns, slices, texts
from tillroll.llm.store import stored

# Query text handled in one pass over the documents; more queries take more passes.
PASS_BYTES = 1 << 20
# A tree holds so many documents, or word counts, at most.
TREE_DOCS, TREE_COUNTS = 1 << 14, 1 << 21
# Branches with fewer documents are not divided further.
LEAF = 64
NO_ID = np.iinfo(np.int64).max

# Letters and digits stay, with A-Z in lower case; other ASCII characters separate words.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def words(text: str) -> list[bytes]:
    """The words of a text: runs of ASCII letters, digits and non-ASCII characters."""
    return text.encode().translate(_PLAIN).split()


def share(count: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a word counts in a document, in millionths; ``length`` is relative to the average."""
    return 1_000_000_000 * count // (1000 * count + 8 * length)


class Tree:
    """Documents, as counts of query words, in a prefix tree.

    ``owner``, ``word`` and ``count`` list the counts, ``lengths`` and ``ids`` the documents;
    every document has a count at least.  Words are numbered by falling frequency.
    """

    def __init__(self, owner: np.ndarray, word: np.ndarray, count: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        by_word = np.lexsort((word, owner))
        owner, word, count = owner[by_word], word[by_word], count[by_word]
        starts = np.searchsorted(owner, np.arange(len(ids) + 1))
        flat, cuts = word.astype(">u4").tobytes(), (starts * 4).tolist()
        order = np.array(sorted(range(len(ids)), key=lambda i: flat[cuts[i] : cuts[i + 1]]))
        sizes = np.diff(starts)[order]
        self.starts = np.r_[0, np.cumsum(sizes)]
        take = np.repeat(starts[order] - self.starts[:-1], sizes) + np.arange(len(word))
        self.word, self.count = word[take], count[take]
        self.ids, self.lengths = ids[order], lengths[order]
        self.shares = share(self.count, np.repeat(self.lengths, sizes))
        # Nodes are numbered so that siblings stand next to each other and below their parent.
        self.span, self.children = [(0, len(ids))], []
        depths, node = [0], 0
        while node < len(self.span):
            parts = self._branches(*self.span[node], depths[node])
            self.children.append((len(self.span), len(self.span) + len(parts)))
            self.span += [(lo, hi) for lo, hi, _ in parts]
            depths += [depth for _, _, depth in parts]
            node += 1
        self._bound()

    def _branches(self, low: int, high: int, depth: int) -> list[tuple[int, int, int]]:
        """Where the documents from ``low`` to ``high``, alike in ``depth`` words, part ways."""
        while high - low > LEAF:
            at = self.starts[low:high] + depth
            following = np.where(at < self.starts[low + 1 : high + 1], self.word[np.minimum(at, len(self.word) - 1)], -1)
            if following[0] == following[-1]:
                if following[0] < 0:
                    return []
                depth += 1
                continue
            edges = [low, *(np.flatnonzero(np.diff(following)) + 1 + low).tolist(), high]
            parts: list[tuple[int, int, int]] = []
            for a, b in zip(edges, edges[1:]):
                # Small neighbours share a leaf.
                if parts and b - parts[-1][0] <= LEAF:
                    parts[-1] = (parts[-1][0], b, depth)
                else:
                    parts.append((a, b, depth + 1 if b - a > LEAF else depth))
            return parts
        return []

    def _bound(self) -> None:
        """For every node the greatest count of each word below it and the shortest length."""
        found: list = [None] * len(self.span)
        shortest = np.array([self.lengths[a:b].min() for a, b in self.span])
        for node in reversed(range(len(self.span))):
            first, last = self.children[node]
            if first < last:
                word, count = (np.concatenate(x) for x in zip(*found[first:last], strict=True))
            else:
                low, high = (self.starts[i] for i in self.span[node])
                word, count = self.word[low:high], self.count[low:high]
            order = np.lexsort((count, word))
            last_of_word = np.r_[np.diff(word[order]) != 0, True]
            found[node] = (word[order][last_of_word], count[order][last_of_word])
        self.node_starts = np.r_[0, np.cumsum([len(w) for w, _ in found])]
        self.node_word = np.concatenate([w for w, _ in found])
        most = np.concatenate([c for _, c in found])
        self.node_shares = share(most, np.repeat(shortest, np.diff(self.node_starts)))
        self.node_id = [int(self.ids[a:b].min()) for a, b in self.span]

    def search(self, weights: np.ndarray, best: Best) -> None:
        """Add this tree's best documents for a query, given as a weight for every word."""
        todo = [(0, NO_ID)]
        while todo:
            node, bound = todo.pop()
            if not best.admits(bound, self.node_id[node]):
                continue
            first, last = self.children[node]
            if first == last:
                low, high = self.span[node]
                a, b = self.starts[low], self.starts[high]
                scores = np.add.reduceat(weights[self.word[a:b]] * self.shares[a:b], self.starts[low:high] - a)
                best.add(scores, self.ids[low:high])
            else:
                a, b = self.node_starts[first], self.node_starts[last]
                bounds = np.add.reduceat(weights[self.node_word[a:b]] * self.node_shares[a:b], self.node_starts[first:last] - a)
                ahead = np.argsort(bounds, kind="stable")
                todo += zip((ahead + first).tolist(), bounds[ahead].tolist(), strict=True)


class Best:
    """The ``k`` best documents of a query so far, ties by smaller id."""

    def __init__(self, k: int) -> None:
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.least = (0, -NO_ID)

    def admits(self, score: int, doc: int) -> bool:
        return (score, -doc) > self.least

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = (scores > 0) & (scores >= self.least[0])
        if good.any():
            scores, ids = np.concatenate((self.scores, scores[good])), np.concatenate((self.ids, ids[good]))
            order = np.lexsort((ids, -scores))[: self.k]
            self.scores, self.ids = scores[order], ids[order]
            if len(order) == self.k:
                self.least = (int(self.scores[-1]), -int(self.ids[-1]))


def _word_counts(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """(doc_id, length, words, counts) of every document with a word; only ``known`` words are listed."""
    shared = docs.sparkSession.sparkContext.broadcast(known)  # bounded by PASS_BYTES

    def run(piece: pa.RecordBatch) -> dict:
        out: dict[str, list] = {c: [] for c in ("doc_id", "length", "words", "counts")}
        for doc, text in zip(piece.column("doc_id").to_pylist(), texts(piece, "text"), strict=True):
            if found := words(text):
                counts = Counter(map(shared.value.get, found))
                counts.pop(None, None)
                out["doc_id"].append(doc)
                out["length"].append(len(found))
                out["words"].append(list(counts))
                out["counts"].append(list(counts.values()))
        return out

    return map_columns(docs, run, "doc_id long, length long, words array<int>, counts array<int>")


def _trees(batches: Iterator[pa.RecordBatch], number: np.ndarray, relative) -> Iterator[Tree]:
    """Trees of bounded size over the documents of a partition that have a query word."""
    held, docs, counts = [], 0, 0

    def tree() -> Tree:
        rows = pa.Table.from_batches(held).combine_chunks()
        word, count = (rows[c].combine_chunks() for c in ("words", "counts"))
        owner = np.repeat(np.arange(len(rows)), np.diff(word.offsets.to_numpy()))
        ids = rows["doc_id"].fill_null(int(NO_ID)).to_numpy()
        return Tree(owner, number[word.flatten().to_numpy()], count.flatten().to_numpy().astype(np.int64), relative(rows["length"].to_numpy()), ids)

    for batch in slices(batches):
        held.append(batch)
        docs, counts = docs + len(batch), counts + len(batch.column("words").flatten())
        if docs + 512 > TREE_DOCS or counts > TREE_COUNTS:
            yield tree()
            held, docs, counts = [], 0, 0
    if held:
        yield tree()


def _query_blocks(queries: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[int, object, set[bytes]]]]:
    """All queries with a word, numbered, in blocks of bounded size."""
    block, size = [], 0
    for i, (query, text) in enumerate(queries.select(id_col, text_col).toLocalIterator()):
        if found := set(words(text or "")):
            block.append((i, query, found))
            size += len(text)
            if size >= PASS_BYTES:
                yield block
                block, size = [], 0
    if block:
        yield block


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 10, query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query.

    Returns the query's id, rank (from 1), doc_id and score.  Equal scores rank by smaller
    doc_id, a missing id last.  Each row of ``queries`` is a query of its own, so repeated rows
    have repeated results; repeated rows of ``docs`` rank one after the other.  Missing or empty
    texts have no words: such documents are in no result, such queries have none.  With no
    documents or no queries the result is empty.  Other columns are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))
    spark = docs.sparkSession
    kind = queries.schema[query_id].dataType
    fields = StructType.fromDDL("query long, doc_id long, score long")
    found = spark.createDataFrame([], StructType([*fields, StructField("id", kind)]))
    for block in _query_blocks(queries, query_id, query_text):
        found = found.unionByName(_search(docs, block, k, fields).join(F.broadcast(_names(spark, block, kind)), "query"))
    place = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
    return ranked.select(F.col("id").alias(query_id), "rank", "doc_id", "score")


def _names(spark, block, kind) -> DataFrame:
    schema = StructType([*StructType.fromDDL("query long"), StructField("id", kind)])
    return spark.createDataFrame([(i, query) for i, query, _ in block], schema)


def _search(docs: DataFrame, block: list[tuple[int, object, set[bytes]]], k: int, schema: StructType) -> DataFrame:
    """(query, doc_id, score): the best documents of each partition for the queries of a block."""
    known = {word: i for i, word in enumerate(sorted(set().union(*(found for _, _, found in block))))}
    vectors = stored(_word_counts(docs, known), "word-counts")
    total = vectors.agg(F.count("*").alias("docs"), F.sum("length").alias("words")).first()
    # One row for each word of the block.
    holders = vectors.select(F.explode("words").alias("word")).groupBy("word").count().collect()
    frequency = np.zeros(len(known), np.int64)
    for word, docs_with in holders:
        frequency[word] = docs_with
    order = np.argsort(-frequency, kind="stable")
    number = np.argsort(order)
    weight = np.array([math.floor(1000 * math.log((2 * total.docs + 2) / (2 * n + 1))) for n in frequency[order].tolist()], np.int64)
    asked = [(i, np.array([number[known[w]] for w in found])) for i, _, found in block]
    shared = docs.sparkSession.sparkContext.broadcast((asked, number, weight))
    n_docs, n_words = total.docs, total.words

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, number, weight = shared.value
        best = [Best(k) for _ in asked]
        weights = np.zeros(len(weight), np.int64)
        for tree in _trees(batches, number, lambda length: 10 + 90 * length * n_docs // n_words):
            for (_, found), top in zip(asked, best, strict=True):
                weights[found] = weight[found]
                tree.search(weights, top)
                weights[found] = 0
        rows = [(i, None if doc == NO_ID else doc, score) for (i, _), top in zip(asked, best, strict=True) for doc, score in zip(top.ids.tolist(), top.scores.tolist(), strict=True)]
        columns = zip(*rows, strict=True) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=schema.names)

    return vectors.where(F.size("words") > 0).select("doc_id", "length", "words", "counts").mapInArrow(run, schema)
