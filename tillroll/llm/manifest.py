"""A manifest of a dataset as a tree of SHA-256 digests, and checking a copy against it.

Every row is a leaf.  Within a group (say, a source) leaves stand in order of id; each run of
``FAN`` neighbours has a parent, the digest of their digests, and so on up to one digest for the
group.  The groups' digests form a tree of the same kind, up to one digest for the dataset.

A parent keeps a copy of its hash state from before each child.  To see what the root becomes
when one leaf changes, the state from before that child takes the new digest and the siblings to
the right, and gives the parent's new digest; nothing to the left is read again.

Spark sorts the leaves once and cuts the trees into blocks of ``LEVELS`` whole levels of parents,
so no task holds more than a block of nodes however large a group is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.llm.arrow import map_columns
from tillroll.llm.store import stored

FAN = 16
LEVELS = 3

# The way up from a node: its place among each parent's children, and these children's digests.
_STEPS = "array<struct<slot: int, children: array<string>>>"
_PATH = f"path {_STEPS}, subroot string, root string"


class Parent:
    """A run of digests under one, with the hash state from before each."""

    def __init__(self, children: list[str]) -> None:
        self.children = [c.encode() for c in children]
        self.states = []
        state = sha256()
        for child in self.children:
            self.states.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest()

    def fold(self, slot: int, digest: str) -> str:
        """The parent's digest if the child in ``slot`` had this one."""
        state = self.states[slot].copy()
        state.update(digest.encode() + b"".join(self.children[slot + 1 :]))
        return state.hexdigest()

    def siblings(self, slot: int) -> bytes:
        return b"".join(self.children[:slot] + self.children[slot + 1 :])


def parents(block: dict) -> list[list[Parent]]:
    """The parents over a block of nodes, level by level: up to a single one if it is the whole tree."""
    digests, height = [n["digest"] for n in block["nodes"]], block["height"]
    levels: list[list[Parent]] = []
    while len(digests) > 1 if height is None else len(levels) < height:
        levels.append([Parent(digests[i : i + FAN]) for i in range(0, len(digests), FAN)])
        digests = [p.digest for p in levels[-1]]
    return levels


def leaf_digest(*values: str | Column) -> Column:
    """The digest of a row: each value as its length in bytes, a colon and its text; ``-`` if missing."""
    columns = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in columns]
    return F.sha2(F.concat(*parts), 256)


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their place in their tree, from 0, and the tree's size.  No tree is gathered in one task."""
    laid = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    laid = stored(laid.withColumn("mark", F.monotonically_increasing_id()), "ordered-leaves")
    part = F.shiftright("mark", 33).alias("part")
    # One row for each partition that a tree touches.
    shares = laid.groupBy("tree", part).agg(F.min("mark").alias("start"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part")) - F.col("rows")
    shares = shares.select(F.col("tree").alias("of"), "part", (before - F.col("start")).alias("shift"), F.sum("rows").over(tree).alias("size"))
    laid = laid.join(shares, laid["tree"].eqNullSafe(F.col("of")) & (part == F.col("part")))
    return laid.select(*rows.columns, (F.col("mark") + F.col("shift")).alias("place"), "size")


def _grow(nodes: DataFrame, height: int) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of all trees, one table for each storey of blocks, and (tree, digest) of every root."""
    storeys, roots, block_size = [], [], FAN**height
    largest = nodes.agg(F.max("size")).first()[0] or 0

    def top(piece: pa.RecordBatch) -> dict:
        out: dict[str, list] = {c: [] for c in ("tree", "place", "size", "digest")}
        for row in piece.to_pylist():
            levels = parents(row)
            out["tree"].append(row["tree"])
            out["place"].append(row["block"])
            out["size"].append(-(-row["size"] // block_size))
            out["digest"].append(levels[-1][0].digest if levels else row["nodes"][0]["digest"])
        return out

    while True:
        block = F.floor(F.col("place") / block_size).alias("block")
        item = F.struct("place", *(c for c in nodes.columns if c not in ("tree", "place", "size")))
        blocks = nodes.groupBy("tree", "size", block).agg(F.sort_array(F.collect_list(item)).alias("nodes"))
        # Only a block that is part of a larger tree has a fixed height.
        storeys.append(stored(blocks.withColumn("height", F.when(F.col("size") > block_size, height)), "tree-blocks"))
        tops = stored(map_columns(storeys[-1], top, "tree string, place long, size long, digest string"), "tree-tops")
        roots.append(tops.where("size = 1").select("tree", "digest"))
        if largest <= block_size:
            return storeys, reduce(DataFrame.unionByName, roots)
        nodes, largest = tops.where("size > 1"), -(-largest // block_size)


def _descend(storeys: list[DataFrame], above: DataFrame, visit: Callable[[dict], Iterator[dict]], schema: str) -> DataFrame:
    """Give every block the path from its top to the dataset's root, and ``visit`` the lowest blocks.

    ``above`` holds (tree, path, subroot, root) for the root of each tree.
    """

    def steps(row: dict) -> Iterator[dict]:
        levels = parents(row)
        for i, node in enumerate(row["nodes"]):
            yield {"tree": row["tree"], "place": node["place"], "path": _own_path(levels, i) + row["path"], "subroot": row["subroot"], "root": row["root"]}

    paths = None
    for storey in reversed(storeys):
        whole = F.col("height").isNull()
        blocks = storey.where(whole).join(above.withColumnRenamed("tree", "of"), F.col("tree").eqNullSafe(F.col("of"))).drop("of")
        if paths is not None:
            upper = paths.withColumnsRenamed({"tree": "of", "place": "at"})
            parts = storey.where(~whole).join(upper, F.col("tree").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")))
            blocks = blocks.unionByName(parts.drop("of", "at"))
        lowest = storey is storeys[0]
        paths = _visited(blocks, visit, schema) if lowest else _visited(blocks, steps, f"tree string, place long, {_PATH}")
    return paths


def _own_path(levels: list[list[Parent]], i: int) -> list[dict]:
    """The parents over the i-th node of a block."""
    return [{"slot": i // FAN**up % FAN, "children": [c.decode() for c in level[i // FAN ** (up + 1)].children]} for up, level in enumerate(levels)]


def _visited(blocks: DataFrame, visit: Callable[[dict], Iterator[dict]], schema: str) -> DataFrame:
    names = StructType.fromDDL(schema).names

    def run(piece: pa.RecordBatch) -> dict:
        rows = [found for row in piece.to_pylist() for found in visit(row)]
        return {name: [r[name] for r in rows] for name in names}

    return map_columns(blocks, run, schema)


def _with_root(row: dict) -> Iterator[dict]:
    """The groups of a block as the roots of their own trees."""
    levels = parents(row)
    for i, node in enumerate(row["nodes"]):
        yield {"tree": node["name"], "path": _own_path(levels, i) + row["path"], "subroot": node["digest"], "root": row["root"]}


def _folded(row: dict) -> Iterator[dict]:
    """The leaves of a block, each with the root that its received digest leads to."""
    levels = parents(row)
    upper = [(Parent(step["children"]), step["slot"]) for step in row["path"]]
    upper_siblings = b"".join(parent.siblings(slot) for parent, slot in upper)
    for i, node in enumerate(row["nodes"]):
        proof, digest = sha256(), node["received"]
        for up, level in enumerate(levels):
            parent, slot = level[i // FAN ** (up + 1)], i // FAN**up % FAN
            proof.update(parent.siblings(slot))
            digest = parent.fold(slot, digest)
        proof.update(upper_siblings)
        for parent, slot in upper:
            digest = parent.fold(slot, digest)
        known = {"leaf": node["digest"], "subroot": row["subroot"], "root": row["root"]}
        yield {"doc_id": node["doc_id"], **known, "proof_sha256": proof.hexdigest(), "folded_root": digest, "verified": digest == row["root"]}


def _group_paths(roots: DataFrame, height: int) -> DataFrame:
    """(tree, path, subroot, root) of each group: its way up to the digest of the dataset."""
    groups = roots.select(F.lit(None).cast("string").alias("tree"), F.col("tree").alias("name"), "digest")
    storeys, top = _grow(_numbered(groups, ["name"]), height)
    start = top.select("tree", F.array().cast(_STEPS).alias("path"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    return stored(_descend(storeys, start, _with_root, f"tree string, {_PATH}"), "group-paths")


def _leaves(docs: DataFrame, columns: list[str], received: dict[str, str], id_col: str, group_col: str) -> DataFrame:
    """One small row for each document, so that texts are read once and never sorted."""
    leaves = docs.select(
        F.col(group_col).cast("string").alias("tree"),
        F.col(id_col).cast("long").alias("doc_id"),
        leaf_digest(*columns).alias("digest"),
        leaf_digest(*(received.get(c, c) for c in columns)).alias("received"),
        # Tells repeated rows apart, so that they need not be sorted in one task.
        F.monotonically_increasing_id().alias("row"),
    )
    return _numbered(stored(leaves, "leaves"), ["doc_id", "digest", "row"]).drop("row")


def dataset_digests(docs: DataFrame, columns: list[str], id_col: str = "doc_id", group_col: str = "source", height: int = LEVELS) -> DataFrame:
    """The manifest to publish with a dataset: (group, subroot, root), one row for each group."""
    _, roots = _grow(_leaves(docs, columns, {}, id_col, group_col), height)
    return _group_paths(roots, height).select(F.col("tree").alias("group"), "subroot", "root")


def check_copy(docs: DataFrame, columns: list[str], received: dict[str, str], id_col: str = "doc_id", group_col: str = "source", height: int = LEVELS) -> DataFrame:
    """Check each row as received somewhere against the digests of the dataset.

    ``columns`` are the values that a leaf covers, in this order; ``received`` names, for some of
    them, the column of ``docs`` that holds the value as received.  Returns for each row doc_id,
    leaf, subroot (its group's digest), root (the dataset's), proof_sha256 (a digest of all
    siblings on the way up), folded_root (the root that the received values lead to) and verified
    (whether that is the dataset's).

    A missing value differs from an empty one.  Rows without a group form a group of their own,
    which comes first, as rows without an id come first in their group.  Rows that share an id
    stand in order of their digests; equal rows are leaves of their own.  An empty table gives no
    rows.  Columns not named are not read.  ``height`` is the number of levels that a task builds at
    once; it doesn't change the result.
    """
    storeys, roots = _grow(_leaves(docs, columns, received, id_col, group_col), height)
    schema = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return _descend(storeys, _group_paths(roots, height), _folded, schema)
