"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.store import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` has the columns a and b.  Returns (node, root): one row per linked node, with
    one root, itself a node, for each component.

    In each round every node moves to the neighbour (or itself) that comes first in an order
    drawn anew for that round, and links are redrawn between the nodes moved to.  A fixed share
    of the nodes goes per round on average whatever the graph's shape, long chains included,
    and no step gathers a node's links in one place.
    """
    links = stored(links.where("a <> b").distinct(), "links")
    roots = None
    turn = 0
    while not links.isEmpty():
        rank = lambda c: F.struct(F.xxhash64(c, F.lit(turn)), F.col(c).alias("node"))
        both = links.unionByName(links.select(F.col("a").alias("b"), F.col("b").alias("a")))
        moves = both.groupBy("a").agg(F.min(rank("b")).alias("near"))
        moves = stored(moves.select(F.col("a").alias("node"), F.least("near", rank("a"))["node"].alias("to")), "moves")
        if roots is None:
            roots = moves.select("node", F.col("to").alias("root"))
        else:
            onward = moves.select(F.col("node").alias("root"), "to")
            roots = roots.join(onward, "root", "left").select("node", F.coalesce("to", "root").alias("root"))
        ends = links.join(moves.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
        ends = ends.join(moves.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
        links = stored(ends.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
        turn += 1
    if roots is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stored(roots, "roots")
