"""Document quality judged together with the site and section a document comes from.

A text classifier gives each document some evidence.  Documents of one site, and more so of one
section of it, tend to be alike, so their average says something about each of them, the more
so the more there are.  Empirical Bayes puts the two together: a site's share of good documents
is drawn towards the share in the whole corpus, a section's towards its site's, by as much as
the differences between large sites and sections show to be right.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrow import map_columns, texts
from tillroll.llm.ngrams import TextClassifier, train
from tillroll.llm.store import stored

MIN_QUALITY = 0.5
# A site never counts as more certain than this, whatever its other documents look like.
FLOOR = 0.02


def _log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def _strength(groups: DataFrame, parent: Column) -> Column:
    """How many documents a parent's share is worth, from how far the groups' shares spread.

    With spread V between groups around mean m, beyond what chance within groups explains, a
    share of that kind carries the weight of m (1 - m) / V - 1 documents.
    """
    spread = F.sum(F.col("n") * (F.col("good") / F.col("n") - parent) ** 2 - F.col("noise")) / F.sum("n")
    mean = F.sum("good") / F.sum("n")
    found = groups.agg(F.greatest(spread, F.lit(1e-4)).alias("v"), mean.alias("m")).first()
    if found.m is None:
        return F.lit(1.0)
    return F.lit(min(max(found.m * (1 - found.m) / found.v - 1, 1.0), 1000.0))


def site_posteriors(evidence: DataFrame) -> DataFrame:
    """(host, path, n, good, host_share, path_share) from rows (host, path, p).

    Sums are formed in the tasks before any shuffle, so a site with a third of all documents
    costs no more than others.
    """
    p = F.col("p")
    paths = stored(
        evidence.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("p").alias("good"), F.avg(p * (1 - p)).alias("noise")),
        "sections",
    )
    hosts = stored(
        paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"), F.avg("noise").alias("noise")), "sites"
    )
    total = hosts.agg(F.sum("good") / F.sum("n")).first()[0]
    everywhere = F.lit(0.5 if total is None else total)
    worth = _strength(hosts, everywhere)
    hosts = hosts.select(
        F.col("host").alias("site"), ((F.col("good") + worth * everywhere) / (F.col("n") + worth)).alias("host_share")
    )
    joined = stored(paths.join(hosts, F.col("host").eqNullSafe(F.col("site"))).drop("site"), "sections")
    return joined.withColumn("path_worth", _strength(joined, F.col("host_share")))


def site_quality(docs: DataFrame, model: TextClassifier, host: Column, path: Column) -> DataFrame:
    """(doc_id, host, path, text_quality, host_quality, path_quality, quality, kept) for every row.

    A document's own evidence is taken out of its section's average before the two are joined,
    so it counts once.  A missing host or path is a site or section of its own.  A missing text
    is judged as an empty one; repeated rows are judged alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a weight per bucket: half a megabyte

    def run(piece: pa.RecordBatch) -> dict:
        kept = {c: piece.column(c) for c in ("doc_id", "host", "path")}
        return {**kept, "p": shared.value.probability(texts(piece, "text"))}

    rows = docs.select(F.col("doc_id").cast("long"), host.cast("string").alias("host"), path.cast("string").alias("path"), "text")
    evidence = stored(map_columns(rows, run, "doc_id long, host string, path string, p double"), "evidence")
    groups = site_posteriors(evidence).withColumnsRenamed({"host": "site", "path": "section"})
    same = F.col("host").eqNullSafe(F.col("site")) & F.col("path").eqNullSafe(F.col("section"))
    others = (F.col("good") - F.col("p") + F.col("path_worth") * F.col("host_share")) / (F.col("n") - 1 + F.col("path_worth"))
    bounded = lambda c, low: F.least(F.greatest(c, F.lit(low)), F.lit(1 - low))
    # The text's probability already holds the corpus-wide share; the section's takes its place.
    odds = _log_odds(bounded(F.col("p"), 1e-9)) - _log_odds(F.lit(min(max(model.prior, FLOOR), 1 - FLOOR))) + _log_odds(F.col("path_quality"))
    return (
        evidence.join(groups, same)
        .withColumn("path_quality", bounded(others, FLOOR))
        .withColumn("quality", 1 / (1 + F.exp(-odds)))
        .select(
            "doc_id", "host", "path", F.col("p").alias("text_quality"), F.col("host_share").alias("host_quality"),
            "path_quality", "quality", (F.col("quality") >= MIN_QUALITY).alias("kept"),
        )
    )


def source_quality(docs: DataFrame, labels: DataFrame, per_class: int = 1000) -> DataFrame:
    """``site_quality`` of documents whose site is their source and whose section is the language."""
    return site_quality(docs, train(docs, labels, "quality", per_class), F.col("source"), F.col("lang"))
