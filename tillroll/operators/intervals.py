"""Counting overlapping date ranges without pairing them.

Two ranges [s1, e1] and [s2, e2] (inclusive, NULL end = still open) overlap when
s1 <= e2 and s2 <= e1.  The number of overlapping pairs of a group is found by a sweep:
each range opens at its start and closes the day after its end; when a range opens, every
range already open overlaps it.  Summing "ranges open just before each opening" counts
every overlapping pair once, with one running-sum window and no pair ever materialised.
Identical ranges are folded first, so repeats cost one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def overlapping_pairs(df: DataFrame, by: Sequence[str], start: str, end: str) -> DataFrame:
    """(by..., overlap_pairs) for every group with at least one range with a start."""
    ranges = df.where(F.col(start).isNotNull()).groupBy(*by, start, end).agg(F.count(F.lit(1)).alias("_k"))
    opens = ranges.select(*by, F.col(start).alias("_at"), F.lit(1).alias("_kind"), F.col("_k").alias("_delta"), "_k")
    closes = ranges.where(F.col(end).isNotNull()).select(
        *by, F.date_add(F.col(end), 1).alias("_at"), F.lit(0).alias("_kind"), (-F.col("_k")).alias("_delta"), F.lit(0).alias("_k")
    )
    events = opens.unionByName(closes)
    # Closings sort before openings on the same day: a range ending the day before does not overlap.
    before = Window.partitionBy(*by).orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, -1)
    swept = events.withColumn("_open_before", F.coalesce(F.sum("_delta").over(before), F.lit(0)))
    pairs = F.when(F.col("_kind") == 1, F.col("_k") * F.col("_open_before") + F.col("_k") * (F.col("_k") - 1) / 2)
    return swept.groupBy(*by).agg(F.coalesce(F.sum(pairs), F.lit(0)).cast("bigint").alias("overlap_pairs"))
