"""Ranking helpers.

``keep_top`` is the rank-equals-one pattern; Catalyst turns the filter into a per-group
limit on both sides of the shuffle.  Use it on inputs that are already aggregated, so a
group is bounded (names per customer, days per customer, names per month).

``weighted_rank`` gives SQL ``RANK()`` semantics over rows folded into (key, units)
pairs.  Groups can be huge (one shopper may hold a third of all rows), so raw rows are
never windowed per group: they are folded first with map-side partial aggregation, and
the window sees one row per distinct key of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_top(df: DataFrame, by: Sequence[str], order: Sequence[Column], rank_col: str | None = None) -> DataFrame:
    """Rows ranked first within each ``by`` group, ties kept.  Adds ``rank_col`` when given."""
    ranked = df.withColumn("_rank", F.rank().over(Window.partitionBy(*by).orderBy(*order)))
    kept = ranked.where(F.col("_rank") == 1)
    if rank_col:
        return kept.withColumnRenamed("_rank", rank_col)
    return kept.drop("_rank")


def weighted_rank(
    df: DataFrame,
    by: Sequence[str],
    order_col: str,
    rank_col: str,
    weight: str,
    descending: bool = False,
) -> DataFrame:
    """Add ``rank_col`` = 1 + total ``weight`` of the rows of the same ``by`` group whose date
    ``order_col`` is strictly earlier (or, when ``descending``, later).

    This is SQL ``RANK()`` over rows that were folded into (key, multiplicity) pairs: the window
    runs over the folded rows, one per distinct key, not over the units they stand for.
    ``order_col`` must be a non-NULL date.
    """
    day = F.unix_date(F.col(order_col))
    ordered = Window.partitionBy(*by).orderBy(day.desc() if descending else day.asc())
    before = ordered.rangeBetween(Window.unboundedPreceding, -1)
    rank = F.coalesce(F.sum(weight).over(before), F.lit(0)) + 1
    return df.withColumn(rank_col, rank.cast("int"))
