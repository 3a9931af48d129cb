"""Month spines without a spine join.

A per-customer calendar of months is generated with ``sequence`` and ``explode``.  Filling
idle months does not need the spine joined back to the active months: each active month
is spread over itself and the idle months up to the next active one, found with ``lead``.
Only active months are shuffled; the idle ones are generated where they are needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def one_month():
    """A one-month step for ``sequence`` over dates."""
    return F.expr("INTERVAL 1 MONTH")


def month_sequence(first: Column, last: Column) -> Column:
    """Array of month starts from ``first`` to ``last`` inclusive; empty when ``last`` < ``first``."""
    return F.when(first <= last, F.sequence(first, last, one_month())).otherwise(F.array().cast("array<date>"))


def spread_months(df: DataFrame, by: Sequence[str], month_col: str, pos_col: str = "_pos") -> DataFrame:
    """Spread each row of ``df`` (one per group and active month) over the months up to the
    group's next active month.  ``month_col`` becomes the spread month and ``pos_col`` holds
    0 for the active month itself and 1, 2, ... for the idle months after it."""
    nxt = F.lead(month_col).over(Window.partitionBy(*by).orderBy(month_col))
    last = F.coalesce(F.add_months(nxt, -1), F.col(month_col))
    spread = df.withColumn("_months", F.sequence(F.col(month_col), last, one_month()))
    others = [c for c in df.columns if c != month_col]
    exploded = spread.select(*others, F.posexplode("_months").alias(pos_col, month_col))
    return exploded.select(*df.columns, pos_col)


def carry_forward_months(
    df: DataFrame, by: Sequence[str], month_col: str, value_cols: Sequence[str], max_carry: int | None = None
) -> DataFrame:
    """Every month from each group's first to last active month, each value carried from the
    latest active month at or before it.  With ``max_carry`` = k the value is carried into
    at most k idle months and is NULL after that."""
    spread = spread_months(df.select(*by, month_col, *value_cols), by, month_col)
    if max_carry is None:
        return spread.drop("_pos")
    keep = F.col("_pos") <= max_carry
    return spread.select(*by, month_col, *[F.when(keep, F.col(v)).alias(v) for v in value_cols])
