"""Latest version of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: Sequence[str], version_col: str) -> DataFrame:
    """The row with the greatest ``version_col`` for each ``key``, all columns unchanged.

    ``max_by`` is an ordinary aggregate, so each task keeps one candidate per key before the
    shuffle; a key with many versions never gathers its rows in one place.  Rows that tie on
    (key, version) are expected to be identical.
    """
    others = [c for c in df.columns if c not in key]
    best = F.max_by(F.struct(*others), F.col(version_col)).alias("_row")
    return df.groupBy(*key).agg(best).select(*key, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)
