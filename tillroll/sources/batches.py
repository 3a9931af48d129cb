"""Tables that a stream keeps current by writing each batch's own rows and nothing else.

A table is a folder with one sub-folder for each batch, named by the batch's number.  A batch
that is replayed after a stop writes the same rows again; readers take one folder of each
number, so it changes nothing.  Half-written folders lack Spark's ``_SUCCESS`` marker and are
never read.  Of rows with equal
keys the latest counts, which is worked out on reading.  Every ``COMPACT_EVERY`` batches, all
batches so far are folded into one folder, so that readers need not go through years of them:
they look at that folder and the few that came later.  Nothing is ever deleted.

Batch numbers come from a stream's checkpoint.  A stream started anew, with a new checkpoint,
needs a new table folder as well.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import latest_per_key
from tillroll.sources.tables import folder_names, is_committed

BATCH = "_batch"
COMPACT_EVERY = 200
_NAME = re.compile(r"(\d{12})-(rows|all)-")


def _folders(spark: SparkSession, table_dir: str, upto: int | None) -> dict[int, str]:
    """The folders that together hold every batch up to number ``upto``, by their number."""
    named = [(int(found[1]), found[2], found.string) for found in map(_NAME.match, folder_names(spark, table_dir)) if found]
    named = [n for n in named if upto is None or n[0] <= upto]
    done = lambda name: is_committed(spark, table_dir, name)
    whole = next(((n, name) for n, kind, name in sorted(named, reverse=True) if kind == "all" and done(name)), None)
    folders = dict([whole] if whole else [])
    for number, kind, name in named:
        if kind == "rows" and number not in folders and (not whole or number > whole[0]) and done(name):
            folders[number] = name
    return folders


def write_batch(
    rows: DataFrame, table_dir: str, batch: int, key: Sequence[str] | None = None, version_col: str = BATCH
) -> None:
    """Add the rows of one batch, and now and then fold all batches so far (see ``compact``).

    Always writes: a stream keeps its state only when its rows are computed.
    """
    rows.withColumn(BATCH, F.lit(batch).cast("long")).write.parquet(f"{table_dir}/{batch:012d}-rows-{uuid.uuid4().hex[:8]}")
    if batch % COMPACT_EVERY == COMPACT_EVERY - 1:
        compact(rows.sparkSession, table_dir, key, version_col, batch)


def read_batches(spark: SparkSession, table_dir: str, upto: int | None = None) -> DataFrame | None:
    """All rows written up to a batch, with its number in ``_batch``; None when there is none."""
    folders = _folders(spark, table_dir, upto)
    return spark.read.parquet(*[f"{table_dir}/{name}" for name in folders.values()]) if folders else None


def read_current(
    spark: SparkSession, table_dir: str, key: Sequence[str], version_col: str = BATCH, upto: int | None = None
) -> DataFrame | None:
    """The row with the greatest ``version_col`` for each key (NULLs equal), or None when there is none."""
    rows = read_batches(spark, table_dir, upto)
    return None if rows is None else latest_per_key(rows, key, version_col).drop(BATCH)


def compact(
    spark: SparkSession, table_dir: str, key: Sequence[str] | None = None, version_col: str = BATCH, upto: int | None = None
) -> None:
    """Write the rows of all batches so far as one folder that readers start from: the current row
    of each key, or every row when there is no ``key``."""
    folders = _folders(spark, table_dir, upto)
    if len(folders) > 1:
        rows = read_batches(spark, table_dir, upto)
        current = latest_per_key(rows, key, version_col) if key else rows
        current.write.parquet(f"{table_dir}/{max(folders):012d}-all-{uuid.uuid4().hex[:8]}")
