"""Compare a Spark result with the DuckDB reference SQL of the same query, as bags of rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb

from tillroll.sources.dataset import table_path
from tillroll.sources.schemas import SCHEMAS

# Spark simple type names and the DuckDB types they must come out as.
DUCK_TYPES = {
    "string": "VARCHAR",
    "bigint": "BIGINT",
    "int": "INTEGER",
    "date": "DATE",
    "boolean": "BOOLEAN",
    "timestamp": "TIMESTAMP WITH TIME ZONE",
    "double": "DOUBLE",
}


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> list[str]:
    """Differences between the Spark result and the SQL result; empty when they agree."""
    problems = []
    rel = con.sql(sql)
    duck_cols = list(zip(rel.columns, [str(t) for t in rel.types]))
    spark_cols = [(f.name, f.dataType.simpleString()) for f in spark_df.schema.fields]
    if [c for c, _ in duck_cols] != [c for c, _ in spark_cols]:
        problems.append(f"columns differ: spark {spark_cols} vs sql {duck_cols}")
    else:
        for (name, st), (_, dtype) in zip(spark_cols, duck_cols):
            if DUCK_TYPES.get(st) != dtype:
                problems.append(f"type of {name}: spark {st} vs sql {dtype}")
    expected = bag(rel.fetchall())
    actual = bag(spark_df.collect())
    if expected != actual:
        missing = expected - actual
        extra = actual - expected
        problems.append(
            f"rows differ: {sum(expected.values())} expected, {sum(actual.values())} actual; "
            f"missing {list(missing.items())[:5]}; extra {list(extra.items())[:5]}"
        )
    return problems
