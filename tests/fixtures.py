"""Small hand-made tables with the awkward cases spelled out, and builders for them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

D = dt.date.fromisoformat


def menu_rows():
    # product_id, product_name, price
    return [(1, "sushi", 11), (2, "curry", 14), (3, "ramen", 9), (4, "tea", 3), (5, "mochi", 6)]


def member_rows():
    # customer_id, join_date
    return [("c1", "2021-01-10"), ("c2", "2021-01-05"), ("c4", "2021-01-20"), ("c5", "2021-01-01")]


def sale_rows():
    # customer_id, order_date, product_id
    return [
        ("c1", "2021-01-02", 1),
        ("c1", "2021-01-02", 1),  # same item twice on the first day
        ("c1", "2021-01-02", 2),  # first-day tie
        ("c1", "2021-01-08", 3),  # last day before joining
        ("c1", "2021-01-08", 4),  # tie that day; an item with no promotion rate
        ("c1", "2021-01-10", 2),  # on the join date
        ("c1", "2021-01-10", 2),  # repeat kept by the member listings
        ("c1", "2021-01-16", 3),  # last day of the first week
        ("c1", "2021-01-17", 3),  # first day after it
        ("c1", "2021-01-31", 1),  # on the cutoff
        ("c2", "2021-01-06", 3),  # inside the first week
        ("c2", "2021-02-01", 2),  # after the cutoff
        ("c3", "2021-01-01", 99),  # product not on the menu
        ("c3", "2021-01-03", 1),  # non-member; ties for best seller
        ("c4", "2021-01-04", 4),  # member whose promotion points are all NULL
    ]


def ledger_rows():
    # customer_id, txn_date, txn_type, txn_amount
    return [
        (1, "2020-01-05", "deposit", 100),
        (1, "2020-01-05", "purchase", 30),
        (1, "2020-01-31", "withdrawal", 20),
        (1, "2020-03-01", "deposit", 10),
        (2, "2019-11-15", "deposit", 50),
        (2, "2020-02-29", "purchase", 80),
        (3, "2020-01-10", "withdrawal", 40),
        (3, "2020-02-10", "transfer", 999),
        (4, "2020-01-02", "deposit", 100),
        (4, "2020-01-20", "deposit", -60),
        (5, "2020-01-15", "deposit", 5),
        (5, None, "deposit", 500),
    ]


def _date(v):
    return None if v is None else D(v)


def purchases_df(spark: SparkSession, rows=None) -> DataFrame:
    rows = sale_rows() if rows is None else rows
    data = [(c, _date(d), p, dt.datetime(2021, 1, 1)) for c, d, p in rows]
    return spark.createDataFrame(data, "customer_id string, order_date date, product_id bigint, ingested_at timestamp")


def menu_df(spark: SparkSession, rows=None) -> DataFrame:
    rows = menu_rows() if rows is None else rows
    data = [(p, n, price, dt.datetime(2021, 1, 1)) for p, n, price in rows]
    return spark.createDataFrame(data, "product_id bigint, product_name string, price bigint, updated_at timestamp")


def members_df(spark: SparkSession, rows=None) -> DataFrame:
    rows = member_rows() if rows is None else rows
    data = [(c, _date(j), dt.datetime(2021, 1, 1)) for c, j in rows]
    return spark.createDataFrame(data, "customer_id string, join_date date, updated_at timestamp")


def ledger_df(spark: SparkSession, rows=None) -> DataFrame:
    rows = ledger_rows() if rows is None else rows
    data = [
        (i + 1, c, _date(d), t, a, dt.datetime(2020, 1, 1), None) for i, (c, d, t, a) in enumerate(rows)
    ]
    return spark.createDataFrame(
        data,
        "txn_id bigint, customer_id bigint, txn_date date, txn_type string, txn_amount bigint, "
        "loaded_at timestamp, memo string",
    )


def rows_of(df: DataFrame) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)
