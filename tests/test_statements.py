"""Monthly statements, unusual payments and sequences of visits on made-up rows."""

import datetime as dt
import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tillroll.plans.balances import account_statements
from tillroll.plans.sequences import visit_sequences
from tillroll.plans.unusual import unusual_transactions

LEDGER = "txn_id long, customer_id long, txn_date date, txn_type string, txn_amount long, loaded_at timestamp"
DAY = dt.date


def at(*when):
    return dt.datetime(*when, tzinfo=dt.timezone.utc)


def test_late_and_corrected_rows_are_adjustments_on_the_next_statement(spark):
    rows = [
        (1, 1, DAY(2024, 1, 5), "deposit", 100, at(2024, 1, 5)),
        (2, 1, DAY(2024, 1, 9), "purchase", 30, at(2024, 1, 9)),
        (2, 1, DAY(2024, 1, 9), "purchase", 40, at(2024, 2, 10)),  # corrected after the close
        (3, 1, DAY(2024, 1, 31), "withdrawal", 5, at(2024, 2, 3, 23, 59)),  # just in time
        (4, 1, DAY(2024, 1, 31), "deposit", 7, at(2024, 2, 4)),  # just too late
        (5, 1, DAY(2024, 4, 1), "fee", 99, at(2024, 4, 1)),
        (6, 2, None, "deposit", 1, at(2024, 4, 1)),
    ]
    got = account_statements(spark.createDataFrame(rows + rows[:2], LEDGER)).orderBy("month_start").collect()
    assert [tuple(r)[2:] for r in got] == [(0, 100, 35, 0, 65), (65, 0, 0, -3, 62), (62, 0, 0, 0, 62), (62, 0, 0, 0, 62)]
    assert account_statements(spark.createDataFrame([], LEDGER)).count() == 0


def test_statements_never_change(spark, data_root):
    """What is loaded later leaves the statements of closed months as they are."""
    rows = spark.read.parquet(f"{data_root}/odd/customer_transactions.parquet")
    whole = account_statements(rows)
    now = dt.datetime(2022, 6, 4, tzinfo=dt.timezone.utc)
    then = account_statements(rows.where(F.col("loaded_at") < F.lit(now))).where("month_start < '2022-06-01'")
    assert then.count() > 1000
    changed = then.join(whole.withColumnRenamed("closing_balance", "later"), ["customer_id", "month_start"]).where("closing_balance != later")
    assert changed.count() == 0
    assert whole.where("opening_balance + deposits - expenses + adjustments != closing_balance").count() == 0


def test_payments_are_compared_exactly(spark):
    """Ten payments of 10, then one of exactly ten times that, and one above it."""
    rows = [(i, 1, DAY(2024, 1, 1 + i // 4), "purchase", 10, at(2024, 1, 9)) for i in range(10)]
    rows += [(20, 1, DAY(2024, 1, 20), "purchase", 100, at(2024, 1, 20)), (21, 1, DAY(2024, 1, 20), "withdrawal", 101, at(2024, 1, 20))]
    rows += [(22, 1, DAY(2024, 6, 1), "purchase", 10**6, at(2024, 6, 1)), (23, 1, DAY(2024, 1, 20), "deposit", 10**6, at(2024, 1, 20))]
    rows += [(24, 1, DAY(2024, 1, 20), "purchase", 500, at(2024, 1, 20)), (24, 1, DAY(2024, 1, 20), "purchase", 5, at(2024, 1, 21))]
    got = [tuple(r) for r in unusual_transactions(spark.createDataFrame(rows, LEDGER)).collect()]
    assert got == [(21, 1, DAY(2024, 1, 20), 101, 10, 10.0)]


@pytest.mark.parametrize("window", [1, 2, 5])
def test_sequences_equal_a_search_through_all_visits(spark, window):
    rng = random.Random(window)
    rows = [(f"c{rng.randrange(5)}", DAY(2024, 1, rng.randint(1, 20)), rng.randrange(5)) for _ in range(90)] + [(None, DAY(2024, 1, 1), 1), ("c1", None, 1)]
    menu = [(0, "a"), (1, "b"), (2, "b"), (3, None), (3, "c"), (3, "d")]
    bought = defaultdict(set)
    for customer, day, product in rows:
        if customer and day:
            bought[customer] |= {(day, name) for p, name in menu if p == product and name}
    two, three = defaultdict(set), defaultdict(set)
    for customer, items in bought.items():
        for (d, a), (e, b) in itertools.product(items, repeat=2):
            if 0 < (e - d).days <= window:
                two[a, b].add(customer)
                for f, c in items:
                    if f > e and (f - d).days <= window:
                        three[a, b, c].add(customer)
    expected = {(*k, len(v), len(two[k[:2]]), len(v) / len(two[k[:2]])) for k, v in three.items()}
    tables = spark.createDataFrame(rows, "customer_id string, order_date date, product_id long"), spark.createDataFrame(menu, "product_id long, product_name string")
    got = visit_sequences(*tables, window_days=window)
    assert {tuple(r) for r in got.collect()} == expected and (window == 1 or expected)


def test_frequent_customers_count_once_and_only_counts_leave_a_task(spark, monkeypatch):
    """Three made-up customers; two of them come more often than fits in one part."""
    rows = [(c, DAY(2024, 1, 1) + dt.timedelta(d), d % 3) for c, days in (("c1", 20), ("c2", 9), ("c3", 4)) for d in range(days)]
    tables = spark.createDataFrame(rows, "customer_id string, order_date date, product_id long"), spark.createDataFrame([(0, "a"), (1, "b"), (2, "c")], "product_id long, product_name string")
    whole = visit_sequences(*tables)
    expected = {tuple(r) for r in whole.collect()}
    assert ("a", "b", "c", 3, 3, 1.0) in expected and ("a", "a", "b", 2, 3, 2 / 3) in expected
    monkeypatch.setattr("tillroll.plans.sequences.VISITS_AT_ONCE", 4)
    assert {tuple(r) for r in visit_sequences(*tables).collect()} == expected
    # Sorting visits by customer would hold all visits of a task, and what follows each of them.
    assert "Sort [customer_id" not in whole._jdf.queryExecution().executedPlan().toString()
