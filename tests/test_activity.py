"""Customers active over ranges of days, and accounts that fall silent."""

import datetime as dt
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.test_streaming import arrive, run_in_two_sessions, split_feed
from tillroll import queries
from tillroll.plans import approx
from tillroll.sources import read_table
from tillroll.streaming import dormancy
from tillroll.streaming.feeds import run_to_end, table_stream


@pytest.mark.parametrize("data_set", ["odd", "sf0.01"])
def test_ranges_match_exact_counts(spark, data_root, data_set):
    path = os.path.join(data_root, data_set)
    got = {(r.last_day, r.days): r.active_customers_est for r in queries.active_customers_by_range(spark, path).collect()}
    by_day = defaultdict(set)
    for r in read_table(spark, path, "customer_transactions").where("txn_date IS NOT NULL").select("txn_date", "customer_id").distinct().collect():
        by_day[r.txn_date].add(r.customer_id)
    assert set(got) == {(d, n) for d in by_day for n in approx.ACTIVITY_RANGES}
    for (last, days), estimate in got.items():
        exact = len(set().union(*(by_day.get(last - dt.timedelta(i), ()) for i in range(days))))
        assert abs(estimate - exact) <= max(1, 0.05 * exact), (last, days)


def test_many_customers_any_ranges(spark):
    """60,000 made-up customers over 40 days, most of them active on several."""
    rows = spark.range(300_000).select((F.hash("id") % 60_000).cast("long").alias("customer_id"), F.date_add(F.lit("2024-01-01").cast("date"), F.pmod(F.hash("id", F.lit(1)), 40)).alias("txn_date"))
    daily = approx.customer_sketches(rows, F.col("txn_date"))
    got = {(r.last_day, r.days): r.active_customers_est for r in approx.active_customers_by_range(daily, [1, 2, 3, 16, 37]).collect()}
    days = rows.select("txn_date", "customer_id").distinct()
    for length in (1, 2, 3, 16, 37):
        spread = days.select("customer_id", F.explode(F.sequence(F.lit(0), F.lit(length - 1))).alias("i"), "txn_date").select("customer_id", F.expr("date_add(txn_date, i)").alias("last_day"))
        for r in spread.groupBy("last_day").agg(F.count_distinct("customer_id").alias("n")).collect():
            if (r.last_day, length) in got:
                assert abs(got[r.last_day, length] - r.n) <= 0.05 * r.n
    assert len(got) == 200


def dormant(rows, idle_days=60):
    """Alerts by their definition; rows (customer_id, txn_date, loaded_at)."""
    moment = lambda day: dt.datetime.combine(day + dt.timedelta(idle_days + 1), dt.time())
    end = max(loaded for _, _, loaded in rows)
    by_customer = defaultdict(list)
    for customer, day, loaded in rows:
        if day:
            by_customer[customer].append((day, loaded))
    out = set()
    for customer, found in by_customer.items():
        for day in {d for d, _ in found}:
            known = [d for d, loaded in found if loaded < moment(day)]
            if known and max(known) == day and end >= moment(day):
                out.add((customer, day, moment(day)))
    return out


def alerts(spark, out):
    rows = [tuple(r) for r in dormancy.read_dormant_accounts(spark, out).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_dormant_accounts_of_a_whole_feed_and_after_restart(spark, data_root, tmp_path, scratch):
    src, feed = os.path.join(data_root, "odd"), str(tmp_path)
    expected = dormant([tuple(r) for r in read_table(spark, src, "customer_transactions").select("customer_id", "txn_date", "loaded_at").collect()])
    run_to_end(*dormancy.start_dormant_accounts(table_stream(spark, src, "customer_transactions"), f"{scratch}/whole"))
    assert alerts(spark, f"{scratch}/whole") == expected and expected
    staged = split_feed(src, feed, "customer_transactions", "loaded_at")
    run_in_two_sessions(spark, feed, staged, lambda: dormancy.start_dormant_accounts(table_stream(spark, feed, "customer_transactions", 1), f"{scratch}/parts"))
    assert alerts(spark, f"{scratch}/parts") == expected


def test_alert_at_the_very_moment(spark, tmp_path, scratch):
    """Made-up rows at and just before midnight, equal load times split over batches, late and undated rows."""
    import pyarrow as pa

    day, at = dt.date, lambda *x: dt.datetime(*x)
    parts = [
        [(1, day(2024, 1, 1), at(2024, 1, 1, 9)), (2, day(2024, 1, 1), at(2024, 1, 1, 9)), (3, None, at(2024, 1, 1, 9))],
        [(4, day(2024, 1, 2), at(2024, 1, 3, 23, 59, 59, 999999))],
        [(2, day(2024, 1, 3), at(2024, 1, 3, 23, 59, 59, 999999)), (5, day(2023, 12, 1), at(2024, 1, 4))],
        [(1, day(2024, 1, 4), at(2024, 1, 4)), (3, None, at(2024, 1, 5))],
        [(4, day(2024, 1, 1), at(2024, 1, 6))],
    ]
    folder = tmp_path / "customer_transactions.parquet"
    folder.mkdir()
    schema = pa.schema([("customer_id", pa.int64()), ("txn_date", pa.date32()), ("loaded_at", pa.timestamp("us", "UTC"))])
    for i, rows in enumerate(parts):
        arrive((pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema), str(folder / f"{i}.parquet")))
    run_to_end(*dormancy.start_dormant_accounts(table_stream(spark, str(tmp_path), "customer_transactions", 1), scratch, idle_days=2))
    expected = dormant([r for rows in parts for r in rows], idle_days=2)
    assert alerts(spark, scratch) == expected and len(expected) == 3
