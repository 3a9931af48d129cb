"""Points used up and lapsed: the set-based result equals serving redemptions one by one."""

import datetime as dt
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tillroll import queries
from tillroll.plans import pricing
from tillroll.plans.expiry import earned_lots, points_expiry
from tillroll.sources import read_table

AS_OF = dt.date(2023, 12, 31)


def year_later(day):
    return day.replace(year=day.year + 1, day=28) if (day.month, day.day) == (2, 29) else day.replace(year=day.year + 1)


def serve_one_by_one(earnings, redemptions):
    lots = defaultdict(lambda: defaultdict(int))
    for customer, day, points in earnings:
        lots[customer][day] += points
    left = {c: {d: p for d, p in days.items() if p > 0} for c, days in lots.items()}
    rows = []
    for redemption, customer, day, points in sorted(redemptions, key=lambda r: (r[2], r[0])):
        for earned in sorted(left.get(customer, ())):
            if earned <= day < year_later(earned) and left[customer][earned] > 0 and points > 0:
                used = min(points, left[customer][earned])
                left[customer][earned] -= used
                points -= used
                rows.append((customer, earned, redemption, "redeemed", used))
        if points > 0:
            rows.append((customer, None, redemption, "uncovered", points))
    for customer, days in left.items():
        rows += [(customer, d, None, "expired" if year_later(d) <= AS_OF else "open", p) for d, p in days.items() if p > 0]
    return sorted(rows, key=str)


@pytest.mark.parametrize("seed", range(3))
def test_made_up_members(spark, seed):
    rng = random.Random(seed)
    day = lambda: dt.date(2020, 1, 1) + dt.timedelta(rng.choice([rng.randrange(1400), 59, 58, 425]))
    earnings = [(f"c{rng.randrange(6)}", day(), rng.randint(-5, 40)) for _ in range(400)]
    redemptions = [(i, f"c{rng.randrange(8)}", day(), rng.choice([0, -3, 5, 30, 200])) for i in range(300)]
    got = points_expiry(
        earned_lots(spark.createDataFrame(earnings, "customer_id string, earned_on date, points long")),
        spark.createDataFrame(redemptions, "redemption_id long, customer_id string, redeemed_on date, points long"),
    )
    assert sorted(map(tuple, got.collect()), key=str) == serve_one_by_one(earnings, redemptions)


@pytest.mark.parametrize("data_set", ["odd", "sf0.001"])
def test_whole_feeds(spark, data_root, data_set):
    path = os.path.join(data_root, data_set)
    tables = [read_table(spark, path, n) for n in ("purchases", "menu", "loyalty_members")]
    counted, _ = pricing.split_redemptions(read_table(spark, path, "point_redemptions"), tables[2])
    earnings = [tuple(r) for r in pricing.member_earnings(*tables).collect()]
    redemptions = [tuple(r) for r in counted.select("redemption_id", "customer_id", "redeemed_on", "points").collect()]
    got = queries.points_expiry(spark, path)
    assert got.columns == ["customer_id", "earned_on", "redemption_id", "state", "points"]
    assert sorted(map(tuple, got.collect()), key=str) == serve_one_by_one(earnings, redemptions)


def test_a_busy_day_is_one_row_until_the_end(spark):
    """20,000 redemptions of one member on one day share the points of two earning days."""
    earned = [("c", dt.date(2023, 1, d), 15_000) for d in (1, 2)]
    redemptions = spark.range(20_000).select(F.col("id").alias("redemption_id"), F.lit("c").alias("customer_id"), F.lit("2023-01-03").cast("date").alias("redeemed_on"), F.lit(2).cast("long").alias("points"))
    got = points_expiry(earned_lots(spark.createDataFrame(earned, "customer_id string, earned_on date, points long")), redemptions)
    sums = {(r.state, r.earned_on and r.earned_on.day): r.points for r in got.groupBy("state", "earned_on").agg(F.sum("points").alias("points")).collect()}
    assert sums == {("redeemed", 1): 15_000, ("redeemed", 2): 15_000, ("uncovered", None): 10_000}
