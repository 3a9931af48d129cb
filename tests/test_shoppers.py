"""Shifts of daily flow, time until joining and linked codes, against plain-Python versions."""

import datetime as dt
import math
import os
import re
from collections import defaultdict

import pytest

from tillroll import queries
from tillroll.plans.identity import shopper_code_links
from tillroll.plans.shifts import balance_shift_days
from tillroll.sources import read_table

SIGN = {"deposit": 1, "purchase": -1, "withdrawal": -1}


def shifts(rows):
    """Rows (customer, day, type, amount); every calendar day is looked at."""
    net = defaultdict(lambda: defaultdict(int))
    for customer, day, kind, amount in rows:
        if day:
            net[customer][day] += SIGN.get(kind, 0) * (amount or 0)
    out = {}
    for customer, flow in net.items():
        first, n = min(flow), (max(flow) - min(flow)).days + 1
        daily = [flow.get(first + dt.timedelta(i), 0) for i in range(n)]
        if len(set(daily)) == 1:
            continue
        total, so_far, best = sum(daily), 0, (-1, 0, 0)
        for k in range(1, n):
            so_far += daily[k - 1]
            if abs(n * so_far - k * total) > best[0]:
                best = (abs(n * so_far - k * total), k, so_far)
        strayed, k, so_far = best
        deviation = math.sqrt(sum((x - total / n) ** 2 for x in daily) / n)
        out[customer] = (first + dt.timedelta(k), so_far / k, (total - so_far) / (n - k), strayed / n / deviation / math.sqrt(n))
    return out


@pytest.mark.parametrize("data_set", ["odd", "sf0.001"])
def test_balance_shift_days(spark, data_root, data_set):
    path = os.path.join(data_root, data_set)
    rows = read_table(spark, path, "customer_transactions").select("customer_id", "txn_date", "txn_type", "txn_amount").collect()
    expected = shifts(map(tuple, rows))
    got = {r.customer_id: tuple(r)[1:] for r in queries.balance_shift_days(spark, path).collect()}
    assert set(got) == set(expected)
    for customer, (day, *numbers) in expected.items():
        assert got[customer][0] == day and got[customer][1:] == pytest.approx(numbers)


def test_even_flow_has_no_shift_and_ties_go_to_the_earliest_day(spark):
    day = lambda d: dt.date(2024, 3, d)
    rows = [(1, day(d), "deposit", 5) for d in (1, 2, 3)] + [(2, day(1), "deposit", 9)]
    rows += [(3, day(1), "deposit", 4), (3, day(9), "purchase", 4), (4, day(1), "fee", 4), (4, day(9), "deposit", None)]
    table = spark.createDataFrame(rows, "customer_id long, txn_date date, txn_type string, txn_amount long")
    got = balance_shift_days(table).collect()
    assert [(r.customer_id, r.shift_day) for r in got] == [(3, day(2))] and {3: tuple(got[0])[1:]}[3] == pytest.approx(shifts(rows)[3])


@pytest.mark.parametrize("data_set", ["odd", "sf0.001"])
def test_membership_survival(spark, data_root, data_set):
    path, end = os.path.join(data_root, data_set), dt.date(2023, 12, 31)
    first, latest = {}, {}
    for r in read_table(spark, path, "purchases").where("customer_id IS NOT NULL AND order_date IS NOT NULL").collect():
        first[r.customer_id] = min(r.order_date, first.get(r.customer_id, r.order_date))
    for r in read_table(spark, path, "loyalty_members").orderBy("updated_at").collect():
        latest[r.customer_id] = r.join_date
    joined, censored = [], []
    for customer, day in first.items():
        join = latest.get(customer, dt.date.max)
        if join and join >= day:
            (joined if join <= end else censored).append((min(join, end) - day).days)
    share, expected = 1.0, []
    for days in sorted(set(joined)):
        at_risk = sum(d >= days for d in joined + censored)
        share *= 1 - joined.count(days) / at_risk
        expected.append((days, at_risk, joined.count(days), pytest.approx(share)))
    assert sorted(map(tuple, queries.membership_survival(spark, path).collect())) == expected and censored


def test_code_links(spark):
    """Made-up codes: spelling, one wrong digit, several candidates, members and odd texts."""
    bought = {"C10": 5, "c 10": 1, "C11": 1, "E20": 3, "E21": 3, "F50": 2, "F51": 1, "F52": 1, "CX0": 1, "M70": 1, "M71": 4, "  ": 2, "": 1, None: 4, "D1": 9}
    purchases = spark.createDataFrame([(c,) for c, n in bought.items() for _ in range(n)], "customer_id string")
    members = spark.createDataFrame([("m70",), ("m70",), (None,)], "customer_id string")
    redemptions = spark.createDataFrame([("D2",), ("d2 ",)], "customer_id string")
    got = sorted(map(tuple, shopper_code_links(purchases, members, redemptions).collect()))
    spelling = [("  ", "", "spelling"), ("c 10", "C10", "spelling"), ("m70", "M70", "spelling")]
    assert got == sorted([*spelling, ("C11", "C10", "digit"), ("D2", "D1", "digit"), ("d2 ", "D1", "digit")])


def test_shift_days_sort_an_accounts_days_once(spark):
    """Each further sort would hold all rows of a task again."""
    table = spark.createDataFrame([(1, dt.date(2024, 3, 1), "deposit", 5)], "customer_id long, txn_date date, txn_type string, txn_amount long")
    plan = balance_shift_days(table)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"\bSort \[", plan)) == 1
