"""Ledger analyses on the hand-made ledger, against results worked out by hand."""

import datetime as dt

import pytest

from tests.fixtures import ledger_df, rows_of
from tillroll.plans import ledger

D = dt.date.fromisoformat


@pytest.fixture(scope="module")
def tx(spark):
    return ledger_df(spark)


def bag(rows):
    return sorted(rows, key=repr)


def test_running_totals_share_same_day_and_sort_undated_last(tx):
    expected = [
        (1, D("2020-01-05"), 100, 30), (1, D("2020-01-05"), 100, 30), (1, D("2020-01-31"), 100, 50),
        (1, D("2020-03-01"), 110, 50), (2, D("2019-11-15"), 50, 0), (2, D("2020-02-29"), 50, 80),
        (3, D("2020-01-10"), 0, 40), (3, D("2020-02-10"), 0, 40), (4, D("2020-01-02"), 100, 0),
        (4, D("2020-01-20"), 40, 0), (5, D("2020-01-15"), 5, 0), (5, None, 505, 0),
    ]
    assert rows_of(ledger.running_totals(tx)) == bag(expected)


def test_monthly_cumulative_totals(tx):
    expected = [
        (1, D("2020-01-01"), 100, 50), (1, D("2020-03-01"), 110, 50), (2, D("2019-11-01"), 50, 0),
        (2, D("2020-02-01"), 50, 80), (3, D("2020-01-01"), 0, 40), (3, D("2020-02-01"), 0, 40),
        (4, D("2020-01-01"), 100, 0), (5, D("2020-01-01"), 5, 0), (5, None, 505, 0),
    ]
    assert rows_of(ledger.monthly_cumulative_totals(tx)) == bag(expected)


def test_active_month_balance(tx):
    expected = [
        (1, D("2020-01-01"), 50), (1, D("2020-03-01"), 60), (2, D("2019-11-01"), 50), (2, D("2020-02-01"), -30),
        (3, D("2020-01-01"), -40), (3, D("2020-02-01"), -40), (4, D("2020-01-01"), 100), (5, D("2020-01-01"), 5),
        (5, None, 505),
    ]
    assert rows_of(ledger.active_month_balance(tx)) == bag(expected)


def test_activity_span(tx):
    expected = [
        (1, D("2020-03-01"), D("2020-01-01")), (2, D("2020-02-01"), D("2019-11-01")),
        (3, D("2020-02-01"), D("2020-01-01")), (4, D("2020-01-01"), D("2020-01-01")),
        (5, D("2020-01-01"), D("2020-01-01")),
    ]
    assert rows_of(ledger.activity_span(tx)) == bag(expected)


L6 = [
    (1, D("2020-01-01"), 50), (1, D("2020-02-01"), 50), (1, D("2020-03-01"), 60),
    (2, D("2019-11-01"), 50), (2, D("2019-12-01"), 50), (2, D("2020-01-01"), None), (2, D("2020-02-01"), -30),
    (3, D("2020-01-01"), -40), (3, D("2020-02-01"), -40), (4, D("2020-01-01"), 100), (5, D("2020-01-01"), 5),
]


def test_month_spine_matches_closing_balance_keys(tx):
    spine = rows_of(ledger.month_spine(tx))
    assert len(spine) == 11
    assert sorted((r[0], r[3]) for r in spine) == sorted((r[0], r[1]) for r in L6)


def test_monthly_closing_balance_carries_one_month(tx):
    assert rows_of(ledger.monthly_closing_balance(tx)) == bag(L6)


def test_filled_balance_carries_every_gap_and_handles_reversals(tx):
    expected = [
        (1, D("2020-01-01"), 50), (1, D("2020-02-01"), 50), (1, D("2020-03-01"), 60),
        (2, D("2019-11-01"), 50), (2, D("2019-12-01"), 50), (2, D("2020-01-01"), 50), (2, D("2020-02-01"), -30),
        (3, D("2020-01-01"), -40), (3, D("2020-02-01"), -40), (4, D("2020-01-01"), 40), (5, D("2020-01-01"), 5),
    ]
    assert rows_of(ledger.monthly_closing_balance_filled(tx)) == bag(expected)


def test_balance_change(tx):
    got = {(r[0], r[1]): (r[2], r[3]) for r in ledger.monthly_balance_change(tx).collect()}
    assert got[(2, D("2019-11-01"))] == (50, None)
    assert got[(2, D("2019-12-01"))] == (50, 0)
    assert got[(2, D("2020-02-01"))] == (-30, -80)


def test_latest_closing_balance(tx):
    expected = [(1, D("2020-03-01"), 60), (2, D("2020-02-01"), -30), (3, D("2020-02-01"), -40),
                (4, D("2020-01-01"), 40), (5, D("2020-01-01"), 5)]
    assert rows_of(ledger.latest_closing_balance(tx)) == bag(expected)


def test_type_variants_and_null_amounts_add_nothing(spark):
    tx = ledger_df(spark, [
        (1, "2020-01-05", "deposit", 100), (1, "2020-01-06", "Deposit", 7), (1, "2020-01-07", "purchase ", 9),
        (1, "2020-01-08", None, 5), (1, "2020-01-09", "deposit", None), (1, "2020-02-01", "withdrawal", 30),
    ])
    assert rows_of(ledger.monthly_closing_balance_filled(tx)) == [(1, D("2020-01-01"), 100), (1, D("2020-02-01"), 70)]
    flows = rows_of(ledger.customer_daily_net_flow(tx))
    assert (1, D("2020-01-06"), 0, 0, 0, 1) in flows


def test_undated_only_customer_has_no_spine(spark):
    tx = ledger_df(spark, [(9, None, "deposit", 10)])
    assert rows_of(ledger.activity_span(tx)) == [(9, None, None)]
    assert ledger.monthly_closing_balance(tx).count() == 0
    assert ledger.latest_closing_balance(tx).count() == 0
