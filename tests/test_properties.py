"""Laws that tie the analyses together, checked on real tables and on generated ledgers."""

import datetime as dt
import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.fixtures import ledger_df
from tillroll.plans import ledger, loyalty, sales
from tillroll.sources import read_table

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark, data_root):
    d = os.path.join(data_root, request.param)
    return {n: read_table(spark, d, n) for n in ("purchases", "menu", "loyalty_members", "customer_transactions")}


def test_before_and_after_membership_partition_members_sales(tables):
    p, m, mem = tables["purchases"], tables["menu"], tables["loyalty_members"]
    after = loyalty.member_purchases_ranked(p, m, mem).count()
    before = loyalty.pre_member_purchases_ranked(p, m, mem).count()
    paired = (
        p.join(mem, "customer_id").join(m, "product_id")
        .where(F.col("order_date").isNotNull() & F.col("join_date").isNotNull())
        .count()
    )
    assert after + before == paired


def test_points_law(tables):
    p, m = tables["purchases"], tables["menu"]
    priced = m.where(F.col("price").isNotNull())
    points = {r.customer_id: r.total_points for r in sales.customer_points(p, priced).collect()}
    rows = sales.paired(p, priced).groupBy("customer_id").agg(
        (10 * F.sum("price") + 10 * F.sum(F.when(F.col("product_name") == "sushi", F.col("price")).otherwise(0))).alias("law")
    )
    assert points == {r.customer_id: r.law for r in rows.collect()}


def test_closing_balance_covers_spine(tables):
    tx = tables["customer_transactions"]
    spine = {(r.customer_id, r.month_start) for r in ledger.month_spine(tx).collect()}
    l6 = [(r.customer_id, r.month_start) for r in ledger.monthly_closing_balance(tx).collect()]
    assert len(l6) == len(set(l6)) and set(l6) == spine


def test_result_does_not_depend_on_partitioning(tables):
    tx = tables["customer_transactions"]
    a = sorted(map(tuple, ledger.monthly_closing_balance(tx).collect()), key=repr)
    b = sorted(map(tuple, ledger.monthly_closing_balance(tx.repartition(7).orderBy(F.rand(3))).collect()), key=repr)
    assert a == b


ledgers = st.lists(
    st.tuples(
        st.integers(1, 3),
        st.one_of(st.none(), st.integers(0, 400)),
        st.sampled_from(["deposit", "purchase", "withdrawal", "fee", "Deposit"]),
        st.integers(0, 500),
    ),
    min_size=1,
    max_size=30,
)


@SETTINGS
@given(rows=ledgers)
def test_carry_once_equals_true_balance_where_defined(spark, rows):
    # With non-negative amounts the monthly highs are month-end values, so wherever the
    # one-month carry gives a balance it equals the true balance.
    day0 = dt.date(2020, 1, 1)
    data = [(c, None if d is None else str(day0 + dt.timedelta(days=d)), t, a) for c, d, t, a in rows]
    tx = ledger_df(spark, data)
    filled = {(r.customer_id, r.month_start): r.closing_balance for r in ledger.monthly_closing_balance_filled(tx).collect()}
    carried = {(r.customer_id, r.month_start): r.closing_balance for r in ledger.monthly_closing_balance(tx).collect()}
    assert set(filled) == set(carried)
    for key, value in carried.items():
        if value is not None:
            assert value == filled[key]
