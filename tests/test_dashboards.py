"""Dashboard estimates within their error allowances, segments and the join model."""

import datetime as dt
import math
import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tillroll.plans import approx, ledger, propensity, sales, segments
from tillroll.sources import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_root):
    d = os.path.join(data_root, request.param)
    return {n: read_table(spark, d, n) for n in ("purchases", "menu", "loyalty_members", "customer_transactions")}


def test_visit_day_estimates(tables):
    p = tables["purchases"]
    est = {r.customer_id: r.days_visited_est for r in approx.approx_customer_visit_days(p).collect()}
    exact = {r.customer_id: r.days_visited for r in sales.customer_visit_days(p).collect()}
    assert set(est) == set(exact)
    errors = sorted(abs(est[c] - n) / n if n else float(est[c] != 0) for c, n in exact.items())
    assert errors[int(0.95 * (len(errors) - 1))] <= 0.05 and errors[-1] <= 0.15


def test_monthly_active_estimates(tables):
    tx = tables["customer_transactions"]
    est = {r.month_start: r.active_customers_est for r in approx.approx_monthly_active_customers(tx).collect()}
    exact = {r.month_start: r.active_customers for r in ledger.monthly_ledger_totals(tx).collect()}
    assert set(est) == set(exact)
    for month, n in exact.items():
        assert abs(est[month] - n) <= (0 if n <= 100 else 0.15 * n)


def test_balance_quantiles_pick_values_near_the_exact_rank(tables):
    tx = tables["customer_transactions"]
    got = {r.month_start: r for r in approx.approx_balance_quantiles(tx).collect()}
    by_month = {}
    for r in ledger.monthly_closing_balance_filled(tx).collect():
        by_month.setdefault(r.month_start, []).append(r.closing_balance)
    assert set(got) == set(by_month)
    for month, values in by_month.items():
        values.sort()
        n = len(values)
        row = got[month]
        assert row.n_customers == n
        slack = max(1, 0.01 * n)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= slack, (month, q)


def test_top_products_within_bounds(tables):
    p, m = tables["purchases"], tables["menu"]
    got = [tuple(r) for r in approx.approx_top_products(p, m).collect()]
    counts = {r.product_name: r.n for r in sales.paired(p, m).where("product_name IS NOT NULL").groupBy("product_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sales.paired(p, m).count()
    assert len(got) == min(10, len(counts))
    assert [u for _, u in got] == sorted((u for _, u in got), reverse=True)
    for name, units in got:
        assert abs(units - counts[name]) <= 0.001 * total
    tenth = sorted(counts.values(), reverse=True)[min(9, len(counts) - 1)]
    must = {n for n, c in counts.items() if c > tenth + 0.002 * total}
    assert must <= {n for n, _ in got}


def test_segments_score_every_customer(tables):
    p, m = tables["purchases"], tables["menu"]
    seg = segments.customer_segments(p, m)
    rows = seg.collect()
    assert len(rows) == p.where("customer_id IS NOT NULL").select("customer_id").distinct().count()
    assert all(1 <= r[s] <= 5 for r in rows for s in ("r_score", "f_score", "m_score"))
    names = {r.segment for r in rows}
    assert names <= {name for name, _ in segments.SEGMENT_RULES} | {"regular"}
    champions = [r for r in rows if r.segment == "champions"]
    assert all(r.r_score >= 4 and r.f_score >= 4 and r.m_score >= 4 for r in champions)


def join_auc(spark, tables, planted):
    """Held-out AUC when made-up join dates are random, or follow how much a customer buys."""
    p, m = tables["purchases"], tables["menu"]
    units = propensity.fold_purchases(p)
    today = units.agg(F.max("order_date")).first()[0]
    chance = F.abs(F.xxhash64("customer_id", F.lit(5))) % 1000 / 1000
    joins = F.col("n") > F.lit(3) if planted else chance < 0.4
    snapshot = today - dt.timedelta(days=propensity.OUTCOME_DAYS)
    bought = propensity.window_rows(units, m, snapshot).select("customer_id", F.col("visit_days").alias("n"))
    members = bought.where(joins).select("customer_id", F.lit(snapshot + dt.timedelta(days=9)).alias("join_date"), F.current_timestamp().alias("updated_at"))
    rows = propensity.training_rows(units, m, members, today).cache()
    held = F.abs(F.xxhash64("customer_id")) % 2 == 0
    model = propensity.fit_join_model(rows.where(~held))
    return BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(rows.where(held)))


def test_join_model_finds_planted_behaviour_and_nothing_in_chance(spark, data_root):
    tables = {n: read_table(spark, os.path.join(data_root, "sf0.01"), n) for n in ("purchases", "menu")}
    assert abs(join_auc(spark, tables, planted=False) - 0.5) < 0.12
    assert join_auc(spark, tables, planted=True) > 0.8


def test_join_scores_are_for_non_members(tables):
    scored = propensity.member_join_propensity(tables["purchases"], tables["menu"], tables["loyalty_members"]).collect()
    members = {r.customer_id for r in tables["loyalty_members"].select("customer_id").collect()}
    assert scored and all(0.0 <= r.join_score <= 1.0 and r.customer_id not in members for r in scored)


def test_every_non_member_with_a_purchase_gets_one_join_score(tables):
    p, members = tables["purchases"], tables["loyalty_members"]
    # A made-up customer whose only purchase has no date.
    undated = p.limit(1).withColumns({"customer_id": F.lit("undated").cast(p.schema["customer_id"].dataType), "order_date": F.lit(None).cast("date")})
    p = p.unionByName(undated)
    scored = [r.customer_id for r in propensity.member_join_propensity(p, tables["menu"], members).collect()]
    joined = {r.customer_id for r in members.select("customer_id").collect()}
    bought = {r.customer_id for r in p.where("customer_id IS NOT NULL").select("customer_id").distinct().collect()}
    assert sorted(scored) == sorted(bought - joined)
