"""Physical plans: no Python in the hot path, no pairing without keys, pruned scans, few shuffles."""

import contextlib
import inspect
import io
import os
import re

import pytest

from tillroll import queries
from tillroll.plans import blocks

# Every batch analysis and building block; jobs that publish tables, streams and the two
# queries that take a driver-side action while being built are left out.
BATCH = {
    name: fn
    for module in (queries, blocks)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if fn.__module__ == module.__name__
    and not name.startswith("_")
    and not name.endswith(("_ingest", "_load", "_upsert", "_job"))
    and not name.startswith("stream_")
    and name not in ("customer_segments", "member_join_propensity")
}


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", sorted(BATCH))
def test_no_python_and_no_unkeyed_join(spark, data_dir, name):
    text = plan_text(BATCH[name](spark, data_dir))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text, f"{name} plans {bad}"


def test_scans_read_only_needed_columns(spark, data_dir):
    text = plan_text(queries.customer_total_spend(spark, data_dir))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    assert "struct<customer_id:string,product_id:bigint>" in schemas
    assert all("ingested_at" not in s and "updated_at" not in s for s in schemas)


def test_date_cutoff_reaches_the_scan(spark, data_dir):
    text = plan_text(queries.member_promo_points_detail(spark, data_dir))
    assert re.search(r"PushedFilters: \[[^\]]*LessThan\(order_date,2021-01-31\)", text)


def test_closing_balance_shuffles_twice(spark, data_dir):
    # Rows are summed per (account, day), then ranged per account; nothing else moves.
    text = plan_text(queries.monthly_closing_balance(spark, data_dir))
    keys = re.findall(r"Arguments: hashpartitioning\(([^)]*)\)", text)
    assert len(keys) == 2
    assert sorted(k.count(",") for k in keys) == [1, 2]


def test_member_ranking_scans_purchases_once(spark, data_dir):
    text = plan_text(queries.member_purchases_ranked(spark, data_dir))
    assert text.count("purchases.parquet") == 1


def test_region_balances_scan_the_ledger_once(spark, data_dir):
    text = plan_text(queries.region_monthly_closing_balance(spark, data_dir))
    assert text.count("customer_transactions.parquet") == 1


def test_segments_scan_purchases_once(spark, data_dir):
    # The scan is behind the checkpoint of the per-customer rows.
    assert "purchases.parquet" not in plan_text(queries.customer_segments(spark, data_dir))
