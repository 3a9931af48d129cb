"""Results stay exact when one shopper and one account hold a third of all rows.

The test builds its own data set from the smallest one: a made-up hot shopper (a member)
with a third of all purchases, including more than ten thousand identical units of one item
on one day, and a hot ledger account with a third of all transactions.
"""

import datetime as dt
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import duck_connection
from tests.closing_balance import month_ends
from tillroll import queries
from tillroll.sources import read_table
from tillroll.sources.dataset import table_path
from tillroll.sources.schemas import SCHEMAS

HOT_SHOPPER = "C0000999999"
HOT_ACCOUNT = 999_999


@pytest.fixture(scope="module")
def skewed_dir(data_root, tmp_path_factory):
    src = os.path.join(data_root, "sf0.001")
    out = str(tmp_path_factory.mktemp("skewed"))
    for name in SCHEMAS:
        shutil.copyfile(table_path(src, name), table_path(out, name))

    purchases = pq.read_table(table_path(src, "purchases"))
    menu = pq.read_table(table_path(src, "menu"))
    product = menu.column("product_id")[0].as_py()
    stamp = dt.datetime(2021, 6, 1, 12, tzinfo=dt.timezone.utc)
    hot_rows = 12_500 + purchases.num_rows // 2
    days = [dt.date(2021, 6, 1)] * 12_500 + [dt.date(2021, 1, 1) + dt.timedelta(days=i % 900) for i in range(hot_rows - 12_500)]
    products = [product] * 12_500 + [menu.column("product_id")[i % menu.num_rows].as_py() for i in range(hot_rows - 12_500)]
    hot = pa.table(
        {
            "customer_id": [HOT_SHOPPER] * hot_rows,
            "order_date": days,
            "product_id": products,
            "ingested_at": [stamp] * hot_rows,
        },
        schema=purchases.schema,
    )
    pq.write_table(pa.concat_tables([purchases, hot]), table_path(out, "purchases"))

    members = pq.read_table(table_path(src, "loyalty_members"))
    joined = pa.table(
        {"customer_id": [HOT_SHOPPER], "join_date": [dt.date(2021, 3, 1)], "updated_at": [stamp]}, schema=members.schema
    )
    pq.write_table(pa.concat_tables([members, joined]), table_path(out, "loyalty_members"))

    ledger = pq.read_table(table_path(src, "customer_transactions"))
    n = ledger.num_rows // 2
    kinds = ["deposit", "purchase", "withdrawal", "Deposit", None]
    account = pa.table(
        {
            "txn_id": [10_000_000 + i for i in range(n)],
            "customer_id": [HOT_ACCOUNT] * n,
            "txn_date": [None if i % 97 == 0 else dt.date(2020, 1, 1) + dt.timedelta(days=(i * 7) % 1400) for i in range(n)],
            "txn_type": [kinds[i % len(kinds)] for i in range(n)],
            "txn_amount": [(i % 500) - 20 for i in range(n)],
            "loaded_at": [stamp] * n,
            "memo": [None] * n,
        },
        schema=ledger.schema,
    )
    pq.write_table(pa.concat_tables([ledger, account]), table_path(out, "customer_transactions"))
    return out


SKEW_SENSITIVE = [
    "customer_visit_days",
    "monthly_average_balance",
    "balance_restatements",
    "node_daily_load",
    "member_points_ledger",
    "customer_first_items",
    "customer_favorite_items",
    "member_purchases_ranked",
    "first_purchase_as_member",
    "pre_member_purchases_ranked",
    "member_promo_points_detail",
    "first_week_promo_points",
    "membership_spend_split",
    "purchases_with_membership",
    "member_purchase_ranking",
    "running_totals",
    "monthly_closing_balance_filled",
    "monthly_engaged_customers",
]


@pytest.fixture(scope="module")
def con(skewed_dir):
    return duck_connection(skewed_dir)


def test_closing_balance_of_a_hot_account(spark, skewed_dir):
    rows = read_table(spark, skewed_dir, "customer_transactions").collect()
    assert {tuple(r) for r in queries.monthly_closing_balance(spark, skewed_dir).collect()} == month_ends(rows, carry=True)
