"""Account allocations to regions and nodes.

An account has a handful of allocations.  What it did is folded to a row per day or month
before the two meet, so a busy account costs its days times its allocations, not its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import CREDIT_TYPES, DEBIT_TYPES
from tillroll.plans.ledger import monthly_closing_balance_filled


def customer_current_node(customer_nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Each account's latest allocation and its region name.

    Latest = greatest start_date, then greatest end_date with NULL (current) greatest, then
    least region_id, then least node_id.  Rows without a start_date are ignored.
    """
    started = customer_nodes.where(F.col("start_date").isNotNull())
    order = F.struct(
        F.col("start_date"),
        F.col("end_date").isNull().alias("open"),
        F.col("end_date"),
        (-F.col("region_id")).alias("neg_region"),
        (-F.col("node_id")).alias("neg_node"),
    )
    row = F.struct("region_id", "node_id", "start_date", "end_date")
    latest = started.groupBy("customer_id").agg(F.max_by(row, order).alias("_a")).select("customer_id", "_a.*")
    return latest.join(regions.select("region_id", "region_name"), "region_id", "left").select(
        "customer_id", "region_id", "node_id", "start_date", "end_date", "region_name"
    )


def region_customer_counts(customer_nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Accounts per region, by their latest allocation."""
    current = customer_current_node(customer_nodes, regions)
    return current.groupBy("region_id", "region_name").agg(F.count(F.lit(1)).alias("customers"))


def serving(rows: DataFrame, day: Column, customer_nodes: DataFrame) -> DataFrame:
    """``rows`` (customer_id, ...) with the ``node`` (region_id, node_id) serving the customer on ``day``.

    An account's few allocations are joined by account and tested by date.  Among several that
    serve, the latest started counts, then the least region and node.  The node is NULL when
    none serves.  Rows must be distinct.
    """
    allocations = customer_nodes.where("start_date IS NOT NULL").distinct().withColumnRenamed("customer_id", "_account")
    serves = (
        (F.col("customer_id") == F.col("_account"))
        & (F.col("start_date") <= day)
        & (F.col("end_date").isNull() | (F.col("end_date") >= day))
    )
    order = F.struct("start_date", -F.col("region_id"), -F.col("node_id"))
    node = F.max_by(F.struct("region_id", "node_id"), F.when(F.col("start_date").isNotNull(), order))
    return rows.join(allocations, serves, "left").groupBy(*rows.columns).agg(node.alias("node"))


def region_monthly_closing_balance(
    transactions: DataFrame,
    customer_nodes: DataFrame,
    regions: DataFrame,
    credit_types: Sequence[str] = CREDIT_TYPES,
    debit_types: Sequence[str] = DEBIT_TYPES,
) -> DataFrame:
    """Total true month-end balance per region and month, each account counted in the region
    serving it at month end (greatest start_date, then least region_id); NULL region when none."""
    balances = monthly_closing_balance_filled(transactions, credit_types, debit_types)
    placed = serving(balances, F.last_day("month_start"), customer_nodes).select("*", "node.region_id")
    totals = placed.groupBy("month_start", "region_id").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("closing_balance").alias("total_balance")
    )
    return totals.join(regions.select("region_id", "region_name"), "region_id", "left").select(
        "month_start", "region_id", "region_name", "customers", "total_balance"
    )


def node_reallocation_days(customer_nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Per region: closed allocations (start and end known), total and average days an account
    stayed on its node before reallocation (both days counted), and the longest stay."""
    closed = customer_nodes.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
    days = F.datediff("end_date", "start_date") + 1
    per_region = closed.groupBy("region_id").agg(
        F.count(F.lit(1)).alias("closed_allocations"),
        F.sum(days).cast("bigint").alias("total_days"),
        F.avg(days).alias("avg_days_on_node"),
        F.max(days).alias("max_days_on_node"),
    )
    return per_region.join(regions.select("region_id", "region_name"), "region_id", "left").select(
        "region_id", "region_name", "closed_allocations", "total_days", "avg_days_on_node", "max_days_on_node"
    )


def node_daily_load(transactions: DataFrame, customer_nodes: DataFrame) -> DataFrame:
    """Ledger rows and accounts served per day and node; a NULL node for accounts without one that day.

    Rows are counted per account and day first, so an account meets its few allocations once a
    day.
    """
    daily = transactions.where("txn_date IS NOT NULL").groupBy("customer_id", "txn_date").agg(F.count(F.lit(1)).alias("txn_rows"))
    served = serving(daily, F.col("txn_date"), customer_nodes)
    return served.groupBy("txn_date", "node.region_id", "node.node_id").agg(
        F.sum("txn_rows").alias("txn_rows"), F.count("customer_id").alias("accounts")
    )
