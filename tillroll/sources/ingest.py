"""Ingestion jobs: read raw table files with their declared schemas and publish clean tables.

Purchases and ledger rows that cannot be attributed (a NULL key column) are set aside in a
quarantine table with a ``reject_reason`` naming the first NULL column; clean and
quarantined rows together are exactly the input rows.  Dimension feeds are published
unchanged, with a small report table of their known defects next to them.

All writes go through ``tillroll.sources.tables``: each run publishes a new version, so a
rerun replaces the tables and a stopped run leaves no partial table behind.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import overlapping_pairs
from tillroll.sources.dataset import read_table
from tillroll.sources.tables import publish

PURCHASE_KEYS = ("customer_id", "order_date", "product_id")
LEDGER_KEYS = ("txn_date", "txn_type", "txn_amount")


class Published(NamedTuple):
    """What a job published: the main table, and its quarantine or report table when it has one."""

    table: DataFrame
    side: DataFrame | None = None


def first_null_column(columns: Sequence[str]):
    """Name of the first NULL column among ``columns``, or NULL when none is NULL."""
    reason = F.lit(None).cast("string")
    for c in reversed(columns):
        reason = F.when(F.col(c).isNull(), F.lit(c)).otherwise(reason)
    return reason


def split_rejects(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(good rows unchanged, bad rows with ``reject_reason``)."""
    tagged = df.withColumn("reject_reason", first_null_column(keys))
    good = tagged.where(F.col("reject_reason").isNull()).drop("reject_reason")
    bad = tagged.where(F.col("reject_reason").isNotNull())
    return good, bad


def _ingest_with_quarantine(spark: SparkSession, df: DataFrame, keys: Sequence[str], out_root: str, name: str) -> Published:
    good, bad = split_rejects(df, keys)
    table = publish(spark, good, f"{out_root}/{name}")
    quarantine = publish(spark, bad, f"{out_root}/{name}_quarantine")
    return Published(table, quarantine)


def ingest_purchases(spark: SparkSession, data_dir: str, out_root: str) -> Published:
    """Clean purchases table plus a quarantine of rows missing a customer, day or product."""
    return _ingest_with_quarantine(spark, read_table(spark, data_dir, "purchases"), PURCHASE_KEYS, out_root, "purchases")


def ingest_transactions(spark: SparkSession, data_dir: str, out_root: str) -> Published:
    """Clean ledger table plus a quarantine of rows missing a date, type or amount."""
    return _ingest_with_quarantine(
        spark, read_table(spark, data_dir, "customer_transactions"), LEDGER_KEYS, out_root, "customer_transactions"
    )


def ingest_menu(spark: SparkSession, data_dir: str, out_root: str) -> Published:
    """The menu unchanged, and a report of product ids listed on several rows."""
    menu = read_table(spark, data_dir, "menu")
    repeated = menu.groupBy("product_id").agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)
    table = publish(spark, menu, f"{out_root}/menu")
    report = publish(spark, repeated, f"{out_root}/menu_report")
    return Published(table, report)


def ingest_loyalty_members(spark: SparkSession, data_dir: str, out_root: str) -> Published:
    """The membership feed unchanged as the members table, and a one-row defect report."""
    members = read_table(spark, data_dir, "loyalty_members")
    per_customer = members.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.count(F.when(F.col("join_date").isNull(), F.lit(1))).alias("_null_join")
    )
    report = per_customer.agg(
        F.coalesce(F.sum("_null_join"), F.lit(0)).cast("bigint").alias("null_join_date_rows"),
        F.count(F.when(F.col("_rows") > 1, F.lit(1))).alias("repeated_customers"),
    )
    table = publish(spark, members, f"{out_root}/loyalty_members")
    return Published(table, publish(spark, report, f"{out_root}/loyalty_members_report"))


def ingest_customer_nodes(spark: SparkSession, data_dir: str, out_root: str) -> Published:
    """Allocation history unchanged, and a one-row report of unknown regions, missing start
    dates and overlapping allocations of one account."""
    allocations = read_table(spark, data_dir, "customer_nodes")
    regions = read_table(spark, data_dir, "regions").select("region_id").distinct()
    unknown = allocations.join(regions, "region_id", "left_anti").agg(F.count(F.lit(1)).alias("unknown_region_rows"))
    null_start = allocations.agg(F.count(F.when(F.col("start_date").isNull(), F.lit(1))).alias("null_start_rows"))
    overlaps = overlapping_pairs(allocations, ["customer_id"], "start_date", "end_date").agg(
        F.coalesce(F.sum("overlap_pairs"), F.lit(0)).cast("bigint").alias("overlapping_pairs")
    )
    report = unknown.unionByName(null_start, allowMissingColumns=True).unionByName(overlaps, allowMissingColumns=True)
    report = report.agg(*[F.max(c).alias(c) for c in ("unknown_region_rows", "null_start_rows", "overlapping_pairs")])
    table = publish(spark, allocations, f"{out_root}/customer_nodes")
    return Published(table, publish(spark, report, f"{out_root}/customer_nodes_report"))


def load_regions(spark: SparkSession, data_dir: str, out_root: str) -> Published:
    """The region dimension unchanged."""
    return Published(publish(spark, read_table(spark, data_dir, "regions"), f"{out_root}/regions"))
