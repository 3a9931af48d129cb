"""One-row data quality summaries of the purchase and ledger feeds.

Repeated rows need a distinct count over every column, which is a shuffle of the whole
feed; everything else is counted in the same pass by folding identical rows into one row
with a multiplicity first, so each statistic is a weighted sum over distinct rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import days_after, is_customer_code
from tillroll.functions.columns import CREDIT_TYPES, DEBIT_TYPES

PURCHASE_LATE_DAYS = 3
LEDGER_LATE_DAYS = 7


def _weighted(cond) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0)).cast("bigint")


def _total(c) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def purchases_quality_report(purchases: DataFrame, menu: DataFrame, late_days: int = PURCHASE_LATE_DAYS) -> DataFrame:
    """Rows, NULL keys, unlisted products, malformed customer codes, repeats and late arrivals."""
    distinct_rows = purchases.groupBy(*purchases.columns).agg(F.count(F.lit(1)).alias("_n"))
    listed = menu.select("product_id").distinct().withColumn("_listed", F.lit(True))
    rows = distinct_rows.join(listed, "product_id", "left")
    late = F.col("ingested_at") >= days_after("order_date", late_days)
    return rows.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_rows"),
        _weighted(F.col("customer_id").isNull()).alias("null_customer"),
        _weighted(F.col("order_date").isNull()).alias("null_date"),
        _weighted(F.col("product_id").isNull()).alias("null_product"),
        _weighted(F.col("product_id").isNotNull() & F.col("_listed").isNull()).alias("unlisted_product"),
        _weighted(F.col("customer_id").isNotNull() & ~is_customer_code("customer_id")).alias("odd_customer_id"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("repeated_rows"),
        _weighted(F.col("order_date").isNotNull() & late).alias("late_rows"),
    )


def transactions_quality_report(transactions: DataFrame, late_days: int = LEDGER_LATE_DAYS) -> DataFrame:
    """Rows, NULLs, unknown or oddly written types, reversals, repeats, reused ids and late loads.

    Identical rows are folded first; the folded rows are then summed per txn_id (which also
    tells how many distinct rows share an id) and finally summed into one row.
    """
    known = (*CREDIT_TYPES, *DEBIT_TYPES)
    late = F.col("loaded_at") >= days_after("txn_date", late_days)
    counted = {
        "null_date": F.col("txn_date").isNull(),
        "null_type": F.col("txn_type").isNull(),
        "null_amount": F.col("txn_amount").isNull(),
        "odd_type": F.col("txn_type").isNotNull() & ~F.col("txn_type").isin(*known),
        "negative_amount": F.col("txn_amount") < 0,
        "late_rows": F.col("txn_date").isNotNull() & late,
    }
    distinct_rows = transactions.groupBy(*transactions.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_id = distinct_rows.groupBy("txn_id").agg(
        F.sum("_n").alias("total_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        *[_weighted(cond).alias(name) for name, cond in counted.items()],
    )
    return per_id.agg(
        _total("total_rows").alias("total_rows"),
        _total("null_date").alias("null_date"),
        _total("null_type").alias("null_type"),
        _total("null_amount").alias("null_amount"),
        _total("odd_type").alias("odd_type"),
        _total("negative_amount").alias("negative_amount"),
        _total(F.col("total_rows") - F.col("_distinct")).alias("repeated_rows"),
        F.count(F.when(F.col("_distinct") >= 2, F.lit(1))).alias("reused_ids"),
        _total("late_rows").alias("late_rows"),
    )
