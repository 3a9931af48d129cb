"""Payments far above what an account usually spends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import DEBIT_TYPES
from tillroll.operators import latest_per_key


def unusual_transactions(
    transactions: DataFrame,
    factor: int = 10,
    window_days: int = 90,
    min_payments: int = 10,
    debit_types: Sequence[str] = DEBIT_TYPES,
) -> DataFrame:
    """Payments of more than ``factor`` times the account's average over the ``window_days`` days before.

    Payments are debits above 0, in their latest version.  Days with fewer than ``min_payments``
    payments before them raise nothing.  Averages come from an account's daily sums, a row a day
    however busy it is, and meet its payments by account and day.  Amounts are compared exactly.
    """
    payments = latest_per_key(transactions.select("txn_id", "customer_id", "txn_date", "txn_type", "txn_amount", "loaded_at"), ["txn_id"], "loaded_at")
    payments = payments.where(F.col("txn_type").isin(*debit_types)).where("txn_date IS NOT NULL AND txn_amount > 0")
    daily = payments.groupBy("customer_id", "txn_date").agg(F.count(F.lit(1)).alias("n"), F.sum("txn_amount").alias("spent"))
    before = Window.partitionBy("customer_id").orderBy(F.unix_date("txn_date")).rangeBetween(-window_days, -1)
    usual = daily.select("customer_id", "txn_date", F.sum("n").over(before).alias("history_payments"), F.sum("spent").over(before).alias("spent"))
    compared = payments.join(usual.where(F.col("history_payments") >= min_payments), ["customer_id", "txn_date"])
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    return compared.where(exact("txn_amount") * exact("history_payments") > exact("spent") * factor).select(
        "txn_id", "customer_id", "txn_date", "txn_amount", "history_payments", (F.col("spent") / F.col("history_payments")).alias("usual_amount")
    )
