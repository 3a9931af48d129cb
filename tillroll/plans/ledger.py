"""Ledger analyses: running totals, monthly balances over each account's own month range.

Credits and debits are picked by exact transaction type (see ``tillroll.functions``).
Every row counts, identical repeats included; NULL amounts add nothing.

Scale: one account may hold a large share of all rows, so nothing windows raw rows per
account.  Rows are first summed per (account, day) or (account, month) with map-side
partial aggregation; the per-account windows then see at most one row per distinct day or
month of an account, and running totals are joined back to the rows on (account, day).
Idle months are generated from the active months (``spread_months``), never by joining a
calendar spine back to the balances.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import credit_amount, debit_amount, month_start, signed_amount
from tillroll.functions.columns import CREDIT_TYPES, DEBIT_TYPES
from tillroll.operators import carry_forward_months, month_sequence, spread_months


def daily_totals(
    transactions: DataFrame, credit_types: Sequence[str] = CREDIT_TYPES, debit_types: Sequence[str] = DEBIT_TYPES
) -> DataFrame:
    """Per (customer_id, txn_date), undated rows forming one day: credits, debits (NULL when none) and rows."""
    return transactions.groupBy("customer_id", "txn_date").agg(
        F.sum(credit_amount(credit_types)).alias("credit"),
        F.sum(debit_amount(debit_types)).alias("debit"),
        F.count(F.lit(1)).alias("txn_count"),
    )


def running_from_daily(daily: DataFrame) -> DataFrame:
    """Cumulative deposits and expenses per customer and day, from ``daily_totals`` rows.

    The frame is RANGE up to the current day with NULL days last, so an undated day covers
    every row of the customer and dated days leave undated rows out.
    """
    upto = (
        Window.partitionBy("customer_id")
        .orderBy(F.asc_nulls_last("txn_date"))
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.select(
        "customer_id",
        "txn_date",
        F.coalesce(F.sum("credit").over(upto), F.lit(0)).alias("cumulative_deposit"),
        F.coalesce(F.sum("debit").over(upto), F.lit(0)).alias("cumulative_expense"),
    )


def daily_running_totals(
    transactions: DataFrame, credit_types: Sequence[str] = CREDIT_TYPES, debit_types: Sequence[str] = DEBIT_TYPES
) -> DataFrame:
    return running_from_daily(daily_totals(transactions, credit_types, debit_types))


def closing_balance_from_daily(daily: DataFrame) -> DataFrame:
    """Month-end balances with the one-month carry (see ``monthly_closing_balance``), from ``daily_totals`` rows."""
    running = running_from_daily(daily)
    monthly = running.groupBy("customer_id", month_start("txn_date").alias("month_start")).agg(
        (F.max("cumulative_deposit") - F.max("cumulative_expense")).alias("closing_balance")
    )
    active = monthly.where(F.col("month_start").isNotNull())
    return carry_forward_months(active, ["customer_id"], "month_start", ["closing_balance"], max_carry=1)


def running_totals(
    transactions: DataFrame, credit_types: Sequence[str] = CREDIT_TYPES, debit_types: Sequence[str] = DEBIT_TYPES
) -> DataFrame:
    """For every ledger row, the customer's deposits and expenses up to and including its date."""
    daily = daily_running_totals(transactions, credit_types, debit_types).select(
        F.col("customer_id").alias("_customer"),
        F.col("txn_date").alias("_day"),
        "cumulative_deposit",
        "cumulative_expense",
    )
    rows = transactions.select("customer_id", "txn_date")
    cond = (F.col("customer_id") == F.col("_customer")) & F.col("txn_date").eqNullSafe(F.col("_day"))
    return rows.join(daily, cond, "inner").select("customer_id", "txn_date", "cumulative_deposit", "cumulative_expense")


def monthly_cumulative_totals(
    transactions: DataFrame, credit_types: Sequence[str] = CREDIT_TYPES, debit_types: Sequence[str] = DEBIT_TYPES
) -> DataFrame:
    """Per customer and active month (undated rows: a NULL month), the highest running totals reached."""
    daily = daily_running_totals(transactions, credit_types, debit_types)
    return daily.groupBy("customer_id", month_start("txn_date").alias("month_start")).agg(
        F.max("cumulative_deposit").alias("total_deposit"),
        F.max("cumulative_expense").alias("total_expense"),
    )


def active_month_balance(
    transactions: DataFrame, credit_types: Sequence[str] = CREDIT_TYPES, debit_types: Sequence[str] = DEBIT_TYPES
) -> DataFrame:
    """Deposits minus expenses to date for each month with a row (monthly highs, as above)."""
    totals = monthly_cumulative_totals(transactions, credit_types, debit_types)
    return totals.select(
        "customer_id", "month_start", (F.col("total_deposit") - F.col("total_expense")).alias("closing_balance")
    )


def activity_span(transactions: DataFrame) -> DataFrame:
    """Each customer's last and first month with a dated row; both NULL when all rows are undated."""
    return transactions.groupBy("customer_id").agg(
        month_start(F.max("txn_date")).alias("max_month"),
        month_start(F.min("txn_date")).alias("min_month"),
    )


def month_spine(transactions: DataFrame) -> DataFrame:
    """Every month of each customer's own first-to-last active range, with the bounds repeated."""
    span = activity_span(transactions).where(F.col("min_month").isNotNull())
    return span.select(
        "customer_id",
        "max_month",
        "min_month",
        F.explode(month_sequence(F.col("min_month"), F.col("max_month"))).alias("month_start"),
    )


def monthly_closing_balance(
    transactions: DataFrame, credit_types: Sequence[str] = CREDIT_TYPES, debit_types: Sequence[str] = DEBIT_TYPES
) -> DataFrame:
    """Balance for every month of each customer's range.

    Active months hold their balance; the first idle month after an active one repeats it
    and later idle months in the same gap are NULL (a one-step carry of the unfilled value).
    """
    return closing_balance_from_daily(daily_totals(transactions, credit_types, debit_types))


def monthly_net(
    transactions: DataFrame, credit_types: Sequence[str] = CREDIT_TYPES, debit_types: Sequence[str] = DEBIT_TYPES
) -> DataFrame:
    """Signed net flow per customer and dated month (credits minus debits, 0 when none)."""
    dated = transactions.where(F.col("txn_date").isNotNull())
    return dated.groupBy("customer_id", month_start("txn_date").alias("month_start")).agg(
        F.coalesce(F.sum(signed_amount(credit_types, debit_types)), F.lit(0)).alias("net")
    )


def monthly_closing_balance_filled(
    transactions: DataFrame, credit_types: Sequence[str] = CREDIT_TYPES, debit_types: Sequence[str] = DEBIT_TYPES
) -> DataFrame:
    """True month-end balance for every month of each customer's range, carried over gaps of any length."""
    net = monthly_net(transactions, credit_types, debit_types)
    upto = Window.partitionBy("customer_id").orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    balances = net.select("customer_id", "month_start", F.sum("net").over(upto).alias("closing_balance"))
    return carry_forward_months(balances, ["customer_id"], "month_start", ["closing_balance"])


def monthly_balance_change(
    transactions: DataFrame, credit_types: Sequence[str] = CREDIT_TYPES, debit_types: Sequence[str] = DEBIT_TYPES
) -> DataFrame:
    """Month-over-month change of the true balance; NULL for a range's first month, 0 for idle months."""
    net = monthly_net(transactions, credit_types, debit_types)
    by_month = Window.partitionBy("customer_id").orderBy("month_start")
    balances = net.select(
        "customer_id",
        "month_start",
        F.sum("net").over(by_month.rowsBetween(Window.unboundedPreceding, 0)).alias("closing_balance"),
        F.when(F.lag("month_start").over(by_month).isNotNull(), F.col("net")).alias("change"),
    )
    spread = spread_months(balances, ["customer_id"], "month_start")
    return spread.select(
        "customer_id",
        "month_start",
        "closing_balance",
        F.when(F.col("_pos") == 0, F.col("change")).otherwise(F.lit(0)).cast("bigint").alias("change"),
    )


def negative_balance_months(
    transactions: DataFrame, credit_types: Sequence[str] = CREDIT_TYPES, debit_types: Sequence[str] = DEBIT_TYPES
) -> DataFrame:
    """Customer months whose true month-end balance is below zero, idle months included."""
    filled = monthly_closing_balance_filled(transactions, credit_types, debit_types)
    return filled.where(F.col("closing_balance") < 0)


def latest_closing_balance(
    transactions: DataFrame, credit_types: Sequence[str] = CREDIT_TYPES, debit_types: Sequence[str] = DEBIT_TYPES
) -> DataFrame:
    """Each customer's balance at the end of their last active month: the net of all dated rows."""
    dated = transactions.where(F.col("txn_date").isNotNull())
    return dated.groupBy("customer_id").agg(
        month_start(F.max("txn_date")).alias("month_start"),
        F.coalesce(F.sum(signed_amount(credit_types, debit_types)), F.lit(0)).alias("closing_balance"),
    )


def customer_daily_net_flow(
    transactions: DataFrame, credit_types: Sequence[str] = CREDIT_TYPES, debit_types: Sequence[str] = DEBIT_TYPES
) -> DataFrame:
    """Per customer and dated day: deposits, expenses, net flow and rows."""
    daily = daily_totals(transactions.where(F.col("txn_date").isNotNull()), credit_types, debit_types)
    deposits = F.coalesce(F.col("credit"), F.lit(0))
    expenses = F.coalesce(F.col("debit"), F.lit(0))
    return daily.select(
        "customer_id",
        "txn_date",
        deposits.alias("deposits"),
        expenses.alias("expenses"),
        (deposits - expenses).alias("net"),
        "txn_count",
    )


def monthly_ledger_totals(
    transactions: DataFrame, credit_types: Sequence[str] = CREDIT_TYPES, debit_types: Sequence[str] = DEBIT_TYPES
) -> DataFrame:
    """Per calendar month: active customers, deposits, expenses and rows (undated rows left out)."""
    dated = transactions.where(F.col("txn_date").isNotNull())
    return dated.groupBy(month_start("txn_date").alias("month_start")).agg(
        F.count_distinct("customer_id").alias("active_customers"),
        F.coalesce(F.sum(credit_amount(credit_types)), F.lit(0)).alias("deposits"),
        F.coalesce(F.sum(debit_amount(debit_types)), F.lit(0)).alias("expenses"),
        F.count(F.lit(1)).alias("txn_rows"),
    )


def transactions_monthly_by_type(transactions: DataFrame) -> DataFrame:
    """Rows and amount per customer, month and transaction type exactly as written."""
    dated = transactions.where(F.col("txn_date").isNotNull())
    return dated.groupBy("customer_id", month_start("txn_date").alias("month_start"), "txn_type").agg(
        F.count(F.lit(1)).alias("txn_rows"), F.sum("txn_amount").alias("amount")
    )


def transactions_dedup(transactions: DataFrame) -> DataFrame:
    """One row per distinct ledger row over all columns (NULLs equal), corrections kept."""
    return transactions.distinct()


def duplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Transaction ids on two or more rows: rows, distinct load times, and whether the amount changed.

    Two hash aggregates and no distinct count: rows are first summed per (txn_id, loaded_at),
    so the number of those groups is the number of load times; the amount changed when its
    least and greatest values differ, or when NULL and non-NULL amounts are both present.
    """
    per_load = transactions.groupBy("txn_id", "loaded_at").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("txn_amount").alias("_amounts"),
        F.min("txn_amount").alias("_low"),
        F.max("txn_amount").alias("_high"),
    )
    per_id = per_load.groupBy("txn_id").agg(
        F.sum("_rows").alias("row_count"),
        F.count(F.lit(1)).alias("versions"),
        F.sum("_amounts").alias("_amounts"),
        F.min("_low").alias("_low"),
        F.max("_high").alias("_high"),
    )
    mixed_nulls = (F.col("_amounts") > 0) & (F.col("_amounts") < F.col("row_count"))
    changed = F.coalesce(F.col("_low") < F.col("_high"), F.lit(False)) | mixed_nulls
    repeated = per_id.where(F.col("row_count") >= 2)
    return repeated.select("txn_id", "row_count", "versions", changed.alias("amount_changed"))


def transaction_type_summary(transactions: DataFrame) -> DataFrame:
    """Per transaction type as written (NULL one type): rows, distinct customers and total amount."""
    return transactions.groupBy("txn_type").agg(
        F.count(F.lit(1)).alias("txn_rows"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("txn_amount").alias("total_amount"),
    )


def monthly_engaged_customers(
    transactions: DataFrame, credit_types: Sequence[str] = CREDIT_TYPES, debit_types: Sequence[str] = DEBIT_TYPES
) -> DataFrame:
    """Per active month: customers with more than one credit row and at least one debit row in it.

    Counted from one row per (customer, month) of type counts, so a busy account adds one
    row per month, not its transactions.
    """
    dated = transactions.where(F.col("txn_date").isNotNull())
    per_customer = dated.groupBy("customer_id", month_start("txn_date").alias("month_start")).agg(
        F.count(F.when(F.col("txn_type").isin(*credit_types), F.lit(1))).alias("credits"),
        F.count(F.when(F.col("txn_type").isin(*debit_types), F.lit(1))).alias("debits"),
    )
    engaged = (F.col("credits") > 1) & (F.col("debits") >= 1)
    return per_customer.groupBy("month_start").agg(F.count(F.when(engaged, F.lit(1))).alias("engaged_customers"))
