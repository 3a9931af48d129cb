"""Daily balances within a month, and month-end balances restated after the books closed.

Both work on changes of a balance rather than on one row per day: an account adds a row per
day or month with a change, however many transactions it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import month_start, signed_amount, utc_date
from tillroll.functions.columns import CREDIT_TYPES, DEBIT_TYPES, credit_amount, debit_amount
from tillroll.operators import month_sequence, spread_months

# Days after a month's end on which its books are still open.
CLOSE_DAYS = 3


def monthly_average_balance(
    transactions: DataFrame, credit_types: Sequence[str] = CREDIT_TYPES, debit_types: Sequence[str] = DEBIT_TYPES
) -> DataFrame:
    """Mean and lowest daily balance and days below zero, for every month of each account's range.

    A balance holds from its day until the day before the next one; such stretches are cut at
    month ends and weighted by their days.  The days before an account's first transaction
    have balance 0, those after its last keep the last balance to the month's end.
    """
    dated = transactions.where(F.col("txn_date").isNotNull())
    daily = dated.groupBy("customer_id", "txn_date").agg(
        F.coalesce(F.sum(signed_amount(credit_types, debit_types)), F.lit(0)).alias("net")
    )
    by_day = Window.partitionBy("customer_id").orderBy("txn_date")
    stretch = F.struct(
        F.col("txn_date").alias("first"),
        F.coalesce(F.date_sub(F.lead("txn_date").over(by_day), 1), F.last_day("txn_date")).alias("last"),
        F.sum("net").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("balance"),
    )
    before = F.struct(
        month_start("txn_date").alias("first"), F.date_sub("txn_date", 1).alias("last"), F.lit(0).cast("bigint").alias("balance")
    )
    is_first = F.lag("txn_date").over(by_day).isNull()
    stretches = daily.select("customer_id", stretch.alias("s"), F.when(is_first, before).alias("b"))
    stretches = stretches.select("customer_id", F.inline(F.array_compact(F.array("s", "b"))))
    by_month = stretches.select("*", F.explode(month_sequence(month_start("first"), month_start("last"))).alias("month_start"))
    days = F.datediff(F.least("last", F.last_day("month_start")), F.greatest("first", "month_start")) + 1
    held = by_month.select("customer_id", "month_start", "balance", days.alias("days")).where("days > 0")
    return held.groupBy("customer_id", "month_start").agg(
        (F.sum(F.col("balance") * F.col("days")) / F.sum("days")).alias("average_balance"),
        F.min("balance").alias("lowest_balance"),
        F.coalesce(F.sum(F.when(F.col("balance") < 0, F.col("days"))), F.lit(0)).cast("int").alias("days_overdrawn"),
    )


def _first_open_month(at: Column, close_days: int) -> Column:
    """The earliest month whose books close after the instant ``at``."""
    return month_start(F.date_sub(utc_date(at), close_days))


def _versions(transactions: DataFrame, *amounts: Column) -> DataFrame:
    """Each dated version of a transaction once, with when it was loaded, replaced and first known."""
    by_load = Window.partitionBy("txn_id").orderBy("loaded_at")
    versions = transactions.select(
        "customer_id",
        "txn_date",
        "loaded_at",
        *amounts,
        F.lead("loaded_at").over(by_load).alias("next_load"),
        F.min("loaded_at").over(Window.partitionBy("txn_id")).alias("first_load"),
    )
    # Of identical copies the last one stays.
    return versions.where("txn_date IS NOT NULL AND NOT (next_load <=> loaded_at)")


def balance_restatements(
    transactions: DataFrame,
    close_days: int = CLOSE_DAYS,
    credit_types: Sequence[str] = CREDIT_TYPES,
    debit_types: Sequence[str] = DEBIT_TYPES,
) -> DataFrame:
    """Month-end balances that differ from those known when the month closed, with the reasons.

    A month closes at 00:00 UTC, ``close_days`` days after its end.  Of a transaction's versions
    the latest loaded counts.  ``late_amount`` comes from transactions first loaded after the
    close, ``corrected_amount`` from those that changed since.

    A version counts in the books of the months from its own (or the first one open when it was
    loaded, if later) to the last one closed before the next version.  So each adds an amount in
    one month and takes it back in another, and running sums over those months give the balances.
    """
    versions = _versions(transactions, signed_amount(credit_types, debit_types).alias("amount"))
    opened = lambda load: _first_open_month(F.col(load), close_days)
    month, nothing = month_start("txn_date"), F.lit(0).cast("bigint")
    amount, current = F.coalesce("amount", nothing), F.col("next_load").isNull()

    def change(at: Column, reported: Column, late: Column, now: Column) -> Column:
        return F.struct(at.alias("month_start"), reported.alias("reported"), late.alias("late"), now.alias("now"))

    reported_from = F.greatest(month, opened("loaded_at"))
    changes = F.array(
        change(month, nothing, F.when(current, amount).otherwise(nothing), F.when(current, amount).otherwise(nothing)),
        change(reported_from, amount, nothing, nothing),
        F.when(~current, change(F.greatest(month, opened("next_load")), -amount, nothing, nothing)),
        F.when(current, change(F.greatest(month, opened("first_load")), nothing, -amount, nothing)),
    )
    # Undone in the month it was made, a change cancels itself.
    monthly = (
        versions.select("customer_id", month.alias("active"), F.inline(F.array_compact(changes)))
        .groupBy("customer_id", "month_start")
        .agg(F.max("active").alias("active"), *[F.sum(c).alias(c) for c in ("reported", "late", "now")])
    )
    account = Window.partitionBy("customer_id")
    upto = account.orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    sums = monthly.select(
        "customer_id",
        "month_start",
        F.max("active").over(account).alias("last_active"),
        *[F.sum(c).over(upto).alias(c) for c in ("reported", "late", "now")],
    )
    # Every active month has a row, so the last one closes the range.
    months = spread_months(sums.where(F.col("month_start") <= F.col("last_active")), ["customer_id"], "month_start")
    return months.where("reported != now").select(
        "customer_id",
        "month_start",
        F.col("reported").alias("reported_balance"),
        F.col("late").alias("late_amount"),
        (F.col("now") - F.col("reported") - F.col("late")).alias("corrected_amount"),
        F.col("now").alias("current_balance"),
    )


def account_statements(
    transactions: DataFrame,
    close_days: int = CLOSE_DAYS,
    credit_types: Sequence[str] = CREDIT_TYPES,
    debit_types: Sequence[str] = DEBIT_TYPES,
) -> DataFrame:
    """Every account's statement for each month of its range, as it was when the month's books closed.

    ``deposits`` and ``expenses`` are those of the month itself.  What was loaded or corrected
    after a month's close is an adjustment on the next statement, so that opening_balance +
    deposits - expenses + adjustments = closing_balance, and no statement ever changes.  Months
    close as in ``balance_restatements``; what arrives after the last one's close is on no statement.
    """
    nothing = F.lit(0).cast("bigint")
    deposit, expense = (F.coalesce(c, nothing) for c in (credit_amount(credit_types), debit_amount(debit_types)))
    versions = _versions(transactions, deposit.alias("deposit"), expense.alias("expense"))
    month = month_start("txn_date")
    known = F.greatest(month, _first_open_month(F.col("loaded_at"), close_days))
    replaced = F.greatest(month, _first_open_month(F.col("next_load"), close_days))
    amount, in_time = F.col("deposit") - F.col("expense"), (known == month) & (F.col("next_load").isNull() | (replaced > month))

    def line(at: Column, moved: Column, counted: Column) -> Column:
        own = [F.when(counted, F.col(c)).otherwise(nothing).alias(f"{c}s") for c in ("deposit", "expense")]
        return F.struct(at.alias("month_start"), moved.alias("moved"), *own)

    never = F.lit(False)
    lines = F.array(line(month, nothing, in_time), line(known, amount, never), F.when(F.col("next_load").isNotNull(), line(replaced, -amount, never)))
    monthly = (
        versions.select("customer_id", month.alias("active"), F.inline(F.array_compact(lines)))
        .groupBy("customer_id", "month_start")
        .agg(F.max("active").alias("active"), *[F.sum(c).alias(c) for c in ("moved", "deposits", "expenses")])
    )
    account = Window.partitionBy("customer_id")
    upto = account.orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    sums = monthly.withColumns({"last_active": F.max("active").over(account), "closing_balance": F.sum("moved").over(upto)})
    months = spread_months(sums.where("month_start <= last_active"), ["customer_id"], "month_start")
    own = lambda c: F.when(F.col("_pos") == 0, F.col(c)).otherwise(nothing)
    return months.select(
        "customer_id",
        "month_start",
        (F.col("closing_balance") - own("moved")).alias("opening_balance"),
        own("deposits").alias("deposits"),
        own("expenses").alias("expenses"),
        (own("moved") - own("deposits") + own("expenses")).alias("adjustments"),
        "closing_balance",
    )
