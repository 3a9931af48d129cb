"""When the level of an account's daily flow changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.plans.ledger import customer_daily_net_flow


def balance_shift_days(transactions: DataFrame) -> DataFrame:
    """The day on which each account's daily net flow most likely changed level (CUSUM).

    Up to the day before a change, the running sum of the flow strays furthest from what the
    average over all days would give.  ``strength`` puts that distance in relation to the flow's
    ordinary spread; above 1.36 chance is an unlikely cause.  Idle days count with a flow of 0 but
    need no rows: between two active days the distance is greatest at one of the ends.  Distances
    are compared as whole numbers, multiplied by the number of days.
    """
    daily = customer_daily_net_flow(transactions).where("txn_date IS NOT NULL").select("customer_id", "txn_date", "net")
    wide = lambda c: F.col(c).cast("decimal(38,0)")
    ordered = Window.partitionBy("customer_id").orderBy("txn_date")
    # All of an account's days, in the order that the running sum needs: they are sorted once.
    account = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    days = daily.select(
        "customer_id",
        "txn_date",
        F.min("txn_date").over(account).alias("first_day"),
        (F.datediff(F.max("txn_date").over(account), F.min("txn_date").over(account)) + 1).alias("days"),
        F.sum("net").over(account).alias("total"),
        F.sum((F.col("net").cast("decimal(18,0)") * F.col("net").cast("decimal(18,0)"))).over(account).cast("decimal(38,0)").alias("squares"),
        F.sum("net").over(ordered.rowsBetween(Window.unboundedPreceding, 0)).alias("so_far"),
        F.lead("txn_date").over(ordered).alias("next_day"),
    ).where("next_day IS NOT NULL")
    # Days up to and including the active day, and up to the day before the next one.
    ends = (F.datediff("txn_date", "first_day") + 1, F.datediff("next_day", "first_day"))
    strayed = lambda before: F.abs(F.col("days") * F.col("so_far") - before * F.col("total"))
    marks = [F.struct(strayed(b).alias("strayed"), (-b).alias("sooner"), b.alias("before"), "so_far") for b in ends]
    furthest = F.max(F.greatest(*marks)).alias("at")
    # Grouped by the account alone, the days stay in the order they have.
    same = [F.first(c).alias(c) for c in ("first_day", "days", "total", "squares")]
    found = days.groupBy("customer_id").agg(*same, furthest)
    spread = (wide("days") * F.col("squares") - wide("total") * wide("total")).cast("double")
    after = (F.col("total") - F.col("at.so_far")) / (F.col("days") - F.col("at.before"))
    return found.where(spread > 0).select(
        "customer_id",
        F.date_add("first_day", F.col("at.before")).alias("shift_day"),
        (F.col("at.so_far") / F.col("at.before")).alias("average_before"),
        after.alias("average_after"),
        (F.col("at.strayed") / F.sqrt(spread * F.col("days"))).alias("strength"),
    )
