"""How long shoppers stay outside the loyalty programme."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.plans.loyalty import current_members

AS_OF = "2023-12-31"


def membership_survival(purchases: DataFrame, members: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Kaplan-Meier estimate of the share of shoppers who have not joined, by days since their first purchase.

    Shoppers who have not joined by ``as_of`` are censored: they count as at risk for as long as
    they were observed and then drop out, never as having joined.  Those whose join date is
    missing or before their first purchase are left out.  Shoppers are counted per number of days,
    so what has to stand in order is no longer than the period.
    """
    end = F.lit(as_of).cast("date")
    shoppers = purchases.where(F.col("customer_id").isNotNull() & (F.col("order_date") <= end)).groupBy("customer_id").agg(F.min("order_date").alias("first_day"))
    joined = current_members(members).select("customer_id", "join_date", F.lit(True).alias("member"))
    both = shoppers.join(joined, "customer_id", "left").where("member IS NULL OR join_date >= first_day")
    joins = F.coalesce(F.col("join_date") <= end, F.lit(False))
    days = F.datediff(F.when(joins, F.col("join_date")).otherwise(end), "first_day").alias("days_since_first")
    counts = both.groupBy(days).agg(F.count(F.lit(1)).alias("leaving"), F.count(F.when(joins, 1)).alias("joined"))
    later = Window.orderBy(F.desc("days_since_first")).rowsBetween(Window.unboundedPreceding, 0)
    steps = counts.withColumn("at_risk", F.sum("leaving").over(later)).where("joined > 0")
    earlier = Window.orderBy("days_since_first").rowsBetween(Window.unboundedPreceding, 0)
    share = F.product(1 - F.col("joined") / F.col("at_risk")).over(earlier)
    return steps.select("days_since_first", "at_risk", "joined", share.alias("share_not_joined"))
