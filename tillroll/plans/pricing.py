"""Purchases at the price in force on their day, and the loyalty points that follow from it.

A product has one price a day (see ``menu_price_history``), so a purchase finds at most one
listing, however often the menu lists its product.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import month_start
from tillroll.operators import latest_per_key, spread_months
from tillroll.plans.history import menu_price_history
from tillroll.plans.loyalty import PROMO_DAYS, purchase_units
from tillroll.plans.sales import BASE_RATE, BONUS_PRODUCTS, BONUS_RATE, item_rate


def priced_purchases(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Every row of ``purchases`` with product_name and price as listed on its day, NULL when not listed."""
    listings = menu_price_history(menu).withColumnRenamed("product_id", "_product")
    in_force = (
        (F.col("product_id") == F.col("_product"))
        & (F.col("order_date") >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col("order_date") <= F.col("valid_to")))
    )
    return purchases.join(listings, in_force, "left").select(*purchases.columns, "product_name", "price")


def split_redemptions(redemptions: DataFrame, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(redemptions that count, those set aside with ``reject_reason``).

    Only the latest version of a redemption is looked at.  It needs a member, a day and points.
    """
    latest = latest_per_key(redemptions, ["redemption_id"], "received_at")
    known = members.select(F.col("customer_id").alias("_member")).distinct()
    reason = (
        F.when(F.col("_member").isNull(), "member").when(F.col("redeemed_on").isNull(), "redeemed_on").when(F.col("points").isNull(), "points")
    )
    tagged = latest.join(known, F.col("customer_id") == F.col("_member"), "left").select(*latest.columns, reason.alias("reject_reason"))
    return tagged.where("reject_reason IS NULL").drop("reject_reason"), tagged.where("reject_reason IS NOT NULL")


def member_earnings(
    purchases: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    bonus_products: Sequence[str] = BONUS_PRODUCTS,
    promo_days: int = PROMO_DAYS,
    base_rate: int = BASE_RATE,
    bonus_rate: int = BONUS_RATE,
) -> DataFrame:
    """(customer_id, earned_on, points): what members' purchases earn, repeats folded.

    Purchases earn the base rate, bonus products and the first ``promo_days`` days of membership
    the bonus rate.
    """
    joined = latest_per_key(members.select("customer_id", "join_date", "updated_at"), ["customer_id"], "updated_at")
    priced = priced_purchases(purchase_units(purchases), menu).where("price IS NOT NULL")
    since = F.datediff("order_date", "join_date")
    rate = F.when(since.between(0, promo_days - 1), bonus_rate).otherwise(item_rate(bonus_products, base_rate, bonus_rate))
    points = (F.col("units") * F.col("price") * rate).alias("points")
    return priced.join(joined, "customer_id").select("customer_id", F.col("order_date").alias("earned_on"), points)


def member_points_ledger(earnings: DataFrame, redemptions: DataFrame) -> DataFrame:
    """Points earned, redeemed and still owed per member and month, idle months included.

    ``earnings`` come from ``member_earnings``, ``redemptions`` are those that count (see
    ``split_redemptions``).
    """
    nothing = F.lit(0).cast("bigint")
    earned = earnings.select("customer_id", month_start("earned_on").alias("month_start"), F.col("points").alias("earned"), nothing.alias("redeemed"))
    redeemed = redemptions.select("customer_id", month_start("redeemed_on").alias("month_start"), nothing.alias("earned"), F.col("points").alias("redeemed"))
    monthly = earned.unionByName(redeemed).groupBy("customer_id", "month_start").agg(F.sum("earned").alias("earned"), F.sum("redeemed").alias("redeemed"))
    upto = Window.partitionBy("customer_id").orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    balances = monthly.withColumn("balance", F.sum(F.col("earned") - F.col("redeemed")).over(upto))
    months = spread_months(balances, ["customer_id"], "month_start")
    active = lambda c: F.when(F.col("_pos") == 0, F.col(c)).otherwise(nothing).alias(c)
    return months.select("customer_id", "month_start", active("earned"), active("redeemed"), "balance")
