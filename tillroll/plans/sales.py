"""Sales analyses over purchases and the menu.

A purchase row is one unit sold.  Pairing a purchase with the menu is an inner equi-join on
product_id: unlisted or NULL products drop out, and a product_id listed on k menu rows
counts k times.  Text is compared exactly (case, blanks, Unicode as stored) and a NULL key
is one group of its own.

The menu is a dimension; Catalyst broadcasts it when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a shuffle join otherwise.
Every per-customer aggregate is partially aggregated before its shuffle, so a shopper
holding a large share of the rows costs one row per task, not one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import month_start
from tillroll.operators import keep_top

BONUS_PRODUCTS = ("sushi",)
# Day number that sorts an undated purchase before every real date.
UNDATED_DAY = -(2**31)
BASE_RATE = 10
BONUS_RATE = 20


def folded(purchases: DataFrame) -> DataFrame:
    """Purchases with identical customer, day and product as one row with their number in ``units``.

    Every analysis that pairs purchases with the menu takes such rows as well, with the same result.
    """
    return purchases.groupBy("customer_id", "order_date", "product_id").agg(F.sum(units_of(purchases)).alias("units"))


def units_of(purchases: DataFrame) -> Column:
    """How many units a row stands for: one, unless it is folded."""
    return F.col("units") if "units" in purchases.columns else F.lit(1)


def paired(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Each purchase paired with every menu row of its product_id (customer, date, product, units, name, price)."""
    items = menu.select("product_id", "product_name", "price")
    rows = purchases.select("customer_id", "order_date", "product_id", units_of(purchases).alias("units"))
    return rows.join(items, "product_id", "inner")


def _named_units() -> Column:
    """Units with an item name; 0 when none has one."""
    return F.coalesce(F.sum(F.when(F.col("product_name").isNotNull(), F.col("units"))), F.lit(0))


def item_rate(bonus_products: Sequence[str], base_rate: int, bonus_rate: int):
    """Points per currency unit for a product name: the bonus rate for bonus names, else the base rate."""
    return F.when(F.col("product_name").isin(*bonus_products), F.lit(bonus_rate)).otherwise(F.lit(base_rate))


def customer_total_spend(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Sum of menu price over each customer's paired purchases; NULL when every price is NULL."""
    return paired(purchases, menu).groupBy("customer_id").agg(F.sum(F.col("price") * F.col("units")).alias("amount_spent"))


def customer_visit_days(purchases: DataFrame) -> DataFrame:
    """Distinct non-NULL order dates per customer, from purchases alone (unlisted products count)."""
    return purchases.groupBy("customer_id").agg(F.count_distinct("order_date").alias("days_visited"))


def customer_first_items(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Distinct item names bought on each customer's earliest day; an undated row counts as earliest.

    The first day of each (customer, name) is aggregated first, so the ranking window sees at
    most one row per name of a customer.  Days are compared as day numbers with an undated
    row mapped below every date, which keeps the aggregate a hash aggregate.
    """
    day = F.coalesce(F.unix_date("order_date"), F.lit(UNDATED_DAY))
    first = paired(purchases, menu).groupBy("customer_id", "product_name").agg(F.min(day).alias("first_day"))
    return keep_top(first, ["customer_id"], [F.col("first_day")]).select("customer_id", "product_name")


def item_counts(purchases: DataFrame, menu: DataFrame, count_col=None) -> DataFrame:
    count_col = _named_units() if count_col is None else count_col
    return paired(purchases, menu).groupBy("customer_id", "product_name").agg(count_col.alias("purchase_count"))


def top_selling_item(purchases: DataFrame, menu: DataFrame, n: int = 1) -> DataFrame:
    """The n most bought item names with their counts; ties by name ascending, NULL last."""
    counts = paired(purchases, menu).groupBy("product_name").agg(_named_units().alias("purchase_count"))
    return counts.orderBy(F.desc("purchase_count"), F.asc_nulls_last("product_name")).limit(n)


def customer_item_counts(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Units per customer and item name, most bought first; the NULL-name group counts 0."""
    return item_counts(purchases, menu).orderBy(
        F.desc("purchase_count"), F.asc("customer_id"), F.asc("product_name")
    )


def customer_favorite_items(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's most bought item names, every tie kept, with rank 1."""
    counts = item_counts(purchases, menu, F.sum("units"))
    return keep_top(counts, ["customer_id"], [F.desc("purchase_count")], rank_col="purchase_rank").select(
        "customer_id", "product_name", "purchase_count", "purchase_rank"
    )


def product_daily_sales(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Units and revenue per day and item name; an undated row forms its own day."""
    return paired(purchases, menu).groupBy("order_date", "product_name").agg(
        F.sum("units").alias("units"), F.sum(F.col("price") * F.col("units")).alias("revenue")
    )


def monthly_product_ranking(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Rank of each item name by units within each calendar month (ties share a rank)."""
    rows = paired(purchases, menu).where(F.col("order_date").isNotNull() & F.col("product_name").isNotNull())
    units = rows.groupBy(month_start("order_date").alias("month_start"), "product_name").agg(F.sum("units").alias("units"))
    rank = F.rank().over(Window.partitionBy("month_start").orderBy(F.desc("units")))
    return units.select("month_start", "product_name", "units", rank.alias("units_rank"))


def customer_monthly_spend(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Spend per customer and month, with the running total over the customer's months."""
    rows = paired(purchases, menu).where(F.col("order_date").isNotNull())
    monthly = rows.groupBy("customer_id", month_start("order_date").alias("month_start")).agg(
        F.coalesce(F.sum(F.col("price") * F.col("units")), F.lit(0)).alias("spend")
    )
    upto = Window.partitionBy("customer_id").orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("running_spend", F.sum("spend").over(upto))


def priced_purchases(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Purchases with ``price_total``: the summed price of every menu row of their product_id.

    The menu is folded to one row per product_id first, so the left join keeps one row per
    purchase; ``price_total`` is NULL for unlisted products or when every price is NULL.
    """
    by_id = menu.groupBy("product_id").agg(F.sum("price").alias("price_total"))
    return purchases.join(by_id, "product_id", "left")


def customer_rfm(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Recency, frequency and money per customer in one pass over purchases."""
    rows = priced_purchases(purchases.where(F.col("customer_id").isNotNull()), menu)
    return rows.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_date").alias("visit_days"),
        F.count(F.lit(1)).alias("units"),
        F.sum("price_total").alias("amount_spent"),
    )


def unknown_product_purchases(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Purchases of product ids that no menu row lists, summarised per product id."""
    listed = menu.select("product_id").distinct()
    unlisted = purchases.where(F.col("product_id").isNotNull()).join(listed, "product_id", "left_anti")
    return unlisted.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("purchase_rows"),
        F.count_distinct("customer_id").alias("customers"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def menu_key_conflicts(menu: DataFrame) -> DataFrame:
    """Product ids listed on several menu rows, how those rows differ, and the latest price."""
    return (
        menu.groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("price").alias("distinct_prices"),
            F.count_distinct("product_name").alias("distinct_names"),
            F.max_by("price", "updated_at").alias("latest_price"),
        )
        .where(F.col("row_count") >= 2)
    )


def points_by_item(
    purchases: DataFrame,
    menu: DataFrame,
    bonus_products: Sequence[str] = BONUS_PRODUCTS,
    base_rate: int = BASE_RATE,
    bonus_rate: int = BONUS_RATE,
) -> DataFrame:
    """Points per customer and item name: summed price times the item's rate."""
    groups = paired(purchases, menu).groupBy("customer_id", "product_name").agg(F.sum(F.col("price") * F.col("units")).alias("spend"))
    points = F.col("spend") * item_rate(bonus_products, base_rate, bonus_rate)
    return groups.select("customer_id", "product_name", points.alias("points"))


def customer_points(
    purchases: DataFrame,
    menu: DataFrame,
    bonus_products: Sequence[str] = BONUS_PRODUCTS,
    base_rate: int = BASE_RATE,
    bonus_rate: int = BONUS_RATE,
) -> DataFrame:
    """Points per customer, members or not: the item points summed."""
    items = points_by_item(purchases, menu, bonus_products, base_rate, bonus_rate)
    return items.groupBy("customer_id").agg(F.sum("points").alias("total_points"))


def points_by_month(
    purchases: DataFrame,
    menu: DataFrame,
    bonus_products: Sequence[str] = BONUS_PRODUCTS,
    base_rate: int = BASE_RATE,
    bonus_rate: int = BONUS_RATE,
) -> DataFrame:
    """Points each customer earned per calendar month."""
    rows = paired(purchases, menu).where(F.col("order_date").isNotNull())
    earned = F.col("price") * F.col("units") * item_rate(bonus_products, base_rate, bonus_rate)
    return rows.groupBy("customer_id", month_start("order_date").alias("month_start")).agg(
        F.sum(earned).alias("points")
    )
