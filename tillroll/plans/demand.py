"""What is bought together, and how much will be bought."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FIRST_DAY = dt.date(2023, 12, 4)
HORIZON = 28
# Past weeks a forecast averages over.
WEEKS = 12


def visits(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """(customer_id, order_date, items): the distinct item names that a customer bought on a day, in order."""
    names = menu.where("product_name IS NOT NULL").select("product_id", "product_name").distinct()
    bought = purchases.where("customer_id IS NOT NULL AND order_date IS NOT NULL")
    bought = bought.select("customer_id", "order_date", "product_id").distinct().join(names, "product_id")
    return bought.groupBy("customer_id", "order_date").agg(F.sort_array(F.collect_set("product_name")).alias("items"))


def items_bought_together(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Pairs of item names bought by one customer on one day, with their lift over chance.

    Visits with the same set of items are counted first.  Pairs are made once for each such
    set, which is no larger than the menu.
    """
    # Spark adds this filter to one of the two uses below; in both, they share one scan and shuffle.
    sets = visits(purchases, menu).where(F.size("items") > 0).groupBy("items").agg(F.count(F.lit(1)).alias("baskets"))
    # An item paired with itself stands for the item alone.
    firsts = sets.select("items", "baskets", F.posexplode("items").alias("at", "item_a"))
    pairs = firsts.select("baskets", "item_a", F.explode(F.expr("slice(items, at + 1, size(items))")).alias("item_b"))
    counts = pairs.groupBy("item_a", "item_b").agg(F.sum("baskets").alias("baskets_both"))
    alone = F.when(F.col("item_a") == F.col("item_b"), F.col("baskets_both"))
    # As many rows as the menu has pairs.
    with_a = counts.withColumn("baskets_a", F.max(alone).over(Window.partitionBy("item_a")))
    with_b = with_a.withColumn("baskets_b", F.max(alone).over(Window.partitionBy("item_b")))
    together = F.col("baskets_both").cast("double") * sets.agg(F.sum("baskets")).scalar()
    return with_b.where("item_a != item_b").select(
        "item_a", "item_b", "baskets_a", "baskets_b", "baskets_both",
        (together / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).alias("lift"),
    )


def item_demand_forecast(
    purchases: DataFrame, menu: DataFrame, first_day: dt.date = FIRST_DAY, horizon: int = HORIZON, weeks: int = WEEKS
) -> DataFrame:
    """Units expected per product and day from ``first_day`` on, beside the units sold.

    The forecast is the product's average on that day of the week over the last ``weeks`` weeks
    before ``first_day``, drawn half way to its average over all days, because few units a day
    say little about single weekdays.
    """
    start = F.lit(first_day)
    daily = (
        purchases.where(F.col("order_date").between(F.date_sub(start, 7 * weeks), F.date_add(start, horizon - 1)))
        .groupBy("product_id", "order_date")
        .agg(F.count(F.lit(1)).alias("units"))
    )
    past = daily.where(F.col("order_date") < start)
    by_weekday = past.groupBy("product_id", F.dayofweek("order_date").alias("weekday")).agg((F.sum("units") / weeks).alias("on_weekday"))
    overall = past.groupBy("product_id").agg((F.sum("units") / (7 * weeks)).alias("on_any_day"))
    days = F.sequence(start, F.date_add(start, horizon - 1))
    wanted = menu.select("product_id").distinct().select("product_id", F.explode(days).alias("order_date"))
    expected = (F.coalesce("on_weekday", F.lit(0.0)) + F.coalesce("on_any_day", F.lit(0.0))) / 2
    return (
        wanted.withColumn("weekday", F.dayofweek("order_date"))
        .join(by_weekday, ["product_id", "weekday"], "left")
        .join(overall, "product_id", "left")
        .join(daily, ["product_id", "order_date"], "left")
        .select("product_id", "order_date", expected.alias("forecast"), F.coalesce("units", F.lit(0)).alias("units"))
    )
