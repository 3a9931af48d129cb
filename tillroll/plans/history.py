"""How the menu and the accounts' regions changed over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import month_start, utc_date
from tillroll.operators import month_sequence


def menu_price_history(menu: DataFrame) -> DataFrame:
    """Each product's listings as periods of days: valid_from, valid_to (NULL for the latest), name and price.

    A listing takes effect on the day after its UTC date; of several on one date the last counts.
    """
    listing = F.struct("updated_at", "product_name", "price")
    daily = menu.groupBy("product_id", F.date_add(utc_date("updated_at"), 1).alias("valid_from")).agg(F.max(listing).alias("listing"))
    following = F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("valid_from"))
    return daily.select(
        "product_id", "valid_from", F.date_sub(following, 1).alias("valid_to"), "listing.product_name", "listing.price"
    )


def account_region_moves(customer_nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Accounts whose serving region at a month's end differs from that a month earlier, with both regions.

    Among several allocations serving a month end, the latest started counts, then the smallest
    region.  A current allocation is followed one month past the account's last dated event;
    nothing can change after that.
    """
    dated = customer_nodes.where("start_date IS NOT NULL AND (end_date IS NULL OR end_date >= start_date)")
    dated = dated.select("customer_id", "region_id", "start_date", "end_date").distinct()
    last_event = F.max(F.greatest("start_date", "end_date")).over(Window.partitionBy("customer_id"))
    until = F.coalesce("end_date", F.add_months(last_event, 1))
    months = dated.withColumn("until", until).withColumn(
        "month_start", F.explode(month_sequence(month_start("start_date"), month_start("until")))
    )
    month_end = F.last_day("month_start")
    serving = (
        months.where((F.col("start_date") <= month_end) & (F.col("end_date").isNull() | (F.col("end_date") >= month_end)))
        .groupBy("customer_id", "month_start")
        .agg(F.max_by("region_id", F.struct("start_date", -F.col("region_id"))).alias("to_region_id"))
    )
    by_month = Window.partitionBy("customer_id").orderBy("month_start")
    moves = serving.select(
        "*", F.lag("to_region_id").over(by_month).alias("from_region_id"), F.lag("month_start").over(by_month).alias("before")
    ).where((F.col("before") == F.add_months("month_start", -1)) & (F.col("from_region_id") != F.col("to_region_id")))
    named = lambda side: regions.select(F.col("region_id").alias(f"{side}_region_id"), F.col("region_name").alias(f"{side}_region_name"))
    return (
        moves.join(named("from"), "from_region_id", "left")
        .join(named("to"), "to_region_id", "left")
        .select("customer_id", "month_start", "from_region_id", "from_region_name", "to_region_id", "to_region_name")
    )
