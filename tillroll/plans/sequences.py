"""What customers buy first, next and after that."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.plans.demand import visits

WINDOW_DAYS = 30
# A sequence is one number, with so many bits for each of its items.
ITEM_BITS = 21
# Visits of one customer that a task goes through in one piece.
VISITS_AT_ONCE = 300


def visit_sequences(purchases: DataFrame, menu: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Sequences of three item names bought on three days within ``window_days``, with the customers who follow them.

    A customer's visits, at most one a day, are kept in one row, from which the customer's
    sequences are worked out visit by visit.  So a task holds the sequences of one customer at a
    time, no more than the menu has, and only counts leave it.  Very frequent customers are spread
    over tasks in parts; their sequences alone carry the customer's name, to be counted once.
    ``share`` relates the customers of a sequence to those who bought its first two items in order.
    """
    names = menu.where("product_name IS NOT NULL").select("product_name").distinct()
    # As many rows as the menu has names.
    numbers = names.select("product_name", F.row_number().over(Window.orderBy("product_name")).cast("long").alias("number"))
    numbered = menu.join(numbers, "product_name").select("product_id", F.col("number").alias("product_name"))
    visit = F.struct(F.unix_date("order_date").alias("day"), "items")
    shoppers = visits(purchases, numbered).groupBy("customer_id").agg(F.sort_array(F.collect_list(visit)).alias("visits"))
    starts = F.sequence(F.lit(0), F.size("visits") - 2, F.lit(VISITS_AT_ONCE))
    parts = shoppers.where("size(visits) > 1").select("customer_id", "visits", F.explode(starts).alias("start")).repartition("customer_id", "start")
    frequent = F.when(F.size("visits") - 1 > VISITS_AT_ONCE, F.col("customer_id")).alias("frequent")
    followed = parts.select(frequent, F.explode(_sequences(F.col("visits"), F.col("start"), window_days)).alias("sequence"))
    once = followed.groupBy("sequence", "frequent").agg(F.count(F.lit(1)).alias("found"))
    counts = once.groupBy("sequence").agg(F.sum(F.when(F.col("frequent").isNull(), F.col("found")).otherwise(1)).alias("customers"))
    item = lambda place: F.shiftright("sequence", place * ITEM_BITS).bitwiseAND((1 << ITEM_BITS) - 1)
    counts = counts.select(item(2).alias("first"), item(1).alias("next"), item(0).alias("third"), "customers")
    # As many rows as the menu has sequences.
    two = F.max(F.when(F.col("third") == 0, F.col("customers"))).over(Window.partitionBy("first", "next"))
    found = counts.withColumn("customers_two", two).where("third > 0")
    for place in ("first", "next", "third"):
        found = found.join(numbers.select(F.col("number").alias(place), F.col("product_name").alias(f"{place}_item")), place)
    share = (F.col("customers") / F.col("customers_two")).alias("share")
    return found.select("first_item", "next_item", "third_item", "customers", "customers_two", share)


def _sequences(visits: Column, start: Column, window_days: int) -> Column:
    """The distinct sequences that begin in ``VISITS_AT_ONCE`` of a customer's visits, from number ``start`` on.

    ``visits`` are in order of day.  A third item of 0 stands for the first two alone.
    """

    def following(at: Column) -> Column:
        last_day = visits[at]["day"] + window_days
        return F.filter(F.slice(visits, at + 2, F.lit(window_days)), lambda v: v["day"] <= last_day)

    def continued(coming: Column) -> Column:
        # An item counts as next on its first day only: all that follows a later one follows that too.
        before = lambda at: F.flatten(F.slice(coming, F.lit(1), at)["items"])
        after = lambda at: F.flatten(F.slice(coming, at + 2, F.lit(window_days))["items"])
        none = F.array(F.lit(0).cast("long"))
        return F.transform(
            coming, lambda v, at: F.struct(F.array_except(v["items"], before(at)).alias("next"), F.array_union(none, after(at)).alias("third"))
        )

    def joined(left: Column, right: Column) -> Column:
        return F.flatten(F.transform(left, lambda a: F.transform(right, lambda b: F.shiftleft(a, ITEM_BITS) + b)))

    def from_visit(at: Column) -> Column:
        # The array of one element gives the coming visits a name, so that they are looked up once.
        pairs = F.flatten(F.transform(F.array(following(at)), continued))
        return F.flatten(F.transform(pairs, lambda p: joined(joined(visits[at]["items"], p["next"]), p["third"])))

    starts = F.sequence(start, F.least(start + VISITS_AT_ONCE, F.size(visits) - 1) - 1)
    return F.aggregate(starts, F.array().cast("array<bigint>"), lambda found, at: F.array_union(found, from_visit(at)))
