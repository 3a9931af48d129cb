"""Which earned loyalty points each redemption uses up, and which lapse unused.

A member's points lie on a line in the order they were earned.  Each earning day is a stretch of
it, a lot; redemptions use the line up from the left.  On any day the stretch that can be spent
ends at the points earned so far and begins where the points lapsed so far end, or where the last
redemption stopped, if that is further on.  A redemption thus is a stretch too, and the lots that
it uses are those that its stretch overlaps.

Members are worked out day by day: all redemptions of a day meet the same lots, so a member has
no more rows than days, however often they buy or redeem.  Single redemptions are only then cut
out of their day's stretch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VALID_MONTHS = 12
AS_OF = "2023-12-31"
MEMBER = "customer_id"


def _running(amount: str, by: list[str], order: str) -> Column:
    """The sum of ``amount`` up to and including each row."""
    return F.sum(amount).over(Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, 0))


def earned_lots(earnings: DataFrame, valid_months: int = VALID_MONTHS) -> DataFrame:
    """(customer_id, earned_on, points, lapses_on, start): each member's earning days as stretches of their line.

    ``earnings`` has (customer_id, earned_on, points), any number of rows a day.  Points can be
    spent until the day before ``lapses_on``.  Days with 0 or fewer points are left out.
    """
    lots = earnings.groupBy(MEMBER, "earned_on").agg(F.sum("points").alias("points")).where("points > 0")
    lots = lots.withColumn("lapses_on", F.add_months("earned_on", valid_months))
    return lots.withColumn("start", _running("points", [MEMBER], "earned_on") - F.col("points"))


def _spent_days(lots: DataFrame, redemptions: DataFrame) -> DataFrame:
    """(customer_id, redeemed_on, start, end): the stretch of points that each day's redemptions use."""
    none = F.lit(0).cast("bigint")
    events = [
        lots.select(MEMBER, F.col("earned_on").alias("day"), F.col("points").alias("earned"), none.alias("lapsed"), none.alias("asked")),
        lots.select(MEMBER, F.col("lapses_on").alias("day"), none.alias("earned"), F.col("points").alias("lapsed"), none.alias("asked")),
        redemptions.select(MEMBER, F.col("redeemed_on").alias("day"), none.alias("earned"), none.alias("lapsed"), F.col("points").alias("asked")),
    ]
    days = events[0].unionByName(events[1]).unionByName(events[2]).groupBy(MEMBER, "day").agg(*(F.sum(c).alias(c) for c in ("earned", "lapsed", "asked")))
    days = days.select(MEMBER, "day", "asked", *(_running(c, [MEMBER], "day").alias(c) for c in ("earned", "lapsed"))).where("asked > 0")

    # Where a day starts depends on where the day before stopped, so the days are taken one by one.
    def next_day(done: Column, day: Column) -> Column:
        start = F.greatest(done["reached"], day["lapsed"])
        end = F.least(start + day["asked"], day["earned"])
        stretch = F.struct(day["day"].alias("redeemed_on"), start.alias("start"), end.alias("end"))
        return F.struct(end.alias("reached"), F.concat(done["days"], F.array(stretch)).alias("days"))

    begin = F.struct(none.alias("reached"), F.array().cast("array<struct<redeemed_on: date, start: bigint, end: bigint>>").alias("days"))
    in_order = F.sort_array(F.collect_list(F.struct("day", "asked", "earned", "lapsed")))
    members = days.groupBy(MEMBER).agg(in_order.alias("days"))
    return members.select(MEMBER, F.inline(F.aggregate("days", begin, next_day)["days"]))


def _pieces(lots: DataFrame, spent: DataFrame) -> DataFrame:
    """(customer_id, redeemed_on, earned_on, from, to): the parts of lots that each day uses.

    The starts of lots and both ends of the days' stretches cut the line; every part between two
    cuts belongs to the lot and the day that began last.
    """
    day = lambda c: F.struct(c.alias("redeemed_on"))
    nothing = F.lit(None)
    cuts = lots.select(MEMBER, F.col("start").alias("from"), F.lit(0).alias("kind"), "earned_on", nothing.cast("struct<redeemed_on: date>").alias("using"))
    used = spent.where("end > start")
    undated = F.lit(None).cast("date")
    cuts = cuts.unionByName(used.select(MEMBER, F.col("end").alias("from"), F.lit(1).alias("kind"), undated.alias("earned_on"), day(undated).alias("using")))
    cuts = cuts.unionByName(used.select(MEMBER, F.col("start").alias("from"), F.lit(2).alias("kind"), undated.alias("earned_on"), day(F.col("redeemed_on")).alias("using")))
    line = Window.partitionBy(MEMBER).orderBy("from", "kind")
    parts = cuts.select(
        MEMBER,
        F.last("using", ignorenulls=True).over(line.rowsBetween(Window.unboundedPreceding, 0))["redeemed_on"].alias("redeemed_on"),
        F.last("earned_on", ignorenulls=True).over(line.rowsBetween(Window.unboundedPreceding, 0)).alias("earned_on"),
        "from",
        F.lead("from").over(line).alias("to"),
    )
    return parts.where("redeemed_on IS NOT NULL AND to > from")


def points_expiry(lots: DataFrame, redemptions: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """What became of every point earned and every point redeemed, oldest points first.

    ``lots`` come from ``earned_lots`` and are read several times, so store them first;
    ``redemptions`` are those that count (see ``split_redemptions``), those of 0 or fewer points
    left out.  Rows have one of the states ``redeemed`` (a lot and a redemption that uses it),
    ``uncovered`` (the part of a redemption for which there were no points), ``expired`` and
    ``open`` (what is left of a lot, lapsed by ``as_of`` or not).
    """
    redemptions = redemptions.where("points > 0").select("redemption_id", MEMBER, "redeemed_on", "points")
    spent = _spent_days(lots, redemptions)
    pieces = _pieces(lots, spent)

    # A busy day's redemptions are numbered among themselves only, and meet one row of that day's pieces.
    per_day = pieces.groupBy(MEMBER, "redeemed_on").agg(F.collect_list(F.struct("earned_on", "from", "to")).alias("pieces"))
    days = spent.join(per_day, [MEMBER, "redeemed_on"], "left")
    placed = redemptions.withColumn("before", _running("points", [MEMBER, "redeemed_on"], "redemption_id") - F.col("points"))
    placed = placed.join(days, [MEMBER, "redeemed_on"]).withColumn("first", F.col("start") + F.col("before"))
    placed = placed.withColumn("last", F.least(F.col("first") + F.col("points"), F.greatest("end", "first")))
    own = F.transform("pieces", lambda p: F.struct(p["earned_on"].alias("earned_on"), (F.least(p["to"], "last") - F.greatest(p["from"], "first")).alias("points")))
    uses = F.filter(own, lambda p: p["points"] > 0)
    missing = F.col("points") - (F.col("last") - F.col("first"))
    gap = F.when(missing > 0, F.array(F.struct(F.lit(None).cast("date").alias("earned_on"), missing.alias("points"))))
    empty = F.array().cast("array<struct<earned_on: date, points: bigint>>")
    parts = placed.select(MEMBER, "redemption_id", F.inline(F.concat(F.coalesce(uses, empty), F.coalesce(gap, empty))))
    state = F.when(F.col("earned_on").isNull(), "uncovered").otherwise("redeemed")
    redeemed = parts.select(MEMBER, "earned_on", "redemption_id", state.alias("state"), "points")

    used = pieces.groupBy(MEMBER, "earned_on").agg(F.sum(F.col("to") - F.col("from")).alias("used"))
    rest = lots.join(used, [MEMBER, "earned_on"], "left").withColumn("rest", F.col("points") - F.coalesce("used", F.lit(0)))
    state = F.when(F.col("lapses_on") <= F.lit(as_of).cast("date"), "expired").otherwise("open")
    left = rest.where("rest > 0").select(MEMBER, "earned_on", F.lit(None).cast("bigint").alias("redemption_id"), state.alias("state"), F.col("rest").alias("points"))
    return redeemed.unionByName(left)
