"""Loyalty analyses: purchases before and after the membership join date, and points.

Members join purchases on customer_id by exact text; every member row of a customer pairs
with each of their purchases, so repeated member rows multiply purchases, as do repeated
menu rows.

Purchases are first folded to one row per (customer, day, product) with a ``units``
count.  That partial aggregation happens before any shuffle, so the member join and the
per-customer windows see at most days x products rows of even the busiest shopper.
Results that list purchases one row per unit are expanded back at the end, after the folded
rows are hash-spread on (customer, day, product), so no single task emits one shopper's
whole history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators import keep_top, latest_per_key, weighted_rank
from tillroll.plans.sales import BASE_RATE, BONUS_PRODUCTS, BONUS_RATE, folded, item_rate

BASE_PRODUCTS = ("ramen", "curry")
PROMO_CUTOFF = "2021-01-31"
PROMO_DAYS = 7
# Units expanded per task-sized piece when folded rows are turned back into one row per unit.
EXPAND_CHUNK = 10_000


def purchase_units(purchases: DataFrame) -> DataFrame:
    """Purchases of known customers and products folded to (customer_id, order_date, product_id, units)."""
    return folded(purchases.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()))


def member_purchase_units(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Folded purchases paired with every member row and every menu row of their keys."""
    joined = purchase_units(purchases).join(members.select("customer_id", "join_date"), "customer_id", "inner")
    return joined.join(menu.select("product_id", "product_name", "price"), "product_id", "inner")


def _member_units(purchases: DataFrame, menu: DataFrame, members: DataFrame, units: DataFrame | None) -> DataFrame:
    """The folded member purchases: ``units`` when the caller already has them, else computed."""
    return units if units is not None else member_purchase_units(purchases, menu, members)


def expand_units(df: DataFrame) -> DataFrame:
    """One row per unit again: a folded row with units = n becomes n identical rows.

    Large counts are cut into chunks of ``EXPAND_CHUNK`` units first, and the chunks are
    spread by (customer, day, product, chunk) before they are exploded, so neither a busy
    shopper nor a single heavily bought item on one day is expanded by one task or held as
    one huge array.
    """
    last_chunk = F.floor((F.col("units") - 1) / EXPAND_CHUNK).cast("int")
    chunks = df.withColumn("_chunk", F.explode(F.sequence(F.lit(0), last_chunk)))
    sized = chunks.withColumn("_n", F.least(F.lit(EXPAND_CHUNK), F.col("units") - F.col("_chunk") * EXPAND_CHUNK).cast("int"))
    spread = sized.repartition("customer_id", "order_date", "product_id", "_chunk")
    unit = F.explode(F.sequence(F.lit(1), F.col("_n")))
    return spread.withColumn("_unit", unit).drop("_unit", "_n", "_chunk", "units")


def member_purchases_ranked(
    purchases: DataFrame, menu: DataFrame, members: DataFrame, units: DataFrame | None = None
) -> DataFrame:
    """Members' purchases on or after joining, ranked by day, earliest first (same day, same rank)."""
    kept = _member_units(purchases, menu, members, units).where(F.col("order_date") >= F.col("join_date"))
    ranked = weighted_rank(kept, ["customer_id"], "order_date", "purchase_rank", weight="units")
    return expand_units(ranked).select("customer_id", "order_date", "product_name", "purchase_rank")


def pre_member_purchases_ranked(
    purchases: DataFrame, menu: DataFrame, members: DataFrame, units: DataFrame | None = None
) -> DataFrame:
    """Members' purchases before joining, ranked by day, latest first."""
    kept = _member_units(purchases, menu, members, units).where(F.col("order_date") < F.col("join_date"))
    ranked = weighted_rank(kept, ["customer_id"], "order_date", "purchase_rank", weight="units", descending=True)
    return expand_units(ranked).select("customer_id", "order_date", "product_name", "purchase_rank")


def _rows_on_extreme_day(kept: DataFrame, latest: bool) -> DataFrame:
    order = F.desc("order_date") if latest else F.asc("order_date")
    on_day = keep_top(kept, ["customer_id"], [order])
    return expand_units(on_day).select("customer_id", "order_date", "product_name")


def first_purchase_as_member(
    purchases: DataFrame, menu: DataFrame, members: DataFrame, units: DataFrame | None = None
) -> DataFrame:
    """Every purchase on each member's first purchase day on or after joining, repeats kept."""
    kept = _member_units(purchases, menu, members, units).where(F.col("order_date") >= F.col("join_date"))
    return _rows_on_extreme_day(kept, latest=False)


def last_purchase_before_membership(
    purchases: DataFrame, menu: DataFrame, members: DataFrame, units: DataFrame | None = None
) -> DataFrame:
    """Every purchase on each member's last purchase day before joining, repeats kept."""
    kept = _member_units(purchases, menu, members, units).where(F.col("order_date") < F.col("join_date"))
    return _rows_on_extreme_day(kept, latest=True)


def pre_member_spend(
    purchases: DataFrame, menu: DataFrame, members: DataFrame, units: DataFrame | None = None
) -> DataFrame:
    """Distinct product ids and total spend of each member before joining."""
    kept = _member_units(purchases, menu, members, units).where(F.col("order_date") < F.col("join_date"))
    return kept.groupBy("customer_id").agg(
        F.count_distinct("product_id").alias("unique_items"),
        F.sum(F.col("price") * F.col("units")).alias("amount_spent"),
    )


def member_promo_points_detail(
    purchases: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    bonus_products: Sequence[str] = BONUS_PRODUCTS,
    base_products: Sequence[str] = BASE_PRODUCTS,
    before: str = PROMO_CUTOFF,
    base_rate: int = BASE_RATE,
    bonus_rate: int = BONUS_RATE,
    member_rate: int = BONUS_RATE,
    units: DataFrame | None = None,
) -> DataFrame:
    """Members' points per item and day before ``before`` (exclusive).

    Before joining, bonus items earn ``bonus_rate`` and base items ``base_rate``; other items
    earn NULL.  From the join date every item earns ``member_rate``.  A NULL join date gives
    NULL points.  NULLs are kept, never replaced by 0.
    """
    rows = _member_units(purchases, menu, members, units).where(F.col("order_date") < F.lit(before).cast("date"))
    groups = rows.groupBy("customer_id", "product_name", "order_date", "join_date").agg(
        F.sum(F.col("price") * F.col("units")).alias("spend")
    )
    pre = F.col("order_date") < F.col("join_date")
    name = F.col("product_name")
    points = (
        F.when(name.isin(*bonus_products) & pre, F.col("spend") * bonus_rate)
        .when(name.isin(*base_products) & pre, F.col("spend") * base_rate)
        .when(F.col("order_date") >= F.col("join_date"), F.col("spend") * member_rate)
    )
    return groups.select("customer_id", "product_name", "order_date", "join_date", points.alias("points"))


def member_promo_points(
    purchases: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    bonus_products: Sequence[str] = BONUS_PRODUCTS,
    base_products: Sequence[str] = BASE_PRODUCTS,
    before: str = PROMO_CUTOFF,
    base_rate: int = BASE_RATE,
    bonus_rate: int = BONUS_RATE,
    member_rate: int = BONUS_RATE,
    units: DataFrame | None = None,
) -> DataFrame:
    """The detail points summed per member; NULL when every part is NULL."""
    detail = member_promo_points_detail(
        purchases, menu, members, bonus_products, base_products, before, base_rate, bonus_rate, member_rate, units
    )
    return detail.groupBy("customer_id").agg(F.sum("points").alias("total_points"))


def first_week_promo_points(
    purchases: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    bonus_products: Sequence[str] = BONUS_PRODUCTS,
    promo_days: int = PROMO_DAYS,
    through: str = PROMO_CUTOFF,
    base_rate: int = BASE_RATE,
    bonus_rate: int = BONUS_RATE,
    units: DataFrame | None = None,
) -> DataFrame:
    """Members' points through ``through`` (inclusive): double for bonus items or within the
    first ``promo_days`` days of membership (never both), single otherwise."""
    rows = _member_units(purchases, menu, members, units).where(F.col("order_date") <= F.lit(through).cast("date"))
    in_promo = F.datediff("order_date", "join_date").between(0, promo_days - 1)
    doubled = F.col("product_name").isin(*bonus_products) | in_promo
    rate = F.when(doubled, F.lit(bonus_rate)).otherwise(F.lit(base_rate))
    return rows.groupBy("customer_id").agg(
        F.sum(F.col("price") * F.col("units") * rate).alias("total_points")
    )


def current_members(members: DataFrame) -> DataFrame:
    """Each customer's latest membership row (greatest updated_at)."""
    return latest_per_key(members, ["customer_id"], "updated_at")


def membership_spend_split(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """For each current member with a join date: spend and visit days before joining and from joining on."""
    current = current_members(members).where(F.col("join_date").isNotNull()).select("customer_id", "join_date")
    by_id = menu.groupBy("product_id").agg(F.sum("price").alias("price_total"))
    dated = purchases.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    daily = (
        dated.join(by_id, "product_id", "left")
        .groupBy("customer_id", "order_date")
        .agg(F.sum("price_total").alias("spend"))
    )
    joined = daily.join(current, "customer_id", "inner")
    pre = F.col("order_date") < F.col("join_date")
    sides = joined.groupBy("customer_id").agg(
        F.sum(F.when(pre, F.col("spend"))).alias("spend_before"),
        F.sum(F.when(~pre, F.col("spend"))).alias("spend_after"),
        F.count(F.when(pre, F.lit(1))).alias("days_before"),
        F.count(F.when(~pre, F.lit(1))).alias("days_after"),
    )
    out = current.join(sides, "customer_id", "left")
    return out.select(
        "customer_id",
        "join_date",
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("spend_before", "spend_after", "days_before", "days_after")],
    )


def member_days_to_first_purchase(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Days from each current member's join date to their first purchase on or after it."""
    current = current_members(members).where(F.col("join_date").isNotNull()).select("customer_id", "join_date")
    days = purchases.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()).select(
        "customer_id", "order_date"
    ).distinct()
    after = days.join(current, "customer_id", "inner").where(F.col("order_date") >= F.col("join_date"))
    first = after.groupBy("customer_id").agg(F.min("order_date").alias("first_member_date"))
    out = current.join(first, "customer_id", "left")
    return out.select(
        "customer_id",
        "join_date",
        "first_member_date",
        F.datediff("first_member_date", "join_date").cast("int").alias("days_to_first"),
    )


def members_without_purchases(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Member customer ids that never appear, exactly, in purchases."""
    buyers = purchases.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return members.select("customer_id").distinct().join(buyers, "customer_id", "left_anti")


def _flagged_units(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Folded paired purchases with ``member`` = 'Y' from the current membership's join date on, else 'N'."""
    folded = (
        purchases.where(F.col("product_id").isNotNull())
        .groupBy("customer_id", "order_date", "product_id")
        .agg(F.count(F.lit(1)).alias("units"))
    )
    current = current_members(members).select("customer_id", "join_date")
    flagged = folded.join(current, "customer_id", "left").join(
        menu.select("product_id", "product_name", "price"), "product_id", "inner"
    )
    is_member = F.col("join_date").isNotNull() & (F.col("order_date") >= F.col("join_date"))
    return flagged.withColumn("member", F.when(is_member, F.lit("Y")).otherwise(F.lit("N")))


def purchases_with_membership(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Every purchase paired with the menu, with its item, price and whether the customer was a
    member on that day (current membership, from the join date on)."""
    flagged = _flagged_units(purchases, menu, members)
    return expand_units(flagged).select("customer_id", "order_date", "product_name", "price", "member")


def member_purchase_ranking(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """``purchases_with_membership`` plus ``ranking``: the rank of each member purchase among the
    customer's member purchases by day (ties share a rank); NULL for non-member purchases."""
    flagged = _flagged_units(purchases, menu, members)
    ranked = weighted_rank(flagged, ["customer_id", "member"], "order_date", "_rank", weight="units")
    ranked = ranked.withColumn("ranking", F.when(F.col("member") == "Y", F.col("_rank")))
    return expand_units(ranked).select("customer_id", "order_date", "product_name", "price", "member", "ranking")


def member_retention_cohorts(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Per month of joining and months since: members, those who bought in that month, and their share.

    A shopper's last purchase day of a month tells whether any lies on or after the join date,
    so purchases are folded to a row per shopper and month before they meet the members.
    """
    joined = latest_per_key(members.select("customer_id", "join_date", "updated_at"), ["customer_id"], "updated_at")
    joined = joined.where("customer_id IS NOT NULL AND join_date IS NOT NULL").withColumn("join_month", F.trunc("join_date", "month"))
    sizes = joined.groupBy("join_month").agg(F.count(F.lit(1)).alias("members"))
    months = purchases.where("customer_id IS NOT NULL AND order_date IS NOT NULL")
    months = months.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(F.max("order_date").alias("last_day"))
    since = F.months_between("month", "join_month").cast("int").alias("months_since")
    active = months.join(joined, "customer_id").where("last_day >= join_date").groupBy("join_month", since).agg(F.count(F.lit(1)).alias("active_members"))
    return active.join(sizes, "join_month").select(
        "join_month", "months_since", "members", "active_members", (F.col("active_members") / F.col("members")).alias("retention")
    )
