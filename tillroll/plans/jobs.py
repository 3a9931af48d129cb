"""Batch jobs that run several analyses and publish their results as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans import approx, balances, expiry, ledger, loyalty, pricing, sales
from tillroll.sources.tables import publish

# Analyses of purchases and the menu alone.
SALES_ANALYSES = {
    "customer_total_spend": sales.customer_total_spend,
    "customer_first_items": sales.customer_first_items,
    "top_selling_item": sales.top_selling_item,
    "customer_item_counts": sales.customer_item_counts,
    "customer_favorite_items": sales.customer_favorite_items,
    "points_by_item": sales.points_by_item,
    "customer_points": sales.customer_points,
}
# Analyses that also read the members table.
LOYALTY_ANALYSES = {
    "member_purchases_ranked": loyalty.member_purchases_ranked,
    "first_purchase_as_member": loyalty.first_purchase_as_member,
    "pre_member_purchases_ranked": loyalty.pre_member_purchases_ranked,
    "pre_member_spend": loyalty.pre_member_spend,
    "member_promo_points_detail": loyalty.member_promo_points_detail,
    "member_promo_points": loyalty.member_promo_points,
}


def restaurant_report_job(
    spark: SparkSession, purchases: DataFrame, menu: DataFrame, members: DataFrame, out_root: str
) -> DataFrame:
    """Publish every sales and loyalty analysis under its own name below ``out_root`` and return
    one row per customer of purchases (a NULL id is one customer) with their spend, visit
    days, points and promotion points, read back from the published tables."""
    # Every analysis reads the folded purchases, so the raw ones are scanned once; the loyalty
    # analyses also share their pairing with the members.
    purchases = publish(spark, sales.folded(purchases), f"{out_root}/purchase_units")
    units = publish(spark, loyalty.member_purchase_units(purchases, menu, members), f"{out_root}/member_purchase_units")
    results = {"customer_visit_days": sales.customer_visit_days(purchases)}
    results.update({name: analysis(purchases, menu) for name, analysis in SALES_ANALYSES.items()})
    results.update(
        {name: analysis(purchases, menu, members, units=units) for name, analysis in LOYALTY_ANALYSES.items()}
    )
    published = {name: publish(spark, df, f"{out_root}/{name}") for name, df in results.items()}
    summary = published["customer_visit_days"].select("customer_id")
    for name, column, alias in (
        ("customer_total_spend", "amount_spent", "amount_spent"),
        ("customer_visit_days", "days_visited", "days_visited"),
        ("customer_points", "total_points", "total_points"),
        ("member_promo_points", "total_points", "promo_points"),
    ):
        part = published[name].select(F.col("customer_id").alias("_cid"), F.col(column).alias(alias))
        summary = summary.join(part, summary["customer_id"].eqNullSafe(part["_cid"]), "left").drop("_cid")
    return publish(spark, summary, f"{out_root}/customer_summary")


def closing_balance_job(spark: SparkSession, transactions: DataFrame, out_root: str) -> DataFrame:
    """Publish month-end balances with the one-month carry and return the published rows."""
    return publish(spark, ledger.monthly_closing_balance(transactions), f"{out_root}/monthly_closing_balance")


def account_statements_job(spark: SparkSession, transactions: DataFrame, out_root: str) -> DataFrame:
    """Publish every account's monthly statements and return the published rows."""
    return publish(spark, balances.account_statements(transactions), f"{out_root}/account_statements")


def priced_purchases_job(spark: SparkSession, purchases: DataFrame, menu: DataFrame, out_root: str) -> DataFrame:
    """Publish every purchase with the name and price in force on its day and return the published rows."""
    return publish(spark, pricing.priced_purchases(purchases, menu), f"{out_root}/priced_purchases")


def member_points_job(
    spark: SparkSession, purchases: DataFrame, menu: DataFrame, members: DataFrame, redemptions: DataFrame, out_root: str
) -> DataFrame:
    """Publish the members' points balances, and beside them the redemptions set aside, and return the balances."""
    counted, rejected = pricing.split_redemptions(redemptions, members)
    publish(spark, rejected, f"{out_root}/redemptions_set_aside")
    earnings = pricing.member_earnings(purchases, menu, members)
    return publish(spark, pricing.member_points_ledger(earnings, counted), f"{out_root}/member_points_ledger")


def points_expiry_job(
    spark: SparkSession, purchases: DataFrame, menu: DataFrame, members: DataFrame, redemptions: DataFrame, out_root: str
) -> DataFrame:
    """Store the points that members earned day by day, then settle all redemptions against them."""
    counted, _ = pricing.split_redemptions(redemptions, members)
    lots = publish(spark, expiry.earned_lots(pricing.member_earnings(purchases, menu, members)), f"{out_root}/earned_lots")
    return expiry.points_expiry(lots, counted)


def active_customers_job(spark: SparkSession, transactions: DataFrame, out_root: str) -> DataFrame:
    """Store a summary of each day's customers, then count customers over ranges of days from the summaries alone."""
    daily = publish(spark, approx.customer_sketches(transactions, F.col("txn_date")), f"{out_root}/daily_customers")
    return approx.active_customers_by_range(daily)
