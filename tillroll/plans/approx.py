"""Dashboard analyses with an error allowance.

Quantiles use ``percentile_approx``, a mergeable Greenwald-Khanna summary of bounded size
per group, where an exact percentile would hold a whole month of balances in one task; it
returns values that occur in the data.  Distinct customers per day or month, few and huge groups,
are counted by HyperLogLog sketches, which tasks merge.  Visit days per customer and top items
are many small groups or a handful of names, and are counted exactly (see each function).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import month_start
from tillroll.plans.ledger import monthly_closing_balance_filled
from tillroll.plans.sales import paired

# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# 2 ** 14 registers: a standard error of 0.8 %.
SKETCH_BITS = 14
ACTIVITY_RANGES = (7, 30, 90, 365)


def approx_customer_visit_days(purchases: DataFrame) -> DataFrame:
    """Distinct non-NULL visit days per customer (0 when none), counted exactly.

    A HyperLogLog++ sketch is a dense array of several kilobytes per group and task, far
    larger than the few hundred (customer, day) pairs of a typical customer, and it can
    merge two days of a small customer into one register.  The two-phase distinct
    aggregation (deduplicate pairs in each task, shuffle the pairs, count) therefore moves
    less data here and has no error; sketches pay off for few, huge groups, as in
    ``customer_sketches``.
    """
    return purchases.groupBy("customer_id").agg(F.count_distinct("order_date").alias("days_visited_est"))


def customer_sketches(transactions: DataFrame, period: Column) -> DataFrame:
    """(period, customers): a mergeable summary of the distinct customers of each period, at most 16 kB."""
    return transactions.where(period.isNotNull()).groupBy(period.alias("period")).agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"))


def approx_monthly_active_customers(transactions: DataFrame, exact_up_to: int = 100) -> DataFrame:
    """Distinct customers per calendar month with a dated row, estimated within 5 %.

    Tasks exchange a summary for each month instead of its customers.  Months of about
    ``exact_up_to`` customers or fewer are counted exactly, in a second look at those months.
    """
    month = month_start("txn_date")
    estimates = customer_sketches(transactions, month).select("period", F.hll_sketch_estimate("customers").alias("estimate"))
    few = estimates.where(F.col("estimate") <= 2 * exact_up_to).select("period")
    exact = transactions.join(few, month == F.col("period")).groupBy("period").agg(F.count_distinct("customer_id").alias("exact"))
    both = estimates.join(exact, "period", "left")
    return both.select(F.col("period").alias("month_start"), F.coalesce("exact", "estimate").alias("active_customers_est"))


def active_customers_by_range(daily: DataFrame, ranges: Sequence[int] = ACTIVITY_RANGES) -> DataFrame:
    """Estimated distinct customers in the days up to each day, for several lengths of range.

    ``daily`` holds one summary for each day with a dated row (see ``customer_sketches``); nothing
    else is read.  A customer seen twice counts once in a merged summary, so a range can be put
    together from blocks that overlap: summaries are merged into blocks of 2, 4, 8, ... days, and
    two blocks of the greatest length that fits cover any range.
    """
    blocks, length, found = daily.select(F.col("period").alias("first_day"), "customers"), 1, []
    merged = F.hll_union_agg("customers").alias("customers")
    for days in sorted(ranges):
        while 2 * length <= days:
            starts = F.explode(F.array("first_day", F.date_sub("first_day", length))).alias("first_day")
            blocks = blocks.select(starts, "customers").groupBy("first_day").agg(merged)
            length *= 2
        # A block is the first or the last part of a range.
        ends = F.array_distinct(F.array(F.date_add("first_day", days - 1), F.date_add("first_day", length - 1)))
        found.append(blocks.select(F.explode(ends).alias("last_day"), F.lit(days).alias("days"), "customers"))
    parts = reduce(DataFrame.unionByName, found).join(daily.select(F.col("period").alias("last_day")), "last_day", "left_semi")
    return parts.groupBy("last_day", "days").agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("active_customers_est"))


def approx_balance_quantiles(transactions: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of true month-end balances per month, with exact counts."""
    balances = monthly_closing_balance_filled(transactions)
    quantiles = F.percentile_approx("closing_balance", [0.5, 0.9, 0.99], accuracy)
    return (
        balances.groupBy("month_start")
        .agg(F.count(F.lit(1)).alias("n_customers"), quantiles.alias("_q"))
        .select(
            "month_start",
            "n_customers",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def approx_top_products(purchases: DataFrame, menu: DataFrame, k: int = 10) -> DataFrame:
    """The k best-selling item names with their unit counts, in one pass over purchases.

    Item names come from the menu, a dimension, so per-name counts are a handful of partial
    aggregates per task; they are therefore counted exactly, which is within any error bound.
    """
    counts = paired(purchases, menu).where(F.col("product_name").isNotNull()).groupBy("product_name").agg(
        F.count(F.lit(1)).alias("units_est")
    )
    return counts.orderBy(F.desc("units_est"), F.asc("product_name")).limit(k)
