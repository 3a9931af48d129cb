"""Recency-frequency-money segmentation of customers for loyalty targeting.

Each customer gets a 1-5 score for recency (days since their last purchase, counted from
the last purchase day in the data), frequency (visit days) and money (spend).  The score
boundaries are the 20/40/60/80 % quantiles over all customers, taken with
``percentile_approx`` in one global aggregate: a single row of cut-offs (and today's date)
that is the only thing brought to the driver, and which then scores every customer in a plain projection,
with no global sort or unpartitioned window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.plans.sales import customer_rfm

QUANTILES = [0.2, 0.4, 0.6, 0.8]
NEW_CUSTOMER_DAYS = 90

# Segment rules on (r, f, m) scores, first match wins.
SEGMENT_RULES = [
    ("champions", "r >= 4 AND f >= 4 AND m >= 4"),
    ("new_customers", f"first_seen_days <= {NEW_CUSTOMER_DAYS} AND f <= 2"),
    ("loyal", "r >= 3 AND f >= 4"),
    ("big_spenders", "m >= 5"),
    ("promising", "r >= 4 AND f <= 3"),
    ("at_risk", "r <= 2 AND f >= 3"),
    ("lost", "r <= 1 AND f <= 2"),
    ("hibernating", "r <= 2"),
]


def _score(value: Column, cuts: list, higher_is_better: bool = True) -> Column:
    """1-5 by how many cut-offs the value exceeds (reversed when lower is better)."""
    above = sum((F.when(value > F.lit(c), 1).otherwise(0) for c in cuts), F.lit(0))
    score = above + 1
    return (score if higher_is_better else F.lit(6) - score).cast("int")


def customer_segments(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """customer_id, RFM measures, r/f/m scores and a named segment, for every customer with an id.

    "Today" is the last purchase day of any identified customer.  It and all score cut-offs
    come from one global aggregate over the per-customer rows: recency cut-offs are today
    minus the quantiles of the last purchase days.  The per-customer rows are checkpointed, so
    purchases are read once.
    """
    rfm = customer_rfm(purchases, menu).withColumn("amount_spent", F.coalesce("amount_spent", F.lit(0))).checkpoint()
    last_day = F.unix_date("last_order_date")
    cuts = rfm.agg(
        F.max("last_order_date").alias("today"),
        F.percentile_approx(last_day, QUANTILES).alias("last_days"),
        F.percentile_approx("visit_days", QUANTILES).alias("f"),
        F.percentile_approx("amount_spent", QUANTILES).alias("m"),
    ).first()
    if cuts is None or cuts["today"] is None:
        return rfm.select("customer_id").limit(0)
    today = cuts["today"]
    today_number = (today - dt.date(1970, 1, 1)).days
    recency_cuts = sorted(today_number - d for d in (cuts["last_days"] or []))
    measured = rfm.select(
        "customer_id",
        F.datediff(F.lit(today), "last_order_date").alias("recency_days"),
        F.datediff(F.lit(today), "first_order_date").alias("first_seen_days"),
        "visit_days",
        "units",
        "amount_spent",
    )
    scored = measured.select(
        "*",
        F.when(F.col("recency_days").isNull(), F.lit(1))
        .otherwise(_score(F.col("recency_days"), recency_cuts, higher_is_better=False))
        .alias("r"),
        _score(F.col("visit_days"), cuts["f"] or []).alias("f"),
        _score(F.col("amount_spent"), cuts["m"] or []).alias("m"),
    )
    segment = F.lit("regular")
    for name, rule in reversed(SEGMENT_RULES):
        segment = F.when(F.expr(rule), F.lit(name)).otherwise(segment)
    return scored.select(
        "customer_id",
        "recency_days",
        "visit_days",
        "units",
        "amount_spent",
        F.col("r").alias("r_score"),
        F.col("f").alias("f_score"),
        F.col("m").alias("m_score"),
        segment.alias("segment"),
    )
