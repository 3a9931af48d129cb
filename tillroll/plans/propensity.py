"""Scoring non-members by how likely they are to join the loyalty programme.

Everyone is described by the same length of time.  On a snapshot day some months ago, the
customers who had not joined are taken with what they bought in the window before it, and
labelled by whether they joined in the months after.  Today's non-members are scored on a
window of the same length that ends today.  Who bought nothing in a window counts with zeros:
a lapsed customer may still join.  Features are ordinary grouped aggregates; the model
is Spark MLlib's logistic regression, trained with distributed gradient aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.loyalty import current_members
from tillroll.plans.sales import BONUS_PRODUCTS

WINDOW_DAYS = 180
OUTCOME_DAYS = 180
FEATURES = ["visit_days", "units", "log_spend", "distinct_items", "tenure_days", "bonus_share", "spend_per_visit"]


def fold_purchases(purchases: DataFrame) -> DataFrame:
    """Purchases of known customers as (customer_id, order_date, product_id, units).

    Folding happens before any join on customer_id, so a shopper with a large share of all
    rows reaches the member joins as at most one row per day and product.
    """
    known = purchases.where(F.col("customer_id").isNotNull())
    return known.groupBy("customer_id", "order_date", "product_id").agg(F.count(F.lit(1)).alias("units"))


def behaviour_features(units: DataFrame, menu: DataFrame) -> DataFrame:
    """Per customer: visit days, units, log spend, distinct products, tenure, bonus-item share
    and spend per visit, over folded purchase rows (see ``fold_purchases``)."""
    by_id = menu.groupBy("product_id").agg(
        F.sum("price").alias("price_total"),
        F.max(F.col("product_name").isin(*BONUS_PRODUCTS).cast("int")).alias("is_bonus"),
    )
    rows = units.join(by_id, "product_id", "left")
    agg = rows.groupBy("customer_id").agg(
        F.count_distinct("order_date").alias("visit_days"),
        F.sum("units").alias("units"),
        F.coalesce(F.sum(F.col("price_total") * F.col("units")), F.lit(0)).alias("spend"),
        F.count_distinct("product_id").alias("distinct_items"),
        F.coalesce(F.datediff(F.max("order_date"), F.min("order_date")), F.lit(0)).alias("tenure_days"),
        (F.sum(F.coalesce("is_bonus", F.lit(0)) * F.col("units")) / F.sum("units")).alias("bonus_share"),
    )
    return agg.select(
        "customer_id",
        F.col("visit_days").cast("double").alias("visit_days"),
        F.col("units").cast("double").alias("units"),
        F.log1p(F.greatest(F.col("spend"), F.lit(0)).cast("double")).alias("log_spend"),
        F.col("distinct_items").cast("double").alias("distinct_items"),
        F.col("tenure_days").cast("double").alias("tenure_days"),
        F.col("bonus_share").cast("double").alias("bonus_share"),
        (F.col("spend") / F.greatest(F.col("visit_days"), F.lit(1))).cast("double").alias("spend_per_visit"),
    )


def window_rows(units: DataFrame, menu: DataFrame, until: dt.date, customers: DataFrame | None = None) -> DataFrame:
    """Features over the purchases in the ``WINDOW_DAYS`` up to ``until``, zeros for who made none.

    There is a row for each of ``customers``, by default everyone who had bought by ``until``.
    """
    if customers is None:
        customers = units.where(F.col("order_date") <= until).select("customer_id").distinct()
    inside = F.col("order_date").between(until - dt.timedelta(days=WINDOW_DAYS - 1), until)
    return customers.join(behaviour_features(units.where(inside), menu), "customer_id", "left").na.fill(0.0, FEATURES)


def training_rows(units: DataFrame, menu: DataFrame, members: DataFrame, today: dt.date) -> DataFrame:
    """(customer_id, features..., label) as of a snapshot day ``OUTCOME_DAYS`` before ``today``.

    Customers are those who had bought by the snapshot and had not joined by then;
    label 1 marks those who joined between it and today.
    """
    snapshot = today - dt.timedelta(days=OUTCOME_DAYS)
    # A member without a join date cannot be placed before or after the snapshot.
    joined = current_members(members).select("customer_id", F.coalesce("join_date", F.lit(dt.date(1900, 1, 1))).alias("joined"))
    rows = window_rows(units, menu, snapshot).join(joined, "customer_id", "left")
    label = F.coalesce(F.col("joined") <= F.lit(today), F.lit(False)).cast("double").alias("label")
    return rows.where(F.col("joined").isNull() | (F.col("joined") > F.lit(snapshot))).select("customer_id", *FEATURES, label)


def fit_join_model(rows: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=25),
        ]
    )
    return pipeline.fit(rows)


def member_join_propensity(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Every non-member with a purchase, with their features over the last window and
    ``join_score``, the modelled probability of joining in the next ``OUTCOME_DAYS``.

    The folded purchases and the training rows are checkpointed to the session's shared folder:
    both are read repeatedly, and the stored copy survives the loss of an executor.  Without
    both joiners and others to learn from, the score is the share of joiners.
    """
    units = fold_purchases(purchases).checkpoint(eager=True)
    today = units.agg(F.max("order_date")).first()[0] or dt.date.today()
    # A purchase without a date makes a customer too, though it falls in no window.
    customers = units.select("customer_id").distinct().join(members.select("customer_id").distinct(), "customer_id", "left_anti")
    outsiders = window_rows(units, menu, today, customers)
    rows = training_rows(units, menu, members, today).checkpoint(eager=True)
    count, joiners = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if joiners in (0, count):
        return outsiders.withColumn("join_score", F.lit(joiners / max(count, 1)))
    scored = fit_join_model(rows).transform(outsiders)
    return scored.select("customer_id", *FEATURES, vector_to_array(F.col("probability"))[1].alias("join_score"))
