"""Redemptions of points by shoppers who have not bought anything lately, found as both feeds arrive.

A redemption is judged when its deadline has passed in both feeds, on the rows that arrived before
it.  Deadlines fall on midnights, so all redemptions of a day are judged together, by an ordinary
join with the purchase days of the month before.  A busy shopper has one row a day there; a join
of the two streams would pair each of their redemptions with each of their purchases.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions import days_after, utc_date
from tillroll.sources.batches import read_batches, write_batch
from tillroll.streaming.feeds import start

# A redemption is judged at 00:00 UTC of the fourth day after it.
JUDGED_AFTER = 4
RECENT_DAYS = 30
ALERTS = "redemption_alerts"
LATE = "late_redemptions"
_COLUMNS = ["redemption_id", "customer_id", "redeemed_on", "points"]


def unearned(
    redemptions: DataFrame, visits: DataFrame, after: dt.date | None, last: dt.date, recent_days: int = RECENT_DAYS
) -> DataFrame:
    """Redemptions dated later than ``after``, up to ``last``, without a purchase in the ``recent_days`` days before.

    ``redemptions`` holds every version that arrived, ``visits`` (customer_id, order_date,
    arrived_at) the days on which customers bought.  Of a redemption's versions the latest to
    arrive before the deadline counts; without customer or points it raises nothing.
    """
    later = F.lead("received_at").over(Window.partitionBy("redemption_id").orderBy("received_at"))
    versions = redemptions.select(*_COLUMNS, "received_at").distinct().withColumn("replaced_at", later)
    deadline = days_after("redeemed_on", JUDGED_AFTER)
    judged = versions.where((F.col("redeemed_on") <= F.lit(last)) & (F.col("received_at") < deadline))
    judged = judged.where(F.col("replaced_at").isNull() | (F.col("replaced_at") >= deadline))
    judged = judged.where("customer_id IS NOT NULL AND points > 0")
    bought = visits.where(F.col("order_date") <= F.lit(last))
    if after:
        judged = judged.where(F.col("redeemed_on") > F.lit(after))
        bought = bought.where(F.col("order_date") > F.lit(after - dt.timedelta(recent_days)))
    bought = bought.groupBy(F.col("customer_id").alias("shopper"), "order_date").agg(F.min("arrived_at").alias("arrived_at"))
    recent = (F.col("customer_id") == F.col("shopper")) & (F.col("arrived_at") < deadline)
    recent &= F.col("order_date").between(F.date_sub("redeemed_on", recent_days), F.col("redeemed_on"))
    return judged.join(bought, recent, "left_anti").select(*_COLUMNS)


def _judged_until(arrivals: DataFrame | None) -> dt.date | None:
    """The last day whose deadline has passed in both feeds; None while one of them has no row."""
    latest = tuple(arrivals.agg(F.max(utc_date("purchases")), F.max(utc_date("redemptions"))).first()) if arrivals else (None,)
    return None if None in latest else min(latest) - dt.timedelta(JUDGED_AFTER)


def start_redemption_check(
    spark: SparkSession, purchases: DataFrame, redemptions: DataFrame, out_dir: str, until_caught_up: bool = True
) -> list[StreamingQuery]:
    """Append an alert for each redemption by a shopper without a purchase in the 30 days before.

    Rows of each feed must arrive in order of arrival time.  Redemptions that arrive after their
    deadline go, unchanged, to ``out_dir/late_redemptions``.  What a batch decides depends only on
    stored rows and its number, so a batch that runs again after a stop gives the same alerts.
    """
    stored = {name: f"{out_dir}/redemption_check/{name}" for name in ("visits", "redemptions", "arrivals")}

    def apply(batch: DataFrame, batch_id: int) -> None:
        bought = batch.where("purchase IS NOT NULL").select("purchase.*")
        redeemed = batch.where("redemption IS NOT NULL").select("redemption.*")
        days = bought.where("customer_id IS NOT NULL AND order_date IS NOT NULL").groupBy("customer_id", "order_date")
        write_batch(days.agg(F.min("ingested_at").alias("arrived_at")), stored["visits"], batch_id)
        write_batch(redeemed, stored["redemptions"], batch_id)
        latest = bought.agg(F.max("ingested_at").alias("purchases")).crossJoin(redeemed.agg(F.max("received_at").alias("redemptions")))
        write_batch(latest, stored["arrivals"], batch_id)

        done, now = (_judged_until(read_batches(spark, stored["arrivals"], upto)) for upto in (batch_id - 1, batch_id))
        if now and now != done:
            tables = [read_batches(spark, stored[name], batch_id) for name in ("redemptions", "visits")]
            write_batch(unearned(*tables, done, now), f"{out_dir}/{ALERTS}", batch_id)

    purchase = F.struct("customer_id", "order_date", "ingested_at").alias("purchase")
    feed = purchases.select(purchase).unionByName(redemptions.select(F.struct(*_COLUMNS, "received_at").alias("redemption")), allowMissingColumns=True)
    late = redemptions.where(F.col("received_at") >= days_after("redeemed_on", JUDGED_AFTER))
    return [
        start(feed.writeStream.foreachBatch(apply), f"{out_dir}/_checkpoints/{ALERTS}", until_caught_up),
        start(late.writeStream.format("parquet").option("path", f"{out_dir}/{LATE}"), f"{out_dir}/_checkpoints/{LATE}", until_caught_up),
    ]


def read_redemption_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every alert raised so far."""
    alerts = read_batches(spark, f"{out_dir}/{ALERTS}")
    return spark.createDataFrame([], "redemption_id long, customer_id string, redeemed_on date, points long") if alerts is None else alerts.drop("_batch")
