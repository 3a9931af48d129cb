"""Streaming jobs over the purchase feed.

``stream`` is the purchase feed as a streaming DataFrame (see ``feeds.table_stream``) and
``menu`` a static DataFrame.  Each ``start_*`` function starts the job's queries with their
checkpoints below ``out_dir`` and returns them; ``read_*`` returns the job's result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions import days_after, utc_date
from tillroll.plans import sales
from tillroll.sources.ingest import PURCHASE_KEYS, split_rejects
from tillroll.sources.batches import read_current, write_batch
from tillroll.streaming.feeds import start

# A purchase counts for its day when it lands before 00:00 UTC of the fourth day after it.
ON_TIME_DAYS = 4
# Hourly feed monitoring: a row is late when its order day is over two days before its arrival day.
LATE_ARRIVAL_DAYS = 2
# What tells the rows of each result table apart.
RESULT_KEYS = {
    "customer_spend": ["customer_id"],
    "customer_visit_days": ["customer_id"],
    "daily_product_units": ["order_date", "product_name"],
    "hourly_ingest_volume": ["hour_start"],
    "monthly_closing_balance": ["customer_id", "month_start"],
}


def start_result(result: DataFrame, out_dir: str, name: str, until_caught_up: bool = True) -> StreamingQuery:
    """Keep the result table ``name`` current with the groups that each batch changes."""

    def write(changed: DataFrame, batch_id: int) -> None:
        write_batch(changed, f"{out_dir}/{name}", batch_id, RESULT_KEYS[name])

    return start(result.writeStream.outputMode("update").foreachBatch(write), f"{out_dir}/_checkpoints/{name}", until_caught_up)


def start_purchases_ingest(stream: DataFrame, out_dir: str, until_caught_up: bool = True) -> list[StreamingQuery]:
    """Append arriving purchases to ``out_dir/purchases`` and rows missing a customer, day or
    product to ``out_dir/purchases_quarantine`` (with ``reject_reason``), exactly once each."""
    good, bad = split_rejects(stream, PURCHASE_KEYS)
    return [
        start(
            good.writeStream.format("parquet").option("path", f"{out_dir}/purchases"),
            f"{out_dir}/_checkpoints/purchases",
            until_caught_up,
        ),
        start(
            bad.writeStream.format("parquet").option("path", f"{out_dir}/purchases_quarantine"),
            f"{out_dir}/_checkpoints/purchases_quarantine",
            until_caught_up,
        ),
    ]


def read_purchases_ingest(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/purchases")


def start_customer_spend(
    stream: DataFrame, menu: DataFrame, out_dir: str, until_caught_up: bool = True
) -> list[StreamingQuery]:
    """Keep every customer's total spend current; the batch analysis runs unchanged on the stream."""
    return [start_result(sales.customer_total_spend(stream, menu), out_dir, "customer_spend", until_caught_up)]


def start_customer_visit_days(stream: DataFrame, out_dir: str, until_caught_up: bool = True) -> list[StreamingQuery]:
    """Keep every customer's count of distinct visit days current.

    Each (customer, day) is remembered once in the deduplication state, so repeated rows and
    late rows for an already counted day add nothing.
    """
    days = stream.select("customer_id", "order_date").dropDuplicates(["customer_id", "order_date"])
    counts = days.groupBy("customer_id").agg(F.count("order_date").alias("days_visited"))
    return [start_result(counts, out_dir, "customer_visit_days", until_caught_up)]


def start_daily_product_units(
    stream: DataFrame, menu: DataFrame, out_dir: str, until_caught_up: bool = True
) -> list[StreamingQuery]:
    """Units per day and item name from on-time purchases; late purchases go, unchanged, to
    ``out_dir/late_purchases``.  On time is decided per row from its own order day and arrival
    time, so the result does not depend on arrival order."""
    dated = stream.where(F.col("order_date").isNotNull())
    on_time = F.col("ingested_at") < days_after("order_date", ON_TIME_DAYS)
    units = (
        sales.paired(dated.where(on_time), menu)
        .groupBy("order_date", "product_name")
        .agg(F.count(F.lit(1)).alias("units"))
    )
    listed = menu.select("product_id").distinct()
    late = dated.where(~on_time).join(listed, "product_id", "left_semi").select(*stream.columns)
    return [
        start_result(units, out_dir, "daily_product_units", until_caught_up),
        start(
            late.writeStream.format("parquet").option("path", f"{out_dir}/late_purchases"),
            f"{out_dir}/_checkpoints/late_purchases",
            until_caught_up,
        ),
    ]


def start_hourly_ingest_volume(stream: DataFrame, out_dir: str, until_caught_up: bool = True) -> list[StreamingQuery]:
    """Rows arriving per UTC hour and how many of them carry an order day more than two days old.

    Files may arrive in any order and every row counts, so hours are never closed: a year of
    them is under nine thousand rows of state.
    """
    arrival_day = utc_date("ingested_at")
    late = F.col("order_date").isNotNull() & (F.col("order_date") < F.date_sub(arrival_day, LATE_ARRIVAL_DAYS))
    hourly = (
        stream.groupBy(F.window("ingested_at", "1 hour"))
        .agg(F.count(F.lit(1)).alias("arrived_rows"), F.count(F.when(late, F.lit(1))).alias("late_rows"))
        .select(F.col("window.start").alias("hour_start"), "arrived_rows", "late_rows")
    )
    return [start_result(hourly, out_dir, "hourly_ingest_volume", until_caught_up)]


def read_result(spark: SparkSession, out_dir: str, name: str, schema: str) -> DataFrame:
    """A stream's result table, or an empty one with ``schema`` before the first batch."""
    table = read_current(spark, f"{out_dir}/{name}", RESULT_KEYS[name])
    return table if table is not None else spark.createDataFrame([], schema)
