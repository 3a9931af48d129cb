"""Streaming jobs over the ledger feed and the membership feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions import signed_amount, utc_date
from tillroll.functions.columns import CREDIT_TYPES, DEBIT_TYPES
from tillroll.operators import latest_per_key
from tillroll.plans import ledger
from tillroll.sources.batches import read_batches, read_current, write_batch
from tillroll.streaming.feeds import start


def start_transactions_dedup(stream: DataFrame, out_dir: str, until_caught_up: bool = True) -> list[StreamingQuery]:
    """Append each ledger row the first time it arrives; later identical copies are dropped.

    Rows equal in (txn_id, loaded_at) are identical copies by the feed's guarantee, so the
    deduplication state holds just those two values per row seen, not the rows themselves.
    """
    first_arrivals = stream.dropDuplicates(["txn_id", "loaded_at"])
    writer = first_arrivals.writeStream.format("parquet").option("path", f"{out_dir}/transactions_dedup")
    return [start(writer, f"{out_dir}/_checkpoints/transactions_dedup", until_caught_up)]


def start_monthly_closing_balance(
    spark: SparkSession, stream: DataFrame, out_dir: str, until_caught_up: bool = True
) -> list[StreamingQuery]:
    """Keep month-end balances (one-month carry) current as ledger rows arrive.

    The stream keeps daily totals per (customer, day) in its state and writes the days that a
    batch changes.  Only the customers of those days get new balances.  A late row can rewrite
    past months or widen a customer's range, never narrow it, so new rows replace all old ones.
    """
    daily = ledger.daily_totals(stream)
    daily_dir = f"{out_dir}/ledger_daily_totals"

    def apply(changed: DataFrame, batch_id: int) -> None:
        write_batch(changed, daily_dir, batch_id, ["customer_id", "txn_date"])
        touched = read_batches(spark, daily_dir, batch_id).where(F.col("_batch") == batch_id).select("customer_id").distinct()
        days = read_current(spark, daily_dir, ["customer_id", "txn_date"], upto=batch_id)
        fresh = ledger.closing_balance_from_daily(days.join(touched, "customer_id", "left_semi"))
        write_batch(fresh, f"{out_dir}/monthly_closing_balance", batch_id, ["customer_id", "month_start"])

    writer = daily.writeStream.outputMode("update").foreachBatch(apply)
    return [start(writer, f"{out_dir}/_checkpoints/monthly_closing_balance", until_caught_up)]


def start_upsert(
    spark: SparkSession,
    stream: DataFrame,
    table_dir: str,
    key: Sequence[str],
    version_col: str,
    checkpoint: str,
    until_caught_up: bool = True,
) -> list[StreamingQuery]:
    """Add each batch's latest row per key; ``read_current`` by ``version_col`` gives the merged table."""

    def add(batch: DataFrame, batch_id: int) -> None:
        write_batch(latest_per_key(batch, key, version_col), table_dir, batch_id, key, version_col)

    return [start(stream.writeStream.foreachBatch(add), checkpoint, until_caught_up)]


def start_overdraft_alerts(
    spark: SparkSession,
    stream: DataFrame,
    out_dir: str,
    until_caught_up: bool = True,
    credit_types: Sequence[str] = CREDIT_TYPES,
    debit_types: Sequence[str] = DEBIT_TYPES,
) -> list[StreamingQuery]:
    """Append an alert each time a customer's balance falls below zero, by the order of loading.

    Rows must arrive in ``loaded_at`` order, those of equal time in one batch.  A correction
    replaces the amount of the transaction it corrects from then on.  The stream's state holds
    the few versions of each transaction; a table of balances carries over from batch to batch.
    """
    amount = F.when(F.col("txn_date").isNotNull(), signed_amount(credit_types, debit_types))
    version = F.struct("loaded_at", F.coalesce(amount, F.lit(0)).alias("amount")).alias("version")
    # Dealt first: hardly any row has a copy to fold before, and a file's share of rows can be large.
    dealt = stream.select("customer_id", "txn_id", version).repartition("customer_id", "txn_id")
    versions = dealt.groupBy("customer_id", "txn_id").agg(F.sort_array(F.collect_set("version")).alias("versions"))
    balance_dir = f"{out_dir}/overdraft_balances"

    def apply(changed: DataFrame, batch_id: int) -> None:
        found = balance_steps(changed).persist()
        before = read_current(spark, balance_dir, ["customer_id"], upto=batch_id - 1)
        if before is None:
            before = spark.createDataFrame([], "customer_id long, loaded_at timestamp, balance long")
        steps = new_steps(found, before)
        write_batch(overdrafts(steps), f"{out_dir}/overdraft_alerts", batch_id)
        balances = steps.groupBy("customer_id").agg(
            F.max("loaded_at").alias("loaded_at"), (F.sum("step") + F.max("brought")).alias("balance")
        )
        write_batch(balances, balance_dir, batch_id, ["customer_id"])
        found.unpersist()

    writer = versions.writeStream.outputMode("update").foreachBatch(apply)
    return [start(writer, f"{out_dir}/_checkpoints/overdraft_alerts", until_caught_up)]


def balance_steps(changed: DataFrame) -> DataFrame:
    """(customer_id, day, loaded_at, step): how much each load time moves a customer's balance.

    Rows are dealt by customer and day, as all later steps need them, so a busy account spreads over tasks.
    """
    each = changed.select("customer_id", "versions", F.posexplode("versions").alias("at", "version"))
    replaced = F.when(F.col("at") > 0, F.expr("versions[at - 1].amount")).otherwise(0)
    each = each.select("customer_id", "version.loaded_at", (F.col("version.amount") - replaced).alias("step"))
    dealt = each.withColumn("day", utc_date("loaded_at")).repartition("customer_id", "day")
    return dealt.groupBy("customer_id", "day", "loaded_at").agg(F.sum("step").alias("step"))


def new_steps(steps: DataFrame, before: DataFrame) -> DataFrame:
    """The steps after the load time up to which ``before`` has a customer's balance, with that balance as ``brought``."""
    before = before.select("customer_id", F.col("loaded_at").alias("seen_until"), F.col("balance").alias("brought"))
    # One row a day, not one a step, meets the customer's balance.
    days = steps.select("customer_id", "day").distinct().join(before, "customer_id")
    new = steps.join(days, ["customer_id", "day"], "left").where("seen_until IS NULL OR loaded_at > seen_until")
    return new.select("customer_id", "day", "loaded_at", "step", F.coalesce("brought", F.lit(0)).alias("brought"))


def overdrafts(steps: DataFrame) -> DataFrame:
    """The steps that take a balance from zero or more to below.

    Running sums are taken within each day and over the days, so a busy account spreads over tasks.
    """
    past = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = steps.groupBy("customer_id", "day").agg(F.sum("step").alias("moved"))
    days = days.select("customer_id", "day", F.coalesce(F.sum("moved").over(past), F.lit(0)).alias("earlier"))
    today = Window.partitionBy("customer_id", "day").orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, 0)
    running = steps.withColumn("today", F.sum("step").over(today)).join(days, ["customer_id", "day"])
    balances = running.withColumn("balance", F.col("brought") + F.col("earlier") + F.col("today"))
    return balances.where((F.col("balance") < 0) & (F.col("balance") - F.col("step") >= 0)).select("customer_id", "loaded_at", "balance")


def read_overdraft_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every alert raised so far."""
    alerts = read_batches(spark, f"{out_dir}/overdraft_alerts")
    return spark.createDataFrame([], "customer_id long, loaded_at timestamp, balance long") if alerts is None else alerts.drop("_batch")
