"""Streaming jobs: the final state after the whole feed equals the batch analysis, also when the
feed arrives in several files and the job is stopped and restarted between them."""

import os
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import bag as duck_bag
from tests.compare import duck_connection
from tillroll.operators import latest_per_key
from tillroll.plans import ledger, sales
from tillroll.sources import read_table
from tillroll.reference import reference_sql
from tillroll.sources.batches import read_current
from tillroll.sources.dataset import table_path
from tillroll.streaming import feeds
from tillroll.streaming import ledger as ledger_streams
from tillroll.streaming import purchases as purchase_streams
from tillroll.streaming.feeds import run_to_end, table_stream

PARTS = 3


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def split_feed(src_dir, feed_dir, name, order_col):
    """Split table ``name`` in arrival order into PARTS files still to be delivered to its feed folder."""
    table = pq.read_table(table_path(src_dir, name))
    table = table.take(pc.sort_indices(table, sort_keys=[(order_col, "ascending")]))
    folder = table_path(feed_dir, name)
    os.makedirs(folder)
    size = -(-table.num_rows // PARTS)
    return [(table.slice(i * size, size), os.path.join(folder, f"part-{i}.parquet")) for i in range(PARTS)]


def arrive(part):
    rows, path = part
    pq.write_table(rows, path)
    # File streams take files in modification-time order; keep arrivals apart.
    time.sleep(1.1)


@pytest.fixture(scope="module")
def feed(data_root, tmp_path_factory):
    src = os.path.join(data_root, "odd")
    feed_dir = str(tmp_path_factory.mktemp("feed"))
    pq.write_table(pq.read_table(table_path(src, "menu")), table_path(feed_dir, "menu"))
    return src, feed_dir, {
        "purchases": split_feed(src, feed_dir, "purchases", "ingested_at"),
        "customer_transactions": split_feed(src, feed_dir, "customer_transactions", "loaded_at"),
    }


def run_in_two_sessions(spark, feed_dir, staged, start_jobs):
    """Deliver the first part, run until caught up, then deliver the rest and run again, as a
    restarted job would; each run starts from the checkpoint the previous one left."""
    arrive(staged[0])
    run_to_end(*start_jobs())
    for part in staged[1:]:
        arrive(part)
    run_to_end(*start_jobs())


def test_purchase_streams_survive_restart(spark, feed, scratch):
    src, feed_dir, staged = feed
    menu = read_table(spark, feed_dir, "menu")

    def start_jobs():
        stream = table_stream(spark, feed_dir, "purchases", max_files_per_trigger=1)
        return [
            *purchase_streams.start_purchases_ingest(stream, scratch),
            *purchase_streams.start_customer_spend(stream, menu, scratch),
            *purchase_streams.start_customer_visit_days(stream, scratch),
            *purchase_streams.start_daily_product_units(stream, menu, scratch),
            *purchase_streams.start_hourly_ingest_volume(stream, scratch),
        ]

    run_in_two_sessions(spark, feed_dir, staged["purchases"], start_jobs)
    purchases = read_table(spark, src, "purchases")
    good = purchases.dropna(subset=["customer_id", "order_date", "product_id"])
    assert bag(purchase_streams.read_purchases_ingest(spark, scratch)) == bag(good)
    spend = purchase_streams.read_result(spark, scratch, "customer_spend", "customer_id string, amount_spent bigint")
    assert bag(spend) == bag(sales.customer_total_spend(purchases, menu))
    visits = purchase_streams.read_result(spark, scratch, "customer_visit_days", "customer_id string, days_visited bigint")
    assert bag(visits) == bag(sales.customer_visit_days(purchases))
    hourly = purchase_streams.read_result(spark, scratch, "hourly_ingest_volume", "hour_start timestamp, arrived_rows bigint, late_rows bigint")
    assert sum(r.arrived_rows for r in hourly.collect()) == purchases.count()
    units = purchase_streams.read_result(spark, scratch, "daily_product_units", "order_date date, product_name string, units bigint")
    late = spark.read.parquet(f"{scratch}/late_purchases")
    paired_dated = sales.paired(purchases.where("order_date IS NOT NULL"), menu).count()
    late_paired = sales.paired(late, menu).count()
    assert sum(r.units for r in units.collect()) + late_paired == paired_dated


def test_ledger_streams_survive_restart(spark, feed, scratch):
    src, feed_dir, staged = feed

    def start_jobs():
        stream = table_stream(spark, feed_dir, "customer_transactions", max_files_per_trigger=1)
        return [
            *ledger_streams.start_transactions_dedup(stream, scratch),
            *ledger_streams.start_monthly_closing_balance(spark, stream, scratch),
            *ledger_streams.start_upsert(spark, stream, f"{scratch}/latest", ["txn_id"], "loaded_at", f"{scratch}/_checkpoints/latest"),
        ]

    run_in_two_sessions(spark, feed_dir, staged["customer_transactions"], start_jobs)
    tx = read_table(spark, src, "customer_transactions")
    assert bag(spark.read.parquet(f"{scratch}/transactions_dedup")) == bag(tx.distinct())
    balances = purchase_streams.read_result(
        spark, scratch, "monthly_closing_balance", "customer_id bigint, month_start date, closing_balance bigint"
    )
    assert bag(balances) == bag(ledger.monthly_closing_balance(tx))
    latest = read_current(spark, f"{scratch}/latest", ["txn_id"], "loaded_at")
    assert bag(latest) == bag(latest_per_key(tx, ["txn_id"], "loaded_at"))


def test_stop_mid_run_then_restart_gives_the_same_tables(spark, data_root, tmp_path_factory, scratch):
    src = os.path.join(data_root, "sf0.001")
    feed_dir = str(tmp_path_factory.mktemp("feed-stop"))
    pq.write_table(pq.read_table(table_path(src, "menu")), table_path(feed_dir, "menu"))
    for part in split_feed(src, feed_dir, "purchases", "ingested_at") + split_feed(src, feed_dir, "customer_transactions", "loaded_at"):
        arrive(part)
    menu = read_table(spark, feed_dir, "menu")

    def start_jobs(until_caught_up):
        purchases = table_stream(spark, feed_dir, "purchases", max_files_per_trigger=1)
        ledger_feed = table_stream(spark, feed_dir, "customer_transactions", max_files_per_trigger=1)
        return [
            *purchase_streams.start_purchases_ingest(purchases, scratch, until_caught_up),
            *purchase_streams.start_customer_spend(purchases, menu, scratch, until_caught_up),
            *ledger_streams.start_monthly_closing_balance(spark, ledger_feed, scratch, until_caught_up),
        ]

    # Run on a timer and stop abruptly while batches are in flight; whatever was half done
    # must neither be lost nor counted twice after the restart.
    running = start_jobs(until_caught_up=False)
    time.sleep(4)
    for query in running:
        query.stop()
    run_to_end(*start_jobs(until_caught_up=True))

    purchases = read_table(spark, src, "purchases")
    good = purchases.dropna(subset=["customer_id", "order_date", "product_id"])
    assert bag(purchase_streams.read_purchases_ingest(spark, scratch)) == bag(good)
    spend = purchase_streams.read_result(spark, scratch, "customer_spend", "customer_id string, amount_spent bigint")
    assert bag(spend) == bag(sales.customer_total_spend(purchases, menu))
    balances = purchase_streams.read_result(
        spark, scratch, "monthly_closing_balance", "customer_id bigint, month_start date, closing_balance bigint"
    )
    assert bag(balances) == bag(ledger.monthly_closing_balance(read_table(spark, src, "customer_transactions")))


@pytest.mark.parametrize("order", [[0, 2, 3, 1], [3, 2, 1, 0]])
def test_hourly_volume_counts_files_in_any_order(spark, data_root, tmp_path_factory, scratch, order):
    src, feed_dir = os.path.join(data_root, "odd"), str(tmp_path_factory.mktemp("feed-late"))
    table = pq.read_table(table_path(src, "purchases"))
    table = table.take(pc.sort_indices(table, sort_keys=[("ingested_at", "ascending")]))
    os.makedirs(table_path(feed_dir, "purchases"))
    size = -(-table.num_rows // 4)
    for i in order:
        arrive((table.slice(i * size, size), os.path.join(table_path(feed_dir, "purchases"), f"part-{i}.parquet")))
    stream = table_stream(spark, feed_dir, "purchases", max_files_per_trigger=1)
    run_to_end(*purchase_streams.start_hourly_ingest_volume(stream, scratch))
    got = purchase_streams.read_result(spark, scratch, "hourly_ingest_volume", "hour_start timestamp, arrived_rows bigint, late_rows bigint")
    expected = read_table(spark, src, "purchases").selectExpr(
        "date_trunc('hour', ingested_at) AS hour_start", "coalesce(order_date < date_sub(to_date(ingested_at), 2), false) AS late"
    )
    assert bag(got) == bag(expected.groupBy("hour_start").agg(F.count("*"), F.count_if("late")))


def test_overdraft_alerts_in_batches_equal_those_at_once(spark, data_root, tmp_path_factory, scratch):
    src, feed_dir = os.path.join(data_root, "odd"), str(tmp_path_factory.mktemp("feed-alerts"))
    table = pq.read_table(table_path(src, "customer_transactions"))
    table = table.take(pc.sort_indices(table, sort_keys=[("loaded_at", "ascending")]))
    os.makedirs(table_path(feed_dir, "customer_transactions"))
    loads = table.column("loaded_at")
    cuts = [loads[table.num_rows * i // PARTS] for i in range(1, PARTS)]
    part_of = sum(pc.greater_equal(loads, cut).cast("int8").to_numpy(zero_copy_only=False).astype(int) for cut in cuts)
    parts = [(table.filter(part_of == i), os.path.join(table_path(feed_dir, "customer_transactions"), f"part-{i}.parquet")) for i in range(PARTS)]
    start_jobs = lambda: ledger_streams.start_overdraft_alerts(
        spark, table_stream(spark, feed_dir, "customer_transactions", max_files_per_trigger=1), scratch
    )
    run_in_two_sessions(spark, feed_dir, parts, start_jobs)
    at_once = duck_connection(src).sql(reference_sql("stream_overdraft_alerts")).fetchall()
    assert duck_bag(ledger_streams.read_overdraft_alerts(spark, scratch).collect()) == duck_bag(at_once)


def test_busy_account_meets_its_stored_balance_in_many_tasks(spark):
    versions = spark.range(1000).selectExpr(
        "1L AS customer_id", "id AS txn_id", "array(named_struct('loaded_at', timestamp_seconds(id * 86400), 'amount', 1L)) AS versions"
    )
    before = spark.sql("SELECT 1L AS customer_id, timestamp_seconds(10 * 86400) AS loaded_at, 5L AS balance")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # as within a stream
    try:
        steps = ledger_streams.new_steps(ledger_streams.balance_steps(versions), before)
        rows = [r["count"] for r in steps.where("brought = 5").groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert sum(rows) == 989
    assert max(rows) < 400


def test_stream_has_as_many_parts_as_its_backlog_needs(spark, data_root, scratch, monkeypatch):
    src = os.path.join(data_root, "odd")
    monkeypatch.setattr(feeds, "PART_BYTES", -(-os.path.getsize(table_path(src, "customer_transactions")) // 20))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with feeds.parts_for_backlog(spark, src, "customer_transactions"):
        running = ledger_streams.start_transactions_dedup(table_stream(spark, src, "customer_transactions"), scratch)
    run_to_end(*running)
    assert running[0].lastProgress["stateOperators"][0]["numShufflePartitions"] == 20
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
