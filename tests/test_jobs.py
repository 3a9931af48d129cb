"""Ingestion, table versions, upserts and the report jobs."""

import os

import pytest
from pyspark.sql import functions as F

from tests.fixtures import rows_of
from tillroll.operators import latest_per_key
from tillroll.plans import jobs, ledger, loyalty, sales
from tillroll.sources import batches, ingest, read_table
from tillroll.sources.batches import compact, read_batches, read_current, write_batch
from tillroll.sources.tables import is_committed, latest_version, output_root, publish, read_latest, write_version


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_purchases_ingest_splits_every_row_once(spark, odd_dir, scratch):
    raw = read_table(spark, odd_dir, "purchases")
    out = ingest.ingest_purchases(spark, odd_dir, scratch)
    assert out.table.count() + out.side.count() == raw.count()
    assert out.table.where(F.col("customer_id").isNull() | F.col("order_date").isNull() | F.col("product_id").isNull()).count() == 0
    reasons = {r.reject_reason for r in out.side.select("reject_reason").distinct().collect()}
    assert reasons <= {"customer_id", "order_date", "product_id"}
    first = out.side.where((F.col("reject_reason") == "order_date") & F.col("customer_id").isNull())
    assert first.count() == 0
    again = ingest.ingest_purchases(spark, odd_dir, scratch)
    assert bag(again.table) == bag(out.table)
    assert read_latest(spark, f"{scratch}/purchases").count() == out.table.count()


def test_transactions_ingest_keeps_odd_types_and_signs(spark, odd_dir, scratch):
    out = ingest.ingest_transactions(spark, odd_dir, scratch)
    raw = read_table(spark, odd_dir, "customer_transactions")
    assert out.table.count() + out.side.count() == raw.count()
    kept_types = {r.txn_type for r in out.table.select("txn_type").distinct().collect()}
    raw_types = {r.txn_type for r in raw.select("txn_type").distinct().collect() if r.txn_type is not None}
    assert kept_types == raw_types
    good = raw.where(F.col("txn_date").isNotNull() & F.col("txn_type").isNotNull())
    assert out.table.where(F.col("txn_amount") < 0).count() == good.where(F.col("txn_amount") < 0).count()


def test_dimension_ingests_publish_unchanged_with_reports(spark, odd_dir, scratch):
    menu = ingest.ingest_menu(spark, odd_dir, scratch)
    assert bag(menu.table) == bag(read_table(spark, odd_dir, "menu"))
    assert menu.side.where(F.col("row_count") < 2).count() == 0
    members = ingest.ingest_loyalty_members(spark, odd_dir, scratch)
    raw = read_table(spark, odd_dir, "loyalty_members")
    assert bag(members.table) == bag(raw)
    report = members.side.first()
    assert report.null_join_date_rows == raw.where(F.col("join_date").isNull()).count()
    nodes = ingest.ingest_customer_nodes(spark, odd_dir, scratch)
    report = nodes.side.first()
    allocations = read_table(spark, odd_dir, "customer_nodes")
    assert report.null_start_rows == allocations.where(F.col("start_date").isNull()).count()
    regions = [r.region_id for r in read_table(spark, odd_dir, "regions").collect()]
    assert report.unknown_region_rows == allocations.where(~F.col("region_id").isin(regions)).count()
    assert report.overlapping_pairs > 0


def test_versions_replace_and_ignore_unfinished_writes(spark, scratch):
    table = f"{scratch}/t"
    assert read_latest(spark, table) is None
    write_version(spark.range(3), table)
    write_version(spark.range(5), table)
    assert read_latest(spark, table).count() == 5
    # A folder without the commit marker, as a stopped write leaves it, is never read.
    os.makedirs(f"{table}/99999999T999999999999Z-stopped")
    assert read_latest(spark, table).count() == 5
    assert latest_version(spark, table).endswith(sorted(n for n in os.listdir(table) if "stopped" not in n)[-1])


def test_upsert_any_batch_split_gives_the_same_table(spark, odd_dir, scratch):
    tx = read_table(spark, odd_dir, "customer_transactions")
    times = tx.select(F.percentile_approx(F.unix_micros("loaded_at"), [0.3, 0.7]).alias("q")).first().q
    micros = F.unix_micros("loaded_at")
    batches = [
        tx.where(micros <= times[0]),
        tx.where((micros > times[0]) & (micros <= times[1])),
        tx.where(micros > times[1]),
    ]
    table, current = f"{scratch}/split", lambda: read_current(spark, f"{scratch}/split", ["txn_id"], "loaded_at")
    assert current() is None
    for n, batch in enumerate(batches):
        write_batch(batch, table, n)
        assert read_batches(spark, table).where(F.col("_batch") == n).count() == batch.count()
    whole = latest_per_key(tx, ["txn_id"], "loaded_at")
    assert bag(current()) == bag(whole)
    assert whole.count() == tx.select("txn_id").distinct().count()
    # A batch replayed after a stop adds nothing, nor does a half-written folder.
    write_batch(batches[1], table, 1)
    os.makedirs(f"{table}/000000000003-rows-stopped")
    assert read_batches(spark, table).count() == tx.count()
    compact(spark, table, ["txn_id"], "loaded_at")
    assert read_batches(spark, table).count() == whole.count()
    assert bag(current()) == bag(whole)
    write_batch(whole.limit(1).withColumn("loaded_at", F.expr("loaded_at + INTERVAL 9 YEARS")), table, 3)
    assert read_batches(spark, table).count() == whole.count() + 1
    assert current().count() == whole.count()
    assert bag(read_current(spark, table, ["txn_id"], "loaded_at", upto=1)) == bag(latest_per_key(batches[0].unionByName(batches[1]), ["txn_id"], "loaded_at"))


def test_report_job_publishes_every_analysis(spark, odd_dir, scratch):
    p, m, mem = (read_table(spark, odd_dir, n) for n in ("purchases", "menu", "loyalty_members"))
    summary = jobs.restaurant_report_job(spark, p, m, mem, scratch)
    for name in [*jobs.SALES_ANALYSES, *jobs.LOYALTY_ANALYSES, "customer_visit_days"]:
        assert latest_version(spark, f"{scratch}/{name}") is not None, name
    assert summary.count() == p.select("customer_id").distinct().count()
    spend = {r.customer_id: r.amount_spent for r in sales.customer_total_spend(p, m).collect()}
    got = {r.customer_id: r.amount_spent for r in summary.collect()}
    assert all(got[c] == v for c, v in spend.items())
    for name, analysis in jobs.SALES_ANALYSES.items():
        assert bag(read_latest(spark, f"{scratch}/{name}")) == bag(analysis(p, m)), name
    promo = {r.customer_id for r in loyalty.member_promo_points(p, m, mem).collect()}
    assert {r.customer_id for r in summary.where(F.col("promo_points").isNotNull()).collect()} <= promo


def test_closing_balance_job_rerun_replaces(spark, odd_dir, scratch):
    tx = read_table(spark, odd_dir, "customer_transactions")
    first = jobs.closing_balance_job(spark, tx, scratch)
    second = jobs.closing_balance_job(spark, tx, scratch)
    assert bag(first) == bag(second) == bag(ledger.monthly_closing_balance(tx))
    assert read_latest(spark, f"{scratch}/monthly_closing_balance").count() == first.count()
    assert len([n for n in os.listdir(f"{scratch}/monthly_closing_balance") if not n.startswith((".", "_"))]) == 2


def test_publish_returns_stored_rows(spark, scratch):
    df = publish(spark, spark.range(4).withColumn("x", F.col("id") * 2), f"{scratch}/p")
    assert rows_of(df) == [(0, 0), (1, 2), (2, 4), (3, 6)]


def test_command_line_lists_and_publishes(spark, odd_dir, scratch, capsys):
    from tillroll.__main__ import main

    assert main(["list"]) == 0
    listed = capsys.readouterr().out
    assert "monthly_closing_balance:" in listed and "customer_total_spend:" in listed
    assert main(["run", "customer_total_spend", odd_dir, "--out", scratch]) == 0
    assert read_latest(spark, f"{scratch}/customer_total_spend").count() == sales.customer_total_spend(
        read_table(spark, odd_dir, "purchases"), read_table(spark, odd_dir, "menu")
    ).count()


def test_overlap_report_equals_pairwise_count(spark, odd_dir, scratch):
    from tests.compare import duck_connection

    report = ingest.ingest_customer_nodes(spark, odd_dir, scratch).side.first()
    con = duck_connection(odd_dir)
    pairs = con.sql(
        """
        WITH n AS (
            SELECT *, ROW_NUMBER() OVER () AS rn FROM customer_nodes WHERE start_date IS NOT NULL
        )
        SELECT COUNT(*) FROM n AS a JOIN n AS b
          ON a.customer_id = b.customer_id AND a.rn < b.rn
         AND a.start_date <= COALESCE(b.end_date, DATE '9999-12-31')
         AND b.start_date <= COALESCE(a.end_date, DATE '9999-12-31')
        """
    ).fetchall()[0][0]
    assert report.overlapping_pairs == pairs


def test_newest_version_does_not_depend_on_clocks(spark, scratch):
    table = f"{scratch}/numbered"
    for i in range(11):
        publish(spark, spark.range(i, i + 1), table)
    assert [r.id for r in read_latest(spark, table).collect()] == [10]


def test_data_sets_that_differ_in_punctuation_stay_apart(spark):
    assert output_root(spark, "/data/shop-1") != output_root(spark, "/data/shop_1")
    assert output_root(spark, "/data/shop-1/") == output_root(spark, "/data/shop-1")


def test_folded_batches_are_not_looked_at_again(spark, scratch, monkeypatch):
    """However many batches went before, a read checks the folded folder and the few after it."""
    monkeypatch.setattr(batches, "COMPACT_EVERY", 4)
    checked = []
    monkeypatch.setattr(batches, "is_committed", lambda spark, table, name: checked.append(name) or is_committed(spark, table, name))
    for n in range(10):
        write_batch(spark.range(n, n + 2).withColumn("seen", F.lit(n)), scratch, n, ["id"])
    checked.clear()
    assert {(r.id, r.seen) for r in read_current(spark, scratch, ["id"]).collect()} == {(i, min(i, 9)) for i in range(11)}
    assert len(checked) == 3
    # A batch that runs again sees what came before it, not what was folded since.
    assert read_batches(spark, scratch, 6).agg(F.max("_batch")).first()[0] == 6
