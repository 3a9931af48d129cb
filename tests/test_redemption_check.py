"""Redemptions without a recent purchase: the same alerts however the feeds are cut into batches."""

import os

import pyarrow.parquet as pq
import pytest

from tests.compare import bag, duck_connection
from tests.test_streaming import PARTS, arrive, split_feed
from tillroll.reference import reference_sql
from tillroll.sources import batches
from tillroll.sources.dataset import table_path
from tillroll.streaming import redemptions
from tillroll.streaming.feeds import run_to_end, table_stream


@pytest.mark.parametrize("every", [200, 2])
def test_feeds_in_parts_with_a_restart(spark, data_root, tmp_path, scratch, monkeypatch, every):
    """One feed runs ahead of the other, and the job stops in between; also with frequent folding of batches."""
    monkeypatch.setattr(batches, "COMPACT_EVERY", every)
    src, feed = os.path.join(data_root, "odd"), str(tmp_path)
    bought = split_feed(src, feed, "purchases", "ingested_at")
    redeemed = split_feed(src, feed, "point_redemptions", "received_at")

    def run():
        feeds = (table_stream(spark, feed, name, 1) for name in ("purchases", "point_redemptions"))
        run_to_end(*redemptions.start_redemption_check(spark, *feeds, scratch))
        return bag(redemptions.read_redemption_alerts(spark, scratch).collect())

    con = duck_connection(src)
    expected = bag(con.sql(reference_sql("stream_redemption_check")).fetchall())
    arrive(bought[0])
    assert not run()
    for part in (redeemed[0], redeemed[1], bought[1]):
        arrive(part)
    early = run()
    assert early and early < expected
    for part in (bought[PARTS - 1], redeemed[PARTS - 1]):
        arrive(part)
    assert run() == expected == run()
    late = con.sql("SELECT * FROM point_redemptions WHERE received_at >= redeemed_on + INTERVAL 4 DAY").fetchall()
    found = spark.read.parquet(f"{scratch}/{redemptions.LATE}")
    assert bag(found.select(*pq.read_schema(table_path(src, "point_redemptions")).names).collect()) == bag(late) and late
