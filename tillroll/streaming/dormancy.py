"""Alerts for accounts that have had no transaction for a while.

The alert must come without waiting for the account's next row, so each account has a timer, set
to the moment its latest transaction has been idle long enough.  The stream's clock is the load
time of the rows of all accounts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from tillroll.functions import days_after, utc_date
from tillroll.streaming.feeds import start, state_on_disk

IDLE_DAYS = 60
DAY_MS = 86_400_000
# Rows of equal load time may come in different batches: the clock runs behind the latest row by
# this much, and timers are set earlier by as much.
SLACK_MS = 60_000
ALERTS = "dormant_accounts"


def newest_by_load_day(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The latest transaction day and load time per customer and day of loading, within each batch.

    Only these matter for an alert, so a busy account sends a few rows to its task, not all.
    """
    for batch in batches:
        days = pa.Table.from_batches([batch]).group_by(["customer_id", "load_day"]).aggregate([("txn_day", "max"), ("loaded_at", "max")])
        yield from days.select(["customer_id", "load_day", "txn_day_max", "loaded_at_max"]).rename_columns(batch.schema.names).cast(batch.schema).to_batches()


class DormancyTimer(StatefulProcessor):
    """Keeps an account's latest transaction day and whether it can still raise an alert."""

    def __init__(self, idle_days: int) -> None:
        self.wait = idle_days + 1

    def init(self, handle) -> None:
        self.handle = handle
        self.latest = handle.getValueState("latest", "txn_day int, pending boolean")

    def _due(self, txn_day: int) -> int:
        return (txn_day + self.wait) * DAY_MS - SLACK_MS

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        arrived: dict[int, int | None] = {}
        for row in rows:
            newest = arrived.get(row.load_day)
            arrived[row.load_day] = row.txn_day if newest is None else max(newest, row.txn_day or newest)
        before = self.latest.get()
        last, pending = before or (None, False)
        for load_day in sorted(arrived):
            if pending and last + self.wait <= load_day:
                yield Row(customer_id=key[0], txn_day=last)
                pending = False
            newest = arrived[load_day]
            if newest is not None and (last is None or newest > last):
                # A transaction that loads after its own alert would be due raises none.
                last, pending = newest, newest + self.wait > load_day
        if last is not None and (last, pending) != before:
            if before and before[1]:
                self.handle.deleteTimer(self._due(before[0]))
            if pending:
                self.handle.registerTimer(self._due(last))
            self.latest.update((last, pending))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        last, pending = self.latest.get()
        if pending and self._due(last) <= timerValues.getCurrentWatermarkInMs():
            self.latest.update((last, False))
            yield Row(customer_id=key[0], txn_day=last)


def start_dormant_accounts(stream: DataFrame, out_dir: str, idle_days: int = IDLE_DAYS, until_caught_up: bool = True) -> list[StreamingQuery]:
    """Append an alert for each account once ``idle_days`` full days have passed since its latest transaction.

    Rows must arrive in ``loaded_at`` order.  An alert stays when older transactions load later;
    an account that becomes active again can be alerted again.  Alerts and timers are committed
    with the stream's checkpoint, so a restart neither loses nor repeats one.
    """
    rows = stream.select("customer_id", F.unix_date(utc_date("loaded_at")).alias("load_day"), F.unix_date("txn_date").alias("txn_day"), "loaded_at")
    rows = rows.mapInArrow(newest_by_load_day, rows.schema).withWatermark("loaded_at", f"{SLACK_MS} milliseconds")
    found = rows.groupBy("customer_id").transformWithState(DormancyTimer(idle_days), "customer_id long, txn_day int", "Append", "EventTime")
    last = F.date_from_unix_date("txn_day")
    alerts = found.select("customer_id", last.alias("last_txn_date"), days_after(last, idle_days + 1).alias("alert_at"))
    writer = alerts.writeStream.format("parquet").option("path", f"{out_dir}/{ALERTS}")
    with state_on_disk(stream.sparkSession):
        return [start(writer, f"{out_dir}/_checkpoints/{ALERTS}", until_caught_up)]


def read_dormant_accounts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every alert raised so far."""
    return spark.read.schema("customer_id long, last_txn_date date, alert_at timestamp").parquet(f"{out_dir}/{ALERTS}")
