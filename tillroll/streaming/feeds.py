"""Reading a data-set table as a stream, and running a stream until it has caught up."""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillroll.session import STATE_STORE
from tillroll.sources.dataset import table_path
from tillroll.sources.schemas import SCHEMAS

# Compressed bytes of a feed's files for each part of a stream: about half a million ledger rows.
PART_BYTES = 8 << 20


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Files of table ``name`` as a stream, oldest first, read with the declared schema.

    ``<name>.parquet`` may be a folder that files keep arriving in, or a single file in the
    data-set folder; in the latter case the data-set folder is watched for that name.
    """
    path = table_path(data_dir, name)
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def start(writer: DataStreamWriter, checkpoint: str, until_caught_up: bool = True, every: str = "1 minute") -> StreamingQuery:
    """Start a stream with its checkpoint.  With ``until_caught_up`` it processes what has
    arrived and stops (``availableNow``); otherwise it keeps running on a timer."""
    session = SparkSession.getActiveSession()
    if session and "RocksDB" not in session.conf.get("spark.sql.streaming.stateStore.providerClass", ""):
        warnings.warn("stream state is kept in the executors' heap; see tillroll.session.RECOMMENDED_CONF", stacklevel=2)
    writer = writer.option("checkpointLocation", checkpoint)
    if until_caught_up:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=every).start()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, which timers need, whatever the session's setting."""
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, STATE_STORE)
    try:
        yield
    finally:
        spark.conf.set(setting, before) if before else spark.conf.unset(setting)


@contextmanager
def parts_for_backlog(spark: SparkSession, data_dir: str, name: str) -> Iterator[None]:
    """Streams started inside work in as many parts as table ``name`` needs to keep each small.

    Spark cuts a stream's state and batches into ``spark.sql.shuffle.partitions`` parts, whatever
    their size, and keeps to the number that the stream first started with.
    """
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    waiting = fs.getContentSummary(path).getLength() if fs.exists(path) else 0
    spark.conf.set(setting, str(max(int(before), -(-waiting // PART_BYTES))))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for caught-up streams to finish, raising the first failure."""
    for query in queries:
        query.awaitTermination()
