"""Session helpers: a tuned local session for tests and tools, and the shared folder for job output."""

from __future__ import annotations

from pyspark.sql import SparkSession

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Settings every session of this library relies on.  UTC keeps date truncation and the
# "00:00 UTC of the order date" rules independent of the machine's zone; AQE re-plans joins
# (broadcast when the measured side is small, skew splitting when one key is hot).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Streams that remember every row seen keep their state on disk, not in the executors' heap.
    "spark.sql.streaming.stateStore.providerClass": STATE_STORE,
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tillroll", extra: dict | None = None) -> SparkSession:
    """A local session with the library's settings, for tests and single-machine runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors share, as named by ``spark.checkpoint.dir``.

    Jobs publish their tables and streaming checkpoints below it, so a rerun or a restart in
    a new application finds them again.  The configured folder is used as given; when only
    ``SparkContext.setCheckpointDir`` was called (as tests do), that folder is used.  The
    library never picks one itself.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder that every executor can reach")
    return folder.rstrip("/")
