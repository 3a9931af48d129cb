"""Publishing job output as immutable table versions.

A table is a folder; every write adds a new version folder beneath it and never touches an
existing one.  A version counts only once Spark's commit protocol has written its
``_SUCCESS`` marker, so a job stopped half-way leaves nothing readers can see, and a rerun
simply publishes a newer version: the table is replaced without deleting or appending.
Versions are numbered, each one above the highest
present, so no machine's clock decides which is the newest.  Old versions are left to the
storage's own retention tooling.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def _version_number(name: str) -> int:
    found = re.match(r"(\d{12})-", name)
    return int(found[1]) if found else 0


def next_version_name(spark: SparkSession, table_dir: str) -> str:
    """A name that sorts after every version of the table, unfinished ones included."""
    fs, root = _fs(spark, table_dir)
    present = [_version_number(s.getPath().getName()) for s in fs.listStatus(root)] if fs.exists(root) else []
    return f"{max(present, default=0) + 1:012d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as a new version of the table at ``table_dir``; returns the version folder."""
    path = f"{table_dir.rstrip('/')}/{next_version_name(df.sparkSession, table_dir)}"
    df.write.mode("errorifexists").parquet(path)
    return path


def folder_names(spark: SparkSession, table_dir: str) -> list[str]:
    """Names of the folders below ``table_dir``, finished or not, from one listing."""
    fs, root = _fs(spark, table_dir)
    found = [s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()] if fs.exists(root) else []
    return sorted(name for name in found if not name.startswith(("_", ".")))


def is_committed(spark: SparkSession, table_dir: str, name: str) -> bool:
    """Whether the write of folder ``name`` has finished."""
    fs, marker = _fs(spark, f"{table_dir}/{name}/_SUCCESS")
    return fs.exists(marker)


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    """The newest committed version folder of a table, or None when it has none."""
    newest_first = sorted(folder_names(spark, table_dir), key=lambda n: (_version_number(n), n), reverse=True)
    name = next((n for n in newest_first if is_committed(spark, table_dir, n)), None)
    return name and f"{table_dir.rstrip('/')}/{name}"


def read_latest(spark: SparkSession, table_dir: str, schema: str | None = None) -> DataFrame | None:
    """The current content of a table, or None when nothing has been published yet."""
    path = latest_version(spark, table_dir)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path)


def publish(spark: SparkSession, df: DataFrame, table_dir: str) -> DataFrame:
    """Write a new version and return it read back, so callers continue from the stored table
    rather than from the plan that produced it."""
    path = write_version(df, table_dir)
    return spark.read.parquet(path)


def output_root(spark: SparkSession, data_dir: str) -> str:
    """Where jobs run on ``data_dir`` publish their tables: below the shared folder the session
    names in ``spark.checkpoint.dir``, one sub-folder per input data set."""
    from tillroll.session import shared_dir

    label = re.sub(r"[^A-Za-z0-9]+", "_", data_dir.strip("/")) or "root"
    # Paths that differ only in punctuation must not share a folder.
    digest = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/tillroll/{label}-{digest}"
