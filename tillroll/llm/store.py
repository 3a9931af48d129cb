"""Tables that a job writes between its steps, in the folder that all executors share.

A step that several later steps read is written once as Parquet below ``spark.checkpoint.dir``
and read back.  That cuts its lineage, so a lost executor costs only the step at hand, and it
gives the planner the true size of the table.  Tables are never overwritten; the folder's own
retention removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import shared_dir


# Spark deletes the shuffle files of a finished write when this is on, not whenever the driver
# happens to collect garbage.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that nothing uses yet."""
    return f"{shared_dir(spark)}/tillroll/steps/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder and return it as read from there."""
    spark = df.sparkSession
    path = new_folder(spark, name)
    before = spark.conf.get(CLEAN_UP, "false")
    spark.conf.set(CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)
