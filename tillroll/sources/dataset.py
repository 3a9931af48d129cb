"""A data set is a folder holding one Parquet file (or folder) per table, named ``<table>.parquet``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.schemas import SCHEMAS

TABLES = ("purchases", "menu", "loyalty_members", "customer_transactions", "customer_nodes", "regions")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data set, read with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def bind_dataset(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read every table of a data set and make each available to SQL under its own name."""
    frames = {}
    for name in TABLES:
        frame = read_table(spark, data_dir, name)
        frame.createOrReplaceTempView(name)
        frames[name] = frame
    return frames


def dataset_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bind a data set and report the number of rows of each table (repeats and nulls included)."""
    frames = bind_dataset(spark, data_dir)
    counts = [
        frame.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, frame in frames.items()
    ]
    return reduce(DataFrame.unionByName, counts)
