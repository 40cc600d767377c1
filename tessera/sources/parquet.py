"""Parquet sinks and the files behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` to a Parquet folder: overwrite, append, ignore or fail if present."""
    df.write.mode(mode).parquet(path)


def file_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Rows and bytes per data file of a Parquet folder.

    Uses the hidden ``_metadata`` column of the file source, so it is one
    distributed scan that reads no data columns.
    """
    df = spark.read.parquet(path)
    return df.groupBy(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_size").alias("bytes")
    ).agg(F.count(F.lit(1)).alias("rows")).select("file_name", "rows", "bytes")
