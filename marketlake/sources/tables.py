"""Reading the input tables, each stored as ``{root}/{name}.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def rows_of(spark: SparkSession, root: str, name: str, *platforms: str) -> DataFrame:
    """Read a table, keeping only the given platforms (pushed down to the scan)."""
    df = read_table(spark, root, name)
    if platforms:
        df = df.where(df["platform"].isin(list(platforms)))
    return df
