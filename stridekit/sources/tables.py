"""Read the normalised tables with their explicit schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stridekit.schemas import schema
from stridekit.session import use_utc


def table_path(root: str, name: str) -> str:
    """Location of a table below a data folder."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema, in a UTC session."""
    use_utc(spark)
    return spark.read.schema(schema(name)).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Read several tables at once, in the order named."""
    return [read_table(spark, root, n) for n in names]
