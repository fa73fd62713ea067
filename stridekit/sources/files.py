"""Writing tables and reading them back: Parquet folders, month layout, JSON pages, CSV exports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stridekit.schemas import api_activity_schema


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write a table to a folder that must not exist yet (or append with ``mode='append'``)."""
    df.write.mode(mode).parquet(path)
    return path


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_by_month(activities: DataFrame, path: str, partitions: int | None = None) -> str:
    """Lay activities out by UTC month of ``activity_date``, sorted by athlete and date in each month.

    ``repartitionByRange`` on (month, athlete, date) gives each task a
    contiguous slice, so each month folder holds files in athlete-then-date
    order and a big month splits across several files instead of one task.
    """
    n = partitions or int(activities.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid = (activities.withColumn("month", F.trunc(F.to_date("activity_date"), "month"))
            .repartitionByRange(n, "month", "athlete_id", "activity_date")
            .sortWithinPartitions("month", "athlete_id", "activity_date"))
    laid.write.partitionBy("month").parquet(path)
    return path


def read_by_month(spark: SparkSession, path: str, schema: StructType, months: list[str] | None = None) -> DataFrame:
    """Read the month layout back; a month filter prunes folders."""
    full = StructType(schema.fields + StructType.fromDDL("month date").fields)
    df = spark.read.schema(full).option("basePath", path).parquet(path)
    if months:
        df = df.filter(F.col("month").isin([F.lit(m).cast("date") for m in months]))
    return df


def write_api_json(payloads: DataFrame, path: str) -> str:
    """Write API activity rows as JSON Lines with the API field names and nesting."""
    payloads.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path)
    return path


def read_api_json(spark: SparkSession, path: str, with_landing: bool = True, multiline: bool = False) -> DataFrame:
    """Read API activity objects (JSON Lines, or JSON arrays with ``multiline``) with the explicit schema."""
    return spark.read.schema(api_activity_schema(with_landing)).option("multiLine", multiline).json(path)


def owner_from_path(path_col) -> F.Column:
    """The athlete id in an ``athlete_id=<n>`` folder of a file path."""
    return F.regexp_extract(path_col, r"athlete_id=([0-9]+)", 1).try_cast("bigint")

