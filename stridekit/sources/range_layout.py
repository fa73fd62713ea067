"""Activities laid out so that both one athlete's years and one month of all athletes open few files.

Athletes and dates are each cut into ranges of about equal size, and the bits
of the two range numbers are interleaved.  Rows that are close on this curve
are close in both, so a file of neighbouring rows covers few athletes and a
short time.  A small index has the bounds of every file.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.schemas import schema

def _range_number(value: Column, bounds: list[float]) -> Column:
    """Number of ``bounds`` at or below the value."""
    return F.size(F.filter(F.lit(bounds), lambda b: b <= value))


def curve_place(df: DataFrame, bits: int) -> Column:
    """Place of a row on the curve over athlete_id and activity_date; ranges follow the rows of ``df``."""
    athlete, date = F.col("athlete_id").cast("double"), F.unix_seconds("activity_date").cast("double")
    cuts = [i / (1 << bits) for i in range(1, 1 << bits)]
    bounds = df.agg(*[F.percentile_approx(c, cuts, 1000).alias(n) for c, n in ((athlete, "a"), (date, "d"))]).first()
    a, d = (_range_number(c, list(b or [])) for c, b in ((athlete, bounds.a), (date, bounds.d)))
    place = F.lit(0)
    for bit in range(bits):
        place = place + F.shiftleft(F.shiftright(a, bit).bitwiseAND(1), 2 * bit + 1) + F.shiftleft(F.shiftright(d, bit).bitwiseAND(1), 2 * bit)
    return place


def write_for_ranges(activities: DataFrame, path: str, files: int) -> str:
    """Write ``activities`` to the new folder ``path`` in about ``files`` files along the curve, with their index.

    Each place of the curve goes to one task.  Where a very active athlete
    fills a place, it is written in several files.
    """
    bits = max(1, math.ceil(math.log2(files) / 2))
    most = max(1, 2 * activities.count() // files)
    laid = activities.withColumn("_place", curve_place(activities, bits)).repartitionByRange(files, "_place")
    laid.sortWithinPartitions("_place", "activity_date").drop("_place").write.option("maxRecordsPerFile", most).parquet(f"{path}/rows")
    rows = activities.sparkSession.read.schema(activities.schema).parquet(f"{path}/rows")
    rows.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("rows"), *[f(c).alias(f"{n}_{c}") for c in ("athlete_id", "activity_date") for f, n in (
            (F.min, "first"), (F.max, "last"))]).coalesce(1).write.parquet(f"{path}/index")
    return path


def files_of_range(spark: SparkSession, path: str, athletes: tuple[int, int] | None = None,
                   dates: tuple[datetime, datetime] | None = None) -> list[str]:
    """Files that can hold activities of ``athletes`` (first and last id) and ``dates`` (from, and before)."""
    index = spark.read.parquet(f"{path}/index")
    if athletes:
        index = index.filter((F.col("last_athlete_id") >= athletes[0]) & (F.col("first_athlete_id") <= athletes[1]))
    if dates:
        index = index.filter((F.col("last_activity_date") >= dates[0]) & (F.col("first_activity_date") < dates[1]))
    return [r.file for r in index.select("file").collect()]


def read_range(spark: SparkSession, path: str, athletes: tuple[int, int] | None = None,
               dates: tuple[datetime, datetime] | None = None) -> DataFrame:
    """Activities of ``athletes`` and ``dates``; only files that can hold some are opened."""
    files = files_of_range(spark, path, athletes, dates)
    rows = spark.read.schema(schema("activities")).parquet(*files) if files else spark.createDataFrame([], schema("activities"))
    if athletes:
        rows = rows.filter(F.col("athlete_id").between(*athletes))
    return rows.filter((F.col("activity_date") >= dates[0]) & (F.col("activity_date") < dates[1])) if dates else rows
