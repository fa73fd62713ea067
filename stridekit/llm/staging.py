"""Intermediate tables in the shared work folder.

A staged table is written once and read back.  That cuts the lineage, so a
lost executor costs a re-read and not a recomputation, and it keeps later
scans from repeating expensive work.  A join of two staged tables can also be
split where a key is frequent, which Spark can't do next to an aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stridekit.session import new_work_path


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared work folder and return the stored table."""
    spark = df.sparkSession
    path = new_work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
