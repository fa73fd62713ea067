"""Activities stored by month, where a merge writes only the months that it changes.

Each merge writes the new content of its months to a folder of its own and
then one small record of what it changed.  The newest record of a month names
the folder that holds it, so readers see a merge whole or not at all, a merge
that was cut off can be run again, and the files of all other months are
never touched.  Folders that no record names any more can be removed at will.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stridekit.operators.merge import upsert
from stridekit.session import new_work_path
from stridekit.sources.files import read_parquet, write_by_month, write_parquet

RECORD = "batch string, at bigint, month date, folder string, rows bigint, added bigint, changed bigint, arrived bigint, departed bigint"
SMALL_MERGE = 200_000    # rows that every task can hold
COUNTS = ["added", "changed", "arrived", "departed"]


def month_of(date: str) -> Column:
    return F.trunc(F.to_date(date), "month")


class MonthStore:
    """A table of activities (id, activity_date, more columns) in folders by UTC month of the date.

    Each id is there once, and every activity has a date.  One process may
    merge at a time; any number may read.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.path, self.schema = spark, path, schema
        self.current = {r.month: r for r in self.records().groupBy("month").agg(
            F.max_by(F.struct("at", "folder", "rows"), "at").alias("r")).select("month", "r.*").collect()}

    @classmethod
    def create(cls, activities: DataFrame, path: str) -> MonthStore:
        """Lay out ``activities`` at the new folder ``path``."""
        spark = activities.sparkSession
        spark.createDataFrame([], RECORD).write.parquet(f"{path}/records")
        store = cls(spark, path, activities.schema)
        sizes = activities.groupBy(month_of("activity_date")).count().collect()
        store._publish(activities, "", [(month, n, n, 0, 0, 0) for month, n in sizes])
        return store

    def records(self) -> DataFrame:
        """One row per merge and month that it changed, with the number of activities it added, changed and moved."""
        return self.spark.read.schema(RECORD).parquet(f"{self.path}/records")

    def read(self, months=None) -> DataFrame:
        """The table, or only its ``months`` (first days); no other folder is opened."""
        folders = [f"{r.folder}/month={m}" for m, r in self.current.items() if r.rows and (months is None or m in months)]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _publish(self, rows: DataFrame, batch: str, changes: list[tuple], in_place: bool = False) -> None:
        """Write all ``rows`` of the changed months, then the record that makes them current.

        Rows that come month by month, as they were stored, are written ``in_place``: by the tasks that hold them.
        """
        at = 1 + max((r.at for r in self.current.values()), default=0)
        folder = f"{self.path}/{uuid.uuid4().hex}"
        if in_place:
            rows.withColumn("month", month_of("activity_date")).sortWithinPartitions("month", "athlete_id", "activity_date") \
                .write.partitionBy("month").parquet(folder)
        else:
            write_by_month(rows, folder)
        record = self.spark.createDataFrame([(batch, at, month, folder, *counts) for month, *counts in changes], RECORD)
        record.coalesce(1).write.mode("append").parquet(f"{self.path}/records")
        self.current |= {r.month: r for r in record.collect()}

    def merge(self, rows: DataFrame, batch: str, as_of=None) -> None:
        """Add the new ids of ``rows`` (one per id) and overwrite the columns that they carry in known ones.

        An activity whose date moves to another month leaves the old one.
        Rows that change nothing are not written, so merging a batch again
        at once writes nothing.
        """
        carried = rows.columns
        stored = self.read().select(F.col("id"), month_of("activity_date").alias("was"), F.struct(*carried).alias("old"))
        # Only known ids of the batch leave the tasks that read the table.
        stored = stored.join(rows.select("id"), "id", "left_semi")
        month = month_of("activity_date").alias("month")
        found = rows.select("*", month, F.struct(*carried).alias("new")).join(stored, "id", "left")
        moved = found.filter(F.col("old").isNull() | ~F.col("new").eqNullSafe(F.col("old"))).drop("old", "new")
        moved = read_parquet(self.spark, write_parquet(moved, new_work_path(self.spark, "merge_changes")))
        kind = F.when(F.col("was").isNull(), "added").when(F.col("was") == F.col("month"), "changed").otherwise("arrived")
        left = moved.filter("was != month").select(F.col("was").alias("month"), F.lit("departed").alias("kind"))
        counts = moved.select("month", kind.alias("kind")).union(left).groupBy("month").agg(
            *[F.count_if(F.col("kind") == c).alias(c) for c in COUNTS]).collect()
        if counts:
            before = {month: r.rows for month, r in self.current.items()}
            small = sum(c.added + c.changed + c.arrived for c in counts) <= SMALL_MERGE
            changes = F.broadcast(moved.select(*carried)) if small else moved.select(*carried)
            whole = upsert(self.read({c.month for c in counts}), changes, ["id"], as_of)
            self._publish(whole, batch, [(c.month, before.get(c.month, 0) + c.added + c.arrived - c.departed, *c[1:]) for c in counts],
                          in_place=small)
