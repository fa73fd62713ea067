"""Weekly training totals that stay right while activities stream in and later fetches correct them.

A first stream keeps the latest valid fetch of each activity as state.  When
a newer one arrives, it takes back what the old one added to its athlete's
week and adds the new values: a few signed rows, whatever the table's size.
Python takes in many activities per call, as a call costs more than a fetch.
A second stream sums these rows by athlete and week and publishes the weeks
that changed.  Fetches may come in any order and be repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from stridekit.operators.ranking import latest_per_key
from stridekit.plans.ingest import checked_payloads
from stridekit.schemas import api_activity_schema
from stridekit.streaming.versions import BEFORE_FIRST, version_path

# The latest fetch of an activity: what decides which fetch is the latest, then its values.
FETCH = "fetched bigint, page bigint, athlete_id bigint, sync_job_id string, week bigint, cents bigint, seconds bigint"
# What a fetch adds to a week (1 activity) or takes back from it (-1).
SIGNED = "athlete_id bigint, week bigint, activities bigint, cents bigint, seconds bigint"
CHANGE = "athlete_id bigint, week_start date, activities bigint, distance decimal(22,2), moving_time bigint"
# Activities are dealt by id into this many groups; it must stay the same for as long as a stream's state is kept.
GROUPS = 4096
STATE_ON_DISK = {"spark.sql.streaming.stateStore.providerClass":
                 "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Session settings for the streams started inside."""
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def valid_fetches(payloads: DataFrame) -> DataFrame:
    """Fetches that a sync would load, with the columns of ``FETCH`` and id, none of them null."""
    rows = checked_payloads(payloads).filter(F.size("errors") == 0)
    none = F.lit(-1).cast("bigint")
    return rows.select(
        F.coalesce(F.unix_micros("fetched_at"), none).alias("fetched"), F.coalesce(F.col("page").cast("bigint"), none).alias("page"),
        F.coalesce("athlete_id", none).alias("athlete_id"), F.coalesce("sync_job_id", F.lit("")).alias("sync_job_id"),
        F.unix_date(F.to_date(F.date_trunc("week", "activity_date"))).cast("bigint").alias("week"),
        (F.col("distance") * 100).cast("bigint").alias("cents"), F.col("moving_time").cast("bigint").alias("seconds"), "id")


class Corrections(StatefulProcessor):
    """Signed contributions of a group of activities after new fetches of them."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.held = handle.getMapState("held", "id bigint", FETCH)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        latest: dict[int, tuple] = {}
        for *fetch, id_, _ in rows:
            latest[id_] = max(latest.get(id_, ()), tuple(fetch))
        for id_, new in latest.items():
            old = tuple(self.held.getValue((id_,)) or ())
            if new > old:
                self.held.updateValue((id_,), new)
                if (old[2:3], old[4:]) != (new[2:3], new[4:]):
                    for sign, f in ((1, new), (-1, old)):
                        if f:
                            yield Row(athlete_id=f[2], week=f[4], activities=sign, cents=sign * f[5], seconds=sign * f[6])

    def close(self) -> None:
        pass


def stream_weekly_totals(spark: SparkSession, landing: str, out: str, files_per_trigger: int | None = None) -> None:
    """Take in what has landed since the last run and publish the weeks that it changed.

    ``out`` keeps the progress and state of both streams, so that a run that
    was stopped at any point goes on without loss.
    """
    reader = spark.readStream.schema(api_activity_schema(with_landing=True))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    spark.createDataFrame([], CHANGE).write.mode("ignore").parquet(version_path(f"{out}/weeks", BEFORE_FIRST))
    fetches = valid_fetches(reader.json(landing)).withColumn("group", F.pmod(F.hash("id"), F.lit(GROUPS)))
    changes = fetches.groupBy("group").transformWithState(Corrections(), SIGNED, "append", "None")
    changes = changes.select("athlete_id", F.date_from_unix_date(F.col("week").cast("int")).alias("week_start"), "activities",
                             (F.col("cents") / F.lit(100).cast("decimal(3,0)")).cast("decimal(22,2)").alias("distance"),
                             F.col("seconds").alias("moving_time"))
    with settings(spark, STATE_ON_DISK):
        _finish(changes.writeStream.format("parquet").option("path", f"{out}/changes")
                .option("checkpointLocation", f"{out}/changes-progress"))
        weeks = spark.readStream.schema(CHANGE).parquet(f"{out}/changes").groupBy("athlete_id", "week_start").agg(
            F.sum("activities").alias("activities"), F.sum("distance").cast("decimal(22,2)").alias("distance"),
            F.sum("moving_time").alias("moving_time"))
        _finish(weeks.writeStream.outputMode("update").option("checkpointLocation", f"{out}/weeks-progress")
                .foreachBatch(lambda df, epoch: df.write.mode("overwrite").parquet(version_path(f"{out}/weeks", epoch))))


def _finish(writer) -> StreamingQuery:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def weekly_totals(spark: SparkSession, out: str) -> DataFrame:
    """The totals as last published, one row per athlete and week that holds an activity."""
    published = spark.read.schema(f"{CHANGE}, v int").parquet(f"{out}/weeks")
    return latest_per_key(published, ["athlete_id", "week_start"], [F.desc("v")]).filter("activities > 0").drop("v")
