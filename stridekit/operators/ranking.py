"""Ranking helpers: per-group top-k, latest row per key, and a distributed global rank.

Per-group top-k uses ``row_number`` with a literal bound, which Spark turns
into a partial ``WindowGroupLimit`` before the shuffle: each map task keeps
at most k rows per group, so a group holding a third of all rows does not
flood one reducer.  The global rank never sorts everything in one task; it
range-partitions, counts rows per partition and offsets each partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PARTITION_SHIFT = 33  # monotonically_increasing_id = partition index << 33 | row index


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int | None,
                    name: str = "rank", offset: int = 0) -> DataFrame:
    """Rows ranked offset+1 .. offset+k within each group (all rows from offset+1 when k is None)."""
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(name, F.row_number().over(w))
    if k is not None:
        ranked = ranked.filter(F.col(name) <= offset + k)
    if offset:
        ranked = ranked.filter(F.col(name) > offset)
    return ranked


def latest_per_key(df: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    """The first row of each key under ``order`` (one row per key)."""
    return top_k_per_group(df, key, order, 1, name="_latest").drop("_latest")


def payload_order() -> list[Column]:
    """Newest fetch first, then the higher page; equal fetches of different content
    fall back to the higher owner id and sync run id, so the choice is deterministic."""
    return [F.col("fetched_at").desc_nulls_last(), F.col("page").desc_nulls_last(),
            F.col("athlete_id").desc_nulls_last(), F.col("sync_job_id").desc_nulls_last()]


# The same order in SQL, for the reference queries.
PAYLOAD_ORDER_SQL = "fetched_at DESC NULLS LAST, page DESC NULLS LAST, athlete_id DESC NULLS LAST, " \
    "sync_job_id DESC NULLS LAST"


def latest_payload(payloads: DataFrame) -> DataFrame:
    """One API payload row per non-NULL id: the latest fetch, then the higher page."""
    return latest_per_key(payloads.filter(F.col("id").isNotNull()), ["id"], payload_order())


def global_rank(spark: SparkSession, df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Rank 1..n over the whole table in ``order`` without a single-task window.

    The table is range-sorted across partitions; each row gets its partition
    index and its position inside the partition; a small table of partition
    sizes (one row per partition, so bounded by the partition count) gives
    each partition its starting offset.  The sorted rows are checkpointed to
    the shared checkpoint folder so both passes see the same partitions.
    """
    from stridekit.session import checkpoint_root

    checkpoint_root(spark)
    sorted_ = (df.orderBy(*order)
               .withColumn("__rank_pid", F.spark_partition_id())
               .withColumn("__rank_pos", F.monotonically_increasing_id()
                           - F.shiftleft(F.spark_partition_id().cast("bigint"), PARTITION_SHIFT))
               .checkpoint(eager=True))
    sizes = sorted_.groupBy("__rank_pid").agg(F.count(F.lit(1)).alias("__rank_n"))
    offsets = sizes.withColumn(
        "__rank_off", F.coalesce(F.sum("__rank_n").over(Window.orderBy("__rank_pid").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)))
    return (sorted_.join(F.broadcast(offsets.select("__rank_pid", "__rank_off")), "__rank_pid")
            .withColumn(name, (F.col("__rank_off") + F.col("__rank_pos") + 1).cast("bigint"))
            .drop("__rank_pid", "__rank_pos", "__rank_off"))


def smallest_values(df: DataFrame, group: list[str], col: str, n: int, name: str) -> DataFrame:
    """Per group, an ascending array of its ``n`` smallest distinct non-NULL values of ``col``.

    Values are deduplicated on (group, value), so a group holding a third
    of all rows spreads over many tasks; the partial top-n then sends at most
    ``n`` values per task to the group, and only those are collected.
    """
    values = df.select(*group, col).filter(F.col(col).isNotNull()).distinct()
    top = top_k_per_group(values, group, [F.col(col).asc()], n, name="_pos")
    return top.groupBy(*group).agg(F.array_sort(F.collect_list(col)).alias(name))


def earlier_max(df: DataFrame, group: list[str], time: str, tie: str, value: str, name: str) -> DataFrame:
    """Adds ``name``: the largest ``value`` among the rows of the group that come before in (time, tie) order.

    Days are reduced to their largest value first, and the running maximum
    over earlier days is joined back.  Only the rows of one day are ordered
    in one task, never the whole history of a group.
    """
    keyed = df.withColumn("_group", F.struct(*group)).withColumn("_day", F.to_date(time))
    earlier_days = Window.partitionBy("_group").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = keyed.groupBy("_group", "_day").agg(F.max(value).alias("_top")).select(
        "_group", "_day", F.max("_top").over(earlier_days).alias("_before"))
    same_day = Window.partitionBy("_group", "_day").orderBy(time, tie).rowsBetween(Window.unboundedPreceding, -1)
    return keyed.join(days, ["_group", "_day"]) \
        .withColumn(name, F.greatest("_before", F.max(value).over(same_day))).drop("_group", "_day", "_before")
