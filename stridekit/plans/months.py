"""Sync batches merged into a table by month, each at the cost of the months that it changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.operators.ranking import PAYLOAD_ORDER_SQL, latest_per_key, payload_order
from stridekit.plans.ingest import API_NORMALIZED_SQL, AS_OF, SYNC_VALID_SQL, SYNCED, SYNCED_VALUES, checked_payloads
from stridekit.session import new_work_path
from stridekit.sources.files import read_parquet, write_parquet
from stridekit.sources.month_store import COUNTS, MonthStore, month_of
from stridekit.sources.tables import read_table


def merge_fetches(store: MonthStore, payloads: DataFrame, as_of=AS_OF) -> str:
    """Merge fetched activities into ``store``, a month of fetches at a time, oldest first.

    Returns the folder of the rejected rows with their reasons.
    """
    spark = store.spark
    checked = checked_payloads(payloads).withColumn("batch", month_of("fetched_at"))
    checked = read_parquet(spark, write_parquet(checked, new_work_path(spark, "sync_checked")))
    rejects = write_parquet(checked.filter(F.size("errors") > 0), new_work_path(spark, "sync_rejects"))
    latest = latest_per_key(checked.filter(F.size("errors") == 0), ["batch", "id"], payload_order()).select("batch", *SYNCED)
    path = new_work_path(spark, "sync_batches")
    latest.write.partitionBy("batch").parquet(path)
    latest = spark.read.schema(latest.schema).parquet(path)
    for month, in latest.select("batch").distinct().orderBy("batch").collect():
        store.merge(latest.filter(F.col("batch") == month).drop("batch"), str(month), as_of)
    return rejects


def merge_activities_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Activities added, changed and moved by each month of fetches, per month of the table."""
    store = MonthStore.create(read_table(spark, root, "activities"), new_work_path(spark, "activities_by_month"))
    merge_fetches(store, read_table(spark, root, "api_activity_payloads"))
    return store.records().filter("batch != ''").select(F.to_date("batch").alias("batch_month"), "month", *COUNTS)


_VALUES = f"struct_pack({', '.join(f'{c} := {c}' for c in SYNCED_VALUES)})"

MERGE_ACTIVITIES_BY_MONTH_SQL = f"""
WITH n AS ({API_NORMALIZED_SQL}),
     b AS (SELECT *, CAST(date_trunc('month', fetched_at) AS DATE) AS batch_month FROM n WHERE {SYNC_VALID_SQL}
           QUALIFY row_number() OVER (PARTITION BY id, batch_month ORDER BY {PAYLOAD_ORDER_SQL}) = 1),
     states AS (SELECT CAST(NULL AS DATE) AS batch_month, id, CAST(date_trunc('month', activity_date) AS DATE) AS month,
                       {_VALUES} AS v FROM activities
                UNION ALL SELECT batch_month, id, CAST(date_trunc('month', activity_date) AS DATE), {_VALUES} FROM b),
     steps AS (SELECT *, lag(month) OVER w AS was, lag(v) OVER w AS old FROM states
               WINDOW w AS (PARTITION BY id ORDER BY batch_month NULLS FIRST)),
     events AS (SELECT batch_month, month, CASE WHEN was IS NULL THEN 'added' WHEN was <> month THEN 'arrived'
                                                WHEN v IS DISTINCT FROM old THEN 'changed' END AS kind
                FROM steps WHERE batch_month IS NOT NULL
                UNION ALL SELECT batch_month, was, 'departed' FROM steps WHERE batch_month IS NOT NULL AND was <> month)
SELECT batch_month, month, {', '.join(f"count(*) FILTER (WHERE kind = '{c}') AS {c}" for c in COUNTS)}
FROM events WHERE kind IS NOT NULL GROUP BY batch_month, month
"""
