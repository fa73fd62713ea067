"""Exact deduplication with keyed streaming state.

Documents arrive as small events: the SHA-256 of the text, its length and
the document's id.  A stateful stream keeps one entry per digest in RocksDB,
on disk and without expiry: the largest id seen, how many rows had this
digest, and the id by which the text is found again.  Every digest that was
hit more than once has the full texts compared, byte by byte.  All of it is
DataFrame work; grouping combines rows before the shuffle, so a text that
makes up a third of the corpus costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.llm.staging import stage
from stridekit.session import new_work_path

# State on disk.  Without preallocation, and with one bound on memory for all partitions of an executor: each
# partition would otherwise take megabytes of both, however small it is.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "128",
}


def text_digests(docs: DataFrame) -> DataFrame:
    """One event per row of ``docs``: doc_id, text_sha256 and n_bytes; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.sha2(text, 256).alias("text_sha256"), F.octet_length(text).alias("n_bytes"))


def fold_stream(spark: SparkSession, events: DataFrame, state_path: str, out_path: str) -> None:
    """Fold a stream of digest events into the keyed state at ``state_path``.

    Each micro-batch writes the entries that it changed to its own folder of
    ``out_path``; a batch that is replayed overwrites its own folder only.
    A later run with the same ``state_path`` goes on from the stored state.
    """
    entries = (events.groupBy("text_sha256", "n_bytes")
               .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))

    def store(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/epoch={epoch}")

    before = {k: spark.conf.get(k, None) for k in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        (entries.writeStream.outputMode("update").foreachBatch(store)
         .option("checkpointLocation", state_path).trigger(availableNow=True).start().awaitTermination())
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def deduplicate(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): which document stays of those with the same text.

    Returns doc_id, keep_id (the largest id of the group), group_size (rows,
    repeated rows counted), kept and text_sha256.  Null and empty texts form
    one group.  A null id ranks below any other id.  Other columns are
    ignored; an empty table gives an empty result.  Should two different
    texts ever share a digest and a length, the job stops with an error.
    """
    spark = docs.sparkSession
    events = stage(text_digests(docs), "digests")
    out = new_work_path(spark, "digest-entries")
    source = events.inputFiles()
    if not source:
        return _decide(events, events.groupBy("text_sha256", "n_bytes").agg(
            F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), docs)
    stream = spark.readStream.schema(events.schema).parquet(source[0].rsplit("/", 1)[0])
    fold_stream(spark, stream, new_work_path(spark, "digest-state"), out)
    schema = "text_sha256 string, n_bytes int, keep_id bigint, group_size bigint, epoch int"
    entries = (spark.read.schema(schema).parquet(out).groupBy("text_sha256", "n_bytes")
               .agg(F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size")))
    return _decide(events, entries, docs)


def _decide(events: DataFrame, entries: DataFrame, docs: DataFrame) -> DataFrame:
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text")).withColumn("text_sha256", F.sha2("text", 256))
    entries = stage(entries, "digest-totals")
    hits = entries.filter("group_size > 1").select("text_sha256").distinct()
    compared = (texts.join(hits, "text_sha256", "left_semi").groupBy("text_sha256")
                .agg((F.min("text") == F.max("text")).alias("same")))
    same = F.when(F.col("same") | F.col("same").isNull(), F.col("doc_id").eqNullSafe(F.col("keep_id")))
    judged = stage(entries.join(compared, "text_sha256", "left"), "digest-entries-compared")
    return (events.join(judged, ["text_sha256", "n_bytes"])
            .select("doc_id", "keep_id", "group_size",
                    same.otherwise(F.raise_error(F.lit("different texts share a digest"))).alias("kept"),
                    "text_sha256"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; of repeated rows of one id and text, one stays."""
    kept = deduplicate(docs).filter("kept").select(
        F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_sha256")).distinct()
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs["doc_id"].alias("row_id"),
                       F.sha2(F.coalesce(docs["text"], F.lit("")), 256).alias("row_sha256"))
    on = F.col("row_id").eqNullSafe(F.col("kept_id")) & (F.col("row_sha256") == F.col("kept_sha256"))
    return (rows.join(kept, on, "left_semi").dropDuplicates(["row_id", "row_sha256"]).select("row.*"))
