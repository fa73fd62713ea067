"""Streams: replays change nothing, late rows take their place in time, a batch writes only its own rows."""

import json
import os
import random

from pyspark.sql import functions as F

from stridekit.operators.ingest import normalize_api_athletes
from stridekit.operators.memory import merge_memory, with_merged_memory
from stridekit.operators.retrieval import embed_activities
from stridekit.schemas import schema
from stridekit.session import new_work_path
from stridekit.streaming import memory
from tests.test_loaded_columns import api_rows

DAY = "2025-01-01 00:00:00"


def fetched(spark, rows, day):
    """Made-up API activities as fetched on a day of January 2025, on gear ``g<id>``."""
    return api_rows(spark, rows).withColumn("fetched_at", F.lit(f"2025-01-{day:02} 00:00:00").cast("timestamp")) \
        .withColumn("gear_id", F.concat(F.lit("g"), F.col("id")))


def speeds(table):
    return {r.id: float(r.average_speed) for r in table.select("id", "average_speed").collect()}


def test_late_memory_updates_take_their_place_in_time(spark):
    """Made-up updates in any order and with repeats, against one fold over all of them."""
    profiles = spark.createDataFrame([(1, '{"goals":{"race":"none","old":[1]},"n":1}', '{"tone":"dry"}'), (3, "{}", None)],
                                     "athlete_id bigint, core_memory string, preferences string")
    draw = random.Random(2)
    said = [{"goals": {"race": "marathon"}}, {"goals": {"race": None, "weeks": 16.50}}, {"goals": "rest"}, {"goals": {}},
            {"personal": {"name": "Zoë \"Z\""}}, {"key_conversation": {"topic": "shoes"}}, {}]
    rows = [(draw.randint(1, 2), day, json.dumps(draw.choice(said) | {"key_conversation": {"day": day}} if day % 3 else draw.choice(said)))
            for day in range(90)] + [(1, 95, "no JSON"), (2, 96, "[1]")]
    table = lambda part: spark.createDataFrame(part, "athlete_id bigint, id bigint, update string").withColumn(
        "timestamp", F.timestamp_seconds(F.col("id") * 86400))
    landing, out, checkpoint = (new_work_path(spark, n) for n in ("landing", "memory", "checkpoint"))
    order = draw.sample(rows, len(rows))
    for part in (order[:30], order[20:60], order[60:]):
        table(part).coalesce(2).write.mode("append").json(landing)
        memory.stream_memory(spark, landing, out, checkpoint, profiles, DAY, files_per_trigger=1).awaitTermination()
    got = {r.athlete_id: (json.loads(r.core_memory), r.preferences) for r in memory.current_profiles(spark, out, profiles).collect()}
    whole = with_merged_memory(profiles, merge_memory(profiles, table(rows), DAY, ["timestamp", "id"]))
    assert got == {r.athlete_id: (json.loads(r.core_memory), r.preferences) for r in whole.collect()}
    assert set(got) == {1, 2, 3} and len(got[1][0]["key_conversations"]) == 20


def test_repeated_api_athletes_give_one_row(spark):
    # Made-up athlete objects.
    rows = [(1, "old", "2024-01-01T00:00:00Z"), (1, "new", "2024-02-01T00:00:00Z"), (1, "none", None), (2, "b", None)]
    objects = spark.createDataFrame(rows, "id bigint, username string, updated_at string").select(
        "*", *[F.lit(None).cast("string").alias(c) for c in ("firstname", "lastname", "city", "state", "country", "sex",
                                                           "created_at")],
        *[F.lit(None).cast("boolean").alias(c) for c in ("premium", "summit")],
        *[F.lit(0).alias(c) for c in ("follower_count", "friend_count")], F.lit(None).cast("int").alias("resource_state"))
    got = {r.id: (r.username, r.follower_count, r.resource_state) for r in normalize_api_athletes(objects).collect()}
    assert got == {1: ("new", None, 2), 2: ("b", None, 2)}


def test_each_activity_text_goes_to_the_model_once(spark):
    calls = spark.sparkContext.accumulator(0)

    def embedder(texts):
        calls.add(len(texts))
        return [[1.0, float(len(t))] for t in texts]

    activities = spark.createDataFrame([(i,) for i in range(12)], "id bigint").select(
        *[F.col("id") if f.name == "id" else F.lit(None).cast(f.dataType).alias(f.name) for f in schema("activities")])
    table, failed = embed_activities(activities, spark.createDataFrame([], schema("activity_embeddings")), embedder)
    assert (table.count(), failed.count(), calls.value) == (12, 0, 12)
