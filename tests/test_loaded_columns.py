"""Loads carry every value the table has a column for; bad numbers are rejected; memory merges keep valid JSON."""

import json

from pyspark.sql import functions as F

from stridekit.operators.coaching import exchanges
from stridekit.operators.memory import merge_memory, with_merged_memory
from stridekit.operators.merge import backfill_map_data
from stridekit.operators.quality import load_report
from stridekit.plans import ingest, retrieval
from stridekit.schemas import schema
from stridekit.sources.tables import read_table

DAY = "2025-01-01 00:00:00"


def api_rows(spark, rows):
    """Made-up API activities: (id, average speed, description), the rest filled in."""
    base = spark.createDataFrame(rows, "id bigint, average_speed double, description string")
    given = {"athlete_id": F.lit(7), "sync_job_id": F.lit("run"), "page": F.lit(1), "fetched_at": F.lit(DAY),
             "type": F.lit("Run"), "name": F.lit("Dawn run"), "start_date": F.lit("2024-05-01T06:00:00Z"),
             "distance": F.lit(5000.0), "total_elevation_gain": F.lit(42.5)}
    columns = [F.col(f.name) if f.name in base.columns else given.get(f.name, F.lit(None)) for f in schema("api_activity_payloads")]
    return base.select(*[c.cast(f.dataType).alias(f.name) for c, f in zip(columns, schema("api_activity_payloads"))])


def test_sync_loads_all_values_and_empties_or_rejects_what_does_not_fit(spark):
    none = spark.createDataFrame([], schema("activities"))
    gear = spark.createDataFrame([], schema("gear"))
    rows = api_rows(spark, [(1, 3.25, "easy"), (2, 123456.0, "typo"), (3, 2.0, "too far")]).withColumn(
        "distance", F.when(F.col("id") == 3, 1e13).otherwise(F.col("distance")))
    first = ingest.sync_payloads(spark, rows, none, gear)
    table = spark.read.schema(schema("activities")).parquet(first["activities"])
    row = table.orderBy("id").collect()
    assert [r.id for r in row] == [1, 2] and row[1].average_speed is None and row[1].description == "typo"
    assert (row[0].name, float(row[0].average_speed), float(row[0].elevation_gain), row[0].description) == (
        "Dawn run", 3.25, 42.5, "easy")
    rejected = spark.read.parquet(first["rejects"]).select("id", "errors").collect()
    assert [(r.id, r.errors) for r in rejected] == [(3, ["number_out_of_range"])]
    assert [(r.id, r.unfit) for r in spark.read.parquet(first["emptied"]).collect()] == [(2, ["average_speed"])]
    assert [tuple(r) for r in spark.read.parquet(first["failed_ids"]).collect()] == [("run", 3)]
    again = ingest.sync_payloads(spark, api_rows(spark, [(1, 4.0, None)]), table.filter("id = 1"), gear)
    row = spark.read.schema(schema("activities")).parquet(again["activities"]).first()
    assert (float(row.average_speed), row.description) == (4.0, "easy")


def test_one_bad_number_stops_neither_upserts_nor_backfills(spark):
    rows = api_rows(spark, [(1, 3.0, "a"), (2, 3.0, "b")]).withColumns({
        "distance": F.when(F.col("id") == 1, 1e13).otherwise(5000.0),
        "start_latlng": F.when(F.col("id") == 1, F.array(F.lit(100000.0), F.lit(8.5))).otherwise(F.array(F.lit(47.0), F.lit(8.5)))})
    paths = ingest.upsert_batch(spark, rows, spark.createDataFrame([], schema("activities")))
    table = spark.read.schema(schema("activities")).parquet(paths["activities"])
    assert {r.id: r.distance and float(r.distance) for r in table.collect()} == {1: None, 2: 5000.0}
    assert [tuple(r) for r in spark.read.parquet(paths["emptied"]).collect()] == [(1, ["distance"])]
    repaired, outcomes = backfill_map_data(table, rows, DAY)
    assert {r.id: (r.outcome, r.unfit) for r in outcomes.collect()} == {1: ("no_map", ["start_latitude"]), 2: ("updated", [])}
    assert repaired.count() == 2


def test_export_row_with_a_speed_out_of_range_loads_and_the_report_adds_up(spark, root):
    """Changed cells of one exported row: a speed, then a distance, that no column can hold."""
    raw = read_table(spark, root, "activity_export_rows")
    good = checked_export_rows_of(spark, root, raw).filter("size(errors) = 0").select("source_file", "line_no").first()
    one = raw.filter((F.col("source_file") == good.source_file) & (F.col("line_no") == good.line_no)).limit(1)
    for column, loads in (("average_speed", True), ("distance_1", False)):
        checked = checked_export_rows_of(spark, root, one.withColumn(column, F.lit("1e12"))).collect()
        assert [(r.unfit, r.errors) for r in checked] == [
            ([column.removesuffix("_1")], [] if loads else ["number_out_of_range"])]
    report = {r.metric: r.row_count for r in load_report(checked_export_rows_of(
        spark, root, one.withColumn("distance_1", F.lit("1e12")))).collect()}
    assert report == {"total": 1, "succeeded": 0, "failed": 1, "number_out_of_range": 1}


def checked_export_rows_of(spark, root, raw):
    return ingest.checked_export_rows(raw, read_table(spark, root, "activity_types"))


def test_export_load_carries_the_export_columns(spark, root):
    raw = read_table(spark, root, "activity_export_rows")
    paths = ingest.load_export_activities(spark, raw, read_table(spark, root, "activities"),
                                          read_table(spark, root, "activity_types"), read_table(spark, root, "gear"))
    new = spark.read.parquet(paths["activities"]).join(
        read_table(spark, root, "activities").select("id"), "id", "left_anti")
    row = new.agg(F.count("*").alias("n"), F.count("average_speed").alias("speed"), F.count("elevation_gain").alias("gain"),
                  F.count("start_time").alias("start"), F.count("calories").alias("calories")).first()
    assert row.n > 0 and row.start == row.n and min(row.speed, row.gain, row.calories) > 0


def test_a_profile_limits_the_columns_of_a_load(spark, root):
    tables = [read_table(spark, root, t) for t in ("activity_types", "gear")]
    raw, none = read_table(spark, root, "activity_export_rows"), spark.createDataFrame([], schema("activities"))
    filled = {}
    for profile in ingest.PROFILES:
        loaded = spark.read.parquet(ingest.load_export_activities(spark, raw, none, *tables, profile=profile)["activities"])
        counts = loaded.select([F.count(c).alias(c) for c in loaded.columns]).first().asDict()
        filled[profile] = {c for c, n in counts.items() if n} - {"created_at", "updated_at"}
    assert filled["minimal"] == set(ingest.MINIMAL) and filled["standard"] <= set(ingest.STANDARD)
    assert filled["minimal"] < filled["standard"] < filled["full"]


def test_memory_values_survive_two_merges(spark):
    profiles = spark.createDataFrame([(1, '{"goals":{"old":[1,"a"]},"n":1}', '{"tone":"dry"}')],
                                     "athlete_id bigint, core_memory string, preferences string")
    updates = lambda text: spark.createDataFrame([(1, 1, text)], "athlete_id bigint, at int, update string")
    for text in ('{"goals":{"primary":"a \\"fast\\" marathon","weeks":16,"done":null,"list":["x",2]},'
                 '"key_conversation":{"topic":"shoes"}}', '{"personal":{"name":"Ada"}}'):
        merged = merge_memory(profiles, updates(text), DAY, ["at"])
        profiles = with_merged_memory(profiles, merged)
    row = profiles.first()
    doc = json.loads(row.core_memory)
    assert doc["goals"] == {"old": [1, "a"], "primary": 'a "fast" marathon', "weeks": 16, "done": None, "list": ["x", 2]}
    assert doc["personal"] == {"name": "Ada"} and doc["key_conversations"] == [{"topic": "shoes"}] and doc["n"] == 1
    assert doc["updated_at"].startswith("2025-01-01") and row.preferences == '{"tone":"dry"}'
    same = merge_memory(profiles, updates('{"personal":{"name":"Ada"}}'), "2026-01-01 00:00:00", ["at"]).first()
    assert json.loads(same.core_memory) == doc


def test_questions_get_the_next_reply_of_their_thread(spark):
    # Made-up chat turns; the second thread has no id.
    rows = [(1, 7, "t", "user", "How far?", "2024-01-01 10:00:00"), (2, 7, "t", "assistant", "10 km", "2024-01-01 10:00:05"),
            (4, 7, None, "user", "And today?", "2024-01-02 10:00:00"), (3, 7, None, "assistant", "Rest", "2024-01-02 10:00:00"),
            (5, 7, "t", "user", "Unanswered", "2024-01-03 10:00:00")]
    log = spark.createDataFrame(rows, "id bigint, athlete_id bigint, conversation_id string, role string, message string, "
                                      "timestamp string").withColumn(
        "context_used", F.lit(None).cast("struct<recentActivities:int,relevantActivities:int>"))
    assert {r.id: r.answer for r in exchanges(log).collect()} == {1: "10 km", 4: "Rest", 5: None}


def test_relevant_activities_are_similar_and_owned(spark, root):
    rows = retrieval.relevant_activities(spark, root).collect()
    owner = {r.id: r.athlete_id for r in read_table(spark, root, "chat_conversations").collect()}
    assert rows and all(r.similarity > 0.5 and r.athlete_id == owner[r.question_id] and r["rank"] <= 5 for r in rows)
