"""Whole-export loads merge with the current tables and reject rows that break a rule."""

from pyspark.sql import functions as F

from stridekit.plans.exports import import_export
from stridekit.schemas import schema

LINE = "athlete_id bigint, source_file string, line_no int"


def exports(spark):
    """Made-up export rows of two athletes, with a few that must be rejected."""
    def rows(data, columns):
        return spark.createDataFrame([(owner, "x.csv", n, *cells) for n, (owner, *cells) in enumerate(data)], f"{LINE}, {columns}")

    return {
        "comments": rows([(1, "nice", None), (1, "nice", None), (None, "whose?", None)], "comment string, comment_date string"),
        "media": rows([(2, "a.jpg", "run")], "media_filename string, media_caption string"),
        "reactions": rows([(1, None, "10", None, None), (2, None, None, "Like", None)],
                          "parent_type string, parent_id string, reaction_type string, reaction_date string"),
        "goals": rows([(1, "distance", "Run", "50", "Jan 1, 2024, 1:00:00 PM", "Feb 1, 2024, 1:00:00 PM", "month"),
                       (1, "distance", "Run", "60", "Mar 1, 2024, 1:00:00 PM", "Feb 1, 2024, 1:00:00 PM", "month"),
                       (1, "distance", "Run", "0", None, None, "month"), (2, "distance", "Ride", "1e15", None, None, "year")],
                      "goal_type string, activity_type string, goal string, start_date string, end_date string, time_period string"),
        "challenges": rows([(2, "Climb", None, "true")], "name string, join_date string, completed string"),
        "follows": spark.createDataFrame([(1, "follows/following.csv", 2, "5"), (1, "follows/following.csv", 3, "1")],
                                         f"{LINE}, other_athlete_id string")
        .select("*", F.lit(None).cast("string").alias("follow_status"), F.lit(None).cast("string").alias("favorite_status")),
    }


def contents(spark, written):
    return {name: sorted(r[0] for r in spark.read.parquet(path).select(F.to_json(F.struct("*"))).collect())
            for name, path in written.items()}


def test_second_import_changes_nothing(spark):
    tables = {name: spark.createDataFrame([], schema(name)) for name in ("athletes", "activities", "activity_types", "gear")}
    first, _ = import_export(spark, exports(spark), tables)
    stored = {name: spark.read.parquet(path) for name, path in first.items() if name != "row_rejects"}
    second, report = import_export(spark, exports(spark), {**tables, **stored})
    got = contents(spark, first)
    assert contents(spark, second) == got
    counts = {r.table_name: r.row_count for r in report.collect()}
    assert counts == {"athletes": 3, "comments": 2, "media": 1, "reactions": 2, "goals": 2, "challenges": 1,
                      "challenge_participations": 1, "follows": 1, "row_rejects": 5}
    rejected = spark.read.parquet(first["row_rejects"]).collect()
    assert sorted((r.table_name, r.reason) for r in rejected) == [
        ("comments", "no owner"), ("follows", "follows itself"), ("goals", "ends before it starts"),
        ("goals", "target left empty, too large"), ("goals", "target not positive")]
    assert sum('"target_value":50.00' in row for row in got["goals"]) == 1
