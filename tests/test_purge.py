"""Purges against the rule that no row is left whose target went, over every table that a whole-export load writes."""

from pyspark.sql import functions as F

from stridekit.operators.purge import  Reference, purge, removed_keys


def made_up_tables(spark):
    """Two athletes, a third known only from follows, and rows of each table that can point at them."""
    tables = {"athletes": spark.createDataFrame([(1, "Ann", "A"), (2, "Bo", "B"), (3, "External", "Athlete")],
                                                "id bigint, first_name string, last_name string"),
              "gear": spark.createDataFrame([("g1", 1), ("g2", 2)], "id string, athlete_id bigint"),
              "activities": spark.createDataFrame([(10, 1, "g1"), (20, 2, "g1"), (21, 2, "g2"), (22, 2, "lost"), (30, None, None)],
                                                  "id bigint, athlete_id bigint, gear_id string"),
              "follows": spark.createDataFrame([(1, 2), (2, 1), (2, 3), (2, 9)], "follower_id bigint, following_id bigint"),
              "reactions": spark.createDataFrame([("Activity", 10, 2), ("Activity", 20, 2), ("Post", 10, 2), ("Activity", 20, 1)],
                                                 "parent_type string, parent_id bigint, athlete_id bigint"),
              "media": spark.createDataFrame([(10, 2), (None, 2), (20, 1)], "activity_id bigint, athlete_id bigint"),
              "comments": spark.createDataFrame([(10, 1), (21, 2)], "activity_id bigint, athlete_id bigint"),
              "activity_embeddings": spark.createDataFrame([(10,), (20,), (99,)], "activity_id bigint"),
              "chat_conversations": spark.createDataFrame([(5, 1), (6, 2)], "id bigint, athlete_id bigint"),
              "question_embeddings": spark.createDataFrame([(5,), (6,)], "chat_id bigint")}
    owned = ["goals", "logins", "connected_apps", "routes", "challenge_participations", "general_preferences", "email_preferences",
             "social_settings", "visibility_settings", "training_journal", "ai_profiles", "sync_jobs"]
    return tables | {t: spark.createDataFrame([(1,), (2,), (2,)], "athlete_id bigint") for t in owned}


def links(tables, reference):
    return {r[0] for r in tables[reference.child].select(F.expr(reference.link)).collect()} - {None}


def test_loops_of_references_are_followed_to_the_end(spark):
    """Rows that name a row of their own table, as replies do; two of them name each other."""
    rows = spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, 3), (5, 6), (6, 5), (7, None)], "id bigint, above bigint")
    loop = [Reference("gear", "above", "gear")]
    start = spark.createDataFrame([(1,), (6,)], "id bigint")
    assert {r.key for r in removed_keys({"gear": rows}, {"gear": start}, loop)["gear"].collect()} == {1, 2, 3, 4, 5, 6}
    assert [r.id for r in purge({"gear": rows}, {"gear": start}, loop)[0]["gear"].collect()] == [7]
