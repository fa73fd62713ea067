from pyspark.sql import functions as F

from stridekit.operators import exports, merge

RAW = "athlete_id bigint, source_file string, line_no int"


def test_content_ids_number_copies_and_repeat(spark):
    # five identical rows, one row with a NULL cell and one distinct row
    rows = [(1, "a.jpg", "run")] * 5 + [(1, "a.jpg", None), (2, "b.jpg", "ride")]
    df = spark.createDataFrame(rows, "athlete_id bigint, filename string, caption string")
    small = merge.content_ids(df, chunk=2).collect()
    big = merge.content_ids(df, chunk=100).collect()
    assert len(small) == len(rows)
    assert len({r.id for r in small}) == len(rows)
    assert sorted(r.id for r in small) == sorted(r.id for r in big)
    again = merge.content_ids(df, chunk=3).collect()
    assert sorted(r.id for r in again) == sorted(r.id for r in small)


def test_reimport_adds_nothing(spark):
    df = spark.createDataFrame([(1, "x", "Jan 1, 2024, 1:00:00 PM")] * 3 + [(2, None, None)],
                               "athlete_id bigint, comment string, comment_date string")
    first = exports.normalize_comments(df)
    table = merge.insert_missing(first.limit(0), first, ["id"])
    again = merge.insert_missing(table, exports.normalize_comments(df), ["id"])
    assert again.count() == 4
    assert again.filter(F.col("content") == "").count() == 1


def test_reactions_defaults_and_last_row_wins(spark):
    raw = spark.createDataFrame([
        (1, "r.csv", 2, None, "10", None, "Jan 1, 2024, 1:00:00 PM"),
        (1, "r.csv", 3, "", "10", "", "Jan 2, 2024, 1:00:00 PM"),
        (1, "r.csv", 4, "Post", "11", "Like", "Jan 3, 2024, 1:00:00 PM"),
    ], f"{RAW}, parent_type string, parent_id string, reaction_type string, reaction_date string")
    got = {(r.parent_type, r.parent_id, r.reaction_type): r for r in exports.normalize_reactions(raw).collect()}
    assert set(got) == {("Activity", 10, "Kudos"), ("Post", 11, "Like")}
    assert got[("Activity", 10, "Kudos")].reaction_date.day == 2


def test_challenges_created_after_known_ids(spark):
    known = spark.createDataFrame([(7, "Beta", "global")], "id bigint, name string, challenge_type string")
    raw = spark.createDataFrame([
        (1, "c.csv", 2, "Gamma", "Jan 1, 2024, 1:00:00 PM", "true"),
        (1, "c.csv", 3, "Alpha", None, "false"),
        (2, "c.csv", 2, "Beta", None, None),
        (2, "c.csv", 3, "", None, "true"),
        (3, "c.csv", 2, None, None, "true"),
    ], f"{RAW}, name string, join_date string, completed string")
    challenges, parts = exports.normalize_challenges(raw, known)
    ids = {r.name: r.id for r in challenges.collect()}
    assert ids == {"Beta": 7, "Alpha": 8, "Gamma": 9}
    got = sorted((r.athlete_id, r.challenge_id, r.completed) for r in parts.collect())
    assert got == [(1, 8, False), (1, 9, True), (2, 7, False)]


def test_preferences_keep_first_row(spark):
    general = spark.createDataFrame([(1, "g.csv", 3, "metric"), (1, "g.csv", 2, "imperial"), (2, "g.csv", 2, None)],
                                    f"{RAW}, units string")
    email = spark.createDataFrame([(1, "e.csv", 2, "x"), (1, "e.csv", 3, "y")], f"{RAW}, digest string")
    social = spark.createDataFrame([(1, "s.csv", 2, "followers")], f"{RAW}, visibility string")
    got = exports.normalize_preferences(general, email, social, email)
    prefs = {r.athlete_id: r.preference_value for r in got["general_preferences"].collect()}
    assert prefs == {1: '{"units":"imperial"}', 2: '{"units":""}'}
    assert got["email_preferences"].count() == 1
    assert got["visibility_settings"].count() == 1
    assert got["social_settings"].collect()[0].setting_value == '{"visibility":"followers"}'
