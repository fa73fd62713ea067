"""Jobs over training history: distance records, sessions, load curve, and whom to follow next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.functions.sqltext import sql_date, sql_number
from stridekit.operators import history, ingest
from stridekit.operators.exports import records
from stridekit.operators.selection import follow_suggestions as suggest
from stridekit.plans.ingest import FOLLOW_EDGES_SQL
from stridekit.session import new_work_path
from stridekit.sources.files import read_parquet, write_parquet
from stridekit.sources.tables import read_table


def personal_records(spark: SparkSession, root: str) -> DataFrame:
    """Per athlete and activity type, each activity that went farther than all before it."""
    return history.personal_records(read_table(spark, root, "activities"))


def training_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Overlapping recordings of an athlete as one session each, so that training isn't counted twice."""
    return history.training_sessions(read_table(spark, root, "activities"))


def training_load_curve(spark: SparkSession, root: str) -> DataFrame:
    """Long-term fitness and short-term fatigue after each training day."""
    return history.training_load_curve(read_table(spark, root, "activities"))


def follow_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Up to ten athletes to follow next, by how many of the followed athletes follow them."""
    edges = write_parquet(ingest.follow_edges(read_table(spark, root, "follow_export_rows")),
                          new_work_path(spark, "follow_edges"))
    return suggest(read_parquet(spark, edges))


def goal_progress(spark: SparkSession, root: str) -> DataFrame:
    """Every training goal against the activities done, per week, month or year; writes the rejected goals with reasons."""
    checked = history.check_goals(records(read_table(spark, root, "account_export_rows"), "goal"))
    write_parquet(checked.filter(F.size("errors") > 0), new_work_path(spark, "goal_rejects"))
    return history.goal_progress(checked, read_table(spark, root, "activities"), read_table(spark, root, "activity_types"))


PERSONAL_RECORDS_SQL = """
WITH o AS (SELECT *, max(distance) OVER (PARTITION BY athlete_id, activity_type_id ORDER BY activity_date, id
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best FROM activities)
SELECT id, athlete_id, activity_type_id, distance, lag(distance) OVER w AS previous_distance, lead(id) OVER w AS broken_by
FROM o WHERE distance > 0 AND (best IS NULL OR distance > best)
WINDOW w AS (PARTITION BY athlete_id, activity_type_id ORDER BY activity_date, id)
"""

TRAINING_SESSIONS_SQL = """
WITH a AS (SELECT athlete_id, id, distance, activity_date AS s, greatest(coalesce(elapsed_time, 1), 1) AS seconds,
                  activity_date + to_seconds(greatest(coalesce(elapsed_time, 1), 1)) AS e FROM activities),
     b AS (SELECT *, max(e) OVER (PARTITION BY athlete_id ORDER BY s, id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy FROM a),
     n AS (SELECT *, count(*) FILTER (WHERE busy IS NULL OR s >= busy) OVER (PARTITION BY athlete_id ORDER BY s, id
                                  ROWS UNBOUNDED PRECEDING) AS session FROM b)
SELECT athlete_id, min(s) AS session_start, max(e) AS session_end, count(*) AS recordings,
       sum(seconds) AS recorded_seconds, first(id ORDER BY distance DESC NULLS LAST, id) AS kept_id,
       max(distance) AS distance
FROM n GROUP BY athlete_id, session
"""

TRAINING_LOAD_CURVE_SQL = """
WITH d AS (SELECT athlete_id, CAST(activity_date AS DATE) AS day, sum(coalesce(relative_effort, 0)) AS load
           FROM activities GROUP BY ALL)
SELECT n.athlete_id, n.day, n.load,
       sum(CAST(p.load AS DOUBLE) / 42 * pow(CAST(41 AS DOUBLE) / 42, date_diff('day', p.day, n.day))) AS fitness,
       sum(CAST(p.load AS DOUBLE) / 7 * pow(CAST(6 AS DOUBLE) / 7, date_diff('day', p.day, n.day))) AS fatigue
FROM d n JOIN d p ON p.athlete_id = n.athlete_id AND p.day <= n.day GROUP BY ALL
"""

FOLLOW_SUGGESTIONS_SQL = f"""
WITH edges AS ({FOLLOW_EDGES_SQL}), o AS (SELECT * FROM edges WHERE follower_id <> following_id),
     accepted AS (SELECT * FROM o WHERE lower(follow_status) = 'accepted'),
     c AS (SELECT a.follower_id AS athlete_id, b.following_id AS suggested_id, count(DISTINCT b.follower_id) AS shared
           FROM accepted a JOIN accepted b ON b.follower_id = a.following_id
           WHERE b.following_id <> a.follower_id GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY athlete_id ORDER BY shared DESC, suggested_id) AS INTEGER) AS rank
FROM c WHERE NOT EXISTS (FROM o WHERE o.follower_id = c.athlete_id AND o.following_id = c.suggested_id)
QUALIFY rank <= 10
"""

GOAL_PROGRESS_SQL = f"""
WITH raw AS (SELECT athlete_id, source_file, line_no, unnest(goal), row_number() OVER () AS n
             FROM account_export_rows WHERE goal IS NOT NULL),
     g AS (SELECT *, {sql_number('goal')} AS target, CAST({sql_date('start_date')} AS DATE) AS first_day,
                  CAST({sql_date('end_date')} AS DATE) AS last_day, lower(time_period) AS period FROM raw
           WHERE {sql_number('goal')} > 0 AND lower(goal_type) IN ('distance', 'time', 'elevation gain')),
     a AS (SELECT a.*, t.name AS type, CAST(activity_date AS DATE) AS day
           FROM activities a LEFT JOIN activity_types t ON t.id = a.activity_type_id),
     j AS (SELECT g.*, CASE period WHEN 'weekly' THEN date_trunc('week', day) WHEN 'monthly' THEN date_trunc('month', day)
                                   WHEN 'yearly' THEN date_trunc('year', day) ELSE first_day END AS period_start,
                  CASE lower(goal_type) WHEN 'distance' THEN a.distance / 1000.0 WHEN 'time' THEN a.moving_time / 3600.0
                                        ELSE a.elevation_gain END AS amount
           FROM g JOIN a USING (athlete_id)
           WHERE coalesce(first_day <= last_day, true) AND coalesce(day >= first_day, true) AND coalesce(day <= last_day, true)
             AND (coalesce(activity_type, '') = '' OR a.type = activity_type))
SELECT athlete_id, source_file, line_no, CAST(period_start AS DATE) AS period_start, target,
       coalesce(sum(amount), 0) AS current_value, coalesce(sum(amount), 0) >= target AS completed
FROM j GROUP BY n, athlete_id, source_file, line_no, period_start, target
"""
