"""Report jobs: roll-ups by athlete, month, gear and type; views; per-athlete top-k lists; counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.operators import reports
from stridekit.operators.ranking import PAYLOAD_ORDER_SQL
from stridekit.operators.selection import filter_activities as select_activities
from stridekit.operators.selection import rows_for_users as select_rows_for_users
from stridekit.operators.selection import table_counts as count_tables
from stridekit.sources.tables import read_table

# Reference time of the coaching look-back jobs.
AS_OF = "2025-01-01 00:00:00"


def athlete_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per athlete totals, averages, maxima and date range over activities with a distance."""
    return reports.athlete_stats(read_table(spark, root, "activities"))


def monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per athlete, month and type name: count, sums and average distance."""
    return reports.monthly_summary(read_table(spark, root, "activities"), read_table(spark, root, "activity_types"))


def monthly_activity_stats(spark: SparkSession, root: str) -> DataFrame:
    """The monthly per-type measures keyed by year and month number."""
    return reports.monthly_activity_stats(read_table(spark, root, "activities"),
                                          read_table(spark, root, "activity_types"))


def gear_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per gear item: activity count, total distance and time, average distance."""
    return reports.gear_usage(read_table(spark, root, "gear"), read_table(spark, root, "activities"))


def activity_counts(spark: SparkSession, root: str) -> DataFrame:
    """Activities per athlete, including athletes with none."""
    return reports.activity_counts(read_table(spark, root, "athletes"), read_table(spark, root, "activities"))


def latest_activity_date(spark: SparkSession, root: str) -> DataFrame:
    """Latest activity date per athlete."""
    return reports.latest_activity_date(read_table(spark, root, "activities"))


def api_type_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Fetched API activities per type, largest first."""
    return reports.api_type_distribution(read_table(spark, root, "api_activity_payloads"))


def guessed_type_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Activities per type guessed from their names."""
    return reports.guessed_type_distribution(read_table(spark, root, "activities"))


def source_coverage(spark: SparkSession, root: str) -> DataFrame:
    """API against table: row counts, date ranges and the count difference."""
    return reports.source_coverage(read_table(spark, root, "api_activity_payloads"),
                                   read_table(spark, root, "activities"))


def sync_history(spark: SparkSession, root: str) -> DataFrame:
    """Per athlete last attempt, last success and number of successful sync runs."""
    return reports.sync_history(read_table(spark, root, "sync_jobs"))


def page_sync_runs(spark: SparkSession, root: str, status: str | None = None, offset: int = 0,
                   limit: int = 50) -> DataFrame:
    """A page of each athlete's sync runs, newest first, with the filtered total."""
    return reports.page_sync_runs(read_table(spark, root, "sync_jobs"), status, offset, limit)


def activity_summary_view(spark: SparkSession, root: str) -> DataFrame:
    """Each activity with its type name, gear name, core metrics and distance over elapsed time."""
    return reports.activity_summary(read_table(spark, root, "activities"),
                                    read_table(spark, root, "activity_types"), read_table(spark, root, "gear"))


def activities_with_athlete(spark: SparkSession, root: str) -> DataFrame:
    """Owned activities with the owner's names nested."""
    return reports.activities_with_athlete(read_table(spark, root, "activities"),
                                           read_table(spark, root, "athletes"))


def recent_activities(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = 14,
                      k: int = 20) -> DataFrame:
    """The newest k activities of each athlete within ``days`` before ``as_of``."""
    return reports.recent_activities(read_table(spark, root, "activities"), as_of, days, k)


def latest_activities(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The newest k activities overall, distance in km."""
    return reports.latest_activities(read_table(spark, root, "activities"), k)


def conversation_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Per athlete and thread: time range, message count, last user messages."""
    return reports.conversation_summaries(read_table(spark, root, "chat_conversations"))


def conversation_history(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The oldest k messages of each thread."""
    return reports.conversation_history(read_table(spark, root, "chat_conversations"), k)


def chat_history(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The newest k messages of each athlete."""
    return reports.chat_history(read_table(spark, root, "chat_conversations"), k)


def recent_journal_entries(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The newest k journal entries of each athlete."""
    return reports.recent_journal_entries(read_table(spark, root, "training_journal"), k)


# Selection used by the selection jobs' defaults: one very active athlete in March 2024, names with 'run'.
FILTER_ATHLETES = [20000000]
FILTER_START = "2024-03-01 00:00:00"
FILTER_END = "2024-03-31 23:59:59.999999"
FILTER_PATTERN = "%run%"
SELECTED_USERS = [20000001, 20000002]
SHARED_OWNER = 1


def filter_activities(spark: SparkSession, root: str, ids=None, athletes=tuple(FILTER_ATHLETES),
                      start: str | None = FILTER_START, end: str | None = FILTER_END,
                      name_like: str | None = FILTER_PATTERN) -> DataFrame:
    """Activities by ids, athletes, inclusive date range and case-insensitive name pattern."""
    acts = read_table(spark, root, "activities")
    return select_activities(acts, ids, list(athletes) if athletes else None, start, end, name_like) \
        .select("id", "athlete_id", "activity_date", "name")


def rows_for_users(spark: SparkSession, root: str, users=tuple(SELECTED_USERS),
                   shared_owner: int | None = SHARED_OWNER) -> DataFrame:
    """Athlete, activity and gear rows of given users plus a shared owner."""
    return select_rows_for_users(read_table(spark, root, "athletes"), read_table(spark, root, "activities"),
                                 read_table(spark, root, "gear"), list(users), shared_owner)


COUNTED_TABLES = ["athletes", "activities", "gear", "sync_jobs", "follow_export_rows", "chat_conversations",
                  "training_journal", "ai_profiles", "activity_embeddings"]


def table_counts(spark: SparkSession, root: str, athletes=None) -> DataFrame:
    """Row count of every data table, overall or for given athletes."""
    tables = {name: read_table(spark, root, name) for name in COUNTED_TABLES}
    return count_tables(tables, list(athletes) if athletes else None)


ATHLETE_STATS_SQL = """
SELECT athlete_id, count(*) AS activities, CAST(sum(distance) AS DOUBLE) AS total_distance,
       sum(elapsed_time) AS total_elapsed, CAST(sum(elevation_gain) AS DOUBLE) AS total_gain,
       CAST(sum(distance) AS DOUBLE) / count(distance) AS avg_distance, CAST(max(distance) AS DOUBLE) AS max_distance,
       CAST(sum(elapsed_time) AS DOUBLE) / count(elapsed_time) AS avg_elapsed, max(elapsed_time) AS max_elapsed,
       min(activity_date) AS first_activity, max(activity_date) AS last_activity
FROM activities WHERE distance IS NOT NULL GROUP BY athlete_id
"""

_MONTHLY_MEASURES = """count(*) AS activities, CAST(sum(a.distance) AS DOUBLE) AS total_distance,
       sum(a.elapsed_time) AS total_elapsed, CAST(sum(a.elevation_gain) AS DOUBLE) AS total_gain,
       CAST(sum(a.distance) AS DOUBLE) / count(a.distance) AS avg_distance"""

MONTHLY_SUMMARY_SQL = f"""
SELECT a.athlete_id, CAST(date_trunc('month', a.activity_date) AS DATE) AS month, t.name AS type_name,
       {_MONTHLY_MEASURES}
FROM activities a LEFT JOIN activity_types t ON t.id = a.activity_type_id GROUP BY 1, 2, 3
"""

MONTHLY_ACTIVITY_STATS_SQL = f"""
SELECT a.athlete_id, CAST(year(a.activity_date) AS INTEGER) AS year, CAST(month(a.activity_date) AS INTEGER) AS month,
       t.name AS type_name, {_MONTHLY_MEASURES}
FROM activities a LEFT JOIN activity_types t ON t.id = a.activity_type_id GROUP BY 1, 2, 3, 4
"""

GEAR_USAGE_SQL = """
SELECT g.id AS gear_id, g.name, g.brand_id, g.model_id, count(a.id) AS activities,
       CAST(sum(a.distance) AS DOUBLE) AS total_distance, sum(a.elapsed_time) AS total_elapsed,
       CAST(sum(a.distance) AS DOUBLE) / nullif(count(a.distance), 0) AS avg_distance
FROM gear g LEFT JOIN activities a ON a.gear_id = g.id GROUP BY g.id, g.name, g.brand_id, g.model_id
"""

ACTIVITY_COUNTS_SQL = """
SELECT coalesce(x.id, c.athlete_id) AS athlete_id, coalesce(c.n, 0) AS activities
FROM (SELECT DISTINCT id FROM athletes) x
FULL JOIN (SELECT athlete_id, count(*) AS n FROM activities GROUP BY athlete_id) c ON c.athlete_id = x.id
"""

LATEST_ACTIVITY_DATE_SQL = "SELECT athlete_id, max(activity_date) AS latest FROM activities GROUP BY athlete_id"

_LATEST_PAYLOAD = f"""(SELECT * FROM api_activity_payloads WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {PAYLOAD_ORDER_SQL}) = 1)"""

API_TYPE_DISTRIBUTION_SQL = f"SELECT type, count(*) AS activities FROM {_LATEST_PAYLOAD} GROUP BY type"

GUESSED_TYPE_DISTRIBUTION_SQL = """
SELECT CASE WHEN lower(name) LIKE '%run%' THEN 'Run' WHEN lower(name) LIKE '%weight%' THEN 'WeightTraining'
            WHEN lower(name) LIKE '%walk%' THEN 'Walk' WHEN lower(name) LIKE '%golf%' THEN 'Golf'
            WHEN lower(name) LIKE '%yoga%' THEN 'Yoga' ELSE 'Unknown' END AS guess, count(*) AS activities
FROM activities GROUP BY 1
"""

SOURCE_COVERAGE_SQL = f"""
WITH api AS (SELECT TRY_CAST(start_date AS TIMESTAMPTZ) AS d FROM {_LATEST_PAYLOAD}),
     a AS (SELECT count(*) AS n, min(d) AS f, max(d) AS l FROM api),
     b AS (SELECT count(*) AS n, min(activity_date) AS f, max(activity_date) AS l FROM activities)
SELECT a.n AS api_rows, b.n AS db_rows, a.f AS api_first, a.l AS api_last, b.f AS db_first, b.l AS db_last,
       a.n - b.n AS difference FROM a, b
"""

SYNC_HISTORY_SQL = """
SELECT athlete_id, max(started_at) FILTER (WHERE status IN ('completed', 'failed')) AS last_attempt,
       max(completed_at) FILTER (WHERE status = 'completed') AS last_success,
       count(*) FILTER (WHERE status = 'completed') AS successes
FROM sync_jobs GROUP BY athlete_id
"""

PAGE_SYNC_RUNS_SQL = """
SELECT athlete_id, id, status, created_at,
       CAST(row_number() OVER (PARTITION BY athlete_id ORDER BY created_at DESC NULLS FIRST, id DESC) AS INTEGER)
         AS position,
       processed_activities, failed_activities, total_activities,
       count(*) OVER (PARTITION BY athlete_id) AS filtered_total
FROM sync_jobs QUALIFY position <= 50
"""

ACTIVITY_SUMMARY_VIEW_SQL = """
SELECT a.id, a.name, t.name AS activity_type, a.activity_date, a.distance, a.elapsed_time, a.elevation_gain,
       a.average_speed, a.average_heart_rate, a.average_watts, a.calories, g.name AS gear_name,
       CASE WHEN a.distance IS NOT NULL AND a.elapsed_time > 0 THEN CAST(a.distance AS DOUBLE) / a.elapsed_time END
         AS pace_mps
FROM activities a LEFT JOIN activity_types t ON t.id = a.activity_type_id LEFT JOIN gear g ON g.id = a.gear_id
"""

ACTIVITIES_WITH_ATHLETE_SQL = """
SELECT a.id, a.athlete_id, a.name, {'first_name': p.first_name, 'last_name': p.last_name} AS athlete
FROM activities a JOIN athletes p ON p.id = a.athlete_id
"""

RECENT_ACTIVITIES_SQL = f"""
SELECT athlete_id, id, activity_date,
       CAST(row_number() OVER (PARTITION BY athlete_id ORDER BY activity_date DESC, id DESC) AS INTEGER) AS rank
FROM activities WHERE activity_date >= TIMESTAMPTZ '{AS_OF}+00' - INTERVAL 14 DAY QUALIFY rank <= 20
"""

LATEST_ACTIVITIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY activity_date DESC, id DESC) AS INTEGER) AS rank, id, name, activity_date,
       CAST(round(distance / 1000, 2) AS DOUBLE) AS km
FROM activities QUALIFY rank <= 5
"""

CONVERSATION_SUMMARIES_SQL = """
SELECT athlete_id, conversation_id, min(timestamp) AS started_at, max(timestamp) AS last_message_at,
       count(*) AS messages, max(message COLLATE "binary") FILTER (WHERE role = 'user') AS last_user_message,
       arg_max(message, (timestamp, id)) FILTER (WHERE role = 'user') AS latest_user_message
FROM chat_conversations WHERE conversation_id IS NOT NULL GROUP BY athlete_id, conversation_id
"""

CONVERSATION_HISTORY_SQL = """
SELECT conversation_id, id, role,
       CAST(row_number() OVER (PARTITION BY conversation_id ORDER BY timestamp, role <> 'user', id) AS INTEGER)
         AS position
FROM chat_conversations WHERE conversation_id IS NOT NULL QUALIFY position <= 10
"""

CHAT_HISTORY_SQL = """
SELECT athlete_id, id, CAST(row_number() OVER (PARTITION BY athlete_id ORDER BY timestamp DESC, id DESC) AS INTEGER)
         AS rank
FROM chat_conversations QUALIFY rank <= 20
"""

RECENT_JOURNAL_ENTRIES_SQL = """
SELECT athlete_id, id, week_start_date, week_end_date, narrative,
       CAST(row_number() OVER (PARTITION BY athlete_id ORDER BY week_start_date DESC, id DESC) AS INTEGER) AS rank
FROM training_journal QUALIFY rank <= 10
"""

FILTER_ACTIVITIES_SQL = f"""
SELECT id, athlete_id, activity_date, name FROM activities
WHERE athlete_id IN ({", ".join(map(str, FILTER_ATHLETES))})
  AND activity_date BETWEEN TIMESTAMPTZ '{FILTER_START}+00' AND TIMESTAMPTZ '{FILTER_END}+00'
  AND name ILIKE '{FILTER_PATTERN}'
"""

_USERS = ", ".join(map(str, SELECTED_USERS + [SHARED_OWNER]))

ROWS_FOR_USERS_SQL = f"""
SELECT 'athletes' AS table_name, CAST(id AS VARCHAR) AS row_key, id AS athlete_id FROM athletes WHERE id IN ({_USERS})
UNION ALL
SELECT 'activities', CAST(id AS VARCHAR), athlete_id FROM activities WHERE athlete_id IN ({_USERS})
UNION ALL
SELECT 'gear', id, athlete_id FROM gear WHERE athlete_id IN ({_USERS})
"""

TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in COUNTED_TABLES)
