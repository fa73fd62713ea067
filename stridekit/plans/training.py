"""Weekly training jobs: the weekly report, week statistics, week-over-week change, lifetime totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridekit.functions.sqltext import sql_change_pct, sql_fixed, sql_half_up, sql_minutes_text
from stridekit.operators import training
from stridekit.sources.tables import read_table

WEEK_COLUMNS = ["athlete_id", "activity_date", "distance", "moving_time", "elevation_gain",
                "average_heart_rate"]


def weekly_training_report(spark: SparkSession, root: str) -> DataFrame:
    """Per athlete and Monday-start UTC week: totals, pace, and the change in miles on the week before."""
    acts = read_table(spark, root, "activities").select(*WEEK_COLUMNS)
    return training.weekly_report(acts)


def weekly_training_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per athlete and week: count, miles, moving hours, longest, climbing, heart rate and pace."""
    acts = read_table(spark, root, "activities").select(*WEEK_COLUMNS)
    return training.weekly_stats(acts)


def week_over_week_change(spark: SparkSession, root: str) -> DataFrame:
    """Weeks whose previous calendar week also has activities, with the percent change in miles."""
    acts = read_table(spark, root, "activities").select(*WEEK_COLUMNS)
    return training.week_over_week(acts)


def lifetime_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per athlete lifetime count, miles and moving hours."""
    acts = read_table(spark, root, "activities").select("athlete_id", "distance", "moving_time")
    return training.lifetime_totals(acts)


_WEEKS_SQL = """
    SELECT athlete_id, CAST(date_trunc('week', activity_date) AS DATE) AS week_start,
           count(*) AS activities,
           CAST(sum(coalesce(distance, 0)) AS DOUBLE) AS dist,
           sum(coalesce(moving_time, 0)) AS moving,
           CAST(max(coalesce(distance, 0)) AS DOUBLE) AS longest,
           CAST(sum(coalesce(elevation_gain, 0)) AS DOUBLE) AS gain,
           avg(CASE WHEN average_heart_rate <> 0 THEN average_heart_rate END) AS hr,
           sum(CASE WHEN distance > 0 AND moving_time > 0 THEN moving_time END) AS pace_sec,
           CAST(sum(CASE WHEN distance > 0 AND moving_time > 0 THEN distance END) AS DOUBLE) AS pace_dist
    FROM activities GROUP BY 1, 2"""

_WEEK_TEXT_SQL = f"""
    SELECT athlete_id, week_start, activities,
           CASE WHEN dist <> 0 THEN {sql_fixed('dist * 0.000621371', 2)} END AS miles,
           {sql_fixed('moving / 3600.0', 1)} AS hours,
           {sql_fixed('longest * 0.000621371', 2)} AS longest_miles,
           {sql_half_up('gain * 3.28084')} AS gain_feet,
           {sql_half_up('hr')} AS avg_hr,
           CASE WHEN pace_dist > 0 THEN {sql_minutes_text('pace_sec / 60.0 / (pace_dist * 0.000621371)')}
                ELSE 'N/A' END AS pace
    FROM weeks"""

WEEKLY_TRAINING_STATS_SQL = f"WITH weeks AS ({_WEEKS_SQL}) {_WEEK_TEXT_SQL}"

WEEKLY_TRAINING_REPORT_SQL = f"""
WITH weeks AS ({_WEEKS_SQL}), w AS ({_WEEK_TEXT_SQL})
SELECT c.*, p.activities AS prev_activities, p.miles AS prev_miles,
       {sql_change_pct('c.miles', 'p.miles')} AS change_pct
FROM w c LEFT JOIN w p ON p.athlete_id = c.athlete_id AND p.week_start + INTERVAL 7 DAY = c.week_start
"""

WEEK_OVER_WEEK_CHANGE_SQL = f"""
WITH weeks AS ({_WEEKS_SQL}), w AS ({_WEEK_TEXT_SQL})
SELECT c.athlete_id, c.week_start, c.activities, p.activities AS prev_activities,
       c.miles, p.miles AS prev_miles, {sql_change_pct('c.miles', 'p.miles')} AS change_pct
FROM w c JOIN w p ON p.athlete_id = c.athlete_id AND p.week_start + INTERVAL 7 DAY = c.week_start
"""

LIFETIME_TOTALS_SQL = f"""
WITH t AS (SELECT athlete_id, count(*) AS activities, CAST(sum(coalesce(distance, 0)) AS DOUBLE) AS dist,
                  sum(coalesce(moving_time, 0)) AS moving FROM activities GROUP BY athlete_id)
SELECT athlete_id, activities,
       CASE WHEN dist <> 0 THEN {sql_fixed('dist * 0.000621371', 2)} END AS miles,
       {sql_fixed('moving / 3600.0', 1)} AS hours
FROM t
"""
