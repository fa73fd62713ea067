"""Weekly training statistics, week-over-week change and lifetime totals.

Weeks are UTC calendar weeks starting on a chosen weekday (Monday by
default).  Missing values count as 0, distances are summed as decimals (so
the result never depends on partitioning) and the text fields follow the
display rules of ``stridekit.functions.units``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridekit.functions.units import (METERS_TO_FEET, fixed, half_up, minutes_text, miles,
                                       present)

WEEKDAYS = {"sunday": 1, "monday": 2, "tuesday": 3, "wednesday": 4, "thursday": 5,
            "friday": 6, "saturday": 7}


def week_start(ts, start_day: str = "monday") -> Column:
    """First day (a date) of the UTC week holding ``ts``; weeks begin on ``start_day``."""
    d = F.to_date(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_sub(d, F.pmod(F.dayofweek(d) - F.lit(WEEKDAYS[start_day.lower()]), F.lit(7)))


def _week_measures() -> list[Column]:
    dist = F.coalesce(F.col("distance"), F.lit(0).cast("decimal(12,2)"))
    moving = F.coalesce(F.col("moving_time"), F.lit(0))
    gain = F.coalesce(F.col("elevation_gain"), F.lit(0).cast("decimal(8,1)"))
    paced = (F.col("distance") > 0) & (F.col("moving_time") > 0)
    hr = F.when(present("average_heart_rate"), F.col("average_heart_rate"))
    return [
        F.count(F.lit(1)).alias("activities"),
        F.sum(dist).alias("_dist"),
        F.sum(moving.cast("bigint")).alias("_moving"),
        F.max(dist).alias("_longest"),
        F.sum(gain).alias("_gain"),
        F.avg(hr).alias("_hr"),
        F.sum(F.when(paced, F.col("moving_time"))).alias("_pace_sec"),
        F.sum(F.when(paced, F.col("distance"))).alias("_pace_dist"),
    ]


def _week_texts(agg: DataFrame) -> DataFrame:
    dist = F.col("_dist").cast("double")
    pace_minutes = F.col("_pace_sec").cast("double") / F.lit(60.0) / miles(F.col("_pace_dist"))
    return agg.select(
        "athlete_id", "week_start", "activities",
        F.when(dist != 0, fixed(miles(dist), 2)).alias("miles"),
        fixed(F.col("_moving").cast("double") / F.lit(3600.0), 1).alias("hours"),
        fixed(miles(F.col("_longest")), 2).alias("longest_miles"),
        half_up(F.col("_gain").cast("double") * F.lit(METERS_TO_FEET)).alias("gain_feet"),
        half_up(F.col("_hr")).alias("avg_hr"),
        F.when(F.col("_pace_dist") > 0, minutes_text(pace_minutes)).otherwise(F.lit("N/A")).alias("pace"),
    )


def weekly_stats(activities: DataFrame, start_day: str = "monday", bounds: str = "full") -> DataFrame:
    """One row per athlete and week with at least one activity.

    ``bounds="full"`` counts all seven days.  ``bounds="short"`` ends each
    week at 00:00 of its seventh day, leaving that day out, as the original
    journal job did.
    """
    rows = activities.withColumn("week_start", week_start("activity_date", start_day))
    if bounds == "short":
        rows = rows.filter(F.col("activity_date") < F.to_timestamp(F.date_add("week_start", 6)))
    elif bounds != "full":
        raise ValueError(f"unknown bounds {bounds!r}")
    agg = rows.groupBy("athlete_id", "week_start").agg(*_week_measures())
    return _week_texts(agg)


def change_pct(current_miles: Column, previous_miles: Column) -> Column:
    """Percent change between two rounded mile texts: 1 decimal, '+' when positive.

    A NULL current text counts as 0; a NULL or zero previous text gives NULL.
    """
    m = F.coalesce(current_miles.cast("double"), F.lit(0.0))
    p = previous_miles.cast("double")
    pct = (m - p) / p * F.lit(100.0)
    text = fixed(pct, 1)
    return F.when(p.isNotNull() & (p != 0),
                  F.when(pct > 0, F.concat(F.lit("+"), text)).otherwise(text))


def _previous_week(weekly: DataFrame) -> DataFrame:
    return weekly.select(
        "athlete_id",
        F.date_add("week_start", 7).alias("week_start"),
        F.col("activities").alias("prev_activities"),
        F.col("miles").alias("prev_miles"))


WEEK_COLUMNS = ["activities", "miles", "hours", "longest_miles", "gain_feet", "avg_hr", "pace"]


def _with_previous(activities: DataFrame, start_day: str, bounds: str, keep_first_weeks: bool) -> DataFrame:
    """Weekly statistics beside the previous calendar week's count and miles.

    With full weeks the weekly table is built once: each row is emitted as
    itself and, shifted by seven days, as the next week's previous week,
    and a second grouping on the (small) weekly rows pairs them.  The
    activities are scanned once and no window runs over an athlete's
    history.  Short weeks still compare against full previous weeks, so
    that case joins two weekly tables.
    """
    current = weekly_stats(activities, start_day, bounds)
    if bounds != "full":
        how = "left" if keep_first_weeks else "inner"
        return current.join(_previous_week(weekly_stats(activities, start_day, "full")),
                            ["athlete_id", "week_start"], how)
    shift = F.explode(F.array(F.lit(0), F.lit(7))).alias("_shift")
    both = current.select("*", shift).select(
        "athlete_id", F.date_add("week_start", F.col("_shift")).alias("week_start"),
        F.when(F.col("_shift") == 0, F.struct(*WEEK_COLUMNS)).alias("_cur"),
        F.when(F.col("_shift") == 7, F.struct(F.col("activities").alias("prev_activities"),
                                              F.col("miles").alias("prev_miles"))).alias("_prev"))
    paired = both.groupBy("athlete_id", "week_start").agg(
        F.first("_cur", ignorenulls=True).alias("_cur"), F.first("_prev", ignorenulls=True).alias("_prev"))
    paired = paired.filter(F.col("_cur").isNotNull() if keep_first_weeks
                           else F.col("_cur").isNotNull() & F.col("_prev").isNotNull())
    return paired.select("athlete_id", "week_start", "_cur.*", "_prev.*")


def week_over_week(activities: DataFrame, start_day: str = "monday", bounds: str = "full") -> DataFrame:
    """Weeks whose preceding calendar week also has activities, with the change in miles.

    The previous week is always a full seven days; ``bounds`` applies to the
    current week only.
    """
    joined = _with_previous(activities, start_day, bounds, keep_first_weeks=False)
    return joined.select("athlete_id", "week_start", "activities", "prev_activities", "miles",
                         "prev_miles", change_pct(F.col("miles"), F.col("prev_miles")).alias("change_pct"))


def weekly_report(activities: DataFrame, start_day: str = "monday", bounds: str = "full") -> DataFrame:
    """Weekly statistics with the previous week's count, miles and the percent change."""
    joined = _with_previous(activities, start_day, bounds, keep_first_weeks=True)
    return joined.select(
        "athlete_id", "week_start", "activities", "miles", "hours", "longest_miles", "gain_feet",
        "avg_hr", "pace", "prev_activities", "prev_miles",
        change_pct(F.col("miles"), F.col("prev_miles")).alias("change_pct"))


def lifetime_totals(activities: DataFrame) -> DataFrame:
    """Per athlete: activity count, miles (NULL when 0) and moving hours."""
    agg = activities.groupBy("athlete_id").agg(
        F.count(F.lit(1)).alias("activities"),
        F.sum(F.coalesce(F.col("distance"), F.lit(0).cast("decimal(12,2)"))).alias("_dist"),
        F.sum(F.coalesce(F.col("moving_time"), F.lit(0)).cast("bigint")).alias("_moving"))
    dist = F.col("_dist").cast("double")
    return agg.select(
        "athlete_id", "activities",
        F.when(dist != 0, fixed(miles(dist), 2)).alias("miles"),
        fixed(F.col("_moving").cast("double") / F.lit(3600.0), 1).alias("hours"))
