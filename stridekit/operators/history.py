"""What an athlete's activities say over time: distance records, training sessions and training load."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridekit.functions.parsing import export_date, number_prefix
from stridekit.operators.ranking import earlier_max

FITNESS_DAYS = 42
FATIGUE_DAYS = 7


def personal_records(activities: DataFrame) -> DataFrame:
    """Activities that went farther than all earlier ones of the same athlete and type.

    ``previous_distance`` is the record that fell, ``broken_by`` the next
    record.  A missing type is a type of its own; equal distances set no
    record.
    """
    kind = ["athlete_id", "activity_type_id"]
    rows = earlier_max(activities.select("id", *kind, "activity_date", "distance"), kind, "activity_date", "id",
                       "distance", "_best")
    records = rows.filter((F.col("distance") > 0) & (F.col("_best").isNull() | (F.col("distance") > F.col("_best"))))
    order = Window.partitionBy(*kind).orderBy("activity_date", "id")
    return records.select("id", *kind, "distance", F.lag("distance").over(order).alias("previous_distance"),
                          F.lead("id").over(order).alias("broken_by"))


def training_sessions(activities: DataFrame) -> DataFrame:
    """Recordings of one athlete that share time, joined into sessions.

    A recording without a duration lasts one second.  Recordings that only
    touch stay apart.  The farthest recording stands for its session.
    """
    seconds = F.greatest(F.coalesce("elapsed_time", F.lit(1)), F.lit(1))
    rows = activities.select("athlete_id", "id", "distance", F.col("activity_date").alias("start"),
                             seconds.alias("seconds")) \
        .withColumn("end", F.timestamp_add("SECOND", F.col("seconds"), F.col("start")))
    busy = earlier_max(rows, ["athlete_id"], "start", "id", "end", "_busy_until")
    opening = F.when(F.col("_busy_until").isNull() | (F.col("start") >= F.col("_busy_until")), F.col("start"))
    opened = earlier_max(busy.withColumn("_opening", opening), ["athlete_id"], "start", "id", "_opening", "_opened")
    sessions = opened.groupBy("athlete_id", F.coalesce("_opening", "_opened").alias("session_start")).agg(
        F.max("end").alias("session_end"), F.count(F.lit(1)).alias("recordings"),
        F.sum("seconds").alias("recorded_seconds"),
        F.max(F.struct("distance", (-F.col("id")).alias("minus_id"))).alias("_kept"))
    return sessions.select("athlete_id", "session_start", "session_end", "recordings", "recorded_seconds",
                           (-F.col("_kept.minus_id")).alias("kept_id"), F.col("_kept.distance").alias("distance"))


def _load_curve(days: pd.DataFrame) -> pd.DataFrame:
    """Fitness and fatigue of one athlete after each training day; days between count with a load of 0."""
    days = days.sort_values("day")
    curve, fitness, fatigue, last = [], 0.0, 0.0, None
    for day, load in zip(days["day"], days["load"]):
        idle = 0 if last is None else (day - last).days - 1
        fitness *= (1 - 1 / FITNESS_DAYS) ** idle
        fatigue *= (1 - 1 / FATIGUE_DAYS) ** idle
        fitness += (load - fitness) / FITNESS_DAYS
        fatigue += (load - fatigue) / FATIGUE_DAYS
        curve.append((fitness, fatigue))
        last = day
    days["fitness"], days["fatigue"] = zip(*curve)
    return days


def training_load_curve(activities: DataFrame) -> DataFrame:
    """Per athlete and training day: the day's effort and its running averages over 42 and 7 days.

    Activities are summed by day before the shuffle, so an athlete's group
    holds one row per calendar day however many activities there are.
    """
    days = activities.groupBy("athlete_id", F.to_date("activity_date").alias("day")).agg(
        F.sum(F.coalesce("relative_effort", F.lit(0))).alias("load"))
    return days.groupBy("athlete_id").applyInPandas(
        _load_curve, "athlete_id bigint, day date, load bigint, fitness double, fatigue double")


# Goal types, in lower case, with what they count of an activity and in which unit.
MEASURES = {"distance": ("distance", 1000), "time": ("moving_time", 3600), "elevation gain": ("elevation_gain", 1)}
PERIODS = {"weekly": "week", "monthly": "month", "yearly": "year"}


def check_goals(goals: DataFrame) -> DataFrame:
    """Raw goals with their typed target, dates and period, and the list of errors that make them useless."""
    kind = F.lower("goal_type")
    rows = goals.select("*", kind.alias("kind"), number_prefix("goal").alias("target"),
                        F.to_date(export_date("start_date")).alias("from"), F.to_date(export_date("end_date")).alias("to"),
                        F.lower("time_period").alias("period"))
    return rows.withColumn("errors", F.array_compact(F.array(
        F.when(~F.coalesce(F.col("target") > 0, F.lit(False)), F.lit("no_target")),
        F.when(F.col("to") < F.col("from"), F.lit("ends_before_start")),
        F.when(~F.coalesce(F.col("kind").isin(*MEASURES), F.lit(False)), F.lit("unknown_type")))))


def goal_progress(checked: DataFrame, activities: DataFrame, types: DataFrame) -> DataFrame:
    """How much of each valid goal was reached in each of its periods with an activity that counts.

    Goals that are repeated come out each.  Activities are summed by day and
    type first, so a goal meets at most a few rows per day of its owner.
    """
    names = types.select(F.col("id").alias("activity_type_id"), F.col("name").alias("type"))
    days = activities.join(names, "activity_type_id", "left").groupBy(
        "athlete_id", "type", F.to_date("activity_date").alias("day")).agg(
        *[F.sum(c).alias(c) for c in ("distance", "moving_time", "elevation_gain")])
    goal = ["athlete_id", "source_file", "line_no", "activity_type", "kind", "target", "from", "to", "period"]
    goals = checked.filter(F.size("errors") == 0).groupBy(*goal).agg(F.count(F.lit(1)).alias("copies"))
    open_or = lambda rule: F.coalesce(rule, F.lit(True))
    counted = goals.join(days, "athlete_id").filter(
        open_or(F.col("day") >= F.col("from")) & open_or(F.col("day") <= F.col("to"))
        & ((F.coalesce("activity_type", F.lit("")) == "") | (F.col("type") == F.col("activity_type"))))
    period_start = F.coalesce(*[F.when(F.col("period") == p, F.to_date(F.date_trunc(unit, "day"))) for p, unit in PERIODS.items()])
    start = F.when(F.col("period").isin(*PERIODS), period_start).otherwise(F.col("from"))
    sums = counted.groupBy(*goal, "copies", start.alias("period_start")).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("double").alias(c) for c in ("distance", "moving_time", "elevation_gain")])
    value = F.coalesce(*[F.when(F.col("kind") == k, F.col(column) / unit) for k, (column, unit) in MEASURES.items()])
    return sums.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies"))).select(
        "athlete_id", "source_file", "line_no", "period_start", "target", value.alias("current_value"),
        (value >= F.col("target")).alias("completed"))
