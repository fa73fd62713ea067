"""Roll-ups and views over the activity tables: per athlete, month, gear, type and thread.

All are ``groupBy().agg()`` plans, so Spark aggregates partially before the
shuffle and a hot athlete costs one partial row per task.  Decimal measures
are summed exactly and cast to double at the end; averages are sum / count
in double.  Lookups (types, gear, athletes) are joined without hints: the
optimizer broadcasts them only when their measured size is under the
broadcast threshold and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridekit.functions.parsing import iso_instant
from stridekit.operators.ranking import latest_payload, top_k_per_group


def _mean(c: str) -> Column:
    return (F.sum(c).cast("double") / F.count(c)).alias(f"avg_{c}")


def athlete_stats(activities: DataFrame) -> DataFrame:
    """Per athlete totals, averages, maxima and date range over rows with a distance."""
    return (activities.filter(F.col("distance").isNotNull())
            .groupBy("athlete_id")
            .agg(F.count(F.lit(1)).alias("activities"),
                 F.sum("distance").cast("double").alias("total_distance"),
                 F.sum(F.col("elapsed_time").cast("bigint")).alias("total_elapsed"),
                 F.sum("elevation_gain").cast("double").alias("total_gain"),
                 (F.sum("distance").cast("double") / F.count("distance")).alias("avg_distance"),
                 F.max("distance").cast("double").alias("max_distance"),
                 (F.sum("elapsed_time").cast("double") / F.count("elapsed_time")).alias("avg_elapsed"),
                 F.max("elapsed_time").alias("max_elapsed"),
                 F.min("activity_date").alias("first_activity"),
                 F.max("activity_date").alias("last_activity")))


def with_type_name(activities: DataFrame, types: DataFrame) -> DataFrame:
    """Adds ``type_name``: the name of the activity type, NULL when the id is NULL or unknown."""
    names = types.select(F.col("id").alias("activity_type_id"), F.col("name").alias("type_name"))
    return activities.join(names, "activity_type_id", "left")


def _monthly_measures() -> list[Column]:
    return [F.count(F.lit(1)).alias("activities"),
            F.sum("distance").cast("double").alias("total_distance"),
            F.sum(F.col("elapsed_time").cast("bigint")).alias("total_elapsed"),
            F.sum("elevation_gain").cast("double").alias("total_gain"),
            (F.sum("distance").cast("double") / F.count("distance")).alias("avg_distance")]


def monthly_summary(activities: DataFrame, types: DataFrame) -> DataFrame:
    """Per athlete, UTC month and type name: count, sums and average distance."""
    rows = with_type_name(activities.select("athlete_id", "activity_type_id", "activity_date", "distance",
                                            "elapsed_time", "elevation_gain"), types)
    return (rows.withColumn("month", F.trunc(F.to_date("activity_date"), "month"))
            .groupBy("athlete_id", "month", "type_name").agg(*_monthly_measures())
            .select("athlete_id", "month", "type_name", "activities", "total_distance", "total_elapsed",
                    "total_gain", "avg_distance"))


def monthly_activity_stats(activities: DataFrame, types: DataFrame) -> DataFrame:
    """The monthly measures keyed by numeric year and month."""
    rows = with_type_name(activities.select("athlete_id", "activity_type_id", "activity_date", "distance",
                                            "elapsed_time", "elevation_gain"), types)
    return (rows.withColumn("year", F.year("activity_date")).withColumn("month", F.month("activity_date"))
            .groupBy("athlete_id", "year", "month", "type_name").agg(*_monthly_measures())
            .select("athlete_id", "year", "month", "type_name", "activities", "total_distance",
                    "total_elapsed", "total_gain", "avg_distance"))


def gear_usage(gear: DataFrame, activities: DataFrame) -> DataFrame:
    """Per gear row: activity count (0 when unused), total distance and time, mean distance.

    Activities are aggregated by gear id before the join, so the join sees
    one row per gear id however many activities use it.
    """
    per_gear = (activities.filter(F.col("gear_id").isNotNull())
                .groupBy("gear_id")
                .agg(F.count(F.lit(1)).alias("_n"),
                     F.sum("distance").alias("_dist"),
                     F.count("distance").alias("_ndist"),
                     F.sum(F.col("elapsed_time").cast("bigint")).alias("_elapsed")))
    joined = gear.select(F.col("id").alias("gear_id"), "name", "brand_id", "model_id").join(
        per_gear, "gear_id", "left")
    return joined.select(
        "gear_id", "name", "brand_id", "model_id",
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("activities"),
        F.col("_dist").cast("double").alias("total_distance"),
        F.col("_elapsed").alias("total_elapsed"),
        (F.col("_dist").cast("double") / F.col("_ndist")).alias("avg_distance"))


def activity_counts(athletes: DataFrame, activities: DataFrame) -> DataFrame:
    """Activities per athlete, including athletes with none and owners with no athlete row."""
    counts = activities.groupBy("athlete_id").agg(F.count(F.lit(1)).alias("_n"))
    ids = athletes.select(F.col("id").alias("athlete_id")).distinct()
    return (ids.join(counts, "athlete_id", "full")
            .select("athlete_id", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("activities")))


def latest_activity_date(activities: DataFrame) -> DataFrame:
    """High-water mark per athlete: the latest activity date."""
    return activities.groupBy("athlete_id").agg(F.max("activity_date").alias("latest"))


def api_type_distribution(payloads: DataFrame) -> DataFrame:
    """Fetched API activities per type (each id once, typed by its latest fetch), largest first."""
    return (latest_payload(payloads).groupBy("type").agg(F.count(F.lit(1)).alias("activities"))
            .orderBy(F.col("activities").desc(), F.col("type").asc_nulls_last()))


# Name words tested in order to guess a type, with the guessed type.
GUESS_RULES = [("run", "Run"), ("weight", "WeightTraining"), ("walk", "Walk"), ("golf", "Golf"),
               ("yoga", "Yoga")]


def guessed_type(name) -> Column:
    """Type guessed from the first matching word of the lower-cased name, else 'Unknown'."""
    low = F.lower(F.col(name) if isinstance(name, str) else name)
    expr = None
    for word, guess in GUESS_RULES:
        cond = F.coalesce(low.contains(word), F.lit(False))
        expr = F.when(cond, F.lit(guess)) if expr is None else expr.when(cond, F.lit(guess))
    return expr.otherwise(F.lit("Unknown"))


def guessed_type_distribution(activities: DataFrame) -> DataFrame:
    """Activity counts by the type guessed from their names."""
    return (activities.select(guessed_type("name").alias("guess"))
            .groupBy("guess").agg(F.count(F.lit(1)).alias("activities")))


def source_coverage(payloads: DataFrame, activities: DataFrame) -> DataFrame:
    """One row comparing the API side and the table by row count and date range.

    Both sides are unioned with a side marker and reduced in one aggregate,
    so there is no join at all.
    """
    api = latest_payload(payloads).select(F.lit("api").alias("side"),
                                          iso_instant("start_date").alias("d"))
    db = activities.select(F.lit("db").alias("side"), F.col("activity_date").alias("d"))
    both = api.unionByName(db)
    is_api, is_db = F.col("side") == "api", F.col("side") == "db"
    return both.agg(
        F.count_if(is_api).alias("api_rows"),
        F.count_if(is_db).alias("db_rows"),
        F.min(F.when(is_api, F.col("d"))).alias("api_first"),
        F.max(F.when(is_api, F.col("d"))).alias("api_last"),
        F.min(F.when(is_db, F.col("d"))).alias("db_first"),
        F.max(F.when(is_db, F.col("d"))).alias("db_last"),
    ).withColumn("difference", F.col("api_rows") - F.col("db_rows"))


def sync_history(runs: DataFrame) -> DataFrame:
    """Per athlete: last attempt, last success and number of successful runs."""
    finished = F.col("status").isin("completed", "failed")
    done = F.col("status") == "completed"
    return runs.groupBy("athlete_id").agg(
        F.max(F.when(finished, F.col("started_at"))).alias("last_attempt"),
        F.max(F.when(done, F.col("completed_at"))).alias("last_success"),
        F.count_if(done).alias("successes"))


def page_sync_runs(runs: DataFrame, status: str | None = None, offset: int = 0, limit: int = 50) -> DataFrame:
    """A page of each athlete's runs, newest first, with the exact filtered total per athlete."""
    rows = runs if status is None else runs.filter(F.col("status") == status)
    page = top_k_per_group(rows, ["athlete_id"],
                           [F.col("created_at").desc_nulls_first(), F.col("id").desc()],
                           limit, name="position", offset=offset)
    totals = rows.groupBy("athlete_id").agg(F.count(F.lit(1)).alias("filtered_total"))
    return page.join(totals, "athlete_id").select(
        "athlete_id", "id", "status", "created_at", F.col("position").cast("int").alias("position"),
        "processed_activities", "failed_activities", "total_activities", "filtered_total")


def activity_summary(activities: DataFrame, types: DataFrame, gear: DataFrame) -> DataFrame:
    """Each activity with its type name, gear name and core metrics, plus distance / elapsed time."""
    names = types.select(F.col("id").alias("activity_type_id"), F.col("name").alias("activity_type"))
    gear_names = gear.select(F.col("id").alias("gear_id"), F.col("name").alias("gear_name"))
    rows = activities.join(names, "activity_type_id", "left").join(gear_names, "gear_id", "left")
    pace = F.when(F.col("distance").isNotNull() & (F.col("elapsed_time") > 0),
                  F.col("distance").cast("double") / F.col("elapsed_time"))
    return rows.select("id", "name", "activity_type", "activity_date", "distance", "elapsed_time",
                       "elevation_gain", "average_speed", "average_heart_rate", "average_watts", "calories",
                       "gear_name", pace.alias("pace_mps"))


def activities_with_athlete(activities: DataFrame, athletes: DataFrame) -> DataFrame:
    """Owned activities with the owner's first and last name nested."""
    owners = athletes.select(F.col("id").alias("athlete_id"),
                             F.struct("first_name", "last_name").alias("athlete"))
    return activities.select("id", "athlete_id", "name").join(owners, "athlete_id", "inner") \
        .select("id", "athlete_id", "name", "athlete")


def recent_activities(activities: DataFrame, as_of, days: int = 14, k: int = 20) -> DataFrame:
    """The k newest activities per athlete dated on or after as_of minus ``days``."""
    since = F.lit(as_of).cast("timestamp") - F.make_interval(days=F.lit(days))
    rows = activities.filter(F.col("activity_date") >= since).select("athlete_id", "id", "activity_date")
    return top_k_per_group(rows, ["athlete_id"], [F.col("activity_date").desc(), F.col("id").desc()], k) \
        .withColumn("rank", F.col("rank").cast("int"))


def latest_activities(activities: DataFrame, k: int = 5) -> DataFrame:
    """The k newest activities overall with distance in kilometres."""
    top = (activities.select("id", "name", "activity_date", "distance")
           .orderBy(F.col("activity_date").desc(), F.col("id").desc()).limit(k))
    ranked = top_k_per_group(top.withColumn("_all", F.lit(1)), ["_all"],
                             [F.col("activity_date").desc(), F.col("id").desc()], None)
    return ranked.select(F.col("rank").cast("int"), "id", "name", "activity_date",
                         F.round(F.col("distance") / F.lit(1000), 2).cast("double").alias("km"))


def conversation_summaries(log: DataFrame) -> DataFrame:
    """Per athlete and thread: first and last time, count, alphabetically last and newest user message."""
    user = F.col("role") == "user"
    return (log.filter(F.col("conversation_id").isNotNull())
            .groupBy("athlete_id", "conversation_id")
            .agg(F.min("timestamp").alias("started_at"),
                 F.max("timestamp").alias("last_message_at"),
                 F.count(F.lit(1)).alias("messages"),
                 F.max(F.when(user, F.col("message"))).alias("last_user_message"),
                 F.max_by(F.when(user, F.col("message")),
                          F.when(user, F.struct("timestamp", "id"))).alias("latest_user_message")))


def conversation_history(log: DataFrame, k: int = 10) -> DataFrame:
    """The oldest k messages of each thread, ascending; the user turn sorts first on a tie."""
    rows = log.filter(F.col("conversation_id").isNotNull())
    order = [F.col("timestamp").asc(), (F.col("role") != "user").asc(), F.col("id").asc()]
    return top_k_per_group(rows, ["conversation_id"], order, k, name="position") \
        .select("conversation_id", "id", "role", F.col("position").cast("int"))


def chat_history(log: DataFrame, k: int = 20) -> DataFrame:
    """The newest k messages per athlete across all threads."""
    return top_k_per_group(log, ["athlete_id"], [F.col("timestamp").desc(), F.col("id").desc()], k) \
        .select("athlete_id", "id", F.col("rank").cast("int"))


def recent_journal_entries(journal: DataFrame, k: int | None = 10) -> DataFrame:
    """The newest k journal entries per athlete by week."""
    return top_k_per_group(journal, ["athlete_id"],
                           [F.col("week_start_date").desc(), F.col("id").desc()], k) \
        .select("athlete_id", "id", "week_start_date", "week_end_date", "narrative",
                F.col("rank").cast("int"))
