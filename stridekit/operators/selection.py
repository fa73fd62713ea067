"""Row selection: activity filters, per-user extracts and per-table counts.

Small id sets are literal ``IN`` lists that Parquet can push down; a
DataFrame of ids is applied as a semi join, so a large set never passes
through the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridekit.functions.parsing import digits_only
from stridekit.operators.ranking import top_k_per_group


def _keep(df: DataFrame, column: str, values) -> DataFrame:
    if values is None:
        return df
    if isinstance(values, DataFrame):
        ids = values.select(F.col(values.columns[0]).alias(column))
        return df.join(ids, column, "left_semi")
    return df.filter(F.col(column).isin(list(values)))


def filter_activities(activities: DataFrame, ids=None, athletes=None, start=None, end=None,
                      name_like: str | None = None) -> DataFrame:
    """Activities by key, owner, inclusive date range and case-insensitive LIKE pattern."""
    rows = _keep(_keep(activities, "id", ids), "athlete_id", athletes)
    if start is not None:
        rows = rows.filter(F.col("activity_date") >= F.lit(start).cast("timestamp"))
    if end is not None:
        rows = rows.filter(F.col("activity_date") <= F.lit(end).cast("timestamp"))
    if name_like is not None:
        rows = rows.filter(F.col("name").ilike(name_like))
    return rows


def owned_by(column: str, users: list[int], shared_owner: int | None = None) -> Column:
    """Predicate: the owner column is one of the users or the shared owner."""
    ids = list(users) + ([shared_owner] if shared_owner is not None else [])
    return F.col(column).isin(ids)


def rows_for_users(athletes: DataFrame, activities: DataFrame, gear: DataFrame, users: list[int],
                   shared_owner: int | None = None) -> DataFrame:
    """Keys of the athlete, activity and gear rows that belong to the users (or the shared owner)."""
    parts = [
        athletes.filter(owned_by("id", users, shared_owner))
        .select(F.lit("athletes").alias("table_name"), F.col("id").cast("string").alias("row_key"),
                F.col("id").alias("athlete_id")),
        activities.filter(owned_by("athlete_id", users, shared_owner))
        .select(F.lit("activities").alias("table_name"), F.col("id").cast("string").alias("row_key"),
                "athlete_id"),
        gear.filter(owned_by("athlete_id", users, shared_owner))
        .select(F.lit("gear").alias("table_name"), F.col("id").alias("row_key"), "athlete_id"),
    ]
    return reduce(DataFrame.unionByName, parts)


def other_athlete(column: str = "other_athlete_id") -> Column:
    """The other athlete of a follow row as a number, when the cell is only digits."""
    return F.when(digits_only(column), F.col(column).try_cast("bigint"))


def table_counts(tables: dict[str, DataFrame], athletes: list[int] | None = None) -> DataFrame:
    """Row count per table, overall or restricted to rows that belong to the given athletes."""
    parts = []
    for name, df in tables.items():
        if athletes is not None:
            if name == "athletes":
                df = df.filter(F.col("id").isin(athletes))
            elif name == "follow_export_rows":
                df = df.filter(F.col("athlete_id").isin(athletes) | other_athlete().isin(athletes))
            elif name == "activity_embeddings":
                owned = tables["activities"].filter(F.col("athlete_id").isin(athletes)) \
                    .select(F.col("id").alias("activity_id"))
                df = df.join(owned, "activity_id", "left_semi")
            else:
                df = df.filter(F.col("athlete_id").isin(athletes))
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "row_count"))
    return reduce(DataFrame.unionByName, parts)


BUSY_PATHS = 1_000_000


def _best_first() -> list[Column]:
    return [F.col("shared").desc(), F.col("suggested_id").asc()]


def _through_busy(followed: DataFrame, reached: DataFrame, known: DataFrame, quiet: DataFrame, k: int) -> DataFrame:
    """Suggestions that also count busy accounts: athlete_id, suggested_id, shared.

    Athletes who follow the same busy accounts share one ranking of whom
    these follow.  Of that ranking an athlete needs only so many places that
    k are left without itself, those it knows and those in ``quiet``, whose
    counts are added up one by one.
    """
    circles = followed.groupBy("athlete_id").agg(F.array_sort(F.collect_set("via")).alias("circle"))
    ranking = (circles.select("circle").distinct().select("circle", F.explode("circle").alias("via")).join(reached, "via")
               .groupBy("circle", "suggested_id").agg(F.count(F.lit(1)).alias("shared")))
    placed = ranking.withColumn("place", F.row_number().over(Window.partitionBy("circle").orderBy(*_best_first())))
    skipped = known.select("athlete_id").unionAll(quiet.select("athlete_id")).groupBy("athlete_id").agg(F.count(F.lit(1)).alias("skipped"))
    places = circles.join(skipped, "athlete_id", "left").select(
        "athlete_id", "circle", F.explode(F.sequence(F.lit(1), (F.coalesce("skipped", F.lit(0)) + k + 1).cast("int"))).alias("place"))
    from_ranking = places.join(placed, ["circle", "place"]).select("athlete_id", "suggested_id", "shared")
    more = quiet.join(circles, "athlete_id").join(ranking.withColumnRenamed("shared", "more"), ["circle", "suggested_id"]) \
        .select("athlete_id", "suggested_id", (F.col("shared") + F.col("more")).alias("shared"))
    return from_ranking.unionByName(more)


def follow_suggestions(edges: DataFrame, k: int = 10, busy_paths: int = BUSY_PATHS) -> DataFrame:
    """Per athlete, the k athletes whom most of the athletes that they follow follow too.

    ``edges`` has one row per (follower_id, following_id).  Only accepted
    edges lead to a suggestion; an edge of any status rules one out.

    An account with F followers that follows G athletes lies on F x G paths.
    Those on more than ``busy_paths`` are counted once for all athletes who
    follow the same ones.  The result is the same for any ``busy_paths``.
    """
    others = edges.filter(F.col("follower_id") != F.col("following_id"))
    accepted = others.filter(F.lower("follow_status") == "accepted")
    followers = accepted.groupBy(F.col("following_id").alias("via")).agg(F.count(F.lit(1)).alias("followers"))
    follows = accepted.groupBy(F.col("follower_id").alias("via")).agg(F.count(F.lit(1)).alias("follows"))
    busy = followers.join(follows, "via").filter(F.col("followers") * F.col("follows") > busy_paths).select("via")
    followed = accepted.select(F.col("follower_id").alias("athlete_id"), F.col("following_id").alias("via"))
    reached = accepted.select(F.col("follower_id").alias("via"), F.col("following_id").alias("suggested_id"))
    known = others.select(F.col("follower_id").alias("athlete_id"), F.col("following_id").alias("suggested_id"))
    quiet = followed.join(busy, "via", "left_anti").join(reached, "via").groupBy("athlete_id", "suggested_id") \
        .agg(F.count(F.lit(1)).alias("shared"))
    counted = quiet
    if not busy.isEmpty():
        through = _through_busy(followed.join(busy, "via", "left_semi"), reached.join(busy, "via", "left_semi"), known, quiet, k)
        counted = quiet.unionByName(through).groupBy("athlete_id", "suggested_id").agg(F.max("shared").alias("shared"))
    new = counted.filter(F.col("athlete_id") != F.col("suggested_id")).join(known, ["athlete_id", "suggested_id"], "left_anti")
    return top_k_per_group(new, ["athlete_id"], _best_first(), k).withColumn("rank", F.col("rank").cast("int"))
