"""Normalise the other files of an account export: profile, preferences, media, routes, reactions,
comments, goals, logins, connected apps and challenges.

Each raw input is an all-string table of one export file's cells with the
owner (``athlete_id``), ``source_file`` and ``line_no``.  Rows without a
natural key get content-derived ids (``merge.content_ids``), so loading
the same export twice never duplicates them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridekit.functions.parsing import export_date, int_prefix, number_prefix, tolerant_bool
from stridekit.operators.merge import content_ids
from stridekit.operators.ranking import global_rank, latest_per_key


def records(rows: DataFrame, kind: str) -> DataFrame:
    """The export rows that hold a record of ``kind``, its cells as columns."""
    return rows.filter(F.col(kind).isNotNull()).select("athlete_id", "source_file", "line_no", f"{kind}.*")


def _first_rows(raw: DataFrame) -> DataFrame:
    """The first row of each export file (one per owner and file)."""
    return latest_per_key(raw, ["athlete_id", "source_file"], [F.col("line_no").asc()])


def _cells_json(raw: DataFrame) -> Column:
    cells = [c for c in raw.columns if c not in ("athlete_id", "source_file", "line_no")]
    return F.to_json(F.struct(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in cells]))


def normalize_preferences(general: DataFrame, email: DataFrame, social: DataFrame,
                          visibility: DataFrame) -> dict[str, DataFrame]:
    """One row per athlete in each of four preference tables.

    General and social settings keep the first CSV row as JSON (empty cells
    as ""); an email or visibility file only needs to exist.
    """
    g = _first_rows(general)
    s = _first_rows(social)
    return {
        "general_preferences": g.select("athlete_id", F.lit("general").alias("preference_type"),
                                        _cells_json(general).alias("preference_value")),
        "email_preferences": email.select("athlete_id").distinct().select(
            "athlete_id", F.lit("all_notifications").alias("email_type"), F.lit(True).alias("enabled")),
        "social_settings": s.select("athlete_id", F.lit("social").alias("setting_type"),
                                    _cells_json(social).alias("setting_value")),
        "visibility_settings": visibility.select("athlete_id").distinct().select(
            "athlete_id", F.lit("visibility").alias("setting_type"), F.lit("standard").alias("visibility_level")),
    }


def normalize_media(raw: DataFrame) -> DataFrame:
    """Photo records (filename, caption) with content-derived ids and no activity link."""
    rows = raw.select("athlete_id", F.col("media_filename").alias("filename"),
                      F.col("media_caption").alias("caption"))
    return content_ids(rows).select("id", F.lit(None).cast("bigint").alias("activity_id"), "athlete_id",
                                    "filename", "caption", F.lit("photo").alias("media_type"))


def normalize_routes(raw: DataFrame) -> DataFrame:
    """Routes (name, filename) with content-derived ids."""
    rows = raw.select("athlete_id", F.col("route_name").alias("name"), F.col("route_filename").alias("filename"))
    return content_ids(rows).select("id", "athlete_id", "name", "filename")


REACTION_KEY = ["parent_type", "parent_id", "athlete_id", "reaction_type"]


def normalize_reactions(raw: DataFrame) -> DataFrame:
    """Reactions with parent type defaulting to Activity and type to Kudos, one per four-column key
    (the last row in file order wins), with ids derived from the key."""
    rows = raw.select(
        "athlete_id", "source_file", "line_no",
        F.coalesce(F.when(F.col("parent_type") != "", F.col("parent_type")), F.lit("Activity")).alias("parent_type"),
        int_prefix("parent_id").alias("parent_id"),
        F.coalesce(F.when(F.col("reaction_type") != "", F.col("reaction_type")), F.lit("Kudos")).alias("reaction_type"),
        export_date("reaction_date").alias("reaction_date"))
    last = latest_per_key(rows, REACTION_KEY, [F.col("source_file").desc(), F.col("line_no").desc()])
    return last.select(F.md5(F.to_json(F.struct(*REACTION_KEY))).alias("id"), "parent_type", "parent_id", "athlete_id",
                       "reaction_type", "reaction_date")


def normalize_comments(raw: DataFrame) -> DataFrame:
    """Comments with content defaulting to '' and a parsed date, no activity link."""
    rows = raw.select("athlete_id", F.coalesce(F.col("comment"), F.lit("")).alias("content"),
                      export_date("comment_date").alias("comment_date"))
    return content_ids(rows).select("id", F.lit(None).cast("bigint").alias("activity_id"), "athlete_id", "content",
                                    "comment_date")


def goal_target() -> Column:
    """Target of a raw goal; NULL if there is none or it doesn't fit."""
    return F.round(number_prefix("goal"), 2).try_cast("decimal(12,2)")


def normalize_goals(raw: DataFrame) -> DataFrame:
    """Goals: goal and activity type, numeric target, start and end dates and period."""
    rows = raw.select("athlete_id", "goal_type", "activity_type", goal_target().alias("target_value"),
                      F.to_date(export_date("start_date")).alias("start_date"),
                      F.to_date(export_date("end_date")).alias("end_date"), "time_period")
    return content_ids(rows)


def normalize_logins(raw: DataFrame) -> DataFrame:
    """Logins: IP address, source and time."""
    rows = raw.select("athlete_id", "ip_address", "login_source",
                      export_date("login_datetime").alias("login_datetime"))
    return content_ids(rows)


def normalize_connected_apps(raw: DataFrame) -> DataFrame:
    """Connected apps by name, always enabled."""
    rows = raw.select("athlete_id", F.col("enabled_application_name").alias("app_name"))
    return content_ids(rows).withColumn("enabled", F.lit(True))


def normalize_challenges(raw: DataFrame, challenges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(challenges after get-or-create by name, participations per athlete and challenge).

    Nameless rows are dropped; new names become 'global' challenges with
    ids after the current maximum in name order.
    """
    named = raw.filter(F.col("name").isNotNull() & (F.col("name") != ""))
    new = named.select("name").distinct().join(challenges.select("name"), "name", "left_anti")
    top = challenges.agg(F.max("id")).first()[0] or 0
    ranked = global_rank(raw.sparkSession, new, [F.col("name").asc()], "_pos")
    created = ranked.select((F.lit(top) + F.col("_pos")).cast("bigint").alias("id"), "name",
                            F.lit("global").alias("challenge_type"))
    all_challenges = challenges.unionByName(created, allowMissingColumns=True)
    ids = all_challenges.select(F.col("id").alias("challenge_id"), "name")
    parts = named.join(ids, "name").select(
        "athlete_id", "challenge_id", export_date("join_date").alias("join_date"),
        tolerant_bool("completed").alias("completed"), "source_file", "line_no")
    last = latest_per_key(parts, ["athlete_id", "challenge_id"], [F.col("source_file").desc(),
                                                                  F.col("line_no").desc()])
    return all_challenges, last.drop("source_file", "line_no")
