"""Whole-export loads: every file of many account exports into the normalised tables in one run.

``raws`` maps an export file kind (``activities``, ``profile``, ``follows``,
``media``, ``reactions``, ``comments``, ``goals``, ``logins``, ``apps``,
``routes``, ``challenges``, ``general_preferences``, ``email_preferences``,
``social_settings``, ``visibility_settings``) to its all-string rows;
missing kinds load nothing.  ``tables`` holds the current tables; a table
that it lacks starts empty.  Parents load first: athletes, then types and
activities, then the rest.  Every load merges with the current table, so
importing the same exports again changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.functions.parsing import number_prefix
from stridekit.operators import exports, ingest, merge
from stridekit.plans.ingest import AS_OF, load_export_activities
from stridekit.schemas import schema
from stridekit.session import new_work_path
from stridekit.sources.files import read_parquet, write_parquet


# Tables whose rows replace the stored row of the same key.  Rows of other tables have ids made from
# their content, and only those that are not stored yet are added.
KEYS = {
    "follows": ["follower_id", "following_id"],
    "reactions": ["id"],
    "challenge_participations": ["athlete_id", "challenge_id"],
    "general_preferences": ["athlete_id", "preference_type"],
    "email_preferences": ["athlete_id", "email_type"],
    "social_settings": ["athlete_id", "setting_type"],
    "visibility_settings": ["athlete_id", "setting_type"],
}


def merged(name: str, rows: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """The next state of table ``name`` after loading ``rows`` into its current state."""
    if name not in tables:
        return rows
    if name in KEYS:
        return merge.upsert(tables[name], rows, KEYS[name])
    return merge.insert_missing(tables[name], rows, ["id"])


def broken_rules() -> dict[str, dict[str, F.Column]]:
    """Rows that a full load rejects, by table and reason."""
    return {"follows": {"follows itself": F.col("follower_id") == F.col("following_id")},
            "goals": {"ends before it starts": F.col("end_date") < F.col("start_date"),
                      "target not positive": F.col("target_value") <= 0}}


def _as_json(name: str, rows: DataFrame, reason: str | F.Column) -> DataFrame:
    reason = F.lit(reason) if isinstance(reason, str) else reason
    return rows.select(F.lit(name).alias("table_name"), reason.alias("reason"), F.to_json(F.struct("*")).alias("row"))


def _write(spark: SparkSession, name: str, df: DataFrame) -> str:
    return write_parquet(df, new_work_path(spark, name))


def import_export(spark: SparkSession, raws: dict[str, DataFrame], tables: dict[str, DataFrame],
                  mode: str = "full", as_of=AS_OF) -> tuple[dict[str, str], DataFrame]:
    """Load whole exports; returns (folder per written table, report of rows per table).

    ``mode="simple"`` loads only athletes, activity types, activities,
    reactions and follows, skips the checks below and accepts every follow.

    ``mode="full"`` rejects export rows without an owner, follows of oneself
    and goals whose target is not positive or whose end precedes their start;
    the folder ``row_rejects`` holds them as JSON with their table and the
    reason.  A goal whose target is too large for its column loads without
    one, and its raw row is listed there too.  All other references hold,
    since owners and followed athletes without a row get one.
    """
    written: dict[str, str] = {}
    rejects = []

    def load(name: str, rows: DataFrame) -> None:
        if mode == "full" and name in broken_rules():
            broken = F.coalesce(*[F.when(rule, F.lit(reason)) for reason, rule in broken_rules()[name].items()])
            rejects.append(_as_json(name, rows.filter(broken.isNotNull()), broken))
            rows = rows.filter(broken.isNull())
        written[name] = _write(spark, name, merged(name, rows, tables))

    if mode == "full":
        rejects += [_as_json(kind, r.filter("athlete_id is null"), "no owner") for kind, r in raws.items()]
        raws = {kind: r.filter("athlete_id is not null") for kind, r in raws.items()}
        if "goals" in raws:
            lost = raws["goals"].filter(number_prefix("goal").isNotNull() & exports.goal_target().isNull())
            rejects.append(_as_json("goals", lost, "target left empty, too large"))
    # The owner ids come from every export kind; write them once so the
    # athlete steps below read one small table instead of re-running all
    # export plans inside each join.
    owners = reduce(DataFrame.unionByName, [r.select("athlete_id") for r in raws.values()]).distinct() \
        .filter("athlete_id is not null")
    owners = read_parquet(spark, _write(spark, "export_owners", owners))
    profiles = raws.get("profile")
    if profiles is None:
        profiles = spark.createDataFrame([], "athlete_id bigint, source_file string, line_no int, "
                                             "email_address string, first_name string, last_name string, "
                                             "sex string, description string, weight string, city string, "
                                             "state string, country string, health_consent_status string, "
                                             "health_consent_date string")
    athletes = merge.insert_missing(tables["athletes"], ingest.normalize_profiles(profiles, owners), ["id"])
    if "follows" in raws:
        athletes = read_parquet(spark, _write(spark, "athletes_owned", athletes), schema("athletes"))
        athletes = merge.insert_missing(athletes, ingest.stub_athletes(raws["follows"], athletes), ["id"])
    written["athletes"] = _write(spark, "athletes", athletes)
    athletes = read_parquet(spark, written["athletes"], schema("athletes"))
    if "activities" in raws:
        paths = load_export_activities(spark, raws["activities"], tables["activities"], tables["activity_types"],
                                       tables["gear"], as_of)
        written.update({k: v for k, v in paths.items() if k != "staged"})
    if "follows" in raws:
        edges = ingest.follow_edges(raws["follows"])
        if mode == "simple":
            edges = edges.withColumn("follow_status", F.lit("accepted")).drop("is_favorite")
        load("follows", edges)
    if "reactions" in raws:
        load("reactions", exports.normalize_reactions(raws["reactions"]))
    if mode == "full":
        keyless = {"media": exports.normalize_media, "comments": exports.normalize_comments,
                   "goals": exports.normalize_goals, "logins": exports.normalize_logins,
                   "connected_apps": exports.normalize_connected_apps, "routes": exports.normalize_routes}
        kinds = {"media": "media", "comments": "comments", "goals": "goals", "logins": "logins",
                 "connected_apps": "apps", "routes": "routes"}
        for table, fn in keyless.items():
            if kinds[table] in raws:
                load(table, fn(raws[kinds[table]]))
        if "challenges" in raws:
            known = tables.get("challenges")
            if known is None:
                known = spark.createDataFrame([], "id bigint, name string, challenge_type string")
            challenges, parts = exports.normalize_challenges(raws["challenges"], known)
            written["challenges"] = _write(spark, "challenges", challenges)
            load("challenge_participations", parts)
        pref_kinds = ["general_preferences", "email_preferences", "social_settings", "visibility_settings"]
        if all(k in raws for k in pref_kinds):
            for name, df in exports.normalize_preferences(*[raws[k] for k in pref_kinds]).items():
                load(name, df)
        written["row_rejects"] = _write(spark, "row_rejects", reduce(DataFrame.unionByName, rejects))
    report = reduce(DataFrame.unionByName, [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name, path in written.items()])
    return written, report
