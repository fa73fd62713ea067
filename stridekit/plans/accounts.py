"""Jobs over the other files of account exports and over API athlete objects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.functions.sqltext import sql_date, sql_int, sql_number
from stridekit.operators import exports, ingest, merge
from stridekit.operators.quality import ACCOUNT_RULES, validate_rows
from stridekit.operators.ranking import latest_per_key
from stridekit.plans.exports import import_export as load_exports
from stridekit.plans.ingest import AS_OF
from stridekit.session import new_work_path
from stridekit.sources.tables import read_table

# Kinds of records by the name under which whole-export loads take them.
KINDS = {"profile": "profile", "media": "media", "reactions": "reaction", "comments": "comment", "goals": "goal",
         "logins": "login", "apps": "connected_app", "routes": "route", "challenges": "challenge"}
PREFERENCE_FILES = ["general_preferences", "email_preferences", "social_settings", "visibility_settings"]


def account_records(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Raw rows of each kind of export file."""
    rows = read_table(spark, root, "account_export_rows")
    preferences = exports.records(rows, "preference")
    return {name: exports.records(rows, kind) for name, kind in KINDS.items()} | {
        name: preferences.filter(F.col("source_file").endswith(f"{name}.csv")) for name in PREFERENCE_FILES}


def records_by_kind(spark: SparkSession, rows: DataFrame) -> dict[str, DataFrame]:
    """:func:`account_records` for a job that reads them all: the rows are stored by kind, and each is read by itself."""
    kind = F.coalesce(*[F.when(F.col(k).isNotNull(), F.lit(k)) for k in [*KINDS.values(), "preference"]])
    path = new_work_path(spark, "account_records")
    rows.withColumn("kind", kind).filter("kind is not null").write.partitionBy("kind").parquet(path)
    stored = spark.read.schema(rows.schema.add("kind", "string")).parquet(path)
    part = lambda k: exports.records(stored.filter(F.col("kind") == k), k)
    return {name: part(k) for name, k in KINDS.items()} | {
        name: part("preference").filter(F.col("source_file").endswith(f"{name}.csv")) for name in PREFERENCE_FILES}


def normalize_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One athlete row per export owner, from its first profile row or a placeholder."""
    owners = read_table(spark, root, "account_export_rows").select("athlete_id")
    return ingest.normalize_profiles(account_records(spark, root)["profile"], owners)


def normalize_preferences(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the four preference tables as JSON, with their table."""
    raws = account_records(spark, root)
    tables = exports.normalize_preferences(*[raws[name] for name in PREFERENCE_FILES])
    out = None
    for name, df in tables.items():
        part = df.select("athlete_id", F.lit(name).alias("table_name"), F.to_json(F.struct("*")).alias("value"))
        out = part if out is None else out.unionByName(part)
    return out


def normalize_media(spark: SparkSession, root: str) -> DataFrame:
    """Photo records of the exports."""
    return exports.normalize_media(account_records(spark, root)["media"])


def normalize_routes(spark: SparkSession, root: str) -> DataFrame:
    """Routes of the exports."""
    return exports.normalize_routes(account_records(spark, root)["routes"])


def normalize_reactions(spark: SparkSession, root: str) -> DataFrame:
    """Reactions of the exports, one per parent, athlete and type."""
    return exports.normalize_reactions(account_records(spark, root)["reactions"])


def normalize_comments(spark: SparkSession, root: str) -> DataFrame:
    """Comments of the exports."""
    return exports.normalize_comments(account_records(spark, root)["comments"])


def normalize_goals(spark: SparkSession, root: str) -> DataFrame:
    """Goals of the exports."""
    return exports.normalize_goals(account_records(spark, root)["goals"])


def normalize_logins(spark: SparkSession, root: str) -> DataFrame:
    """Logins of the exports."""
    return exports.normalize_logins(account_records(spark, root)["logins"])


def normalize_connected_apps(spark: SparkSession, root: str) -> DataFrame:
    """Connected apps of the exports."""
    return exports.normalize_connected_apps(account_records(spark, root)["apps"])


def normalize_challenges(spark: SparkSession, root: str) -> DataFrame:
    """Challenge participations of the exports, starting without any known challenge."""
    known = spark.createDataFrame([], "id bigint, name string, challenge_type string")
    return exports.normalize_challenges(account_records(spark, root)["challenges"], known)[1]


def assign_content_ids(spark: SparkSession, root: str) -> DataFrame:
    """Comments after loading the same exports twice: the second load adds nothing."""
    comments = normalize_comments(spark, root)
    return merge.insert_missing(comments, normalize_comments(spark, root), ["id"])


def normalize_api_athletes(spark: SparkSession, root: str) -> DataFrame:
    """The athletes table with the latest fetched object of each athlete merged in."""
    payloads = read_table(spark, root, "api_athlete_payloads").filter(F.col("id").isNotNull())
    latest = latest_per_key(payloads, ["id"], [F.col("fetched_at").desc(), F.col("updated_at").desc_nulls_last(),
                                               F.to_json(F.struct(*payloads.columns)).desc()])
    return merge.upsert(read_table(spark, root, "athletes"), ingest.normalize_api_athletes(latest), ["id"], AS_OF)


def _current(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in ("athletes", "activities", "activity_types", "gear")}


def _activity_exports(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {"activities": read_table(spark, root, "activity_export_rows"),
            "follows": read_table(spark, root, "follow_export_rows")}


def import_export(spark: SparkSession, root: str) -> DataFrame:
    """Load every file of the exports into the current tables; returns the rows per table."""
    raws = _activity_exports(spark, root) | records_by_kind(spark, read_table(spark, root, "account_export_rows"))
    return load_exports(spark, raws, _current(spark, root), "full")[1]


def import_export_simple(spark: SparkSession, root: str) -> DataFrame:
    """Load athletes, activities, reactions and follows only, without checks; returns the rows per table."""
    records = account_records(spark, root)
    raws = _activity_exports(spark, root) | {name: records[name] for name in ("profile", "reactions")}
    return load_exports(spark, raws, _current(spark, root), "simple")[1]


def validate_account_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rows of athletes, gear, follows, goals, reactions and challenges that break a table rule, with the fields at fault."""
    rows = read_table(spark, root, "account_export_rows")
    out = None
    for table, rules in ACCOUNT_RULES.items():
        stored = table in ("athletes", "gear", "follow_export_rows")
        checked = read_table(spark, root, table) if stored else exports.records(rows, table)
        key = F.col("id").cast("string") if table in ("athletes", "gear") else \
            F.concat_ws(":", "source_file", "line_no")
        _, rejects = validate_rows(checked, rules)
        part = rejects.select(F.lit(table).alias("table_name"), key.alias("row_key"), "violations")
        out = part if out is None else out.unionByName(part)
    return out


def _faults(table: str, key: str, source: str, checks: dict[str, str]) -> str:
    faults = ", ".join(f"CASE WHEN NOT ({ok}) THEN '{field}' END" for field, ok in checks.items())
    return (f"SELECT '{table}' AS table_name, {key} AS row_key, list_sort(list_filter([{faults}], lambda x: x IS NOT NULL)) "
            f"AS violations FROM {source}")


def _short(**limits: int) -> dict[str, str]:
    return {field: f"length({field}) <= {n}" for field, n in limits.items()}


_LINE = "source_file || ':' || line_no"
_RECORDS = "(SELECT source_file, line_no, unnest({0}) FROM account_export_rows WHERE {0} IS NOT NULL)"

VALIDATE_ACCOUNT_TABLES_SQL = "SELECT * FROM (" + " UNION ALL ".join([
    _faults("athletes", "CAST(id AS VARCHAR)", "athletes",
            {"sex": "sex IN ('M', 'F', 'O')"} | _short(email=255, first_name=100, last_name=100, city=100, state=100,
                                                       country=100)),
    _faults("gear", "id", "gear", {"gear_type": "gear_type IN ('bike', 'shoe', 'other')"} | _short(id=100, name=200)),
    _faults("follow_export_rows", _LINE, "follow_export_rows",
            {"other_athlete_id": f"{sql_int('other_athlete_id')} <> athlete_id"} | _short(follow_status=20)),
    _faults("goal", _LINE, _RECORDS.format("goal"),
            {"goal": f"{sql_number('goal')} > 0", "end_date": f"{sql_date('end_date')} >= {sql_date('start_date')}"}
            | _short(goal_type=50, activity_type=50, time_period=20)),
    _faults("reaction", _LINE, _RECORDS.format("reaction"),
            {"parent_id": f"{sql_int('parent_id')} IS NOT NULL"} | _short(parent_type=20, reaction_type=20)),
    _faults("challenge", _LINE, _RECORDS.format("challenge"),
            {"name": "name IS NOT NULL AND name <> '' AND length(name) <= 200"}),
]) + ") WHERE len(violations) > 0"
