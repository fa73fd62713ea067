"""Ingest jobs: type raw export cells, normalise export and API rows, resolve types and gear,
load exports and API syncs into the activities table, and lay tables out on disk."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.functions.sqltext import sql_date, sql_int, sql_number
from stridekit.operators import ingest, merge, quality
from stridekit.operators.ranking import PAYLOAD_ORDER_SQL, latest_payload, latest_per_key, payload_order, \
    smallest_values
from stridekit.schemas import column_names, schema
from stridekit.session import new_work_path
from stridekit.sources.files import read_api_json, read_by_month, read_parquet, write_api_json, write_by_month, \
    write_parquet
from stridekit.sources.range_layout import read_range, write_for_ranges
from stridekit.sources.tables import read_table

# Reference time of the merge jobs: the time stamped on rows they insert or change.
AS_OF = "2025-01-01 00:00:00"


def coerce_export_values(spark: SparkSession, root: str) -> DataFrame:
    """Typed id, elapsed time, distance, commute flag and date of every export row."""
    return ingest.coerce_export_values(read_table(spark, root, "activity_export_rows"))


def drop_keyless_rows(spark: SparkSession, root: str) -> DataFrame:
    """Export rows with a usable id, carrying the parsed id."""
    return ingest.drop_keyless(read_table(spark, root, "activity_export_rows")).select("source_file", "line_no", "id")


def normalize_export_activities_legacy(spark: SparkSession, root: str, km_factor: float = 1000.0) -> DataFrame:
    """The legacy export mapping of every keyed export row."""
    return ingest.normalize_export_activities_legacy(read_table(spark, root, "activity_export_rows"), km_factor)


NORMALIZED_API_COLUMNS = ["id", "athlete_id", "fetched_at", "activity_type_id", "activity_date", "start_time",
                          "elapsed_time", "moving_time", "distance", "average_heart_rate", "max_heart_rate",
                          "start_latitude", "start_longitude", "map_summary_polyline", "from_upload"]


def normalize_api_activities(spark: SparkSession, root: str) -> DataFrame:
    """Every landed API activity object as activity columns."""
    return ingest.normalize_api_activities(read_table(spark, root, "api_activity_payloads")) \
        .select(*NORMALIZED_API_COLUMNS)


def map_type_ids(spark: SparkSession, root: str) -> DataFrame:
    """Fixed type id and row count per API type value."""
    return ingest.map_type_ids(read_table(spark, root, "api_activity_payloads"))


def _type_names(export_rows: DataFrame, payloads: DataFrame) -> DataFrame:
    return export_rows.select(F.col("activity_type").alias("name")).unionByName(
        payloads.select(F.col("type").alias("name")))


def resolve_activity_types(spark: SparkSession, root: str) -> DataFrame:
    """Get-or-create types named by export and API rows; writes and returns the extended table."""
    types = read_table(spark, root, "activity_types")
    names = _type_names(read_table(spark, root, "activity_export_rows"), read_table(spark, root, "api_activity_payloads"))
    out = write_parquet(ingest.resolve_types(types, names), new_work_path(spark, "activity_types"))
    return read_parquet(spark, out, schema("activity_types")).select("id", "name", "category")


def select_sync_window(spark: SparkSession, root: str, cap: int | None = None) -> DataFrame:
    """Fetched payload rows inside their sync run's window."""
    return ingest.select_sync_window(read_table(spark, root, "api_activity_payloads"),
                                     read_table(spark, root, "sync_jobs"), cap)


def derive_gear(spark: SparkSession, root: str) -> DataFrame:
    """New gear rows for gear ids the export and API rows mention; appended to a gear folder."""
    mentions = ingest.gear_mentions(read_table(spark, root, "activity_export_rows"),
                                    read_table(spark, root, "api_activity_payloads"))
    new = ingest.derive_gear(mentions, read_table(spark, root, "gear"))
    out = write_parquet(new, new_work_path(spark, "gear_appended"), mode="append")
    return read_parquet(spark, out).select("id", "athlete_id", "gear_type", "name")


def stub_external_athletes(spark: SparkSession, root: str) -> DataFrame:
    """Placeholder athletes for follow ids with no athlete row."""
    return ingest.stub_athletes(read_table(spark, root, "follow_export_rows"), read_table(spark, root, "athletes"))


def follow_edges(spark: SparkSession, root: str) -> DataFrame:
    """Directed follow edges from the follow export rows."""
    return ingest.follow_edges(read_table(spark, root, "follow_export_rows"))


EXPORT_LOADED = ["id", "athlete_id", "activity_type_id", "name", "activity_date", "elapsed_time", "moving_time",
                 "distance", "max_heart_rate", "average_heart_rate", "has_heartrate", "gear_id"]


# Columns that a load can be limited to; a full load takes every column the table has.
MINIMAL = EXPORT_LOADED
STANDARD = MINIMAL + ["description", "start_time", "elevation_gain", "max_speed", "average_speed", "average_watts",
                      "average_cadence", "calories", "average_temperature", "commute", "trainer", "manual", "private", "filename"]
PROFILES = {"minimal": MINIMAL, "standard": STANDARD, "full": column_names("activities")}


def checked_export_rows(export_rows: DataFrame, types: DataFrame, required=ingest.REQUIRED) -> DataFrame:
    """Normalised export rows with their type id and the list of load errors."""
    rows = ingest.normalize_export_activities(export_rows)
    ids = types.select(F.col("name").alias("activity_type"), F.col("id").alias("activity_type_id"))
    return rows.join(ids, "activity_type", "left").withColumn("errors", ingest.export_errors(required))


def last_valid_export(checked: DataFrame) -> DataFrame:
    """Per id the last valid export row in file order."""
    return latest_per_key(checked.filter(F.size("errors") == 0), ["id"],
                          [F.col("source_file").desc(), F.col("line_no").desc(), F.col("athlete_id").desc()])


def _table_columns(rows: DataFrame) -> list[str]:
    """The columns of ``rows`` that the activities table has."""
    return [f.name for f in schema("activities").fields if f.name in rows.columns]


def _beyond(rows: DataFrame, always: list[str]) -> tuple[str, ...]:
    """The columns in which a missing value must not clear a stored one."""
    return tuple(c for c in rows.columns if c not in always)


def load_export_activities(spark: SparkSession, export_rows: DataFrame, activities: DataFrame, types: DataFrame,
                           gear: DataFrame, as_of=AS_OF, profile: str = "full") -> dict[str, str]:
    """Load export activity rows into the activities table; returns the folders it wrote.

    ``profile`` names the columns to load (see ``PROFILES``); others keep what is stored.

    Writes, each to a new folder: the extended activity types, the checked
    rows (staging, read back so later steps do not recompute the parse),
    the quarantine of rejected rows with their errors, the values left
    empty because they didn't fit, the new gear rows, the load report and
    the merged activities table.
    """
    names = export_rows.select(F.col("activity_type").alias("name"))
    types_path = write_parquet(ingest.resolve_types(types, names), new_work_path(spark, "activity_types"))
    new_types = read_parquet(spark, types_path, schema("activity_types"))
    staged_path = write_parquet(checked_export_rows(export_rows, new_types), new_work_path(spark, "export_checked"))
    checked = read_parquet(spark, staged_path)
    quarantine = write_parquet(checked.filter(F.size("errors") > 0), new_work_path(spark, "export_rejects"))
    emptied = write_parquet(emptied_values(checked), new_work_path(spark, "export_emptied"))
    report = write_parquet(quality.load_report(checked), new_work_path(spark, "export_load_report"))
    batch = last_valid_export(checked).select(*[c for c in _table_columns(checked) if c in PROFILES[profile]])
    gear_new = ingest.derive_gear(ingest.export_gear_mentions(export_rows), gear)
    gear_path = write_parquet(gear_new, new_work_path(spark, "gear_appended"), mode="append")
    merged = merge.upsert(activities, batch, ["id"], as_of, fill=_beyond(batch, EXPORT_LOADED))
    acts_path = write_parquet(merged, new_work_path(spark, "activities"))
    return {"activities": acts_path, "activity_types": types_path, "rejects": quarantine, "emptied": emptied,
            "report": report, "gear_appended": gear_path, "staged": staged_path}


def import_export_activities(spark: SparkSession, root: str) -> DataFrame:
    """Load the export activity rows into activities and return the merged table."""
    paths = load_export_activities(spark, read_table(spark, root, "activity_export_rows"),
                                   read_table(spark, root, "activities"), read_table(spark, root, "activity_types"),
                                   read_table(spark, root, "gear"))
    return read_parquet(spark, paths["activities"], schema("activities")).select(*EXPORT_LOADED)


def load_report(spark: SparkSession, root: str) -> DataFrame:
    """Succeeded, failed and total export rows, and the count per load error."""
    checked = checked_export_rows(read_table(spark, root, "activity_export_rows"),
                                  read_table(spark, root, "activity_types"))
    return quality.load_report(checked)


SYNCED = ["id", "athlete_id", "activity_type_id", "activity_date", "start_time", "elapsed_time", "moving_time",
          "distance", "max_heart_rate", "average_heart_rate", "gear_id"]
SYNCED_VALUES = SYNCED[1:]


def checked_payloads(payloads: DataFrame, required=ingest.REQUIRED) -> DataFrame:
    """Normalised API rows (NULL ids dropped) with their rejection reasons."""
    errors = F.array_compact(F.array(F.when(F.col("activity_date").isNull(), F.lit("bad_start_date")),
                                     *ingest.range_errors(required)))
    return ingest.normalize_api_activities(payloads).withColumn("errors", errors)


def emptied_values(checked: DataFrame) -> DataFrame:
    """Rows that load although a number didn't fit its column, with the names of the columns left empty."""
    keys = [c for c in ("source_file", "line_no", "sync_job_id", "page", "athlete_id", "id") if c in checked.columns]
    return checked.filter((F.size("errors") == 0) & (F.size("unfit") > 0)).select(*keys, "unfit")


def latest_valid(checked: DataFrame) -> DataFrame:
    """Per id the valid row with the latest fetch, then the higher page."""
    return latest_per_key(checked.filter(F.size("errors") == 0), ["id"], payload_order())


def merge_synced(activities: DataFrame, latest: DataFrame, as_of=AS_OF) -> DataFrame:
    """The activities table with the synced rows (one per id) merged in, every column that they carry."""
    batch = latest.select(*_table_columns(latest))
    return merge.upsert(activities, batch, ["id"], as_of, fill=_beyond(batch, SYNCED))


def synced_gear(latest: DataFrame, gear: DataFrame) -> DataFrame:
    """New gear rows for the gear ids that synced rows name and ``gear`` lacks."""
    return ingest.derive_gear(latest.select("athlete_id", F.col("gear_id").alias("id"))
                              .filter(F.col("id").isNotNull()), gear)


def run_counts(checked: DataFrame) -> DataFrame:
    """Per sync run: processed and failed rows and the first 100 failed ids; :func:`sync_payloads` writes all of them."""
    ok = F.size("errors") == 0
    counts = checked.groupBy("sync_job_id").agg(F.count_if(ok).alias("processed_activities"),
                                                F.count_if(~ok).alias("failed_activities"))
    failed = smallest_values(checked.filter(~ok), ["sync_job_id"], "id", 100, "failed_ids") \
        .withColumnRenamed("sync_job_id", "_run")
    # a NULL run id is a group of its own, so join null-safely
    return counts.join(failed, counts["sync_job_id"].eqNullSafe(failed["_run"]), "left").select(
        "sync_job_id", "processed_activities", "failed_activities",
        F.coalesce(F.col("failed_ids"), F.array().cast("array<bigint>")).alias("failed_ids"))


def sync_payloads(spark: SparkSession, payloads: DataFrame, activities: DataFrame, gear: DataFrame,
                  as_of=AS_OF) -> dict[str, str]:
    """Batch sync of landed API rows into activities; returns the folders it wrote.

    Rejects are quarantined with reasons; among valid rows the latest fetch
    of each id is upserted (so a late, older fetch never beats a newer
    one); per-run counts and new gear rows are written beside.
    """
    staged = write_parquet(checked_payloads(payloads), new_work_path(spark, "sync_checked"))
    checked = read_parquet(spark, staged)
    rejects = write_parquet(checked.filter(F.size("errors") > 0), new_work_path(spark, "sync_rejects"))
    emptied = write_parquet(emptied_values(checked), new_work_path(spark, "sync_emptied"))
    counts = write_parquet(run_counts(checked), new_work_path(spark, "sync_run_counts"))
    latest = latest_valid(checked)
    gear_path = write_parquet(synced_gear(latest, gear), new_work_path(spark, "gear_appended"), mode="append")
    acts = write_parquet(merge_synced(activities, latest, as_of), new_work_path(spark, "activities"))
    failed = write_parquet(checked.filter(F.size("errors") > 0).select("sync_job_id", "id"),
                           new_work_path(spark, "sync_failed_ids"))
    return {"activities": acts, "rejects": rejects, "emptied": emptied, "run_counts": counts, "failed_ids": failed,
            "gear_appended": gear_path, "staged": staged}


def sync_api_activities(spark: SparkSession, root: str) -> DataFrame:
    """Sync all landed API pages into activities and return the merged table."""
    paths = sync_payloads(spark, read_table(spark, root, "api_activity_payloads"),
                          read_table(spark, root, "activities"), read_table(spark, root, "gear"))
    return read_parquet(spark, paths["activities"], schema("activities")).select(*SYNCED)


UPSERTED = ["id", "athlete_id", "name", "distance", "moving_time", "elapsed_time", "filename", "weather_condition",
            "created_at", "updated_at"]


def api_upsert_batch(payloads: DataFrame) -> DataFrame:
    """The columns an API upsert carries, one row per id (latest fetch, then higher page).

    ``unfit`` names those that are left empty because they can't hold the fetched number.
    """
    latest = latest_payload(payloads)
    numbers = {c: F.col(c) for c in ("distance", "moving_time", "elapsed_time")}
    return latest.select(
        "id", "athlete_id",
        F.coalesce(F.when(F.col("name") != "", F.col("name")), F.lit(ingest.UNTITLED)).alias("name"),
        F.round(F.coalesce(F.col("distance"), F.lit(0.0)), 2).try_cast("decimal(12,2)").alias("distance"),
        F.coalesce(F.col("moving_time"), F.lit(0.0)).try_cast("int").alias("moving_time"),
        F.coalesce(F.col("elapsed_time"), F.lit(0.0)).try_cast("int").alias("elapsed_time"),
        F.lit(None).cast("string").alias("filename"), ingest.unfit(numbers).alias("unfit"))


def upsert_batch(spark: SparkSession, payloads: DataFrame, activities: DataFrame, as_of: str = AS_OF) -> dict[str, str]:
    """Merge fetched rows into activities by id; returns the folders of the table and of the values that didn't fit."""
    batch = read_parquet(spark, write_parquet(api_upsert_batch(payloads), new_work_path(spark, "upsert_batch")))
    emptied = write_parquet(batch.filter(F.size("unfit") > 0).select("id", "unfit"), new_work_path(spark, "upsert_emptied"))
    merged = merge.upsert(activities, batch.drop("unfit"), ["id"], as_of)
    return {"activities": write_parquet(merged, new_work_path(spark, "activities")), "emptied": emptied}


def upsert_activities(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """The activities table after merging the API batch by id."""
    paths = upsert_batch(spark, read_table(spark, root, "api_activity_payloads"), read_table(spark, root, "activities"), as_of)
    return read_parquet(spark, paths["activities"], schema("activities")).select(*UPSERTED)


def export_unsynced_json(spark: SparkSession, root: str) -> DataFrame:
    """Write API rows whose ids the table lacks (latest fetch each) as JSON and read them back."""
    payloads = read_table(spark, root, "api_activity_payloads")
    unsynced = latest_payload(payloads).join(read_table(spark, root, "activities").select("id"), "id", "left_anti")
    out = write_api_json(unsynced.select(*payloads.columns), new_work_path(spark, "unsynced_json"))
    return read_api_json(spark, out).select("id", "athlete_id", "type", "start_date", "fetched_at")


def write_activities_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Write activities partitioned by UTC month, sorted by athlete and date, and read them back."""
    out = write_by_month(read_table(spark, root, "activities"), new_work_path(spark, "activities_by_month"))
    return read_by_month(spark, out, schema("activities")).select("id", "athlete_id", "activity_date", "month")


RANGE = datetime(2024, 6, 1), datetime(2024, 7, 1)


def activities_of_range(spark: SparkSession, root: str, dates: tuple[datetime, datetime] = RANGE, files: int = 64) -> DataFrame:
    """Lay activities out for range reads and read those of ``dates``, of all athletes."""
    path = write_for_ranges(read_table(spark, root, "activities"), new_work_path(spark, "activity_ranges"), files)
    return read_range(spark, path, dates=dates).select("id", "athlete_id", "activity_date")


def sync_changes(spark: SparkSession, root: str) -> DataFrame:
    """Activities that a sync of all landed API pages adds or changes, found by checksums of month and id ranges."""
    before = read_table(spark, root, "activities").select(*SYNCED)
    return quality.table_differences(before, sync_api_activities(spark, root), "activity_date", SYNCED_VALUES)


def conform_schema(frames: list[DataFrame], target: DataFrame | None = None, defaults: dict | None = None) -> DataFrame:
    """Read older and newer rows as one table: missing columns get their defaults (else NULL).

    ``target`` gives the column order and types of the current schema.
    """
    defaults = defaults or {}
    out = None
    for df in frames:
        cols = []
        for f in (target.schema.fields if target is not None else df.schema.fields):
            if f.name in df.columns:
                cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
            else:
                cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
        part = df.select(*cols)
        out = part if out is None else out.unionByName(part)
    return out


# Defaults of the columns later schema versions added: sync counters of athletes.
ATHLETE_ADDED_DEFAULTS = {"last_sync_at": None, "last_successful_sync_at": None, "total_syncs": 0}
# Map columns added to activities later; all default to NULL.
ACTIVITY_ADDED_DEFAULTS = {c: None for c in merge.MAP_COLUMNS}

COERCE_EXPORT_VALUES_SQL = f"""
SELECT source_file, line_no, {sql_int('activity_id')} AS activity_id, {sql_int('elapsed_time', 'INTEGER')} AS elapsed_time,
       {sql_number('distance')} AS distance, coalesce(lower(commute) IN ('true', '1', 'yes'), false) AS commute,
       {sql_date('activity_date')} AS activity_date
FROM activity_export_rows
"""

DROP_KEYLESS_ROWS_SQL = f"""
SELECT source_file, line_no, {sql_int('activity_id')} AS id FROM activity_export_rows
WHERE {sql_int('activity_id')} IS NOT NULL AND {sql_int('activity_id')} <> 0
"""

_TYPE_IDS_SQL = "(VALUES " + ", ".join(f"('{k}', {v})" for k, v in ingest.TYPE_IDS.items()) + ") m(name, tid)"

MAP_TYPE_IDS_SQL = f"""
SELECT p.type, CAST(m.tid AS BIGINT) AS activity_type_id, count(*) AS row_count
FROM api_activity_payloads p LEFT JOIN {_TYPE_IDS_SQL} ON m.name = p.type GROUP BY p.type, m.tid
"""

RESOLVE_ACTIVITY_TYPES_SQL = """
WITH names AS (SELECT activity_type AS name FROM activity_export_rows UNION SELECT type FROM api_activity_payloads),
     new AS (SELECT DISTINCT name FROM names WHERE name IS NOT NULL AND name <> ''
             AND name NOT IN (SELECT name FROM activity_types))
SELECT id, name, category FROM activity_types
UNION ALL
SELECT (SELECT max(id) FROM activity_types) + row_number() OVER (ORDER BY name COLLATE "binary"), name, 'Other'
FROM new
"""

STUB_EXTERNAL_ATHLETES_SQL = """
WITH ids AS (SELECT DISTINCT TRY_CAST(other_athlete_id AS BIGINT) AS id FROM follow_export_rows
             WHERE regexp_full_match(other_athlete_id, '[0-9]+'))
SELECT id, 'External' AS first_name, 'Athlete' AS last_name, 'athlete' || id || '@external.com' AS email, 'O' AS sex
FROM ids WHERE id > 0 AND id NOT IN (SELECT id FROM athletes)
"""

FOLLOW_EDGES_SQL = """
WITH r AS (SELECT *, TRY_CAST(other_athlete_id AS BIGINT) AS o FROM follow_export_rows
           WHERE regexp_full_match(other_athlete_id, '[0-9]+') AND TRY_CAST(other_athlete_id AS BIGINT) <> 0),
     e AS (SELECT CASE WHEN source_file LIKE '%followers.csv' THEN o ELSE athlete_id END AS follower_id,
                  CASE WHEN source_file LIKE '%followers.csv' THEN athlete_id ELSE o END AS following_id,
                  CASE WHEN coalesce(follow_status, '') = '' THEN 'accepted' ELSE follow_status END AS follow_status,
                  coalesce(lower(favorite_status) IN ('true', '1', 'yes'), false) AS is_favorite,
                  source_file, line_no FROM r)
SELECT follower_id, following_id, follow_status, is_favorite FROM e
QUALIFY row_number() OVER (PARTITION BY follower_id, following_id ORDER BY source_file DESC, line_no DESC) = 1
"""

DERIVE_GEAR_SQL = """
WITH m AS (SELECT athlete_id, unnest([gear, bike, activity_gear]) AS id FROM activity_export_rows
           UNION ALL SELECT athlete_id, gear_id FROM api_activity_payloads)
SELECT id, min(athlete_id) AS athlete_id, 'other' AS gear_type, 'Gear ' || id AS name
FROM m WHERE id IS NOT NULL AND id <> '' AND id <> 'null' AND id NOT IN (SELECT id FROM gear) GROUP BY id
"""

SELECT_SYNC_WINDOW_SQL = """
SELECT p.sync_job_id, p.id, date_trunc('second', TRY_CAST(p.start_date AS TIMESTAMPTZ)) AS start_date
FROM api_activity_payloads p JOIN sync_jobs j ON j.id = p.sync_job_id
WHERE p.id IS NOT NULL AND TRY_CAST(p.start_date AS TIMESTAMPTZ) IS NOT NULL
  AND (j.sync_type <> 'incremental' OR j.after_date IS NULL
       OR date_trunc('second', TRY_CAST(p.start_date AS TIMESTAMPTZ)) > date_trunc('second', j.after_date))
  AND (j.before_date IS NULL
       OR date_trunc('second', TRY_CAST(p.start_date AS TIMESTAMPTZ)) < date_trunc('second', j.before_date))
"""

_LATEST = f"""(SELECT * FROM api_activity_payloads WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {PAYLOAD_ORDER_SQL}) = 1)"""

UPSERT_ACTIVITIES_SQL = f"""
WITH b AS (SELECT id, athlete_id, coalesce(nullif(name, ''), 'Untitled Activity') AS name,
                  CAST(round(coalesce(distance, 0), 2) AS DECIMAL(12,2)) AS distance,
                  CAST(trunc(coalesce(moving_time, 0)) AS INTEGER) AS moving_time,
                  CAST(trunc(coalesce(elapsed_time, 0)) AS INTEGER) AS elapsed_time FROM {_LATEST})
SELECT coalesce(b.id, a.id) AS id,
       CASE WHEN b.id IS NOT NULL THEN b.athlete_id ELSE a.athlete_id END AS athlete_id,
       CASE WHEN b.id IS NOT NULL THEN b.name ELSE a.name END AS name,
       CASE WHEN b.id IS NOT NULL THEN b.distance ELSE a.distance END AS distance,
       CASE WHEN b.id IS NOT NULL THEN b.moving_time ELSE a.moving_time END AS moving_time,
       CASE WHEN b.id IS NOT NULL THEN b.elapsed_time ELSE a.elapsed_time END AS elapsed_time,
       CASE WHEN b.id IS NOT NULL THEN NULL ELSE a.filename END AS filename,
       a.weather_condition,
       CASE WHEN a.id IS NOT NULL THEN a.created_at ELSE TIMESTAMPTZ '{AS_OF}+00' END AS created_at,
       CASE WHEN b.id IS NOT NULL THEN TIMESTAMPTZ '{AS_OF}+00' ELSE a.updated_at END AS updated_at
FROM activities a FULL JOIN b ON a.id = b.id
"""

EXPORT_UNSYNCED_JSON_SQL = f"""
SELECT id, athlete_id, type, start_date, fetched_at FROM {_LATEST} WHERE id NOT IN (SELECT id FROM activities)
"""

WRITE_ACTIVITIES_BY_MONTH_SQL = """
SELECT id, athlete_id, activity_date, CAST(date_trunc('month', activity_date) AS DATE) AS month FROM activities
"""

API_NORMALIZED_SQL = f"""
SELECT p.id, p.athlete_id, p.sync_job_id, p.page, p.fetched_at, CAST(m.tid AS BIGINT) AS activity_type_id,
       TRY_CAST(p.start_date AS TIMESTAMPTZ) AS activity_date,
       coalesce(TRY_CAST(p.start_date_local AS TIMESTAMPTZ), TRY_CAST(p.start_date AS TIMESTAMPTZ)) AS start_time,
       CAST(trunc(coalesce(p.elapsed_time, 0)) AS INTEGER) AS elapsed_time,
       CAST(trunc(coalesce(p.moving_time, 0)) AS INTEGER) AS moving_time,
       CAST(round(coalesce(p.distance, 0), 2) AS DECIMAL(12,2)) AS distance,
       CASE WHEN p.average_heartrate <> 0 THEN CAST(trunc(p.average_heartrate) AS INTEGER) END AS average_heart_rate,
       CASE WHEN p.max_heartrate <> 0 THEN CAST(trunc(p.max_heartrate) AS INTEGER) END AS max_heart_rate,
       CASE WHEN p.start_latlng[1] <> 0 THEN CAST(p.start_latlng[1] AS DECIMAL(10,7)) END AS start_latitude,
       CASE WHEN p.start_latlng[2] <> 0 THEN CAST(p.start_latlng[2] AS DECIMAL(10,7)) END AS start_longitude,
       p.map.summary_polyline AS map_summary_polyline,
       coalesce(p.upload_id <> 0, false) AS from_upload,
       nullif(p.gear_id, '') AS gear_id
FROM api_activity_payloads p LEFT JOIN {_TYPE_IDS_SQL} ON m.name = p.type
WHERE p.id IS NOT NULL"""

NORMALIZE_API_ACTIVITIES_SQL = f"SELECT {', '.join(NORMALIZED_API_COLUMNS)} FROM ({API_NORMALIZED_SQL})"

_EXPORT_NORMALIZED = f"""
SELECT source_file, line_no, athlete_id, activity_type,
       nullif({sql_int('activity_id')}, 0) AS id,
       coalesce(nullif(activity_name, ''), 'Untitled Activity') AS name,
       {sql_date('activity_date')} AS activity_date,
       coalesce({sql_int('elapsed_time_1', 'INTEGER')}, {sql_int('elapsed_time', 'INTEGER')}, 0) AS elapsed_time,
       coalesce({sql_int('moving_time', 'INTEGER')}, 0) AS moving_time,
       CAST(round({sql_number('distance_1')}, 2) AS DECIMAL(12,2)) AS distance,
       {sql_int('max_heart_rate', 'INTEGER')} AS max_heart_rate,
       {sql_int('average_heart_rate', 'INTEGER')} AS average_heart_rate,
       coalesce(average_heart_rate, '') <> '' OR coalesce(max_heart_rate, '') <> '' AS has_heartrate,
       coalesce(nullif(gear, ''), nullif(bike, ''), nullif(activity_gear, '')) AS gear_id
FROM activity_export_rows"""

_EXPORT_CHECKED = f"""
SELECT *, list_filter([
         CASE WHEN id IS NULL THEN 'no_id' END,
         CASE WHEN activity_date IS NULL THEN 'bad_date' END,
         CASE WHEN elapsed_time < 0 OR moving_time < 0 THEN 'negative_time' END,
         CASE WHEN distance < 0 THEN 'negative_distance' END,
         CASE WHEN coalesce(max_heart_rate NOT BETWEEN 1 AND 299, false)
                OR coalesce(average_heart_rate NOT BETWEEN 1 AND 299, false) THEN 'heart_rate_range' END],
         lambda x: x IS NOT NULL) AS errors
FROM ({_EXPORT_NORMALIZED})"""

LOAD_REPORT_SQL = f"""
WITH c AS ({_EXPORT_CHECKED}),
     m AS (SELECT 'total' AS metric, count(*) AS row_count FROM c
           UNION ALL SELECT 'succeeded', count(*) FILTER (WHERE len(errors) = 0) FROM c
           UNION ALL SELECT 'failed', count(*) FILTER (WHERE len(errors) > 0) FROM c
           UNION ALL SELECT e, count(*) FROM (SELECT unnest(errors) AS e FROM c) GROUP BY e)
SELECT metric, row_count FROM m
"""

_LOADED_COLS = ["athlete_id", "activity_type_id", "name", "activity_date", "elapsed_time", "moving_time", "distance",
                "max_heart_rate", "average_heart_rate", "has_heartrate", "gear_id"]

IMPORT_EXPORT_ACTIVITIES_SQL = f"""
WITH new AS (SELECT DISTINCT activity_type AS name FROM activity_export_rows
             WHERE activity_type IS NOT NULL AND activity_type <> ''
               AND activity_type NOT IN (SELECT name FROM activity_types)),
     t AS (SELECT id, name FROM activity_types
           UNION ALL SELECT (SELECT max(id) FROM activity_types) + row_number() OVER (ORDER BY name COLLATE "binary"),
                            name FROM new),
     c AS ({_EXPORT_CHECKED}),
     b AS (SELECT c.*, t.id AS activity_type_id FROM c LEFT JOIN t ON t.name = c.activity_type
           WHERE len(errors) = 0
           QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY source_file DESC, line_no DESC, athlete_id DESC) = 1)
SELECT coalesce(b.id, a.id) AS id,
       {", ".join(f"CASE WHEN b.id IS NOT NULL THEN b.{c} ELSE a.{c} END AS {c}" for c in _LOADED_COLS)}
FROM activities a FULL JOIN b ON a.id = b.id
"""

SYNC_VALID_SQL = """activity_date IS NOT NULL AND NOT coalesce(max_heart_rate NOT BETWEEN 1 AND 299, false)
             AND NOT coalesce(average_heart_rate NOT BETWEEN 1 AND 299, false)"""

SYNC_API_ACTIVITIES_SQL = f"""
WITH n AS ({API_NORMALIZED_SQL}),
     b AS (SELECT * FROM n WHERE {SYNC_VALID_SQL}
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY {PAYLOAD_ORDER_SQL}) = 1)
SELECT coalesce(b.id, a.id) AS id,
       {", ".join(f"CASE WHEN b.id IS NOT NULL THEN b.{c} ELSE a.{c} END AS {c}" for c in SYNCED_VALUES)}
FROM activities a FULL JOIN b ON a.id = b.id
"""

ACTIVITIES_OF_RANGE_SQL = f"""
SELECT id, athlete_id, activity_date FROM activities
WHERE activity_date >= TIMESTAMPTZ '{RANGE[0]}+00' AND activity_date < TIMESTAMPTZ '{RANGE[1]}+00'
"""

SYNC_CHANGES_SQL = f"""
SELECT s.id, CASE WHEN a.id IS NULL THEN 'right_only' ELSE 'differs' END AS status
FROM ({SYNC_API_ACTIVITIES_SQL}) s LEFT JOIN activities a USING (id)
WHERE a.id IS NULL OR {' OR '.join(f's.{c} IS DISTINCT FROM a.{c}' for c in SYNCED_VALUES)}
"""
