"""Rebuild the activities table from nothing but raw exports and fetched API pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.functions.sqltext import sql_date, sql_int
from stridekit.operators import ingest
from stridekit.operators.ranking import PAYLOAD_ORDER_SQL
from stridekit.plans.ingest import checked_export_rows, checked_payloads, last_valid_export, latest_valid
from stridekit.schemas import schema
from stridekit.session import new_work_path
from stridekit.sources.files import read_parquet, write_parquet
from stridekit.sources.tables import read_table

# Columns that must hold their values; a row with a value that does not fit is rejected.
REBUILT = ["id", "athlete_id", "name", "description", "activity_date", "start_time", "elapsed_time", "moving_time",
           "distance", "elevation_gain", "average_speed", "max_speed", "average_heart_rate", "average_watts",
           "weighted_average_watts", "average_cadence", "calories", "average_temperature", "map_summary_polyline",
           "start_latitude", "start_longitude", "gear_id", "external_id", "filename", "weather_condition", "humidity",
           "wind_speed", "training_load", "total_steps"]
LANDING = ["athlete_id", "fetched_at", "sync_job_id", "page", "source_file", "line_no", "id", "errors"]


def merge_sources(exported: DataFrame, fetched: DataFrame) -> DataFrame:
    """One row per id of either source, with every column of the activities table that one of them carries.

    A fetched activity replaces the exported one, missing values included;
    only columns that the API lacks keep the export's values.
    """
    both = exported.alias("e").join(fetched.alias("f"), F.col("e.id") == F.col("f.id"), "full_outer")
    columns = []
    for field in schema("activities").fields:
        name = field.name
        if name in exported.columns and name in fetched.columns:
            value = F.when(F.col("f.id").isNotNull(), F.col(f"f.{name}")).otherwise(F.col(f"e.{name}"))
        elif name in exported.columns or name in fetched.columns:
            value = F.col(name)
        else:
            continue
        columns.append(value.cast(field.dataType).alias(name))
    return both.select(*columns)


def rebuild_from(spark: SparkSession, export_rows: DataFrame, payloads: DataFrame,
                 types: DataFrame) -> dict[str, str]:
    """Rebuild activities from raw rows; returns the folders of the table and of the rejected rows with reasons."""
    names = export_rows.select(F.col("activity_type").alias("name"))
    known = ingest.resolve_types(types, names)
    exported = read_parquet(spark, write_parquet(checked_export_rows(export_rows, known, REBUILT),
                                                 new_work_path(spark, "rebuild_exports")))
    fetched = checked_payloads(payloads, REBUILT).withColumns({
        "description": F.coalesce("description", F.lit("")),
        "external_id": F.nullif("external_id", F.lit("")),
        "map_polyline": F.nullif("map_polyline", F.lit("")),
        "map_summary_polyline": F.nullif("map_summary_polyline", F.lit(""))})
    fetched = read_parquet(spark, write_parquet(fetched, new_work_path(spark, "rebuild_payloads")))
    broken = [rows.filter(F.size("errors") > 0).select(*[c for c in LANDING if c in rows.columns])
              for rows in (exported, fetched)]
    rejects = write_parquet(broken[0].unionByName(broken[1], allowMissingColumns=True),
                            new_work_path(spark, "rebuild_rejects"))
    table = write_parquet(merge_sources(last_valid_export(exported), latest_valid(fetched)),
                          new_work_path(spark, "activities"))
    return {"activities": table, "rejects": rejects}


def rebuild_activities(spark: SparkSession, root: str) -> DataFrame:
    """The activities table rebuilt from all export rows and API pages."""
    paths = rebuild_from(spark, read_table(spark, root, "activity_export_rows"),
                         read_table(spark, root, "api_activity_payloads"), read_table(spark, root, "activity_types"))
    return read_parquet(spark, paths["activities"], schema("activities")).select(*REBUILT)


def _fits(columns: dict[str, str]) -> str:
    return " AND ".join(f"({c} IS NULL OR TRY_CAST({c} AS {kind}) IS NOT NULL)" for c, kind in columns.items())


def _typed(columns: dict[str, str]) -> str:
    return ", ".join(f"TRY_CAST({c} AS {kind}) AS {c}" for c, kind in columns.items())


_WHOLE = ["elapsed_time", "moving_time", "average_heart_rate", "average_watts", "weighted_average_watts",
          "average_cadence", "calories", "average_temperature"]
_DECIMAL = {"distance": "DECIMAL(12,2)", "elevation_gain": "DECIMAL(8,1)", "average_speed": "DECIMAL(6,3)",
            "max_speed": "DECIMAL(6,3)"}
_PLACE = {"start_latitude": "DECIMAL(10,7)", "start_longitude": "DECIMAL(10,7)"}
_EXPORT_ONLY = {"humidity": "INTEGER", "wind_speed": "DECIMAL(5,1)", "training_load": "INTEGER", "total_steps": "INTEGER"}
_EXPORT_NUMBERS = dict.fromkeys(_WHOLE, "INTEGER") | _DECIMAL | _EXPORT_ONLY
_API_NUMBERS = dict.fromkeys(_WHOLE, "INTEGER") | _DECIMAL | _PLACE
_HEART_RATES = "coalesce({0} BETWEEN 1 AND 299, true) AND coalesce({1} BETWEEN 1 AND 299, true)"
_API_NAMES = {"average_heart_rate": "average_heartrate", "average_temperature": "average_temp"}


def _export_text(column: str) -> str:
    whole = _EXPORT_NUMBERS[column] == "INTEGER"
    pattern = r"'^\s*([+-]?[0-9]+)'" if whole else r"'^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)'"

    def text(cell: str) -> str:
        return f"nullif(regexp_extract({cell}, {pattern}, 1), '')"

    special = {"elapsed_time": f"coalesce({text('elapsed_time_1')}, {text('elapsed_time')}, '0')",
               "moving_time": f"coalesce({text('moving_time')}, '0')", "distance": text("distance_1"),
               "weighted_average_watts": text("weighted_average_power")}
    return f"{special.get(column, text(column))} AS {column}"


def _api_text(column: str) -> str:
    cell = _API_NAMES.get(column, column)
    if column in ("elapsed_time", "moving_time"):
        return f"trunc(coalesce({cell}, 0)) AS {column}"
    if column in _WHOLE:
        return f"nullif(trunc({cell}), 0) AS {column}"
    cell = {"elevation_gain": "total_elevation_gain", "start_latitude": "start_latlng[1]",
            "start_longitude": "start_latlng[2]"}.get(column, cell)
    value = f"nullif({cell}, 0)" if column in _PLACE else f"coalesce({cell}, 0)"
    return f"CAST({value} AS VARCHAR) AS {column}"


_FETCHED = [c for c in REBUILT if c not in (*_EXPORT_ONLY, "weather_condition", "filename", "id")]

REBUILD_ACTIVITIES_SQL = f"""
WITH cells AS (
       SELECT nullif({sql_int('activity_id')}, 0) AS id, athlete_id, source_file, line_no,
              coalesce(nullif(activity_name, ''), 'Untitled Activity') AS name,
              nullif(activity_description, '') AS description, {sql_date('activity_date')} AS activity_date,
              coalesce({sql_date('start_time')}, {sql_date('activity_date')}) AS start_time,
              coalesce(nullif(gear, ''), nullif(bike, ''), nullif(activity_gear, '')) AS gear_id,
              nullif(filename, '') AS external_id, nullif(filename, '') AS filename,
              nullif(weather_condition, '') AS weather_condition, CAST(NULL AS VARCHAR) AS map_summary_polyline,
              NULL AS start_latitude, NULL AS start_longitude, {sql_int('max_heart_rate')} AS top_rate,
              {', '.join(map(_export_text, _EXPORT_NUMBERS))} FROM activity_export_rows),
     e AS (SELECT * REPLACE ({_typed(_EXPORT_NUMBERS)}) FROM cells
           WHERE id IS NOT NULL AND activity_date IS NOT NULL AND {_fits(_EXPORT_NUMBERS)}
             AND CAST(elapsed_time AS INTEGER) >= 0 AND CAST(moving_time AS INTEGER) >= 0
             AND coalesce(CAST(distance AS DOUBLE) >= 0, true)
             AND {_HEART_RATES.format('top_rate', 'CAST(average_heart_rate AS INTEGER)')}
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_file DESC, line_no DESC, athlete_id DESC) = 1),
     objects AS (
       SELECT id, athlete_id, fetched_at, page, sync_job_id,
              coalesce(nullif(name, ''), 'Untitled Activity') AS name, coalesce(description, '') AS description,
              TRY_CAST(start_date AS TIMESTAMPTZ) AS activity_date,
              coalesce(TRY_CAST(start_date_local AS TIMESTAMPTZ), TRY_CAST(start_date AS TIMESTAMPTZ)) AS start_time,
              nullif(gear_id, '') AS gear_id, nullif(external_id, '') AS external_id,
              nullif(map.summary_polyline, '') AS map_summary_polyline, nullif(trunc(max_heartrate), 0) AS top_rate,
              {', '.join(map(_api_text, _API_NUMBERS))} FROM api_activity_payloads WHERE id IS NOT NULL),
     f AS (SELECT * REPLACE ({_typed(_API_NUMBERS)}) FROM objects
           WHERE activity_date IS NOT NULL AND {_fits(_API_NUMBERS)}
             AND {_HEART_RATES.format('top_rate', 'average_heart_rate')}
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY {PAYLOAD_ORDER_SQL}) = 1)
SELECT coalesce(f.id, e.id) AS id, {', '.join(f'CASE WHEN f.id IS NULL THEN e.{c} ELSE f.{c} END AS {c}' for c in _FETCHED)},
       CASE WHEN f.id IS NULL THEN e.filename END AS filename, weather_condition, {', '.join(_EXPORT_ONLY)}
FROM e FULL JOIN f ON f.id = e.id
"""
