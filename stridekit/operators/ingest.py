"""Normalise landed export rows and API pages into activity, athlete, gear and follow rows.

Raw inputs are all-string export tables (one row per CSV record, with the
owner taken from the export's folder) and API activity objects with their
landing metadata.  Each function is a single projection or a small
aggregate over the whole input; nothing loops over athletes or files.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridekit.functions.parsing import digits_only, export_date, int_digits, int_prefix, iso_instant, \
    number_literal, number_prefix, tolerant_bool
from stridekit.functions.units import present
from stridekit.schemas import schema

# Activity type names of the remote API and the fixed ids they load as.
TYPE_IDS = {
    "Run": 103, "Ride": 104, "Walk": 105, "Hike": 106, "VirtualRide": 107, "VirtualRun": 108, "Swim": 109,
    "Workout": 110, "WeightTraining": 111, "Yoga": 112, "Crossfit": 113, "Elliptical": 114, "Rowing": 115,
    "RockClimbing": 116, "AlpineSki": 117, "Snowboard": 118, "MountainBikeRide": 119, "GravelRide": 120,
    "TrailRun": 121, "Golf": 123,
}

UNTITLED = "Untitled Activity"


def type_id(name) -> Column:
    """Fixed activity type id of an exact (case-sensitive) type name, else NULL."""
    mapping = F.create_map(*[x for k, v in TYPE_IDS.items() for x in (F.lit(k), F.lit(v).cast("bigint"))])
    return F.try_element_at(mapping, F.col(name) if isinstance(name, str) else name)


def map_type_ids(payloads: DataFrame) -> DataFrame:
    """Per distinct API type value (NULL included): its fixed id and the number of payload rows."""
    return (payloads.groupBy("type").agg(F.count(F.lit(1)).alias("row_count"))
            .select("type", type_id("type").alias("activity_type_id"), "row_count"))


def coerce_export_values(raw: DataFrame) -> DataFrame:
    """Typed view of the raw cells the loaders read: id, elapsed time, distance, commute, date."""
    return raw.select("source_file", "line_no",
                      int_prefix("activity_id").alias("activity_id"),
                      int_prefix("elapsed_time", "int").alias("elapsed_time"),
                      number_prefix("distance").alias("distance"),
                      tolerant_bool("commute").alias("commute"),
                      export_date("activity_date").alias("activity_date"))


def export_id() -> Column:
    """Activity id of an export row: the integer prefix of its id cell, NULL when absent or 0."""
    i = int_prefix("activity_id")
    return F.when(i != 0, i)


def drop_keyless(raw: DataFrame) -> DataFrame:
    """Export rows with a usable id (leading digits, not 0), carrying the parsed id."""
    return raw.withColumn("id", export_id()).filter(F.col("id").isNotNull())


def _first_present(*cols: Column) -> Column:
    expr = None
    for c in cols:
        expr = F.when(present(c), c) if expr is None else expr.when(present(c), c)
    return expr


def normalize_export_activities_legacy(raw: DataFrame, km_factor: float = 1000.0) -> DataFrame:
    """The legacy mapping: its own fallbacks for repeated headers, zero as missing, no type id."""
    num = number_prefix
    elapsed = F.coalesce(_first_present(num("elapsed_time_1"), num("elapsed_time")), F.lit(0.0))
    dist = F.coalesce(_first_present(num("distance_1"), num("distance") * F.lit(km_factor)), F.lit(0.0))

    def int_or_null(c: str) -> Column:
        v = num(c)
        return F.when(present(v), v).try_cast("int")

    return drop_keyless(raw).select(
        "id",
        elapsed.try_cast("int").alias("elapsed_time"),
        F.round(dist, 2).try_cast("decimal(12,2)").alias("distance"),
        F.coalesce(num("average_speed"), F.lit(0.0)).alias("average_speed"),
        F.coalesce(num("elevation_gain"), F.lit(0.0)).alias("elevation_gain"),
        int_or_null("average_heart_rate").alias("average_heart_rate"),
        int_or_null("max_heart_rate").alias("max_heart_rate"),
        int_or_null("calories").alias("calories"),
        int_or_null("average_temperature").alias("average_temperature"),
        F.coalesce(F.col("activity_description"), F.lit("")).alias("description"),
        F.when(F.coalesce(F.col("gear"), F.lit("")) != "", F.col("gear")).otherwise(F.col("bike")).alias("gear_id"),
        F.lit(None).cast("bigint").alias("activity_type_id"))


def _nonempty(c: str) -> Column:
    return F.when(F.col(c) != "", F.col(c))


@cache
def column_types() -> dict[str, str]:
    """Type of each column of the activities table."""
    return {f.name: f.dataType.simpleString() for f in schema("activities").fields}


HEART_RATES = ["max_heart_rate", "average_heart_rate"]
# A load rejects a row whose value for one of these doesn't fit.  Any other number that doesn't fit is left empty.
REQUIRED = ["elapsed_time", "moving_time", "distance", *HEART_RATES]
# Columns that take an export cell of another name.
EXPORT_NAMES = {"description": "activity_description", "weighted_average_watts": "weighted_average_power",
                "external_id": "filename"}


def unfit(values: dict[str, Column]) -> Column:
    """Names of the columns that can't hold the row's value for them."""
    return F.array_compact(F.array(*[
        F.when(value.isNotNull() & value.try_cast(column_types()[name]).isNull(), F.lit(name)) for name, value in values.items()]))


def range_errors(required) -> list[Column]:
    """Errors of a row with ``unfit``: heart rates outside 1 to 299, and other ``required`` values that don't fit."""
    beyond = F.arrays_overlap("unfit", F.lit(HEART_RATES))
    for c in HEART_RATES:
        beyond = beyond | F.coalesce((F.col(c) < 1) | (F.col(c) > 299), F.lit(False))
    others = [c for c in required if c not in HEART_RATES]
    return [F.when(beyond, F.lit("heart_rate_range")),
            F.when(F.arrays_overlap("unfit", F.lit(others)), F.lit("number_out_of_range"))]


def export_cells(raw: DataFrame, mapped) -> tuple[dict[str, Column], dict[str, Column]]:
    """The other cells that the activities table has a column for: typed ones, and the texts of the numbers."""
    cells, numbers = {}, {}
    for name, kind in column_types().items():
        cell = EXPORT_NAMES.get(name, name)
        if name in mapped or cell not in raw.columns:
            continue
        if kind == "string":
            cells[name] = _nonempty(cell)
        elif kind == "boolean":
            cells[name] = F.when(F.col(cell) != "", tolerant_bool(cell))
        elif kind == "timestamp":
            cells[name] = export_date(cell)
        else:
            numbers[name] = int_digits(cell) if kind == "int" else number_literal(cell)
    return cells, numbers


EXPORT_MAPPED = {"id", "athlete_id", "name", "activity_date", "start_time", "has_heartrate", "gear_id"}


def normalize_export_activities(raw: DataFrame) -> DataFrame:
    """The current export mapping: typed activity columns of every export row, keyless rows included.

    ``id`` is NULL for keyless rows; validation turns that into a 'no_id'
    rejection.  ``activity_type`` keeps the raw type name for the type
    resolution step.  ``unfit`` names the columns left empty because they
    can't hold the row's number.
    """
    cells, numbers = export_cells(raw, EXPORT_MAPPED)
    numbers["elapsed_time"] = F.coalesce(int_digits("elapsed_time_1"), int_digits("elapsed_time"), F.lit("0"))
    numbers["moving_time"] = F.coalesce(int_digits("moving_time"), F.lit("0"))
    numbers["distance"] = number_literal("distance_1")
    start = export_date("start_time") if "start_time" in raw.columns else F.lit(None)
    return raw.select(
        *[value.alias(name) for name, value in cells.items()],
        *[value.try_cast(column_types()[name]).alias(name) for name, value in numbers.items()],
        F.coalesce(start, export_date("activity_date")).alias("start_time"),
        unfit(numbers).alias("unfit"),
        "source_file", "line_no",
        export_id().alias("id"),
        F.col("athlete_id"),
        F.col("activity_type"),
        F.coalesce(_nonempty("activity_name"), F.lit(UNTITLED)).alias("name"),
        export_date("activity_date").alias("activity_date"),
        F.col("activity_date").alias("_raw_date"),
        ((F.coalesce(F.col("average_heart_rate"), F.lit("")) != "")
         | (F.coalesce(F.col("max_heart_rate"), F.lit("")) != "")).alias("has_heartrate"),
        F.coalesce(_nonempty("gear"), _nonempty("bike"), _nonempty("activity_gear")).alias("gear_id"))


def export_errors(required=REQUIRED) -> Column:
    """Load errors of a normalised export row, in a fixed order (empty when the row loads)."""
    return F.array_compact(F.array(
        F.when(F.col("id").isNull(), F.lit("no_id")),
        F.when(F.col("activity_date").isNull(), F.lit("bad_date")),
        F.when((F.col("elapsed_time") < 0) | (F.col("moving_time") < 0), F.lit("negative_time")),
        F.when(F.coalesce(F.col("distance") < 0, F.lit(False)), F.lit("negative_distance")),
        *range_errors(required)))


def api_start_time() -> Column:
    """Local start time read as UTC (wall time kept as an instant), else the UTC start."""
    return F.coalesce(iso_instant("start_date_local"), iso_instant("start_date"))


def _coord(arr: str, i: int) -> Column:
    v = F.get(F.col(arr), i)
    return F.when(present(v), v).try_cast("decimal(10,7)")


def _int_or_null(c: str) -> Column:
    return F.nullif(F.col(c).try_cast("int"), F.lit(0))


def normalize_api_activities(payloads: DataFrame) -> DataFrame:
    """API activity objects as activity columns: renamed, flattened, truncated, zero as missing.

    ``unfit`` names the columns left empty because they can't hold the
    row's number.

    Landing columns (``fetched_at``, ``page``, ``sync_job_id``) are kept
    for ordering and bookkeeping.
    """
    zero = F.lit(0.0)
    return payloads.filter(F.col("id").isNotNull()).select(
        "id", "athlete_id", "sync_job_id", "page", "fetched_at", unfit(api_numbers()).alias("unfit"),
        type_id("type").alias("activity_type_id"),
        F.coalesce(F.when(F.col("name") != "", F.col("name")), F.lit(UNTITLED)).alias("name"),
        F.col("description"),
        iso_instant("start_date").alias("activity_date"),
        api_start_time().alias("start_time"),
        F.coalesce(F.col("elapsed_time"), zero).try_cast("int").alias("elapsed_time"),
        F.coalesce(F.col("moving_time"), zero).try_cast("int").alias("moving_time"),
        F.round(F.coalesce(F.col("distance"), zero), 2).try_cast("decimal(12,2)").alias("distance"),
        F.round(F.coalesce(F.col("average_speed"), zero), 3).try_cast("decimal(6,3)").alias("average_speed"),
        F.round(F.coalesce(F.col("max_speed"), zero), 3).try_cast("decimal(6,3)").alias("max_speed"),
        F.round(F.coalesce(F.col("total_elevation_gain"), zero), 1).try_cast("decimal(8,1)").alias("elevation_gain"),
        F.round("elev_high", 1).try_cast("decimal(8,1)").alias("elevation_high"),
        F.round("elev_low", 1).try_cast("decimal(8,1)").alias("elevation_low"),
        _int_or_null("average_heartrate").alias("average_heart_rate"),
        _int_or_null("max_heartrate").alias("max_heart_rate"),
        F.coalesce(F.col("has_heartrate"), F.lit(False)).alias("has_heartrate"),
        _int_or_null("average_cadence").alias("average_cadence"),
        _int_or_null("max_cadence").alias("max_cadence"),
        _int_or_null("average_watts").alias("average_watts"),
        _int_or_null("max_watts").alias("max_watts"),
        _int_or_null("weighted_average_watts").alias("weighted_average_watts"),
        F.col("device_watts"),
        _int_or_null("calories").alias("calories"),
        _int_or_null("average_temp").alias("average_temperature"),
        F.col("map.polyline").alias("map_polyline"),
        F.col("map.summary_polyline").alias("map_summary_polyline"),
        _coord("start_latlng", 0).alias("start_latitude"),
        _coord("start_latlng", 1).alias("start_longitude"),
        _coord("end_latlng", 0).alias("end_latitude"),
        _coord("end_latlng", 1).alias("end_longitude"),
        F.col("commute"), F.col("flagged"), F.col("trainer"), F.col("manual"), F.col("private"),
        (F.col("upload_id").isNotNull() & (F.col("upload_id") != 0)).alias("from_upload"),
        F.when(F.col("gear_id") != "", F.col("gear_id")).alias("gear_id"),
        F.col("external_id"),
        F.coalesce(F.col("resource_state"), F.lit(2)).alias("resource_state"),
        F.lit(None).cast("string").alias("filename"))


# API numbers by the column that must hold them.
API_NUMBERS = {"distance": "distance", "average_speed": "average_speed", "max_speed": "max_speed",
               "elevation_gain": "total_elevation_gain", "elevation_high": "elev_high", "elevation_low": "elev_low",
               "elapsed_time": "elapsed_time", "moving_time": "moving_time", "calories": "calories",
               "average_watts": "average_watts", "max_watts": "max_watts",
               "weighted_average_watts": "weighted_average_watts", "average_cadence": "average_cadence",
               "max_cadence": "max_cadence", "average_temperature": "average_temp",
               "average_heart_rate": "average_heartrate", "max_heart_rate": "max_heartrate"}


def api_numbers() -> dict[str, Column]:
    """The numbers of an API activity by the column that takes them."""
    return {column: F.col(name) for column, name in API_NUMBERS.items()} | {
        "start_latitude": F.get("start_latlng", F.lit(0)), "start_longitude": F.get("start_latlng", F.lit(1)),
        "end_latitude": F.get("end_latlng", F.lit(0)), "end_longitude": F.get("end_latlng", F.lit(1))}


def normalize_api_athletes(objects: DataFrame) -> DataFrame:
    """API athlete objects as athlete rows, one per id: names renamed, flags defaulted, zero counts as NULL.

    Of several objects of an athlete, the one updated last counts.
    """
    from stridekit.operators.ranking import latest_per_key

    rows = objects.filter(F.col("id").isNotNull()).select(
        "id", "username", F.col("firstname").alias("first_name"), F.col("lastname").alias("last_name"),
        "city", "state", "country", "sex",
        F.coalesce(F.col("premium"), F.lit(False)).alias("premium"),
        F.coalesce(F.col("summit"), F.lit(False)).alias("summit"),
        iso_instant("created_at").alias("created_at"), iso_instant("updated_at").alias("updated_at"),
        _int_or_null("follower_count").alias("follower_count"),
        _int_or_null("friend_count").alias("friend_count"),
        F.coalesce(F.col("resource_state"), F.lit(2)).alias("resource_state"))
    return latest_per_key(rows, ["id"], [F.col("updated_at").desc_nulls_last(), F.col("resource_state").desc(),
                                         F.to_json(F.struct(*rows.columns)).desc()])


def fold_sex(c) -> Column:
    """M or F by the first letter (any case), else O."""
    first = F.upper(F.substring(F.col(c) if isinstance(c, str) else c, 1, 1))
    return F.when(first == "M", "M").when(first == "F", "F").otherwise("O")


def normalize_profiles(profiles: DataFrame, owners: DataFrame) -> DataFrame:
    """One athlete row per export owner from the first profile row of its export, or a placeholder.

    ``profiles`` holds raw profile cells with ``athlete_id`` (the owner),
    ``source_file`` and ``line_no``; ``owners`` lists the export owners.
    """
    from stridekit.operators.ranking import latest_per_key

    first = latest_per_key(profiles, ["athlete_id"], [F.col("source_file"), F.col("line_no")])
    rows = owners.select("athlete_id").distinct().join(first, "athlete_id", "left")
    has = F.col("line_no").isNotNull()
    return rows.select(
        F.col("athlete_id").alias("id"),
        F.when(has, F.lower(F.trim("email_address"))).otherwise(
            F.concat(F.lit("athlete"), F.col("athlete_id"), F.lit("@import.local"))).alias("email"),
        F.when(has, F.col("first_name")).otherwise(F.lit("Imported")).alias("first_name"),
        F.when(has, F.col("last_name")).otherwise(F.lit("Athlete")).alias("last_name"),
        F.when(has, fold_sex("sex")).otherwise(F.lit("O")).alias("sex"),
        F.col("description"), number_prefix("weight").try_cast("decimal(5,1)").alias("weight"),
        "city", "state", "country", F.col("health_consent_status"),
        export_date("health_consent_date").alias("health_consent_date"))


def resolve_types(types: DataFrame, names: DataFrame, max_known_id: int | None = None) -> DataFrame:
    """The activity_types table after get-or-create of every name in ``names`` (column ``name``).

    New names (exact text, not NULL or empty) get ids after the current
    maximum in binary name order, category 'Other'.  Existing rows stay as
    they are.  The new-name set is ranked with a distributed global rank.
    """
    from stridekit.operators.ranking import global_rank

    wanted = names.filter(F.col("name").isNotNull() & (F.col("name") != "")).select("name").distinct()
    new = wanted.join(types.select("name"), "name", "left_anti")
    top = max_known_id if max_known_id is not None else (types.agg(F.max("id")).first()[0] or 0)
    spark = types.sparkSession
    ranked = global_rank(spark, new, [F.col("name").asc()], "_pos")
    created = ranked.select((F.lit(top) + F.col("_pos")).cast("bigint").alias("id"), "name",
                            F.lit("Other").alias("category"), F.lit(None).cast("string").alias("description"))
    return types.unionByName(created, allowMissingColumns=True)


def export_gear_mentions(export_rows: DataFrame) -> DataFrame:
    """(owner, gear id) for every gear, bike and activity gear cell of export rows."""
    cells = export_rows.select("athlete_id", F.explode(F.array("gear", "bike", "activity_gear")).alias("id"))
    return cells.filter(F.col("id").isNotNull() & (F.col("id") != "") & (F.col("id") != "null"))


def gear_mentions(export_rows: DataFrame, payloads: DataFrame) -> DataFrame:
    """(owner, gear id) for every gear cell of export rows and API payloads."""
    api = payloads.select("athlete_id", F.col("gear_id").alias("id"))
    api = api.filter(F.col("id").isNotNull() & (F.col("id") != "") & (F.col("id") != "null"))
    return export_gear_mentions(export_rows).unionByName(api)


def derive_gear(mentions: DataFrame, gear: DataFrame) -> DataFrame:
    """New gear rows for ids mentioned but absent from ``gear``: lowest owner, type 'other'.

    The mention set is reduced to one row per id by a partial aggregate
    before the anti join, so a hot id costs one row per task.
    """
    per_id = mentions.groupBy("id").agg(F.min("athlete_id").alias("athlete_id"))
    new = per_id.join(gear.select("id"), "id", "left_anti")
    return new.select("id", "athlete_id", F.lit("other").alias("gear_type"),
                      F.concat(F.lit("Gear "), F.col("id")).alias("name"))


def stub_athletes(follows: DataFrame, athletes: DataFrame) -> DataFrame:
    """Placeholder athletes for other-athlete ids of follow rows that have no athlete row."""
    c = F.col("other_athlete_id")
    ids = (follows.filter(digits_only(c)).select(c.try_cast("bigint").alias("id"))
           .filter(F.col("id") > 0).distinct())
    new = ids.join(athletes.select("id"), "id", "left_anti")
    return new.select("id", F.lit("External").alias("first_name"), F.lit("Athlete").alias("last_name"),
                      F.concat(F.lit("athlete"), F.col("id"), F.lit("@external.com")).alias("email"),
                      F.lit("O").alias("sex"))


def follow_edges(follows: DataFrame) -> DataFrame:
    """Directed follow edges from follower and following export rows; the last repeat wins."""
    from stridekit.operators.ranking import latest_per_key

    other = F.when(digits_only("other_athlete_id"), F.col("other_athlete_id").try_cast("bigint"))
    rows = follows.withColumn("_other", other).filter(F.col("_other").isNotNull() & (F.col("_other") != 0))
    is_followers = F.col("source_file").endswith("followers.csv")
    edges = rows.select(
        F.when(is_followers, F.col("_other")).otherwise(F.col("athlete_id")).alias("follower_id"),
        F.when(is_followers, F.col("athlete_id")).otherwise(F.col("_other")).alias("following_id"),
        F.when(F.coalesce(F.col("follow_status"), F.lit("")) == "", F.lit("accepted"))
        .otherwise(F.col("follow_status")).alias("follow_status"),
        tolerant_bool("favorite_status").alias("is_favorite"),
        "source_file", "line_no")
    return latest_per_key(edges, ["follower_id", "following_id"],
                          [F.col("source_file").desc(), F.col("line_no").desc()]) \
        .drop("source_file", "line_no")


def select_sync_window(payloads: DataFrame, runs: DataFrame, cap: int | None = None) -> DataFrame:
    """Payload rows inside their sync run's requested window, optionally the newest ``cap`` per run.

    ``after`` applies to incremental runs only, ``before`` to every run;
    both are strict and all times are floored to whole seconds.
    """
    from stridekit.operators.ranking import top_k_per_group

    start = F.date_trunc("second", iso_instant("start_date"))
    rows = payloads.filter(F.col("id").isNotNull()).select("sync_job_id", "id", start.alias("start_date")) \
        .filter(F.col("start_date").isNotNull())
    bounds = runs.select(F.col("id").alias("sync_job_id"),
                         F.when(F.col("sync_type") == "incremental",
                                F.date_trunc("second", "after_date")).alias("_after"),
                         F.date_trunc("second", "before_date").alias("_before"))
    kept = rows.join(bounds, "sync_job_id").filter(
        (F.col("_after").isNull() | (F.col("start_date") > F.col("_after")))
        & (F.col("_before").isNull() | (F.col("start_date") < F.col("_before"))))
    if cap is not None:
        kept = top_k_per_group(kept, ["sync_job_id"], [F.col("start_date").desc(), F.col("id").asc()], cap)
    return kept.select("sync_job_id", "id", "start_date")
