"""Data quality: table rules, key conflicts, orphans, load diagnostics, integrity and reconciliation.

Rules are plain data (column, check) applied as one projection that
builds a ``violations`` array per row, so validating a table is a single
scan.  Key and reference checks are aggregates and anti joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridekit.functions.parsing import export_date, int_prefix, number_prefix
from stridekit.functions.units import present
from stridekit.operators.ranking import latest_payload


def _at_least(lo):
    return lambda c: c >= lo


def _above(lo):
    return lambda c: c > lo


def _between(lo, hi):
    return lambda c: (c >= lo) & (c <= hi)


# Column checks of the activities table.  NULL passes every check.
NON_NEGATIVE = ["distance", "relative_effort", "training_load", "intensity", "jump_count", "uv_index",
                "wind_speed", "wind_gust", "precipitation_intensity", "weather_visibility", "carbon_saved",
                "total_grit", "average_flow", "grade_adjusted_distance", "dirt_distance",
                "newly_explored_distance", "newly_explored_dirt_distance"]
POSITIVE = ["max_watts", "average_watts", "weighted_average_watts", "max_cadence", "average_cadence", "calories",
            "total_steps", "pool_length", "total_cycles", "weather_pressure"]


def activity_rules(strict: bool = False, cross_column: bool = False) -> list[tuple[str, object]]:
    """(rule name, predicate builder) pairs of the activities table.

    ``strict`` requires times above 0 instead of at least 0; ``cross_column``
    adds average heart rate at most the maximum.
    """
    time_rule = _above(0) if strict else _at_least(0)
    rules = [("elapsed_time", time_rule), ("moving_time", time_rule)]
    rules += [(c, _at_least(0)) for c in NON_NEGATIVE]
    rules += [("max_heart_rate", _between(1, 299)), ("average_heart_rate", _between(1, 299))]
    rules += [(c, _above(0)) for c in POSITIVE]
    rules += [("humidity", _between(0, 100)), ("wind_bearing", _between(0, 360)),
              ("precipitation_probability", _between(0, 1)), ("cloud_cover", _between(0, 1)),
              ("perceived_exertion", _between(1, 10))]
    if cross_column:
        rules.append(("average_heart_rate<=max_heart_rate",
                      lambda _: F.col("average_heart_rate") <= F.col("max_heart_rate")))
    return rules


def _up_to(n):
    return lambda c: F.length(c) <= n


def _one_of(*values):
    return lambda c: c.isin(*values)


# Checks of the other tables.  The rows of goals, follows, reactions and challenges are raw export cells.
ACCOUNT_RULES = {
    "athletes": [("sex", _one_of("M", "F", "O")), ("email", _up_to(255))]
    + [(c, _up_to(100)) for c in ("first_name", "last_name", "city", "state", "country")],
    "gear": [("gear_type", _one_of("bike", "shoe", "other")), ("id", _up_to(100)), ("name", _up_to(200))],
    "follow_export_rows": [("other_athlete_id", lambda c: int_prefix(c) != F.col("athlete_id")),
                           ("follow_status", _up_to(20))],
    "goal": [("goal", lambda c: number_prefix(c) > 0),
             ("end_date", lambda c: export_date(c) >= export_date("start_date")),
             ("goal_type", _up_to(50)), ("activity_type", _up_to(50)), ("time_period", _up_to(20))],
    "reaction": [("parent_id", lambda c: int_prefix(c).isNotNull()), ("parent_type", _up_to(20)),
                 ("reaction_type", _up_to(20))],
    "challenge": [("name", lambda c: c.isNotNull() & (c != "") & (F.length(c) <= 200))],
}


def violations(rules) -> Column:
    """Sorted names of the rules a row breaks; a rule whose value is NULL passes."""
    checks = []
    for name, pred in rules:
        ok = pred(F.col(name.split("<=")[0]))
        checks.append(F.when(~F.coalesce(ok, F.lit(True)), F.lit(name)))
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*checks))))


def validate_rows(df: DataFrame, rules) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with a ``violations`` column); together they are the input."""
    tagged = df.withColumn("violations", violations(rules))
    return (tagged.filter(F.size("violations") == 0).drop("violations"),
            tagged.filter(F.size("violations") > 0))


def find_key_conflicts(keyed: list[tuple[str, DataFrame, list[str]]]) -> DataFrame:
    """(table, key text, row count) for every key value held by two or more rows.

    A key with any NULL part never conflicts.  The count is a partial
    aggregate, so a hot key costs one row per task before the shuffle.
    """
    parts = []
    for table, df, keys in keyed:
        complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
        counted = df.filter(complete).groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count")) \
            .filter(F.col("row_count") > 1)
        parts.append(counted.select(F.lit(table).alias("table_name"),
                                    F.concat_ws("|", *[F.col(k).cast("string") for k in keys]).alias("key_value"),
                                    "row_count"))
    return reduce(DataFrame.unionByName, parts)


def find_orphans(references: list[tuple[str, DataFrame, str, str, DataFrame, str]]) -> DataFrame:
    """Rows whose non-NULL reference matches no parent key.

    Each reference is (child table, child, fk column, row key column,
    parent, parent key column); the check is a left anti join.
    """
    parts = []
    for child_name, child, fk, row_key, parent, parent_key in references:
        keys = parent.select(F.col(parent_key).alias("_pk")).distinct()
        dangling = child.filter(F.col(fk).isNotNull()).join(keys, F.col(fk) == F.col("_pk"), "left_anti")
        parts.append(dangling.select(F.lit(child_name).alias("child_table"), F.lit(fk).alias("fk_column"),
                                     F.col(row_key).cast("string").alias("row_key"),
                                     F.col(fk).cast("string").alias("fk_value")))
    return reduce(DataFrame.unionByName, parts)


# Load errors in report order.
LOAD_ERRORS = ["no_id", "bad_date", "negative_time", "negative_distance", "heart_rate_range", "number_out_of_range"]


def load_report(checked: DataFrame, errors: str = "errors") -> DataFrame:
    """(metric, row_count): total, succeeded, failed, then each error that occurred.

    One aggregate over the checked rows, unpivoted.
    """
    e = F.col(errors)
    agg = checked.agg(F.count(F.lit(1)).alias("total"),
                      F.count_if(F.size(e) == 0).alias("succeeded"),
                      *[F.count_if(F.array_contains(e, name)).alias(name) for name in LOAD_ERRORS])
    agg = agg.withColumn("failed", F.col("total") - F.col("succeeded"))
    metrics = ["total", "succeeded", "failed"] + LOAD_ERRORS
    long = agg.unpivot([], metrics, "metric", "row_count")
    return long.filter(F.col("metric").isin("total", "succeeded", "failed") | (F.col("row_count") > 0))


def _first_present(*cols: Column) -> Column:
    expr = None
    for c in cols:
        expr = F.when(present(c), c) if expr is None else expr.when(present(c), c)
    return expr


def diagnose_failed_rows(raw: DataFrame, loaded: DataFrame) -> DataFrame:
    """Export rows whose id never reached the table, with the issues that explain them."""
    ids = int_prefix("activity_id")
    src = raw.withColumn("id", F.when(ids != 0, ids)).filter(F.col("id").isNotNull())
    missing = src.join(loaded.select("id"), "id", "left_anti")
    num = number_prefix
    elapsed = F.coalesce(_first_present(num("elapsed_time_1"), num("elapsed_time")), F.lit(0.0))
    moving = F.coalesce(num("moving_time"), F.lit(0.0))
    dist = F.coalesce(_first_present(num("distance_1"), num("distance") * F.lit(1000.0)), F.lit(0.0))

    def bad_hr(c: str) -> Column:
        v = num(c)
        return F.when(present(v) & ((v <= 0) | (v >= 300)), F.lit("invalid_heart_rate"))

    issues = F.array_compact(F.array(
        F.when(moving <= 0, F.lit("moving_time<=0")),
        F.when(elapsed <= 0, F.lit("elapsed_time<=0")),
        F.when(dist < 0, F.lit("distance<0")),
        F.when(export_date("activity_date").isNull(), F.lit("no_date")),
        bad_hr("average_heart_rate"), bad_hr("max_heart_rate")))
    return missing.select("source_file", "line_no", "id", issues.alias("issues")) \
        .filter(F.size("issues") > 0)


def failure_pattern_counts(diagnosed: DataFrame) -> DataFrame:
    """One row of counters over diagnosed rows; bad heart rates count per occurrence."""
    def has(name: str) -> Column:
        return F.count_if(F.array_contains("issues", name))

    return diagnosed.agg(
        F.count(F.lit(1)).alias("diagnosed"),
        has("moving_time<=0").alias("zero_moving_time"),
        has("elapsed_time<=0").alias("zero_elapsed_time"),
        has("distance<0").alias("negative_distance"),
        has("no_date").alias("missing_date"),
        F.coalesce(F.sum(F.size(F.filter("issues", lambda i: i == "invalid_heart_rate"))), F.lit(0))
        .cast("bigint").alias("invalid_heart_rate"))


def integrity_report(activities: DataFrame, athletes: DataFrame, types: DataFrame,
                     expected_rows: int = 669, placeholder: int = 1, golf_type: int = 123) -> DataFrame:
    """Six checks over all activities, one row each: value and whether it passed.

    Activities are counted by owner and type first, and only these counts
    are joined with the known owners and types.
    """
    owners = athletes.select(F.col("id").alias("athlete_id"), F.lit(True).alias("_owner")).distinct()
    known = types.select(F.col("id").alias("activity_type_id"), F.lit(True).alias("_type")).distinct()
    rows = activities.groupBy("athlete_id", "activity_type_id").agg(F.count(F.lit(1)).alias("n")) \
        .join(owners, "athlete_id", "left").join(known, "activity_type_id", "left")

    def rows_with(rule: Column) -> Column:
        return F.coalesce(F.sum(F.when(rule, F.col("n"))), F.lit(0))

    agg = rows.agg(
        rows_with(F.col("_owner").isNull()).alias("orphan_athletes"),
        rows_with(F.col("activity_type_id").isNotNull() & F.col("_type").isNull()).alias("orphan_types"),
        rows_with(F.lit(True)).alias("row_count"),
        rows_with(F.col("_owner")).alias("joined_rows"),
        rows_with(F.col("activity_type_id") == golf_type).alias("golf_activities"),
        rows_with(F.col("athlete_id") == placeholder).alias("placeholder_rows"))
    names = ["orphan_athletes", "orphan_types", "row_count", "joined_rows", "golf_activities", "placeholder_rows"]
    long = agg.unpivot([], names, "check_name", "value")
    v, n = F.col("value"), F.col("check_name")
    passed = (F.when(n.isin("orphan_athletes", "orphan_types", "placeholder_rows"), v == 0)
              .when(n == "row_count", v == expected_rows).otherwise(v > 0))
    return long.select("check_name", F.col("value").cast("bigint"), passed.alias("passed"))


def reconcile_ids(payloads: DataFrame, activities: DataFrame) -> DataFrame:
    """Each id of either side as 'to_sync' (API only), 'to_investigate' (table only) or 'both'."""
    src = payloads.filter(F.col("id").isNotNull()).select("id", F.lit(True).alias("_src")).distinct()
    tgt = activities.select("id", F.lit(True).alias("_tgt"))
    both = src.join(tgt, "id", "full")
    status = (F.when(F.col("_src") & F.col("_tgt"), "both").when(F.col("_src"), "to_sync")
              .otherwise("to_investigate"))
    return both.select("id", status.alias("status"))


def table_differences(left: DataFrame, right: DataFrame, date: str, columns: list[str], buckets: int = 64) -> DataFrame:
    """Ids whose ``columns`` differ between two tables, or that only one has: id and status.

    Each table is first summed up by month of ``date`` and hash range of the
    id: the number of rows and a checksum.  Only the rows of ranges that
    differ are joined.  Equal tables are compared at the cost of one scan each.
    """
    def sides(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        rows = df.select("id", F.trunc(F.to_date(date), "month").alias("month"), F.pmod(F.xxhash64("id"), F.lit(buckets)).alias("bucket"),
                         F.to_json(F.struct(date, *columns)).alias("row"))
        checksum = F.sum(F.xxhash64("id", "row").cast("decimal(38,0)"))
        return rows, rows.groupBy("month", "bucket").agg(F.struct(F.count(F.lit(1)), checksum).alias("sum"))

    (a, a_sums), (b, b_sums) = sides(left), sides(right)
    same_range = lambda x, y: x["month"].eqNullSafe(y["month"]) & (x["bucket"] == y["bucket"])
    x, y = a_sums.alias("x"), b_sums.alias("y")
    on = F.col("x.month").eqNullSafe(F.col("y.month")) & (F.col("x.bucket") == F.col("y.bucket"))
    ranges = x.join(y, on, "full").filter(~F.col("x.sum").eqNullSafe(F.col("y.sum"))).select(
        F.coalesce("x.month", "y.month").alias("month"), F.coalesce("x.bucket", "y.bucket").alias("bucket"))
    a, b = (rows.join(ranges, same_range(rows, ranges), "left_semi").select("id", "row") for rows in (a, b))
    both = a.withColumnRenamed("row", "left_row").join(b.withColumnRenamed("row", "right_row"), "id", "full")
    status = F.when(F.col("right_row").isNull(), "left_only").when(F.col("left_row").isNull(), "right_only").otherwise("differs")
    return both.filter(~F.col("left_row").eqNullSafe(F.col("right_row"))).select("id", status.alias("status"))


def compare_fields(payloads: DataFrame, activities: DataFrame) -> DataFrame:
    """API and table distance (km), elapsed and moving time side by side for common ids."""
    api = latest_payload(payloads).select(
        "id", (F.col("distance") / 1000).alias("api_km"),
        F.col("elapsed_time").cast("bigint").alias("api_elapsed"),
        F.col("moving_time").cast("bigint").alias("api_moving"))
    db = activities.select("id", (F.col("distance").cast("double") / 1000).alias("db_km"),
                           F.col("elapsed_time").cast("bigint").alias("db_elapsed"),
                           F.col("moving_time").cast("bigint").alias("db_moving"))
    j = api.join(db, "id")
    same = (F.round("api_km", 2).eqNullSafe(F.round("db_km", 2))
            & F.col("api_elapsed").eqNullSafe(F.col("db_elapsed"))
            & F.col("api_moving").eqNullSafe(F.col("db_moving")))
    return j.select("id", "api_km", "db_km", "api_elapsed", "db_elapsed", "api_moving", "db_moving",
                    same.alias("same"))


def verify_loaded(payloads: DataFrame, activities: DataFrame) -> DataFrame:
    """Table rows whose ids the batch carried."""
    batch = payloads.filter(F.col("id").isNotNull()).select("id")
    return activities.join(batch, "id", "left_semi").select("id", "athlete_id", "activity_date")


# Name fragments of indoor or map-less sessions, matched ignoring ASCII case.
INDOOR_WORDS = ["weight training", "peloton", "tread", "yoga", "nike training"]


def map_backfill_filter() -> Column:
    """Lacks map data and probably happened outdoors (NULL names excluded)."""
    low = F.lower(F.col("name"))
    indoor = reduce(lambda a, b: a | b, [low.contains(w) for w in INDOOR_WORDS])
    return (F.col("map_polyline").isNull() & F.col("start_latitude").isNull() & F.col("name").isNotNull()
            & ~indoor)
