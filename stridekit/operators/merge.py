"""Merges and repairs: each function returns the next state of a table.

Parquet has no MERGE, so an upsert is a left outer join of the table with
the deduplicated batch plus the batch's new keys; callers write the result
to a new folder and never over the folder they read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridekit.functions.units import present
from stridekit.operators.ingest import type_id, unfit
from stridekit.operators.quality import map_backfill_filter
from stridekit.operators.ranking import latest_payload, top_k_per_group


def ts(value) -> Column:
    """A timestamp literal (or column) from text or a timestamp column."""
    return value if isinstance(value, Column) else F.lit(value).cast("timestamp")


def upsert(target: DataFrame, source: DataFrame, keys: list[str], as_of=None, fill: tuple[str, ...] = ()) -> DataFrame:
    """Insert new keys; on a match overwrite only the columns the source carries, NULLs included.

    In the columns of ``fill`` a NULL of the source leaves the stored value.

    ``source`` must hold one row per key.  Matched rows keep every other
    column and ``created_at``; ``updated_at`` becomes ``as_of`` on every
    touched row.  New rows take NULL for columns the source lacks and
    ``as_of`` for both times.  Unmatched target rows pass unchanged.

    The target is left-outer-joined to the batch, so when the batch is
    small (a sync, a repair) the optimizer broadcasts it after measuring
    it and the target is scanned once without a shuffle.  New keys come
    from the batch minus the target keys it hits, which reads only the
    target's key columns.  A large batch falls back to sort-merge joins.
    """
    carried = [c for c in source.columns if c not in keys]
    now = ts(as_of) if as_of is not None else None
    s = source.select(*[F.col(c).alias(f"_s_{c}") for c in source.columns], F.lit(True).alias("_s_in"))
    t = target.select(*[F.col(c).alias(c) for c in target.columns])
    cond = reduce(lambda a, b: a & b, [t[k] == s[f"_s_{k}"] for k in keys])
    in_s = F.coalesce(F.col("_s_in"), F.lit(False))
    kept, added = [], []
    for f in target.schema.fields:
        c = f.name
        if c in carried:
            given = F.coalesce(F.col(f"_s_{c}"), t[c]) if c in fill else F.col(f"_s_{c}")
            old = F.when(in_s, given).otherwise(t[c])
            new = F.col(c)
        elif c in keys:
            old, new = t[c], F.col(c)
        elif c in ("created_at", "updated_at") and now is not None:
            old = F.when(in_s, now).otherwise(t[c]) if c == "updated_at" else t[c]
            new = now
        else:
            old, new = t[c], F.lit(None)
        kept.append(old.cast(f.dataType).alias(c))
        added.append(new.cast(f.dataType).alias(c))
    updated = t.join(s, cond, "left_outer").select(*kept)
    hit = target.select(*keys).join(source.select(*keys), keys, "left_semi")
    inserted = source.join(hit, keys, "left_anti").select(*added)
    return updated.unionByName(inserted)


def insert_missing(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Append source rows whose keys are absent; never update.

    Only the target's key columns are read: the target keys that the
    source hits (a semi join the optimizer can serve by broadcasting a
    small source) are removed from the source.
    """
    hit = target.select(*keys).join(source.select(*keys), keys, "left_semi")
    new = source.join(hit, keys, "left_anti")
    return target.unionByName(new, allowMissingColumns=True)


def content_ids(rows: DataFrame, columns: list[str] | None = None, name: str = "id",
                chunk: int = 100_000) -> DataFrame:
    """Give keyless rows ids from their content and occurrence number.

    Identical rows get distinct ids (their occurrence numbers differ), and
    loading the same rows again gives the same ids, so inserting absent ids
    never duplicates a re-imported row.  Copies are counted by an aggregate
    (partial, so a group of copies holding a third of the table is cheap);
    occurrence numbers are then generated in chunks of ``chunk`` spread
    over tasks, so no task numbers a whole group.
    """
    cols = columns or rows.columns
    content = F.to_json(F.struct(*cols))
    groups = (rows.withColumn("_json", content).withColumn("_h", F.xxhash64("_json"))
              .groupBy("_h", "_json").agg(F.count(F.lit(1)).alias("_n"), F.first(F.struct(*rows.columns)).alias("_row")))
    chunks = groups.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_n") - 1) / chunk).cast("bigint"))))
    spread = chunks.repartition("_h", "_chunk")
    lo = F.col("_chunk") * chunk + 1
    hi = F.least(F.col("_n"), (F.col("_chunk") + 1) * chunk)
    numbered = spread.withColumn("_occ", F.explode(F.sequence(lo, hi)))
    return numbered.select("_row.*", F.md5(F.concat_ws(" ", "_occ", "_json")).alias(name))


MAP_COLUMNS = ["map_polyline", "map_summary_polyline", "start_latitude", "start_longitude", "end_latitude",
               "end_longitude"]


def _latlng(arr: str, i: int) -> Column:
    v = F.get(F.col(arr), i)
    return F.when(present(v), F.round(v, 7)).try_cast("decimal(10,7)")


def backfill_map_data(activities: DataFrame, payloads: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """(repaired activities, per-candidate outcomes) of the map backfill.

    A candidate takes all six map columns from its latest fetched detail
    when that detail has a polyline, a summary polyline or a start latitude
    ('updated'); a detail without map data only touches ``updated_at``
    ('no_map'); no detail is an 'error'.  A coordinate that doesn't fit its
    column stays empty, and ``unfit`` of the outcome names the column.
    """
    places = {"start_latitude": F.get("start_latlng", F.lit(0)), "start_longitude": F.get("start_latlng", F.lit(1)),
              "end_latitude": F.get("end_latlng", F.lit(0)), "end_longitude": F.get("end_latlng", F.lit(1))}
    detail = latest_payload(payloads).select(
        "id", F.lit(True).alias("_d"), unfit(places).alias("unfit"),
        F.nullif(F.col("map.polyline"), F.lit("")).alias("_map_polyline"),
        F.nullif(F.col("map.summary_polyline"), F.lit("")).alias("_map_summary_polyline"),
        _latlng("start_latlng", 0).alias("_start_latitude"), _latlng("start_latlng", 1).alias("_start_longitude"),
        _latlng("end_latlng", 0).alias("_end_latitude"), _latlng("end_latlng", 1).alias("_end_longitude"))
    cand = activities.withColumn("_cand", map_backfill_filter())
    j = cand.join(detail, "id", "left")
    has_map = ((F.coalesce(F.col("_map_polyline"), F.lit("")) != "")
               | (F.coalesce(F.col("_map_summary_polyline"), F.lit("")) != "")
               | F.col("_start_latitude").isNotNull())
    outcome = F.when(~F.col("_cand"), None).when(F.col("_d").isNull(), "error") \
        .when(has_map, "updated").otherwise("no_map")
    j = j.withColumn("outcome", outcome)
    repaired_cols = []
    for f in activities.schema.fields:
        c = f.name
        if c in MAP_COLUMNS:
            e = F.when(F.col("outcome") == "updated", F.col(f"_{c}")).otherwise(F.col(c))
        elif c == "updated_at":
            e = F.when(F.col("outcome").isin("updated", "no_map"), ts(as_of)).otherwise(F.col(c))
        else:
            e = F.col(c)
        repaired_cols.append(e.cast(f.dataType).alias(c))
    repaired = j.select(*repaired_cols, "outcome", "unfit")
    return repaired.drop("outcome", "unfit"), repaired.filter(F.col("outcome").isNotNull()) \
        .select("id", "outcome", *MAP_COLUMNS, "updated_at", "unfit")


def backfill_activity_types(activities: DataFrame, payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(repaired activities, outcomes) of filling NULL type ids from the fetched detail's type."""
    detail = latest_payload(payloads).select("id", F.lit(True).alias("_d"), type_id("type").alias("_type_id"))
    j = activities.join(detail, "id", "left")
    missing = F.col("activity_type_id").isNull()
    outcome = F.when(~missing, None).when(F.col("_d").isNull(), "no_detail") \
        .when(F.col("_type_id").isNull(), "unknown_type").otherwise("updated")
    j = j.withColumn("outcome", outcome) \
        .withColumn("activity_type_id", F.when(missing, F.col("_type_id")).otherwise(F.col("activity_type_id")))
    repaired = j.select(*activities.columns)
    outcomes = j.filter(F.col("outcome").isNotNull()).select("id", "activity_type_id", "outcome")
    return repaired, outcomes


def reassign_owner(tables: dict[str, DataFrame], placeholder: int, owner: int) -> tuple[dict, DataFrame]:
    """Move every row of the placeholder athlete to the real owner and drop the placeholder athlete.

    Returns the next state of every table and (table_name, moved) counts.
    """
    out, counts = {}, []
    for name, df in tables.items():
        if name == "athletes":
            out[name] = df.filter(F.col("id") != placeholder)
            moved = df.filter(F.col("id") == placeholder)
        else:
            out[name] = df.withColumn("athlete_id", F.when(F.col("athlete_id") == placeholder, F.lit(owner))
                                      .otherwise(F.col("athlete_id")).cast("bigint"))
            moved = df.filter(F.col("athlete_id") == placeholder)
        counts.append(moved.agg(F.count(F.lit(1)).alias("moved")).select(F.lit(name).alias("table_name"), "moved"))
    return out, reduce(DataFrame.unionByName, counts)
