"""Removing rows together with everything that hangs on them.

References between tables are data: each names a column, the table that it
points at, and what happens to a row whose target goes: it goes too, or it
stays and its link is cleared.  Removal follows the references from table to
table until nothing more is found, so chains and loops of references need no
code of their own.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridekit.session import new_work_path
from stridekit.sources.files import read_parquet, write_parquet


class Reference(NamedTuple):
    """Rows of ``child`` point at the key of ``parent`` by ``link``, a column or SQL expression."""

    child: str
    link: str
    parent: str
    clears: bool = False


KEYS = {"athletes": "id", "activities": "id", "gear": "id", "chat_conversations": "id", "challenges": "id"}

OWNED = ["activities", "gear", "sync_jobs", "chat_conversations", "ai_profiles", "training_journal", "account_export_rows",
         "follow_export_rows", "media", "comments", "reactions", "goals", "logins", "connected_apps", "routes",
         "challenge_participations", "general_preferences", "email_preferences", "social_settings", "visibility_settings"]

REFERENCES = [Reference(child, "athlete_id", "athletes") for child in OWNED] + [
    Reference("follow_export_rows", "case when other_athlete_id rlike '^[0-9]+$' then try_cast(other_athlete_id as bigint) end",
              "athletes"),
    Reference("follows", "follower_id", "athletes"),
    Reference("follows", "following_id", "athletes"),
    Reference("activity_embeddings", "activity_id", "activities"),
    Reference("question_embeddings", "chat_id", "chat_conversations"),
    Reference("reactions", "case when parent_type = 'Activity' then parent_id end", "activities"),
    Reference("media", "activity_id", "activities", clears=True),
    Reference("comments", "activity_id", "activities", clears=True),
    Reference("activities", "gear_id", "gear", clears=True),
    Reference("challenge_participations", "challenge_id", "challenges"),
]


def stub_athletes(athletes: DataFrame) -> DataFrame:
    """Ids of the placeholder rows that loads create for athletes known only from follows."""
    return athletes.filter("first_name = 'External' and last_name = 'Athlete'").select("id")


def _pointing(rows: DataFrame, link: str, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    gone = keys.select(F.col("key").alias("_gone"))
    return rows.join(gone, F.expr(link) == F.col("_gone"), how)


def removed_keys(tables: dict[str, DataFrame], start: dict[str, DataFrame],
                 references: list[Reference] = REFERENCES) -> dict[str, DataFrame]:
    """Keys of all rows that go when those of ``start`` (one column of keys by table) go, for tables that others point at.

    Each step follows the references from the keys found last; it ends when
    a step finds none.
    """
    spark = next(iter(tables.values())).sparkSession

    def stored(keys: DataFrame) -> DataFrame:
        return read_parquet(spark, write_parquet(keys, new_work_path(spark, "removed_keys")))

    found = {name: stored(keys.toDF("key").filter("key is not null").distinct()) for name, keys in start.items()}
    gone = dict(found)
    while found:
        steps: dict[str, list[DataFrame]] = {}
        for child, link, parent, clears in references:
            if parent in found and child in tables and child in KEYS and not clears:
                steps.setdefault(child, []).append(
                    _pointing(tables[child], link, found[parent]).select(F.col(KEYS[child]).alias("key")))
        found = {}
        for child, hits in steps.items():
            new = reduce(DataFrame.union, hits).distinct()
            new = stored(new.join(gone[child], "key", "left_anti") if child in gone else new)
            if not new.isEmpty():
                found[child] = new
                gone[child] = gone[child].union(new) if child in gone else new
    return gone


def purge(tables: dict[str, DataFrame], start: dict[str, DataFrame],
          references: list[Reference] = REFERENCES) -> tuple[dict[str, DataFrame], DataFrame]:
    """Remove the rows of ``start`` (keys by table) from ``tables`` with all that hangs on them.

    Returns the cleaned tables, each written to a new folder, and per table
    the rows removed, the links cleared and the rows kept.  Keys need not
    have a row.  Links that pointed nowhere before stay as they are.
    """
    gone = removed_keys(tables, start, references)
    spark = next(iter(tables.values())).sparkSession
    cleaned, counts = {}, []
    for name, rows in tables.items():
        kept = rows
        if name in gone and name in KEYS:
            kept = _pointing(kept, KEYS[name], gone[name], "left_anti")
        links = [r for r in references if r.child == name and r.parent in gone]
        for _, link, parent, clears in links:
            if not clears:
                kept = _pointing(kept, link, gone[parent], "left_anti")
        cleared = F.lit(0)
        for _, link, parent, clears in links:
            if clears:
                kept = _pointing(kept, link, gone[parent], "left").withColumn(
                    link, F.when(F.col("_gone").isNull(), F.col(link))).withColumnRenamed("_gone", f"_gone_{link}")
                cleared = cleared + F.col(f"_gone_{link}").isNotNull().cast("int")
        path = write_parquet(kept.select(*rows.columns), new_work_path(spark, name))
        cleaned[name] = read_parquet(spark, path, rows.schema)
        parts = {"before": (rows, F.count(F.lit(1))), "kept": (cleaned[name], F.count(F.lit(1)))}
        if any(r.clears for r in links):
            parts["nulled"] = (kept, F.sum(cleared))
        counts += [df.agg(n.cast("bigint").alias("n")).select(
            F.lit(name).alias("table_name"), F.lit(measure).alias("measure"), "n") for measure, (df, n) in parts.items()]
    of = {m: F.coalesce(F.sum(F.when(F.col("measure") == m, F.col("n"))), F.lit(0)) for m in ("before", "nulled", "kept")}
    return cleaned, reduce(DataFrame.union, counts).groupBy("table_name").agg(
        (of["before"] - of["kept"]).alias("removed"), of["nulled"].alias("nulled"), of["kept"].alias("kept"))
