"""Compare a Spark result with DuckDB running a job's reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["activities", "activity_types", "athletes", "gear", "activity_export_rows",
          "api_activity_payloads", "follow_export_rows", "sync_jobs", "activity_embeddings",
          "chat_conversations", "ai_profiles", "training_journal", "question_embeddings",
          "account_export_rows", "api_athlete_payloads"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, places: int = 6):
    """A comparable, hashable form of one value."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        if math.isnan(f):
            return None
        return round(f, places) + 0.0
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x, places) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    return v


def rows_of(values, places: int = 6) -> list[tuple]:
    out = [tuple(norm(x, places) for x in r) for r in values]
    return sorted(out, key=repr)


def assert_same(spark_df, con, sql: str, places: int = 6) -> int:
    """Assert equal multisets of rows, in the Spark column order; returns the row count."""
    cols = spark_df.columns
    got = rows_of(spark_df.collect(), places)
    rel = con.sql(sql)
    names = rel.columns
    missing = [c for c in cols if c not in names]
    assert not missing, f"reference SQL lacks columns {missing}"
    want = rows_of(rel.select(*[f'"{c}"' for c in cols]).fetchall(), places)
    if got != want:
        extra = [r for r in got if r not in set(want)][:5]
        lost = [r for r in want if r not in set(got)][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected\nunexpected: {extra}\nmissing: {lost}")
    return len(got)
