"""Merges by month: only changed months are written, and the table equals one whole sync."""

import os

from pyspark.sql import functions as F

from stridekit.plans import months
from stridekit.plans.ingest import SYNCED, sync_api_activities
from stridekit.session import new_work_path
from stridekit.sources import month_store
from stridekit.sources.month_store import MonthStore
from stridekit.sources.tables import read_table
from tests.oracle import assert_same, rows_of


def files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
            for d, _, names in os.walk(path) for f in names if "records" not in d}


def activities(spark, rows):
    """Made-up activities: id, date, name."""
    return spark.createDataFrame(rows, "id bigint, activity_date string, name string").withColumns({
        "activity_date": F.col("activity_date").cast("timestamp"), "athlete_id": F.lit(7), "note": F.concat(F.lit("note "), "id")})


def contents(store):
    return {r.id: (str(r.activity_date.date()), r.name, r.note) for r in store.read().collect()}


def test_a_merge_writes_only_the_months_it_changes(spark):
    path = new_work_path(spark, "store")
    store = MonthStore.create(activities(spark, [(1, "2024-01-05", "a"), (2, "2024-02-05", "b"), (3, "2024-03-05", "c"),
                                                 (4, "2024-05-31 23:59:59", "d")]), path)
    before = files(path)
    batch = activities(spark, [(1, "2024-02-07", "moved"), (3, "2024-03-05", "c"), (5, "2024-04-01", "new")]).drop("note")
    for _ in range(2):
        store.merge(batch, "x")
        assert contents(store) == {1: ("2024-02-07", "moved", "note 1"), 2: ("2024-02-05", "b", "note 2"),
                                   3: ("2024-03-05", "c", "note 3"), 4: ("2024-05-31", "d", "note 4"), 5: ("2024-04-01", "new", None)}
    now = files(path)
    assert before.items() <= now.items()
    assert {f.split("month=")[1].split("/")[0] for f in now.keys() - before.keys() if "month=" in f} == {"2024-02-01", "2024-04-01"}
    again = MonthStore(spark, path, store.schema)
    assert contents(again) == contents(store)
    assert {r.id for r in again.read({next(m for m in again.current if m.month == 2)}).collect()} == {1, 2}
    assert {(str(r.month), r.rows) for r in again.current.values()} == {
        ("2024-01-01", 0), ("2024-02-01", 2), ("2024-03-01", 1), ("2024-04-01", 1), ("2024-05-01", 1)}


def test_an_empty_table_takes_a_first_batch(spark):
    rows = activities(spark, [(1, "2024-01-05", "a")])
    store = MonthStore.create(rows.limit(0), new_work_path(spark, "store"))
    store.merge(rows.limit(0), "none")
    store.merge(rows, "first")
    assert contents(store) == {1: ("2024-01-05", "a", "note 1")}


def test_batches_equal_one_sync_and_the_reference(spark, root, odd_root, duck_sf, duck_odd):
    store = MonthStore.create(read_table(spark, root, "activities"), new_work_path(spark, "store"))
    months.merge_fetches(store, read_table(spark, root, "api_activity_payloads"))
    assert rows_of(store.read().select(*SYNCED).collect()) == rows_of(sync_api_activities(spark, root).collect())
    assert_same(store.records().filter("batch != ''").select(F.to_date("batch").alias("batch_month"), "month", *months.COUNTS),
                duck_sf, months.MERGE_ACTIVITIES_BY_MONTH_SQL)
    assert_same(months.merge_activities_by_month(spark, odd_root), duck_odd, months.MERGE_ACTIVITIES_BY_MONTH_SQL)


def test_a_small_merge_reads_the_table_without_dealing_it_anew(spark, monkeypatch):
    """Made-up activities: a merge of one row keeps the others in the tasks that read them."""
    store = MonthStore.create(activities(spark, [(i, f"2024-0{1 + i % 3}-05", "a") for i in range(60)]), new_work_path(spark, "store"))
    monkeypatch.setattr(month_store, "write_by_month", None)
    store.merge(activities(spark, [(3, "2024-02-07", "moved")]), "x")
    assert len(contents(store)) == 60 and contents(store)[3] == ("2024-02-07", "moved", "note 3")
