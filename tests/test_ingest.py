import pytest
from pyspark.sql import functions as F

from stridekit.plans import ingest
from tests.oracle import assert_same

CASES = [
    (ingest.coerce_export_values, ingest.COERCE_EXPORT_VALUES_SQL),
    (ingest.drop_keyless_rows, ingest.DROP_KEYLESS_ROWS_SQL),
    (ingest.map_type_ids, ingest.MAP_TYPE_IDS_SQL),
    (ingest.resolve_activity_types, ingest.RESOLVE_ACTIVITY_TYPES_SQL),
    (ingest.stub_external_athletes, ingest.STUB_EXTERNAL_ATHLETES_SQL),
    (ingest.follow_edges, ingest.FOLLOW_EDGES_SQL),
    (ingest.derive_gear, ingest.DERIVE_GEAR_SQL),
    (ingest.select_sync_window, ingest.SELECT_SYNC_WINDOW_SQL),
    (ingest.upsert_activities, ingest.UPSERT_ACTIVITIES_SQL),
    (ingest.export_unsynced_json, ingest.EXPORT_UNSYNCED_JSON_SQL),
    (ingest.write_activities_by_month, ingest.WRITE_ACTIVITIES_BY_MONTH_SQL),
    (ingest.normalize_api_activities, ingest.NORMALIZE_API_ACTIVITIES_SQL),
    (ingest.load_report, ingest.LOAD_REPORT_SQL),
    (ingest.import_export_activities, ingest.IMPORT_EXPORT_ACTIVITIES_SQL),
    (ingest.sync_api_activities, ingest.SYNC_API_ACTIVITIES_SQL),
    (ingest.activities_of_range, ingest.ACTIVITIES_OF_RANGE_SQL),
    (ingest.sync_changes, ingest.SYNC_CHANGES_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, root, duck_sf, job, sql):
    assert_same(job(spark, root), duck_sf, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql_on_odd_rows(spark, odd_root, duck_odd, job, sql):
    assert_same(job(spark, odd_root), duck_odd, sql)


def test_run_counts_bound_failed_ids(spark):
    from stridekit.plans.ingest import run_counts

    rows = [("big", i % 250, ["bad_start_date"]) for i in range(600)]
    rows += [("big", 1000 + i, []) for i in range(5)]
    rows += [("clean", 7, []), ("clean", 7, []), (None, 3, ["heart_rate_range"]), (None, 3, [])]
    checked = spark.createDataFrame(rows, "sync_job_id string, id bigint, errors array<string>")
    got = {r.sync_job_id: r for r in run_counts(checked).collect()}
    assert set(got) == {"big", "clean", None}
    assert (got["big"].processed_activities, got["big"].failed_activities) == (5, 600)
    assert got["big"].failed_ids == list(range(100))
    assert got["clean"].failed_ids == [] and got["clean"].failed_activities == 0
    assert got[None].failed_ids == [3] and got[None].processed_activities == 1
