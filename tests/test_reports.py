import pytest

from stridekit.plans import reports
from tests.oracle import assert_same

CASES = [
    (reports.athlete_stats, reports.ATHLETE_STATS_SQL),
    (reports.monthly_summary, reports.MONTHLY_SUMMARY_SQL),
    (reports.monthly_activity_stats, reports.MONTHLY_ACTIVITY_STATS_SQL),
    (reports.gear_usage, reports.GEAR_USAGE_SQL),
    (reports.activity_counts, reports.ACTIVITY_COUNTS_SQL),
    (reports.latest_activity_date, reports.LATEST_ACTIVITY_DATE_SQL),
    (reports.api_type_distribution, reports.API_TYPE_DISTRIBUTION_SQL),
    (reports.guessed_type_distribution, reports.GUESSED_TYPE_DISTRIBUTION_SQL),
    (reports.source_coverage, reports.SOURCE_COVERAGE_SQL),
    (reports.sync_history, reports.SYNC_HISTORY_SQL),
    (reports.page_sync_runs, reports.PAGE_SYNC_RUNS_SQL),
    (reports.activity_summary_view, reports.ACTIVITY_SUMMARY_VIEW_SQL),
    (reports.activities_with_athlete, reports.ACTIVITIES_WITH_ATHLETE_SQL),
    (reports.recent_activities, reports.RECENT_ACTIVITIES_SQL),
    (reports.latest_activities, reports.LATEST_ACTIVITIES_SQL),
    (reports.conversation_summaries, reports.CONVERSATION_SUMMARIES_SQL),
    (reports.conversation_history, reports.CONVERSATION_HISTORY_SQL),
    (reports.chat_history, reports.CHAT_HISTORY_SQL),
    (reports.recent_journal_entries, reports.RECENT_JOURNAL_ENTRIES_SQL),
    (reports.filter_activities, reports.FILTER_ACTIVITIES_SQL),
    (reports.rows_for_users, reports.ROWS_FOR_USERS_SQL),
    (reports.table_counts, reports.TABLE_COUNTS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, root, duck_sf, job, sql):
    assert_same(job(spark, root), duck_sf, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql_on_odd_rows(spark, odd_root, duck_odd, job, sql):
    assert_same(job(spark, odd_root), duck_odd, sql)


def test_table_counts_for_athletes(spark, root, duck_sf):
    got = {r.table_name: r.row_count for r in reports.table_counts(spark, root, [20000000]).collect()}
    acts = duck_sf.sql("SELECT count(*) FROM activities WHERE athlete_id = 20000000").fetchall()[0][0]
    follows = duck_sf.sql("SELECT count(*) FROM follow_export_rows WHERE athlete_id = 20000000 OR "
                          "(regexp_full_match(other_athlete_id, '[0-9]+') AND "
                          "TRY_CAST(other_athlete_id AS BIGINT) = 20000000)").fetchall()[0][0]
    assert got["activities"] == acts and got["follow_export_rows"] == follows and got["athletes"] == 1
