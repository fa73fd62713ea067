import pytest

from stridekit.plans import coaching, history
from tests.oracle import assert_same

CASES = [
    (history.personal_records, history.PERSONAL_RECORDS_SQL),
    (history.training_sessions, history.TRAINING_SESSIONS_SQL),
    (history.training_load_curve, history.TRAINING_LOAD_CURVE_SQL),
    (history.follow_suggestions, history.FOLLOW_SUGGESTIONS_SQL),
    (history.goal_progress, history.GOAL_PROGRESS_SQL),
    (coaching.chat_context_activities, coaching.CHAT_CONTEXT_ACTIVITIES_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, root, duck_sf, job, sql):
    assert assert_same(job(spark, root), duck_sf, sql) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql_on_odd_rows(spark, odd_root, duck_odd, job, sql):
    assert_same(job(spark, odd_root), duck_odd, sql)
