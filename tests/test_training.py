import pytest

from stridekit.plans import training
from tests.oracle import assert_same

CASES = [
    (training.weekly_training_report, training.WEEKLY_TRAINING_REPORT_SQL),
    (training.weekly_training_stats, training.WEEKLY_TRAINING_STATS_SQL),
    (training.week_over_week_change, training.WEEK_OVER_WEEK_CHANGE_SQL),
    (training.lifetime_totals, training.LIFETIME_TOTALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, root, duck_sf, job, sql):
    assert assert_same(job(spark, root), duck_sf, sql) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_root, duck_odd, job, sql):
    assert_same(job(spark, odd_root), duck_odd, sql)
