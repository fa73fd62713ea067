import pytest

from stridekit.plans import rebuild
from tests.oracle import assert_same, duck

# Ids of which several rows come last in order; any of them may stay.
TIED = """
SELECT TRY_CAST(activity_id AS BIGINT) AS id FROM activity_export_rows
GROUP BY activity_id, source_file, line_no, athlete_id HAVING count(*) > 1 AND TRY_CAST(activity_id AS BIGINT) IS NOT NULL
UNION SELECT id FROM api_activity_payloads WHERE id IS NOT NULL
GROUP BY id, fetched_at, page, athlete_id, sync_job_id HAVING count(*) > 1
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rebuilt_table_matches_reference_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    con = duck(root)
    tied = [r[0] for r in con.sql(TIED).fetchall()]
    rows = rebuild.rebuild_activities(spark, root)
    assert rows.count() == con.sql(f"SELECT count(*) FROM ({rebuild.REBUILD_ACTIVITIES_SQL})").fetchall()[0][0]
    assert assert_same(rows.filter(~rows["id"].isin(tied)), con,
                       f"SELECT * FROM ({rebuild.REBUILD_ACTIVITIES_SQL}) WHERE id NOT IN ({TIED})") > 0
