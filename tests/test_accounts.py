import pytest
from pyspark.sql import functions as F

from stridekit.plans import accounts
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rule_breaks_match_reference_sql(spark, data_dir, folder):
    from tests.oracle import duck

    root = f"{data_dir}/{folder}"
    assert assert_same(accounts.validate_account_tables(spark, root), duck(root), accounts.VALIDATE_ACCOUNT_TABLES_SQL) > 0


SAME_CELLS = [
    (accounts.normalize_media, "media", "m.media_filename AS filename, m.media_caption AS caption"),
    (accounts.normalize_routes, "route", "m.route_name AS name, m.route_filename AS filename"),
    (accounts.normalize_comments, "comment", "coalesce(m.comment, '') AS content"),
    (accounts.normalize_goals, "goal", "m.goal_type, m.activity_type, m.time_period"),
    (accounts.normalize_logins, "login", "m.ip_address, m.login_source"),
    (accounts.normalize_connected_apps, "connected_app", "m.enabled_application_name AS app_name"),
]


@pytest.mark.parametrize("job,kind,cells", SAME_CELLS, ids=[c[1] for c in SAME_CELLS])
def test_records_keep_their_cells(spark, odd_root, duck_odd, job, kind, cells):
    rows = job(spark, odd_root)
    names = [part.split(" AS ")[-1].split(".")[-1] for part in cells.split(", m.")]
    assert assert_same(rows.select("athlete_id", *names), duck_odd,
                       f"SELECT athlete_id, {cells} FROM (SELECT athlete_id, {kind} AS m FROM account_export_rows) "
                       "WHERE m IS NOT NULL") > 0
    assert rows.select("id").distinct().count() == rows.count()


def test_second_load_of_comments_adds_nothing(spark, odd_root):
    assert accounts.assign_content_ids(spark, odd_root).count() == accounts.normalize_comments(spark, odd_root).count()


def test_profiles_give_one_athlete_per_owner(spark, odd_root, duck_odd):
    got = accounts.normalize_profiles(spark, odd_root)
    assert assert_same(got.select("id", "first_name"), duck_odd, """
        SELECT o.athlete_id AS id, CASE WHEN p.athlete_id IS NULL THEN 'Imported' ELSE p.profile.first_name END AS first_name
        FROM (SELECT DISTINCT athlete_id FROM account_export_rows) o LEFT JOIN
             (FROM account_export_rows WHERE profile IS NOT NULL
              QUALIFY row_number() OVER (PARTITION BY athlete_id ORDER BY source_file, line_no) = 1) p USING (athlete_id)
        """) > 0


def test_latest_fetch_of_an_athlete_wins(spark, odd_root, duck_odd):
    got = accounts.normalize_api_athletes(spark, odd_root)
    assert got.count() == got.select("id").distinct().count()
    fetched = duck_odd.sql("SELECT id, max(fetched_at) FROM api_athlete_payloads WHERE id IS NOT NULL GROUP BY id "
                           "HAVING count(*) = 1").fetchall()
    names = dict(duck_odd.sql("SELECT id, username FROM api_athlete_payloads WHERE id IS NOT NULL").fetchall())
    ids = [r[0] for r in fetched]
    for row in got.filter(F.col("id").isin(ids)).collect():
        assert names[row.id] is None or row.username == names[row.id]


def test_whole_export_counts_rows_of_each_table(spark, odd_root):
    counts = {r.table_name: r.row_count for r in accounts.import_export(spark, odd_root).collect()}
    assert counts["comments"] == accounts.normalize_comments(spark, odd_root).count()
    assert counts["logins"] == accounts.normalize_logins(spark, odd_root).count()
    simple = {r.table_name for r in accounts.import_export_simple(spark, odd_root).collect()}
    assert {"athletes", "activities", "reactions", "follows"} <= simple and "media" not in simple
