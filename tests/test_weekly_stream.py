"""Weekly totals that later fetches correct, against a plain fold over all fetches."""

import datetime as dt
import random

from pyspark.sql import functions as F

from stridekit.session import new_work_path
from stridekit.streaming.weekly import Corrections, stream_weekly_totals, weekly_totals
from tests.test_loaded_columns import api_rows

MONDAY = dt.date(2024, 4, 29)


def brute_totals(fetches):
    latest = {}
    for id_, day, athlete, date, metres in fetches:
        if date and (id_ not in latest or day > latest[id_][0]):
            latest[id_] = (day, athlete, date, metres)
    weeks = {}
    for _, athlete, date, metres in latest.values():
        n, total = weeks.get((athlete, date - dt.timedelta(date.weekday())), (0, 0))
        weeks[athlete, date - dt.timedelta(date.weekday())] = (n + 1, total + metres)
    return weeks


def test_corrections_move_between_weeks_and_athletes(spark):
    """Made-up fetches of ten activities that change date, athlete and distance; some have an unreadable date."""
    draw = random.Random(5)
    fetches = [(draw.randrange(10), day, draw.choice([7, 8]), MONDAY + dt.timedelta(draw.randrange(21)) if day % 5 else None,
                draw.randrange(9000)) for day in range(60)]
    landing, out = new_work_path(spark, "landing"), new_work_path(spark, "weekly")
    order = draw.sample(fetches, len(fetches))
    for drop in (order[:20], order[20:45], order[20:45], order[45:]):
        rows = spark.createDataFrame([(i, d, a, t and t.isoformat(), float(m)) for i, d, a, t, m in drop],
                                     "id bigint, day int, owner bigint, date string, metres double")
        given = api_rows(spark, [(i, 1.0, "") for i in range(10)]).drop("athlete_id", "fetched_at", "start_date", "distance")
        given.join(rows, "id").select(*given.columns, F.col("owner").alias("athlete_id"), F.col("date").alias("start_date"),
                                      F.col("metres").alias("distance"), F.timestamp_seconds(F.col("day") * 86400).alias("fetched_at")) \
            .write.mode("append").json(landing)
        stream_weekly_totals(spark, landing, out, files_per_trigger=3)
    got = {(r.athlete_id, r.week_start): (r.activities, int(r.distance)) for r in weekly_totals(spark, out).collect()}
    assert got == brute_totals(fetches)


class HeldFetches(dict):
    """State in memory that counts how often it is asked."""

    asked = 0

    def getMapState(self, *_):
        return self

    def getValue(self, key):
        self.asked += 1
        return self.get(key)

    updateValue = dict.__setitem__


def test_one_call_corrects_many_activities():
    """Made-up fetches: 500 activities, each fetched three times in any order, then one of them moved to another athlete."""
    held = HeldFetches()
    corrections = Corrections()
    corrections.init(held)
    rows = [(day, 1, 7, "", 2800, 100 * day, 60, id_, 0) for day in (2, 3, 1) for id_ in range(500)]
    added = list(corrections.handleInputRows((0,), iter(rows), None))
    assert [tuple(r) for r in added] == [(7, 2800, 1, 300, 60)] * 500
    assert held.asked == 500
    moved = (4, 1, 8, "", 2800, 300, 60, 5, 0)
    signed = [tuple(r) for r in corrections.handleInputRows((0,), iter([moved, rows[0]]), None)]
    assert sorted(signed) == [(7, 2800, -1, -300, -60), (8, 2800, 1, 300, 60)]
    assert not list(corrections.handleInputRows((0,), iter([moved, *rows]), None))
