"""Range reads return what a filter returns and open a small share of the files."""

import datetime as dt
import os

from stridekit.session import new_work_path
from stridekit.sources.range_layout import files_of_range, read_range, write_for_ranges
from stridekit.sources.tables import read_table


def test_both_kinds_of_range_open_few_files(spark, data_dir):
    acts = read_table(spark, os.path.join(data_dir, "sf0.1"), "activities")
    path = write_for_ranges(acts, new_work_path(spark, "ranges"), 64)
    files = len(files_of_range(spark, path))
    athlete = acts.groupBy("athlete_id").count().orderBy("count", "athlete_id").first().athlete_id
    june = dt.datetime(2024, 6, 1), dt.datetime(2024, 7, 1)
    assert files > 40
    for ranges, condition in (({"athletes": (athlete, athlete)}, f"athlete_id = {athlete}"),
                              ({"dates": june}, "activity_date >= '2024-06-01' and activity_date < '2024-07-01'")):
        assert len(files_of_range(spark, path, **ranges)) <= 0.3 * files
        got, want = read_range(spark, path, **ranges), acts.filter(condition)
        assert got.count() == want.count() > 0 and got.exceptAll(want).count() == 0
    assert read_range(spark, path, (-5, -1)).count() == 0


def test_an_empty_table_has_no_files_to_open(spark):
    from stridekit.schemas import schema

    path = write_for_ranges(spark.createDataFrame([], schema("activities")), new_work_path(spark, "ranges"), 4)
    assert read_range(spark, path, (1, 2)).count() == 0
