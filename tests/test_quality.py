import pytest
from pyspark.sql import functions as F
from stridekit.operators.quality import table_differences
from stridekit.sources.tables import read_table


def test_validation_split_is_whole(spark, root):
    from stridekit.operators.quality import activity_rules, validate_rows

    acts = spark.read.parquet(f"{root}/activities.parquet")
    valid, rejects = validate_rows(acts, activity_rules(strict=True))
    assert valid.count() + rejects.count() == acts.count()


def test_only_ranges_that_differ_are_joined(spark, root):
    """Changed values, a moved date and missing rows on either side, against a full join."""
    acts = read_table(spark, root, "activities").select("id", "activity_date", "name", "distance")
    ids = [r.id for r in acts.orderBy("id").limit(6).collect()]
    other = acts.filter(F.col("id") != ids[0]).withColumns({
        "name": F.when(F.col("id") == ids[1], None).otherwise(F.col("name")),
        "activity_date": F.when(F.col("id") == ids[2], F.timestamp_add("MONTH", F.lit(2), "activity_date")).otherwise(F.col("activity_date"))})
    mine = acts.filter(F.col("id") != ids[3])
    got = {r.id: r.status for r in table_differences(mine, other, "activity_date", ["name", "distance"]).collect()}
    assert got == {ids[0]: "left_only", ids[1]: "differs", ids[2]: "differs", ids[3]: "right_only"}
    assert table_differences(acts, acts.repartition(3), "activity_date", ["name", "distance"]).count() == 0
