"""Predicted types: accuracy, and independence from an activity's own type."""

import os

from pyspark.sql import functions as F

from stridekit.operators.type_prediction import predict_types
from stridekit.sources.tables import read_table


def test_own_type_has_no_say(spark, root):
    activities, types = read_table(spark, root, "activities").limit(400), read_table(spark, root, "activity_types")
    activities = spark.createDataFrame(activities.collect(), activities.schema)
    one = activities.filter("name like '%Run'").first().id
    other = activities.withColumn("activity_type_id", F.when(F.col("id") == one, 109).otherwise(F.col("activity_type_id")).cast("bigint"))
    a, b = ({r.id: r.predicted_type_id for r in predict_types(t, types).collect()} for t in (activities, other))
    assert a[one] == b[one] == 103


def test_tables_with_few_or_no_types(spark, root):
    activities, types = read_table(spark, root, "activities"), read_table(spark, root, "activity_types")
    one = activities.filter("activity_type_id = 104").limit(1)
    assert predict_types(one, types).first().predicted_type_id == 104
    none = activities.limit(5).withColumn("activity_type_id", F.lit(None).cast("bigint"))
    assert predict_types(none, types).count() == 0 == predict_types(activities.limit(0), types).count()
