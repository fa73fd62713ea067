"""The most likely type of each activity, learned from the activities that have one.

An activity is a bag of signs: the words of its name, and its speed, distance,
climb and cadence in classes.  Complement naive Bayes, which copes with types of
very different size, weighs them.  Activities are dealt to folds, and each fold is judged
by what the others teach, so an activity's own type never has a say in its
prediction.  Training is one pass of sums per fold; predicting needs no
shuffle.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridekit.session import new_work_path
from stridekit.sources.files import read_parquet, write_parquet

FOLDS = 4
SIGNS = 1 << 14


def _sign(name: str, value: Column) -> Column:
    """A sign such as 'speed 3'; NULL where the value is missing."""
    return F.concat_ws(" ", F.lit(name), value.cast("string"))


def _scale(value: Column) -> Column:
    """Classes that are a factor of 1.3 wide; all of 0 and below is one."""
    return F.when(value > 0, F.floor(F.log(value) / 0.26)).when(value <= 0, F.lit(-99))


def signs() -> Column:
    """What an activity shows about its type, as texts."""
    words = F.filter(F.split(F.lower(F.coalesce("name", F.lit(""))), r"[^\p{L}]+"), lambda w: w != "")
    speed = F.try_divide(F.col("distance").cast("double"), F.nullif(F.col("moving_time"), F.lit(0)))
    flags = [F.when(F.col(c), F.lit(c)) for c in ("trainer", "commute", "device_watts")]
    measured = [_sign(name, _scale(value)) for name, value in {
        "speed": speed, "distance": F.col("distance").cast("double"), "cadence": F.col("average_cadence"),
        "climb": F.try_divide(F.col("elevation_gain").cast("double"), F.nullif(F.col("distance"), F.lit(0)))}.items()]
    return F.array_compact(F.concat(F.transform(words, lambda w: F.concat(F.lit("word "), w)), F.array(*measured, *flags)))


def predict_types(activities: DataFrame, types: DataFrame) -> DataFrame:
    """Most likely type of every activity, typed or not: id and predicted_type_id.

    Types are those that some activity has and ``types`` lists; an activity
    with another or no type is untyped.  Without typed activities there are
    no rows.
    """
    spark = activities.sparkSession
    known = types.select(F.col("id").alias("activity_type_id"), F.lit(True).alias("typed"))
    fold = F.pmod(F.xxhash64("id"), F.lit(FOLDS)).alias("fold")
    rows = activities.select("id", "activity_type_id", signs().alias("signs"), fold).join(known, "activity_type_id", "left")
    rows = HashingTF(numFeatures=SIGNS, binary=True, inputCol="signs", outputCol="features").transform(rows)
    rows = read_parquet(spark, write_parquet(rows.drop("signs"), new_work_path(spark, "type_signs")))
    seen = rows.filter("typed").groupBy("activity_type_id", "fold").count().collect()
    ids = sorted({r.activity_type_id for r in seen})
    if not ids:
        return rows.select("id", F.col("activity_type_id").alias("predicted_type_id")).limit(0)
    label = F.array_position(F.lit(ids), F.col("activity_type_id")) - 1
    learned = rows.filter("typed").select("fold", "features", label.cast("double").alias("label"))

    def judged(k: int) -> DataFrame:
        mine = rows.filter(F.col("fold") == k)
        if all(r.fold == k for r in seen):  # nothing to learn from; the most frequent type is all that is known
            return mine.withColumn("prediction", F.lit(float(ids.index(max(seen, key=lambda r: r["count"]).activity_type_id))))
        model: NaiveBayesModel = NaiveBayes(modelType="complement", smoothing=0.1).fit(learned.filter(F.col("fold") != k))
        return model.transform(mine).select(*mine.columns, "prediction")

    out = judged(0)
    for k in range(1, FOLDS):
        out = out.union(judged(k))
    return out.select("id", F.get(F.lit(ids), F.col("prediction").cast("int")).cast("bigint").alias("predicted_type_id"))


def fill_types(activities: DataFrame, types: DataFrame, predicted: DataFrame) -> DataFrame:
    """``activities`` with the predicted type wherever the type is missing or unknown; all known types stay."""
    known = types.select(F.col("id").alias("_known"))
    rows = activities.join(known, F.col("activity_type_id") == F.col("_known"), "left").join(predicted, "id", "left")
    filled = F.coalesce("_known", "predicted_type_id", "activity_type_id")
    return rows.withColumn("activity_type_id", filled).select(*activities.columns)


def share_right(activities: DataFrame, types: DataFrame, predicted: DataFrame) -> DataFrame:
    """How many typed activities there are, and for which share of them the prediction is right."""
    typed = activities.join(types.select(F.col("id").alias("activity_type_id")), "activity_type_id", "left_semi")
    right = (F.col("activity_type_id") == F.col("predicted_type_id")).cast("int")
    return typed.join(predicted, "id").agg(F.count(F.lit(1)).alias("typed"), F.avg(right).alias("share_right"))
