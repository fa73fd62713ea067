"""Starting values of the catalogue tables: activity types, gear brands and gear models.

Only entries that are missing are added, so a catalogue can be seeded again
after it has grown or after names were given other ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Activity types by category.
TYPES = {
    "Running": ["Run", "TrailRun", "VirtualRun"],
    "Cycling": ["GravelRide", "MountainBikeRide", "Ride", "VirtualRide"],
    "Walking": ["Hike", "Walk"],
    "Swimming": ["Swim"],
    "Training": ["Crossfit", "Elliptical", "Rowing", "WeightTraining", "Workout", "Yoga"],
    "Climbing": ["RockClimbing"],
    "Winter Sports": ["AlpineSki", "Snowboard"],
}

# Makers of bikes and shoes.
BRANDS = ["Adidas", "Asics", "Brooks", "Cannondale", "Canyon", "Giant", "Hoka", "New Balance", "Nike", "On Running",
          "Saucony", "Scott", "Specialized", "Trek"]

# Models of each brand with their category.
MODELS = {
    "Brooks": {"Ghost": "Daily Trainer", "Glycerin": "Max Cushion"},
    "Nike": {"Air Zoom Pegasus": "Daily Trainer", "Vaporfly": "Racing"},
    "Specialized": {"Diverge": "Gravel", "Roubaix": "Endurance", "Tarmac SL7": "Road"},
}


def add_missing(table: DataFrame, entries: DataFrame, keys: list[str], as_of) -> DataFrame:
    """``table`` with the ``entries`` whose keys it lacks; their ids follow its highest one in the order of the keys.

    ``entries`` is a short list.  Rows of ``table`` stay as they are, repeated and null keys too.
    """
    new = entries.dropDuplicates(keys).join(table.select(*keys), keys, "left_anti")
    top = table.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"))
    now: Column = F.lit(as_of).cast("timestamp")
    numbered = new.withColumn("_place", F.row_number().over(Window.orderBy(*keys))).join(F.broadcast(top), how="cross")
    rows = numbered.withColumn("id", F.col("_top") + F.col("_place")).withColumn("created_at", now).withColumn("updated_at", now)
    have = [F.col(f.name).cast(f.dataType) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
            for f in table.schema.fields]
    return table.unionByName(rows.select(*have))


def seed_types(types: DataFrame, as_of, wanted: dict[str, list[str]] = TYPES) -> DataFrame:
    """Activity types with every one of ``wanted`` (names by category); known names keep their category."""
    rows = [(name, category) for category, names in wanted.items() for name in names]
    return add_missing(types, types.sparkSession.createDataFrame(rows, "name string, category string"), ["name"], as_of)


def seed_brands(brands: DataFrame, as_of, wanted: list[str] = BRANDS) -> DataFrame:
    """Brands with every one of ``wanted``."""
    return add_missing(brands, brands.sparkSession.createDataFrame([(b,) for b in wanted], "name string"), ["name"], as_of)


def seed_models(models: DataFrame, brands: DataFrame, as_of, wanted: dict[str, dict[str, str]] = MODELS) -> DataFrame:
    """Models with every one of ``wanted``, below the id that ``brands`` gives their brand.

    Models of a brand that ``brands`` lacks are left out; of brands with one name, the lowest id counts.
    """
    rows = [(brand, name, category) for brand, models_of in wanted.items() for name, category in models_of.items()]
    entries = models.sparkSession.createDataFrame(rows, "brand string, name string, category string")
    ids = brands.groupBy(F.col("name").alias("brand")).agg(F.min("id").alias("brand_id"))
    return add_missing(models, entries.join(ids, "brand").drop("brand"), ["brand_id", "name"], as_of)
