from stridekit.operators.catalog import BRANDS, MODELS, TYPES, seed_brands, seed_models, seed_types

AS_OF = "2025-01-01"
BRAND = "id bigint, name string, created_at timestamp, updated_at timestamp"
MODEL = "id bigint, brand_id bigint, name string, category string, created_at timestamp, updated_at timestamp"


def test_types_keep_their_ids_and_seeding_again_adds_nothing(spark, root):
    types = spark.read.parquet(f"{root}/activity_types.parquet").filter("name <> 'Yoga'")
    once = seed_types(types, AS_OF)
    assert once.schema.names == types.schema.names and once.exceptAll(types).filter("name = 'Yoga'").count() == 1
    assert types.exceptAll(once).count() == 0
    assert {n for names in TYPES.values() for n in names} <= {r.name for r in once.collect()}
    assert once.select("id").distinct().count() == once.count() == seed_types(once, AS_OF).count()


def test_models_follow_the_ids_of_their_brands(spark):
    brands = seed_brands(spark.createDataFrame([(70, "Nike", None, None), (7, "Nike", None, None), (80, None, None, None)], BRAND), AS_OF)
    assert brands.count() == len(BRANDS) + 2
    models = seed_models(spark.createDataFrame([(5, 7, "Vaporfly", "Fast", None, None)], MODEL), brands, AS_OF)
    ids = {r.name: r.id for r in brands.collect()} | {"Nike": 7}
    assert {(r.brand_id, r.name) for r in models.collect()} == {(ids[b], m) for b, of in MODELS.items() for m in of}
    assert models.filter("name = 'Vaporfly'").first().category == "Fast"
    assert seed_models(models, brands, AS_OF).count() == models.count()
    assert seed_models(spark.createDataFrame([], MODEL), brands.filter("name = 'Trek'"), AS_OF).count() == 0
