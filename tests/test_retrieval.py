import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stridekit.operators import retrieval as retrieval_operators
from stridekit.operators.retrieval import approx_top_similar, embed_texts, top_similar
from stridekit.plans import retrieval
from tests.oracle import assert_same


def test_match_activities(spark, root, duck_sf):
    assert assert_same(retrieval.match_activities(spark, root), duck_sf, retrieval.MATCH_ACTIVITIES_SQL) > 0


def test_match_activities_on_odd_rows(spark, odd_root, duck_odd):
    assert_same(retrieval.match_activities(spark, odd_root), duck_odd, retrieval.MATCH_ACTIVITIES_SQL)


def test_match_activities_splits_big_groups_into_tiles(spark, root, duck_sf):
    from pyspark.sql import functions as F

    from stridekit.operators.retrieval import top_similar

    owned = retrieval.owned_embeddings(spark, root)
    q = owned.select("athlete_id", F.col("activity_id").alias("query_id"), F.col("embedding").alias("qvec"))
    c = owned.select("athlete_id", "activity_id", F.col("embedding").alias("cvec"))
    small_blocks = top_similar(q, c, ["athlete_id"], 10, 0.7, block=2)
    whole = top_similar(q, c, ["athlete_id"], 10, 0.7, block=512)
    def key(df):
        return sorted((r.query_id, r.activity_id, round(r.similarity, 9)) for r in df.collect())

    assert key(small_blocks) == key(whole)


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_approx_recall_and_exact_similarities(spark, data_dir, sf):
    import os

    from tests.oracle import duck

    root = os.path.join(data_dir, sf)
    con = duck(root)
    exact = {(q, a): s for q, a, s in con.sql(retrieval.EXACT_GLOBAL_MATCHES_SQL).fetchall()}
    got = retrieval.match_activities_approx(spark, root).collect()
    per_query = {}
    for r in got:
        per_query[r.query_id] = per_query.get(r.query_id, 0) + 1
        assert r.similarity > 0.7
    assert max(per_query.values(), default=0) <= 10
    found = {(r.query_id, r.activity_id): r.similarity for r in got}
    all_sims = {(q, a): s for q, a, s in con.sql(retrieval.EXACT_GLOBAL_MATCHES_SQL.replace("<= 10", "<= 1000000"))
                .fetchall()}
    for pair, s in found.items():
        assert math.isclose(s, all_sims[pair], abs_tol=1e-6)
    hit = sum(1 for p in exact if p in found)
    assert hit >= 0.95 * len(exact)


@pytest.mark.parametrize("small_tile", [0, 4096])
def test_top_similar_matches_brute_force(spark, small_tile):
    import numpy as np

    from stridekit.operators.retrieval import top_similar

    rng = np.random.default_rng(3)
    base = rng.standard_normal((4, 6))
    rows = []
    for i in range(120):
        group = 1 if i < 80 else 2 + i % 3          # one hot group with two thirds of the rows
        vec = base[i % 4] + 0.3 * rng.standard_normal(6)
        rows.append((group, i, [float(x) for x in vec]))
    rows.append((1, 500, [0.0] * 6))                 # zero vector never matches
    rows.append((1, 501, None))                      # NULL vector never matches
    rows.append((1, 502, [1.0, 2.0, 3.0]))           # other length never matches
    rows.append((1, 503, rows[0][2]))                # exact copy of row 0: ties go to the smaller id
    df = spark.createDataFrame(rows, "g bigint, id bigint, v array<double>")
    q = df.select("g", F.col("id").alias("query_id"), F.col("v").alias("qvec"))
    c = df.select("g", F.col("id").alias("activity_id"), F.col("v").alias("cvec"))
    got = top_similar(q, c, ["g"], 5, 0.6, block=16, small_tile=small_tile).collect()

    want = []
    for g, qid, qv in rows:
        if qv is None or not any(qv):
            continue
        scored = []
        for g2, cid, cv in rows:
            if g2 != g or cv is None or len(cv) != len(qv) or not any(cv):
                continue
            sim = float(np.dot(qv, cv) / (np.linalg.norm(qv) * np.linalg.norm(cv)))
            if sim > 0.6:
                scored.append((-sim, cid))
        want += [(qid, cid, round(-s, 9)) for s, cid in sorted(scored)[:5]]
    assert sorted((r.query_id, r.activity_id, round(r.similarity, 9)) for r in got) == sorted(want)


def search_table(spark, vectors):
    df = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vectors)], "id bigint, v array<float>")
    return df.select(F.col("id").alias("query_id"), F.col("v").alias("qvec")), df.select(F.col("id").alias("activity_id"), F.col("v").alias("cvec"))


@pytest.mark.parametrize("spread", [0.2, 0.43])
def test_global_search_finds_matches_near_the_threshold(spark, spread):
    """Made-up vectors around 40 centres; with the wide spread, matches lie near a cosine of 0.70."""
    rng = np.random.default_rng(7)
    centres = rng.standard_normal((40, 64))
    noise = rng.standard_normal((1600, 64))
    vectors = np.sqrt(1 - spread ** 2 * 1.6) * centres[np.arange(1600) % 40] + spread * 1.27 * noise
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    sims = units @ units.T
    exact = {(q, c) for q, row in enumerate(sims) for c in np.argsort(-row, kind="stable")[:10].tolist() if row[c] > 0.7}
    got = approx_top_similar(*search_table(spark, vectors), 10, 0.7).collect()
    assert len(exact & {(r.query_id, r.activity_id) for r in got}) >= 0.95 * len(exact) > 1600
    assert all(abs(r.similarity - sims[r.query_id, r.activity_id]) < 1e-6 for r in got)


def test_queries_search_few_lists_of_clustered_vectors(spark, monkeypatch):
    """The share of lists that is searched falls as the table grows."""
    found = []
    monkeypatch.setattr(retrieval_operators, "needed_probes",
                        lambda *a, real=retrieval_operators.needed_probes: found.append(real(*a)) or found[-1])
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((50, 32))
    for n in (400, 4000):
        vectors = centres[rng.integers(0, 50, n)] + 0.3 * rng.standard_normal((n, 32))
        approx_top_similar(*search_table(spark, vectors), 10, 0.7)
    assert found[1] / np.sqrt(4000) < found[0] / np.sqrt(400) and found[1] < 16


def test_global_search_of_odd_vectors(spark):
    q, c = search_table(spark, [[1, 0], [1, 0.1], [0, 0], [1, 0, 0], [float("nan"), 1]])
    got = {(r.query_id, r.activity_id) for r in approx_top_similar(q, c, 10, 0.7).collect()}
    assert got == {(0, 0), (0, 1), (1, 0), (1, 1), (3, 3)}
    assert approx_top_similar(q, c.limit(0), 10, 0.7).count() == 0 == approx_top_similar(q.limit(0), c, 10, 0.7).count()


def test_a_pair_scores_alike_in_small_and_large_tiles(spark):
    """Repeated vectors and a threshold that equals some cosines: rounding would show in ties and at the edge."""
    rng = np.random.default_rng(3)
    base = rng.normal(size=(12, 48))
    vectors = [base[i % 12].tolist() for i in range(60)]
    rows = [(1, i, v) for i, v in enumerate(vectors)]
    q = spark.createDataFrame(rows, "g int, query_id bigint, qvec array<double>")
    c = spark.createDataFrame(rows, "g int, activity_id bigint, cvec array<double>")
    unit = base / np.linalg.norm(base, axis=1, keepdims=True)
    edge = float(np.einsum("ij,ij->i", unit[:1], unit[1:2])[0])
    one, other = ({tuple(r) for r in retrieval_operators.top_similar(q, c, ["g"], 7, edge, small_tile=size).collect()}
                  for size in (0, 1 << 20))
    assert one == other and len(one) > 300


def test_a_model_gets_few_texts_at_once(spark):
    """A made-up model whose vectors tell how many texts it was given."""
    rows = spark.range(1000).select("id", F.col("id").cast("string").alias("text"))
    got = embed_texts(rows, lambda texts: [[float(len(texts)), float(t)] for t in texts], partitions=1).collect()
    assert max(r.embedding[0] for r in got) <= 256
    assert sorted((r.id, r.embedding[1], r.error) for r in got) == [(i, float(i), None) for i in range(1000)]


def test_a_vector_is_copied_once_per_block_of_the_other_side(spark, monkeypatch):
    """Made-up vectors: 200 queries against 10 candidates, in blocks of 10."""
    compared, kernel = spark.sparkContext.accumulator(0), retrieval_operators._tile_kernel

    def counted(*args):
        run = kernel(*args)
        return lambda pdf: compared.add(len(pdf)) or run(pdf)

    monkeypatch.setattr(retrieval_operators, "_tile_kernel", counted)
    vector = F.array(F.lit(1.0), F.col("id").cast("double")).cast("array<float>")
    queries = spark.range(200).select(F.lit(1).alias("g"), F.col("id").alias("query_id"), vector.alias("qvec"))
    candidates = spark.range(10).select(F.lit(1).alias("g"), F.col("id").alias("activity_id"), vector.alias("cvec"))
    assert len(top_similar(queries, candidates, ["g"], 3, -1.0, block=10).collect()) == 600
    assert compared.value == 200 + 10 * 20
