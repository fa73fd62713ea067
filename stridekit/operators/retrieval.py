"""Similarity search over activity embeddings, exact and approximate.

Exact search never emits all pairs of a group.  Each group (an athlete, or
a list of near vectors) is split into hashed blocks of at most ``block`` vectors;
block pairs are cogrouped and a NumPy kernel (Arrow batches, one matrix
product per tile) emits only the top k of each query in the tile.  A
partial top-k (``WindowGroupLimit``) then merges the tiles.  A group that
holds a third of all vectors becomes many independent tiles instead of
one task.

Approximate global search divides the vectors among trained centres and
compares a query only with the lists of the nearest ones, with the same
kernel.  Similarities are always exact cosines; only recall is approximate.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stridekit.operators.ranking import top_k_per_group
from stridekit.session import new_work_path
from stridekit.sources.files import read_parquet, write_parquet

PAIR_FIELDS = "query_id bigint, activity_id bigint, similarity double"


def fresh(df: DataFrame) -> DataFrame:
    """The same rows with new column identities, so two views of one table can be joined."""
    return df.select(*[F.col(c).alias(c) for c in df.columns])


def valid_vectors(df: DataFrame, vec: str) -> DataFrame:
    """Rows with a non-empty, non-zero vector, with its dimension as ``_dim``."""
    sq = F.aggregate(F.col(vec), F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double"))
    return df.filter(F.col(vec).isNotNull() & (F.size(vec) > 0)).filter(sq > 0) \
        .withColumn("_dim", F.size(vec))


SMALL_TILE = 4096        # tiles with at most this many pairs are scored together, not one by one
PAIR_CHUNK = 65_536      # pairs gathered per vectorised pass
ROUNDING = 1e-9          # a matrix product and a cosine taken pair by pair differ by far less
MOST_LISTS = 64          # a query is copied to each list that it searches, and smaller lists mean more of them
SAMPLE_PER_LIST = 16
SAMPLE_QUERIES = 256
CALL_ROWS = 256          # texts given to a model at once


def _unit_rows(vecs) -> np.ndarray:
    m = np.stack(vecs).astype(np.float64)
    return m / np.linalg.norm(m, axis=1, keepdims=True)


def _pair_cosines(qm: np.ndarray, cm: np.ndarray, qi: np.ndarray, ci: np.ndarray) -> np.ndarray:
    """Cosines of the given pairs of unit rows; a pair's value does not depend on the pairs beside it."""
    sims = np.empty(qi.size)
    for lo in range(0, qi.size, PAIR_CHUNK):
        part = slice(lo, lo + PAIR_CHUNK)
        sims[part] = np.einsum("ij,ij->i", qm[qi[part]], cm[ci[part]])
    return sims


def _keep_top(qrow: np.ndarray, cid: np.ndarray, sim: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k best pairs of each query row: highest similarity, ties to the smaller id."""
    order = np.lexsort((cid, -sim, qrow))
    q_sorted = qrow[order]
    first = np.searchsorted(q_sorted, q_sorted, side="left")
    return order[(np.arange(order.size) - first) < k]


def _tile_kernel(group: list[str], k: int, threshold: float, small_tile: int = SMALL_TILE):
    """Pandas function over one slot: the top k pairs per query of every tile in it.

    Large tiles get one matrix product each, which picks the pairs to score.  Small tiles (most athletes) are scored together: their pairs are enumerated with
    index arithmetic and their dot products taken in vectorised chunks, so a
    slot of thousands of tiny tiles costs a few NumPy calls, not one each.
    """
    tile_cols = group + ["_dim", "_qb", "_cb"]
    out_cols = group + ["query_id", "activity_id", "similarity"]

    def empty() -> pd.DataFrame:
        return pd.DataFrame({c: pd.Series(dtype="float64" if c == "similarity" else "int64") for c in out_cols})

    def emit(tile_rows: pd.DataFrame, qids, cids, sims) -> pd.DataFrame:
        res = tile_rows[group].reset_index(drop=True)
        res["query_id"] = qids
        res["activity_id"] = cids
        res["similarity"] = sims
        return res

    def big_tile(q: pd.DataFrame, c: pd.DataFrame):
        qm, cm = _unit_rows(q["_vec"].to_numpy()), _unit_rows(c["_vec"].to_numpy())
        near = qm @ cm.T
        least = np.partition(near, -k, axis=1)[:, -k:].min(axis=1, keepdims=True) if k < len(c) else threshold
        rows, cols = np.nonzero(near > np.maximum(threshold, least) - ROUNDING)
        sims = _pair_cosines(qm, cm, rows, cols)
        hit = sims > threshold
        rows, cols, sims = rows[hit], cols[hit], sims[hit]
        if rows.size == 0:
            return None
        cids = c["_id"].to_numpy()
        keep = _keep_top(rows, cids[cols], sims, k)
        return emit(q.iloc[rows[keep]], q["_id"].to_numpy()[rows[keep]], cids[cols[keep]], sims[keep])

    def small_tiles(q: pd.DataFrame, c: pd.DataFrame, q_tile: np.ndarray, c_start: np.ndarray,
                    c_count: np.ndarray):
        per_q = c_count[q_tile]
        total = int(per_q.sum())
        if total == 0:
            return None
        qm = _unit_rows(q["_vec"].to_numpy())
        cm = _unit_rows(c["_vec"].to_numpy())
        qi = np.repeat(np.arange(len(q)), per_q)
        within = np.arange(total) - np.repeat(np.cumsum(per_q) - per_q, per_q)
        ci = np.repeat(c_start[q_tile], per_q) + within
        sims = _pair_cosines(qm, cm, qi, ci)
        hit = sims > threshold
        qi, ci, sims = qi[hit], ci[hit], sims[hit]
        if qi.size == 0:
            return None
        cids = c["_id"].to_numpy()
        keep = _keep_top(qi, cids[ci], sims, k)
        return emit(q.iloc[qi[keep]], q["_id"].to_numpy()[qi[keep]], cids[ci[keep]], sims[keep])

    def one_length(pdf: pd.DataFrame) -> list[pd.DataFrame]:
        """The tiles of one vector length in the slot."""
        pdf = pdf.assign(_tile=pdf.groupby(tile_cols, sort=False, dropna=False).ngroup())
        q = pdf[pdf["_role"] == 0].sort_values("_tile", kind="stable")
        c = pdf[pdf["_role"] == 1].sort_values("_tile", kind="stable")
        n_tiles = int(pdf["_tile"].max()) + 1 if len(pdf) else 0
        nq = np.bincount(q["_tile"].to_numpy(), minlength=n_tiles)
        nc = np.bincount(c["_tile"].to_numpy(), minlength=n_tiles)
        c_start = np.cumsum(nc) - nc
        small = nq * nc <= small_tile
        parts = []
        q_small = q[small[q["_tile"].to_numpy()]]
        if len(q_small):
            r = small_tiles(q_small, c, q_small["_tile"].to_numpy(), c_start, nc)
            if r is not None:
                parts.append(r)
        for t in np.nonzero(~small & (nq > 0) & (nc > 0))[0]:
            r = big_tile(q[q["_tile"] == t], c.iloc[c_start[t]:c_start[t] + nc[t]])
            if r is not None:
                parts.append(r)
        return parts

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        parts = [p for _, sub in pdf.groupby("_dim", sort=False) for p in one_length(sub)]
        if not parts:
            return empty()
        return pd.concat(parts, ignore_index=True)[out_cols]
    return run


def top_similar(queries: DataFrame, candidates: DataFrame, group: list[str], k: int, threshold: float,
                block: int = 2048, rows_per_slot: int = 20_000, small_tile: int = SMALL_TILE) -> DataFrame:
    """Per query, the k candidates of the same group with the highest cosine strictly above ``threshold``.

    ``queries`` has (group..., query_id, qvec); ``candidates`` has
    (group..., activity_id, cvec).  Vectors of different lengths, zero or
    NULL vectors never match.  Ties go to the smaller activity id.
    Returns (group..., query_id, activity_id, similarity, rank).

    The queries and the candidates of a group are each cut into hashed blocks
    of about ``block`` vectors, so a vector is copied only once for every
    block on the other side.  Every query block meets every candidate block of its group in a
    tile.  Tiles are hashed into slots of about ``rows_per_slot`` rows, and
    one pandas call handles a slot, so small groups do not cost a Python
    call each and a big group spreads over many slots.
    """
    q = valid_vectors(fresh(queries), "qvec")
    c = valid_vectors(fresh(candidates), "cvec")
    keys = group + ["_dim"]
    sizes = (q.groupBy(*keys).agg(F.count(F.lit(1)).alias("_nq"))
             .join(c.groupBy(*keys).agg(F.count(F.lit(1)).alias("_nc")), keys, "inner")
             .withColumns({n: F.ceil(F.col(of) / F.lit(block)).cast("int") for n, of in (("_nqb", "_nq"), ("_ncb", "_nc"))}))
    replicated = sizes.agg(F.sum(F.col("_ncb") * F.col("_nq") + F.col("_nqb") * F.col("_nc"))).first()[0] or 0
    default = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots = max(default, int(replicated // rows_per_slot) + 1)
    sizes = sizes.select(*keys, "_nqb", "_ncb")

    def every_block(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    qb = (q.join(sizes, keys).withColumn("_qb", F.pmod(F.xxhash64("query_id"), F.col("_nqb")).cast("int"))
          .withColumn("_cb", every_block("_ncb"))
          .select(*keys, "_qb", "_cb", F.lit(0).alias("_role"), F.col("query_id").alias("_id"),
                  F.col("qvec").alias("_vec")))
    cb = (c.join(sizes, keys).withColumn("_cb", F.pmod(F.xxhash64("activity_id"), F.col("_ncb")).cast("int"))
          .withColumn("_qb", every_block("_nqb"))
          .select(*keys, "_qb", "_cb", F.lit(1).alias("_role"), F.col("activity_id").alias("_id"),
                  F.col("cvec").alias("_vec")))
    tile = keys + ["_qb", "_cb"]
    both = qb.unionByName(cb).withColumn("_slot", F.pmod(F.xxhash64(*tile), F.lit(slots)))
    schema_fields = [f for f in q.schema.fields if f.name in group]
    out_schema = StructType(schema_fields + StructType.fromDDL(PAIR_FIELDS).fields)
    pairs = both.groupBy("_slot").applyInPandas(_tile_kernel(group, k, threshold, small_tile), out_schema)
    return top_k_per_group(pairs, ["query_id"] + group,
                           [F.col("similarity").desc(), F.col("activity_id").asc()], k)


def _by_length(vectors: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and unit rows of the vectors of each length."""
    lengths = vectors.map(len).to_numpy()
    for n in np.unique(lengths):
        at = np.flatnonzero(lengths == n)
        yield at, _unit_rows(vectors.iloc[at])


def train_centroids(sample: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """Unit centres of ``lists`` groups of the unit rows in ``sample``, by k-means on the sphere."""
    centres = sample[:lists].copy()
    for _ in range(rounds):
        nearest = np.argmax(sample @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 0, sums / np.where(size > 0, size, 1), centres)
    return centres


def _hashed_sample(df: DataFrame, key: str, vec: str, n: int) -> dict[int, np.ndarray]:
    """Unit rows of the ``n`` vectors of each length that come first by a hash of their key."""
    rows = top_k_per_group(df, ["_dim"], [F.xxhash64(key), F.col(key)], n).select("_dim", vec).toPandas()
    found = {int(dim): _unit_rows(part[vec]) for dim, part in rows.groupby("_dim")}
    return {dim: m[np.isfinite(m).all(axis=1)] for dim, m in found.items()}


def nearest_lists(vec: str, centres: Broadcast, probes: int) -> Column:
    """The ``probes`` lists whose centres are nearest to a vector, nearest first."""
    def find(vectors: pd.Series) -> pd.Series:
        out = np.empty(len(vectors), object)
        for at, units in _by_length(vectors):
            known = centres.value.get(units.shape[1])
            near = np.argsort(-(units @ known.T), axis=1)[:, :probes] if known is not None else np.empty((len(at), 0))
            out[at] = list(near.astype(np.int32))
        return pd.Series(out)

    find.__annotations__ = {"vectors": pd.Series, "return": pd.Series}
    return F.pandas_udf(find, "array<int>")(vec)


def needed_probes(queries: dict[int, np.ndarray], candidates: DataFrame, centres: Broadcast, k: int, threshold: float,
                  recall: float) -> int:
    """How many lists a query must search for ``recall`` of the exact answer, judged by a sample of queries.

    The sample is compared with all ``candidates`` (activity_id, cvec, _list)
    in one pass.
    """
    ranks = {dim: np.argsort(np.argsort(-(q @ centres.value[dim].T), axis=1), axis=1) + 1
             for dim, q in queries.items() if dim in centres.value}

    def compare(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at, units in _by_length(batch["cvec"]):
                dim = units.shape[1]
                if dim in ranks:
                    sims = queries[dim] @ units.T
                    q, c = np.nonzero(sims > threshold)
                    rows = batch.iloc[at[c]]
                    yield pd.DataFrame({"dim": dim, "q": q, "activity_id": rows["activity_id"].to_numpy(),
                                        "similarity": sims[q, c], "list_rank": ranks[dim][q, rows["_list"].to_numpy()]})

    hits = candidates.select("activity_id", "cvec", "_list").mapInPandas(
        compare, "dim int, q int, activity_id bigint, similarity double, list_rank int")
    best = top_k_per_group(hits, ["dim", "q"], [F.desc("similarity"), F.col("activity_id")], k)
    counts = sorted(best.groupBy("list_rank").count().collect())
    total, found = sum(n for _, n in counts), 0
    for rank, n in counts:
        found += n
        if found >= recall * total:
            return rank
    return 1


def approx_top_similar(queries: DataFrame, candidates: DataFrame, k: int, threshold: float, recall: float = 0.98,
                       lists: int | None = None) -> DataFrame:
    """Near top-k by cosine over all candidates (any group), through an inverted file.

    Candidates are divided among lists by the nearest of as many centres as
    the square root of their number (or ``lists``), ``MOST_LISTS`` at most, and
    a query is compared with the lists nearest to it only.  Centres are trained on at most
    ``MOST_LISTS`` times ``SAMPLE_PER_LIST`` vectors.  How many lists are
    searched follows from the data: enough for ``recall`` of the exact answer
    of ``SAMPLE_QUERIES`` queries.  Similarities are exact.
    """
    spark = queries.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        return read_parquet(spark, write_parquet(df, new_work_path(spark, "search")))

    c = stored(valid_vectors(candidates, "cvec"))
    size = max((n for _, n in c.groupBy("_dim").count().collect()), default=0)
    lists = min(MOST_LISTS, lists or int(np.ceil(np.sqrt(size))))
    samples = _hashed_sample(c, "activity_id", "cvec", lists * SAMPLE_PER_LIST)
    centres = spark.sparkContext.broadcast({dim: train_centroids(m, lists) for dim, m in samples.items() if len(m)})
    c = stored(c.withColumn("_list", F.get(nearest_lists("cvec", centres, 1), F.lit(0))))
    q = valid_vectors(queries, "qvec")
    probes = needed_probes(_hashed_sample(q, "query_id", "qvec", SAMPLE_QUERIES), c, centres, k, threshold, recall)
    q = stored(q.withColumn("_lists", nearest_lists("qvec", centres, probes)))
    pairs = top_similar(q.select("query_id", "qvec", F.explode("_lists").alias("_list")),
                        c.select("activity_id", "cvec", "_list"), ["_list"], k, threshold)
    return top_k_per_group(pairs.drop("rank", "_list"), ["query_id"], [F.col("similarity").desc(), F.col("activity_id").asc()], k) \
        .drop("rank")


def cosine(a: Column, b: Column) -> Column:
    """Exact cosine of two float arrays in double; NULL for zero vectors or unequal lengths."""
    dot = F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0),
                      lambda acc, x: acc + x)
    na = F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    nb = F.sqrt(F.aggregate(b, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    return F.when((F.size(a) == F.size(b)) & (na > 0) & (nb > 0), dot / (na * nb))


def embed_texts(rows: DataFrame, embedder, text: str = "text", partitions: int | None = None) -> DataFrame:
    """Add ``embedding`` (array<float>) and ``error`` per row by calling ``embedder`` on Arrow batches.

    ``embedder`` maps a list of at most ``CALL_ROWS`` texts to a list of
    vectors, so a task holds few vectors at a time.  A failing call
    is retried row by row, so one bad text only fails its own row.  Rows are
    first spread round-robin over ``partitions`` tasks (default
    ``spark.sql.shuffle.partitions``), which bounds concurrent calls: a model
    call costs far more per row than the scan that produced the rows, and
    round-robin keeps repeated texts from piling into one task.
    """
    out = StructType(rows.schema.fields + StructType.fromDDL("embedding array<float>, error string").fields)
    spread = rows.repartition(partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def call(batches):
        for pdf in (b.iloc[i:i + CALL_ROWS] for b in batches for i in range(0, len(b), CALL_ROWS)):
            texts = pdf[text].fillna("").tolist()
            try:
                vecs, errs = [np.asarray(v, dtype=np.float32) for v in embedder(texts)], [None] * len(texts)
                if len(vecs) != len(texts):
                    raise ValueError("embedder returned a different number of vectors")
            except Exception:  # retry one text at a time so only failing rows fail
                vecs, errs = [], []
                for t in texts:
                    try:
                        vecs.append(np.asarray(embedder([t])[0], dtype=np.float32))
                        errs.append(None)
                    except Exception as exc:  # the row fails, the rest go on
                        vecs.append(None)
                        errs.append(f"{type(exc).__name__}: {exc}")
            res = pdf.copy()
            res["embedding"] = pd.Series(vecs, dtype="object", index=res.index)
            res["error"] = pd.Series(errs, dtype="object", index=res.index)
            yield res
    return spread.mapInPandas(call, out)


def embed_activities(activities: DataFrame, embeddings: DataFrame, embedder, mode: str = "missing",
                     ids=None, as_of=None) -> tuple[DataFrame, DataFrame]:
    """(next embeddings table, failed rows) after embedding all, chosen or not-yet-embedded activities.

    The embedded text is the labelled activity text; successful rows are
    upserted by activity id with the text as ``summary``.
    """
    from stridekit.operators.merge import upsert
    from stridekit.operators.text import embedding_text_expr

    if mode == "missing":
        todo = activities.join(embeddings.select(F.col("activity_id").alias("id")), "id", "left_anti")
    elif mode == "chosen":
        todo = activities.filter(F.col("id").isin(list(ids or [])))
    elif mode == "all":
        todo = activities
    else:
        raise ValueError(f"unknown mode {mode!r}")
    texts = todo.select(F.col("id").alias("activity_id"), embedding_text_expr().alias("text"))
    # Stored before its rows are used, so that each text goes to the model once.
    spark = activities.sparkSession
    done = read_parquet(spark, write_parquet(embed_texts(texts, embedder), new_work_path(spark, "embedded_texts")))
    ok = done.filter(F.col("error").isNull()).select("activity_id", F.col("text").alias("summary"), "embedding")
    failed = done.filter(F.col("error").isNotNull()).select("activity_id", "error")
    return upsert(embeddings, ok, ["activity_id"], as_of), failed


def relevant_activities(questions: DataFrame, embeddings: DataFrame, activities: DataFrame, k: int = 5,
                        temporal_k: int = 10, temporal_threshold: float = 0.5,
                        threshold: float = 0.6) -> DataFrame:
    """Per question, the relevant activities of its athlete.

    ``questions`` has (id, athlete_id, temporal, qvec).  A temporal question
    takes the newest k of its ``temporal_k`` most similar activities above
    ``temporal_threshold``; any other question takes its k most similar
    above ``threshold``.  Both come from one similarity search at the
    looser setting.  Returns (question_id, rank, similarity) plus the
    activity row.
    """
    owned = embeddings.join(activities.select(F.col("id").alias("activity_id"), "athlete_id"), "activity_id")
    cands = owned.select("athlete_id", "activity_id", F.col("embedding").alias("cvec"))
    qs = questions.select("athlete_id", F.col("id").alias("query_id"), "qvec")
    hits = top_similar(qs, cands, ["athlete_id"], max(k, temporal_k), min(threshold, temporal_threshold))
    flags = questions.select(F.col("id").alias("query_id"), "temporal")
    acts = fresh(activities)
    j = hits.drop("rank").join(flags, "query_id").join(acts.drop("athlete_id").withColumnRenamed("id", "activity_id"),
                                                       "activity_id")
    temporal = top_k_per_group(
        j.filter(F.col("temporal") & (F.col("similarity") > temporal_threshold)),
        ["query_id"], [F.col("activity_date").desc(), F.col("activity_id").desc()], k)
    plain = top_k_per_group(
        j.filter(~F.col("temporal") & (F.col("similarity") > threshold)),
        ["query_id"], [F.col("similarity").desc(), F.col("activity_id").asc()], k)
    return temporal.unionByName(plain).withColumnRenamed("query_id", "question_id") \
        .withColumnRenamed("activity_id", "id")
