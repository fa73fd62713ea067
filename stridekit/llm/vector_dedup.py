"""Near-duplicate embeddings by cross-polytope hashing.

A vector is turned by fast pseudo-random rotations (sign flips and Hadamard
transforms) and hashed to the axis it is then closest to.  ``HASHES`` axes
together name a bucket, and each of ``TABLES`` tables posts a vector to its
``PROBES`` likeliest buckets.  Vectors that meet in a bucket are compared in
double precision with one matrix product; only links that hold are written,
and of those only as many as connect the bucket's groups.

The number of links of each vector is counted within its component.  All
members within half the link angle of the component's first vector are
linked to each other, which needs no comparison; only the others are
compared with every member.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridekit.llm.blocks import sorted_groups, visits
from stridekit.llm.components import connected_components
from stridekit.llm.staging import stage

TABLES = 5
HASHES = 2
PROBES = 4
ROUNDS = 3
BLOCK_ROWS = 2048
PILOTS = 8


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    n, width = rows.shape
    step = 1
    while step < width:
        pairs = rows.reshape(n, width // (2 * step), 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        step *= 2
    return rows / np.sqrt(width)


def nearest_axes(unit: np.ndarray, seed: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` signed axes closest to each turned vector, and what each lies behind the first."""
    width = 1 << max(1, (unit.shape[1] - 1).bit_length())
    turned = np.zeros((len(unit), width))
    turned[:, :unit.shape[1]] = unit
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (ROUNDS, width))
    for flip in signs:
        turned = hadamard(turned * flip)
    both = np.concatenate([turned, -turned], axis=1)
    axes = np.argpartition(-both, most - 1, axis=1)[:, :most]
    values = np.take_along_axis(both, axes, 1)
    order = np.argsort(-values, axis=1, kind="stable")
    values = np.take_along_axis(values, order, 1)
    return np.take_along_axis(axes, order, 1), values[:, :1] - values


def buckets(unit: np.ndarray, table: int, hashes: int, probes: int) -> np.ndarray:
    """The ``probes`` likeliest buckets of each vector in one table."""
    codes, behind = np.zeros((len(unit), 1), np.int64), np.zeros((len(unit), 1))
    for k in range(hashes):
        axes, gaps = nearest_axes(unit, 1000 * table + k, min(probes, 2 * unit.shape[1]))
        codes = (codes[:, :, None] * 131_072 + axes[:, None, :]).reshape(len(unit), -1)
        behind = (behind[:, :, None] + gaps[:, None, :] ** 2).reshape(len(unit), -1)
        best = np.argsort(behind, axis=1, kind="stable")[:, :probes]
        codes, behind = np.take_along_axis(codes, best, 1), np.take_along_axis(behind, best, 1)
    return codes


def unit_rows(vectors: list[bytes], dtype: str) -> np.ndarray:
    """Packed vectors as rows of length one, in double precision."""
    rows = np.frombuffer(b"".join(vectors), dtype).reshape(len(vectors), -1).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def by_width(vectors: list[bytes]) -> Iterator[np.ndarray]:
    """Places of the vectors of each width."""
    sizes = np.array([len(v) for v in vectors])
    for size in np.unique(sizes):
        yield np.flatnonzero(sizes == size)


def packed_vectors(embeddings: DataFrame, dtype: str) -> DataFrame:
    """vec_id and the vector's bytes; null for a vector that is null, zero, or not finite throughout."""
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for vector in batch.column("embedding"):
                values = None
                if vector.is_valid and len(vector.values) and not vector.values.null_count:
                    values = vector.values.to_numpy().astype(dtype)
                    norm = np.linalg.norm(values.astype(np.float64))
                    values = values.tobytes() if np.isfinite(norm) and norm > 0 else None
                out.append(values)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(out, pa.binary())], ["vec_id", "vector"])

    return embeddings.select("vec_id", "embedding").mapInArrow(pack, "vec_id bigint, vector binary")


def bucket_posts(classes: DataFrame, dtype: str) -> DataFrame:
    """Each class (rep, vector) under the buckets of all tables."""
    def post(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector").to_pylist()
            for rows in by_width(vectors):
                for part in np.array_split(rows, len(rows) // 4096 + 1):
                    unit = unit_rows([vectors[i] for i in part], dtype)
                    for table in range(TABLES):
                        codes = buckets(unit, table, HASHES, PROBES) * 64 + table
                        which = pa.array(np.repeat(part, codes.shape[1]))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(codes.ravel()), batch.column("rep").take(which), batch.column("vector").take(which)],
                            ["bucket", "rep", "vector"])

    return classes.select("rep", "vector").mapInArrow(post, "bucket bigint, rep bigint, vector binary")


def connecting_links(linked: np.ndarray) -> np.ndarray:
    """Rows (a, b) of links that connect whatever the symmetric table ``linked`` connects; at most a few per member."""
    labels, links = np.arange(len(linked)), []
    while True:
        seen = np.where(linked, labels, len(linked))
        near = seen.argmin(axis=1)
        lower = np.flatnonzero(seen[np.arange(len(linked)), near] < labels)
        if not len(lower):
            return np.concatenate(links) if links else np.zeros((0, 2), np.int64)
        links.append(np.stack([lower, near[lower]], axis=1))
        labels = np.minimum(labels, labels[near])


def _linked(one: np.ndarray, two: np.ndarray, cosine: float) -> np.ndarray:
    return one @ two.T >= cosine


def found_links(classes: DataFrame, dtype: str, cosine: float) -> DataFrame:
    """Links (a, b) that hold and connect the classes which meet in a bucket.

    A bucket of more than ``BLOCK_ROWS`` is cut into blocks that share a few
    pilots, so a large group of close vectors is connected after one pass over
    it.  Only what stays apart from the bucket's largest group visits all
    blocks.
    """
    posts = bucket_posts(classes, dtype).select(F.xxhash64("bucket", F.octet_length("vector")).alias("key"), "rep", "vector")
    posts = stage(posts, "bucket-posts")
    large = stage(posts.groupBy("key").count().filter(F.col("count") > BLOCK_ROWS)
                  .select("key", F.ceil(F.col("count") / BLOCK_ROWS).alias("blocks")), "large-buckets")
    dealt = posts.join(large, "key", "left").withColumn("block", F.pmod(F.xxhash64("rep"), F.coalesce("blocks", F.lit(1).cast("bigint"))))
    order = Window.partitionBy("key").orderBy(F.xxhash64("rep", F.lit(1)), "rep")
    pilots = (dealt.filter("blocks is not null").withColumn("n", F.row_number().over(order)).filter(F.col("n") <= PILOTS)
              .withColumn("at", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))).filter("at != block"))
    tiles = dealt.select("key", F.col("block").alias("at"), "rep", "vector").union(pilots.select("key", "at", "rep", "vector"))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in sorted_groups(batches, "tile"):
            vectors, reps = tile.column("vector").to_pylist(), tile.column("rep").to_numpy()
            for rows in by_width(vectors):
                unit = unit_rows([vectors[i] for i in rows], dtype)
                linked = _linked(unit, unit, cosine)
                some = np.flatnonzero(linked.sum(axis=1) > 1)
                if len(some):
                    links = reps[rows[some[connecting_links(linked[np.ix_(some, some)])]]]
                    yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

    def across(met: pd.DataFrame) -> pd.DataFrame:
        """Links between the groups of visitors and the other groups of a block."""
        out = []
        for _, same in met.groupby(met.vector.map(len)):
            guests, hosts = same[same.visits], same[~same.visits]
            if len(guests) and len(hosts):
                one, two = guests.label.to_numpy(), hosts.label.to_numpy()
                linked = _linked(unit_rows(guests.vector.tolist(), dtype), unit_rows(hosts.vector.tolist(), dtype), cosine)
                a, b = (linked & (one[:, None] != two)).nonzero()
                out.append(pd.DataFrame({"a": one[a], "b": two[b]}).drop_duplicates())
        return pd.concat(out) if out else pd.DataFrame({"a": [], "b": []}, dtype="int64")

    links = (tiles.select(F.xxhash64("key", "at").alias("tile"), "rep", "vector").repartition("tile").sortWithinPartitions("tile")
             .mapInArrow(compare, "a bigint, b bigint").distinct())
    if large.isEmpty():
        return links
    links = stage(links, "bucket-links")
    labels = connected_components(links).withColumnRenamed("component", "label")
    rows = stage(dealt.filter("blocks is not null").join(labels, F.col("rep") == F.col("id"), "left")
                 .select("key", "vector", "block", "blocks", F.coalesce("label", "rep").alias("label")), "large-bucket-members")
    main = (rows.groupBy("key", "label").count().groupBy("key")
            .agg(F.max(F.struct("count", "label")).alias("main")).select("key", F.col("main.label").alias("main")))
    met = visits(rows.join(main, "key").withColumn("visits", F.col("label") != F.col("main")).drop("main"), "key")
    return links.union(met.groupBy("key", "at", "party").applyInPandas(across, "a bigint, b bigint"))


def count_links(members: DataFrame, dtype: str, cosine: float) -> DataFrame:
    """Links of each class (id, n_links) within its component; ``members`` has id, component, vector and weight."""
    first = members.filter("id = component").select("component", F.col("vector").alias("first"))
    inner = float(np.cos(np.arccos(cosine) / 2)) + 1e-9

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors, firsts = (batch.column(c).to_pylist() for c in ("vector", "first"))
                outer = np.zeros(len(vectors), bool)
                for rows in by_width(vectors):
                    one, two = (unit_rows([side[i] for i in rows], dtype) for side in (vectors, firsts))
                    outer[rows] = (one * two).sum(axis=1) < inner
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:4], pa.array(outer)],
                    ["id", "component", "vector", "weight", "visits"])

    placed = stage(members.join(first, "component").select("id", "component", "vector", "weight", "first").mapInArrow(
        place, "id bigint, component bigint, vector binary, weight bigint, visits boolean"), "component-members")
    sizes = placed.groupBy("component").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"),
        F.coalesce(F.sum(F.when(~F.col("visits"), F.col("weight"))), F.lit(0)).alias("inner_weight"))
    known = placed.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))

    def count(group: pd.DataFrame) -> pd.DataFrame:
        guests, hosts = group[group.visits], group[~group.visits]
        if hosts.empty:
            return pd.DataFrame({"id": [], "n": []}, dtype="int64")
        linked = unit_rows(guests.vector.tolist(), dtype) @ unit_rows(hosts.vector.tolist(), dtype).T >= cosine
        linked &= guests.id.to_numpy()[:, None] != hosts.id.to_numpy()
        back = linked[:, ~hosts.outer.to_numpy()].T @ guests.weight.to_numpy()
        return pd.DataFrame({"id": np.concatenate([guests.id, hosts.id[~hosts.outer]]),
                             "n": np.concatenate([linked @ hosts.weight.to_numpy(), back])})

    met = visits(known.withColumn("outer", F.col("visits")).drop("inner_weight"), "component")
    outer = met.groupBy("component", "at", "party").applyInPandas(count, "id bigint, n bigint")
    inner_links = known.filter("not visits").select("id", (F.col("inner_weight") - F.col("weight")).alias("n"))
    return inner_links.union(outer).groupBy("id").agg(F.sum("n").alias("n_links"))


def near_duplicate_vectors(embeddings: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Groups of near-duplicates among the rows of ``embeddings`` (vec_id, embedding).

    Vectors are linked when their cosine is at least ``cosine``.  Returns
    vec_id, n_links (other vectors linked directly), component_id (smallest
    vec_id reachable over links) and kept (true for that one).  Vectors that
    are null, empty, zero, or hold nulls or values that are not finite link
    with nothing, as do rows without an id.  Vectors of different widths are
    never linked.  Equal vectors are searched once and counted each.  Other
    columns are ignored.
    """
    dtype = "f8" if "double" in embeddings.schema["embedding"].dataType.simpleString() else "f4"
    packed = stage(packed_vectors(embeddings, dtype), "packed-vectors")
    classes = stage(packed.filter("vector is not null and vec_id is not null").groupBy("vector").agg(
        F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("weight")), "vector-classes")
    components = stage(connected_components(found_links(classes, dtype, cosine)), "vector-components")
    members = components.join(classes, F.col("id") == F.col("rep")).select("id", "component", "vector", "weight")
    links = count_links(members, dtype, cosine)
    found = (classes.join(components, F.col("rep") == F.col("id"), "left").drop("id")
             .join(links, F.col("rep") == F.col("id"), "left")
             .select("vector", F.coalesce("component", "rep").alias("component"),
                     (F.coalesce("n_links", F.lit(0)) + F.col("weight") - 1).alias("n_links")))
    alone = F.col("vec_id").isNull() | F.col("vector").isNull()
    return (packed.join(found, "vector", "left")
            .withColumn("component_id", F.when(alone, F.col("vec_id")).otherwise(F.col("component")))
            .select("vec_id", F.when(alone, 0).otherwise(F.col("n_links")).cast("bigint").alias("n_links"), "component_id",
                    F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")))
