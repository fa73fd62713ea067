"""Near-duplicate texts by an inverted join on signature coordinates.

1. Each text becomes a set of word pairs and a signature of minimum hashes.
   Texts with the same set are one class from here on.
2. A class is posted under its coordinate-value pairs.  Two classes that
   agree in at least ``MATCHES`` of ``COORDINATES`` values must share one of
   the ``PREFIX`` rarest values of each, so only those are posted; the
   frequent values, with their long lists, are skipped.  How rare a value is
   comes from a count sketch that grows with the input, up to 32 MB.  Any
   order would do for the result; a good one keeps the lists short.
3. All classes of a list are compared with each other.  Those that agree in
   enough coordinates form families, far wider than the links.
4. Within a family the links are confirmed on the full sets.  Families are
   cut into blocks of bounded size that share some pilot texts.  What the
   blocks leave apart is compared with all blocks, so no link is lost.

Of the pairs within a list or family, only as many are written out as
connect its groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridekit.llm.blocks import slices, sorted_groups, visits
from stridekit.llm.components import connected_components
from stridekit.llm.staging import stage
from stridekit.llm.text_blocks import hash_spans, mix
from stridekit.llm.vector_dedup import connecting_links

COORDINATES = 32
MATCHES = 13
PREFIX = COORDINATES - MATCHES + 1
SKETCH_BITS = 18, 22  # at least and at most
LIST_ROWS = 2048
BLOCK_CHARS = 1 << 20
FAMILY_BLOCK_CHARS = 1 << 22
PILOTS = 8
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
SEEDS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: list[str], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of each text, sorted, one text after the other, and where each text begins.

    Words are what stands between ASCII white space, A-Z taken as lower case.
    A text of fewer words than ``words`` has one shingle, a text without any has none.
    """
    raw = [t.encode() for t in texts]
    data = b" ".join(raw).lower() + b" "
    codes = np.frombuffer(data, np.uint8)
    white = WHITE[codes]
    inside = np.concatenate([[False], ~white])
    starts, ends = np.flatnonzero(~inside[:-1] & inside[1:]), np.flatnonzero(inside[:-1] & ~inside[1:])
    first = np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in raw]))
    hashes = hash_spans(codes, starts, ends)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    count = np.diff(first)
    together = hashes.copy()
    for k in range(1, words):
        later = np.concatenate([hashes[k:], np.zeros(min(k, len(hashes)), np.uint64)])
        same = np.arange(len(hashes)) + k < first[1:][owner]
        together = np.where(same, mix(together * np.uint64(3) + later), together)
    place = np.arange(len(hashes)) - first[:-1][owner]
    keep = place <= np.maximum(count[owner] - words, 0)
    owner, together = owner[keep], together[keep]
    order = np.lexsort((together, owner))
    owner, together = owner[order], together[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (together[1:] != together[:-1])
    return together[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def signature(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Minimum of each hash function over each set, as 32-bit values; all sets must have members."""
    out = np.empty((len(starts) - 1, COORDINATES), np.uint32)
    for k, seed in enumerate(SEEDS):
        values = shingles * seed
        values ^= values >> np.uint64(32)
        out[:, k] = np.minimum.reduceat(((values * seed) >> np.uint64(32)).astype(np.uint32), starts[:-1])
    return out


def _in_blocks(texts: list[str], most: int) -> Iterator[slice]:
    begin = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= most or i + 1 == len(texts):
            yield slice(begin, i + 1)
            begin, size = i + 1, 0


def text_sets(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, two hashes of the whole set and the signature (null for an empty set)."""
    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            for part in _in_blocks(texts, BLOCK_CHARS):
                shingles, starts = shingle_sets(texts[part], words)
                sizes = np.diff(starts)
                full = sizes > 0
                marks = np.concatenate([starts[:-1][full], [len(shingles)]])
                sums, signs = np.zeros((2, len(sizes)), np.uint64), [None] * len(sizes)
                if full.any():
                    sums[0, full] = np.add.reduceat(mix(shingles), marks[:-1])
                    sums[1, full] = np.add.reduceat(mix(shingles ^ SEEDS[0]), marks[:-1])
                    for i, s in zip(np.flatnonzero(full), signature(shingles, marks)):
                        signs[i] = s.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[part.start:part.stop], pa.array(sizes), pa.array(sums[0].view(np.int64)),
                     pa.array(sums[1].view(np.int64)), pa.array(signs, pa.binary())],
                    ["doc_id", "n_shingles", "set_a", "set_b", "signature"])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(measure, "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, signature binary")


def _coordinate_keys(signatures: list[bytes]) -> np.ndarray:
    values = np.frombuffer(b"".join(signatures), np.uint32).reshape(-1, COORDINATES).astype(np.uint64)
    return mix(values + (np.arange(COORDINATES, dtype=np.uint64) << np.uint64(32)))


def sketch_slots(keys: np.ndarray, counters: int) -> np.ndarray:
    """Counter of each key; ``counters`` is a power of two."""
    return (keys >> np.uint64(65 - counters.bit_length())).astype(np.int64)


def value_counts(classes: DataFrame) -> np.ndarray:
    """Count sketch of all coordinate-value pairs, with about four counters for each class."""
    least, most = SKETCH_BITS
    counters = 1 << min(most, max(least, (4 * classes.count()).bit_length()))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(counters, np.int64)
        for batch in batches:
            keys = _coordinate_keys(batch.column("signature").to_pylist())
            total += np.bincount(sketch_slots(keys, counters).ravel(), minlength=counters)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])

    rows = classes.select("signature").mapInArrow(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n"))
    out = np.zeros(counters, np.int64)
    found = rows.toArrow()
    out[found["slot"].to_numpy()] = found["n"].to_numpy()
    return out


def postings(classes: DataFrame, counts: np.ndarray) -> DataFrame:
    """The rarest values of each class (rep, signature): key, rep and one byte of each coordinate."""
    sketch = classes.sparkSession.sparkContext.broadcast(counts)

    def post(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                signatures = part.column("signature").to_pylist()
                keys = _coordinate_keys(signatures)
                often = sketch.value[sketch_slots(keys, len(sketch.value))]
                rarest = np.lexsort((keys, often), axis=1)[:, :PREFIX]
                short = np.ascontiguousarray(np.frombuffer(b"".join(signatures), np.uint8).reshape(-1, COORDINATES, 4)[:, :, 0])
                rows = np.repeat(np.arange(len(keys)), PREFIX)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.take_along_axis(keys, rarest, 1).ravel().view(np.int64)),
                     part.column("rep").take(pa.array(rows)),
                     pa.array([s.tobytes() for s in short], pa.binary()).take(pa.array(rows))], ["key", "rep", "short"])

    return classes.select("rep", "signature").mapInArrow(post, "key bigint, rep bigint, short binary")


def agreeing(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Table of which rows of ``one`` and ``two`` have the same byte in ``MATCHES`` coordinates or more."""
    step = 1 + (1 << 19) // len(two)
    return np.concatenate([(one[i:i + step, None] == two).sum(axis=2, dtype=np.uint8) >= MATCHES
                           for i in range(0, len(one), step)])


def _coordinates(short: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(short), np.uint8).reshape(-1, COORDINATES)


def _links_in_list(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect all agreeing classes of each block of a list."""
    for tile in sorted_groups(batches, "tile"):
        short, reps = _coordinates(tile.column("short").to_pylist()), tile.column("rep").to_numpy()
        near = agreeing(short, short)
        if near.sum() > len(near):
            links = reps[connecting_links(near)]
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])


def _links_across_blocks(met: pd.DataFrame) -> pd.DataFrame:
    """Links between the groups of visiting classes and the other groups that agree with them in a block."""
    guests, hosts = met[met.visits], met[~met.visits]
    near = agreeing(_coordinates(guests.short.tolist()), _coordinates(hosts.short.tolist()))
    a, b = (near & (guests.label.to_numpy()[:, None] != hosts.label.to_numpy())).nonzero()
    return pd.DataFrame({"a": guests.label.to_numpy()[a], "b": hosts.label.to_numpy()[b]}).drop_duplicates()


def families(classes: DataFrame) -> DataFrame:
    """Groups (id, component) of classes connected by agreement in ``MATCHES`` coordinates.

    All classes of a list are compared with each other.  A list of more than
    ``LIST_ROWS`` is cut into blocks.  Classes that the blocks have linked are
    one group from then on, and whatever is outside the list's largest group
    meets all of its blocks.
    """
    posted = stage(postings(classes, value_counts(classes)), "postings")
    long = stage(posted.groupBy("key").count().filter(F.col("count") > LIST_ROWS)
                 .select("key", F.ceil(F.col("count") / LIST_ROWS).alias("blocks")), "long-lists")
    block = F.pmod(F.xxhash64("key", "rep"), F.coalesce("blocks", F.lit(1).cast("bigint")))
    dealt = posted.join(long, "key", "left").select(F.xxhash64("key", block).alias("tile"), "rep", "short")
    links = stage(dealt.repartition("tile").sortWithinPartitions("tile").mapInArrow(_links_in_list, "a bigint, b bigint")
                  .distinct(), "agreeing")
    found = connected_components(links)
    if not long.limit(1).count():
        return found
    rows = stage(posted.join(long, "key").withColumn("block", block)
                 .join(found.withColumnRenamed("component", "label"), F.col("rep") == F.col("id"), "left")
                 .select("key", "short", "block", "blocks", F.coalesce("label", "rep").alias("label")), "long-list-members")
    main = (rows.groupBy("key", "label").count().groupBy("key")
            .agg(F.max(F.struct("count", "label")).alias("main")).select("key", F.col("main.label").alias("main")))
    met = visits(rows.join(main, "key").withColumn("visits", F.col("label") != F.col("main")).drop("main"), "key")
    more = met.groupBy("key", "at", "party").applyInPandas(_links_across_blocks, "a bigint, b bigint")
    return connected_components(links.union(more))


class SetIndex:
    """Shingle sets of a block of texts; finds the sets similar to one of them by exact comparison."""

    def __init__(self, texts: list[str], words: int, percent: int):
        shingles, self.starts = shingle_sets(texts, words)
        self.sizes, self.percent = np.diff(self.starts), percent
        values, self.codes = np.unique(shingles, return_inverse=True)
        self.marked = np.zeros(len(values), np.int32)

    def similar(self, seed: int, targets: np.ndarray) -> np.ndarray:
        """Those of ``targets`` whose shared part of the union reaches the percentage."""
        size, sizes = self.sizes[seed], self.sizes[targets]
        targets = targets[(sizes > 0) & (100 * sizes >= self.percent * size) & (100 * size >= self.percent * sizes)]
        if not len(targets) or not size:
            return targets[:0]
        own = self.codes[self.starts[seed]:self.starts[seed + 1]]
        spans = self.sizes[targets]
        before = np.cumsum(spans) - spans
        self.marked[own] = 1
        common = np.add.reduceat(
            self.marked[self.codes[np.repeat(self.starts[targets] - before, spans) + np.arange(spans.sum())]], before)
        self.marked[own] = 0
        return targets[100 * common >= self.percent * (size + spans - common)]


def _links_in_block(words: int, percent: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Links that connect all similar texts of a block, found from seed to seed.

    A text that has been reached is no longer a target, so a group of close
    copies takes about one pass over the block.
    """
    def link(block: pd.DataFrame) -> pd.DataFrame:
        ids, sets = block.id.to_numpy(), SetIndex(block.text.tolist(), words, percent)
        found, waiting, queue = [], np.arange(len(ids)), []
        while len(waiting):
            if not queue:
                queue, waiting = [waiting[0]], waiting[1:]
            seed = queue.pop()
            near = sets.similar(seed, waiting)
            found += [(ids[seed], ids[x]) for x in near]
            queue += near.tolist()
            waiting = np.setdiff1d(waiting, near, assume_unique=True)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return link


def _links_of_visitors(words: int, percent: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Links from the visiting texts to the residents of a block that are in other components."""
    def link(block: pd.DataFrame) -> pd.DataFrame:
        ids, labels, guests = block.id.to_numpy(), block.label.to_numpy(), block.visits.to_numpy()
        sets, residents, found = SetIndex(block.text.tolist(), words, percent), np.flatnonzero(~guests), []
        for seed in np.flatnonzero(guests):
            near = sets.similar(seed, residents[labels[residents] != labels[seed]])
            _, first = np.unique(labels[near], return_index=True)
            found += [(ids[seed], ids[x]) for x in near[first]]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return link


def confirmed_components(docs: DataFrame, grouped: DataFrame, words: int, percent: int) -> DataFrame:
    """Components (id, component) of the links inside families, all confirmed on whole texts."""
    # Always a merge join: its shuffle follows the input, where a broadcast of the ids would stop at some size.
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(
        grouped.withColumnRenamed("component", "family").hint("merge"), "id")
    texts = stage(texts, "family-texts")
    cuts = (texts.groupBy("family").agg(F.ceil(F.sum(F.length("text")) / FAMILY_BLOCK_CHARS).alias("blocks"))
            .withColumn("blocks", F.greatest("blocks", F.lit(1))))
    dealt = texts.join(cuts, "family").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    order = Window.partitionBy("family").orderBy(F.xxhash64("id", F.lit(1)), "id")
    pilots = (dealt.filter("blocks > 1").withColumn("n", F.row_number().over(order)).filter(F.col("n") <= PILOTS)
              .withColumn("at", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
              .filter("at != block").select("family", "at", "id", "text"))
    blocks = dealt.select("family", F.col("block").alias("at"), "id", "text").union(pilots)
    links = stage(blocks.groupBy("family", "at").applyInPandas(_links_in_block(words, percent), "a bigint, b bigint"),
                  "near-links")
    found = connected_components(links)
    large = dealt.filter("blocks > 1").join(found.withColumnRenamed("component", "label"), "id", "left").withColumn(
        "label", F.coalesce("label", "id"))
    large = stage(large, "large-families")
    if not large.limit(1).count():
        return found
    main = (large.groupBy("family", "label").count().groupBy("family")
            .agg(F.max(F.struct("count", "label")).alias("main")).select("family", F.col("main.label").alias("main")))
    rows = large.join(main, "family").withColumn("visits", F.col("label") != F.col("main")).drop("main")
    more = visits(rows, "family").groupBy("family", "at", "party").applyInPandas(
        _links_of_visitors(words, percent), "a bigint, b bigint")
    return connected_components(links.union(more))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near-duplicates among the rows of ``docs`` (doc_id, text).

    Two texts are linked when their sets of ``words``-word shingles share at
    least ``percent`` percent of their union.  Returns doc_id, n_shingles,
    component_id (the smallest id reachable over links) and kept (true for
    that one).  Null texts, and texts without words, have an empty set and
    link with nothing.  Repeated rows come back each.  A row without an id
    stays alone, with a null component.  Other columns are ignored.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sets = stage(text_sets(docs, words), "text-sets")
    same = ["n_shingles", "set_a", "set_b"]
    linkable = sets.filter("n_shingles > 0 and doc_id is not null")
    classes = stage(linkable.groupBy(*same).agg(F.min(F.struct("doc_id", "signature")).alias("first"))
                    .select(*same, F.col("first.doc_id").alias("rep"), F.col("first.signature").alias("signature")),
                    "set-classes")
    components = confirmed_components(docs, families(classes), words, percent)
    found = classes.select(*same, "rep").join(components, F.col("rep") == F.col("id"), "left").select(
        *same, F.coalesce("component", "rep").alias("component"))
    return (sets.select("doc_id", *same).join(found, same, "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNull() | (F.col("n_shingles") == 0), F.col("doc_id"))
                        .otherwise(F.col("component")))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def keep_one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that stay when each group of near-duplicates keeps one, with all their columns."""
    kept = near_duplicates(docs, words, percent).filter("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs["doc_id"].alias("row_id"))
    return rows.join(kept, F.col("row_id").eqNullSafe(F.col("kept_id")), "left_semi").select("row.*")
