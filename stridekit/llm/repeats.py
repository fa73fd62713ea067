"""Removing long repeated passages with run-length compressed text indexes.

A string of ``LENGTH`` bytes that starts at two places is removed at both.

1. Each such string is assigned to an anchor: the gram of ``GRAM`` bytes
   with the smallest hash inside it.  Equal strings have equal anchors at equal
   offsets, so strings with different anchors never need to meet.  The
   strings that follow each other with the same anchor form a stretch.
2. Stretches whose anchor occurs once in the corpus are done.  Equal
   stretches are counted by hash; where there are two, all of it is repeated.
3. The other stretches are indexed in groups of whole anchors.  The index is
   a run-length compressed Burrows-Wheeler transform: at the ends of its runs
   it keeps the text position and the length matched by the neighbouring
   suffix.  Matching statistics of all other positions follow by streaming
   over the text, as the match shrinks by one from each position to the next.
4. An anchor with more stretches than one index should hold is halved
   instead: strings are told apart by their offset from the anchor, and a half
   is settled when what its strings share is unique, or when all of it is
   repeated.  After eight halvings each string stands alone.
5. Per document the marked stretches are joined and cut out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridekit.llm.blocks import slices, sorted_groups
from stridekit.llm.staging import stage
from stridekit.llm.text_blocks import hash_spans, mix

LENGTH = 200
GRAM = 48
SEGMENT = 1 << 20
PLACE_BITS = np.uint64(21)
INDEX_BYTES = 1 << 20
ANCHOR_BYTES = 1 << 22
CLOSE = b"\xff"


def segments(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts side by side in arrays of about ``SEGMENT`` bytes: bytes, then text number, offset and first byte of each part.

    A longer text is cut so that each string of ``LENGTH`` bytes lies in exactly one part.
    """
    parts: list[bytes] = []
    owners: list[tuple[int, int]] = []
    size = 0
    for i, text in enumerate(texts):
        for offset in range(0, max(0, len(text) - LENGTH + 1), SEGMENT):
            part = text[offset:offset + SEGMENT + LENGTH - 1]
            if size and size + len(part) > SEGMENT:
                yield _segment(parts, owners)
                parts, owners, size = [], [], 0
            parts.append(part)
            owners.append((i, offset))
            size += len(part)
    if parts:
        yield _segment(parts, owners)


def _segment(parts: list[bytes], owners: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    begins = np.cumsum([0] + [len(p) for p in parts])
    return (np.frombuffer(b"".join(parts), np.uint8), np.array([o for o, _ in owners]), np.array([o for _, o in owners]),
            begins)


def stretches(codes: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, ...]:
    """First and last string start of each stretch, its anchor, the hash of the anchor and the hash of its bytes."""
    words = np.ndarray(len(codes) - 7, "<u8", codes.tobytes(), strides=(1,))
    grams = mix(words)
    for size in range(8, GRAM, 8):
        grams = mix(grams[:-8] ^ words[size:])
    low = (grams >> PLACE_BITS << PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
    width, reach = LENGTH - GRAM + 1, 1
    while 2 * reach <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    low = np.minimum(low[:len(codes) - LENGTH + 1], low[width - reach:])
    anchors = (low & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
    part = np.repeat(np.arange(len(begins) - 1), np.diff(begins))[:len(anchors)]
    inside = np.arange(len(anchors)) + LENGTH <= begins[1:][part]
    new = np.ones(len(anchors), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (part[1:] != part[:-1]) | (inside[1:] != inside[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(anchors)) - 1
    first, last = first[inside[first]], last[inside[first]]
    return first, last, anchors[first], grams[anchors[first]], hash_spans(codes, first, last + LENGTH)


def repeated_starts(codes: np.ndarray) -> np.ndarray:
    """True where a string of ``LENGTH`` bytes starts that also starts elsewhere in ``codes``.

    Texts in ``codes`` are closed by a byte that no text holds, so a match never crosses from one into the next.
    """
    n = len(codes)
    order = _suffix_order(codes)
    before = codes[order - 1]
    heads = np.flatnonzero((before[1:] != before[:-1]) | (order[1:] == 0) | (order[:-1] == 0)) + 1
    common = _common_prefix(codes, order[heads - 1], order[heads])
    longest = np.zeros(n, np.int64)
    for places in (order[heads], order[heads - 1]):
        sampled = np.zeros(n, np.int64)
        sampled[places] = common + places
        known = np.zeros(n, np.int64)
        known[places] = places
        at = np.maximum.accumulate(known)
        longest = np.maximum(longest, sampled[at] - np.arange(n))
    return longest >= LENGTH


def _suffix_order(codes: np.ndarray) -> np.ndarray:
    """Positions in the order of their suffixes, by doubling the compared length."""
    n = len(codes)
    padded = np.concatenate([codes, np.zeros(8, np.uint8)])
    key = np.ndarray(n, ">u8", padded.tobytes(), strides=(1,)).astype(np.uint64)
    order = np.argsort(key)
    new = np.concatenate([[True], key[order][1:] != key[order][:-1]])
    start = np.flatnonzero(new)
    rank = np.empty(n, np.int64)
    rank[order] = np.repeat(start, np.diff(np.append(start, n)))
    reach = 8
    while True:
        groups = np.append(np.flatnonzero(new), n)
        tied = np.repeat(np.diff(groups) > 1, np.diff(groups))
        slots = np.flatnonzero(tied)
        if not len(slots):
            return order
        places = order[slots]
        after = places + reach
        next_rank = np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        key = rank[places] * (n + 1) + next_rank
        inner = np.argsort(key)
        order[slots], key = places[inner], key[inner]
        new[slots[1:]] |= key[1:] != key[:-1]
        start = np.flatnonzero(new)
        rank[order[slots]] = start[np.searchsorted(start, slots, "right") - 1]
        reach *= 2


def _common_prefix(codes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the longest common prefix of the suffixes at ``a`` and at ``b``."""
    padded = np.concatenate([codes, np.zeros(8, np.uint8)])
    words = np.ndarray(len(codes), "<u8", padded.tobytes(), strides=(1,))
    out, left = np.zeros(len(a), np.int64), np.arange(len(a))
    while len(left):
        x, y = a[left] + out[left], b[left] + out[left]
        fits = np.maximum(x, y) < len(codes)
        differ = np.where(fits, words[np.minimum(x, len(codes) - 1)] ^ words[np.minimum(y, len(codes) - 1)], np.uint64(1))
        low = differ & (~differ + np.uint64(1))
        step = np.where(differ == 0, 8, np.floor(np.log2(np.maximum(low, 1).astype(np.float64))).astype(np.int64) // 8)
        out[left] += step
        left = left[differ == 0]
    return np.minimum(out, len(codes) - np.maximum(a, b))


def text_stretches(texts: DataFrame) -> DataFrame:
    """All stretches of ``texts`` (row_key, text): anchor, content, row_key, start and strings; ``at`` is the anchor's place.

    ``start``, ``strings`` (how many strings start in it) and ``at`` share one number, as :func:`_place` makes it.
    """
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys = batch.column("row_key")
            for codes, owners, offsets, begins in segments([t.encode() for t in batch.column("text").to_pylist()]):
                first, last, at, anchor, content = stretches(codes, begins)
                part = np.searchsorted(begins, first, "right") - 1
                place = _place(first - begins[part] + offsets[part], last - first + 1, at - first)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), keys.take(pa.array(owners[part])),
                     pa.array(place)], ["anchor", "content", "row_key", "place"])

    return texts.mapInArrow(cut, "anchor bigint, content bigint, row_key bigint, place bigint")


def _place(start: np.ndarray, strings: np.ndarray, at: np.ndarray) -> np.ndarray:
    return (start << 16) | (strings << 8) | at


def _parts(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return place >> 16, (place >> 8) & 255, place & 255


def repeated_texts(texts: DataFrame) -> DataFrame:
    """Stretches whose anchor occurs more than once, with ``state``: ``whole`` when all of it is repeated, ``open`` when
    that is for the index to tell, and ``known`` when it is repeated and also serves the index (one row for all its places).
    """
    every = text_stretches(texts)
    anchors = stage(every.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("content").alias("low"),
                                                F.max("content").alias("high")).filter("n > 1")
                    .select("anchor", (F.col("low") != F.col("high")).alias("mixed")), "anchors")
    found = stage(every.join(anchors, "anchor"), "repeated-anchors")
    mixed = found.filter("mixed")
    contents = stage(mixed.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("row_key", "place")).alias("one")), "mixed-contents")
    again = mixed.join(contents.filter("n > 1").select("anchor", "content"), ["anchor", "content"], "left_semi")
    whole = found.filter("not mixed").union(again).select("anchor", "row_key", "place", F.lit("whole").alias("state"))
    return whole.union(contents.select("anchor", "one.row_key", "one.place",
                                       F.when(F.col("n") > 1, "known").otherwise("open").alias("state")))


def cut_out(text: bytes, marks: Iterable[tuple[int, int]]) -> tuple[int, int, str, bytes]:
    """Bytes removed, runs removed, SHA-256 of the rest and the rest, for marks (start, length) in any order."""
    kept, end, runs = [], 0, 0
    for start, size in sorted(marks):
        if start > end or not runs:
            kept.append(text[end:start])
            runs += 1
        end = max(end, start + size)
    kept.append(text[end:])
    rest = b"".join(kept)
    return len(text) - len(rest), runs, hashlib.sha256(rest).hexdigest(), rest


RESULT = "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"


def _results(texts: list[bytes], marks: list[list[tuple[int, int]]]) -> list[pa.Array]:
    rows = [(len(t), *cut_out(t, m)[:3]) for t, m in zip(texts, marks)]
    return list(map(pa.array, zip(*rows), [pa.int64(), pa.int64(), pa.int64(), pa.string()]))


def _marks(places: list[int] | None) -> list[tuple[int, int]]:
    start, strings, _ = _parts(np.array(places or [], np.int64))
    return list(zip(start.tolist(), (strings + LENGTH - 1).tolist()))


def settle(texts: DataFrame, found: DataFrame) -> DataFrame:
    """Results of the texts that need no index; the others come back packed, with their marks and open stretches."""
    lists = found.groupBy("row_key").agg(
        F.collect_list(F.when(F.col("state") == "whole", F.col("place"))).alias("whole"),
        F.collect_list(F.when(F.col("state") != "whole", F.struct("anchor", "place", (F.col("state") == "open").alias("open"))))
        .alias("pending"))

    def finish(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        unpack = zstandard.ZstdDecompressor().decompress
        for batch in slices(batches):
            packed, pending = batch.column("packed").to_pylist(), batch.column("pending")
            waits = [bool(p) for p in pending.to_pylist()]
            marks = [_marks(w) for w in batch.column("whole").to_pylist()]
            results = _results([b"" if w else unpack(p) for p, w in zip(packed, waits)],
                               [[] if w else m for m, w in zip(marks, waits)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_key"), *results, batch.column("whole"), pending,
                 pa.array([p if w else None for p, w in zip(packed, waits)], pa.binary())],
                ["doc_id", "row_key", "n_bytes", "n_removed", "n_spans", "kept_sha256", "whole", "pending", "packed"])

    joined = packed_texts(texts).join(lists, "row_key", "left").select("doc_id", "row_key", "whole", "pending", "packed")
    return joined.mapInArrow(finish, f"doc_id bigint, row_key bigint, {RESULT}, whole array<bigint>, "
                                     "pending array<struct<anchor:bigint,place:bigint,open:boolean>>, packed binary")


def packed_texts(texts: DataFrame) -> DataFrame:
    """Texts compressed one by one, as they cross the network twice."""
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        compress = zstandard.ZstdCompressor(level=3).compress
        for batch in slices(batches):
            packed = pa.array([compress(t.encode()) for t in batch.column("text").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row_key"), packed],
                                             ["doc_id", "row_key", "packed"])

    return texts.mapInArrow(pack, "doc_id bigint, row_key bigint, packed binary")


def open_stretches(waiting: DataFrame) -> DataFrame:
    """The bytes of the pending stretches: anchor, row_key, place, open and content."""
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        unpack = zstandard.ZstdDecompressor().decompress
        for batch in slices(batches):
            rows = []
            for key, packed, pending in zip(*(batch.column(c).to_pylist() for c in ("row_key", "packed", "pending"))):
                text = unpack(packed)
                for p in pending:
                    start, strings, _ = _parts(p["place"])
                    rows.append((p["anchor"], key, p["place"], p["open"], text[start:start + strings + LENGTH - 1]))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    list(map(pa.array, zip(*rows), [pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.binary()])),
                    ["anchor", "row_key", "place", "open", "content"])

    return waiting.select("row_key", "packed", "pending").mapInArrow(
        read, "anchor bigint, row_key bigint, place bigint, open boolean, content binary")


def indexed_marks(rows: DataFrame) -> DataFrame:
    """Repeated parts (row_key, place) of open stretches, from indexes over whole anchors."""
    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for group in sorted_groups(batches, "anchor"):
            held.append(group)
            size += group.column("content").nbytes
            if size >= INDEX_BYTES:
                yield _indexed(pa.concat_tables(held))
                held, size = [], 0
        if held:
            yield _indexed(pa.concat_tables(held))

    return rows.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(index, "row_key bigint, place bigint")


def _indexed(rows: pa.Table) -> pa.RecordBatch:
    contents = rows.column("content").to_pylist()
    codes = np.frombuffer(CLOSE.join(contents) + CLOSE, np.uint8)
    begins = np.cumsum([0] + [len(c) + 1 for c in contents])
    repeated = repeated_starts(codes)
    starts, strings, at = _parts(rows.column("place").to_numpy())
    wanted = np.zeros(len(codes) + 1, np.int64)
    wanted[begins[:-1]] += rows.column("open").to_numpy()
    wanted[begins[:-1] + strings] -= rows.column("open").to_numpy()
    repeated = np.concatenate([[False], repeated & (np.cumsum(wanted)[:-1] > 0), [False]])
    first, last = np.flatnonzero(~repeated[:-1] & repeated[1:]), np.flatnonzero(repeated[:-1] & ~repeated[1:])
    owner = np.searchsorted(begins, first, "right") - 1
    place = _place(starts[owner] + first - begins[owner], last - first, np.zeros(len(first), np.int64))
    keys = rows.column("row_key").combine_chunks().take(pa.array(owner))
    return pa.RecordBatch.from_arrays([keys, pa.array(place)], ["row_key", "place"])


def halved_marks(rows: DataFrame) -> DataFrame | None:
    """Repeated parts (row_key, place) of open stretches, for anchors too large for an index; None without any.

    Strings are dealt by their offset from the anchor to nodes of 256, 128, ... 1 offsets.
    """
    marks, width = None, 256
    while rows.limit(1).count():
        width //= 2
        nodes = stage(_nodes(rows, width), "halves")
        shared = nodes.groupBy("anchor", "node", "core").agg(
            F.sum("n").alias("all"), F.max("open").alias("any_open")).filter("all > 1 and any_open").select(
            "anchor", "node", "core")
        alive = stage(nodes.join(shared, ["anchor", "node", "core"], "left_semi"), "halves")
        same = alive.groupBy("anchor", "node", "whole").agg(
            F.sum("n").alias("n"), F.min(F.struct("row_key", "place", "open", "content")).alias("one"))
        twice = same.filter("n > 1").select("anchor", "node", "whole")
        new = alive.filter("open").join(twice, ["anchor", "node", "whole"], "left_semi").select("row_key", "place")
        marks = new if marks is None else marks.union(new)
        if width == 1:
            break
        rows = stage(same.select("anchor", "one.row_key", "one.place", (F.col("one.open") & (F.col("n") == 1)).alias("open"),
                                 "one.content", F.least("n", F.lit(2)).cast("bigint").alias("n")), "halves")
    return marks


def _nodes(rows: DataFrame, width: int) -> DataFrame:
    """Each stretch cut at multiples of ``width`` offsets, with hashes of what the strings of a node share (``core``) and
    of all that this part holds (``whole``)."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for anchor, key, place, open_, content, n in zip(*(batch.column(c).to_pylist() for c in NODE_INPUT)):
                start, strings, at = _parts(place)
                for node in range((at - strings + 1) // width, at // width + 1):
                    far, near = min(at, node * width + width - 1), max(at - strings + 1, node * width)
                    a, b = at - far, at - near
                    core = content[at - node * width:at - (node * width + width - 1) + LENGTH] if width < LENGTH else b""
                    whole = content[a:b + LENGTH]
                    out.append((anchor, node, _digest(core), _digest(whole + bytes([far % 256])), key,
                                int(_place(start + a, b - a + 1, at - a)), open_, whole, n))
            if out:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*out), NODE_TYPES)), NODE_NAMES)

    return rows.select(*NODE_INPUT).mapInArrow(
        cut, "anchor bigint, node int, core binary, whole binary, row_key bigint, place bigint, open boolean, "
             "content binary, n bigint")


NODE_INPUT = ["anchor", "row_key", "place", "open", "content", "n"]
NODE_NAMES = ["anchor", "node", "core", "whole", "row_key", "place", "open", "content", "n"]
NODE_TYPES = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.bool_(), pa.binary(), pa.int64()]


def _digest(data: bytes) -> bytes:
    return hashlib.blake2b(data, digest_size=16).digest()


def remove_repeats(docs: DataFrame, anchor_bytes: int = ANCHOR_BYTES) -> DataFrame:
    """Cut out of every text in ``docs`` (doc_id, text) all strings of ``LENGTH`` bytes that also start elsewhere.

    Texts are taken as UTF-8; strings are judged on the input and may
    overlap; a match never crosses from one document into another.  Returns
    doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and
    kept_sha256 (of the bytes that stay).  Null texts count as empty;
    repeated rows are documents of their own, so all of a long one goes.
    Other columns are ignored; an empty table gives an empty result.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "row_key", F.xxhash64("doc_id", "text"))
    found = stage(repeated_texts(texts.select("row_key", "text")), "repeated-stretches")
    settled = stage(settle(texts, found), "settled-texts")
    waiting = settled.filter("packed is not null")
    rows = stage(open_stretches(waiting), "open-stretches")
    large = stage(rows.groupBy("anchor").agg(F.sum(F.length("content")).alias("size"))
                  .filter(F.col("size") > anchor_bytes).select("anchor"), "large-anchors")
    marks = indexed_marks(rows.join(large, "anchor", "left_anti"))
    halved = halved_marks(rows.join(large, "anchor", "left_semi").withColumn(
        "n", F.when(F.col("open"), 1).otherwise(2).cast("bigint")))
    marks = (marks if halved is None else marks.union(halved)).groupBy("row_key").agg(F.collect_list("place").alias("more"))

    def finish(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        unpack = zstandard.ZstdDecompressor().decompress
        for batch in slices(batches):
            lists = zip(batch.column("whole").to_pylist(), batch.column("more").to_pylist())
            results = _results([unpack(p) for p in batch.column("packed").to_pylist()],
                               [_marks(a) + _marks(b) for a, b in lists])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *results],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    late = (waiting.select("doc_id", "row_key", "whole", "packed").join(marks, "row_key", "left")
            .select("doc_id", "whole", "more", "packed").mapInArrow(finish, f"doc_id bigint, {RESULT}"))
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    return settled.filter("packed is null").select(*names).union(late.select(*names))
