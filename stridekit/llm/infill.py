"""Fill-in-the-middle training texts, made from seekable compressed texts.

A text is stored as independent zstandard frames with the number of
characters up to the end of each.  To cut it in three, only the frames that
hold the cuts are opened; all others move to their new place as they are.
The frames of a result, one after the other, are an ordinary zstandard
stream.  The store is written once, and each epoch draws its own cuts from it.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame

from stridekit.llm.blocks import slices

FRAME_CHARS = 1 << 16
LEVEL = 3
PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20


@cache
def _packer():
    import zstandard

    return zstandard.ZstdCompressor(level=LEVEL), zstandard.ZstdDecompressor()


def pack(text: str) -> bytes:
    return _packer()[0].compress(text.encode())


def unpack(frame: bytes) -> bytes:
    return _packer()[1].decompress(frame)


@cache
def _mark(mark: str) -> bytes:
    return pack(mark)


def _batches(row: Callable[..., tuple], schema: pa.Schema) -> Callable:
    """Apply ``row`` to each row, few rows at a time, as long texts may be among them."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 128):
            out = [row(*values) for values in zip(*(c.to_pylist() for c in batch.columns))]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    return run


def store_frames(docs: DataFrame) -> DataFrame:
    """Each text of ``docs`` (doc_id, text) as frames of at most ``FRAME_CHARS`` characters.

    Returns doc_id, marked (the text holds a mark of the output format), ends
    (characters up to the end of each frame) and frames.  Null and empty texts
    have no frames.
    """
    def split(doc_id: int | None, text: str | None) -> tuple:
        text = text or ""
        starts = range(0, len(text), FRAME_CHARS)
        return (doc_id, any(m in text for m in MARKS), [min(i + FRAME_CHARS, len(text)) for i in starts],
                [pack(text[i:i + FRAME_CHARS]) for i in starts])

    schema = pa.schema([("doc_id", pa.int64()), ("marked", pa.bool_()), ("ends", pa.list_(pa.int64())),
                        ("frames", pa.list_(pa.binary()))])
    return docs.select("doc_id", "text").mapInArrow(
        _batches(split, schema), "doc_id bigint, marked boolean, ends array<bigint>, frames array<binary>")


def section(ends: list[int], frames: list[bytes], start: int, stop: int) -> list[bytes]:
    """Frames of the characters from ``start`` to ``stop``; only frames that are cut get opened."""
    out, before = [], 0
    for end, frame in zip(ends, frames):
        a, b = max(start, before), min(stop, end)
        if a < b:
            out.append(frame if b - a == end - before else pack(unpack(frame).decode()[a - before:b - before]))
        before = end
    return out


def fill_in_middle(stored: DataFrame, seed: int = 1) -> DataFrame:
    """Turn each text of :func:`store_frames` into a prefix, a suffix and the middle that belongs between them.

    Cuts and form come from a hash of ``seed`` and the document's id, so that
    reruns agree and each seed draws anew.  Form is ``psm`` or, for a fifth,
    ``spm`` (suffix first); a tenth, empty texts and texts that hold a mark
    stay ``plain``.  Returns doc_id, n (characters), form, prefix_chars,
    middle_chars (null if plain) and output (frames).  Rows without an id
    share one draw, and repeated rows come out each.
    """
    def transform(doc_id: int | None, marked: bool, ends: list[int], frames: list[bytes]) -> tuple:
        n = ends[-1] if ends else 0
        draw = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
        one, two, plain, order = struct.unpack(">4I", draw[:16])
        if marked or not n or plain % 100 >= 100 - PLAIN_PERCENT:
            return doc_id, n, "plain", None, None, frames
        first, last = sorted((one % (n + 1), two % (n + 1)))
        before = [_mark(PREFIX), *section(ends, frames, 0, first)]
        after = [_mark(SUFFIX), *section(ends, frames, last, n)]
        middle = [_mark(MIDDLE), *section(ends, frames, first, last)]
        turned = order % 100 < SUFFIX_FIRST_PERCENT
        output = after + before + middle if turned else before + after + middle
        return doc_id, n, "spm" if turned else "psm", first, last - first, output

    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                        ("middle_chars", pa.int64()), ("output", pa.list_(pa.binary()))])
    return stored.select("doc_id", "marked", "ends", "frames").mapInArrow(
        _batches(transform, schema),
        "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output array<binary>")


def restored(form: str, output: list[bytes]) -> Iterator[bytes]:
    """The text that an output was made from, one frame at a time."""
    if form == "plain":
        yield from map(unpack, output)
        return
    marks = {m.encode(): m for m in MARKS}
    parts: dict[str, list[bytes]] = {}
    for frame in output:
        mark = marks.get(unpack(frame)) if len(frame) < 32 else None
        if mark:
            current = parts[mark] = []
        else:
            current.append(frame)
    for mark in (PREFIX, MIDDLE, SUFFIX):
        yield from map(unpack, parts[mark])


def output_texts(filled: DataFrame) -> DataFrame:
    """doc_id, form and output as text, for a trainer that doesn't read frames."""
    def read(doc_id: int | None, form: str, output: list[bytes]) -> tuple:
        return doc_id, form, b"".join(map(unpack, output)).decode()

    schema = pa.schema([("doc_id", pa.int64()), ("form", pa.string()), ("text", pa.string())])
    return filled.select("doc_id", "form", "output").mapInArrow(_batches(read, schema), "doc_id bigint, form string, text string")


def digests(filled: DataFrame) -> DataFrame:
    """Results of :func:`fill_in_middle` with the SHA-256 of the output and of the text rebuilt from it, not the output."""
    def digest(*row) -> tuple:
        whole, again = hashlib.sha256(), hashlib.sha256()
        for frame in row[-1]:
            whole.update(unpack(frame))
        for data in restored(row[2], row[-1]):
            again.update(data)
        return *row[:-1], whole.hexdigest(), again.hexdigest()

    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                        ("middle_chars", pa.int64()), ("output_sha256", pa.string()), ("restored_sha256", pa.string())])
    return filled.mapInArrow(
        _batches(digest, schema), "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, "
        "output_sha256 string, restored_sha256 string")
