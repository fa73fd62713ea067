"""Token counts of whole texts, exact for texts of any length.

The memory that an encoder needs grows with the text, and its speed falls.
A long text is therefore encoded in overlapping chunks.  A chunk's first and
last pieces can differ from those of the whole text, so two neighbours are
spliced where both have a piece boundary that is proven stable: no piece of
the vocabulary holds the characters on its two sides next to each other, so
nothing could ever have been merged across it.  Where an overlap has no such
boundary it is widened, up to the whole text if need be.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridekit.llm.blocks import slices

LIMIT = 4096
CHUNK = 1 << 15
OVERLAP = 1 << 8
SPACE = "▁"  # stands for a space inside pieces
BYTE_PIECE, BPE = 6, 2


class PieceCounter:
    """Counts the pieces of texts under one sentencepiece model."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        self.encoder = SentencePieceProcessor(model_file=path)
        model = sentencepiece_model_pb2.ModelProto.FromString(self.encoder.serialized_model_proto())
        form = model.normalizer_spec
        # Chunks need positions in the text, so the model must leave the text as it is and know every character.
        self.splits = (model.trainer_spec.model_type == BPE and model.trainer_spec.byte_fallback and form.add_dummy_prefix
                       and not form.precompiled_charsmap and not form.remove_extra_whitespaces)
        self.joined = {p.piece[i:i + 2].replace(SPACE, " ") for p in model.pieces if p.type != BYTE_PIECE
                       for i in range(len(p.piece) - 1)}
        # Of the bytes of one character, the first has its length and the others have none.
        self.chars = np.array([int(int(p.piece[3:5], 16) & 0xC0 != 0x80) if p.type == BYTE_PIECE else len(p.piece)
                               for p in model.pieces])

    def count(self, texts: list[str]) -> list[int]:
        """Number of pieces of each text."""
        short = [t for t in texts if len(t) <= CHUNK or not self.splits]
        found = iter(self.encoder.encode(short, num_threads=1, return_type="numpy") if short else [])
        return [len(next(found)) if len(t) <= CHUNK or not self.splits else self._count_long(t) for t in texts]

    def _ends(self, text: str, begin: int, end: int) -> np.ndarray:
        """Place in ``text`` where each piece of text[begin:end] ends; the encoder puts a space before it."""
        return np.cumsum(self.chars[self.encoder.encode(text[begin:end], return_type="numpy")]) + begin - 1

    def _count_long(self, text: str) -> int:
        total, cut = 0, -1  # pieces counted so far, and where they end
        begin, end = 0, CHUNK
        left = self._ends(text, begin, end)
        while end < len(text):
            overlap = OVERLAP
            while True:
                start = max(begin, end - overlap)
                stop = end + max(CHUNK, end - start)
                right = self._ends(text, start, stop)
                shared = np.intersect1d(left, right)
                shared = shared[(shared > max(start, cut)) & (shared < end)].tolist()
                border = next((p for p in shared if text[p - 1:p + 1] not in self.joined), None)
                if border or start == begin:
                    break
                overlap *= 2
            if border:
                total += int(np.diff(np.searchsorted(left, [cut, border], "right"))[0])
                cut = border
            begin, end, left = start, stop, right
        return total + len(left) - int(np.searchsorted(left, cut, "right"))


@cache
def _counter(path: str) -> PieceCounter:
    return PieceCounter(path)


def count_tokens(docs: DataFrame, model_path: str, limit: int = LIMIT) -> DataFrame:
    """Tokens of every row of ``docs`` (doc_id, text) under the sentencepiece model at ``model_path``.

    Returns doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than
    ``limit`` tokens).  Begin and end tokens are not counted, and the names of
    special tokens are ordinary text.  Null and empty texts have none.
    Repeated rows are counted each, a row without an id keeps its null, other
    columns are ignored, and an empty table gives an empty result.  The model
    file must be readable at that path on every machine.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model_path)
        for batch in slices(batches, 128):
            tokens = counter.count(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(tokens, pa.int64()),
                 pa.array([n > limit for n in tokens], pa.bool_())], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"), text.alias("text"))
    return rows.mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean")
