"""Packing tokenised documents into training sequences of a fixed length.

Documents are cut into pieces of at most one sequence, and the pieces are
packed by bounded-space best fit: a fixed number of sequences is open at any
time, a bitset has one bit for each amount of free space among them, and a
piece goes where the least space is left over.  When too many are open, the
fullest closes first.

Tokenising looks each word up once per worker and then works on whole blocks
of text with NumPy; packing sees only lengths.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridekit.llm.blocks import slices
from stridekit.llm.staging import stage
from stridekit.llm.text_blocks import hash_spans

END_ID = 1
SEQUENCE_LENGTH = 4096
OPEN_SEQUENCES = 512
PIECES_PER_TASK = 32_768
BLOCK_CHARS = 1 << 19
KNOWN_WORDS = 500_000
SPACE, OTHER, LETTER, DIGIT = range(4)
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PIECE_NAMES = ["doc_id", "piece", "start", "length", "ids_crc32"]
PIECE_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]


@cache
def _char_classes() -> np.ndarray:
    """Class of each code point: white space, letter, number or other."""
    classes = np.full(0x110000, OTHER, np.uint8)
    for code in range(0x110000):
        kind = unicodedata.category(chr(code))[0]
        if kind == "L":
            classes[code] = LETTER
        elif kind == "N":
            classes[code] = DIGIT
    white = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
    classes[white] = SPACE
    return classes


@cache
def _changeable() -> np.ndarray:
    """Code points that another version of Unicode can class differently.

    These are unassigned ones, and letters and numbers that Unicode 3.2 lacked.
    """
    old, changeable = unicodedata.ucd_3_2_0, np.zeros(0x110000, bool)
    for code in range(0x80, 0x110000):
        kind = unicodedata.category(chr(code))
        changeable[code] = kind == "Cn" or kind[0] in "LN" and old.category(chr(code))[0] != kind[0]
    return changeable


def word_spans(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words in lower-case code points.

    A word is a run of letters, one number character, a run of other
    characters, or one of the endings 's 't 'm 'd 're 've 'll where an
    apostrophe begins it.
    """
    kinds = _char_classes()[codes]
    begins = np.empty(len(codes), bool)
    begins[:1] = True
    begins[1:] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == DIGIT)
    quotes = np.flatnonzero((codes == 0x27) & begins)
    if len(quotes):
        padded = np.append(codes, [0, 0, 0])
        one, two = padded[quotes + 1], padded[quotes + 2]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = ((two == ord("e")) & np.isin(one, [ord("r"), ord("v")])) | ((one == ord("l")) & (two == ord("l")))
        size = np.where(short, 2, np.where(long, 3, 0))
        quotes, size = quotes[size > 0], size[size > 0]
        begins[quotes + 1] = False
        after = quotes + size
        begins[after[after < len(codes)]] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(codes))
    real = kinds[starts] != SPACE
    return starts[real], ends[real]


class WordTokenizer:
    """Token ids of texts for a tokenizer that lower-cases and splits texts into words (see :func:`word_spans`).

    The ids of a word don't depend on its neighbours, so each word is encoded
    once and then found by a 64-bit hash.  Special tokens inside a text keep
    their id.  A text with characters that the tokenizer may class or lower
    in its own way is left to it.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.border = re.compile(f"({'|'.join(map(re.escape, self.special))})") if self.special else None
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[int, int] = {}
        self.first = np.zeros(1 << 16, np.int64)
        self.count = np.zeros(1 << 16, np.int64)
        self.ids = np.zeros(1 << 18, "<u4")
        self.used = 0

    def _learn(self, hashes: list[int], words: list[str]) -> None:
        for value, encoding in zip(hashes, self.tokenizer.encode_batch(words, add_special_tokens=False)):
            slot, ids = len(self.slots), encoding.ids
            if slot == len(self.first):
                self.first, self.count = (np.concatenate([x, np.zeros_like(x)]) for x in (self.first, self.count))
            while self.used + len(ids) > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
            self.ids[self.used:self.used + len(ids)] = ids
            self.slots[value], self.first[slot], self.count[slot] = slot, self.used, len(ids)
            self.used += len(ids)

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Ids of each text, with none added."""
        parts = [self.border.split(t) if any(s in t for s in self.special) else [t] for t in texts]
        known = [p not in self.special and self._knows(p) for part in parts for p in part]
        words = self._encode_words([p if k else "" for p, k in zip((p for part in parts for p in part), known)])
        found = (ids if k else p for ids, k, p in zip(words, known, (p for part in parts for p in part)))
        for part in parts:
            ids = [x if isinstance(x, np.ndarray) else self._encode_plainly(x) for x in islice(found, len(part))]
            yield ids[0] if len(ids) == 1 else np.concatenate(ids)

    @staticmethod
    def _knows(text: str) -> bool:
        return text.isascii() or not _changeable()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")].any()

    def _encode_plainly(self, text: str) -> np.ndarray:
        """Ids of a special token, or of any text by the tokenizer itself, a run without spaces at a time."""
        if text in self.special:
            return np.array([self.special[text]], "<u4")
        runs, ids = text.split(" "), []
        for start in range(0, len(runs), 4096):
            ids += [i for e in self.tokenizer.encode_batch(runs[start:start + 4096], add_special_tokens=False) for i in e.ids]
        return np.array(ids, "<u4")

    def _encode_words(self, texts: list[str]) -> Iterator[np.ndarray]:
        lowered = [unicodedata.normalize("NFC", t).replace("Σ", "σ").lower() for t in texts]
        joined = "\n".join(lowered)
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
        starts, ends = word_spans(codes)
        if len(self.slots) > KNOWN_WORDS:
            self._forget()
        unique, first, inverse = np.unique(hash_spans(codes, starts, ends), return_index=True, return_inverse=True)
        keys = unique.tolist()
        new = [i for i, k in enumerate(keys) if k not in self.slots]
        self._learn([keys[i] for i in new], [joined[starts[first[i]]:ends[first[i]]] for i in new])
        slots = np.fromiter(map(self.slots.__getitem__, keys), np.int64, len(keys))[inverse]
        counts = self.count[slots]
        stops = np.cumsum(counts)
        total = int(stops[-1]) if len(stops) else 0
        ids = self.ids[np.repeat(self.first[slots] - (stops - counts), counts) + np.arange(total)]
        borders = np.cumsum([0] + [len(t) + 1 for t in lowered])
        at = np.append(0, stops)[np.searchsorted(starts, borders)]
        for a, b in zip(at[:-1], at[1:]):
            yield ids[a:b]


@cache
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def _blocks(ids: list, texts: list[str]) -> Iterator[tuple[list, list[str]]]:
    """Rows in blocks of about ``BLOCK_CHARS`` characters; a longer text is a block of its own."""
    begin = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= BLOCK_CHARS or i + 1 == len(texts):
            yield ids[begin:i + 1], texts[begin:i + 1]
            begin, size = i + 1, 0


def token_pieces(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Documents as pieces of at most ``length`` tokens, each document closed by one end token.

    Returns doc_id, piece, start (ids of the document before it), length and
    the CRC-32 of the ids as little-endian 32-bit numbers.
    """
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path)
        end = np.array([END_ID], "<u4")
        for batch in slices(batches):
            rows = []
            for doc_ids, texts in _blocks(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                for doc_id, ids in zip(doc_ids, tokenizer.encode(texts)):
                    ids = np.append(ids, end)
                    for piece, start in enumerate(range(0, len(ids), length)):
                        part = ids[start:start + length]
                        rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
            if rows:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), PIECE_TYPES)), PIECE_NAMES)

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(cut, PIECES)


class OpenSequences:
    """A bounded number of open sequences, found by their free space through a bitset."""

    def __init__(self, length: int, most: int):
        self.length, self.most = length, most
        self.free = 0
        self.by_space: list[list[int]] = [[] for _ in range(length + 1)]
        self.open = self.made = 0

    def _take(self, space: int) -> int:
        sequence = self.by_space[space].pop()
        if not self.by_space[space]:
            self.free ^= 1 << space
        self.open -= 1
        return sequence

    def place(self, size: int) -> tuple[int, int]:
        """Sequence and offset for a piece of ``size`` tokens."""
        fitting = self.free >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.length, self.made
            self.made += 1
        left = space - size
        if left:
            self.by_space[left].append(sequence)
            self.free |= 1 << left
            self.open += 1
            if self.open > self.most:
                self._take((self.free & -self.free).bit_length() - 1)
        return sequence, self.length - space


def pack_pieces(pieces: DataFrame, length: int = SEQUENCE_LENGTH, open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """Add sequence_id and offset to pieces; long pieces come first, so short ones fill what they leave.

    Pieces are dealt by hash to tasks of about ``PIECES_PER_TASK``; a task
    packs its own sequences and holds only the open ones in memory.
    """
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenSequences(length, open_sequences)
        base = TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = [bins.place(n) for n in batch.column("length").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([base + s for s, _ in placed], pa.int64()),
                 pa.array([o for _, o in placed], pa.int64())], [*PIECE_NAMES, "sequence_id", "offset"])

    tasks = max(1, -(-pieces.count() // PIECES_PER_TASK))
    dealt = (pieces.repartition(tasks, F.xxhash64("doc_id", "piece"))
             .sortWithinPartitions(F.desc("length"), "doc_id", "piece", "ids_crc32"))
    return dealt.mapInArrow(pack, PIECES + ", sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Pack all rows of ``docs`` (doc_id, text) into sequences of at most ``length`` tokens.

    Null and empty texts are one end token.  Repeated rows are packed each.
    Other columns are ignored; an empty table gives an empty result.
    """
    return pack_pieces(stage(token_pieces(docs, tokenizer_path, length), "token-pieces"), length)
