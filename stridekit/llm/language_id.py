"""Language identification by compression.

Each language has a dictionary of raw text.  A text is compressed with
zstandard once per dictionary, and the language whose dictionary gives the
smallest result is chosen.  Texts are compared as lower-case letters, so
capitals, digits and markup have no say.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
EXCERPTS = 400
EXCERPT_CHARS = 200
LEVEL = 3
SHORT_BYTES = 400
# Of labelled documents that were neither held out nor in the dictionaries, 98% have a larger margin; of documents in a
# language without a dictionary, 27%, and hardly any of those over 4,000 characters.
MIN_MARGIN = 0.01
NOT_WORDS = re.compile(r"[\W\d_]+")


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents that is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def letters_only(text: str) -> str:
    """Lower-case letters with one space between words."""
    words = NOT_WORDS.sub(" ", text.lower())
    if not words.isascii() and not words.replace(" ", "").isalpha():
        # Some word characters, such as fractions and Roman numeral signs, are numbers.
        words = " ".join("".join(c if c.isalpha() else " " for c in words).split())
    return words.strip()


def learn_dictionaries(docs: DataFrame, excerpts: int = EXCERPTS) -> dict[str, bytes]:
    """Raw-content dictionaries from labelled documents (doc_id, text, lang).

    Each language is learned from a bounded sample: the first
    ``EXCERPT_CHARS`` characters of ``excerpts`` documents, chosen by a hash
    of their id.  That is all the driver receives, per language.
    """
    start = F.substring("text", 1, EXCERPT_CHARS).alias("start")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "start")
    rows = (docs.filter("lang is not null and text is not null").select("doc_id", "lang", start).distinct()
            .withColumn("n", F.row_number().over(order)).filter(F.col("n") <= excerpts).select("lang", "start").collect())
    by_language: dict[str, list[str]] = {}
    for lang, text in sorted(map(tuple, rows)):
        by_language.setdefault(lang, []).append(letters_only(text))
    return {k: " ".join(dict.fromkeys(v)).encode() for k, v in by_language.items() if any(v)}


class CompressionClassifier:
    """Compressed sizes of a text under the dictionary of each language."""

    def __init__(self, dictionaries: dict[str, bytes]):
        import zstandard

        self.compressors = []
        for lang, content in sorted(dictionaries.items()):
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            self.compressors.append((lang, zstandard.ZstdCompressor(
                level=LEVEL, dict_data=known, write_content_size=False, write_checksum=False, write_dict_id=False)))

    def classify(self, text: str | None) -> tuple[str, float]:
        """Language and margin: the share by which the best size is below the second best.

        Sizes are whole bytes, too coarse for a short text or a close call.
        Then the text is measured again from several places to its end, and
        the sizes are added.
        """
        words = letters_only(text or "").encode()
        if not words or not self.compressors:
            return UNKNOWN, 0.0
        for steps in (0 if len(words) >= SHORT_BYTES else 8, 8, 64):
            parts = [words, *(words[i:] for i in range(1, len(words), len(words) // steps + 1))] if steps else [words]
            sizes = sorted((sum(len(c.compress(p)) for p in parts), lang) for lang, c in self.compressors)
            if len(sizes) == 1:
                return sizes[0][1], 1.0
            if sizes[0][0] < sizes[1][0]:
                break
        return sizes[0][1], 1.0 - sizes[0][0] / sizes[1][0]


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN) -> DataFrame:
    """Predict the language of every row of ``docs`` from its text alone.

    Returns doc_id, held_out, lang_pred, score (the margin, 0 to 1) and
    rejected: true when there is no letter to judge by or the margin is not
    above ``min_margin``.  A null or empty text gets ``und`` and score 0.
    Repeated rows are judged each; other columns are ignored.
    """
    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = CompressionClassifier(dictionaries)
        for batch in batches:
            found = [classifier.classify(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array([lang for lang, _ in found], pa.string()),
                 pa.array([s for _, s in found], pa.float64()),
                 pa.array([lang == UNKNOWN or s <= min_margin for lang, s in found], pa.bool_())],
                ["doc_id", "held_out", "lang_pred", "score", "rejected"])

    rows = docs.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out"))
    return rows.mapInArrow(judge, "doc_id bigint, held_out boolean, lang_pred string, score double, rejected boolean")


def keep_identified(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN) -> DataFrame:
    """The rows of ``docs`` whose language is clear, with all their columns as they are."""
    judged = F.pandas_udf(_clear(dictionaries, min_margin), "boolean")
    return docs.filter(judged(docs["text"]))


def _clear(dictionaries: dict[str, bytes], min_margin: float):
    def clear(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        classifier = CompressionClassifier(dictionaries)
        for texts in batches:
            found = [classifier.classify(t) for t in texts]
            yield pd.Series([lang != UNKNOWN and score > min_margin for lang, score in found], dtype=bool)

    clear.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return clear
