"""Jobs over whole tables: each reads its table below a data folder and returns the full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stridekit.llm.exact_dedup import deduplicate
from stridekit.llm.infill import digests, fill_in_middle, store_frames
from stridekit.llm.language_id import held_out, identify_language, learn_dictionaries
from stridekit.llm.mixing import mix_sources
from stridekit.llm.near_dedup import near_duplicates
from stridekit.llm.packing import pack_documents
from stridekit.llm.page_text import extract_text
from stridekit.llm.repeats import remove_repeats
from stridekit.llm.staging import stage
from stridekit.llm.token_counts import count_tokens
from stridekit.llm.url_filter import filter_urls
from stridekit.llm.vector_dedup import near_duplicate_vectors
from stridekit.sources.tables import table_path

TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def tokenizer_path(folder: str | None = None, name: str = TOKENIZER) -> str:
    """The tokenizer file ``name`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of one and a half epochs takes of each document."""
    return mix_sources(read(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document when passages found elsewhere are cut out."""
    return remove_repeats(read(spark, root, "documents"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block for the url of each page."""
    return filter_urls(read(spark, root, "pages"))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return near_duplicate_vectors(read(spark, root, "embeddings"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of each page."""
    return extract_text(read(spark, root, "pages"))


def equal_texts(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with the same text."""
    return deduplicate(read(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of each document's tokens in training sequences."""
    return pack_documents(read(spark, root, "documents"), tokenizer_path())


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document, learned from the documents that are not held out."""
    docs = read(spark, root, "documents")
    return identify_language(docs, learn_dictionaries(docs.filter(~held_out(docs["doc_id"]))))


def similar_texts(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates(read(spark, root, "documents"), words=2)


def infilled_texts(spark: SparkSession, root: str) -> DataFrame:
    """Each document in three parts with the middle last, as digests of the output and of the text it restores to."""
    return digests(fill_in_middle(stage(store_frames(read(spark, root, "documents")), "frames")))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each document, and whether it is over the length of a training sequence."""
    return count_tokens(read(spark, root, "documents"), tokenizer_path(name=PIECE_MODEL))
