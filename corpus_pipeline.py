"""From raw documents to packed training sequences.

Each stage is a function of (session, documents, data folder).  Its result is
written and read back as the documents of the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridekit.llm.exact_dedup import keep_one_of_each
from stridekit.llm.jobs import read, tokenizer_path
from stridekit.llm.language_id import held_out, keep_identified, learn_dictionaries
from stridekit.llm.mixing import mixed_documents
from stridekit.llm.near_dedup import keep_one_of_each_group
from stridekit.llm.packing import pack_documents
from stridekit.llm.staging import stage


def clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; texts without letters go."""
    return keep_identified(docs, learn_dictionaries(docs.filter(~held_out(docs["doc_id"]))))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with the same text."""
    return keep_one_of_each(docs)


def distinct_content(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each_group(docs)


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of each document's tokens in sequences of 4096."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("language", clear_language),
    ("exact copies", distinct_texts),
    ("near copies", distinct_content),
    ("source mix", weighted_sources),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents below ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
