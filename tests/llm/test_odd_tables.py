"""Empty tables, repeated rows and columns with names that an operator uses itself, for every text operator."""

import os

import pytest
from pyspark.sql import functions as F

from stridekit.llm.language_id import identify_language
from stridekit.llm.mixing import mix_sources
from stridekit.llm.near_dedup import near_duplicates
from stridekit.llm.packing import pack_documents
from stridekit.llm.page_text import extract_text
from stridekit.llm.quote_links import link_quotes
from stridekit.llm.repeats import remove_repeats
from stridekit.llm.url_filter import filter_urls
from stridekit.llm.vector_dedup import near_duplicate_vectors

CLASHING = ["n", "key", "host", "rule", "size", "target", "taken", "piece", "length", "offset", "rep", "label", "component", "id",
            "place", "parent", "root", "depth", "segment", "blocks", "tree", "held_out", "score", "verdict", "vector", "bucket"]
DOCS = ([(1, "some words here", "a"), (1, "some words here", "a"), (2, None, None), (None, "no id", "b")],
        "doc_id bigint, text string, source string")
PAGES = ([(1, "http://a.example/x", "<p>one"), (1, "http://a.example/x", "<p>one"), (2, None, None), (None, "b", "")],
         "page_id bigint, url string, html string")
CHATS = ([(1, 0, "user", "hello there, how are you"), (1, 0, "user", "hello there, how are you"), (1, 1, None, None)],
         "conv_id bigint, turn bigint, role string, text string")
VECTORS = ([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, None), (None, [1.0, 2.0])], "vec_id bigint, embedding array<float>")


def pack(docs):
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.mark.parametrize("job,given", [
    (mix_sources, DOCS), (remove_repeats, DOCS), (filter_urls, PAGES), (near_duplicate_vectors, VECTORS), (link_quotes, CHATS),
    (extract_text, PAGES), (pack, DOCS), (lambda docs: identify_language(docs, {"en": b"some words here"}), DOCS),
    (near_duplicates, DOCS)], ids=["mix", "repeats", "urls", "vectors", "quotes", "pages", "packing", "languages", "near"])
def test_extra_columns_repeated_rows_and_no_rows(spark, job, given):
    plain = spark.createDataFrame(*given)
    extra = plain.select("*", *[F.lit("x").alias(c) for c in CLASHING if c not in plain.columns])
    placed = ("sequence_id", "offset")
    rows = lambda df: sorted(map(repr, df.drop(*placed).collect()))
    got = rows(job(extra))
    assert got == rows(job(plain)) and len(got) == len(given[0])
    assert job(extra.limit(0)).count() == 0
