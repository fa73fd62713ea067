"""The whole way from raw documents to packed sequences, on given documents with planted ones among them."""

import os

import pytest

import corpus_pipeline
from stridekit.session import new_work_path

SOURCES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def corpus(spark, data_dir):
    """Clean documents of three sources, then: copies of one, a near copy, digits only, random letters, and no text."""
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    clean = (docs.filter("lang = 'en' and length(text) between 900 and 3000").orderBy("doc_id").limit(60)
             .select("text").distinct().orderBy("text").collect())
    others = docs.filter("lang != 'en'").orderBy("doc_id").limit(120).select("lang", "text").collect()
    rows = [(i, r.text, "en", SOURCES[i % 3]) for i, r in enumerate(clean)]
    rows += [(500 + i, r.text, r.lang, SOURCES[i % 3]) for i, r in enumerate(others)]
    text = rows[1][1]
    rows += [(900, text, "en", "b"), (901, text.replace(" ", "  ", 1), "en", "b"), (902, "12 345 " * 50, "en", "a"),
             (903, "qzx jvk wqp xxz " * 3 + "zzkq vjxw", None, "a"), (904, None, None, None)]
    path = new_work_path(spark, "corpus")
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").write.parquet(f"{path}/documents.parquet")
    return path


def test_each_stage_has_its_effect(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    kept, columns = {}, docs.columns
    for name, function in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stage(function(spark, docs, corpus), "stage")
        kept[name] = [r.doc_id for r in docs.select("doc_id").collect()]
        assert docs.columns == columns or name == "packing"
    assert {902, 904}.isdisjoint(kept["language"]) and {1, 900, 901} <= set(kept["language"])
    assert 900 in kept["exact copies"] and 1 not in kept["exact copies"] and 901 in kept["exact copies"]
    assert len({900, 901} & set(kept["near copies"])) == 1 and len(kept["near copies"]) == len(set(kept["near copies"]))
    source = {r.doc_id: r.source for r in spark.read.parquet(f"{corpus}/documents.parquet").collect()}
    times = {s: [kept["source mix"].count(i) for i in kept["near copies"] if source[i] == s] for s in SOURCES}
    mean = {s: sum(n) / len(n) for s, n in times.items()}
    assert set(times["a"]) == {2} and mean["b"] + 0.3 < mean["c"] < 2  # weights 3, 1 and 2, and at most two epochs
    assert set(kept["packing"]) == set(kept["source mix"])


def test_run_gives_valid_sequences(spark, corpus):
    places = {}
    for r in corpus_pipeline.run(spark, corpus).collect():
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(places) > 3
