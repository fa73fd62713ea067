"""Token counts against the encoder's own over whole texts."""

import os
import random

import pytest

from stridekit.llm import token_counts
from stridekit.llm.token_counts import PieceCounter, count_tokens


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def texts():
    draw = random.Random(8)
    letters = "abcdefghij ehnrst  \n\t.,éü漢字😀▁<s></s>\0́"
    words = ["the", "running", "<unk>", "international", "2024", "  ", "élan", "https://a.example/b?c=1"]
    return [None, "", " ", "▁", "<s>", "x" * 3000, " " * 3000, "ab" * 2000, "漢字" * 900, "😀" * 700, "é" * 900,
            *("".join(draw.choices(letters, k=draw.randint(1, 4000))) for _ in range(40)),
            *(" ".join(draw.choices(words, k=draw.randint(1, 900))) for _ in range(40))]


@pytest.mark.parametrize("chunk,overlap", [(token_counts.CHUNK, token_counts.OVERLAP), (64, 8), (300, 2), (1000, 100)])
def test_spliced_counts_equal_those_of_whole_texts(model, monkeypatch, chunk, overlap):
    monkeypatch.setattr(token_counts, "CHUNK", chunk)
    monkeypatch.setattr(token_counts, "OVERLAP", overlap)
    counter = PieceCounter(model)
    assert counter.splits
    given = [t or "" for t in texts()]
    assert counter.count(given) == [len(counter.encoder.encode(t)) for t in given]


def test_counts_of_a_table(spark, model):
    given = [*texts(), "word " * 4096, "word " * 4095]
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(given)] + [(None, "no id", 0), (0, None, 0)],
                                  "doc_id bigint, text string, n_tokens int")
    rows = count_tokens(table, model).collect()
    encoder = PieceCounter(model).encoder
    want = [(i, len((t or "").encode()), n := len(encoder.encode(t or "")), n > 4096) for i, t in enumerate(given)]
    assert [tuple(r) for r in rows[:len(given)]] == want
    assert {r.over_limit for r in rows} == {True, False} and len(rows) == len(given) + 2
    assert count_tokens(table.limit(0), model).count() == 0
