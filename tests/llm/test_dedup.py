"""Exact, near and passage deduplication against brute force on small made-up rows."""

import hashlib
import itertools
import random

import numpy as np
import pytest

from stridekit.llm import near_dedup, repeats, vector_dedup
from stridekit.llm.exact_dedup import deduplicate, keep_one_of_each
from stridekit.llm.near_dedup import near_duplicates
from stridekit.llm.repeats import remove_repeats
from stridekit.llm.vector_dedup import near_duplicate_vectors

ODD = [None, "", "", " ", "x", "x", "é ü", "a b", "A  b\n"]


def documents(spark, texts):
    """Rows with an extra column whose name an operator could use itself."""
    return spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, n int")


def words(seed, n):
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=draw.randint(2, 6))) for _ in range(n)]


def components(ids, links):
    of = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(of[a], of[b])
            changed |= of[a] != low or of[b] != low
            of[a] = of[b] = low
    return of


def near_copies():
    base = words(1, 120)
    texts = list(ODD)
    for i in range(40):
        copy = list(base)
        for k in random.Random(i).sample(range(120), i % 9):
            copy[k] = f"edit{i}-{k}"
        texts.append(" ".join(copy))
    return texts + [" ".join(words(50 + i, 60)) for i in range(20)]


@pytest.mark.parametrize("block_chars", [near_dedup.FAMILY_BLOCK_CHARS, 6000])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, block_chars):
    monkeypatch.setattr(near_dedup, "FAMILY_BLOCK_CHARS", block_chars)
    texts = near_copies()
    sets = []
    for t in texts:
        w = (t or "").lower().split() if (t or "").isascii() else (t or "").split()
        sets.append(set(zip(w, w[1:])) if len(w) > 1 else set(w))
    links = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    of = components(range(len(texts)), links)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(documents(spark, texts), 2).collect()}
    assert got == {i: (len(sets[i]), of[i], of[i] == i) for i in range(len(texts))}


@pytest.mark.parametrize("list_rows", [near_dedup.LIST_ROWS, 2])
def test_families_hold_pairs_that_come_first_in_no_list(spark, monkeypatch, list_rows):
    """Each value that the last two share is also in an earlier signature, unlike both."""
    monkeypatch.setattr(near_dedup, "LIST_ROWS", list_rows)
    signs = np.random.default_rng(5).integers(0, 2**32, (34, 32), dtype=np.uint32)
    signs[33, :26] = signs[32, :26]
    signs[range(26), range(26)] = signs[32, :26]
    classes = spark.createDataFrame([(i, bytearray(s.tobytes())) for i, s in enumerate(signs)], "rep bigint, signature binary")
    assert {tuple(r) for r in near_dedup.families(classes).collect()} == {(32, 32), (33, 32)}


def brute_cut(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = {}
    for i, b in enumerate(data):
        for k in range(len(b) - length + 1):
            seen.setdefault(b[k:k + length], []).append((i, k))
    gone = [np.zeros(len(b), bool) for b in data]
    for places in seen.values():
        for i, k in places if len(places) > 1 else []:
            gone[i][k:k + length] = True
    out = {}
    for i, (b, g) in enumerate(zip(data, gone)):
        spans = int((g & ~np.concatenate([[False], g[:-1]])).sum()) if len(g) else 0
        out[i] = (len(b), int(g.sum()), spans, hashlib.sha256(np.frombuffer(b, np.uint8)[~g].tobytes()).hexdigest())
    return out


@pytest.mark.parametrize("anchor_bytes", [repeats.ANCHOR_BYTES, 1])
def test_repeats_match_all_strings(spark, anchor_bytes):
    """With a limit of one byte, every anchor is halved and none is indexed."""
    passage = " ".join(words(2, 80))
    texts = [*ODD, *near_copies()[9:25], "ab" * 400, "é" * 300]
    for i in range(12):
        own = " ".join(words(100 + i, 60))
        texts.append(own + passage[i * 7:len(passage) - i * 5] + own[::-1])
    texts.append(texts[-1])
    got = remove_repeats(documents(spark, texts), anchor_bytes).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == brute_cut(texts, repeats.LENGTH)


def test_equal_texts_keep_the_largest_id(spark):
    texts = [*ODD, "long " * 5000, "long " * 5000]
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(t or "", []).append(i)
    want = {i: (max(v), len(v), i == max(v), hashlib.sha256(t.encode()).hexdigest()) for t, v in groups.items() for i in v}
    docs = documents(spark, texts)
    assert {r.doc_id: tuple(r)[1:] for r in deduplicate(docs).collect()} == want
    kept = keep_one_of_each(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(v) for v in groups.values())


@pytest.mark.parametrize("block_rows", [vector_dedup.BLOCK_ROWS, 16])
def test_vectors_match_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", block_rows)
    draw = np.random.default_rng(3)
    rows = [draw.normal(size=24).astype("f4").tolist() for _ in range(60)]
    rows += [(np.array(rows[i % 3]) + draw.normal(size=24) * (0.05 + 0.4 * (i % 4 == 0))).astype("f4").tolist() for i in range(60)]
    rows += [rows[0], rows[0], None, [0.0] * 24, [float("nan")] * 24, [None] * 24, []]
    usable = {i: np.array(r, float) / np.linalg.norm(r) for i, r in enumerate(rows)
              if r and None not in r and np.isfinite(r).all() and any(r)}
    links = [(a, b) for a, b in itertools.combinations(usable, 2) if usable[a] @ usable[b] >= 0.9]
    of = components(range(len(rows)), links)
    count = {i: sum(i in pair for pair in links) for i in range(len(rows))}
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id bigint, embedding array<float>")
    got = {r.vec_id: tuple(r)[1:] for r in near_duplicate_vectors(table).collect()}
    assert got == {i: (count[i], of[i], of[i] == i) for i in range(len(rows))}


def test_a_large_group_of_close_vectors_costs_work_in_proportion(spark, monkeypatch):
    """Rows that meet in blocks, for a group of close vectors and for one twice as large."""
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", 64)
    seen = []
    monkeypatch.setattr(vector_dedup, "visits", lambda rows, key, real=vector_dedup.visits: seen.append(
        (met := real(rows, key)).count()) or met)
    draw = np.random.default_rng(4)
    for n in (1000, 2000):
        rows = [(i, (np.ones(16) + 0.02 * draw.normal(size=16)).tolist()) for i in range(n)]
        got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")).collect()
        assert {(r.component_id, r.n_links) for r in got} == {(0, n - 1)}
    assert sum(seen) == 0


def test_vectors_of_two_widths_keep_their_links(spark):
    """Axis vectors of both widths fall into the same buckets."""
    rows = [[float(k == i // 2) + 0.01 * (i % 2) * (k == 9) for k in range(width)] for width in (64, 128) for i in range(8)]
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id bigint, embedding array<float>").coalesce(1)
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(table).collect()}
    assert got == {i: (1, i - i % 2) for i in range(16)}


@pytest.mark.parametrize("job", [deduplicate, near_duplicates, remove_repeats])
def test_empty_tables_give_empty_results(spark, job):
    assert job(documents(spark, ["x"]).limit(0)).count() == 0
