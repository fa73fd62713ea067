"""Spelling groups against all pairs of words."""

import random
import re
from collections import Counter

import pytest

from stridekit.llm import spelling
from stridekit.llm.spelling import group_spellings


def one_apart(a, b):
    """Whether one inserted, deleted or replaced character leads from a to b."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and a[same + (len(a) == len(b)):] == b[same + 1:]


def brute_groups(texts, shortest=7, least=2, ratio=10):
    runs = Counter("".join(c.lower() if c.isascii() else c for c in run)
                   for t in texts for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in runs.items() if len(w) >= shortest and k >= least}
    near = {w: [v for v in n if one_apart(w, v)] for w in n}
    best = {w: min(v, key=lambda x: (-n[x], x)) for w, v in near.items() if v}
    form = {w: b for w, b in best.items() if n[b] >= ratio * n[w]}
    out = {}
    for w in n:
        root = w
        while root in form:
            root = form[root]
        out[w] = (form.get(w), root, n[w], len(near[w]), n.get(form.get(w)))
    return out


def misspelled_texts():
    """Made-up words and their variants; some are a chain of variants, each ten times as frequent as the one before."""
    draw = random.Random(4)
    words = ["aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "baaaaaaa", "éclairs", "Éclairs", "eclairs"]
    words += ["".join(draw.choices("abÀÿ", k=draw.randint(6, 9))) for _ in range(150)]
    texts = [" ".join(draw.choices(words, k=200)).upper() if i % 3 else "1".join(draw.choices(words, k=200)) for i in range(8)]
    chain = ["wanderer", "wandarer", "wandarar", "vandarar"]
    return texts + ["-".join([w] * 2 * 11 ** (3 - i)) for i, w in enumerate(chain)] + [None, "", "× ÷ 12 ßß", "shorter once"]


@pytest.mark.parametrize("words_per_task", [spelling.WORDS_PER_TASK, 9])
def test_groups_match_all_pairs_of_words(spark, monkeypatch, words_per_task):
    """With few words to a task, the trie is numbered in many ranges."""
    monkeypatch.setattr(spelling, "WORDS_PER_TASK", words_per_task)
    texts = misspelled_texts()
    table = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in group_spellings(table).collect()}
    assert got == brute_groups(texts)
    assert got["vandarar"][:2] == ("wandarar", "wanderer")


def test_no_words_give_no_groups(spark):
    table = spark.createDataFrame([(None,), ("",), ("short words",)], "text string")
    assert group_spellings(table).count() == 0 and group_spellings(table.limit(0)).count() == 0
