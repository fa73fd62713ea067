"""Main texts of made-up pages, and tree matching against all possible matchings."""

import random

from stridekit.llm import page_text
from stridekit.llm.page_text import extract_text, main_text
from stridekit.llm.tree_matching import TEXT, from_bytes, merge_all, score, text_slots, to_bytes, tree


def brute_score(a, b):
    """Most node pairs over every way to match the children in order."""
    def best(xs, ys):
        if not xs or not ys:
            return 0
        return max(best(xs[1:], ys), best(xs, ys[1:]), brute_score(xs[0], ys[0]) + best(xs[1:], ys[1:]))

    return 0 if a.label != b.label else 1 + best(a.children, b.children)


def test_scores_are_the_best_of_all_matchings():
    draw = random.Random(6)

    def made_up(depth):
        return tree(draw.choice([TEXT, 1, 2]) if depth else 1, [made_up(depth - 1) for _ in range(draw.randint(0, 3))] if depth else [])

    trees = [made_up(3) for _ in range(60)]
    for a, b in zip(trees, trees[1:]):
        assert score(a, b) == score(b, a) == brute_score(a, b)
        assert from_bytes(to_bytes(a)) == a
    for root in (0, 1, 2):
        same = [t for t in trees if t.label == root]
        whole = merge_all(same)
        assert whole == merge_all(same[::-1]) and all(whole.size >= t.size for t in same)


def test_texts_find_their_slot_whatever_stands_between():
    text, p, ad = tree(TEXT), tree(2, [tree(TEXT)]), tree(3, [tree(TEXT)])
    wrapper = merge_all([tree(1, [p, ad, text]), tree(1, [p, text])])
    assert text_slots(wrapper, tree(1, [p, ad, text])) == [2, 4, 5]
    assert text_slots(wrapper, tree(1, [p, text])) == [2, 5]
    assert text_slots(wrapper, tree(1, [tree(9, [text, text]), text])) == [None, None, 5]


def texts(spark, html):
    rows = [(i, "http://a.example/x", h, 0) for i, h in enumerate(html)]
    return [r.text for r in extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string, text int")).orderBy("page_id").collect()]


def test_sentences_shared_headings_and_quotations_stay_whole(spark):
    page = ('<div id="top">Our site</div><article><h1>Dish {0}</h1><p>Use a <span class="search">search</span> engine for {0}</p>'
            '<h2>Ingredients</h2><p>{0} eggs</p><blockquote><p>Best {0} ever</p><footer>Guest {0}</footer></blockquote></article>'
            '<p><a class="share">Share</a> <a class="share">Send</a></p><div>All rights reserved</div><footer>End {0}</footer>')
    want = "Dish {0}\nUse a search engine for {0}\nIngredients\n{0} eggs\nBest {0} ever\nGuest {0}"
    assert texts(spark, [page.format(i) for i in range(6)]) == [want.format(i) for i in range(6)]


def test_results_do_not_depend_on_how_trees_are_grouped(spark, monkeypatch):
    html = [f'<div>Site</div><main>{"".join(f"<p>Part {i} {j}</p>" for j in range(i % 7 + 1))}</main><div>Imprint</div>' for i in range(20)]
    whole = texts(spark, html)
    monkeypatch.setattr(page_text, "TREES_PER_TASK", 2)
    assert texts(spark, html) == whole == ["\n".join(f"Part {i} {j}" for j in range(i % 7 + 1)) for i in range(20)]


def test_odd_pages(spark):
    assert texts(spark, [None, "", "<p>same</p>", "<p>same</p>", "x" * 10**6]) == ["", "", "same", "same", "x" * 10**6]
    assert texts(spark, [None])[0] == "" and main_text("<div>" * 5000 + "deep") == "deep"
    assert extract_text(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0
