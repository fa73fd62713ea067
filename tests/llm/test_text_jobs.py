"""Mixing, packing, language identification, page text, URL rules and quote links on small made-up rows."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from stridekit.llm.language_id import held_out, identify_language, keep_identified, learn_dictionaries
from stridekit.llm.mixing import BINS, mix_sources, mixed_documents
from stridekit.llm.packing import WordTokenizer, pack_documents
from stridekit.llm.page_text import extract_text, main_text
from stridekit.llm.quote_links import link_quotes
from stridekit.llm.url_filter import filter_urls


@pytest.fixture(scope="module")
def docs(spark, root):
    return spark.read.parquet(os.path.join(root, "documents.parquet"))


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (i % 7 + 1), "abc"[i % 3] if i % 10 else None) for i in range(300)] + [(300, None, "d"), (301, "", "a")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = mix_sources(table).collect()
    source = {i: s for i, _, s in rows}
    total = sum(r.size for r in got)
    targets = {source[r.doc_id]: r.target for r in got}
    assert len(got) == len(rows) and abs(sum(targets.values()) - 1.5 * total) < 1e-6
    for s, target in targets.items():
        taken = sum(r.taken for r in got if source[r.doc_id] == s)
        assert abs(taken - target) <= 1 and target <= 2 * sum(r.size for r in got if source[r.doc_id] == s) + 1e-6
    assert all(0 <= r.taken <= 2 * r.size for r in got)
    assert sorted(got) == sorted(mix_sources(table.repartition(5)).collect())
    assert mixed_documents(table).columns == table.columns
    assert mix_sources(table.limit(0)).count() == 0


def brute_targets(rows):
    """Target of each source: weights 3, 1, 2 in turn share one and a half epochs, but none gets more than two of its own."""
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split(" ")) * bool(text)
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    budget, target, open_ = 1.5 * sum(sizes.values()), {}, set(sizes)
    while open_:
        level = (budget - sum(target.values())) / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 2 * sizes[s]}
        target |= {s: 2 * sizes[s] for s in full} if full else {s: level * weight[s] for s in open_}
        open_ = open_ - full if full else set()
    return target


def test_targets_follow_the_weights_and_no_bin_is_hot(spark):
    """Made-up sources of very different size; nearly all texts are digits, whose quality is the lowest."""
    rows = [(i, " ".join(["12345"] * (i % 5 + 1)), "abcd"[min(i.bit_length() // 3, 3)]) for i in range(4000)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = mix_sources(table).collect()
    source = {i: s for i, _, s in rows}
    assert {source[r.doc_id]: round(r.target, 6) for r in got} == {s: round(t, 6) for s, t in brute_targets(rows).items()}
    keys = -np.log(np.random.default_rng(1).random(100_000)) / 0.05
    assert np.unique(np.floor(np.log(keys) * BINS), return_counts=True)[1].max() < 100


def test_packed_tokens_match_the_tokenizer(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = spark.createDataFrame([(10**6, None), (10**6 + 1, ""), (10**6 + 2, "It's 'RE 3½ — ΑΣ\x1c!'s ''d")], "doc_id bigint, text string")
    table = docs.filter("doc_id < 150").select("doc_id", "text").union(odd)
    texts = {r.doc_id: r.text or "" for r in table.collect()}
    tokenizer, sequences = Tokenizer.from_file(path), {}
    rows = pack_documents(table, path).collect()
    for r in rows:
        ids = tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids + [1]
        part = np.array(ids[r.start:r.start + r.length], "<u4")
        assert len(part) == r.length and r.start == 4096 * r.piece and zlib.crc32(part.tobytes()) == r.ids_crc32
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 4096
    assert {r.doc_id for r in rows} == set(texts)
    assert len(sequences) <= 1.02 * sum(r.length for r in rows) / 4096 + 1


def test_ids_match_the_tokenizer_for_every_character():
    """Each character alone and between letters, and special tokens inside texts."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    words = WordTokenizer(path)
    texts = ["a<|endoftext|>B c<|startoftext|>", "<|endoftext|>", "<|endoftext|><|endoftext|> x", " <|END|> <|endoftext |>"]
    chars = [chr(c) for c in range(1, 0x32000) if not 0xD800 <= c < 0xE000]
    texts += [f"{c} x{c}y {c}" for c in chars]
    for start in range(0, len(texts), 20_000):
        part = texts[start:start + 20_000]
        want = words.tokenizer.encode_batch(part, add_special_tokens=False)
        assert [t for t, ids, e in zip(part, words.encode(part), want) if ids.tolist() != e.ids] == []


def test_held_out_documents_get_their_language(spark, docs):
    dictionaries = learn_dictionaries(docs.filter(~held_out(docs["doc_id"])))
    got = identify_language(docs, dictionaries).filter("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.93
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "123 !?"), (4, "½ ² Ⅷ ⑨ ٣")], "doc_id bigint, text string")
    assert {(r.lang_pred, r.score, r.rejected) for r in identify_language(odd, dictionaries).collect()} == {("und", 0.0, True)}
    assert keep_identified(odd, dictionaries).count() == 0
    assert keep_identified(docs, dictionaries).count() > 0.98 * docs.count()
    assert identify_language(odd, {}).filter("rejected").count() == 4


def test_page_text_is_the_article(spark):
    page = ('<html><head><title>no</title></head><body><nav>Menu</nav><div class="ad">Buy {0}</div><div id="main">'
            '<h1>Title {0}</h1><p>One &amp; <b>two</b><br>three {0}<p>Four  {0}</div><div class="comments">Nice</div>'
            '<script>var a = "</p>";</script><footer>end</footer>')
    rows = [(i, "http://a.example/x", page.format(i)) for i in range(5)] + [(5, None, None), (6, "b", "")]
    got = {r.page_id: (r.text, r.n_chars) for r in extract_text(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    for i in range(5):
        text = f"Title {i}\nOne & two three {i}\nFour {i}"
        assert got[i] == (text, len(text))
    assert got[5] == got[6] == ("", 0)
    assert main_text("<div>" * 5000 + "deep") == "deep"


def test_page_text_keeps_content_whatever_its_element_is_called(spark):
    form = ('<body><form id="aspnetForm"><div class="search">Find {0}</div><div class="content no-sidebar"><p>All rights reserved'
            '<p>A long report about day {0} and all that came of it</div></form>')
    rows = [(i, "http://a.example/x", form.format(i)) for i in range(5)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {i: f"A long report about day {i} and all that came of it" for i in range(5)}


def test_page_text_keeps_every_slot_of_every_layout(spark):
    article = "<article><h1>Title {0}</h1><p>Lead {0}</p><div>" + "<p>Body {0} " + "word " * 80 + "</div></article>"
    other = "<article><div>Note {0}</div><section>" + "Report {0} " + "term " * 80 + "</section></article><div>Imprint</div>"
    rows = [(i, "http://a.example/x", (other if i > 8 else article).format(i)) for i in range(12)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {i: f"Note {i}\nReport {i} " + " ".join(["term"] * 80) if i > 8 else
                   f"Title {i}\nLead {i}\nBody {i} " + " ".join(["word"] * 80) for i in range(12)}


def test_url_rules_and_learned_verdicts(spark):
    urls = [None, "no scheme", "http://A.Com/x", "https://m.example.com/en/1", "https://www.example.com/en/1?q=/es/",
            "http://x.net/es/a#b", "http://net/fr/", "http://x.net/de/", "http://bnet/es/", "http://com", "http://b.com?x/"]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    got = {r.page_id: r for r in filter_urls(table).collect()}
    assert [got[i].rule for i in range(len(urls))] == [
        None, None, "com/", "example.com/en/", "www.example.com/en/", "net/es/", "net/fr/", None, None, None, None]
    assert [got[i].verdict for i in (2, 3, 4, 5, 6)] == ["allow", "block", "allow", "block", "block"]
    assert {r.verdict for r in got.values()} <= {"allow", "block"}
    assert (got[0].host, got[0].path, got[2].host, got[2].path, got[10].path) == ("", "", "a.com", "/x", "")
    assert {r.verdict for r in filter_urls(table.filter("page_id < 2")).collect()} == {"allow"}


def test_quotes_name_what_is_answered(spark):
    # Made-up chat turns with quotes as mail clients write them.
    rows = [(1, 0, "user", "Where shall we meet tomorrow?"),
            (1, 1, "assistant", "> Where shall we  meet tomorrow?\nAt the station, at nine."),
            (1, 2, "user", ">> Where shall we meet tomorrow?\n> At the station, at nine.\nSee you there then"),
            (2, 0, "user", "> At the station, at nine.\nWhich station do you mean?"), (2, 1, "user", None)]
    got = {(r.conv_id, r.turn): r for r in link_quotes(
        spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()}
    assert [(got[k].parent_conv, got[k].parent_turn, got[k].depth, got[k].thread_turn) for k in sorted(got)] == [
        (None, None, 0, 0), (1, 0, 1, 0), (1, 1, 2, 0), (1, 1, 2, 0), (None, None, 0, 1)]
    assert got[1, 2].text == "See you there then" and got[2, 1].text == ""


def test_only_quotes_are_dropped(spark):
    # Made-up chat turns: a prompt in code, a quote with its announcement, and a marked line that nobody said.
    rows = [(1, 0, "user", "Try this:\n>>> print(1)\n1"), (1, 1, "assistant", "On Tue, Ann wrote:\n> Try this:\n\nIt works."),
            (1, 2, "user", "She wrote:\n> an unknown line\nand then\n>It works.\nGood")]
    got = {r.turn: r.text for r in link_quotes(
        spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()}
    assert got == {0: "Try this:\n>>> print(1)\n1", 1: "It works.", 2: "She wrote:\n> an unknown line\nand then\nGood"}


def test_short_rewrapped_and_deeper_quotes_find_their_message(spark):
    # Made-up chat turns with quotes as mail clients write them.
    rows = [(1, 0, "user", "Shall we take the early train,\nor the one at noon? I can do both."), (1, 1, "assistant", "Yes."),
            (1, 2, "user", "> Yes.\nWhich one?"),
            (1, 3, "assistant", "> Shall we take\n> the early train, or the\n> one at noon?\nThe early one."),
            (1, 4, "user", "> This message is lost.\n> > The early one.\nFine"), (1, 5, "user", "> 好的。\nno"),
            (2, 0, "user", "> Yes.\nA new matter")]
    got = {(r.conv_id, r.turn): r.parent_turn for r in link_quotes(
        spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()}
    assert got == {(1, 0): None, (1, 1): None, (1, 2): 1, (1, 3): 0, (1, 4): 3, (1, 5): None, (2, 0): None}


def test_unknown_languages_and_random_letters_are_rejected(spark, docs):
    known = learn_dictionaries(docs.filter(~held_out(docs["doc_id"]) & (docs["lang"] != "es")))
    unknown = identify_language(docs.filter("lang = 'es' and length(text) > 1000"), known)
    assert unknown.agg(F.avg(F.col("rejected").cast("int"))).first()[0] > 0.8
    # Made-up letters without any language.
    draw = np.random.default_rng(2)
    noise = [(i, "".join(draw.choice(list("abcdefghijklmnopqrstuvwxyz    "), 3000))) for i in range(20)]
    assert keep_identified(spark.createDataFrame(noise, "doc_id bigint, text string"), known).count() == 0
