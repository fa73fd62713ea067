"""Main text of web pages by wrapper induction.

Pages of one host share templates.  Their trees are merged into a wrapper by
tree matching (see ``tree_matching``), and every text of a page gets its slot
there.  A text that four fifths of the pages with a slot have in it, and at
least three, is constant; what varies is content.  Constant text is template
unless it stands between content, as a heading inside an article does.

Menus, adverts, comments and the like vary too.  Their tags and class names
are hints: such an element is left out unless it holds most of the varying
text of the pages that have it.  A sentence is never cut, whatever its parts
are called.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stridekit.llm.blocks import slices
from stridekit.llm.staging import stage
from stridekit.llm.tree_matching import TEXT, Tree, from_bytes, merge_all, text_slots, to_bytes, tree
from stridekit.llm.url_filter import url_host

DEEPEST = 256
TREES_PER_TASK = 512
BLOCK = "struct<slot:bigint,said:bigint,text:string,hints:array<bigint>>"
RAW = "script|style|textarea|title|noscript|template|svg|iframe"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|$)|<({RAW})\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*>.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}
BOILERPLATE_TAGS = {"nav", "footer", "aside", "head", "button", "select", "dialog", "menu"}
QUOTING_TAGS = {"blockquote", "figure", "td"}  # whose header or footer belongs to what they hold
HINT_TAGS = {"header", "form"}
BOILERPLATE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "header", "menu", "nav",
    "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "related", "replies", "search",
    "share", "sharing", "sidebar", "skip", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
CLOSES_P = {"p", "div", "ul", "ol", "dl", "table", "section", "article", "main", "blockquote", "pre", "h1", "h2", "h3",
            "h4", "h5", "h6", "hr", "form", "nav", "header", "footer", "aside", "figure"}


class Node:
    """An element and its children (elements and texts) in order.

    ``label`` stands for its tag and names, ``path`` for those from the root,
    and ``hints`` for the paths of the elements around it, itself included,
    that look like boilerplate.  ``quoted`` tells whether it is in a quotation,
    a figure or a table cell.
    """

    __slots__ = ("tag", "label", "path", "hints", "quoted", "parts")

    def __init__(self, tag: str, label: int = 1, path: int = 0, hints: tuple[int, ...] = (), quoted: bool = False):
        self.tag, self.label, self.path, self.hints, self.quoted, self.parts = tag, label, path, hints, quoted, []


def path_hash(above: int, name: str) -> int:
    return int.from_bytes(blake2b(f"{above} {name}".encode(errors="replace"), digest_size=8).digest(), "little", signed=True)


element_path = lru_cache(1 << 16)(path_hash)


def _child(parent: Node, tag: str, attributes: str) -> Node:
    names = " ".join(m.strip("\"'") for m in NAMES.findall(attributes)) if "=" in attributes else ""
    words = [w for w in re.split(r"[^a-z]+", names.lower()) if w]
    name = " ".join([tag, *words])
    path = element_path(parent.path, name)
    own = parent.quoted and tag in ("header", "footer")
    hinted = (tag in HINT_TAGS and not own) or tag not in ("main", "article") and not BOILERPLATE_NAMES.isdisjoint(words)
    return Node("div" if own else tag, element_path(1, name), path, (*parent.hints, path) if hinted else parent.hints,
                parent.quoted or tag in QUOTING_TAGS)


def parse(html: str) -> Node:
    """The page as a tree; unclosed and misplaced tags are taken as browsers do in the common cases.

    Elements nested deeper than ``DEEPEST`` are kept side by side."""
    top = Node("html")
    open_: list[Node] = [top]
    at = 0
    for m in TOKEN.finditer(html):
        if m.start() > at:
            open_[-1].parts.append(html[at:m.start()])
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if m[2]:
            for i in range(len(open_) - 1, 0, -1):
                if open_[i].tag == tag:
                    del open_[i:]
                    break
            continue
        if tag in ("html", "body"):
            if open_[-1].tag == "head":
                open_.pop()
            continue
        if tag in CLOSES_P:
            for i in range(len(open_) - 1, 0, -1):
                if open_[i].tag == "p":
                    del open_[i:]
                    break
                if open_[i].tag not in INLINE:
                    break
        elif tag in ("li", "tr", "td", "th", "dt", "dd", "option") and open_[-1].tag == tag:
            open_.pop()
        node = _child(open_[-1], tag, m[4])
        open_[-1].parts.append(node)
        if tag not in VOID and not m[4].endswith("/") and len(open_) < DEEPEST:
            open_.append(node)
    open_[-1].parts.append(html[at:])
    return top


class Block(NamedTuple):
    """A text without inner blocks, and the paths around it that look like boilerplate."""

    text: str
    hints: tuple[int, ...]


def blocks(top: Node) -> tuple[Tree, list[Block]]:
    """The tree of blocks below ``top``, and their texts in page order; white space inside a block is one space.

    Elements that never hold content, such as menus, are left out.  A block
    all of whose words stand in inline elements that look like boilerplate
    looks like it too.
    """
    out: list[Block] = []
    run: list[str] = []
    hinted: list[tuple[int, ...]] = []  # for each word of the run, the hints around it
    inside, children = top, []
    open_: list[tuple[Node, list[Tree]]] = []

    def close() -> None:
        text = " ".join(unescape("".join(run)).split())
        if text:
            out.append(Block(text, min(hinted, key=len, default=inside.hints)))
            children.append(tree(TEXT))
        run.clear()
        hinted.clear()

    stack: list = [(p, top.hints) for p in reversed(top.parts)]
    while stack:
        part, hints = stack.pop()
        if part is None:
            close()
            done = tree(inside.label, children)
            inside, children = open_.pop()
            children.append(done)
        elif isinstance(part, str):
            run.append(part)
            if not part.isspace():
                hinted.append(hints)
        elif part.tag == "br":
            run.append(" ")
        elif part.tag not in BOILERPLATE_TAGS:
            if part.tag not in INLINE or any(isinstance(p, Node) and p.tag not in INLINE for p in part.parts):
                close()
                open_.append((inside, children))
                stack.append((None, ()))
                inside, children = part, []
            stack.extend((p, part.hints) for p in reversed(part.parts))
    close()
    return tree(top.label, children), out


def chosen(found: list[Block], constant: list[bool], content: set[int]) -> str:
    """The content among the blocks of a page, one per line.

    ``content`` has the paths that hold content though they look like
    boilerplate.  Where nothing varies, the constant text stays, and where
    everything looks like boilerplate, that.
    """
    likely = [i for i, b in enumerate(found) if content.issuperset(b.hints)]
    varying = [i for i in likely if not constant[i]]
    if varying:
        likely = [i for i in likely if varying[0] <= i <= varying[-1]]
    return "\n".join(found[i].text for i in likely or range(len(found)))


def main_text(html: str | None) -> str:
    """Text of a page by itself, without what looks like boilerplate."""
    found = blocks(parse(html or ""))[1]
    return chosen(found, [False] * len(found), set())


def _map_rows(rows: DataFrame, function: Callable, schema: str) -> DataFrame:
    """Apply ``function`` to each row, few pages at a time."""
    types = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 128):
            out = [function(*row) for row in zip(*(c.to_pylist() for c in batch.columns))]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), types)], schema=types)

    return rows.mapInArrow(run, schema)


def host_wrappers(pages: DataFrame) -> DataFrame:
    """The merged tree of all pages of each host of ``pages`` (host, html): host and tree.

    Different trees are merged in groups, and the results again, so the work
    on a large host is shared.
    """
    trees = _map_rows(pages, lambda host, html: (host, to_bytes(blocks(parse(html))[0])), "host string, tree binary")
    trees = stage(trees.distinct(), "page-trees")
    while True:
        sizes = trees.groupBy("host").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
        if sizes.isEmpty():
            return trees
        party = F.pmod(F.xxhash64("tree"), F.ceil(F.col("n") / TREES_PER_TASK)).alias("party")
        shared = trees.join(sizes, "host").select("host", "tree", party)
        merged = shared.groupBy("host", "party").applyInPandas(_merged, "host string, tree binary")
        trees = stage(trees.join(sizes, "host", "left_anti").union(merged), "page-trees")


def _merged(group: pd.DataFrame) -> pd.DataFrame:
    whole = merge_all(map(from_bytes, group["tree"]))
    return pd.DataFrame({"host": group["host"].iloc[:1], "tree": [to_bytes(whole)]})


@lru_cache(1024)
def _wrapper(data: bytes) -> Tree:
    return from_bytes(data)


_known_slots: dict[tuple[int, int], list[int | None]] = {}


def _slots(wrapper: Tree, page: Tree) -> list[int | None]:
    """:func:`text_slots`, remembered for pages of the same tree."""
    key = (wrapper.shape, page.shape)
    if key not in _known_slots:
        if len(_known_slots) > 1 << 14:
            _known_slots.clear()
        _known_slots[key] = text_slots(wrapper, page)
    return _known_slots[key]


def page_slots(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """The blocks of every page of ``pages`` (page_id, url, html, host), each with its slot in the host's wrapper."""
    def read(page_id: int | None, url: str | None, host: str | None, html: str | None, wrapper: bytes | None) -> tuple:
        page, found = blocks(parse(html or ""))
        slots = _slots(_wrapper(wrapper), page) if wrapper else [None] * len(found)
        return page_id, url, host, [{"slot": s, "said": path_hash(0, b.text), "text": b.text, "hints": b.hints}
                                    for s, b in zip(slots, found)]

    rows = pages.join(wrappers, "host", "left").select("page_id", "url", "host", "html", "tree")
    return _map_rows(rows, read, f"page_id bigint, url string, host string, blocks array<{BLOCK}>")


def host_rules(found: DataFrame) -> DataFrame:
    """What is constant on each host, as slot and text, and which paths hold content though they look like boilerplate."""
    marks = F.transform("blocks", lambda b: F.struct(b["slot"].alias("slot"), b["said"].alias("said"), b["hints"].alias("hints"),
                                                     F.length(b["text"]).alias("n_chars")))
    block = (found.select("host", F.xxhash64("blocks.said", "blocks.slot").alias("page"), marks.alias("marks"))
             .dropDuplicates(["host", "page"]).select("host", "page", F.inline("marks")))
    block = stage(block, "page-blocks")
    having = block.groupBy("host", "slot").agg(F.count_distinct("page").alias("pages")).filter("pages > 2 and slot is not null")
    constant = stage(block.groupBy("host", "slot", "said").count().filter("count > 2").join(having, ["host", "slot"])
                     .filter("5 * count >= 4 * pages").select("host", "slot", "said"), "template")
    varying = block.join(constant, ["host", "slot", "said"], "left_anti")
    whole = varying.groupBy("host", "page").agg(F.sum("n_chars").alias("whole"))
    held = (varying.select("host", "page", "n_chars", F.explode("hints").alias("hint"))
            .groupBy("host", "page", "hint").agg(F.sum("n_chars").alias("part")))
    content = (held.join(whole, ["host", "page"]).groupBy("host", "hint")
               .agg(F.sum("part").alias("part"), F.sum("whole").alias("whole")).filter("2 * part > whole"))
    return (constant.groupBy("host").agg(F.collect_set(F.struct("slot", "said")).alias("template"))
            .join(content.groupBy("host").agg(F.collect_set("hint").alias("content")), "host", "full"))


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (page_id, url, html).

    Returns page_id, url, text and n_chars.  Blocks stand in page order, one
    per line.  A null or empty page has an empty text.  A page whose host has
    no template is read as a whole, without boilerplate.  Repeated rows are
    read each; other columns are ignored; an empty table gives an empty result.
    """
    rows = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host"))
    wrappers = host_wrappers(rows.filter("html is not null and host is not null").select("host", "html"))
    found = stage(page_slots(rows, wrappers), "page-slots")

    def choose(page_id: int | None, url: str | None, given: list[dict], template: list[dict] | None, content: list[int] | None) -> tuple:
        constant = {(t["slot"], t["said"]) for t in template or ()}
        text = chosen([Block(b["text"], b["hints"]) for b in given], [(b["slot"], b["said"]) in constant for b in given], set(content or ()))
        return page_id, url, text, len(text)

    judged = found.join(stage(host_rules(found), "wrappers"), "host", "left")
    return _map_rows(judged.select("page_id", "url", "blocks", "template", "content"), choose,
                     "page_id bigint, url string, text string, n_chars bigint")
