"""Alignment of page trees by simple tree matching.

Two trees match only if their roots have the same label.  Their children are
then aligned in order so that the most nodes match below them.  Pages of a
host are merged into one wrapper: nodes that match become one slot, all
others are added where they stand.  Equal subtrees match as a whole, and
scores are remembered, so pages of one template cost little.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

TEXT = 0
REMEMBERED = 1 << 18


class Tree(NamedTuple):
    """A node with its children; ``shape`` is equal for equal trees."""

    label: int
    children: tuple
    shape: int
    size: int
    texts: int


def tree(label: int, children: Iterable[Tree] = ()) -> Tree:
    children = tuple(children)
    return Tree(label, children, hash((label, *[c.shape for c in children])), 1 + sum(c.size for c in children),
                sum(c.texts for c in children) + (label == TEXT))


def to_bytes(top: Tree) -> bytes:
    """The tree as label and number of children of each node, parents first."""
    out, stack = array("q"), [top]
    while stack:
        node = stack.pop()
        out.extend((node.label, len(node.children)))
        stack.extend(reversed(node.children))
    return out.tobytes()


def from_bytes(data: bytes) -> Tree:
    numbers = array("q", data)
    done: list[Tree] = []
    for i in range(len(numbers) - 2, -1, -2):
        n = numbers[i + 1]
        children = done[len(done) - n:][::-1]
        del done[len(done) - n:]
        done.append(tree(numbers[i], children))
    return done[0]


_scores: dict[tuple[int, int], int] = {}


def score(a: Tree, b: Tree) -> int:
    """Number of node pairs in the best matching of two trees."""
    if a.label != b.label:
        return 0
    if a.shape == b.shape:
        return a.size
    key = (a.shape, b.shape)
    found = _scores.get(key)
    if found is None:
        if len(_scores) > REMEMBERED:
            _scores.clear()
        found = _scores[key] = 1 + sum(score(a.children[i], b.children[j]) for i, j in aligned(a.children, b.children))
    return found


def aligned(xs: tuple, ys: tuple) -> list[tuple[int, int]]:
    """Positions of the children that are matched, in order.

    Equal trees at both ends can be matched first: no other choice gives more.
    """
    first, ends = 0, min(len(xs), len(ys))
    while first < ends and xs[first].shape == ys[first].shape:
        first += 1
    last = 0
    while last < ends - first and xs[-1 - last].shape == ys[-1 - last].shape:
        last += 1
    n, m = len(xs) - first - last, len(ys) - first - last
    best = [[0] * (m + 1) for _ in range(n + 1)]
    for i in range(n - 1, -1, -1):
        row, below, x = best[i], best[i + 1], xs[first + i]
        for j in range(m - 1, -1, -1):
            row[j] = max(below[j], row[j + 1], below[j + 1] + score(x, ys[first + j]))
    pairs = [(k, k) for k in range(first)]
    i = j = 0
    while i < n and j < m:
        gain = score(xs[first + i], ys[first + j])
        if gain and best[i][j] == best[i + 1][j + 1] + gain:
            pairs.append((first + i, first + j))
            i, j = i + 1, j + 1
        elif best[i][j] == best[i + 1][j]:
            i += 1
        else:
            j += 1
    return pairs + [(len(xs) - k, len(ys) - k) for k in range(last, 0, -1)]


def merge(a: Tree, b: Tree) -> Tree:
    """One tree with the nodes of both; those that match are one."""
    if a.shape == b.shape:
        return a
    children, i, j = [], 0, 0
    for x, y in [*aligned(a.children, b.children), (len(a.children), len(b.children))]:
        children += [*a.children[i:x], *b.children[j:y]]
        if x < len(a.children):
            children.append(merge(a.children[x], b.children[y]))
        i, j = x + 1, y + 1
    return tree(a.label, children)


def merge_all(trees: Iterable[Tree]) -> Tree:
    """The wrapper of several pages, the largest first, so that the result doesn't depend on their order."""
    return reduce(merge, sorted(trees, key=lambda t: (-t.size, t.shape)))


def text_slots(wrapper: Tree, page: Tree, at: int = 0) -> list[int | None]:
    """For each text of ``page``, in order, its slot in ``wrapper``; None where nothing matches."""
    if page.label == TEXT:
        return [at]
    starts = [at + 1]
    for child in wrapper.children:
        starts.append(starts[-1] + child.size)
    met = {j: i for i, j in aligned(wrapper.children, page.children)}
    out: list[int | None] = []
    for j, child in enumerate(page.children):
        if j in met:
            out += text_slots(wrapper.children[met[j]], child, starts[met[j]])
        else:
            out += [None] * child.texts
    return out
