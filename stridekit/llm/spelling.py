"""Spelling variants: words that differ from a much more frequent word by one letter.

1. Words are counted over all texts.
2. A trie of the words and one of the reversed words give each beginning and
   each ending of a word an integer.  Tries are numbered from sorted words,
   in ranges, and nodes that go on from one range to the next are made one.
3. A word with one position left out is a pair (node of what is before, node
   of what is after), and so is a whole word cut between two letters.  Two
   words share a pair exactly if one replaced, or one inserted or deleted,
   letter leads from one to the other.  A pair has at most one word for each
   letter of the alphabet, so there are no large groups.
4. A word's form is its most frequent neighbour, if that is frequent enough,
   and forms are followed to the last.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridekit.llm.blocks import slices
from stridekit.llm.staging import stage

LETTERS = "A-Za-zÀ-ÿ"
SHORTEST = 7
LEAST = 2
RATIO = 10
HELD_WORDS = 1 << 18
WORDS_PER_TASK = 1 << 18
RANGE_BITS = 36
REPLACED, DELETED, WHOLE = range(3)


def count_words(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Runs of letters of at least ``shortest`` characters in ``docs`` (text), A-Z in lower case, with their number n."""
    run = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in slices(batches, 128):
            for text in batch.column("text").to_pylist():
                held.update(run.findall(text.encode().lower().decode()))
            if len(held) > HELD_WORDS:
                yield pa.RecordBatch.from_pydict({"word": list(held), "n": list(held.values())})
                held.clear()
        if held:
            yield pa.RecordBatch.from_pydict({"word": list(held), "n": list(held.values())})

    return (docs.filter("text is not null").select("text").mapInArrow(count, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _number_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the words of one sorted range and the nodes that they add to the trie; node 0 is the root."""
    at = node = TaskContext.get().partitionId() << RANGE_BITS
    last, path = "", [0]
    for batch in slices(batches, 4096):
        words, paths = batch.column("word").to_pylist(), []
        for word in words:
            same = 0
            for a, b in zip(word, last):
                if a != b:
                    break
                same += 1
            path = path[:same + 1] + list(range(node + 1, node + 1 + len(word) - same))
            node += len(word) - same
            last = word
            paths.append(path)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(range(at, at + len(words)), pa.int64()), pa.array(paths, pa.list_(pa.int64()))],
            [*batch.schema.names, "place", "path"])
        at += len(words)


def _seams(numbered: DataFrame) -> dict[int, int]:
    """Nodes that a range has numbered again, with the number they had in the range before.

    Two rows of each range reach the driver, its first and its last word.
    """
    row = F.struct("place", "word", "path")
    ends = (numbered.groupBy(F.shiftright("place", RANGE_BITS).alias("range"))
            .agg(F.min(row).alias("first"), F.max(row).alias("last")).orderBy("range").collect())
    same: dict[int, int] = {}
    for before, after in zip(ends, ends[1:]):
        for k, (a, b) in enumerate(zip(before.last.word, after.first.word), 1):
            if a != b:
                break
            same[after.first.path[k]] = same.get(before.last.path[k], before.last.path[k])
    return same


def trie_paths(words: DataFrame) -> DataFrame:
    """Number the trie of the distinct words in ``words`` (word, more columns).

    Adds place (ascends with the words in order of code points) and path: the
    nodes from the root to the whole word, one more than it has characters.
    """
    tasks = max(1, -(-words.count() // WORDS_PER_TASK))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in words.schema) + ", place bigint, path array<bigint>"
    numbered = stage(words.repartitionByRange(tasks, "word").sortWithinPartitions("word").mapInArrow(_number_range, schema),
                     "trie")
    same = _seams(numbered)
    if not same:
        return numbered
    old, new = (np.array(x, np.int64) for x in zip(*sorted(same.items())))

    def rename(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            path = batch.column("path")
            nodes = path.flatten().to_numpy()
            found = np.minimum(np.searchsorted(old, nodes), len(old) - 1)
            nodes = np.where(old[found] == nodes, new[found], nodes)
            lengths = np.diff(path.offsets.to_numpy())
            offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
            yield batch.set_column(batch.num_columns - 1, "path", pa.ListArray.from_arrays(offsets, pa.array(nodes)))

    return numbered.mapInArrow(rename, schema)


def _pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Node pairs of each word: around every position, and at every cut between positions.

    Of equal letters in a row only the first counts as deleted, as the others
    would leave the same word.
    """
    for batch in slices(batches, 1024):
        out = [[], [], [], [], []]
        for place, n, word, ahead, back in zip(*(batch.column(c).to_pylist() for c in ("place", "n", "word", "path", "back"))):
            size = len(word)
            back.reverse()
            out[0] += ahead[:-1] + ahead
            out[1] += back[1:] + back
            out[2] += [DELETED if a != b else REPLACED for a, b in zip(word, "\0" + word)] + [WHOLE] * (size + 1)
            out[3] += [place] * (2 * size + 1)
            out[4] += [n] * (2 * size + 1)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, PAIR_TYPES)], PAIR_NAMES)


PAIR_NAMES = ["ahead", "back", "kind", "place", "n"]
PAIR_TYPES = [pa.int64(), pa.int64(), pa.int8(), pa.int64(), pa.int64()]


def _whole_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Columns of a stream sorted by node pair, cut only where the pair changes."""
    held = None
    for batch in batches:
        rows = [c.to_numpy() for c in batch.columns]
        rows = rows if held is None else [np.concatenate(x) for x in zip(held, rows)]
        change = np.flatnonzero((rows[0][1:] != rows[0][:-1]) | (rows[1][1:] != rows[1][:-1]))
        cut = change[-1] + 1 if len(change) else 0
        held = [c[cut:] for c in rows]
        if cut:
            yield [c[:cut] for c in rows]
    if held is not None and len(held[0]):
        yield held


def _neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of a pair, how many neighbours it has there and the most frequent one.

    Rows come sorted by pair, then by falling n and place.
    """
    for ahead, back, kind, place, n in _whole_groups(batches):
        new = np.concatenate([[True], (ahead[1:] != ahead[:-1]) | (back[1:] != back[:-1])])
        group = np.cumsum(new) - 1
        shared = np.bincount(group)[group] > 1
        group, kind, place, n = group[shared], kind[shared], place[shared], n[shared]
        out = []

        def best(rows: np.ndarray, others: np.ndarray, count: np.ndarray) -> None:
            out.append((place[rows], count, n[others], place[others]))

        # Words that differ in the position left out: the first of a pair has the second as its best, all others the first.
        rows = np.flatnonzero(kind != WHOLE)
        starts = np.searchsorted(group[rows], group[rows])
        size = np.searchsorted(group[rows], group[rows], "right") - starts
        other = starts + (starts == np.arange(len(rows)))
        many = size > 1
        best(rows[many], rows[other[many]], size[many] - 1)
        # The one word that is what the others become when they lose a letter.
        longer, whole = np.flatnonzero(kind == DELETED), np.flatnonzero(kind == WHOLE)
        starts = np.searchsorted(group[longer], group[whole])
        size = np.searchsorted(group[longer], group[whole], "right") - starts
        best(whole[size > 0], longer[starts[size > 0]], size[size > 0])
        met = np.searchsorted(group[whole], group[longer])
        hit = np.append(group[whole], -1)[met] == group[longer]
        best(longer[hit], whole[met[hit]], np.ones(hit.sum(), np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["place", "near", "near_n", "near_place"])


def nearest_words(words: DataFrame) -> DataFrame:
    """Neighbours of each word of ``words`` (word, n): words one inserted, deleted or replaced character away.

    Returns word, n, place, n_near (number of neighbours, null if none) and
    best: near_n and place of the most frequent one, of equals the first.
    """
    ahead = stage(trie_paths(words), "tries")
    back = trie_paths(ahead.select(F.reverse("word").alias("word"), F.col("place").alias("of"))).select(
        "of", F.col("path").alias("back"))
    pairs = ahead.join(back, F.col("place") == F.col("of")).select("place", "n", "word", "path", "back").mapInArrow(
        _pairs, "ahead bigint, back bigint, kind tinyint, place bigint, n bigint")
    near = (pairs.repartition("ahead", "back").sortWithinPartitions("ahead", "back", F.desc("n"), "place")
            .mapInArrow(_neighbours, "place bigint, near bigint, near_n bigint, near_place bigint")
            .groupBy("place").agg(F.sum("near").alias("n_near"),
                                  F.max(F.struct("near_n", (-F.col("near_place")).alias("back"))).alias("best")))
    best = F.struct(F.col("best.near_n").alias("n"), (-F.col("best.back")).alias("place"))
    return ahead.select("word", "n", "place").join(near.withColumn("best", best), "place", "left")


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``forms`` (place, form) to the last form of each place: each round doubles the steps taken."""
    roots = stage(forms.withColumnRenamed("form", "root"), "roots")
    while True:
        on = roots.select(F.col("place").alias("root"), F.col("root").alias("next"))
        longer = stage(roots.join(on, "root", "left").select("place", F.coalesce("next", "root").alias("root"), "next"), "roots")
        if not longer.filter("next is not null").limit(1).count():
            return roots
        roots = longer.drop("next")


def group_spellings(docs: DataFrame, shortest: int = SHORTEST, least: int = LEAST, ratio: int = RATIO) -> DataFrame:
    """Group the spelling variants among the words of ``docs`` (text).

    Words are runs of Latin letters, A-Z taken as lower case, of at least
    ``shortest`` characters and ``least`` occurrences.  Returns word, form (its
    most frequent neighbour if that is at least ``ratio`` times as frequent;
    of equals the first in order of code points), root (the last of the forms
    that follow from it; the word itself if it has none), n, n_near (number of
    neighbours) and form_n.  ``ratio`` must be above 1, so that forms never
    lead back.  Null texts have no words; repeated rows count each; other
    columns are ignored; no words give an empty result.
    """
    words = stage(count_words(docs, shortest).filter(F.col("n") >= least), "words")
    near = stage(nearest_words(words), "near-words")
    forms = near.filter(F.col("best.n") >= ratio * F.col("n")).select(
        "place", F.col("best.place").alias("form"), F.col("best.n").alias("form_n"))
    forms = stage(forms, "forms")
    roots = last_forms(forms.drop("form_n"))
    names = near.select(F.col("place").alias("of"), F.col("word").alias("name"))
    named = (forms.join(roots, "place").join(names, F.col("form") == F.col("of")).drop("of", "form")
             .withColumnRenamed("name", "form").join(names, F.col("root") == F.col("of"))
             .select("place", "form", "form_n", F.col("name").alias("root")))
    return near.join(named, "place", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
