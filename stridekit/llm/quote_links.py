"""Linking quotations to the messages they come from.

Lines that start with ``>`` quote an earlier message; more marks quote a
deeper level.  Consecutive lines of one level are a passage.  Every passage is
normalised and hashed as a whole, by line and by sentence, and joined to the
message that first said it in its own words, so a quote that was re-wrapped
still finds its origin.  The first level names the message that is answered,
which gives each message its place in a tree of replies; where that message
is missing, the next level takes its place.  The quotes that were found, and
the lines that announce them, can then be dropped without losing who answers
whom.  Marked lines that quote no message, such as a prompt in a piece of
code, stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridekit.llm.staging import stage

LOOSE_MARKS = r"(?dm)^[\t ]+(?=>)|(?<=>)[\t ]+(?=>)|\r(?=\n)"
EMPTY_LINES = r"(?dm)^[>\t ]*\n"
PASSAGE = r"(?dm)^(>*+)[^\n]*+(?:\n\1(?!>)[^\n]*+)*+"
SENTENCE_END = r"(?<=[.!?…])\s+|(?<=[。！？])"
MIN_LETTERS = 8
# A run of marked lines, or of lines without marks.
SEGMENT = r"(?dm)^[\t ]*>[^\n]*+(?:\n[\t ]*>[^\n]*+)*+|^(?![\t ]*>)[^\n]*+(?:\n(?![\t ]*>)[^\n]*+)*+"
# The line by which mail clients announce a quote, in four languages.
ANNOUNCED = r"(?i)(?:^|\n)[^\n]*\b(?:wrote|schrieb|a écrit|escribió)\b[^\n]*:\s*$"


def normalised(line: Column) -> Column:
    """Letters and digits in lower case: what stays alike when a line is quoted, re-wrapped or re-encoded."""
    return F.lower(F.regexp_replace(line, r"[^\p{L}\p{N}]+", ""))


def _units(parts: Column, kind: str, lines: Column) -> Column:
    """Hash and number of letters of each part; a part that is found counts for ``lines`` lines."""
    return F.transform(F.transform(parts, normalised), lambda said: F.struct(
        F.lit(kind).alias("kind"), F.xxhash64(said).alias("hash"), F.length(said).alias("letters"), lines.alias("lines")))


def segments(text: Column) -> Column:
    """A message as runs of lines, those with quotation marks apart from the others."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(SEGMENT), F.lit(0))


def message_units(messages: DataFrame) -> DataFrame:
    """Passages, lines and sentences of each message: conv_id, turn, segment, level (0: own words), kind, hash, letters, lines."""
    runs = messages.select("conv_id", "turn", F.posexplode(segments(F.col("text"))).alias("segment", "text"))
    text = F.regexp_replace(F.regexp_replace("text", LOOSE_MARKS, ""), EMPTY_LINES, "")
    passages = runs.select("conv_id", "turn", "segment", F.explode(F.regexp_extract_all(text, F.lit(PASSAGE), F.lit(0))).alias("passage"))
    lines = F.split("passage", "\n")
    sentences = F.split(F.regexp_replace("passage", r"\n>*", " "), SENTENCE_END)
    one = F.lit(1)
    units = F.concat(_units(F.array("passage"), "passage", F.size(lines)), _units(lines, "line", one),
                     _units(sentences, "sentence", one))
    return (passages.select("conv_id", "turn", "segment", F.length(F.regexp_extract("passage", "^>*", 0)).alias("level"), F.inline(units))
            .filter("letters > 0"))


def own_words(text: Column, quotes: Column) -> Column:
    """A message without its quotes and their announcements, trimmed; ``quotes`` has the places of the segments that quote."""
    runs = segments(text)
    is_quote = lambda i: F.array_contains(quotes, i)
    kept = F.transform(runs, lambda run, i: F.when(is_quote(i), F.lit(None)).when(
        is_quote(i + 1), F.regexp_replace(run, ANNOUNCED, "")).otherwise(run))
    return F.regexp_replace(F.array_join(kept, "\n"), r"^\s+|\s+$", "")


def answered_messages(messages: DataFrame) -> DataFrame:
    """The message that each message answers: conv_id, turn, parent (conv_id, turn), quoted_lines and quotes (segments).

    What is quoted counts for the first message of its conversation that has
    it as own words, or else, from ``MIN_LETTERS`` letters on, for the first
    of all conversations.  Origins are reduced to one row per hash before the
    join, so a line that a third of all messages share joins like any other.
    The parent is the earlier message with the most quoted lines of the first
    level that is found; ties go to the latest.  Where lines were re-wrapped,
    whole passages or sentences count instead.
    """
    units = stage(message_units(messages), "message-units")
    place = F.struct("conv_id", "turn")
    own = units.filter("level = 0")
    near = own.groupBy("conv_id", "hash").agg(F.min("turn").alias("near_turn"))
    far = own.filter(F.col("letters") >= MIN_LETTERS).groupBy("hash").agg(F.min(place).alias("far"))
    quoted = units.filter("level > 0").groupBy("conv_id", "turn", "level", "kind", "hash").agg(
        F.sum("lines").alias("lines"), F.collect_set("segment").alias("segments"))
    in_conversation = F.when(F.col("near_turn") < F.col("turn"), F.struct("conv_id", F.col("near_turn").alias("turn")))
    found = (quoted.join(near, ["conv_id", "hash"], "left").join(far, "hash", "left")
             .select("conv_id", "turn", "level", "kind", "lines", "segments", F.coalesce(in_conversation, "far").alias("parent"))
             .filter(F.col("parent") < place))
    votes = (found.groupBy("conv_id", "turn", "level", "parent", "kind").agg(
                 F.sum("lines").alias("lines"), F.flatten(F.collect_set("segments")).alias("segments"))
             .groupBy("conv_id", "turn", "level", "parent").agg(
                 F.max("lines").alias("quoted_lines"), F.flatten(F.collect_set("segments")).alias("segments")))
    best = F.max(F.struct((-F.col("level")).alias("nearness"), "quoted_lines", "parent")).alias("best")
    quotes = F.array_distinct(F.flatten(F.collect_set("segments"))).alias("quotes")
    return votes.groupBy("conv_id", "turn").agg(best, quotes).select("conv_id", "turn", "best.parent", "best.quoted_lines", "quotes")


def reply_order(answers: DataFrame) -> DataFrame:
    """Root and depth of every message in ``answers``, by doubling the step up the tree until all are at their root."""
    place = F.struct("conv_id", "turn").alias("place")
    steps = stage(answers.select(place, F.col("parent").alias("root"), F.lit(1).alias("depth"), F.lit(True).alias("moved")),
                  "reply-steps")
    while steps.filter("moved").limit(1).count():
        up = steps.select(F.col("place").alias("root"), F.col("root").alias("above"), F.col("depth").alias("more"))
        further = steps.filter("moved").join(up, "root", "left").select(
            "place", F.coalesce("above", "root").alias("root"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("above").isNotNull().alias("moved"))
        steps = stage(steps.filter("not moved").union(further.select(*steps.columns)), "reply-steps")
    return steps.select("place.*", "root", "depth")


def link_quotes(messages: DataFrame) -> DataFrame:
    """Conversations in reply order without quotes, one row per row of ``messages`` (conv_id, turn, role, text).

    Returns conv_id, turn, role, thread_conv and thread_turn (the message
    that began the exchange), depth (0 there), parent_conv and parent_turn
    (the answered message, or null), quoted_lines and text (own words, and
    marked lines that quote nothing known).
    Sorted by thread and depth, each answer follows what it answers.  A
    message that quotes nothing known begins a thread.  Null and empty texts
    quote nothing; repeated rows stay; other columns are ignored.
    """
    answers = stage(answered_messages(messages), "answers")
    tree = answers.join(reply_order(answers), ["conv_id", "turn"])
    quotes = F.coalesce("quotes", F.array().cast("array<int>"))
    return (messages.select("conv_id", "turn", "role", "text").join(tree, ["conv_id", "turn"], "left")
            .withColumn("text", own_words(F.col("text"), quotes))
            .select("conv_id", "turn", "role",
                    F.coalesce("root.conv_id", "conv_id").alias("thread_conv"),
                    F.coalesce("root.turn", "turn").alias("thread_turn"),
                    F.coalesce("depth", F.lit(0)).alias("depth"),
                    F.col("parent.conv_id").alias("parent_conv"), F.col("parent.turn").alias("parent_turn"),
                    F.coalesce("quoted_lines", F.lit(0)).alias("quoted_lines"), "text"))
