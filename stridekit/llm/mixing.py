"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

Each source gets a share of the token budget by its weight, but never more
than a fixed number of epochs.  A source first contributes whole epochs.
The rest of its target is drawn without replacement: each document gets the
key -ln(u) / quality, where u is a fixed pseudo-random number of its id, and
documents are taken in the order of their keys until the target is met.

Prefix sums over a source run in two levels.  Keys fall into bins; a window
over the bin totals gives each bin its start, and a second window runs inside
one bin.  Bins are even steps of the key's logarithm.  Quality only shifts
that, so whatever the qualities are, no bin expects more than a part in
``2.7 * BINS`` of a source, and a large source is sorted in many pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridekit.llm.staging import stage

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
BINS = 1024  # for each factor of e between keys


def text_quality(text: Column) -> Column:
    """Share of letters and spaces among the characters, from 0.05 to 1; it scales the sampling keys."""
    letters = F.length(F.regexp_replace(text, r"[^\p{L}\s]+", ""))
    return F.greatest(F.lit(0.05), F.coalesce(letters / F.nullif(F.length(text), F.lit(0)), F.lit(0.05)))


def source_targets(sources: DataFrame, budget_share: float, max_epochs: float,
                   weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Targets for a table (source, source_size) of one row per source.

    Sources take the weights in turn, ordered by code point, null last.  The
    budget is shared by weight; what a source may not take beyond
    ``max_epochs`` times its size goes to the others by weight, until none is
    above its cap.  In the order of cap per weight that has a closed form: the
    first source whose cap is not exceeded fixes the level for all after it.
    """
    ranked = sources.withColumn("n", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("n") % len(weights)).cast("int") + 1)
    cap = F.col("source_size") * F.lit(float(max_epochs))
    order = Window.orderBy(F.col("cap") / F.col("weight"), "n")
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    left = (F.sum("source_size").over(everything) * F.lit(float(budget_share))
            - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
    shared = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = ranked.withColumns({"weight": weight, "cap": cap}).withColumn("level", left / shared)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    level = F.first(fits, ignorenulls=True).over(everything)
    target = F.least("cap", F.coalesce(level * F.col("weight"), F.col("cap")))
    return levels.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, budget_share: float = 1.5, max_epochs: float = 2.0,
                weights: tuple[float, ...] = WEIGHTS, seed: int = 7) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` has doc_id, text and source.  Returns doc_id, size (words),
    source_size, target and taken.  ``taken`` counts repeats: whole epochs
    plus the drawn part, where the last drawn document of a source is cut so
    that the source meets its target.  Null texts have size 0; a null source
    is a source of its own; repeated rows count each.  Ties are broken by id.
    An empty table gives an empty result; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    u = (F.pmod(F.xxhash64(F.col("doc_id"), F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    measured = stage(docs.select("doc_id", "source", F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("size"),
                                 (-F.log(u) / text_quality(text)).alias("key")), "mix-sizes")
    targets = source_targets(measured.groupBy("source").agg(F.sum("size").alias("source_size")),
                             budget_share, max_epochs, weights)
    binned = measured.withColumn("bin", F.floor(F.log("key") * BINS))
    bins = binned.groupBy("source", "bin").agg(F.sum("size").alias("bin_size"))
    start = F.coalesce(F.sum("bin_size").over(
        Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = (bins.withColumn("start", start).alias("b")
              .join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source")))
              .select(F.col("b.source").alias("of"), F.col("b.bin").alias("in_bin"), "start", "source_size", "target"))
    inside = Window.partitionBy("source", "bin").orderBy("key", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = (binned.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
              .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("bin") == F.col("in_bin"))))
    epochs = F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0))
    drawn = F.round(F.col("target") - epochs * F.col("source_size")) - F.col("start") - F.col("inside")
    taken = epochs * F.col("size") + F.least(F.greatest(drawn, F.lit(0)), F.col("size"))
    return placed.select("doc_id", "size", "source_size", "target", taken.cast("bigint").alias("taken"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of the mix: each document as often as the mix takes it, with all its columns.

    Texts stay whole, so the one cut document of a source is rounded to the
    nearer number of copies.  A document without words stays once.
    """
    plan = mix_sources(docs, **options).groupBy("doc_id").agg(F.max("size").alias("size"), F.max("taken").alias("taken"))
    copies = F.when(F.col("size") == 0, 1).otherwise(F.round(F.col("taken") / F.col("size"))).cast("int")
    plan = plan.select(F.col("doc_id").alias("of_id"), copies.alias("copies")).filter("copies > 0")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs["doc_id"].alias("row_id"))
    return (rows.join(plan, F.col("row_id").eqNullSafe(F.col("of_id")))
            .select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("row.*"))
