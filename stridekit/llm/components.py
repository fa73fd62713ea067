"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridekit.llm.staging import stage


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id for each id in ``links`` (a, b), as rows (id, component).

    Every round hangs the larger neighbours of each node, then the smaller
    ones, below its smallest neighbour, until only stars are left; the number
    of rounds grows with the logarithm of the longest chain.  The smallest
    neighbour is an aggregate, so a node with very many links is combined
    before it is shuffled.  Each round's links are staged.
    """
    links = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .filter("a != b").distinct())
    links, before = stage(links, "links"), None
    while True:
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = (both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(low.filter("low < a").select("a", F.col("low").alias("b"))).distinct())
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(low, "a").filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(low.select("a", F.col("low").alias("b"))).distinct())
        links = stage(small, "links")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
