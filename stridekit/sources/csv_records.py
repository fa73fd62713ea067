"""Records of CSV files whose quoted cells may span lines, with every file read by many tasks.

Files are read as lines, in blocks.  Whether a line begins inside a quoted
cell depends on the lines before it, but all that a line can do is to leave
that open, to settle it, or to turn it round.  So each block is summed up for
both cases, the few sums of a file say how each of its blocks begins, and
only then are lines put together to records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

QUOTED = r'(?:[^"]|"")*+'
WHOLE_CELLS = rf'(?:(?:"{QUOTED}"[^,]*+|[^",][^,]*+|),)*+'
OPENS = rf'\A{WHOLE_CELLS}"{QUOTED}\z'                              # outside before, inside after
STAYS = rf'\A{QUOTED}(?:"[^,]*+,{WHOLE_CELLS}"{QUOTED})?+\z'        # inside before, inside after
BLOCK = ["path", "block"]


def _follow(rows: DataFrame, keys: list[str], order: str, opens: str, stays: str) -> DataFrame:
    """Adds ``if_outside`` and ``if_inside``: whether each row begins inside a cell, for both ways its group can begin.

    ``opens`` and ``stays`` say whether a row ends inside a cell after it
    began outside or inside of one.
    """
    upto = Window.partitionBy(*keys).orderBy(order)
    turns = F.sum((F.col(opens) & ~F.col(stays)).cast("int")).over(upto)
    settled = F.when(F.col(opens) == F.col(stays), F.col(opens).cast("int") + F.col("_turns"))
    rows = rows.withColumn("_turns", turns).withColumn("_settled", F.last(settled, ignorenulls=True).over(upto))

    def before(start: int) -> Column:
        after = (F.coalesce("_settled", F.lit(start)) + F.col("_turns")) % 2 == 1
        return F.lag(after, 1, bool(start)).over(upto)
    return rows.withColumn("if_outside", before(0)).withColumn("if_inside", before(1)).drop("_turns", "_settled")


def _ends_inside(begins: str) -> Column:
    """Whether a block ends inside a cell: what its last line makes of its own beginning."""
    return F.max_by(F.when(F.col(begins), F.col("stays")).otherwise(F.col("opens")), "place")


def read_records(spark: SparkSession, base: str, names: list[str]) -> DataFrame:
    """Every record of the files below ``base`` with one of the ``names``: path, number (from 1) and record.

    Cells are parted by commas and quoted by ``"``, which is doubled inside
    them.  Lines end with a line feed.  Empty lines between records don't count.
    """
    lines = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", True)
             .option("pathGlobFilter", "{" + ",".join(names) + "}").text(base)
             .select(F.input_file_name().alias("path"), F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"),
                     F.col("value").rlike(OPENS).alias("opens"), F.col("value").rlike(STAYS).alias("stays")))
    lines = _follow(lines, BLOCK, "place", "opens", "stays")
    text = ~F.col("line").isin("", "\r")
    blocks = lines.groupBy(*BLOCK).agg(
        _ends_inside("if_outside").alias("opens"), _ends_inside("if_inside").alias("stays"),
        F.count_if(text & ~F.col("if_outside")).alias("begun_outside"), F.count_if(text & ~F.col("if_inside")).alias("begun_inside"))
    begun = F.when(F.col("if_outside"), F.col("begun_inside")).otherwise(F.col("begun_outside"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = _follow(blocks, ["path"], "block", "opens", "stays").select(
        *BLOCK, F.col("if_outside").alias("from_inside"), F.coalesce(F.sum(begun).over(earlier), F.lit(0)).alias("before"))
    inside = F.when(F.col("from_inside"), F.col("if_inside")).otherwise(F.col("if_outside"))
    upto = Window.partitionBy(*BLOCK).orderBy("place")
    numbered = (lines.join(blocks, BLOCK).withColumn("inside", inside).filter(F.col("inside") | text)
                .withColumn("number", F.col("before") + F.sum((~F.col("inside")).cast("int")).over(upto)))
    parts = F.array_sort(F.collect_list(F.struct("block", "place", "line")))
    return numbered.groupBy("path", "number").agg(F.array_join(F.transform(parts, lambda p: p.line), "\n").alias("record"))
