"""Large groups in blocks of bounded size.

A group that is too large for one task is cut into blocks by a hash.  Where
some of its rows must meet all others, they visit every block, in parties of
at most one block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def visits(rows: DataFrame, group: str) -> DataFrame:
    """Rows for the meetings of visitors and blocks, to be grouped by ``group``, at and party.

    ``rows`` has block (0 to blocks - 1), blocks and visits (true for rows
    that must meet the whole group).  The result has the same columns; there
    ``visits`` tells guests from the rows of the visited block.
    """
    kept = [c for c in rows.columns if c not in ("block", "blocks", "visits")]
    everywhere = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    guests = rows.filter("visits").select(*kept, everywhere.alias("at"), F.col("block").alias("party"),
                                          F.lit(True).alias("visits"))
    parties = guests.select(group, "at", "party").distinct()
    hosts = rows.withColumnRenamed("block", "at").join(parties, [group, "at"]).select(
        *kept, "at", "party", F.lit(False).alias("visits"))
    return guests.union(hosts)


def slices(batches: Iterable[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that few long texts are unpacked at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def sorted_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The runs of equal ``key`` in a sorted stream of batches, those of one row left out."""
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        starts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
        table = pa.Table.from_batches([batch])
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
            if held and keys[a] != last:
                if sum(map(len, held)) > 1:
                    yield pa.concat_tables(held)
                held = []
            if b < len(keys) and not held:
                if b - a > 1:
                    yield table.slice(a, b - a)
            else:
                held.append(table.slice(a, b - a))
                last = keys[a]
    if sum(map(len, held)) > 1:
        yield pa.concat_tables(held)
