"""Cutting a corpus into shards of nearly equal size.

Texts are put in the order of a 64-bit hash, so equal texts are neighbours,
and grouped by the leading bits of that hash. The groups are atomic and their
number is fixed, so their sizes fit on the driver whatever the corpus holds.
The smallest shard capacity for which a greedy fill needs no more than the
wanted number of shards is found by binary search, and the order is cut there.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Leading hash bits that make one atomic group.
GROUP_BITS = 16
#: Parts in which the slots of a shard are numbered side by side.
NUMBERING_PARTS = 1024


def cut_groups(sizes: list[int], shards: int) -> list[int]:
    """First group of every shard but the first, for the smallest capacity that
    holds the ordered ``sizes`` in ``shards`` contiguous runs."""

    def cuts(capacity: int) -> list[int]:
        starts, held = [], 0
        for i, size in enumerate(sizes):
            if held + size > capacity:
                starts.append(i)
                held = 0
            held += size
        return starts

    low, high = max([0, *sizes]), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        if len(cuts(middle)) < shards:
            high = middle
        else:
            low = middle + 1
    return cuts(low)


def assign_shards(docs: DataFrame, size: Column, text: Column, shards: int = 8, id_column: str = "doc_id") -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    ``size`` is what the shards should hold equally much of. Equal texts always
    share a shard; a null text counts as empty. The largest shard exceeds an even
    share by no more than one group of texts. Rows with a null id, repeated rows
    and empty tables need no special care. Columns named ``shard`` or ``slot``
    are replaced; all others are kept.
    """
    group = F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), 64 - GROUP_BITS)
    totals = docs.groupBy(group.alias("g")).agg(F.sum(size).alias("n")).collect()  # at most 2 ** GROUP_BITS rows
    sizes = [0] * (1 << GROUP_BITS)
    for row in totals:
        sizes[row.g] = row.n or 0
    shard = sum(((group >= start).cast("int") for start in cut_groups(sizes, shards)), F.lit(0))
    part = F.pmod(F.xxhash64(id_column, size), F.lit(NUMBERING_PARTS)).cast("int")
    # The row is one column, so that none of its own can clash with those added here.
    row = F.struct(*(c for c in docs.columns if c not in ("shard", "slot"))).alias("row")
    placed = docs.select(row, shard.alias("shard"), part.alias("part"))

    counts = placed.groupBy("shard", "part").count()
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("shard", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))
    own = Window.partitionBy("shard", "part").orderBy(f"row.{id_column}")
    # At most shards * NUMBERING_PARTS rows are broadcast.
    numbered = placed.withColumn("own", F.row_number().over(own)).join(F.broadcast(firsts), ["shard", "part"])
    return numbered.select("row.*", "shard", (F.col("first") + F.col("own") - 1).alias("slot"))
