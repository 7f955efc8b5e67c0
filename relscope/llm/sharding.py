"""Shards of nearly equal size that never separate equal texts.

Documents are ordered by a hash of their text, and BINS equal ranges of
that hash are the atomic groups: equal texts share a hash and so a group.
The shard boundaries come from the ordered group sizes alone, a table of
fixed size, by a search for the smallest capacity that suffices.

All work on documents is DataFrame expressions: no Python runs on the
executors.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relscope.sources.workspace import materialize

#: Number of atomic groups, and thus of rows that the planning of boundaries reads.
BINS = 1 << 16

#: Bytes counted for each document besides its text.
ROW_BYTES = 8


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """Cut ordered group sizes into contiguous shards whose largest is as small as possible.

    Returns the index of the first group of every shard but the first.
    A binary search finds the least capacity for which filling shards
    greedily needs no more than ``shards``.  Any cuts that leave every
    remaining stretch feasible reach that capacity; each is placed where
    the shard comes nearest to an equal part of what is left.
    """
    sums = [0, *accumulate(sizes)]
    groups = len(sizes)

    def needed(capacity: int) -> int:
        at = count = 0
        while at < groups:
            at = bisect_right(sums, sums[at] + capacity) - 1
            count += 1
        return count

    low, high = max([-(-sums[-1] // shards), *sizes]), sums[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if needed(middle) <= shards else (middle + 1, high)

    earliest = [groups]  # where the last shards may begin, filled greedily from the end
    for _ in range(shards - 1):
        earliest.append(bisect_left(sums, sums[earliest[-1]] - low))
    cuts, at = [], 0
    for left in range(shards, 1, -1):
        aim = sums[at] + (sums[-1] - sums[at]) / left
        near = bisect_left(sums, aim)
        if near > at and aim - sums[near - 1] < sums[near] - aim:
            near -= 1
        latest = bisect_right(sums, sums[at] + low) - 1
        at = min(max(near, earliest[left - 1], at), latest)
        cuts.append(at)
    return cuts


def balanced_shards(docs: DataFrame, shards: int = 24, bins: int = BINS) -> DataFrame:
    """Assign every document to one of ``shards`` shards and a slot in it.

    Equal texts share a shard.  A null text has no bytes and shares a shard
    with the empty ones.  Rows that repeat an id get slots of their own; no
    documents give no rows; columns other than ``doc_id`` and ``text`` are
    not read.  If one text makes up more than a shard's part, its shard is
    as large as that text demands and the others share the rest evenly.

    Columns: doc_id, size (bytes of the text plus 8), text_crc32, shard,
    slot (gapless from 0 within the shard).
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(bins)).cast("int").alias("bin"),
    )
    # Ordering by id within a group lets a hot text spread over many tasks.
    rows = rows.repartitionByRange("bin", "doc_id").sortWithinPartitions("bin", "doc_id")
    rows = materialize(rows.withColumn("place", F.monotonically_increasing_id()), "shard-rows")

    sizes = [0] * bins
    for row in rows.groupBy("bin").agg(F.sum("size").alias("size")).toLocalIterator():
        sizes[row["bin"]] = row["size"]
    cuts = minimax_cuts(sizes, shards)
    shard = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= F.col("bin"))) if cuts else F.lit(0)
    rows = rows.withColumn("shard", shard.cast("int"))

    # Places count up within each of the written partitions, so a slot is a
    # place less the first one of its run plus the rows of the runs before.
    run = F.shiftrightunsigned("place", 33)
    runs = rows.groupBy("shard", run.alias("run")).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    runs = runs.selectExpr(
        "shard", "run", "first - (sum(n) over (partition by shard order by run) - n) as start"
    )
    return (
        rows.withColumn("run", run)
        .join(F.broadcast(runs), ["shard", "run"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("start")).alias("slot"))
    )
