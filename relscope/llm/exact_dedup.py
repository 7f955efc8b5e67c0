"""Exact duplicates by an extendible-hash index kept in shared files.

Every text gets a 64-bit key and a 256-bit digest; texts themselves are
never shuffled.  The index's directory looks at the leading bits of a key:
it starts with one bucket for all keys and doubles until no bucket holds
more than ``capacity`` entries, splitting only the overfull ones, so each
bucket is a range of keys as narrow as its contents need.  Tasks own ranges
of buckets and find the copies in them: equal keys form a chain, in which
texts are told apart by the bytes of their digests.  Copies are counted
before they are sent to an owner, so a text that makes up a third of the
corpus costs it no more rows than any other.

All of it is DataFrame expressions: no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relscope.sources.workspace import materialize

#: The directory never has more than 2 ** MAX_DEPTH entries; a bucket at that depth may grow beyond the capacity.
MAX_DEPTH = 16

#: Entries that a bucket holds before it is split.
BUCKET_CAPACITY = 10_000

#: Entries that copies of one text make before an owner merges them.
_PARTS = 64

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_buckets(index: DataFrame, capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """The directory of an index with a ``key`` column: one row per leaf that has entries.

    ``leaf`` is the first MAX_DEPTH bits of a key, ``depth`` how many of
    them its bucket looks at, and ``bucket`` the first leaf of that bucket.
    """
    leaves = index.groupBy(_leaf("key").alias("leaf")).agg(F.count("*").alias("entries"))
    levels = leaves.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(MAX_DEPTH))))
    first = F.expr(f"shiftleft(shiftright(leaf, {MAX_DEPTH} - depth), {MAX_DEPTH} - depth)")
    sized = levels.withColumn("bucket", first).withColumn(
        "entries", F.sum("entries").over(Window.partitionBy("depth", "bucket"))
    )
    fits = sized.filter((F.col("entries") <= capacity) | (F.col("depth") == MAX_DEPTH))
    return fits.groupBy("leaf").agg(F.min(F.struct("depth", "bucket")).alias("at")).select("leaf", "at.depth", "at.bucket")


def exact_duplicates(docs: DataFrame, capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """One row per document with the document that stays for its text.

    Texts are equal if they are the same after lower-casing A to Z; a null
    text counts as empty.  Of equal texts the row with the largest
    ``doc_id`` stays; rows without an id count in ``group_size`` but stay
    only in a group without any id, where ``keep_id`` is null.  Rows that
    repeat an id are judged alike.  No documents give no rows, and columns
    other than ``doc_id`` and ``text`` are not read.

    Columns: doc_id, keep_id, group_size, kept, text_sha256, bucket,
    bucket_depth.
    """
    text = F.translate(F.coalesce("text", F.lit("")), _UPPER, _LOWER)
    pages = docs.select("doc_id", F.xxhash64(text).alias("key"), F.sha2(text, 256).alias("text_sha256"))
    pages = materialize(pages, "dedup-pages")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(_PARTS)).alias("part")
    counted = pages.groupBy("key", "text_sha256", part).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    counted = materialize(counted.drop("part"), "dedup-entries")
    directory = split_buckets(counted, capacity)
    owned = counted.join(F.broadcast(directory), _leaf("key") == F.col("leaf")).drop("leaf").repartitionByRange("bucket", "key")
    # The owners' ranges hold all entries of a key, so this grouping moves nothing.
    index = owned.groupBy("bucket", "key", "text_sha256", "depth").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
    index = materialize(index, "dedup-index")
    return (
        pages.join(index, ["key", "text_sha256"])
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "text_sha256",
            "bucket",
            F.col("depth").alias("bucket_depth"),
        )
    )


def _leaf(key: str) -> F.Column:
    return F.shiftrightunsigned(key, 64 - MAX_DEPTH).cast("int")
