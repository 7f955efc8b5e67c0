"""Removes lines that many documents share, from a corpus that documents join and leave.

An index counts exactly in how many documents each line stands.  Batches of
new and deleted documents add to and take from the counts.  Lines found in
many documents are members of cuckoo filters, one for each range of keys; a
batch only moves the lines that have crossed the limit in or out, so
deleting documents brings back the lines that they had made common.

Filters are small enough to lie on every executor, so documents are cleaned
where they are read.  The few lines that pass for common without being so
are found by holding every line of the index against the filters.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relscope.llm import mapped_arrays
from relscope.llm.batches import BatchFolder, complete_tables
from relscope.llm.cuckoo import CuckooFilter
from relscope.llm.words import text_array
from relscope.sources.workspace import materialize

#: Documents that a line stands in before it is common.
LEAST_DOCUMENTS = 10

#: Ranges of keys, as a power of two; each has a filter of its own, changed by one task.
SHARD_BITS = 6

#: Distinct lines that a task counts before it hands them on.
_COUNTED_LINES = 1 << 18

_COUNTS = "high long, low long, n long"
_FILTERS = "shard int, table binary, rest binary, members long, batches array<string>"


def line_keys(text: str) -> list[bytes]:
    """A key of 128 bits for each line, the same whatever white space is around it and the case of A to Z; empty for empty lines."""
    lines = text.encode().lower().split(b"\n")
    return [xxhash.xxh3_128_digest(line) if (line := part.strip()) else b"" for part in lines]


def _halves(keys: bytes) -> np.ndarray:
    return np.frombuffer(keys, "<u8").reshape(-1, 2)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents each line stands in, of the documents that a task reads."""

    def rows(counts: Counter) -> pa.RecordBatch:
        keys = _halves(b"".join(counts)).astype(np.int64)
        numbers = np.fromiter(counts.values(), np.int64, len(counts))
        return pa.RecordBatch.from_arrays([pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array(numbers)], names=["high", "low", "n"])

    counts = Counter()
    for batch in batches:
        for text in text_array(batch.column(0)):
            counts.update(set(line_keys(text.as_py())))
            if len(counts) > _COUNTED_LINES:
                counts.pop(b"", None)
                yield rows(counts)
                counts.clear()
    counts.pop(b"", None)
    yield rows(counts)


def _change_filter(key: tuple, before: pa.Table, changes: pa.Table) -> pa.Table:
    """A shard's filter after lines have become common or ceased to be."""
    values = changes["low"].to_numpy().view(np.uint64)
    step = changes["step"].to_numpy()
    if len(before):
        table = np.frombuffer(before["table"][0].as_buffer(), np.uint32).reshape(-1, 4).copy()
        members = before["members"][0].as_py() + int(step.sum())
        found = CuckooFilter(table, np.frombuffer(before["rest"][0].as_buffer(), np.uint32).reshape(-1, 2))
    else:
        members = len(values)
        found = CuckooFilter.with_room(2 * members)
    found.remove(values[step < 0])
    found.add(values[step > 0])
    return pa.table(
        {
            "shard": pa.array([key[0].as_py()], pa.int32()),
            "table": pa.array([found.table.tobytes()], pa.binary()),
            "rest": pa.array([found.rest.tobytes()], pa.binary()),
            "members": pa.array([members], pa.int64()),
        }
    )


class _CommonLines:
    """The filters on an executor."""

    def __init__(self, files: tuple[str, ...]) -> None:
        arrays = mapped_arrays.load(files)
        self.filters = {int(n.split("-")[1]): CuckooFilter(arrays[n], arrays[n.replace("table", "rest")]) for n in arrays if n.startswith("table")}

    def hold(self, keys: np.ndarray) -> np.ndarray:
        found = np.zeros(len(keys), dtype=bool)
        shards = (keys[:, 0] >> np.uint64(64 - SHARD_BITS)).astype(np.int64)
        order = np.argsort(shards, kind="stable")
        bounds = np.searchsorted(shards[order], np.arange((1 << SHARD_BITS) + 1))
        for shard, common in self.filters.items():
            rows = order[bounds[shard] : bounds[shard + 1]]
            found[rows] = common.holds(keys[rows, 1])
        return found


@lru_cache(maxsize=1)
def _common_lines(files: tuple[str, ...]) -> _CommonLines:
    return _CommonLines(files)


class LineIndex:
    """Counts and filters of lines, kept in a folder that all executors share.

    ``folder`` belongs to one index; ``least_documents`` must not change
    between uses of it.  Interrupted or repeated calls do no harm: a batch
    counts once, by its name, and filters are brought up to date from the
    batches that they lack.
    """

    def __init__(self, spark: SparkSession, folder: str, least_documents: int = LEAST_DOCUMENTS) -> None:
        self.spark, self.folder, self.least = spark, folder, least_documents
        self.batches = BatchFolder(spark, f"{folder}/counts")

    def commit(self, batch: str, inserted: DataFrame | None = None, deleted: DataFrame | None = None) -> bool:
        """Count the ``text`` of new and of deleted documents; False if a batch of that name was committed before.

        Each row is a document.  Null texts count as empty and, like all
        empty lines, are never common.
        """
        parts = [(docs, sign) for docs, sign in ((inserted, 1), (deleted, -1)) if docs is not None]
        counts = self.spark.createDataFrame([], _COUNTS)
        for docs, sign in parts:
            counts = counts.union(docs.select("text").mapInArrow(_count, _COUNTS).withColumn("n", F.col("n") * sign))
        return self.batches.add(batch, counts.groupBy("high", "low").agg(F.sum("n").alias("n")).filter("n <> 0"))

    def counts(self) -> DataFrame:
        """Documents that each line stands in now: high and low (the halves of its key), n."""
        return self._counts([]).select("high", "low", "n").filter("n <> 0")

    def _counts(self, before: list[str]) -> DataFrame:
        """Counts now (n) and after the named batches alone (earlier)."""
        rows = self.spark.createDataFrame([], f"{_COUNTS}, earlier long")
        for old in (True, False):
            paths = [path for batch, path in self.batches.tables().items() if (batch in before) == old]
            if paths:
                earlier = F.col("n") if old else F.lit(0).cast("long")
                rows = rows.union(self.spark.read.schema(_COUNTS).parquet(*paths).withColumn("earlier", earlier))
        return rows.groupBy("high", "low").agg(F.sum("n").alias("n"), F.sum("earlier").alias("earlier"))

    def filters(self) -> DataFrame:
        """The filters of common lines, after all batches."""
        read = self.spark.read.schema(_FILTERS)
        newest, known = None, []
        for path in complete_tables(self.spark, f"{self.folder}/filters"):
            row = read.parquet(path).select("batches").first()
            if row and len(row["batches"]) > len(known):
                newest, known = path, row["batches"]
        batches = list(self.batches.tables())
        if newest and set(batches) == set(known):
            return read.parquet(newest)
        counts = self._counts(known)
        shard = F.shiftrightunsigned("high", 64 - SHARD_BITS).cast("int")
        step = (F.col("n") >= self.least).cast("int") - (F.col("earlier") >= self.least).cast("int")
        counts = counts.select(shard.alias("shard"), "low", step.alias("step"), (F.col("n") >= self.least).alias("common"))
        before = read.parquet(newest) if newest else self.spark.createDataFrame([], _FILTERS)
        changes = materialize(counts.filter("step <> 0 or common"), "line-changes")
        # A filter that would be too full is made anew from the counts.
        sizes = changes.filter("common").groupBy("shard").agg(F.count("*").alias("now"))
        full = before.join(F.broadcast(sizes), "shard").filter(F.col("now") * 5 > F.octet_length("table")).select("shard")
        kept = before.join(full, "shard", "left_anti")
        old = F.broadcast(kept.select("shard", F.lit(True).alias("old")))
        changes = changes.join(old, "shard", "left").filter("if(old, step <> 0, common)")
        changes = changes.withColumn("step", F.expr("if(old, step, 1)")).select("shard", "low", "step")
        changed = kept.drop("batches").groupBy("shard").cogroup(changes.groupBy("shard")).applyInArrow(_change_filter, _FILTERS.rsplit(",", 1)[0])
        path = f"{self.folder}/filters/{uuid.uuid4().hex}"
        changed.withColumn("batches", F.array(*map(F.lit, batches)).cast("array<string>")).write.parquet(path)
        return read.parquet(path)

    def clean(self, docs: DataFrame) -> DataFrame:
        """One row per document with its text without common lines.

        A line is common if at least ``least_documents`` documents of the
        index have it, apart from white space around it and the case of A
        to Z.  The documents should be in the index; of others, two lines
        in a billion may be taken for common.  Null texts count as one
        empty line.  Rows that repeat an id are all cleaned; columns other
        than ``doc_id`` and ``text`` are not read.

        Columns: doc_id, n_lines, n_dropped, text (the other lines, as they
        were).
        """
        kind = docs.schema["doc_id"].dataType.simpleString()
        filters = self.filters()
        tables = [
            filters.select(F.concat(F.lit(f"{part}-"), "shard").alias("name"), part, F.lit(width).alias("width"))
            for part, width in (("table", 4), ("rest", 2))
        ]
        files = mapped_arrays.ship(tables[0].union(tables[1]).mapInArrow(_pack, mapped_arrays.SCHEMA), "line-filters")

        def pass_for_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = np.stack([column.to_numpy().view(np.uint64) for column in batch.columns], axis=1)
                yield batch.filter(pa.array(_common_lines(files).hold(keys)))

        # About one line in a billion, at any size.
        rare = self.counts().filter(F.col("n") < self.least).select("high", "low")
        wrong = {np.array(row, np.int64).astype("<i8").tobytes() for row in rare.mapInArrow(pass_for_common, "high long, low long").collect()}

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = [text.as_py() for text in text_array(batch.column(1))]
                keys = [line_keys(text) for text in texts]
                filled = [key for row in keys for key in row if key]
                held = _common_lines(files).hold(_halves(b"".join(filled)))
                common = {filled[i] for i in np.flatnonzero(held)} - wrong
                kept = []
                for text, row in zip(texts, keys, strict=True):
                    lines = text.split("\n")
                    if not common.isdisjoint(row):
                        lines = [line for line, key in zip(lines, row, strict=True) if key not in common]
                    kept.append((len(row), len(row) - len(lines), "\n".join(lines)))
                columns = [pa.array(column, k) for column, k in zip(zip(*kept, strict=True), (pa.int64(), pa.int64(), pa.string()), strict=True)]
                if kept:
                    yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_lines", "n_dropped", "text"])

        return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_lines long, n_dropped long, text string")


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        arrays = [
            mapped_arrays.packed(np.frombuffer(data.as_buffer(), np.uint32).reshape(-1, width.as_py()))
            for data, width in zip(batch.column(1), batch.column(2), strict=True)
        ]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(arrays, pa.binary())], names=["name", "data"])
