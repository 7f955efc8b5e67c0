"""Near duplicates by SimHash, joined through Golay-code keys.

Two 64-bit fingerprints that differ in at most three bits are found without
comparing all pairs.  A fingerprint is cut into segments of 23, 23 and 18
bits.  Three differing bits either fall one into each segment, and then one
half of the last segment is clean, or they leave one segment clean and
another with at most one differing bit.
Keys therefore combine a clean stretch, taken as it is, with Golay-code
indices that tolerate one differing bit.  Every key has at least 33 bits,
so keys stay selective on large corpora.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relscope.operators.components import connected_components
from relscope.llm.golay import probe_indices, store_index
from relscope.sources.workspace import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
_SEED = 42
_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash over the word shingles of a text; bits set in over half of the shingle hashes."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths)
    starts = ends - lengths
    last = min(shingle_words, len(words)) - 1
    spans = zip(starts[: len(words) - last].tolist(), (ends[last:] - 1).tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], _SEED) for a, b in spans], dtype="<u8")
    ones = np.zeros(64, np.int64)
    for block in range(0, len(hashes), _BLOCK):
        part = hashes[block : block + _BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every row, the fingerprint as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = (fingerprint(text.as_py(), shingle_words) for text in batch.column(1))
            prints = np.fromiter(values, np.uint64, len(batch)).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints)], names=["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint long")


def _keys(prints: np.ndarray, index: Callable[[np.ndarray], np.ndarray]) -> Iterator[np.ndarray]:
    """Arrays of keys for each fingerprint, one column per key and -1 for none.

    ``index`` gives the Golay indices of segments: one column to store
    fingerprints under, several to look them up.
    """
    prints = prints.view(np.uint64)
    segments = [(prints >> np.uint64(at) & np.uint64((1 << n) - 1)).astype(np.int64) for at, n in ((0, 23), (23, 23), (46, 18))]
    indices = [index(segment) for segment in segments]

    def tagged(tag: int, clean: np.ndarray, fuzzy: np.ndarray) -> np.ndarray:
        return np.where(fuzzy < 0, -1, tag << 56 | clean[:, None] << 24 | fuzzy)

    tag = 0
    for clean in range(3):
        for other in range(3):
            if clean != other:
                yield tagged(tag, segments[clean], indices[other])
                tag += 1
    first, second = indices[0][:, :, None], indices[1][:, None, :]
    both = np.where((first < 0) | (second < 0), -1, first << 12 | second).reshape(len(prints), -1)
    yield tagged(tag, segments[2] & 0x1FF, both)
    yield tagged(tag + 1, segments[2] >> 9, both)


def _key_rows(index: Callable[[np.ndarray], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy()
            for keys in _keys(prints, index):
                row, column = np.nonzero(keys >= 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[row, column]), pa.array(prints[row])], names=["key", "fingerprint"]
                )

    return run


def _stored(segment: np.ndarray) -> np.ndarray:
    return store_index(segment)[:, None]


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints that differ in at most ``max_bits`` (up to 3) bits."""
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must lie between 0 and 3")
    prints = prints.select("fingerprint")
    stored = prints.mapInArrow(_key_rows(_stored), "key long, a long")
    probes = prints.mapInArrow(_key_rows(probe_indices), "key long, b long")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    # Each fingerprint becomes many keys, which the planner doesn't foresee: it would broadcast a table that fills the driver.
    return stored.hint("merge").join(probes, (stored["key"] == probes["key"]) & near & (F.col("a") < F.col("b"))).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document with its SimHash fingerprint and its group.

    Documents are linked if their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the smallest doc_id reachable
    over links.  Words are what white space separates, with A to Z
    lower-cased.  A text with fewer words than a shingle is one shingle;
    null and empty texts have fingerprint zero and are linked like others.
    Rows that repeat an id stay; rows without an id join a group but never
    name it, so a group of only such rows has a null component_id.  Columns
    other than ``doc_id`` and ``text`` are not read.

    Columns: doc_id, fingerprint (16 hexadecimal digits), component_id.
    """
    prints = materialize(fingerprints(docs, shingle_words), "simhash-fingerprints")
    groups = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = materialize(groups, "simhash-distinct")
    # Components are sought among distinct fingerprints, so copies add nothing to the graph.
    components = connected_components(close_pairs(groups, max_bits))
    # These tables grow with the documents but compress well, so the planner would take large ones for small and broadcast them.
    group_ids = (
        groups.hint("merge").join(components, groups["fingerprint"] == components["node"], "left")
        .withColumn("component", F.coalesce("component", "fingerprint"))
        .select("fingerprint", "component", "first_id")
    )
    smallest = group_ids.groupBy("component").agg(F.min("first_id").alias("component_id"))
    group_ids = materialize(group_ids.hint("merge").join(smallest, "component").select("fingerprint", "component_id"), "simhash-groups")
    return prints.hint("merge").join(group_ids, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
