"""Benchmark passages in training texts, found by winnowed fingerprints.

Winnowing keeps, of every GUARANTEE - GRAM + 1 consecutive word grams, the
one with the smallest hash.  Two texts that share GUARANTEE consecutive
words share a whole such window and so keep the same gram: joining the
fingerprints of documents and benchmark items misses no shared passage
while comparing about two grams in seven.  A shared gram makes the item
passages that keep it candidates, which are compared word by word with the
document's text.  Documents meet passages, not items: one that thousands of
items share is one candidate, and only the passages found are traced back
to their items.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relscope.llm.words import ALNUM, Words, split_words, text_array
from relscope.sources.workspace import materialize

#: Shared passages of this many words are always found.
GUARANTEE = 10
GRAM = 5

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def _kept_grams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Of every GUARANTEE consecutive words of a text, the gram hash to keep and the first word's number."""
    window = GUARANTEE - GRAM + 1
    hashes, starts = words.grams(GRAM)
    if len(hashes) < window:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    least = np.lib.stride_tricks.sliding_window_view(hashes, window).min(axis=1)
    first = starts[: len(least)]
    whole = words.doc[first] == words.doc[starts[window - 1 :]]
    return least[whole], first[whole]


def winnow(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Selected gram hashes and the text that each comes from; none for texts below GUARANTEE words."""
    least, first = _kept_grams(words)
    doc = words.doc[first]
    new = np.ones(len(least), dtype=bool)
    new[1:] = (least[1:] != least[:-1]) | (doc[1:] != doc[:-1])
    return least[new], doc[new]


def _fingerprints(short: Iterable[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (id, gram, hash) of a batch of (id, text).

    ``gram`` is 0 for winnowed grams.  ``short`` lists the lengths of items
    below GUARANTEE words, for which all grams of that length are needed.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column(1), ALNUM):
                ids = batch.column(0)[words.rows]
                for gram in (0, *short):
                    hashes, doc = words.grams(gram) if gram else winnow(words)
                    doc = words.doc[doc] if gram else doc
                    columns = [ids.take(pa.array(doc)), pa.array(np.full(len(doc), gram, np.int32)), pa.array(hashes.view(np.int64))]
                    yield pa.RecordBatch.from_arrays(columns, names=["id", "gram", "hash"])

    return run


def _item_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (item, gram, hash, passage) of a batch of (id, text).

    A passage is the stretch of neighbouring windows that keep the same
    gram, or the whole of an item below GUARANTEE words.
    """
    for batch in batches:
        texts = text_array(batch.column(1))
        for words in split_words(batch.column(1), ALNUM):
            spelled = [_WORD.findall(text.as_py().encode().lower()) for text in texts[words.rows]]
            kept, first = _kept_grams(words)
            new = np.flatnonzero(np.r_[True, (kept[1:] != kept[:-1]) | (np.diff(first) != 1)][: len(kept)])
            found = [(0, kept[new], first[new], np.diff(np.r_[new, len(kept)]) + GUARANTEE - 1)]
            for length in range(1, GUARANTEE):
                hashes, starts = words.grams(length)
                whole = words.count[words.doc[starts]] == length
                found.append((length, hashes[whole], starts[whole], np.full(whole.sum(), length)))
            for gram, hashes, starts, lengths in found:
                doc = words.doc[starts]
                places = zip(doc.tolist(), (starts - words.first[doc]).tolist(), lengths.tolist(), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[words.rows].take(pa.array(doc)),
                        pa.array(np.full(len(doc), gram, np.int32)),
                        pa.array(hashes.view(np.int64)),
                        pa.array([b" ".join(spelled[row][at : at + n]).decode() for row, at, n in places], pa.string()),
                    ],
                    names=["item", "gram", "hash", "passage"],
                )


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word counts, hit words and passages found of a batch of (id, text, candidate passages)."""
    for batch in batches:
        n_words = np.concatenate([w.count for w in split_words(batch.column(1), ALNUM)] or [np.empty(0, np.int64)])
        n_hit, found = np.zeros(len(n_words), np.int64), [[] for _ in range(len(n_words))]
        candidates = batch.column(2)
        texts = text_array(batch.column(1))
        for row in np.flatnonzero(np.asarray(candidates.is_valid())):
            n_hit[row], found[row] = occurrences(texts[row].as_py(), candidates[row].as_py())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n_words), pa.array(n_hit), pa.array(found, pa.list_(pa.string()))],
            names=["doc_id", "n_words", "n_hit", "passages"],
        )


def occurrences(text: str, passages: list[str]) -> tuple[int, list[str]]:
    """Words of ``text`` inside windows of passages, and the sorted passages that have a window there."""
    windows: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
    for passage in passages:
        words = passage.encode().split(b" ")
        length = min(len(words), GUARANTEE)
        for start in range(len(words) - length + 1):
            windows[tuple(words[start : start + length])].add(passage)
    first_words = {window[0] for window in windows}
    lengths = {len(window) for window in windows}
    words = _WORD.findall(text.encode().lower())
    hit, found = np.zeros(len(words), dtype=bool), set()
    for start, word in enumerate(words):
        if word in first_words:
            for length in lengths:
                if passages := windows.get(tuple(words[start : start + length])):
                    hit[start : start + length] = True
                    found |= passages
    return int(hit.sum()), sorted(found)


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document with its words that lie in passages of benchmark items.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other
    columns are not read.  A passage is any ten consecutive words of an
    item, or all words of a shorter one; words are ASCII letters and digits
    and all characters beyond ASCII, with A to Z lower-cased.  Null and
    empty texts have no words.  Items without an id are ignored, rows that
    repeat an item's id count as one item, and rows of documents that
    repeat an id are all measured.

    Columns: doc_id, n_words, n_hit, n_items, items_sha256 (hex digest of
    the item ids, sorted as strings and joined by commas), items (the ids).
    """
    items = benchmark.filter("item_id is not null").select(F.col("item_id").cast("string"), "text")
    known = items.mapInArrow(_item_passages, "item string, gram int, hash long, passage string").distinct()
    known = materialize(known, "benchmark-passages")
    short = sorted(row["gram"] for row in known.select("gram").filter("gram > 0").distinct().collect())

    texts = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    candidates = (
        texts.mapInArrow(_fingerprints(short), f"owner {kind}, gram int, hash long")
        .join(known.select("gram", "hash", "passage").distinct(), ["gram", "hash"])
        .groupBy("owner")
        .agg(F.collect_set("passage").alias("candidates"))
    )
    candidates = materialize(candidates, "benchmark-candidates")
    measured = texts.join(candidates, F.col("doc_id").eqNullSafe(F.col("owner")), "left").select("doc_id", "text", "candidates")
    measured = measured.mapInArrow(_measure, f"doc_id {kind}, n_words long, n_hit long, passages array<string>")
    measured = materialize(measured, "benchmark-hits")

    # Documents with the same passages have the same items, so these are looked up once.
    hits = measured.filter("n_hit > 0").withColumn("key", F.sha2(F.array_join("passages", "\n"), 256))
    found = (
        hits.dropDuplicates(["key"])
        .select("key", F.explode("passages").alias("passage"))
        .join(known.select("item", "passage"), "passage")
        .groupBy("key")
        .agg(F.array_sort(F.collect_set("item")).alias("items"))
    )
    clean = measured.filter("n_hit = 0").withColumn("items", F.array().cast("array<string>"))
    columns = ["doc_id", "n_words", "n_hit", "items"]
    return clean.select(columns).union(hits.join(found, "key").select(columns)).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "items",
    )
