"""Finds stretches of text that repeat themselves, through a grammar of the text.

Re-Pair turns the most frequent pairs of neighbouring symbols into new
symbols, again and again, until no pair of a document repeats.  Every
stretch of words then crosses the middle of one symbol, or the border of two
that are left, so periodic runs are searched there alone: once for each
symbol, however often it stands in the texts.  What is found is carried to
all places of the symbol, and overlapping pieces of one run are merged.

Many documents are worked on at once, in arrays with one entry per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from relscope.llm.words import mix, text_array

#: Runs have at least this many words and this many periods.
LEAST_WORDS = 24
LEAST_PERIODS = 3

#: Documents are worked on together up to about this many characters.
GROUP_CHARACTERS = 1 << 22

#: Words that any run repeats a period later, and words that repeat after the middle of a run's longer half.
_REPEATED = 16
_GRAM = 4

_ODD = np.uint64(0x9E3779B97F4A7C15)
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _longer(grams: np.ndarray, length: int) -> np.ndarray:
    """Hashes of twice as many words from those of ``length`` words; past the end they are of no use."""
    return mix(grams * _ODD + np.concatenate([grams[length:], grams[:length]])[: len(grams)])


def _repeating(words: np.ndarray, document: np.ndarray) -> np.ndarray:
    """Numbers of the documents in which some _REPEATED words stand twice; no other can have a run."""
    grams, length = mix(words + document * _ODD), 1
    while length < _REPEATED:
        grams, length = _longer(grams, length), 2 * length
    order = np.argsort(grams)
    same = order[1:][grams[order[1:]] == grams[order[:-1]]]
    return np.unique(document[same])


def _pair_up(words: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, ...]:
    """Re-Pair: name, start, middle and end of every new symbol, and the borders between symbols that are left.

    Each round joins, wherever it stands, a pair that repeats in its
    document and is more frequent there than the pairs that overlap it.
    """
    total = len(words)
    names, starts = mix(words + np.uint64(1)), np.arange(total)
    made, left = [], []
    while len(names) > 1:
        owner = document[starts]
        ends = np.append(starts[1:], total)
        joined = owner[1:] == owner[:-1]
        pairs = mix(mix(names[:-1] * _ODD) + names[1:])
        _, number, count = np.unique(mix(pairs + owner[:-1] * _ODD), return_inverse=True, return_counts=True)
        # Frequent pairs first; the number decides between equally frequent ones.
        rank = np.where(joined & (count[number] > 1), count[number] * len(count) + number, -1)
        before, after = np.append(-1, rank[:-1]), np.append(rank[1:], -1)
        place = np.arange(len(rank))
        stretch = np.maximum.accumulate(np.where(rank != before, place, 0))
        chosen = np.flatnonzero((rank >= 0) & (rank >= before) & (rank >= after) & ((place - stretch) % 2 == 0))
        finish = np.append(ends[chosen + 1], 0)[:-1]
        made.append((pairs[chosen], starts[chosen], starts[chosen + 1], finish))
        names[chosen] = pairs[chosen]
        keep = np.ones(len(names), dtype=bool)
        keep[chosen + 1] = False
        # Documents in which nothing was joined are done.
        busy = np.zeros(int(document[-1]) + 1, dtype=bool)
        busy[owner[chosen]] = True
        left.append(starts[1:][joined & ~busy[owner[1:]]])
        keep &= busy[owner]
        names, starts = names[keep], starts[keep]
    empty = np.empty(0, np.int64)
    symbols = [np.concatenate(part) for part in zip(*made, strict=True)] if made else [empty.view(np.uint64), empty, empty, empty]
    return *symbols, np.concatenate([empty, *left])


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two stretches of equal length begin with alike."""
    at, step = 0, 32
    while at < len(a):
        differ = a[at : at + step] != b[at : at + step]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, 4 * step
    return len(a)


def _right_runs(words: np.ndarray, document: np.ndarray, windows: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Runs (window, start, end, period) around the middles of windows, of which the longer half lies to the right.

    With a period of q words, that half has at least 1.5 q words and at
    least 12, so the words at the middle come again q words later, at least
    q / 2 of them.  Periods are tried by powers of two, with as many words.
    """
    low, middle, high = windows
    grams, length = mix(words + document * _ODD), 1
    while length < _GRAM:
        grams, length = _longer(grams, length), 2 * length
    found, total = [], len(words)
    # Two runs overlap in fewer words than both periods together, so shorter distances than this give no new run.
    known = np.zeros(len(middle), np.int64)
    least, most = 1, 4 * length
    active = np.flatnonzero(middle < total)
    while len(active := active[(high - low)[active] >= LEAST_PERIODS * least]):
        _, group = np.unique(grams, return_inverse=True)
        places = np.sort(group * total + np.arange(total))
        base = group[middle[active]] * total + middle[active]
        now = active
        while len(now):
            at = np.searchsorted(places, base + np.maximum(least, known[now] + 1))
            period = places[np.minimum(at, total - 1)] - base
            inside = (at < total) & (period < most) & (middle[now] + period < high[now])
            now, base, period = now[inside], base[inside], period[inside]
            for window, q in zip(now.tolist(), period.tolist(), strict=True):
                a, m, b = int(low[window]), int(middle[window]), int(high[window])
                end = m + q + _common(words[m : b - q], words[m + q : b])
                start = m - _common(words[a:m][::-1], words[a + q : m + q][::-1])
                known[window] = max(q, end - m - q)
                if end - start >= max(LEAST_WORDS, LEAST_PERIODS * q):
                    found.append((window, start, end, q))
        grams, length = _longer(grams, length), 2 * length
        least, most = most, 2 * most
    return found


def periodic_runs(words: np.ndarray, document: np.ndarray) -> np.ndarray:
    """All periodic runs as rows (start, end, period), by start and then period.

    ``words`` has a number for each word of some documents, ``document``
    the number of the document that each belongs to, in rising order.
    """
    if not len(words):
        return np.empty((0, 3), np.int64)
    names, starts, middles, ends, borders = _pair_up(words, document)
    long = ends - starts >= LEAST_WORDS
    names, starts, middles, ends = names[long], starts[long], middles[long], ends[long]
    order = np.argsort(names, kind="stable")
    names, starts, middles, ends = names[order], starts[order], middles[order], ends[order]
    first = np.flatnonzero(np.append(True, names[1:] != names[:-1])[: len(names)])
    uses = np.diff(np.append(first, len(names)))
    whole = np.searchsorted(document, document[borders]), np.searchsorted(document, document[borders], "right")
    windows = np.array(
        [np.append(starts[first], whole[0]), np.append(middles[first], borders), np.append(ends[first], whole[1])], np.int64
    )
    total = len(words)
    found = _right_runs(words, document, windows)
    mirrored = _right_runs(words[::-1], document[::-1], total - windows[::-1])
    found += [(window, total - end, total - start, q) for window, start, end, q in mirrored]
    if not found:
        return np.empty((0, 3), np.int64)
    # Of the periods of one stretch the smallest counts.
    found = np.array(sorted(found), np.int64)
    found = found[np.append(True, (found[1:, :3] != found[:-1, :3]).any(axis=1))]
    # Carry what a symbol holds to all its places.
    window = found[:, 0]
    symbol = window < len(first)
    times = np.where(symbol, np.append(uses, np.ones(len(borders), np.int64))[window], 1)
    row = np.repeat(np.arange(len(found)), times)
    turn = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
    moved = np.zeros(len(row), np.int64)
    inside = symbol[row]
    origin = first[window[row[inside]]]
    moved[inside] = starts[origin + turn[inside]] - starts[origin]
    start, end, period = found[row, 1] + moved, found[row, 2] + moved, found[row, 3]
    # Pieces of one run share a period or more.
    order = np.lexsort((start, period))
    start, end, period = start[order], end[order], period[order]
    far = np.maximum.accumulate(period * (2 * total) + end)
    new = np.flatnonzero(np.append(True, (period * (2 * total) + start + period)[1:] > far[:-1]))
    runs = np.stack([start[new], np.maximum.reduceat(end, new), period[new]], axis=1)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _grouped(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of all texts, in groups of documents of bounded size."""
    group, size = [], 0
    for text in texts:
        text = text.as_py().encode()
        group.append(text.split())
        size += len(text)
        if size > GROUP_CHARACTERS:
            yield group
            group, size = [], 0
    if group:
        yield group


def _runs_and_rest(texts: list[list[bytes]]) -> Iterator[tuple[list[dict], str]]:
    """Runs of each document, and its text without what they repeat."""
    known: dict[bytes, int] = {}
    sizes = np.array([len(words) for words in texts])
    numbers = np.fromiter((known.setdefault(word, len(known)) for words in texts for word in words), np.uint64, int(sizes.sum()))
    document = np.repeat(np.arange(len(texts), dtype=np.uint64), sizes)
    chosen = np.isin(document, _repeating(numbers, document)) if len(numbers) else np.zeros(0, dtype=bool)
    place = np.flatnonzero(chosen)
    found = periodic_runs(numbers[chosen], document[chosen])
    owner = document[place[found[:, 0]]]
    first = np.cumsum(sizes) - sizes
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    for row, words in enumerate(texts):
        runs = []
        if bounds[row] < bounds[row + 1]:
            keep = np.ones(len(words), dtype=bool)
            for start, end, period in found[bounds[row] : bounds[row + 1]].tolist():
                start, length = int(place[start] - first[row]), end - start
                keep[start + period : start + length] = False
                runs.append({"start": start, "length": length, "period": period})
            words = [words[i] for i in np.flatnonzero(keep)]
        yield runs, b" ".join(words).decode()


def find_runs(docs: DataFrame) -> DataFrame:
    """One row per document with its periodic runs and its text without the repetition.

    Words are what spaces and the control characters 9 to 13 separate; they
    are numbered from 0, and upper and lower case differ.  A run is a
    stretch of at least LEAST_WORDS words in which words one period apart
    are equal, with the smallest such period, at least LEAST_PERIODS of
    these, and no neighbouring word that goes on with it.  ``collapsed``
    has the words, joined by one space, that no run repeats: of each run
    the first period stays.  Null and empty texts have no words.  Rows that
    repeat an id are all searched; no documents give no rows; columns
    other than ``doc_id`` and ``text`` are not read.

    Columns: doc_id, runs (array of start, length and period, by start and
    then period), collapsed.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for group in _grouped(text_array(batch.column(1))):
                rows = list(_runs_and_rest(group))
                columns = [pa.array([row[0] for row in rows], _RUNS), pa.array([row[1] for row in rows], pa.string())]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(rows)), *columns], names=["doc_id", "runs", "collapsed"])
                at += len(rows)

    runs = "array<struct<start: long, length: long, period: long>>"
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, runs {runs}, collapsed string")
