"""Split and hash the words of whole Arrow batches of texts with NumPy.

A batch's texts lie in one buffer, so finding words and hashing them takes
a few array operations for thousands of documents at once.  Bytes from 0x80
on belong to words in both word definitions, so working on UTF-8 bytes
gives the same words as working on characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are handled in slices of about this many bytes, which bounds memory.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Words of ASCII letters and digits and of all characters beyond ASCII.
ALNUM = np.zeros(256, dtype=bool)
ALNUM[48:58] = ALNUM[65:91] = ALNUM[97:123] = ALNUM[128:] = True

#: Words of everything but the space and the control characters 9 to 13.
NONSPACE = np.ones(256, dtype=bool)
NONSPACE[[9, 10, 11, 12, 13, 32]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + 1)
            both = []
            for base in (_BASE, pow(_BASE, -1, 1 << 64)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                both.append(np.cumprod(steps, dtype=np.uint64))
            self.up, self.down = both
        return self.up, self.down


_POWERS = _Powers()


@dataclass
class Words:
    """The words of some consecutive texts.

    ``hashes`` has one 64-bit hash per word (of its lower-cased bytes),
    ``doc`` the text's number within the slice, and ``first`` and ``count``
    the first word and the number of words of every text.  ``starts`` and
    ``ends`` are the words' places in the slice's bytes.
    """

    rows: slice
    hashes: np.ndarray
    doc: np.ndarray
    first: np.ndarray
    count: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    sums: np.ndarray

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of any byte ranges of the slice, equal to ``hash_bytes`` of the same lower-cased bytes."""
        return mix((self.sums[ends] - self.sums[starts]) * _POWERS.down[starts])

    def grams(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all ``k`` consecutive words of one text, and where they start."""
        n = len(self.hashes) - k + 1
        if n <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        total = np.full(n, k, dtype=np.uint64)
        for j in range(k):
            total = total * np.uint64(_BASE) + self.hashes[j : j + n]
        inside = np.flatnonzero(self.doc[:n] == self.doc[k - 1 :])
        return mix(total[inside]), inside


def hash_bytes(value: bytes) -> int:
    """The hash that a word of these bytes has."""
    total = sum((byte + 1) * pow(_BASE, i, 1 << 64) for i, byte in enumerate(value.lower()))
    return int(mix(np.array([total % (1 << 64)], dtype=np.uint64))[0])


def text_array(column: pa.Array) -> pa.Array:
    """The column as a string array with 64-bit offsets; nulls become empty texts."""
    column = column.cast(pa.large_string())
    return column.fill_null("") if column.null_count else column


def split_words(column: pa.Array, word_bytes: np.ndarray, slice_bytes: int = SLICE_BYTES) -> Iterator[Words]:
    """Words of every text of a string column, in slices of bounded size."""
    column = text_array(column)
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + slice_bytes, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield _split(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row], slice(row, end), word_bytes)
        row = end


def _split(data: np.ndarray, offsets: np.ndarray, rows: slice, word_bytes: np.ndarray) -> Words:
    inside = word_bytes[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    up, down = _POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((LOWER[data].astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    bounds = np.searchsorted(starts, offsets)
    count = np.diff(bounds)
    return Words(rows, hashes, np.repeat(np.arange(len(count)), count), bounds[:-1], count, starts, ends, sums)
