"""Elias-Fano sequences: sorted numbers in little space, searched in place.

Every number is split: its low bits are stored as they are, and the high
parts, which hardly grow from one number to the next, as the gaps between
set bits.  A sequence of n numbers below u takes about 2 + log2(u / n) bits
for each.  All operations work on whole arrays of queries and read the
sequence where it lies, for instance in a memory-mapped file.
"""

from __future__ import annotations

import numpy as np

#: Every so many set and unset bits the place is noted.
_NOTED = 64
_MOST_LOW_BITS = 56


class EliasFano:
    """A sorted sequence of unsigned numbers, made of five arrays."""

    def __init__(self, size: int, low_bits: int, low: np.ndarray, high: np.ndarray, ones: np.ndarray, zeros: np.ndarray) -> None:
        self.size, self.low_bits = int(size), int(low_bits)
        self.arrays = low, high, ones, zeros
        # Eight bytes from any byte on, read as one number.
        self._low = np.ndarray(max(0, len(low) - 7), "<u8", buffer=low, strides=(1,)) if len(low) >= 8 else None
        self.buckets = len(high) * 64 - self.size

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode numbers in rising order."""
        values = values.astype(np.uint64)
        n = len(values)
        universe = int(values[-1]) + 1 if n else 1
        low_bits = min(_MOST_LOW_BITS, max(0, (universe // max(n, 1)).bit_length() - 1))
        part = 1 << 17
        packed = [np.zeros(0, np.uint8)]
        for start in range(0, n if low_bits else 0, part):  # a multiple of eight numbers fills whole bytes
            chunk = values[start : start + part, None] >> np.arange(low_bits, dtype=np.uint64) & np.uint64(1)
            packed.append(np.packbits(chunk.astype(np.uint8).ravel(), bitorder="little"))
        low = np.concatenate([*packed, np.zeros(8, np.uint8)])
        places = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        length = (int(places[-1]) if n else 0) // 64 * 64 + 128
        bits = np.zeros(length, np.uint8)
        bits[places] = 1
        high = np.packbits(bits, bitorder="little").view("<u8")
        return cls(n, low_bits, low, high, np.flatnonzero(bits)[::_NOTED].astype(np.uint32), np.flatnonzero(bits == 0)[::_NOTED].astype(np.uint32))

    def _select(self, rank: np.ndarray, bit: int) -> np.ndarray:
        """Places of the set (or unset) bits with these numbers, counted from 0."""
        _, high, ones, zeros = self.arrays
        flip = np.uint64(0 if bit else 0xFFFFFFFFFFFFFFFF)
        place = (ones if bit else zeros)[rank // _NOTED].astype(np.int64)
        left = rank % _NOTED
        word = place >> 6
        bits = (high[word] ^ flip) >> (place & 63).astype(np.uint64) << (place & 63).astype(np.uint64)
        count = np.bitwise_count(bits)
        active = np.flatnonzero(count <= left)
        while len(active):
            left[active] -= count[active]
            word[active] += 1
            bits[active] = high[word[active]] ^ flip
            count[active] = np.bitwise_count(bits[active])
            active = active[count[active] <= left[active]]
        place = word << 6
        for width in (32, 16, 8, 4, 2, 1):
            below = np.bitwise_count(bits & np.uint64((1 << width) - 1))
            skip = below <= left
            left -= np.where(skip, below, 0)
            place += np.where(skip, width, 0)
            bits = np.where(skip, bits >> np.uint64(width), bits)
        return place

    def _lows(self, index: np.ndarray) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(len(index), np.uint64)
        at = index * self.low_bits
        return self._low[at >> 3] >> (at & 7).astype(np.uint64) & np.uint64((1 << self.low_bits) - 1)

    def get(self, index: np.ndarray) -> np.ndarray:
        """The numbers at these positions."""
        index = index.astype(np.int64)
        high = (self._select(index, 1) - index).astype(np.uint64)
        return high << np.uint64(self.low_bits) | self._lows(index)

    def find(self, values: np.ndarray) -> np.ndarray:
        """Positions of these numbers, -1 for those that are not in the sequence."""
        result = np.full(len(values), -1, np.int64)
        bucket = values >> np.uint64(self.low_bits)
        rows = np.flatnonzero(bucket < np.uint64(self.buckets)) if self.size else np.empty(0, np.int64)
        bucket = bucket[rows].astype(np.int64)
        # The numbers of a bucket stand behind the unset bit that ends the bucket before it.
        place = np.where(bucket > 0, self._select(np.maximum(bucket - 1, 0), 0) + 1, 0)
        index = place - bucket
        wanted = values[rows] & np.uint64((1 << self.low_bits) - 1)
        high = self.arrays[1]
        while len(rows):
            inside = np.flatnonzero(high[place >> 6] >> (place & 63).astype(np.uint64) & np.uint64(1))
            rows, place, index, wanted = rows[inside], place[inside], index[inside], wanted[inside]
            low = self._lows(index)
            result[rows[low == wanted]] = index[low == wanted]
            more = low < wanted
            rows, place, index, wanted = rows[more], place[more] + 1, index[more] + 1, wanted[more]
        return result
