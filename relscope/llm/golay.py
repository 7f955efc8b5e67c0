"""Fuzzy hash keys from the binary Golay code.

The perfect [23, 12] Golay code puts every 23-bit value within three bits of
exactly one codeword.  Two values that differ in at most one bit may still
fall to different codewords, but then both lie exactly three bits from their
own, and the stored value's codeword is one of the five that lie four bits
from the probing value.  So a value is stored under the index of its nearest
codeword and looked up under one or six indices.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

BITS = 23
_GENERATOR = 0xC75  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_CHECK_BITS = 11


def _remainder(value: int) -> int:
    for bit in range(BITS - 1, _CHECK_BITS - 1, -1):
        if value >> bit & 1:
            value ^= _GENERATOR << (bit - _CHECK_BITS)
    return value


def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    unit = [_remainder(1 << bit) for bit in range(BITS)]
    low, high = np.zeros(1 << 12, np.int64), np.zeros(1 << 11, np.int64)
    for bit in range(BITS):
        table, at = (low, bit) if bit < 12 else (high, bit - 12)
        table[np.arange(len(table)) >> at & 1 == 1] ^= unit[bit]
    nearest = np.zeros(1 << _CHECK_BITS, np.int64)
    offsets = np.full((1 << _CHECK_BITS, 6), -1, np.int64)
    offsets[:, 0] = 0
    codewords = [m << _CHECK_BITS | _remainder(m << _CHECK_BITS) for m in range(1 << 12)]
    light = np.array([c for c in codewords if c.bit_count() == 7])
    for weight in range(4):
        for places in combinations(range(BITS), weight):
            error = sum(1 << p for p in places)
            nearest[_remainder(error)] = error
            if weight == 3:
                offsets[_remainder(error), 1:] = light[light & error == error] >> _CHECK_BITS
    return low, high, nearest, offsets


_LOW, _HIGH, _NEAREST, _OFFSETS = _tables()


def store_index(values: np.ndarray) -> np.ndarray:
    """Index (12 bits) of the codeword nearest to each 23-bit value."""
    return (values ^ _NEAREST[_LOW[values & 0xFFF] ^ _HIGH[values >> 12]]) >> _CHECK_BITS


def probe_indices(values: np.ndarray) -> np.ndarray:
    """Six columns of indices under which values at most one bit away are stored; -1 for none."""
    offsets = _OFFSETS[_LOW[values & 0xFFF] ^ _HIGH[values >> 12]]
    return np.where(offsets < 0, -1, store_index(values)[:, None] ^ offsets)
