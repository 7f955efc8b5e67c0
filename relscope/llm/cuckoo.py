"""A cuckoo filter: a set in about five bytes a member, from which members can be taken out again.

A member is a fingerprint of 32 bits in one of two buckets; each bucket
follows from the other and the fingerprint.  A member that finds both full
throws another out, which moves to its other bucket.  Members for which no
place is found are kept beside the table.  A value that is no member passes
for one in about two of a billion cases.
"""

from __future__ import annotations

import numpy as np

from relscope.llm.words import mix

SLOTS = 4
#: The table is made so large that at most this part of it is filled.
LOAD = 0.8

_MOVES = 500


class CuckooFilter:
    """``table`` has one row for each bucket (0: free), ``rest`` the (fingerprint, bucket) pairs beside it."""

    def __init__(self, table: np.ndarray, rest: np.ndarray) -> None:
        self.table, self.rest = table, rest

    @classmethod
    def with_room(cls, members: int) -> CuckooFilter:
        buckets = 1 << max(0, int(members / (LOAD * SLOTS))).bit_length()
        return cls(np.zeros((buckets, SLOTS), np.uint32), np.empty((0, 2), np.uint32))

    def has_room(self, members: int) -> bool:
        return members <= LOAD * self.table.size

    def _places(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprints and first buckets; ``values`` are hashes of 64 bits."""
        values = mix(values)
        fingerprints = (values >> np.uint64(32)).astype(np.uint32)
        return np.maximum(fingerprints, np.uint32(1)), values.astype(np.uint32) & self._mask

    @property
    def _mask(self) -> np.uint32:
        return np.uint32(len(self.table) - 1)

    def _other(self, fingerprints: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return (buckets ^ mix(fingerprints.astype(np.uint64)).astype(np.uint32)) & self._mask

    def add(self, values: np.ndarray) -> None:
        """Add values that are not members."""
        rng = np.random.default_rng(len(values))
        prints, buckets = self._places(values)
        for move in range(_MOVES):
            if not len(prints):
                return
            order = np.argsort(buckets, kind="stable")
            prints, buckets = prints[order], buckets[order]
            rank = np.arange(len(buckets)) - np.searchsorted(buckets, buckets)
            free = self.table[buckets] == 0
            slots = (np.cumsum(free, axis=1) > rank[:, None]).argmax(axis=1)
            fits = rank < free.sum(axis=1)
            self.table[buckets[fits], slots[fits]] = prints[fits]
            first = (rank == free.sum(axis=1))[~fits]
            prints, buckets = prints[~fits], buckets[~fits]
            if move % 2:  # every second time, the first to find no place takes that of another
                slots = rng.integers(0, SLOTS, int(first.sum()))
                thrown = self.table[buckets[first], slots]
                self.table[buckets[first], slots] = prints[first]
                prints[first] = thrown
            buckets = self._other(prints, buckets)
        self.rest = np.concatenate([self.rest, np.stack([prints, buckets], axis=1)])

    def remove(self, values: np.ndarray) -> None:
        """Take members out."""
        for fingerprint, bucket in zip(*self._places(values), strict=True):
            other = self._other(fingerprint[None], bucket[None])[0]
            for place in (bucket, other):
                if len(slot := np.flatnonzero(self.table[place] == fingerprint)):
                    self.table[place, slot[0]] = 0
                    break
            else:
                beside = (self.rest[:, 0] == fingerprint) & ((self.rest[:, 1] == bucket) | (self.rest[:, 1] == other))
                self.rest = np.delete(self.rest, np.flatnonzero(beside)[:1], axis=0)

    def holds(self, values: np.ndarray) -> np.ndarray:
        """Which values are members, or pass for one."""
        prints, buckets = self._places(values)
        other = self._other(prints, buckets)
        found = (self.table[buckets] == prints[:, None]).any(axis=1) | (self.table[other] == prints[:, None]).any(axis=1)
        for fingerprint, bucket in self.rest:
            found |= (prints == fingerprint) & ((buckets == bucket) | (other == bucket))
        return found
