"""A cuckoo filter: compact set membership that supports deletion."""

from __future__ import annotations

import numpy as np

SLOTS = 4
KICKS = 200


class CuckooFilter:
    """Holds 16-bit fingerprints of 64-bit hashes, four to a bucket.

    Says yes for every hash it holds and, for about one in 8,000 others, too. A fingerprint has
    two buckets of one table, so deleting a hash never takes away another one. A full filter
    can't grow, as it doesn't know the hashes any more: build a larger one from them.
    """

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def build(cls, hashes: np.ndarray) -> CuckooFilter:
        """A filter of these hashes with room for as many more."""
        buckets = 1 << max(4, int(np.ceil(np.log2(max(1, 2 * len(hashes)) / (SLOTS * 0.8)))))
        while True:
            built = cls(np.zeros((buckets, SLOTS), dtype=np.uint16))
            if built.insert(hashes):
                return built
            buckets *= 2

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint and the two buckets of each hash."""
        h = np.asarray(hashes, dtype=np.int64).view(np.uint64)
        mark = ((h >> np.uint64(48)) | np.uint64(1)).astype(np.int64)
        one = (h & np.uint64(len(self.table) - 1)).astype(np.int64)
        return mark, one, self._other(one, mark)

    def _other(self, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        return bucket ^ ((mark * 0x5BD1E995) & (len(self.table) - 1))

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        mark, one, two = self._places(hashes)
        return ((self.table[one] == mark[:, None]) | (self.table[two] == mark[:, None])).any(axis=1)

    def insert(self, hashes: np.ndarray) -> bool:
        """Adds hashes; returns False when there is no room left, and the filter must be built anew."""
        mark, one, two = self._places(hashes)
        left = np.arange(len(mark))
        for buckets in (one, two):
            # As many as fit go into free slots at once.
            left = left[np.argsort(buckets[left], kind="stable")]
            at = buckets[left]
            rank = np.arange(len(at)) - np.searchsorted(at, at)
            used = (self.table[at] != 0).sum(axis=1)
            fits = rank + used < SLOTS
            # Free slots are the last ones of a bucket once it is sorted.
            self.table[at] = -np.sort(-self.table[at].astype(np.int32), axis=1)
            self.table[at[fits], (rank + used)[fits]] = mark[left[fits]]
            left = left[~fits]
        return all(self._kick_in(int(mark[i]), int(one[i])) for i in left)

    def _kick_in(self, mark: int, bucket: int) -> bool:
        """Makes room for a fingerprint by moving others to their second buckets."""
        for kick in range(KICKS):
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = mark
                return True
            slot = kick % SLOTS
            mark, self.table[bucket, slot] = int(self.table[bucket, slot]), mark
            bucket = int(self._other(bucket, mark))
        return False

    def delete(self, hashes: np.ndarray) -> None:
        """Takes out hashes that were inserted before; others must not be given."""
        for mark, *buckets in zip(*self._places(hashes), strict=True):
            for bucket in buckets:
                held = np.flatnonzero(self.table[bucket] == mark)
                if len(held):
                    self.table[bucket, held[0]] = 0
                    break

    def to_bytes(self) -> bytes:
        return self.table.astype("<u2").tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, "<u2").reshape(-1, SLOTS).astype(np.uint16))
