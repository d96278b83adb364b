"""A vectorised cuckoo filter that adds, counts and removes 64-bit hashes (Fan et al., 2014).

Each hash is stored as a 16-bit fingerprint (tag) in one of two candidate buckets. Either bucket
can be derived from the other and the tag, so a tag can be relocated or removed without knowing
its original hash.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BUCKET_SLOTS = 4

_MAX_KICKS = 200


@dataclass
class CuckooFilter:
    """An approximate multiset of hashes that may overcount but never undercounts.

    ``slots`` has one row per bucket, filled from the left, with 0 for an empty slot. Tags that do
    not fit overflow into the sorted ``stash``, so a filter over capacity grows instead of failing.
    """

    slots: np.ndarray
    stash: np.ndarray

    @classmethod
    def empty(cls, bucket_bits: int) -> CuckooFilter:
        return cls(
            np.zeros((1 << bucket_bits, BUCKET_SLOTS), np.uint16), np.empty(0, np.int64)
        )

    def count(self, hashes: np.ndarray) -> np.ndarray:
        """Estimate the count of each hash. A full filter overcounts about 1 in 10,000 lookups."""
        bucket, tag = self._locate(hashes)
        code = self._stash_code(bucket, tag)
        buckets = (bucket, self._other(bucket, tag))
        n_stashed = self.stash.searchsorted(code, "right") - self.stash.searchsorted(
            code, "left"
        )
        return n_stashed + sum(
            (self.slots[b] == tag[:, None]).sum(axis=1) for b in buckets
        )

    def add(self, hashes: np.ndarray) -> None:
        bucket, tag = self._locate(np.sort(hashes))
        rng = np.random.default_rng(0)
        for _ in range(_MAX_KICKS):
            order = np.argsort(bucket, kind="stable")
            bucket, tag = bucket[order], tag[order]
            rank_in_bucket = np.arange(len(bucket)) - bucket.searchsorted(bucket)
            slot = np.count_nonzero(self.slots[bucket], axis=1) + rank_in_bucket
            fits = slot < BUCKET_SLOTS
            self.slots[bucket[fits], slot[fits]] = tag[fits]
            if fits.all():
                return
            # In each full bucket, the first overflowing tag evicts a random stored tag.
            evicting = slot == BUCKET_SLOTS
            victim_slots = bucket[evicting], rng.integers(
                BUCKET_SLOTS, size=evicting.sum()
            )
            tag[evicting], self.slots[victim_slots] = (
                self.slots[victim_slots],
                tag[evicting],
            )
            bucket = self._other(bucket[~fits], tag[~fits])
            tag = tag[~fits]
        self.stash = np.sort(np.append(self.stash, self._stash_code(bucket, tag)))

    def remove(self, hashes: np.ndarray) -> None:
        """Remove one occurrence of each hash.

        Each hash must have been added; otherwise the tag of a colliding hash may be removed.
        """
        bucket, tag = self._locate(hashes)
        for _ in range(2):
            for slot in range(BUCKET_SLOTS):
                matching = np.flatnonzero(self.slots[bucket, slot] == tag)
                removed = matching[np.unique(bucket[matching], return_index=True)[1]]
                self.slots[bucket[removed], slot] = 0
                bucket = np.delete(bucket, removed)
                tag = np.delete(tag, removed)
            bucket = self._other(bucket, tag)
        self.slots = np.sort(self.slots, axis=1)[:, ::-1].copy()

        codes = np.sort(self._stash_code(bucket, tag))
        indices = (
            self.stash.searchsorted(codes)
            + np.arange(len(codes))
            - codes.searchsorted(codes)
        )
        if (indices >= self.stash.searchsorted(codes, "right")).any():
            raise KeyError("a hash was removed more often than it was added")
        self.stash = np.delete(self.stash, indices)

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (hashes >> 16) & (len(self.slots) - 1), np.maximum(hashes & 0xFFFF, 1)

    def _other(self, bucket: np.ndarray, tag: np.ndarray) -> np.ndarray:
        # The XOR offset is odd, so the two candidate buckets always differ.
        return bucket ^ ((tag * 0x9E3779B1 >> 11 | 1) & (len(self.slots) - 1))

    def _stash_code(self, bucket: np.ndarray, tag: np.ndarray) -> np.ndarray:
        return np.minimum(bucket, self._other(bucket, tag)) << 16 | tag
