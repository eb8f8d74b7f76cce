"""An approximate set of hashes that supports deletion (Fan et al., "Cuckoo Filter", 2014).

Each member is stored as a 16-bit fingerprint in one of its two four-slot buckets. There are no
false negatives, and the false positive rate is about 1 in 10,000.
"""

from __future__ import annotations

import numpy as np

_SLOTS_PER_BUCKET = 4
_INITIAL_LOAD_FACTOR = 0.8
_MAX_KICKS = 500
_HASH_MULTIPLIER = 0x5BD1E995


class CuckooFilter:
    """A cuckoo filter loaded from bytes. Input hashes must be distinct, uniform 64-bit values."""

    def __init__(self, packed: bytes):
        self._slots = np.frombuffer(packed, "<u2").reshape(-1, _SLOTS_PER_BUCKET).copy()

    @classmethod
    def of(cls, hashes: np.ndarray) -> CuckooFilter:
        """Build a filter containing ``hashes``, with spare capacity for later inserts."""
        n_buckets = (
            1
            << max(
                int(len(hashes) / _SLOTS_PER_BUCKET / _INITIAL_LOAD_FACTOR), 4
            ).bit_length()
        )
        while not (
            cuckoo_filter := cls(bytes(2 * _SLOTS_PER_BUCKET * n_buckets))
        ).insert(hashes):
            n_buckets *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        """Serialize the filter to the format the constructor accepts."""
        return self._slots.tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Return whether each hash may be a member."""
        fingerprints, buckets = self._locate(hashes)
        candidates = np.hstack(
            [self._slots[buckets], self._slots[self._other(buckets, fingerprints)]]
        )
        return (candidates == fingerprints[:, None]).any(axis=1)

    def insert(self, hashes: np.ndarray) -> bool:
        """Insert hashes. Returns False if the filter overflowed and must be rebuilt."""
        fingerprints, buckets = self._locate(hashes)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_KICKS):
            if not len(fingerprints):
                break
            # Each bucket accepts one fingerprint per iteration, evicting a random entry if full.
            target_buckets, first_indices = np.unique(buckets, return_index=True)
            is_free = self._slots[target_buckets] == 0
            eviction_slots = rng.integers(_SLOTS_PER_BUCKET, size=len(target_buckets))
            slots = np.where(
                is_free.any(axis=1), is_free.argmax(axis=1), eviction_slots
            )
            evicted = self._slots[target_buckets, slots]
            self._slots[target_buckets, slots], fingerprints[first_indices] = (
                fingerprints[first_indices],
                evicted,
            )
            is_pending = fingerprints != 0
            fingerprints, buckets = (
                fingerprints[is_pending],
                self._other(buckets, fingerprints)[is_pending],
            )
        return not len(fingerprints)

    def delete(self, hashes: np.ndarray) -> None:
        """Delete members. Never pass a non-member, as that could remove a member's fingerprint."""
        fingerprints, buckets = self._locate(hashes)
        for _ in range(2):
            # Members can share a fingerprint and a bucket, so delete one per bucket per iteration.
            while len(
                matches := np.flatnonzero(
                    (self._slots[buckets] == fingerprints[:, None]).any(1)
                )
            ):
                target_buckets, first_indices = np.unique(
                    buckets[matches], return_index=True
                )
                to_delete = matches[first_indices]
                self._slots[
                    target_buckets,
                    (
                        self._slots[target_buckets] == fingerprints[to_delete, None]
                    ).argmax(axis=1),
                ] = 0
                fingerprints = np.delete(fingerprints, to_delete)
                buckets = np.delete(buckets, to_delete)
            buckets = self._other(buckets, fingerprints)

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        fingerprints = np.maximum(hashes >> 48, 1).astype(np.uint16)
        return fingerprints, (hashes % len(self._slots)).astype(np.int64)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return buckets ^ (fingerprints.astype(np.int64) * _HASH_MULTIPLIER >> 8) % len(
            self._slots
        )
