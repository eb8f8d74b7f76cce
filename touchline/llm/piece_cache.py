"""A fixed-size, array-backed cache from short byte strings to token ids, with batch lookups."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from touchline.llm import texts

_KEY_WORDS = 4
# The last byte of a key stores the piece length.
_MAX_PIECE_BYTES = 8 * _KEY_WORDS - 1
_LOW_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class PieceCache:
    """A cache of up to ``2 ** size_bits`` pieces at about 80 bytes each, cleared when full.

    Each key hashes to one slot and is compared in full, so a collision only causes a cache miss.
    """

    def __init__(self, size_bits: int):
        self._shift = np.uint64(64 - size_bits - 2)
        self._slots = np.zeros(4 << size_bits, np.int32)
        self._keys = np.zeros((1 << size_bits, _KEY_WORDS), np.uint64)
        self._offsets = np.zeros((1 << size_bits) + 1, np.int32)
        self._ids = np.zeros(6 << size_bits, np.uint32)
        # Entry 0 is reserved as an empty sentinel for cache misses.
        self._size = 1

    def find(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of each non-empty piece (0 on a miss) and the concatenated ids."""
        keys = _keys(pieces)
        entries = self._slots.take(self._slot_of(keys))
        entries *= (self._keys.take(entries, axis=0) == keys).all(axis=1)
        starts = self._offsets.take(entries)
        counts = self._offsets.take(entries + 1) - starts
        return counts, self._ids.take(texts.concat_ranges(starts, counts))

    def add(self, pieces: pa.Array, counts: np.ndarray, ids: np.ndarray) -> None:
        """Cache the token ids of ``pieces``, skipping pieces longer than ``_MAX_PIECE_BYTES``."""
        cacheable = np.diff(texts.to_bytes_and_offsets(pieces)[1]) <= _MAX_PIECE_BYTES
        keys, counts, ids = (
            _keys(pieces)[cacheable],
            counts[cacheable],
            ids[np.repeat(cacheable, counts)],
        )
        if not self._has_room(len(keys), len(ids)):
            self._slots[:], self._size = 0, 1
        if self._has_room(len(keys), len(ids)):
            entries = self._size + np.arange(len(keys))
            start = self._offsets[self._size]
            self._keys[entries], self._slots[self._slot_of(keys)] = keys, entries
            self._offsets[entries + 1] = start + np.cumsum(counts)
            self._ids[start : start + len(ids)] = ids
            self._size += len(keys)

    def _has_room(self, n_pieces: int, n_ids: int) -> bool:
        free_ids = len(self._ids) - self._offsets[self._size]
        return self._size + n_pieces <= len(self._keys) and n_ids <= free_ids

    def _slot_of(self, keys: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(keys), np.uint64)
        for word in keys.T:
            hashes = (hashes ^ hashes >> 29 ^ word) * _GOLDEN_RATIO
        return (hashes >> self._shift).astype(np.intp)


def _keys(pieces: pa.Array) -> np.ndarray:
    """Pack each piece into zero-padded 64-bit words. Oversized pieces never match a cached key."""
    data, offsets = texts.to_bytes_and_offsets(pieces)
    padded = np.pad(data, (0, 8 * _KEY_WORDS))
    word_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    lengths = np.diff(offsets)[:, None]
    word_offsets = 8 * np.arange(_KEY_WORDS)
    byte_masks = _LOW_BYTE_MASKS.take(
        np.minimum(lengths, _MAX_PIECE_BYTES) - word_offsets, mode="clip"
    )
    keys = word_view[offsets[:-1, None] + word_offsets] & byte_masks
    keys[:, -1:] |= np.minimum(lengths, _MAX_PIECE_BYTES + 1).astype(np.uint64) << 56
    return keys
