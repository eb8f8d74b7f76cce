"""Store an id sequence as bit planes that support access, rank and select without unpacking.

Plane 0 holds the most significant bit of every id. The ids are then stably partitioned by that bit,
and the next plane holds their next bit ("The wavelet matrix", Information Systems 47, 2015). A
cumulative popcount every 512 bits (6% overhead) makes each step between planes constant time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
# Partition ids in chunks so that the index arrays stay in the CPU cache.
_CHUNK_SIZE = 1 << 15
_LOW_BIT_MASKS = np.array([2**count - 1 for count in range(65)], np.uint64)


@dataclass(frozen=True)
class BitPlane:
    """A bit vector stored in eight-word blocks, with the number of set bits before each block."""

    blocks: np.ndarray
    ones_before: np.ndarray

    def bits_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        words = self.blocks.reshape(-1)[positions // 64]
        return (words >> (positions % 64).astype(np.uint64) & 1).astype(np.int64)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block_idx, bit_offset = np.divmod(positions, _BLOCK_BITS)
        masks = _LOW_BIT_MASKS[
            np.clip(bit_offset[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64)
        ]
        ones = np.bitwise_count(self.blocks[block_idx] & masks).sum(
            axis=1, dtype=np.int64
        )
        return self.ones_before[block_idx] + ones

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each 0-based k in ``ranks``."""
        block_ranks = self.ones_before.astype(np.int64)
        if not bit:
            block_ranks = np.arange(len(block_ranks)) * _BLOCK_BITS - block_ranks
        block_idx = np.searchsorted(block_ranks, ranks, side="right") - 1
        words = self.blocks[block_idx] if bit else ~self.blocks[block_idx]
        popcounts = np.bitwise_count(words)
        remaining = ranks - block_ranks[block_idx]
        skipped = popcounts.cumsum(axis=1, dtype=np.int16) <= remaining[:, None]
        remaining -= (popcounts * skipped).sum(axis=1, dtype=np.int64)
        word_idx = skipped.sum(axis=1)
        target_words = words[np.arange(len(word_idx)), word_idx]
        bit_offset = np.zeros(len(word_idx), np.int64)
        for step in (32, 16, 8, 4, 2, 1):
            bit_offset += step * (
                np.bitwise_count(target_words & _LOW_BIT_MASKS[bit_offset + step])
                <= remaining
            )
        return block_idx * _BLOCK_BITS + word_idx * 64 + bit_offset


class WaveletMatrix:
    """A sequence of ``length`` ids, backed by the two byte strings returned by ``pack``."""

    def __init__(self, length: int, planes: bytes, ranks: bytes):
        n_blocks = length // _BLOCK_BITS + 1
        blocks = np.frombuffer(planes, "<u8").reshape(-1, n_blocks, _BLOCK_WORDS)
        self.length = length
        self.planes = list(
            map(BitPlane, blocks, np.frombuffer(ranks, "<u4").reshape(-1, n_blocks))
        )
        self.zeros = [
            length - int(plane.rank(np.array([length]))[0]) for plane in self.planes
        ]

    @staticmethod
    def pack(ids: np.ndarray) -> tuple[bytes, bytes]:
        """Serialize ``ids`` as bit planes (one per bit of the largest id) and their rank index."""
        max_id = int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id))
        depth = max_id.bit_length()
        blocks = np.zeros((depth, len(ids) // _BLOCK_BITS + 1, _BLOCK_WORDS), "<u8")
        for level in range(depth):
            bits = ids & (1 << (depth - 1 - level)) != 0
            packed = np.packbits(bits, bitorder="little")
            blocks[level].reshape(-1).view(np.uint8)[: len(packed)] = packed
            unpartitioned, ids = ids, np.empty_like(ids)
            for chunk, indices, dest in _stable_partition_moves(bits):
                # Indices are always in range; "clip" only lets NumPy skip buffering the output.
                unpartitioned[chunk].take(indices, out=ids[dest], mode="clip")
        popcounts = np.bitwise_count(blocks).sum(axis=2)
        return (
            blocks.tobytes(),
            (popcounts.cumsum(axis=1) - popcounts).astype("<u4").tobytes(),
        )

    def unpack(self) -> np.ndarray:
        """Return all ids in their original order by undoing the partitions, last plane first."""
        ids = np.zeros(self.length, np.min_scalar_type(2 ** len(self.planes) - 1))
        for shift, (plane, zeros) in enumerate(
            zip(self.planes[::-1], self.zeros[::-1])
        ):
            packed = plane.blocks.reshape(-1).view(np.uint8)
            bits = np.unpackbits(packed, count=self.length, bitorder="little").view(
                bool
            )
            ids[zeros:] |= 1 << shift
            partitioned, ids = ids, np.empty_like(ids)
            for chunk, indices, source in _stable_partition_moves(bits):
                ids[chunk][indices] = partitioned[source]
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the id at each position."""
        ids = np.zeros(len(positions), np.int64)
        for plane, zeros in zip(self.planes, self.zeros):
            bits = plane.bits_at(positions)
            ones = plane.rank(positions)
            ids = ids << 1 | bits
            positions = np.where(bits, zeros + ones, positions - ones)
        return ids

    def count(
        self, ids: np.ndarray, start: int = 0, end: int | None = None
    ) -> np.ndarray:
        """Count the occurrences of each of ``ids`` in the range ``[start, end)``."""
        counts = self._descend(
            ids, self.length if end is None else end
        ) - self._descend(ids, start)
        return np.where(ids >> len(self.planes) == 0, counts, 0)

    def select(self, token_id: int, occurrences: np.ndarray) -> np.ndarray:
        """Return the positions of an id's ``occurrences``, which must be in ``[0, count)``."""
        positions = self._descend(np.array([token_id]), 0) + occurrences
        for shift, (plane, zeros) in enumerate(
            zip(self.planes[::-1], self.zeros[::-1])
        ):
            bit = token_id >> shift & 1
            positions = plane.select(bit, positions - bit * zeros)
        return positions

    def _descend(self, ids: np.ndarray, position: int) -> np.ndarray:
        """Map ``position`` through all planes, following the bits of each id."""
        positions = np.full(len(ids), position)
        for shift, plane, zeros in zip(
            reversed(range(len(self.planes))), self.planes, self.zeros
        ):
            ones = plane.rank(positions)
            positions = np.where(ids >> shift & 1, zeros + ones, positions - ones)
        return positions


def _stable_partition_moves(
    bits: np.ndarray,
) -> Iterator[tuple[slice, np.ndarray, slice]]:
    """Yield the moves of a stable partition by bit, one per chunk and bit value.

    Each move is ``(chunk slice, indices within the chunk, destination slice)``.
    """
    ends = [0, len(bits) - np.count_nonzero(bits)]
    for start in range(0, len(bits), _CHUNK_SIZE):
        chunk = slice(start, start + _CHUNK_SIZE)
        for bit, mask in enumerate([~bits[chunk], bits[chunk]]):
            (indices,) = mask.nonzero()
            ends[bit] += len(indices)
            yield chunk, indices, slice(ends[bit] - len(indices), ends[bit])
