"""Bit-sliced Hamming distance search over 64-bit fingerprints, 64 comparisons per machine word."""

from __future__ import annotations

import numpy as np

from touchline.llm.texts import concat_ranges

LANES = 64
_ALL_LANES_MASK = np.uint64(2**LANES - 1)
_LOW_LANE_MASKS = np.array([2**count - 1 for count in range(LANES + 1)], np.uint64)
_PROBE_BATCH_SIZE = 2048
_PLANES_PER_CHECK = 8


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose into bit planes, where lane l of ``[b, k]`` is bit b of fingerprint 64k + l."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    planes = [
        np.packbits(padded >> bit & 1 == 1, bitorder="little") for bit in range(64)
    ]
    return np.stack(planes).view("<u8")


def find_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the lanes selected by ``lane_masks`` in its 64-fingerprint block.

    Returns the probe index and lane of every match within Hamming distance ``radius``.
    The counters are also bit-sliced, and are initialized to overflow when the distance exceeds
    the radius. A block is pruned once all its lanes have overflowed.
    """
    counter_bits = max(radius.bit_length(), 1)
    initial_count = 2**counter_bits - 1 - radius
    counters = [
        np.full(len(probes), _ALL_LANES_MASK * (initial_count >> pos & 1))
        for pos in range(counter_bits)
    ]
    probe_indices = np.arange(len(probes))
    for bit in range(0, 64, 2):
        diff_a, diff_b = (
            planes[pos, blocks] ^ -(probes >> pos & 1) for pos in (bit, bit + 1)
        )
        # A carry-save adder consumes two planes at a time and propagates a single carry.
        partial_sum = diff_a ^ diff_b
        carry = diff_a & diff_b | partial_sum & counters[0]
        counters[0] ^= partial_sum
        for counter in counters[1:]:
            counter ^= carry
            carry &= ~counter
        lane_masks = lane_masks & ~carry
        if (bit + 2) % _PLANES_PER_CHECK == 0:
            active = np.flatnonzero(lane_masks)
            probe_indices, probes, blocks, lane_masks, *counters = (
                values[active]
                for values in (probe_indices, probes, blocks, lane_masks, *counters)
            )
    hits = np.flatnonzero(
        np.unpackbits(lane_masks.astype("<u8").view(np.uint8), bitorder="little")
    )
    return probe_indices[hits // LANES], hits % LANES


def find_component_roots(
    fingerprints: np.ndarray, offsets: np.ndarray, radius: int
) -> np.ndarray:
    """Return the smallest index in each fingerprint's connected component.

    Fingerprints are linked if they share a bucket and are within ``radius``. ``offsets`` holds the
    bucket boundaries. Union-find merges links batch by batch, so pairs never accumulate in memory.
    """
    planes = to_bit_planes(fingerprints)
    bucket_ends = np.repeat(offsets[1:], np.diff(offsets))
    parents = np.arange(len(fingerprints))
    for start in range(0, len(fingerprints), _PROBE_BATCH_SIZE):
        rows = np.arange(start, min(start + _PROBE_BATCH_SIZE, len(fingerprints)))
        first_blocks = (rows + 1) // LANES
        n_blocks = (bucket_ends[rows] - 1) // LANES - first_blocks + 1
        rows = np.repeat(rows, n_blocks)
        blocks = concat_ranges(first_blocks, n_blocks)
        bucket_mask = _LOW_LANE_MASKS[
            np.clip(bucket_ends[rows] - blocks * LANES, 0, LANES)
        ]
        prefix_mask = _LOW_LANE_MASKS[np.clip(rows + 1 - blocks * LANES, 0, LANES)]
        hits, lanes = find_lanes_within_radius(
            planes, fingerprints[rows], blocks, bucket_mask & ~prefix_mask, radius
        )
        _union(parents, rows[hits], blocks[hits] * LANES + lanes)
    return _find_roots(parents, np.arange(len(fingerprints)))


def _union(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        roots_differ = left != right
        left, right = (
            np.minimum(left, right)[roots_differ],
            np.maximum(left, right)[roots_differ],
        )
        np.minimum.at(parents, right, left)


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while ((parent_nodes := parents[nodes]) != nodes).any():
        parents[nodes] = parents[parent_nodes]
        nodes = parents[nodes]
    return nodes
