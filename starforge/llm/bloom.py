"""A log-frequency Bloom filter, based on Talbot and Osborne (2007).

Each count is quantized to a *level* on a geometric scale, and its key is inserted once per level up
to that one. A lookup probes successive levels until the first miss. The returned level is never
underestimated, and is overestimated in about 1% of lookups.

The upper 32 bits of a key select its shard and the lower 32 its bit positions within that shard, so
only four bytes per key are shuffled. Collisions on both are far rarer than the filter's own false
positives.
"""

import math

import numpy as np

from starforge.llm.hashing import GOLDEN_RATIO_64, mix64
from starforge.llm.sharded import assign_shards

LEVEL_RATIO = 1.5
BITS_PER_ENTRY = 10
BITS_PER_PROBE = 5
FILTER_KEY_DTYPE = np.uint32


def _compute_level_bounds() -> np.ndarray:
    lower_bounds = [0]
    while lower_bounds[-1] < 1 << 60:
        lower_bounds.append(
            max(lower_bounds[-1] + 1, math.ceil(lower_bounds[-1] * LEVEL_RATIO))
        )
    return np.array(lower_bounds)


# The minimum count for each level.
_LEVEL_LOWER_BOUNDS = _compute_level_bounds()


def quantize_counts(counts: np.ndarray) -> np.ndarray:
    """Return the quantization level of each count."""
    return np.searchsorted(_LEVEL_LOWER_BOUNDS, counts, "right") - 1


def dequantize_counts(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range."""
    return (_LEVEL_LOWER_BOUNDS[levels] + _LEVEL_LOWER_BOUNDS[levels + 1] - 1) / 2


def build_filter(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Build a serialized Bloom filter sized for the given keys and counts."""
    levels = quantize_counts(counts)
    bits = np.zeros(math.ceil(levels.sum() * BITS_PER_ENTRY / 64) * 64, bool)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        hashes = _hash_entries(keys, level)
        for _ in range(BITS_PER_PROBE):
            hashes = hashes * GOLDEN_RATIO_64
            bits[_bit_positions(hashes, np.uint64(len(bits)))] = True
    return np.packbits(bits, bitorder="little").tobytes()


def probe_levels(data: np.ndarray, offsets: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Look up each key's level in the concatenated shard filters delimited by ``offsets``."""
    shards = assign_shards(keys, len(offsets) - 1)
    bit_offsets = offsets[shards] * 8
    num_bits = (np.diff(offsets) * 8).view(np.uint64)[shards]
    levels = np.zeros(len(keys), np.int64)
    candidates = np.flatnonzero(num_bits)
    for level in range(1, len(_LEVEL_LOWER_BOUNDS) - 1):
        hashes = _hash_entries(keys[candidates], level)
        for _ in range(BITS_PER_PROBE):
            hashes = hashes * GOLDEN_RATIO_64
            positions = bit_offsets[candidates] + _bit_positions(
                hashes, num_bits[candidates]
            )
            is_set = (data[positions >> 3] >> (positions & 7) & 1).astype(bool)
            candidates = candidates[is_set]
            hashes = hashes[is_set]
        if not len(candidates):
            break
        levels[candidates] = level
    return levels


def _hash_entries(keys: np.ndarray, level: int) -> np.ndarray:
    return mix64(
        keys.astype(FILTER_KEY_DTYPE).astype(np.uint64) | np.uint64(level << 32)
    )


def _bit_positions(hashes: np.ndarray, num_bits: np.ndarray) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * num_bits >> np.uint64(32)).view(np.int64)
