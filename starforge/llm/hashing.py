"""Vectorised tokenisation, 64-bit hashing and hash lookups."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from starforge.llm.batches import sizes_to_offsets, unpack_rows

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_SPAN_BYTES = 128


class Words(NamedTuple):
    """Word spans and hashes of concatenated texts. Text i has words ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


class SortedKeyIndex:
    """Index over distinct, ascending hashes. Lookups scan from a bucket chosen by the high bits."""

    def __init__(self, keys: np.ndarray):
        prefix_bits = len(keys).bit_length() + 3
        self._shift = np.uint64(64 - prefix_bits)
        self._keys = np.append(keys, ~np.uint64(0))
        buckets, bucket_starts = np.unique(keys >> self._shift, return_index=True)
        self._directory = np.full(1 << prefix_bits, len(keys), np.int32)
        self._directory[buckets] = bucket_starts

    def find(self, queries: np.ndarray) -> np.ndarray:
        """Return the index of each query hash among the keys, or -1 if it is absent."""
        flat_queries = queries.reshape(-1)
        indices = self._directory[(flat_queries >> self._shift).view(np.int64)].astype(
            np.int64
        )
        candidates = self._keys[indices]
        pending = np.flatnonzero(candidates < flat_queries)
        while len(pending):
            indices[pending] += 1
            candidates[pending] = self._keys[indices[pending]]
            pending = pending[candidates[pending] < flat_queries[pending]]
        is_match = (candidates == flat_queries) & (indices < len(self._keys) - 1)
        return np.where(is_match, indices, -1).reshape(queries.shape)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span of ``data``. Short spans are hashed together, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = lengths.astype(np.uint64) * GOLDEN_RATIO_64
    hashes = mix64(
        hashes ^ (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    )
    pending = np.flatnonzero((lengths > 8) & (lengths <= _LONG_SPAN_BYTES))
    for offset in range(8, _LONG_SPAN_BYTES, 8):
        remaining = lengths[pending] - offset
        block = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ block)
        pending = pending[remaining > 8]
    for span in np.flatnonzero(lengths > _LONG_SPAN_BYTES):
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the texts and the offset of each text."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return code_points, sizes_to_offsets(
        np.fromiter(map(len, texts), np.int64, len(texts))
    )


def find_words(
    code_units: np.ndarray,
    offsets: np.ndarray,
    in_word: np.ndarray,
    can_join: np.ndarray | None = None,
) -> Words:
    """Tokenise into runs of ``in_word`` code units. Any without ``can_join`` are one-unit words."""
    can_join = in_word if can_join is None else can_join
    is_boundary = np.ones(len(code_units) + 1, bool)
    is_boundary[1:-1] = ~(can_join[:-1] & can_join[1:])
    is_boundary[offsets] = True
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
    hashes = hash_spans(
        code_units.view(np.uint8),
        starts * code_units.itemsize,
        ends * code_units.itemsize,
    )
    return Words(starts, ends, hashes, np.searchsorted(starts, offsets))


def split_on_whitespace(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split on ASCII whitespace. Positions are byte offsets."""
    data, offsets = unpack_rows(pc.ascii_lower(texts))
    return find_words(data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D)))
