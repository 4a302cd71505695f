"""Extract the two feature views used to train document quality classifiers.

The *content* view covers character distribution, word distribution and repetition. The *metadata*
view covers properties independent of the wording: source, language, size and line statistics.
Each feature is a value in [0, 1], quantized to one byte.
"""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starforge.llm.batches import offsets_to_row_indices, unpack_rows
from starforge.llm.hashing import (
    GOLDEN_RATIO_64,
    Words,
    hash_spans,
    split_on_whitespace,
)

_WORD_BUCKETS = 64
_CATEGORY_BUCKETS = 128
_RAMP_COUNT = 8
_SHORT_WORD_BYTES = 3

# Letters, digits, whitespace and common punctuation. Other ASCII characters count as symbols.
_PROSE_CHARS = string.ascii_letters + string.digits + string.whitespace + ".,'\"-():;?"
_CHARACTER_CLASSES = (
    list(string.ascii_uppercase.encode()),
    list(string.digits.encode()),
    [byte for byte in range(128) if chr(byte) not in _PROSE_CHARS],
)


def extract_feature_views(
    texts: pa.Array, categories: Sequence[pa.Array]
) -> list[np.ndarray]:
    """Return the content and metadata feature matrices. Texts and categories must be non-null."""
    data, offsets = unpack_rows(texts)
    row_bounds = zip(offsets[:-1], offsets[1:], strict=True)
    byte_counts = np.array(
        [np.bincount(data[start:end], minlength=256) for start, end in row_bounds]
    )
    words = split_on_whitespace(texts)
    views = _content_features(byte_counts, words), _metadata_features(
        texts, byte_counts, words, categories
    )
    return [np.rint(np.hstack(view) * 255).astype(np.uint8) for view in views]


def _content_features(byte_counts: np.ndarray, words: Words) -> list[np.ndarray]:
    num_rows = len(byte_counts)
    row_indices = offsets_to_row_indices(words.offsets)
    words_per_row = np.maximum(1, np.diff(words.offsets))
    byte_freqs = byte_counts / np.maximum(1, byte_counts.sum(axis=1, keepdims=True))
    buckets = row_indices * _WORD_BUCKETS + (
        words.hashes % np.uint64(_WORD_BUCKETS)
    ).view(np.int64)
    word_counts = np.bincount(buckets, minlength=num_rows * _WORD_BUCKETS).reshape(
        num_rows, -1
    )

    def word_fraction(selector: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices[selector], minlength=num_rows) / words_per_row

    def duplicate_fraction(hashes: np.ndarray) -> np.ndarray:
        sorted_keys = np.sort(
            row_indices << 40 | (hashes >> np.uint64(24)).view(np.int64)
        )
        return word_fraction(np.flatnonzero(sorted_keys[1:] == sorted_keys[:-1]))

    prev_hashes = np.roll(words.hashes, 1)
    prev_hashes[words.offsets[words.offsets < len(prev_hashes)]] = 0
    lengths = words.ends - words.starts
    metrics = [
        duplicate_fraction(words.hashes),
        duplicate_fraction(
            (prev_hashes * GOLDEN_RATIO_64 + words.hashes) * GOLDEN_RATIO_64
        ),
        word_fraction(prev_hashes == words.hashes),
        word_fraction(lengths == 1),
        word_fraction((lengths > 1) & (lengths <= _SHORT_WORD_BYTES)),
        *(
            np.sqrt(byte_freqs[:, char_class].sum(axis=1))
            for char_class in _CHARACTER_CLASSES
        ),
    ]
    return [
        np.sqrt(byte_freqs),
        np.sqrt(word_counts / words_per_row[:, None]),
        *map(_piecewise_linear_encode, metrics),
    ]


def _metadata_features(
    texts: pa.Array,
    byte_counts: np.ndarray,
    words: Words,
    categories: Sequence[pa.Array],
) -> list[np.ndarray]:
    category_flags = np.zeros((len(texts), _CATEGORY_BUCKETS))
    for category_index, category in enumerate(categories):
        data, offsets = unpack_rows(category)
        hashes = hash_spans(data, offsets[:-1], offsets[1:]) + np.uint64(category_index)
        category_flags[np.arange(len(texts)), hashes % np.uint64(_CATEGORY_BUCKETS)] = 1
    lines = pc.split_pattern(texts, "\n")
    line_offsets = lines.offsets.to_numpy()
    max_line_bytes = np.maximum.reduceat(
        pc.binary_length(lines.values).to_numpy(), line_offsets[:-1]
    )
    num_bytes = byte_counts.sum(axis=1)
    line_count = np.diff(line_offsets)
    # Pair each metric with the upper bound of its log2 scale.
    metrics = [
        (num_bytes, 20),
        (line_count, 12),
        (num_bytes / line_count, 14),
        (max_line_bytes, 16),
        (max_line_bytes / np.maximum(1, num_bytes), 1),
        (num_bytes / np.maximum(1, np.diff(words.offsets)), 4),
        (num_bytes / np.maximum(1, pc.utf8_length(texts).to_numpy()), 2),
    ]
    return [
        category_flags,
        *(
            _piecewise_linear_encode(np.log2(1 + values) / max_log2)
            for values, max_log2 in metrics
        ),
    ]


def _piecewise_linear_encode(values: np.ndarray) -> np.ndarray:
    """Encode values in [0, 1] as one ramp per bin, so a linear model can fit nonlinear effects."""
    return np.clip(values[:, None] * _RAMP_COUNT - np.arange(_RAMP_COUNT), 0, 1)
