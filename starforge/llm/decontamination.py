"""Detect benchmark passages in training documents, allowing for word substitutions.

A document overlaps a benchmark item if the two can be aligned so that at most ``substitutions`` of
``window`` consecutive words differ. Spaced seeds find the candidate matches: each mask hashes some
words of a span and ignores the others, and the masks are chosen so that at least one avoids any
allowed set of substitutions. Every hit is then verified word by word. An item shorter than the
window is matched as a single window, with its own masks and fewer substitutions.

The benchmark's seed index is broadcast and joined map-side with the documents' seeds, so the corpus
is never shuffled. Words are lowercased runs of letters, marks and digits; each Chinese or Japanese
character counts as one word.
"""

import unicodedata
from collections.abc import Iterator
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, size, sort_array
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from starforge.llm.batches import (
    slice_by_size,
    map_texts,
    sizes_to_offsets,
    offsets_to_row_indices,
)
from starforge.llm.corpus import unique_column_name, sanitize_text
from starforge.llm.hashing import (
    GOLDEN_RATIO_64,
    SortedKeyIndex,
    Words,
    to_code_points,
    find_words,
)
from starforge.storage import stage

# Characters of benchmark text per broadcast. The index is about ten times the size of the text.
BLOCK_CHARS = 8 << 20

# Code point ranges for kana and Han characters, respectively.
_SINGLE_CHAR_WORD_RANGES = ((0x3040, 0x3100), (0x3400, 0xA000))
_HIT_BATCH_SIZE = 1 << 15
_ITEM_OVERHEAD_CHARS = 64
_SPAN_FIELDS = ("start", "end", "matched_words")


class SpacedSeeds(NamedTuple):
    """Overlap thresholds and spaced seed masks. A 1 in a mask marks a word that is hashed.

    An item shorter than the window is allowed substitutions in proportion to its length, rounded
    down. By default, items of 7 to 12 words allow one and shorter items must match exactly.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "111010111", "111000010111")

    def needed(self, item_lengths: np.ndarray | int) -> np.ndarray:
        """Return the number of matching words required per window for items of these lengths."""
        window_size = np.minimum(item_lengths, self.window)
        return window_size - window_size * self.substitutions // self.window

    def short_masks(self, item_length: int) -> Iterator[tuple[str, int]]:
        """Yield ``(mask, word offset)`` pairs for an item shorter than the window.

        The item is split into segments, and each mask ignores one segment per allowed substitution.
        """
        max_substitutions = item_length - int(self.needed(item_length))
        num_segments = min(item_length, max_substitutions + 2)
        segment_ids = [
            position * num_segments // item_length for position in range(item_length)
        ]
        for ignored_segments in combinations(range(num_segments), max_substitutions):
            mask = "".join(
                "0" if segment_id in ignored_segments else "1"
                for segment_id in segment_ids
            )
            yield mask.strip("0"), mask.index("1")

    def check(self) -> None:
        """Raise ``ValueError`` unless the masks are well formed and detect every possible overlap."""
        placements = [
            {shift + position for position, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(f"No mask avoids substitutions at {substituted}.")
        if any(mask != mask.strip("0") for mask in self.masks):
            raise ValueError("A mask must begin and end with 1.")


class _SeedIndex(NamedTuple):
    """Inverted index from seed hashes to start positions (``places``) in the flattened item words."""

    item_ids: pa.Array
    item_offsets: np.ndarray
    words: np.ndarray
    keys: np.ndarray
    key_offsets: np.ndarray
    places: np.ndarray
    folding: np.ndarray
    masks: tuple[str, ...]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    block_chars: int = BLOCK_CHARS,
    column: str = "overlaps",
) -> DataFrame:
    """Add an ``overlaps`` column listing the ``benchmark`` items found in each document.

    ``benchmark`` has the columns ``item_id`` and ``text``. Each entry has an ``item_id``, the number
    of ``matched_words`` in the document, and the ``start`` of the first and ``end`` of the last
    matched word, as zero-based code point offsets. A benchmark larger than ``block_chars`` is
    processed in blocks, with one pass over the corpus per block.

    Items of any length are searched. Very short items can match by chance, which shows up as a low
    ``matched_words`` count.

    Null and empty texts on either side never match, nor does an empty benchmark. Rows are searched
    independently, and a duplicated item is listed twice. A column of the same name is overwritten.
    """
    seeds.check()
    lowercase_table = _build_lowercase_table()
    for block_index, items in enumerate(_iter_benchmark_blocks(benchmark, block_chars)):
        overlaps = _find_overlaps(
            docs, _build_index(items, seeds, lowercase_table), seeds
        )
        if block_index:
            docs = stage(docs, "searched")
            overlaps = concat(column, overlaps)
        docs = docs.withColumn(column, sort_array(overlaps))
    return docs


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop rows in which ``find_contamination`` finds an overlap, preserving all input columns."""
    overlaps_col = unique_column_name(docs, "_overlaps")
    annotated_df = find_contamination(docs, benchmark, seeds, column=overlaps_col)
    return annotated_df.where(size(overlaps_col) == 0).drop(overlaps_col)


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[pa.RecordBatch]:
    """Yield the items in one or more blocks, ending each block once it reaches ``block_chars``."""
    items_df = benchmark.select("item_id", sanitize_text().alias("text"))
    to_record_batch = partial(
        pa.RecordBatch.from_pylist, schema=to_arrow_schema(items_df.schema)
    )
    block, block_size = [], 0
    for item in items_df.toLocalIterator():
        if block_size >= block_chars:
            yield to_record_batch(block)
            block, block_size = [], 0
        block.append(item.asDict())
        block_size += len(item.text) + _ITEM_OVERHEAD_CHARS
    yield to_record_batch(block)


def _find_overlaps(docs: DataFrame, index: _SeedIndex, seeds: SpacedSeeds) -> Column:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(tuple(index))

    def init_task():
        local_index = _SeedIndex(*broadcast_index.value)
        return partial(
            _search_index, local_index, SortedKeyIndex(local_index.keys), seeds
        )

    fields = [
        ("item_id", index.item_ids.type),
        *((name, pa.int64()) for name in _SPAN_FIELDS),
    ]
    return map_texts(
        init_task, from_arrow_type(pa.list_(pa.struct(fields))), sanitize_text()
    )


def _build_lowercase_table() -> np.ndarray:
    """Map each code point up to U+FFFF to its lowercase form, or to 0 if not a word character."""
    characters = map(chr, range(1 << 16))
    lowercased = (
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LMN" else 0
        for c in characters
    )
    return np.fromiter(lowercased, np.uint16)


def _words(texts: pa.Array, lowercase_table: np.ndarray) -> Words:
    code_points, offsets = to_code_points(texts.to_pylist())
    lowercased = lowercase_table.take(code_points, mode="clip")
    is_word_char = is_joinable = lowercased > 0
    for start, stop in _SINGLE_CHAR_WORD_RANGES:
        is_joinable = is_joinable & ((lowercased < start) | (lowercased >= stop))
    words = find_words(lowercased, offsets, is_word_char, is_joinable)
    text_starts = np.repeat(offsets[:-1], np.diff(words.offsets))
    return words._replace(
        starts=words.starts - text_starts, ends=words.ends - text_starts
    )


def _hash_seeds(word_hashes: np.ndarray, mask: str) -> np.ndarray:
    """Return the hash of the masked n-gram starting at each word."""
    hashes = np.full(max(0, len(word_hashes) - len(mask) + 1), int(mask, 2), np.uint64)
    for position, bit in enumerate(mask):
        if bit == "1":
            hashes += word_hashes[position : position + len(hashes)]
            hashes *= GOLDEN_RATIO_64
    return hashes


def _build_index(
    items: pa.RecordBatch, seeds: SpacedSeeds, lowercase_table: np.ndarray
) -> _SeedIndex:
    words = _words(items["text"], lowercase_table)
    item_indices = offsets_to_row_indices(words.offsets)
    remaining_words = words.offsets[item_indices + 1] - np.arange(len(item_indices))
    item_lengths = np.diff(words.offsets)
    remaining_words[item_lengths[item_indices] < seeds.window] = 0
    mask_starts = [
        (mask, np.flatnonzero(remaining_words >= len(mask))) for mask in seeds.masks
    ]
    for length in np.intersect1d(item_lengths, np.arange(1, seeds.window)).tolist():
        item_starts = words.offsets[:-1][item_lengths == length]
        mask_starts += [
            (mask, item_starts + shift) for mask, shift in seeds.short_masks(length)
        ]
    hashes = np.concatenate(
        [_hash_seeds(words.hashes, mask)[starts] for mask, starts in mask_starts]
    )
    positions = np.concatenate([starts for _, starts in mask_starts])[
        np.argsort(hashes)
    ].astype(np.int32)
    keys, counts = np.unique(hashes, return_counts=True)
    key_offsets = sizes_to_offsets(counts).astype(np.int32)
    masks = tuple(sorted({mask for mask, starts in mask_starts if len(starts)}))
    return _SeedIndex(
        items["item_id"],
        words.offsets,
        words.hashes,
        keys,
        key_offsets,
        positions,
        lowercase_table,
        masks,
    )


def _search_index(
    index: _SeedIndex, keys: SortedKeyIndex, seeds: SpacedSeeds, texts: pa.Array
) -> pa.Array:
    words = _words(texts, index.folding)
    stride = len(words.hashes) + 1
    matches = [np.empty(0, np.int64)]
    for text_positions, item_positions in _iter_seed_hits(index, keys, words):
        item_indices, positions = _verify_hits(
            index, seeds, words, text_positions, item_positions
        )
        matches.append(np.unique(item_indices * stride + positions))
        if sum(map(len, matches)) > 2 * len(matches[0]):
            matches = [np.unique(np.concatenate(matches))]
    item_indices, positions = np.divmod(np.unique(np.concatenate(matches)), stride)
    text_indices = np.searchsorted(words.offsets, positions, "right") - 1
    pair_keys = text_indices * len(index.item_ids) + item_indices
    _, group_starts, counts = np.unique(
        pair_keys, return_index=True, return_counts=True
    )
    spans = (
        words.starts[positions[group_starts]],
        words.ends[positions[group_starts + counts - 1]],
        counts,
    )
    columns = [index.item_ids.take(item_indices[group_starts]), *spans]
    overlaps = pa.StructArray.from_arrays(columns, ["item_id", *_SPAN_FIELDS])
    offsets = np.searchsorted(text_indices[group_starts], np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), overlaps)


def _iter_seed_hits(
    index: _SeedIndex, keys: SortedKeyIndex, words: Words
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Join texts to items on seed hash, yielding batches of (text, item) word positions."""
    for mask in index.masks:
        key_indices = keys.find(_hash_seeds(words.hashes, mask))
        text_positions = np.flatnonzero(key_indices >= 0)
        posting_starts = index.key_offsets[key_indices[text_positions]]
        counts = index.key_offsets[key_indices[text_positions] + 1] - posting_starts
        for batch in slice_by_size(counts, _HIT_BATCH_SIZE):
            offsets = sizes_to_offsets(counts[batch])
            posting_indices = np.repeat(
                posting_starts[batch] - offsets[:-1], counts[batch]
            ) + np.arange(offsets[-1])
            yield np.repeat(text_positions[batch], counts[batch]), index.places[
                posting_indices
            ]


def _verify_hits(
    index: _SeedIndex,
    seeds: SpacedSeeds,
    words: Words,
    text_positions: np.ndarray,
    item_positions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the item index and text position of each equal word in a matching window around a hit."""
    context_offsets = np.arange(1 - seeds.window, seeds.window)

    def get_context(hashes: np.ndarray, offsets: np.ndarray, hit_positions: np.ndarray):
        row_indices = np.searchsorted(offsets, hit_positions, "right") - 1
        positions = hit_positions[:, None] + context_offsets
        in_bounds = (positions >= offsets[row_indices, None]) & (
            positions < offsets[row_indices + 1, None]
        )
        return row_indices, in_bounds, hashes.take(positions, mode="clip")

    _, in_text_bounds, text_words = get_context(
        words.hashes, words.offsets, text_positions
    )
    item_indices, in_item_bounds, item_words = get_context(
        index.words, index.item_offsets, item_positions
    )
    is_equal = in_text_bounds & in_item_bounds & (text_words == item_words)
    item_lengths = (
        index.item_offsets[item_indices + 1] - index.item_offsets[item_indices]
    )
    min_matches = seeds.needed(item_lengths)
    is_matching_window = (
        sliding_window_view(is_equal, seeds.window, axis=1).sum(axis=2)
        >= min_matches[:, None]
    )
    is_covered = np.zeros_like(is_equal)
    for start in range(seeds.window):
        is_covered[:, start : start + seeds.window] |= is_matching_window[
            :, start, None
        ]
    hit_indices, context_indices = np.nonzero(is_covered & is_equal)
    return (
        item_indices[hit_indices],
        text_positions[hit_indices] + context_offsets[context_indices],
    )
