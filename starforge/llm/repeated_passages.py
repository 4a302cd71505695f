"""Deduplicate passages across the corpus by hashing lines or paragraphs.

A passage embedded in the middle of a line shares no full line with its duplicates, so word n-grams
of a few dozen words are hashed as units too. They are selected by winnowing (Schleimer, Wilkerson
and Aiken, 2003), which makes their start positions content-defined and the same in every copy.

Only digests and positions are aggregated, with a map-side reduction to the first occurrence before
the shuffle. Each document is then joined with the positions of its first-occurrence units and
removes the rest. Digests are never used as join keys, so frequent ones cannot skew a join.
"""

import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode_outer, struct
from pyspark.sql.pandas.types import from_arrow_type

from starforge.llm.batches import map_texts
from starforge.llm.corpus import (
    document_key,
    unique_column_name,
    sanitize_text,
    expand_struct,
)
from starforge.operators.joins import skew_join

# Delimiter pattern for each unit type. Blank lines belong to the preceding unit.
UNIT_DELIMITERS = {"line": r"\n(?:[^\S\n]*+\n)*+", "paragraph": r"\n(?:[^\S\n]*+\n)++"}

_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_RESULT_TYPE = pa.struct(
    [
        ("clean_text", pa.string()),
        ("removed_spans", pa.list_(_SPAN_TYPE)),
        ("removed_chars", pa.int64()),
        ("passage_spans", pa.list_(_SPAN_TYPE)),
    ]
)
_WORD_AND_SPACE = re.compile(r"\S++[^\S\n]*+")

Span = tuple[int, int]


class _TextSegmenter(NamedTuple):
    """Splits text into lines and n-grams of ``stretch_words``, winnowed with window ``spacing``."""

    end: re.Pattern
    stretch_words: int
    spacing: int

    def lines(self, text: str) -> list[Span]:
        boundaries = [0, *(match.end() for match in self.end.finditer(text)), len(text)]
        return [(start, end) for start, end in pairwise(boundaries) if start < end]

    def stretch_starts(self, words: list[bytes]) -> list[int]:
        """Return the index of the leftmost minimum-hash word in each ``spacing``-word window."""
        num_ngrams = len(words) - self.stretch_words + 1
        if not self.stretch_words or num_ngrams < self.spacing:
            return []
        minima = np.fromiter(
            map(zlib.crc32, words), np.int64, num_ngrams
        ) << 31 | np.arange(num_ngrams)
        window_size = 1
        while step := min(window_size, self.spacing - window_size):
            minima = np.minimum(minima[:-step], minima[step:])
            window_size = window_size + step
        return (minima[np.append(True, minima[1:] != minima[:-1])] % 2**31).tolist()

    def stretch(self, words: list[bytes], start: int) -> bytes:
        return b" ".join(words[start : start + self.stretch_words])

    def digests(self, text: str) -> list[bytes]:
        """Return the line digests followed by the n-gram digests."""
        lines = [_normalize_unit(text[start:end]) for start, end in self.lines(text)]
        words = b" ".join(lines).split()
        ngrams = (self.stretch(words, start) for start in self.stretch_starts(words))
        return [
            *map(xxhash.xxh3_128_digest, lines),
            *map(xxhash.xxh3_128_digest, ngrams),
        ]


def remove_repeated_passages(
    docs: DataFrame,
    unit: str = "line",
    min_words: int = 20,
    rank: Column | None = None,
    embedded_words: int | None = 50,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove repeated passages, adding ``clean_text``, ``removed_spans`` and ``removed_chars``.

    Units are compared after normalizing case and whitespace. The first occurrence of each unit is
    kept, ordered by ascending ``rank`` (if given), then id, then position. A run of duplicate lines
    or paragraphs is removed if it has at least ``min_words`` words, which preserves headings and
    common phrases; use 1 to remove every duplicate. Spans are zero-based, end-exclusive code point
    offsets into the original text.

    A repeated passage of at least ``embedded_words`` words is detected at any position. Fewer than
    a third of that many words may remain at either end. Pass None to match whole units only.

    Setting ``passage_words`` also adds ``passage_spans``, which separates copied passages from
    boilerplate lines. It holds the removed runs of at least that many words and embedded passages.

    Nothing is removed from null or blank texts. Null ranks and ids sort last. Rows with the same id
    and text are treated as one document and get the same result. Existing columns with the same
    names as the output columns are overwritten.
    """
    if unit not in UNIT_DELIMITERS:
        raise ValueError(f"The unit must be one of {sorted(UNIT_DELIMITERS)}.")
    spacing = max(1, (embedded_words or 0) // 3)
    segmenter = _TextSegmenter(
        re.compile(UNIT_DELIMITERS[unit]), (embedded_words or 0) - spacing + 1, spacing
    )
    key_col = unique_column_name(docs, "_key")
    positions_col = unique_column_name(docs, "_firsts")
    min_run_words = max(1, min_words)
    min_passage_words = max(1, min_words, passage_words or 0)

    def deduplicate_batch(texts: pa.Array, first_positions: pa.Array) -> pa.Array:
        rows = zip(
            texts.to_pylist(),
            first_positions.fill_null([]).to_numpy(False),
            strict=True,
        )
        results = [
            _remove_repeats(
                text,
                segmenter,
                set(positions.tolist()),
                min_run_words,
                min_passage_words,
            )
            for text, positions in rows
        ]
        return pa.array(results, _RESULT_TYPE)

    first_positions_df = _find_first_occurrences(docs, segmenter, rank).toDF(
        key_col, positions_col
    )
    joined_df = skew_join(
        docs.withColumn(key_col, document_key()), first_positions_df, [key_col], "left"
    )
    result = map_texts(
        lambda: deduplicate_batch,
        from_arrow_type(_RESULT_TYPE),
        sanitize_text(),
        col(positions_col),
    )
    if passage_words is None:
        result = result.dropFields("passage_spans")
    return expand_struct(joined_df, result).drop(key_col, positions_col)


def _find_first_occurrences(
    docs: DataFrame, segmenter: _TextSegmenter, rank: Column | None
) -> DataFrame:
    """Return each document key with the positions of its units that are first occurrences."""

    def compute_digests(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(segmenter.digests, texts.to_pylist()), pa.list_(pa.binary())
        )

    rank_cols = (
        [] if rank is None else [rank.isNull().alias("unranked"), rank.alias("rank")]
    )
    digests = map_texts(lambda: compute_digests, "array<binary>", sanitize_text())
    occurrences_df = docs.select(
        *rank_cols, document_key().alias("key"), digests.alias("digests")
    ).select("*", posexplode_outer("digests").alias("place", "digest"))
    first_occurrence = F.min(struct(*occurrences_df.drop("digests", "digest").columns))
    first_occurrences_df = (
        occurrences_df.groupBy("digest")
        .agg(first_occurrence.alias("first"))
        .select("first.*")
    )
    return first_occurrences_df.groupBy("key").agg(collect_list("place"))


def _normalize_unit(unit: str) -> bytes:
    return " ".join(unit.casefold().split()).encode()


def _remove_repeats(
    text: str,
    segmenter: _TextSegmenter,
    first_positions: set[int],
    min_words: int,
    passage_words: int,
) -> tuple:
    lines = segmenter.lines(text)
    ngram_spans = _find_repeated_ngrams(text, segmenter, first_positions, len(lines))
    removed_spans = _merge_spans(
        [*_find_repeated_lines(text, lines, first_positions, min_words), *ngram_spans]
    )
    passage_spans = _merge_spans(
        [
            *_find_repeated_lines(text, lines, first_positions, passage_words),
            *ngram_spans,
        ]
    )
    boundaries = [0, *(offset for span in removed_spans for offset in span), len(text)]
    clean_text = "".join(
        text[start:end]
        for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
    )
    return clean_text, removed_spans, len(text) - len(clean_text), passage_spans


def _find_repeated_lines(
    text: str, lines: list[Span], first_positions: set[int], min_words: int
) -> Iterator[Span]:
    for is_first, run in groupby(
        enumerate(lines), lambda line: line[0] in first_positions
    ):
        spans = [span for _, span in run]
        start, end = spans[0][0], spans[-1][1]
        if not is_first and len(text[start:end].split(None, min_words)) >= min_words:
            yield start, end


def _find_repeated_ngrams(
    text: str, segmenter: _TextSegmenter, first_positions: set[int], line_count: int
) -> list[Span]:
    words = _normalize_unit(text).split()
    starts = segmenter.stretch_starts(words)
    if first_positions.issuperset(range(line_count, line_count + len(starts))):
        return []
    first_end_by_digest, duplicate_spans = {}, []
    for position, start in enumerate(starts, line_count):
        digest = xxhash.xxh3_64_intdigest(segmenter.stretch(words, start))
        if position in first_positions:
            first_end_by_digest[digest] = start + segmenter.stretch_words
        # In periodic text, an n-gram may overlap its own first occurrence.
        elif start >= first_end_by_digest.get(digest, 0):
            duplicate_spans.append((start, start + segmenter.stretch_words))
    offsets = [word.span() for word in _WORD_AND_SPACE.finditer(text)]
    return [
        (offsets[start_word][0], offsets[end_word - 1][1])
        for start_word, end_word in _merge_spans(duplicate_spans)
    ]


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort the spans and merge any that are adjacent or overlapping."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            start, prev_end = merged.pop()
            end = max(end, prev_end)
        merged.append((start, end))
    return merged
