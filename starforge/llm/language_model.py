"""Score texts with an n-gram model whose counts are stored in a log-frequency Bloom filter.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Words and
n-grams are identified by 64-bit hashes. Every n-gram in the training texts is counted: each task
pre-aggregates its counts and shuffles them as packed rows, per shard and block of text. There is
one shard, built by one task, for every ``SHARD_TEXT_BYTES`` of training text, so shard and task
sizes stay constant as the model grows.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from starforge.llm.batches import pack_rows, slice_texts, unpack_rows
from starforge.llm.bloom import (
    FILTER_KEY_DTYPE,
    build_filter,
    dequantize_counts,
    probe_levels,
)
from starforge.llm.corpus import estimate_task_count, sanitize_text
from starforge.llm.hashing import GOLDEN_RATIO_64, mix64, split_on_whitespace
from starforge.llm.sharded import (
    BLOCK_BYTES,
    BROADCAST_BYTES,
    FinishFn,
    ShardedTable,
    map_with_lookups,
    split_by_shard,
)
from starforge.storage import stage

SHARD_TEXT_BYTES = 16 << 20

# A context seen c times has interpolation weight c / (c + BACKOFF_STRENGTH * c ** BACKOFF_GROWTH).
# The second term approximates the number of distinct successors used in Witten-Bell smoothing.
BACKOFF_STRENGTH = 8.0
BACKOFF_GROWTH = 0.75

# Unigrams are also counted exactly, so they keep their full 64-bit hash.
_TOKEN_KEY_DTYPE = np.uint64
_END_TOKEN = GOLDEN_RATIO_64
_START_CONTEXT = np.uint64(0)
_SHARD_SCHEMA = "shard long, filter binary, exact binary, tokens long, vocabulary long, filter_size long"
_SCORES_SCHEMA = "n_tokens long, n_known long, base_score double, score double"


class LanguageModel(NamedTuple):
    """Quantised counts of all n-grams up to ``order``, and exact unigram counts."""

    order: int
    tokens: int
    vocabulary: int
    ngram_filter: ShardedTable
    token_counts: ShardedTable


def train_language_model(
    docs: DataFrame, order: int = 2, shard_text_bytes: int = SHARD_TEXT_BYTES
) -> LanguageModel:
    """Count the n-grams in all texts, including duplicates. A null text counts as one end token."""
    if order < 1:
        raise ValueError("The order must be at least 1.")
    texts_df = docs.select(sanitize_text().alias("text"))
    shard_count = (
        1
        + (texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0)
        // shard_text_bytes
    )
    counts_df = texts_df.mapInArrow(
        partial(_count_ngrams, order=order, shard_count=shard_count),
        "shard int, is_token boolean, keys binary, counts binary",
    ).repartitionById(estimate_task_count(shard_count, 1), "shard")
    shards_df = stage(
        counts_df.groupBy("shard").applyInArrow(_build_shard, _SHARD_SCHEMA), "ngrams"
    )
    totals = shards_df.agg(*map(F.sum, ("tokens", "vocabulary", "filter_size"))).first()
    total_tokens, vocab_size, filter_size = (total or 0 for total in totals)

    def build_table(
        column: str, size_bytes: int, lookup_fn, key_dtype, value_dtype
    ) -> ShardedTable:
        payloads_df = shards_df.select("shard", col(column).alias("payload"))
        return ShardedTable(
            payloads_df, shard_count, size_bytes, lookup_fn, key_dtype, value_dtype
        )

    ngram_filter = build_table(
        "filter", filter_size, probe_levels, FILTER_KEY_DTYPE, np.uint8
    )
    token_counts = build_table(
        "exact", 16 * vocab_size, _lookup_exact_counts, _TOKEN_KEY_DTYPE, np.int64
    )
    return LanguageModel(order, total_tokens, vocab_size, ngram_filter, token_counts)


def score_texts(
    docs: DataFrame, model: LanguageModel, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` per document.

    ``score`` is the log10 probability of the text, interpolated from the filter's counts of all
    orders. ``base_score`` is the log10 probability under exact unigram counts with add-0.5
    smoothing, and ``n_known`` counts the in-vocabulary tokens. The model is broadcast if its size
    is at most ``broadcast_bytes``; a larger model stays sharded and produces the same scores.

    A null or blank text counts as one end token. Rows are scored independently, including
    duplicates. A model trained on no data scores every text 0. Other input columns are ignored.
    """
    texts_df = docs.select("doc_id", sanitize_text().alias("text"))
    prepare_fn = partial(
        _prepare_lookups,
        order=model.order,
        mass=model.tokens + 0.5 * (model.vocabulary + 1),
    )
    schema = (
        f"doc_id {texts_df.schema['doc_id'].dataType.simpleString()}, {_SCORES_SCHEMA}"
    )
    tables = [model.ngram_filter, model.token_counts]
    return map_with_lookups(texts_df, tables, prepare_fn, schema, broadcast_bytes)


def _hash_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hashes and text offsets. Row n - 1 holds the n-gram ending at each token."""
    words = split_on_whitespace(texts)
    tokens = np.insert(words.hashes, words.offsets[1:], _END_TOKEN)
    offsets = words.offsets + np.arange(len(words.offsets))
    keys = [tokens]
    for length in range(2, order + 1):
        contexts = np.roll(keys[-1], 1)
        contexts[offsets[:-1]] = _START_CONTEXT
        keys.append(mix64(contexts * GOLDEN_RATIO_64 + tokens + np.uint64(length)))
    return np.stack(keys), offsets


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int, shard_count: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in slice_texts(batch["text"], BLOCK_BYTES):
            texts = batch["text"][block]
            ngrams = np.hstack(
                [_hash_ngrams(texts[chunk], order)[0] for chunk in slice_texts(texts)]
            )
            for is_token, occurrences in ((True, ngrams[0]), (False, ngrams[1:])):
                keys, counts = np.unique(occurrences, return_counts=True)
                shards, offsets = split_by_shard(keys, shard_count)
                keys = keys.astype(_TOKEN_KEY_DTYPE if is_token else FILTER_KEY_DTYPE)
                yield pa.record_batch(
                    {
                        "shard": shards.astype(np.int32),
                        "is_token": np.full(len(shards), is_token),
                        "keys": pack_rows(keys, offsets),
                        "counts": pack_rows(counts.astype(np.uint32), offsets),
                    }
                )


def _build_shard(tallies: pa.Table) -> pa.Table:
    is_token = tallies["is_token"].to_numpy()
    tokens, token_counts = _merge_counts(tallies.filter(is_token), _TOKEN_KEY_DTYPE)
    ngrams, ngram_counts = _merge_counts(tallies.filter(~is_token), FILTER_KEY_DTYPE)
    bloom_filter = build_filter(
        np.append(tokens, ngrams), np.append(token_counts, ngram_counts)
    )
    shard = {
        "shard": tallies["shard"][0].as_py(),
        "filter": bloom_filter,
        "exact": np.column_stack([tokens, token_counts.view(np.uint64)]).tobytes(),
        "tokens": int(token_counts.sum()),
        "vocabulary": len(tokens),
        "filter_size": len(bloom_filter),
    }
    return pa.Table.from_pylist([shard])


def _merge_counts(tallies: pa.Table, key_dtype: type) -> tuple[np.ndarray, np.ndarray]:
    keys, _ = unpack_rows(tallies["keys"], key_dtype)
    counts, _ = unpack_rows(tallies["counts"], np.uint32)
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(inverse, counts).astype(np.int64)


def _lookup_exact_counts(
    data: np.ndarray, offsets: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Return each key's count, or 0. The (key, count) pairs are sorted across consecutive shards."""
    stored_keys, counts = (
        data[offsets[0] : offsets[-1]].view(np.uint64).reshape(-1, 2).T
    )
    if not len(stored_keys):
        return np.zeros(len(keys), np.int64)
    indices = np.minimum(np.searchsorted(stored_keys, keys), len(stored_keys) - 1)
    return np.where(stored_keys[indices] == keys, counts[indices], 0).astype(np.int64)


def _prepare_lookups(
    rows: pa.RecordBatch, order: int, mass: float
) -> tuple[list[np.ndarray], FinishFn]:
    keys, offsets = _hash_ngrams(rows["text"], order)
    ngrams, ngram_indices = np.unique(keys.reshape(-1), return_inverse=True)
    ngram_indices = ngram_indices.reshape(keys.shape)
    is_token = np.zeros(len(ngrams), bool)
    is_token[ngram_indices[0]] = True

    def compute_scores(lookup_results: Sequence[np.ndarray]) -> pa.RecordBatch:
        levels, token_counts = lookup_results
        exact_counts = token_counts[(np.cumsum(is_token) - 1)[ngram_indices[0]]]
        probabilities = _token_probabilities(
            dequantize_counts(levels)[ngram_indices], offsets, mass
        )
        sum_per_text = partial(np.add.reduceat, indices=offsets[:-1])
        return pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "n_tokens": np.diff(offsets),
                "n_known": sum_per_text((exact_counts > 0).astype(np.int64)),
                "base_score": sum_per_text(np.log10((exact_counts + 0.5) / mass)),
                "score": sum_per_text(np.log10(probabilities)),
            }
        )

    return [ngrams, ngrams[is_token]], compute_scores


def _token_probabilities(
    counts: np.ndarray, offsets: np.ndarray, mass: float
) -> np.ndarray:
    """Interpolate token probabilities from counts of n-grams ending at each token, a row per order."""
    clipped_counts = counts[0]
    probabilities = np.minimum(1.0, (clipped_counts + 0.5) / mass)
    # Every text has one start and one end, so the start context count equals the end token count.
    start_count = clipped_counts[-1]
    for ngram_counts in counts[1:]:
        context_counts = np.roll(clipped_counts, 1)
        context_counts[offsets[:-1]] = start_count
        # An n-gram cannot outnumber its prefix or suffix, so clipping removes most filter errors.
        clipped_counts = np.minimum(
            ngram_counts, np.minimum(context_counts, clipped_counts)
        )
        backoff = BACKOFF_STRENGTH * np.maximum(context_counts, 1.0) ** BACKOFF_GROWTH
        probabilities = (clipped_counts + backoff * probabilities) / (
            context_counts + backoff
        )
    return probabilities
