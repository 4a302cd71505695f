"""Compute exact token counts, encoding large documents in parallel as overlapping chunks.

Tokens never cross the tokenizer's word boundaries, and tokenization after a boundary does not
depend on earlier text. So if a chunk is correct up to a word boundary and the next chunk has a
boundary at the same offset, the next chunk is correct from there on. The first chunk is correct
from its start, and each stays correct until near its truncated end. Adjacent chunks are therefore
spliced at a shared boundary away from their truncated ends. If an overlap has no such boundary, as
inside a very long word, the document is retried with wider overlaps, up to a single chunk.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    coalesce,
    col,
    every,
    lead,
    length,
    lit,
    map_keys,
    octet_length,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from starforge.llm.batches import SLICE_BYTES, map_texts
from starforge.llm.corpus import document_key, sanitize_text
from starforge.llm.tokenizer_files import Tokenizer, tokenizer_factory
from starforge.storage import stage_and_count

WIDENING_FACTOR = 8

# Maps a word boundary's document offset to the number of preceding tokens in the chunk.
_BOUNDARIES_TYPE = pa.map_(pa.int64(), pa.int64())
_ENCODED_CHUNK_TYPE = pa.struct(
    [("tokens", pa.int64()), ("head", _BOUNDARIES_TYPE), ("tail", _BOUNDARIES_TYPE)]
)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_chunks`` for each document.

    The count matches the tokenizer library's result for the full text, without BOS or EOS tokens
    and with its default handling of special tokens. Chunks start every ``chunk_chars`` code points
    and overlap the next by ``overlap_chars``; neither setting affects the count. ``tokenizer_path``
    only needs to be readable on the driver.

    Null and empty texts have zero bytes and tokens. Duplicate rows each get a count. Other input
    columns are ignored.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("The overlap must be positive and no longer than a chunk.")
    load_tokenizer = tokenizer_factory(tokenizer_path)
    texts_df = docs.select(document_key().alias("key"), sanitize_text().alias("text"))
    needs_chunking = length("text") > chunk_chars + overlap_chars
    chunked_counts_df = _count_tokens_chunked(
        texts_df.where(needs_chunking), load_tokenizer, chunk_chars, overlap_chars
    )

    def make_batch_counter():
        count = load_tokenizer().count
        return lambda texts: pa.array(map(count, texts.to_pylist()), pa.int64())

    single_chunk_count = map_texts(
        make_batch_counter, "long", when(needs_chunking, "").otherwise(col("text"))
    )
    n_bytes = octet_length("text").cast("long").alias("n_bytes")
    counts_df = texts_df.select(
        "key", n_bytes, single_chunk_count.alias("single_chunk")
    )
    return counts_df.join(chunked_counts_df, "key", "left").select(
        "key.doc_id",
        "n_bytes",
        coalesce("n_tokens", "single_chunk").alias("n_tokens"),
        coalesce("n_chunks", lit(1)).alias("n_chunks"),
    )


def _count_tokens_chunked(
    texts_df: DataFrame,
    load_tokenizer: Callable[[], Tokenizer],
    stride: int,
    overlap: int,
) -> DataFrame:
    """Return ``n_tokens`` and ``n_chunks`` per ``key``, widening overlaps until chunks align."""
    aligned_dfs, pending_df = [], texts_df
    while True:
        counts_df = _merge_chunk_counts(
            _encode_chunks(pending_df, load_tokenizer, stride, overlap)
        )
        counts_df, num_unaligned = stage_and_count(
            counts_df, "splices", ~col("aligned")
        )
        aligned_dfs.append(counts_df.where("aligned").drop("aligned"))
        if not num_unaligned:
            return reduce(DataFrame.union, aligned_dfs)
        pending_df = texts_df.join(counts_df.where(~col("aligned")), "key", "semi")
        overlap *= WIDENING_FACTOR
        stride = max(stride, 2 * overlap)


def _encode_chunks(
    texts_df: DataFrame,
    load_tokenizer: Callable[[], Tokenizer],
    stride: int,
    overlap: int,
) -> DataFrame:
    """Return each chunk's token count and the word boundaries in its ``head`` and ``tail``."""

    def make_batch_encoder():
        encode = partial(_encode_chunk, load_tokenizer(), stride, overlap)
        return lambda chunks, starts: pa.array(
            map(encode, chunks.to_pylist(), starts.to_pylist()), _ENCODED_CHUNK_TYPE
        )

    schema = texts_df.withColumn("start", lit(None).cast("long")).schema.toNullable()
    chunks_df = texts_df.mapInArrow(
        partial(_chunk_texts, stride=stride, overlap=overlap), schema
    )
    encoded = map_texts(
        make_batch_encoder,
        from_arrow_type(_ENCODED_CHUNK_TYPE),
        col("text"),
        col("start"),
    )
    repartitioned_df = chunks_df.repartition("key", "start")
    return repartitioned_df.select("key", "start", encoded.alias("chunk")).select(
        "key", "start", "chunk.*"
    )


def _chunk_texts(
    batches: Iterator[pa.RecordBatch], stride: int, overlap: int
) -> Iterator[pa.RecordBatch]:
    chunks_per_batch = max(1, SLICE_BYTES // stride)
    for batch in batches:
        for row in range(len(batch)):
            text = batch["text"][row].as_py()
            all_starts = range(0, max(1, len(text) - overlap), stride)
            for first_chunk in range(0, len(all_starts), chunks_per_batch):
                starts = list(all_starts[first_chunk : first_chunk + chunks_per_batch])
                chunks = [text[start : start + stride + overlap] for start in starts]
                keys = batch["key"].take([row] * len(starts))
                yield pa.record_batch({"key": keys, "text": chunks, "start": starts})


def _encode_chunk(
    tokenizer: Tokenizer, stride: int, overlap: int, text: str, start: int
) -> tuple:
    num_tokens, offsets, tokens_before = tokenizer.boundaries(text)
    # The last word may continue in the next chunk, so even its start offset is unreliable.
    offsets, tokens_before = offsets[:-1], tokens_before[:-1]
    is_stable = (offsets >= tokenizer.margin) & (
        offsets <= len(text) - tokenizer.margin
    )
    head, tail = (
        list(
            zip(
                (offsets[mask] + start).tolist(),
                tokens_before[mask].tolist(),
                strict=True,
            )
        )
        for mask in (is_stable & (offsets < overlap), is_stable & (offsets >= stride))
    )
    return num_tokens, head, tail


def _merge_chunk_counts(chunks_df: DataFrame) -> DataFrame:
    """Sum chunk counts per document, setting ``aligned`` if every overlap has a shared boundary."""
    window = Window.partitionBy("key").orderBy("start")
    next_chunk = lead(struct("start", "head")).over(window)
    next_start = col("next.start")
    next_head = col("next.head")
    splice_offset = array_min(array_intersect(map_keys("tail"), map_keys(next_head)))
    # Count tokens up to the splice, minus the next chunk's tokens before it to avoid double counting.
    net_tokens = try_element_at("tail", splice_offset) - try_element_at(
        next_head, splice_offset
    )
    return (
        chunks_df.withColumn("next", next_chunk)
        .where(~next_start.eqNullSafe(col("start")))
        .withColumn(
            "share", when(next_start.isNull(), col("tokens")).otherwise(net_tokens)
        )
        .groupBy("key")
        .agg(
            F.sum("share").alias("n_tokens"),
            F.count("*").alias("n_chunks"),
            every(col("share").isNotNull()).alias("aligned"),
        )
    )
