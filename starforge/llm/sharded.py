"""Sharded lookup tables that are keyed by 64-bit hashes and scale with the corpus.

Each table is range-partitioned by key into shards of bounded size. Small tables are broadcast. For
larger ones, the lookup keys are shuffled to the shards instead. Both strategies give equal results.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
)

from starforge.llm.batches import sizes_to_offsets, pack_rows, slice_texts, unpack_rows
from starforge.storage import stage_in_buckets

BROADCAST_BYTES = 256 << 20

# Bytes of text per block. A block's keys are deduplicated and requested together.
BLOCK_BYTES = 16 << 20

# Takes the concatenated payloads of consecutive shards, their offsets and keys; returns the values.
LookupFn = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]

# PrepareLookupsFn returns the sorted, distinct keys that a batch needs from each table, plus a
# FinishFn that builds the output batch from the looked-up values.
FinishFn = Callable[[Sequence[np.ndarray]], pa.RecordBatch]
PrepareLookupsFn = Callable[[pa.RecordBatch], tuple[Sequence[np.ndarray], FinishFn]]


class ShardedTable(NamedTuple):
    """A table of ``count`` shards, with one stored (``shard``, ``payload``) row per non-empty one.

    Within a shard, only the low-order key bits that fit in ``key_type`` are significant.
    """

    shards: DataFrame
    count: int
    size: int
    look_up: LookupFn
    key_type: type[np.unsignedinteger]
    value_type: type[np.integer]


def assign_shards(keys: np.ndarray, count: int) -> np.ndarray:
    """Return each key's shard id, dividing the key space into ``count`` equal ranges."""
    return ((keys >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).view(np.int64)


def split_by_shard(keys: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shard ids of sorted ``keys`` and the offsets of each shard's keys."""
    shard_ids, starts = np.unique(assign_shards(keys, count), return_index=True)
    return shard_ids, np.append(starts, len(keys))


def map_with_lookups(
    df: DataFrame,
    tables: Sequence[ShardedTable],
    prepare_lookups: PrepareLookupsFn,
    schema: str,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Transform ``df`` using values looked up in ``tables``. Its ``text`` must be non-null."""
    if sum(table.size for table in tables) > broadcast_bytes:
        return _map_with_shuffle_lookups(df, tables, prepare_lookups, schema)
    broadcasts = [(table.look_up, _broadcast_table(table)) for table in tables]

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_texts(batch["text"]):
                keys_by_table, finish = prepare_lookups(batch[row_slice])
                lookups = zip(broadcasts, keys_by_table, strict=True)
                yield finish(
                    [
                        lookup_fn(*broadcast.value, keys)
                        for (lookup_fn, broadcast), keys in lookups
                    ]
                )

    return df.mapInArrow(transform, schema)


def _broadcast_table(table: ShardedTable) -> Broadcast:
    sizes = np.zeros(table.count, np.int64)
    for shard, size in table.shards.select("shard", length("payload")).collect():
        sizes[shard] = size
    offsets = sizes_to_offsets(sizes)
    data = np.empty(table.size, np.uint8)
    for shard, payload in table.shards.toLocalIterator(prefetchPartitions=True):
        data[offsets[shard] : offsets[shard + 1]] = np.frombuffer(payload, np.uint8)
    return table.shards.sparkSession.sparkContext.broadcast((data, offsets))


def _map_with_shuffle_lookups(
    df: DataFrame,
    tables: Sequence[ShardedTable],
    prepare_lookups: PrepareLookupsFn,
    schema: str,
) -> DataFrame:
    """Look up keys with one request per block and shard, deduplicated so hot keys appear once.

    Blocks are staged in buckets and cogrouped with their responses, so no text is shuffled.
    """
    shard_counts = [table.count for table in tables]
    lookup_fns = [table.look_up for table in tables]
    key_types = [table.key_type for table in tables]
    value_types = [table.value_type for table in tables]

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, packed in zip(
                batch["block"].to_pylist(), batch["packed"], strict=True
            ):
                keys_by_table = _union_keys(
                    [keys for keys, _ in map(prepare_lookups, _unpack_block(packed))]
                )
                for table_id, keys in enumerate(keys_by_table):
                    shard_ids, offsets = split_by_shard(keys, shard_counts[table_id])
                    routing_cols = [
                        np.full(len(shard_ids), block_id),
                        np.full(len(shard_ids), table_id),
                        shard_ids,
                    ]
                    packed_keys = pack_rows(keys.astype(key_types[table_id]), offsets)
                    yield pa.record_batch(
                        [*routing_cols, packed_keys],
                        ["block", "table", "shard", "keys"],
                    )

    def serve_requests(requests: pa.Table, shard: pa.Table) -> pa.Table:
        table_id = (requests if len(requests) else shard)["table"][0].as_py()
        keys, offsets = unpack_rows(requests["keys"], key_types[table_id])
        values = np.zeros(len(keys), value_types[table_id])
        if len(keys) and len(shard):
            data, shard_offsets = unpack_rows(shard["payload"])
            values[:] = lookup_fns[table_id](
                data, shard_offsets, keys.astype(np.uint64)
            )
        routing_cols = requests.select(["block", "table", "shard"])
        return routing_cols.append_column("values", pack_rows(values, offsets))

    def apply_responses(block: pa.Table, responses: pa.Table) -> pa.Table:
        prepared_slices = list(map(prepare_lookups, _unpack_block(block["packed"][0])))
        keys_by_table = _union_keys([keys for keys, _ in prepared_slices])
        responses = responses.sort_by("shard")
        table_ids = responses["table"].to_numpy()
        values = [
            unpack_rows(responses["values"].filter(table_ids == table_id), dtype)[
                0
            ].astype(np.int64)
            for table_id, dtype in enumerate(value_types)
        ]
        return pa.Table.from_batches(
            finish(
                list(map(np.take, values, map(np.searchsorted, keys_by_table, keys)))
            )
            for keys, finish in prepared_slices
        )

    packed_df = df.mapInArrow(_pack_blocks, "packed binary, size long")
    indexed_df = packed_df.withColumn("block", monotonically_increasing_id())
    blocks_df = stage_in_buckets(indexed_df, "blocks", "block")
    # With multiple full blocks per shard, replicate the shards and salt requests across replicas.
    num_full_blocks = (blocks_df.agg(F.sum("size")).first()[0] or 0) // BLOCK_BYTES
    num_replicas = max(1, num_full_blocks // min(shard_counts))
    requests_df = blocks_df.mapInArrow(
        build_requests, "block long, table long, shard long, keys binary"
    )
    requests_df = requests_df.withColumn(
        "lane", pmod(F.hash("block"), lit(num_replicas))
    )
    tagged_dfs = (
        table.shards.withColumn("table", lit(table_id).cast("long"))
        for table_id, table in enumerate(tables)
    )
    replica_ids = explode(sequence(lit(0), lit(num_replicas - 1)))
    shards_df = reduce(DataFrame.union, tagged_dfs).withColumn("lane", replica_ids)
    cogroup_keys = ("table", "shard", "lane")
    cogrouped = requests_df.groupBy(*cogroup_keys).cogroup(
        shards_df.groupBy(*cogroup_keys)
    )
    responses_df = cogrouped.applyInArrow(
        serve_requests, "block long, table long, shard long, values binary"
    )
    return (
        blocks_df.groupBy("block")
        .cogroup(responses_df.groupBy("block"))
        .applyInArrow(apply_responses, schema)
    )


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batches:
        for row_slice in slice_texts(batch["text"], BLOCK_BYTES):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
                stream.write_batch(batch[row_slice])
            packed = sink.getvalue().to_pybytes()
            yield pa.record_batch(
                {"packed": [packed], "size": [batch[row_slice].nbytes]}
            )


def _unpack_block(packed: pa.Scalar) -> Iterator[pa.RecordBatch]:
    batch = pa.ipc.open_stream(packed.as_buffer()).read_next_batch()
    return (batch[row_slice] for row_slice in slice_texts(batch["text"]))


def _union_keys(keys_by_slice: Sequence[Sequence[np.ndarray]]) -> list[np.ndarray]:
    """Return the sorted, distinct keys for each table across all slices."""
    sorted_keys = (
        np.sort(np.concatenate(keys)) for keys in zip(*keys_by_slice, strict=True)
    )
    return [
        np.delete(keys, np.flatnonzero(keys[1:] == keys[:-1])) for keys in sorted_keys
    ]
