"""Running array code over texts inside tasks, a bounded number of bytes at a time."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.types import DataType

SLICE_BYTES = 1 << 20

# What a row counts for besides its text, so that a slice of empty texts is bounded too.
_ROW_OVERHEAD_BYTES = 256


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Runs of consecutive items whose sizes sum to at most ``limit``. A larger item runs alone."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        room = ends[start] - sizes[start] + limit
        stop = max(start + 1, int(np.searchsorted(ends, room, "right")))
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of consecutive non-null texts of about ``limit`` bytes."""
    return slice_by_size(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES, limit
    )


def map_texts(
    start_task: Callable[[], Callable[..., pa.Array]],
    result_type: DataType | str,
    text: Column,
    *more: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """A column computed from Arrow slices of non-null ``text`` and of ``more`` columns.

    Each task calls ``start_task`` once, and applies the function that it returns to every slice.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = start_task()
        for batch in batches:
            for rows in slice_texts(batch.field(0), slice_bytes):
                yield compute(*batch[rows].flatten())

    inputs = (
        column.alias(f"input_{place}") for place, column in enumerate((text, *more))
    )
    return arrow_udf(run, result_type)(struct(*inputs))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where items of these sizes start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element of items laid end to end, the number of its item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def pack_rows(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary array whose row i holds the bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    values = np.ascontiguousarray(values)
    width = values.itemsize * int(np.prod(values.shape[1:]))
    data = pa.py_buffer(values.reshape(-1).view(np.uint8))
    buffers = [None, pa.py_buffer(np.asarray(offsets, np.int64) * width), data]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_rows(
    rows: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """The values in non-null binary or string rows, end to end, and the offsets of the rows."""
    rows = rows.cast(pa.large_binary())
    if isinstance(rows, pa.ChunkedArray):
        rows = rows.combine_chunks()
    _, offsets, data = rows.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(rows) + 1, rows.offset * 8)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize
