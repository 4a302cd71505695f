"""The ``mapInArrow`` function that decodes batches of workbooks into batches of sheet rows."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, islice

import pyarrow as pa

from starforge.sources.xlsx import CORRUPT_FILE_ERRORS, Row, Workbook

MISSING = "missing"
UNREADABLE = "unreadable"

BATCH_ROWS = 10_000
HELD_BATCHES = 100

SCHEMA = pa.schema(
    {
        "workbook_id": pa.int64(),
        "folder": pa.string(),
        "sheet_no": pa.int32(),
        "sheet_name": pa.string(),
        "column_names": pa.list_(pa.string()),
        "first_column": pa.int32(),
        "data_rows": pa.int64(),
        "problem": pa.string(),
        "cause": pa.string(),
        "row_no": pa.int32(),
        "cells": pa.list_(pa.string()),
        "stray_cells": pa.list_(
            pa.struct({"column_no": pa.int32(), "cell_text": pa.string()})
        ),
    }
)


def decode(
    batches: Iterator[pa.RecordBatch], markers: frozenset[str], with_rows: bool
) -> Iterator[pa.RecordBatch]:
    """Decode workbooks one at a time. Cells that match one of the null ``markers`` become null."""
    for batch in batches:
        for workbook_id, folder, content in zip(*batch.columns, strict=True):
            origin = {"workbook_id": workbook_id.as_py(), "folder": folder.as_py()}
            if content.is_valid:
                record_reader = partial(
                    _iter_records, content.as_py(), origin, markers, with_rows
                )
                yield from _read_all_or_skip(record_reader, origin)
            else:
                yield from _build_skipped_batch(origin, MISSING)


def _read_all_or_skip(
    record_reader: Callable[[], Iterator[dict]], origin: dict
) -> Iterator[pa.RecordBatch]:
    """Emit a workbook's rows only after the whole file has been read without errors.

    Up to ``HELD_BATCHES`` batches are buffered. The rest are read again in a second pass.
    """
    batches = _to_record_batches(record_reader())
    try:
        buffered = list(islice(batches, HELD_BATCHES))
        overflow_count = sum(1 for _ in batches)
    except CORRUPT_FILE_ERRORS as error:
        return _build_skipped_batch(
            origin | {"cause": f"{type(error).__name__}: {error}"}, UNREADABLE
        )
    return chain(
        buffered,
        (
            islice(_to_record_batches(record_reader()), HELD_BATCHES, None)
            if overflow_count
            else ()
        ),
    )


def _build_skipped_batch(origin: dict, problem: str) -> Iterator[pa.RecordBatch]:
    return _to_record_batches(
        [origin | {"sheet_no": 0, "data_rows": 0, "problem": problem}]
    )


def _iter_records(
    content: bytes, origin: dict, markers: frozenset[str], with_rows: bool
) -> Iterator[dict]:
    for sheet_no, (sheet_name, sheet_rows) in enumerate(Workbook(content).sheets(), 1):
        header, rows = _split_header(sheet_rows)
        column_range = range(min(header, default=0), max(header, default=-1) + 1)
        column_names = [header.get(column) for column in column_range]
        sheet_metadata = origin | {
            "sheet_no": sheet_no,
            "sheet_name": sheet_name,
            "column_names": column_names,
        }
        named_indices = _get_named_column_indices(header)
        row_count = 0
        for row_no, cells in rows:
            row_count += 1
            if with_rows:
                aligned_cells = [
                    None if text in markers else text
                    for text in map(cells.get, column_range)
                ]
                unmapped_cells = [
                    (column + 1, cells[column])
                    for column in cells.keys() - named_indices
                ]
                yield sheet_metadata | {
                    "row_no": row_no,
                    "cells": aligned_cells,
                    "stray_cells": unmapped_cells,
                }
        yield sheet_metadata | {
            "first_column": column_range.start + 1,
            "data_rows": row_count,
        }


def _get_named_column_indices(header: dict[int, str]) -> set[int]:
    """Return the column index of the first occurrence of each non-blank header."""
    first_index_by_name = {
        name: column for column, name in sorted(header.items(), reverse=True)
    }
    return {column for name, column in first_index_by_name.items() if name.strip()}


def _split_header(rows: Iterator[Row]) -> tuple[dict[int, str], Iterator[Row]]:
    row_no, cells = first_row = next(rows, (1, {}))
    return (cells, rows) if row_no == 1 else ({}, chain([first_row], rows))


def _to_record_batches(records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    record_iter = iter(records)
    while chunk := list(islice(record_iter, BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(chunk, SCHEMA)
