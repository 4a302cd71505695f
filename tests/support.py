"""Test helpers for building small tables, running SQL queries and comparing results."""

import math
from collections.abc import Iterable, Sequence

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starforge.schemas import SOURCE_FILE_SCHEMAS, RAW_SCHEMAS, ROW_ID, STAR_INPUTS
from starforge.session import small_frame

STORED_SCHEMAS = {name: RAW_SCHEMAS[name] for name in STAR_INPUTS} | SOURCE_FILE_SCHEMAS


def make_df(spark, schema: str, *rows: Sequence) -> DataFrame:
    return small_frame(spark, rows, StructType.fromDDL(schema))


def build_raw_rows(
    table_name: str, columns: str, rows: Iterable[Sequence]
) -> list[tuple]:
    """Expand partial rows to the full raw schema, with sequential row IDs and nulls elsewhere."""
    column_names = (RAW_SCHEMAS | SOURCE_FILE_SCHEMAS)[table_name].names
    records = (
        {ROW_ID: row_id} | dict(zip(columns.split(), row, strict=True))
        for row_id, row in enumerate(rows, 1)
    )
    return [tuple(record.get(name) for name in column_names) for record in records]


def make_raw_df(
    spark, table_name: str, columns: str = "", *rows: Sequence
) -> DataFrame:
    return small_frame(
        spark, build_raw_rows(table_name, columns, rows), RAW_SCHEMAS[table_name]
    )


def write_data_folder(data_dir, tables: dict[str, list[tuple]]) -> str:
    """Write the tables as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in STORED_SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, f"{data_dir}/{name}.parquet")
    return str(data_dir)


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in STORED_SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return pa.table(conn.sql(query))


def collect_sorted_rows(source) -> list[tuple]:
    """Return the rows of a DataFrame, Arrow table or list in a deterministic order."""
    if isinstance(source, DataFrame):
        source = source.toArrow()
    if isinstance(source, pa.Table):
        source = zip(*(column.to_pylist() for column in source.columns), strict=True)
    return sorted(
        map(tuple, source), key=lambda row: [_sort_key(value) for value in row]
    )


def assert_rows_equal(actual, expected) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows), (
        actual_rows[len(expected_rows) :][:3],
        expected_rows[len(actual_rows) :][:3],
    )


def assert_tables_equal(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match. ``fact_id`` only has to run from 1 to n."""
    actual = actual_df.toArrow()
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"
    if "fact_id" in actual.column_names:
        assert np.array_equal(
            np.sort(actual["fact_id"].to_numpy()), np.arange(len(actual)) + 1
        )
        actual = actual.drop_columns("fact_id")
        expected = expected.drop_columns("fact_id")
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            columns_match = left.null_count == right.null_count and np.allclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9, equal_nan=True
            )
        else:
            columns_match = left.equals(right)
        if not columns_match:
            # Fall back to the slower row-by-row comparison to report the first mismatch.
            assert_rows_equal(actual, expected)


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            (
                f"[{dtype.value_type}]"
                if pa.types.is_list(dtype := field.type)
                else str(dtype)
            ),
        )
        for field in table.schema
    ]


def _sort_table(table: pa.Table) -> pa.Table:
    sort_keys = {
        name: pc.round(column, 7) if pa.types.is_floating(column.type) else column
        for name, column in zip(table.column_names, table.columns, strict=True)
        if not pa.types.is_list(column.type)
    }
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    return (1, float(f"{value:.7f}") if isinstance(value, float) else repr(value))


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
