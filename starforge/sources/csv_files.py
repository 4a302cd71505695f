"""Readers for CSV files with a header row, optional double quotes and doubled inner quotes."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    struct,
)
from pyspark.sql.types import StructType

from starforge.operators.tidy import apply_schema, quoted_col
from starforge.schemas import CLEAN_SCHEMAS, RAW_SCHEMAS, ROW_ID, TEXT, make_schema
from starforge.session import small_frame
from starforge.sources.csv_lines import QUOTE_OPTIONS
from starforge.sources.headers import match_headers
from starforge.sources.tables import LazyTables, Tables
from starforge.storage import exists, list_names

CSV_OPTIONS = QUOTE_OPTIONS | {"header": True}


def create_string_reader(
    spark: SparkSession, column_names: Sequence[str] | None = None
) -> DataFrameReader:
    """Create a CSV reader that reads every column as a string.

    Columns are named by position from ``column_names``, or from the header row if it is omitted.
    """
    reader = spark.read.format("csv").options(**CSV_OPTIONS, multiLine=True)
    if column_names is None:
        return reader.option("enforceSchema", False)
    return reader.schema(make_schema(**dict.fromkeys(column_names, TEXT)))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV, mapping columns by position. Null markers and unparseable values become null."""
    return apply_schema(create_string_reader(spark, schema.names).load(path), schema)


def read_raw_csv_tables(
    spark: SparkSession, folder: str, multiline: bool = True
) -> Tables:
    """Read the raw tables from ``<table>_raw.csv`` files or ``<table>_raw`` part-file folders."""
    return read_csv_tables(spark, _find_table_paths(spark, folder, "raw"), multiline)


def read_clean_csv_tables(spark: SparkSession, folder: str) -> Tables:
    """Read the clean tables from ``<table>_clean.csv`` files or ``<table>_clean`` folders."""
    return read_csv_tables(
        spark, _find_table_paths(spark, folder, "clean"), schemas=CLEAN_SCHEMAS
    )


def read_csv_tables(
    spark: SparkSession,
    paths: Mapping[str, str],
    multiline: bool = True,
    schemas: Mapping[str, StructType] = RAW_SCHEMAS,
) -> Tables:
    """Read CSV tables, matching columns by header. A table without a path is empty.

    Undeclared columns follow the declared ones, as strings. If no value contains a line break,
    disable ``multiline`` so that Spark can split a file across tasks.
    """

    def load_table(name: str) -> DataFrame:
        if name not in paths:
            return small_frame(spark, [], schemas[name])
        raw_df = create_string_reader(spark).load(paths[name], multiLine=multiline)
        header_map = match_headers(name, schemas[name], raw_df.columns)
        columns = [
            _resolve_column(column, headers).alias(column)
            for column, headers in header_map.items()
        ]
        return apply_schema(raw_df.select(*columns), schemas[name])

    return LazyTables(schemas, load_table)


def _find_table_paths(spark: SparkSession, folder: str, layer: str) -> dict[str, str]:
    if not exists(spark, folder):
        raise FileNotFoundError(f"There is no folder {folder}.")
    matches = (
        re.fullmatch(rf"(.+)_{layer}(\.csv)?", name)
        for name in list_names(spark, folder)
    )
    return {match[1]: f"{folder}/{match[0]}" for match in matches if match}


def _resolve_column(name: str, headers: Sequence[str]) -> Column:
    if name == ROW_ID:
        return _file_order_key()
    return quoted_col(headers[0]) if headers else lit(None).cast(TEXT)


def _file_order_key() -> Column:
    # A task reads its file split sequentially, so the IDs follow row order on every attempt.
    file_name = col("_metadata.file_name")
    block_start = col("_metadata.file_block_start")
    part_no = regexp_extract(file_name, r"^part-(\d+)", 1).try_cast("int")
    return struct(
        part_no.alias("part"),
        file_name,
        block_start,
        monotonically_increasing_id().alias("place"),
    )
