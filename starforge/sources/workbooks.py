"""Read XLSX workbooks into one DataFrame of sheet rows, decoded in parallel on the executors.

A workbooks DataFrame has the columns ``workbook_id`` (arrival order), ``folder`` (identifies the
sender), ``file_name`` and ``file_bytes`` (null if the file is missing).
"""

import re
from collections.abc import Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    regexp_replace,
    struct,
    substring_index,
    translate,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starforge.functions.nulls import NULL_MARKERS
from starforge.functions.text import strip
from starforge.operators.numbering import add_row_numbers
from starforge.schemas import SOURCE_FILE_SCHEMAS, LONG, TEXT, make_schema
from starforge.session import small_frame
from starforge.sources import sheet_batches, xlsx
from starforge.storage import exists, qualify_path

# Pickle the decoder modules by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(xlsx)
cloudpickle.register_pickle_by_value(sheet_batches)

DECODED_SCHEMA = from_arrow_schema(sheet_batches.SCHEMA).add("table_name", TEXT)


def read_workbook_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the given workbooks, numbered in list order. Missing files have null ``file_bytes``."""
    numbered_paths = [
        (workbook_id, qualify_path(spark, path))
        for workbook_id, path in enumerate(paths, 1)
    ]
    existing_paths = {path for _, path in numbered_paths if exists(spark, path)}
    make_paths_df = partial(
        small_frame, spark, schema=make_schema(workbook_id=LONG, path=TEXT)
    )
    files_df = make_paths_df(
        row for row in numbered_paths if row[1] not in existing_paths
    )
    files_df = files_df.withColumn("content", lit(None).cast("binary"))
    if existing_paths:
        contents_df = spark.read.format("binaryFile").load(
            [_escape_glob(path) for path in existing_paths]
        )
        files_df = files_df.unionByName(
            contents_df.select("path", "content").join(
                make_paths_df(numbered_paths), "path"
            )
        )
    return _to_delivery_schema(files_df)


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all XLSX files in a folder, numbered by modification time."""
    reader = spark.read.format("binaryFile").options(recursiveFileLookup=True)
    files_df = reader.option("pathGlobFilter", "*.[xX][lL][sS][xX]").load(folder)
    sort_keys_df = files_df.select(
        "path", struct("modificationTime", "path").alias("arrival")
    )
    return _to_delivery_schema(
        files_df.join(add_row_numbers(sort_keys_df, "arrival", "workbook_id"), "path")
    )


def decode_workbooks(workbooks_df: DataFrame, with_rows: bool = True) -> DataFrame:
    """Decode a batch or streaming workbooks DataFrame into metadata rows and data rows.

    A *metadata row* has a null ``row_no``. It describes either a sheet, with ``column_names`` and
    ``data_rows``, or a skipped workbook, with its ``problem`` and ``cause``. A *data row* has
    ``row_no`` and ``cells``, and lists cells with a missing or duplicate header in ``stray_cells``.
    """
    input_df = workbooks_df.select("workbook_id", "folder", "file_bytes")
    parallelism = workbooks_df.sparkSession.sparkContext.defaultParallelism
    # Decoding costs far more than reading, so repartition if there are fewer partitions than cores.
    if not input_df.isStreaming and input_df.rdd.getNumPartitions() < parallelism:
        input_df = input_df.repartition(parallelism, "workbook_id")
    decoder = partial(
        sheet_batches.decode, markers=frozenset(NULL_MARKERS), with_rows=with_rows
    )
    decoded_df = input_df.mapInArrow(decoder, from_arrow_schema(sheet_batches.SCHEMA))
    return decoded_df.withColumn("table_name", table_name("sheet_name"))


def is_data_row() -> Column:
    """Return a predicate that matches the data rows of ``decode_workbooks``, not metadata rows."""
    return col("row_no").isNotNull()


def scan_workbooks(workbooks_df: DataFrame) -> DataFrame:
    """Return the data rows of every sheet, as string cells aligned with the sheet's header."""
    rows_df = decode_workbooks(workbooks_df).where(is_data_row())
    return rows_df.select(
        "workbook_id", "sheet_name", "row_no", "column_names", "cells"
    )


def table_name(sheet_name: Column | str) -> Column:
    """Convert a sheet name to its raw table name, e.g. ``' Exam Results'`` to ``exam_results``."""
    return lower(translate(strip(sheet_name), " ", "_"))


def _to_delivery_schema(files_df: DataFrame) -> DataFrame:
    folder = regexp_replace("path", r"/[^/]*\z", "")
    columns = ("workbook_id", folder, substring_index("path", "/", -1), "content")
    return files_df.select(*columns).toDF(*SOURCE_FILE_SCHEMAS["workbooks"].names)


def _escape_glob(path: str) -> str:
    """Escape glob characters so that Spark reads a name like ``records [2].xlsx`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
