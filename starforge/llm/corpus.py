"""Column expressions and joins shared by the document operators."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    row_number,
    xxhash64,
)

# Above this many tasks per stage, scheduling overhead outweighs the benefit of smaller tasks.
MAX_TASKS = 200_000


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def document_key() -> Column:
    """Return the key that identifies and sorts documents: id (nulls last), then text hash."""
    return F.struct(
        col("doc_id").isNull().alias("unnamed"),
        col("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that no column name in ``df`` equals or ends with."""
    while any(column.lower().endswith(name) for column in df.columns):
        name += "_"
    return name


def estimate_task_count(total_work: int, work_per_task: int) -> int:
    """Estimate the task count for an expensive step, which AQE would size by shuffle bytes alone."""
    return min(MAX_TASKS, max(1, math.ceil(total_work / work_per_task)))


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, evaluating the struct once."""
    temp_col = unique_column_name(df, "_fields")
    with_struct_df = df.withColumn(temp_col, struct)
    fields = with_struct_df.schema[temp_col].dataType.names
    return with_struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def filter_by_document_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by ``document_key`` and semi-join with the single-column ``keys``."""
    key_col = unique_column_name(docs, "_key")
    row_number_col = unique_column_name(docs, "_turn")
    # Cast the key up front: an implicit cast in the join would shuffle the documents a second time.
    return (
        docs.withColumn(key_col, document_key().cast(keys.schema[0].dataType))
        .withColumn(
            row_number_col,
            row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
        )
        .filter(col(row_number_col) == 1)
        .join(keys.toDF(key_col), key_col, "semi")
        .drop(key_col, row_number_col)
    )
