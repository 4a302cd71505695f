"""Operators for counted tables, which store duplicate rows as one row with a count.

Chained many-to-many joins cause row explosion. Tracking multiplicity in a count column keeps
duplicates out of every shuffle; they are expanded only in the final step.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    sequence,
)

from starforge.operators.joins import join_null_safe

COPIES_COL = "copies"
CHUNK_COL = "_chunk"

# Maximum number of rows that one chunk of a counted row expands to within a task.
CHUNK_ROWS = 2048


def with_unit_counts(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` with a count of 1, avoiding a shuffle. Use when duplicates are rare."""
    return df.select(*columns, lit(1).cast("long").alias(COPIES_COL))


def count_duplicates(df: DataFrame, *columns: str) -> DataFrame:
    """Return each distinct combination of ``columns`` with its row count."""
    return df.groupBy(*columns).agg(count("*").alias(COPIES_COL))


def join_counted(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    join: Callable[..., DataFrame] = join_null_safe,
) -> DataFrame:
    """Inner or left join two counted tables, multiplying their counts. Null keys match."""
    joined = join(left, right.withColumnRenamed(COPIES_COL, "_matches"), keys, how)
    joined_count = col(COPIES_COL) * coalesce("_matches", lit(1))
    return joined.withColumn(COPIES_COL, joined_count).drop("_matches")


def split_into_chunks(counted_df: DataFrame) -> DataFrame:
    """Split rows with large counts into numbered chunks that can be distributed across tasks."""
    last_chunk = expr(f"({COPIES_COL} - 1) div {CHUNK_ROWS}")
    remaining = col(COPIES_COL) - col(CHUNK_COL) * CHUNK_ROWS
    chunks = counted_df.withColumn(CHUNK_COL, explode(sequence(lit(0), last_chunk)))
    return chunks.withColumn(COPIES_COL, least(remaining, lit(CHUNK_ROWS)))


def explode_counts(counted_df: DataFrame) -> DataFrame:
    """Replicate each row by its count and drop the count column."""
    value_cols = [name for name in counted_df.columns if name != COPIES_COL]
    return (
        split_into_chunks(counted_df)
        .repartition(*value_cols, CHUNK_COL)
        .withColumn("_copy", explode(sequence(lit(1), COPIES_COL)))
        .select(*value_cols)
    )
