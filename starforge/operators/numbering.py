"""Generate consecutive surrogate keys without moving the table to a single partition.

Rows are partitioned and numbered within each partition. Only the partition sizes are collected,
to compute each partition's starting ID. IDs are derived from materialized data, so they are
deterministic across task retries.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from starforge.operators.copies import CHUNK_COL, COPIES_COL, split_into_chunks
from starforge.operators.joins import join_null_safe
from starforge.storage import stage

MIN_ROWS_PER_PARTITION = 50_000
MAX_ROWS_PER_PARTITION = 10_000_000
MAX_PARTITIONS = 200_000

# monotonically_increasing_id puts the row offset in the low bits and the partition ID above them.
_ROW_OFFSET_BITS = 33


def add_row_numbers(df: DataFrame, order: str, id_column: str) -> DataFrame:
    """Number the rows 1 to n by ascending ``order``, whose values should be distinct."""
    sorted_df = df.repartitionByRange(order).sortWithinPartitions(order)
    staged_df = stage(
        sorted_df.withColumn("_place", monotonically_increasing_id()), "sorted"
    )
    partitioned_df = staged_df.withColumn(
        "_part", shiftright("_place", _ROW_OFFSET_BITS).cast("int")
    )
    row_offset = col("_place").bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)
    row_number = (
        _partition_start_id(partitioned_df, count("*"), first_id=1) + row_offset
    )
    return partitioned_df.select(row_number.alias(id_column), *df.columns)


def add_group_row_numbers(
    df: DataFrame, group_col: str, order: str, id_column: str
) -> DataFrame:
    """Number each group's rows from 1 by ``order``. Unlike with a window, groups can span tasks."""
    with_sort_key = df.withColumn("_order", struct(group_col, order))
    numbered = add_row_numbers(with_sort_key, "_order", "_overall")
    group_starts = numbered.groupBy(group_col).agg(F.min("_overall").alias("_start"))
    row_number = (col("_overall") - col("_start") + 1).alias(id_column)
    return join_null_safe(numbered, group_starts, [group_col]).select(
        *df.columns, row_number
    )


def assign_date_keys(
    df: DataFrame, date_col: str, id_column: str, first_id: int = 1
) -> DataFrame:
    """Assign consecutive IDs to the distinct non-null dates in chronological order.

    The result is bounded regardless of input size, since four-digit years span fewer than
    3.7 million days. It is therefore safe to collect and to broadcast.
    """
    dates = df.agg(sort_array(collect_set(date_col)).alias("_days"))
    numbered = dates.select(posexplode("_days").alias("_place", date_col))
    return numbered.select(
        (col("_place").cast("long") + first_id).alias(id_column), date_col
    )


def expand_with_ids(
    counted_df: DataFrame, id_column: str, first_id: int = 1, rows: int | None = None
) -> DataFrame:
    """Replicate each row by its count and assign IDs from ``first_id``, in no particular order.

    Rows are expanded only after the shuffle. ``counted_df`` is read more than once, so it should
    be materialized. Pass the expanded row count as ``rows`` if it is known.
    """
    value_cols = [name for name in counted_df.columns if name != COPIES_COL]
    num_partitions = _choose_partition_count(counted_df, rows)
    chunks = split_into_chunks(counted_df).withColumn(
        "_hash", xxhash64(*value_cols, CHUNK_COL)
    )
    chunks = chunks.withColumn("_part", pmod("_hash", lit(num_partitions)).cast("int"))
    row_offset = monotonically_increasing_id().bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)
    row_id = _partition_start_id(chunks, F.sum(COPIES_COL), first_id) + row_offset
    return (
        chunks.repartitionById(num_partitions, "_part")
        # The hash resolves nearly every comparison. The values only break ties deterministically.
        .sortWithinPartitions("_hash", *value_cols, COPIES_COL)
        .withColumn("_copy", explode(sequence(lit(1), COPIES_COL)))
        .select(row_id.alias(id_column), *value_cols)
    )


def _choose_partition_count(counted_df: DataFrame, rows: int | None) -> int:
    rows = rows or counted_df.agg(F.sum(COPIES_COL)).first()[0] or 1
    num_cores = counted_df.sparkSession.sparkContext.defaultParallelism
    target_parallelism = min(num_cores, math.ceil(rows / MIN_ROWS_PER_PARTITION))
    return min(
        MAX_PARTITIONS,
        max(target_parallelism, math.ceil(rows / MAX_ROWS_PER_PARTITION)),
    )


def _partition_start_id(
    partitioned_df: DataFrame, size_expr: Column, first_id: int
) -> Column:
    """Return the starting ID of each row's partition. Collects one size per partition."""
    partition_sizes = dict(partitioned_df.groupBy("_part").agg(size_expr).collect())
    preceding_partitions = range(max(partition_sizes, default=0))
    start_ids = accumulate(
        (partition_sizes.get(partition_id, 0) for partition_id in preceding_partitions),
        initial=first_id,
    )
    return get(
        expr(f"array({', '.join(f'{start_id}L' for start_id in start_ids)})"), "_part"
    )
