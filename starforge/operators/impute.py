"""Missing value imputation using statistics computed from the same table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    min_by,
    percentile,
    shiftright,
    struct,
    transform,
    when,
)

from starforge.operators.joins import skew_join

# 32-bit values fall into at most 2**16 blocks of at most 2**16 values each.
_BLOCK_BITS = 16


def impute_median(df: DataFrame, column: str, sentinel: int) -> DataFrame:
    """Replace ``sentinel`` with the exact median of the other values. Nulls are preserved.

    The median is computed from a histogram, so only distinct values are sent to a single task.
    """
    value = col(column)
    histogram = df.filter(value != sentinel).groupBy(column).count()
    median = histogram.agg(percentile(column, 0.5, col("count"))).scalar()
    return df.withColumn(column, when(value == sentinel, median).otherwise(value))


def group_mode(df: DataFrame, key: str, value: str) -> DataFrame:
    """Return the most frequent non-null ``value`` per non-null ``key``; ties go to the smallest."""
    histogram = df.dropna(subset=[key, value]).groupBy(key, value).count()
    mode = min_by(value, struct(-col("count"), value))
    return histogram.groupBy(key).agg(mode.alias(value))


def nearest_label(
    query_df: DataFrame, reference_df: DataFrame, value: str, label: str
) -> DataFrame:
    """Map each distinct 32-bit ``value`` to the ``label`` of its nearest reference point.

    Ties go to the smallest label. The nearest neighbor is either in the value's own block or is
    the minimum or maximum of another block, so both candidate arrays are bounded in size.
    """
    block_id = shiftright(value, _BLOCK_BITS).alias("_block")
    reference_point = struct(value, label)
    blocks = (
        reference_df.groupBy(value)
        .agg(F.min(label).alias(label))
        .groupBy(block_id)
        .agg(collect_list(reference_point).alias("_near"))
    )
    block_bounds = array(array_min("_near"), array_max("_near"))
    all_block_bounds = blocks.agg(flatten(collect_list(block_bounds))).scalar()
    distances = transform(
        concat(coalesce("_near", array()), col("_far")),
        lambda candidate: struct(
            F.abs(candidate[value].cast("long") - col(value)),
            candidate[label].alias(label),
        ),
    )
    return (
        query_df.select(value)
        .dropna()
        .distinct()
        .select(value, block_id, all_block_bounds.alias("_far"))
        .join(blocks, "_block", "left")
        .select(value, array_min(distances)[label].alias(label))
    )


def impute_nearest_mode(df: DataFrame, label: str, value: str) -> DataFrame:
    """Fill each null ``label`` with the label whose mode of ``value`` is nearest the row's value.

    The label stays null if the row has no value or no label has a mode.
    """
    unlabeled_df = df.filter(col(label).isNull())
    imputed_labels = nearest_label(
        unlabeled_df, group_mode(df, label, value), value, label
    )
    return (
        skew_join(
            df, imputed_labels.withColumnRenamed(label, "_guess"), [value], "left"
        )
        .withColumn(label, coalesce(label, "_guess"))
        .drop("_guess")
    )
