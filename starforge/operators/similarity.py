"""Fuzzy matching of strings at edit distance 1, without an all-pairs comparison."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    when,
    xxhash64,
)


def find_one_edit_pairs(df: DataFrame, block_col: str, text_col: str) -> DataFrame:
    """Return all pairs of strings within a block that have a Levenshtein distance of 1.

    The output has ``block_col``, ``<text_col>_a`` and ``<text_col>_b``, with the lexicographically
    smaller string first. Each string is indexed by itself and by every single-character deletion
    variant. Two strings are one edit apart if and only if one is a variant of the other, or both
    yield the same variant at the same position. The number of strings per variant is bounded by
    positions times alphabet size, regardless of block size.
    """
    texts = (
        df.select(block_col, text_col)
        .dropna()
        .distinct()
        .withColumn("_id", xxhash64(text_col))
    )
    delete_pos = col("_gap")
    variant = when(delete_pos == 0, col(text_col)).otherwise(
        overlay(text_col, lit(""), delete_pos, 1)
    )
    # Hash the variants so that shuffle size grows only linearly with string length.
    variants = texts.withColumn(
        "_gap", explode(sequence(lit(0), length(text_col)))
    ).select(block_col, xxhash64(variant), "_gap", "_id")
    left, right = (
        variants.toDF(block_col, "_variant", f"_gap_{s}", f"_id_{s}") for s in "ab"
    )
    is_aligned = (col("_gap_a") == col("_gap_b")) | (least("_gap_a", "_gap_b") == 0)
    # Force a sort-merge join: the planner sizes an exploded side by its input and may broadcast it.
    pairs = left.join(right.hint("merge"), [block_col, "_variant"])
    pairs = pairs.filter(is_aligned & (col("_id_a") < col("_id_b")))
    pairs = pairs.select(block_col, "_id_a", "_id_b").distinct()
    pair_cols = [f"{text_col}_a", f"{text_col}_b"]
    for pair_col, id_col in zip(pair_cols, ("_id_a", "_id_b"), strict=True):
        pairs = pairs.join(texts.toDF(block_col, pair_col, id_col), [block_col, id_col])
    matches = pairs.filter(levenshtein(*pair_cols, threshold=1) == 1)
    return matches.select(block_col, least(*pair_cols), greatest(*pair_cols)).toDF(
        block_col, *pair_cols
    )
