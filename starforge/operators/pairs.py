"""Generate item pairs within groups, for outputs that need the pairs themselves."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from starforge.operators.joins import skew_join

ITEMS_PER_TILE = 256


def generate_pairs_within_groups(
    members: DataFrame, group_cols: Sequence[str], item_col: str
) -> DataFrame:
    """Return each pair of items in a group as ``<item_col>_a`` and ``<item_col>_b``, with a < b.

    ``members`` must be distinct. Large groups are salted into bands of about ``ITEMS_PER_TILE``
    items. Each pair of bands has its own join key, which distributes the self-join across tasks.
    """
    num_bands = ceil(count("*") / ITEMS_PER_TILE).alias("_bands")
    large_groups = members.groupBy(*group_cols).agg(num_bands).filter(col("_bands") > 1)
    with_band_counts = skew_join(members, large_groups, group_cols, "left").fillna(
        {"_bands": 1}
    )
    salt = pmod(xxhash64(item_col), col("_bands"))
    other_salts = explode(sequence(lit(0), col("_bands") - 1))
    left_col = f"{item_col}_a"
    right_col = f"{item_col}_b"

    def build_salted_side(
        item_alias: str, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        return with_band_counts.select(
            *group_cols,
            col(item_col).alias(item_alias),
            salt.alias(salt_col),
            other_salts.alias(other_salt_col),
        )

    # Hint a sort-merge join: the planner ignores growth from explode and might broadcast this side.
    salted_right = build_salted_side(right_col, "_band_b", "_band_a").hint("merge")
    joined = build_salted_side(left_col, "_band_a", "_band_b").join(
        salted_right, [*group_cols, "_band_a", "_band_b"]
    )
    return joined.filter(col(left_col) < col(right_col)).select(
        *group_cols, left_col, right_col
    )
