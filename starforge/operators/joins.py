"""Joins for null keys, skewed keys and date ranges. None of them forces a broadcast."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    date_add,
    explode,
    greatest,
    least,
    lit,
    month,
    pmod,
    sequence,
    xxhash64,
    year,
)

# Each tile (salted join key) of a many-to-many join outputs about TILE_SIDE**2 rows.
TILE_SIDE = 128
# Up to this many matches per row, a join's input size is a reasonable estimate of its cost.
MODEST_FANOUT = 32


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    suffixes: tuple[str, str] = ("_left", "_right"),
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join in which null keys match each other.

    Join keys appear once in the output. Other columns present on both sides get the ``suffixes``.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"Unsupported join type: {how}")
    right_keys = {key: f"_right_{key}" for key in keys}
    overlapping_cols = set(left.columns) & set(right.columns) - set(keys)
    if overlapping_cols and how in ("inner", "left"):
        left = left.withColumnsRenamed(
            {name: name + suffixes[0] for name in overlapping_cols}
        )
        right = right.withColumnsRenamed(
            {name: name + suffixes[1] for name in overlapping_cols}
        )
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a standard equi-join, planned so that adaptive query execution can split hot keys.

    Spark splits a skewed join only if both sides come directly from a shuffle. A side that was
    just grouped by the join key is not reshuffled, which sends all rows of a hot key to one task.
    The null-safe comparison hashes on different expressions, forcing a shuffle on both sides.
    In a left, semi or anti join only the left side can be split, so aggregate the right first.
    """
    return join_null_safe(left, right.dropna(subset=list(keys)), keys, how)


def join_in_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    left_keys: DataFrame | None = None,
) -> DataFrame:
    """Perform a salted inner or left ``join_null_safe`` for many-to-many keys.

    Adaptive query execution detects skew by input size, so it misses keys with few input rows but
    a large output. This function counts both sides per key and salts high-output keys into bands.
    Each pair of left and right bands forms a tile with its own join key.

    ``right`` is counted eagerly so that salting can be skipped for a low fan-out. If ``left`` is
    expensive to compute, pass a cheaper table with a similar key distribution as ``left_keys``.
    Neither optimization changes the result.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"Unsupported join type: {how}")
    if right.groupBy(*keys).count().filter(col("count") > MODEST_FANOUT).isEmpty():
        return join_null_safe(left, right, keys, how)
    band_counts = _compute_band_counts(
        left if left_keys is None else left_keys, right, keys
    )

    def add_salt(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        salt = pmod(xxhash64(*df.columns), coalesce(f"{salt_col}s", lit(1)))
        other_salts = explode(
            sequence(lit(0), coalesce(f"{other_salt_col}s", lit(1)) - 1)
        )
        with_band_counts = join_null_safe(df, band_counts, keys, "left")
        return with_band_counts.select(
            "*", salt.alias(salt_col), other_salts.alias(other_salt_col)
        )

    salted_left = add_salt(left, "_left_band", "_right_band")
    salted_right = add_salt(right, "_right_band", "_left_band").drop(
        "_left_bands", "_right_bands"
    )
    salt_cols = ["_left_band", "_right_band"]
    joined = join_null_safe(
        salted_left,
        salted_right.withColumn("_met", lit(True)),
        [*keys, *salt_cols],
        how,
    )
    # A salted key always has matches, so drop the spurious unmatched rows caused by empty bands.
    filtered = joined.filter(col("_met") | col("_left_bands").isNull())
    return filtered.drop(*salt_cols, "_left_bands", "_right_bands", "_met")


def join_periods(
    events: DataFrame, date_col: str, periods: DataFrame, key: str, start: str, end: str
) -> DataFrame:
    """Range join each event to the periods containing its ``date_col``, once per period ``key``.

    Both bounds are inclusive, and a period with a null bound matches nothing. Periods are binned
    by calendar month, which turns the range condition into an equi-join.
    """
    preceding_window = (
        Window.partitionBy(key)
        .orderBy(start, end)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Trim overlapping periods of the same key so each starts after the previous ones end.
    disjoint_periods = (
        periods.select(key, start, end)
        .dropna()
        .distinct()
        .select(
            key,
            greatest(start, date_add(F.max(end).over(preceding_window), 1)).alias(
                "_from"
            ),
            col(end).alias("_to"),
        )
        .filter(col("_from") <= col("_to"))
    )
    months = sequence(_month_number("_from"), _month_number("_to"))
    return (
        events.withColumn("_month", _month_number(date_col))
        .join(disjoint_periods.withColumn("_month", explode(months)), "_month")
        .filter(col(date_col).between(col("_from"), col("_to")))
        .drop("_month", "_from", "_to")
    )


def _compute_band_counts(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys whose join output exceeds one tile, with the band count for each side."""

    def num_bands(count_col: str, other_count_col: str) -> Column:
        return ceil(
            col(count_col) * least(other_count_col, lit(TILE_SIDE)) / TILE_SIDE**2
        )

    is_left = col("_is_left")
    return (
        left.select(*keys, lit(True).alias("_is_left"))
        .union(right.select(*keys, lit(False)))
        .groupBy(*keys)
        .agg(count_if(is_left).alias("_lefts"), count_if(~is_left).alias("_rights"))
        .filter(col("_lefts").cast("double") * col("_rights") > TILE_SIDE**2)
        .select(
            *keys,
            num_bands("_lefts", "_rights").alias("_left_bands"),
            num_bands("_rights", "_lefts").alias("_right_bands"),
        )
    )


def _month_number(date_col: str) -> Column:
    return year(date_col) * 12 + month(date_col)
