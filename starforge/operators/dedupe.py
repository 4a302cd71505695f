"""Deterministic deduplication by an order column that must be non-null and unique within a key.

``dropDuplicates`` keeps an arbitrary row. These functions use aggregations, so partial
aggregation reduces each task to one row per key before the shuffle, even for skewed keys.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by

from starforge.operators.tidy import quoted_col


def keep_first(frame: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Keep the row with the lowest ``order`` for each key. Null keys are treated as equal."""
    return _deduplicate(frame, keys, order, min_by)


def keep_last(frame: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Keep the row with the highest ``order`` for each key. Null keys are treated as equal."""
    return _deduplicate(frame, keys, order, max_by)


def _deduplicate(
    frame: DataFrame,
    keys: Sequence[str],
    order: str,
    agg_func: Callable[[Column, str], Column],
) -> DataFrame:
    # Aggregate per column so unused columns can be pruned and fixed-width ones need no sort.
    columns = {name: quoted_col(name) for name in frame.columns}
    agg_exprs = [
        agg_func(column, order).alias(name)
        for name, column in columns.items()
        if name not in keys
    ]
    return frame.groupBy(*keys).agg(*agg_exprs).select(*columns.values())
