"""Cleaning transformations applied to multiple columns at once."""

from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct
from pyspark.sql.types import StructType

from starforge.functions.nulls import null_if_marker
from starforge.functions.parsing import parse_as
from starforge.functions.text import strip

ColumnRule = Callable[[Column], Column]


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [name for name, dtype in df.dtypes if dtype == "string"]


def replace_null_markers(df: DataFrame) -> DataFrame:
    """Replace null markers with null in every string column."""
    return apply_column_rules(
        df, **dict.fromkeys(get_string_columns(df), null_if_marker)
    )


def apply_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to their schema types. Null markers and unparseable values become null."""
    fields = [schema[name] for name in get_string_columns(df) if name in schema.names]
    typed_cols = {
        field.name: parse_as(col(field.name), field.dataType) for field in fields
    }
    return replace_null_markers(df.withColumns(typed_cols))


def apply_column_rules(df: DataFrame, /, **rules: ColumnRule) -> DataFrame:
    """Apply a rule to each named column, e.g. ``apply_column_rules(df, name=strip)``."""
    return df.withColumns(
        {name: _apply_rule(rule, name) for name, rule in rules.items()}
    )


def strip_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Strip the given columns. Blank values become empty strings, and nulls are preserved."""
    return apply_column_rules(df, **dict.fromkeys(columns, strip))


def add_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Return the same rows while blocking predicate pushdown into the upstream plan.

    Spark pushes a filter down by inlining the expressions behind its columns. With expensive
    expressions and low-selectivity filters, this duplicates work and prevents the branches of a job
    from reusing a shuffle. Filters are not pushed below a generator's output. That also blocks
    column pruning, so pass ``columns`` to limit the barrier to the columns used in filters.
    """
    if not columns:
        return df.select(inline(array(struct("*"))))
    return df.select(inline(array(struct(*columns))), *df.drop(*columns).columns)


@lru_cache(maxsize=1024)
def _apply_rule(rule: ColumnRule, name: str) -> Column:
    # Cached because building an expression takes many JVM calls, and tables share most rules.
    return rule(quoted_col(name))
