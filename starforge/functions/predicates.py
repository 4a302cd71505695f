"""Filter predicates with explicit null handling."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit


def not_equal_or_null(column: Column, excluded_value: str | int) -> Column:
    """Return true if the column is null or differs from ``excluded_value``."""
    return ~column.eqNullSafe(excluded_value)


def differs_or_null(left: Column, right: Column) -> Column:
    """Return true if the values differ or if either or both are null."""
    return coalesce(left != right, lit(True))


def matches_fully(text: Column, pattern: str) -> Column:
    r"""Match the entire text, with ``\d`` accepting any Unicode digit. Null never matches."""
    return text.rlike(rf"(?U)\A(?:{pattern})\z")
