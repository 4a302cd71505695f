"""Column expressions for mapping values, clipping numbers and building indicator flags."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, lit, try_element_at, when


def map_values(column: Column, mapping: Mapping[str, str]) -> Column:
    """Replace exact matches using ``mapping``, leaving unmapped values unchanged."""
    return coalesce(_map_lookup(column, mapping), column)


def map_values_or_default(
    column: Column, mapping: Mapping[str, str], default: str
) -> Column:
    """Replace exact matches using ``mapping``; unmapped values and nulls become ``default``."""
    return coalesce(_map_lookup(column, mapping), lit(default))


def clip_lower(column: Column, lower_bound: int) -> Column:
    """Clip values to a minimum of ``lower_bound``. Unlike ``greatest``, this preserves nulls."""
    return when(column < lower_bound, lower_bound).otherwise(column)


def to_indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def _map_lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    return try_element_at(create_map(*map(lit, chain(*mapping.items()))), key)
