"""Detection and replacement of nulls and spreadsheet null markers."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

# Values treated as null in raw and clean tables. Matching is exact, including case and whitespace.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def is_null_marker(text: Column, markers: tuple[str, ...] = NULL_MARKERS) -> Column:
    """Return whether the text is a null marker, or null for null input."""
    return text.isin(_literals(markers))


def is_missing(text: Column) -> Column:
    """Return whether the text is null or a null marker."""
    return coalesce(is_null_marker(text), lit(True))


def null_if_marker(text: Column, markers: tuple[str, ...] = NULL_MARKERS) -> Column:
    """Replace null markers with null."""
    return when(~is_null_marker(text, markers), text)


def fill_null(column: Column | str, default: str | float) -> Column:
    """Replace nulls with ``default``."""
    return coalesce(column, lit(default))


@cache
def _literals(values: tuple[str, ...]) -> list[Column]:
    # Cached because each literal takes several JVM calls and nearly all columns use the same ones.
    return [lit(value) for value in values]
