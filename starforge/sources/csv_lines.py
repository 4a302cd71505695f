"""Parse CSV stored as a table of lines: ``line_id``, ``file_name``, ``line_no``, ``csv_text``.

Fields are comma-separated and may be enclosed in double quotes, with inner quotes doubled.
All functions support both batch and streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    from_csv,
    inline,
    lit,
    regexp_count,
    regexp_replace,
    when,
)
from pyspark.sql.types import StructType

from starforge.functions.text import strip
from starforge.operators.tidy import apply_schema
from starforge.schemas import TEXT, make_schema

# Without charToEscapeQuoteEscaping, the parser drops a NUL character that follows a quote.
QUOTE_OPTIONS = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"'}

_QUOTED_FIELD_PATTERN = r'(?<![^,])(?:"[^"]*+")++'


def filter_data_lines(lines_df: DataFrame, file_name: str) -> DataFrame:
    """Return the lines of all files named ``file_name``, excluding headers and blank lines."""
    is_data_line = (col("file_name") == file_name) & (col("line_no") != 1)
    return lines_df.filter(is_data_line & (strip("csv_text") != "")).select(
        "line_id", "csv_text"
    )


def split_fields(lines_df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Add each line's ``field_count`` and one string column per name, mapped by position.

    Empty and missing fields are null. If a line has too many fields, all of them are null.
    """
    # The parser silently pads or truncates records, so count the unquoted commas instead.
    comma_count = regexp_count(
        regexp_replace("csv_text", _QUOTED_FIELD_PATTERN, ""), lit(",")
    )
    parseable_text = when(col("field_count") <= len(column_names), col("csv_text"))
    fields = from_csv(
        parseable_text,
        make_schema(**dict.fromkeys(column_names, TEXT)).toDDL(),
        QUOTE_OPTIONS,
    )
    # The generator blocks predicate pushdown, so each line is parsed only once.
    return lines_df.withColumn("field_count", comma_count + 1).select(
        "*", inline(array(fields))
    )


def read_records(lines_df: DataFrame, file_name: str, schema: StructType) -> DataFrame:
    """Parse the lines of a raw file into typed records, each with its ``line_id``.

    Lines with too many fields are dropped. Null markers and unparseable numbers become null.
    """
    fields_df = split_fields(filter_data_lines(lines_df, file_name), schema.names)
    valid_df = fields_df.filter(col("field_count") <= len(schema))
    return apply_schema(valid_df.select("line_id", *schema.names), schema)
