"""Strict parsing of strings into dates and numbers.

Invalid input returns null and never raises, regardless of the session's ANSI, time zone and parser
settings. Regexes validate the input first, since a plain cast accepts ``2020-1`` or ``1d``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, substring, substring_index, when
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
)

_ISO_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
_DAY_FIRST_DATE = r"\A(\d\d?)/(\d\d?)/((?!0000)\d{4})\z"
_WHOLE_NUMBER = r"\A-?\d+(?:\.0+)?\z"
_DECIMAL_NUMBER = r"\A[-+]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][-+]?\d+)?\z"


def parse_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` as a date, discarding the time."""
    return when(text.rlike(_ISO_DATE), substring(text, 1, 10).try_cast("date"))


def parse_date_day_first(text: Column) -> Column:
    """Parse ``d/M/yyyy`` or any ``parse_date`` format. Day and month are never swapped."""
    parsed_date = regexp_replace(text, _DAY_FIRST_DATE, "$3-$2-$1").try_cast("date")
    return when(text.rlike(_DAY_FIRST_DATE), parsed_date).otherwise(parse_date(text))


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string column as ``data_type``.

    Integers may be written as ``24.0``, which is how spreadsheets export columns with missing values.
    """
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, DateType):
        return parse_date(text)
    if isinstance(data_type, IntegralType):
        return when(
            text.rlike(_WHOLE_NUMBER), substring_index(text, ".", 1).try_cast(data_type)
        )
    if isinstance(data_type, FractionalType):
        return when(text.rlike(_DECIMAL_NUMBER), text.try_cast(data_type))
    return text.try_cast(data_type)
