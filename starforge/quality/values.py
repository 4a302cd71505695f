"""Profile raw column values and audit how cleaning transforms them.

Each audit first aggregates its columns to value counts, so each distinct value is evaluated once.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, struct, when

from starforge.functions.nulls import is_null_marker, is_missing
from starforge.functions.parsing import parse_date, parse_date_day_first
from starforge.functions.text import strip
from starforge.operators.tidy import replace_null_markers, get_string_columns
from starforge.plans import labels
from starforge.schemas import DATE_COLUMNS
from starforge.session import small_frame
from starforge.sources.tables import Tables

ColumnsByTable = Mapping[str, Sequence[str]]

_RECODED_LABELS = {
    "attendance_records": ("attendance_status", labels.attendance_status),
    "exam_results": ("exam_type", labels.exam_type),
    "faculty_course_assignments": ("teaching_role", labels.teaching_role),
    "students": ("gender", labels.gender),
}


def unpivot_columns(tables: Tables, columns: ColumnsByTable) -> DataFrame:
    """Unpivot the given string columns into ``table_name``, ``column_name`` and ``value``."""
    unpivoted_dfs = (
        tables[table].unpivot(
            lit(table).alias("table_name"), list(names), "column_name", "value"
        )
        for table, names in columns.items()
    )
    return reduce(DataFrame.union, unpivoted_dfs)


def value_counts(tables: Tables, columns: ColumnsByTable) -> DataFrame:
    """Return the ``row_count`` per distinct value of the given string columns, including null."""
    values_df = unpivot_columns(tables, columns)
    return values_df.groupBy(*values_df.columns).agg(count("*").alias("row_count"))


def profile_columns(raw: Tables) -> DataFrame:
    """Profile each string column for nulls, null markers, padding, cardinality and max length."""
    value = col("value")
    return _aggregate_per_column(
        raw,
        {table: get_string_columns(raw[table]) for table in raw},
        F.sum("row_count").alias("row_count"),
        _count_rows_where(value.isNull()).alias("null_count"),
        _count_rows_where(is_null_marker(value)).alias("marker_count"),
        _count_rows_where(strip(value) != value).alias("padded_count"),
        count(value).alias("distinct_count"),
        F.max(length(value)).alias("max_length"),
    )


def audit_dates(raw: Tables) -> DataFrame:
    """Count the missing, parsed and unparseable values in each date column.

    Also report the range of parsed dates and the most common unparseable value.
    """
    value = col("value")
    is_birth_date = col("column_name") == "dob"
    parsed_date = when(is_birth_date, parse_date_day_first(value)).otherwise(
        parse_date(value)
    )
    parse_failed = ~is_missing(value) & parsed_date.isNull()
    most_common_failure = F.min(when(parse_failed, struct(-col("row_count"), value)))[
        "value"
    ]
    return _aggregate_per_column(
        raw,
        {table: DATE_COLUMNS[table] for table in raw if table in DATE_COLUMNS},
        _count_rows_where(is_missing(value)).alias("missing_count"),
        _count_rows_where(parsed_date.isNotNull()).alias("parsed_count"),
        _count_rows_where(parse_failed).alias("failed_count"),
        F.min(parsed_date).alias("first_date"),
        F.max(parsed_date).alias("last_date"),
        most_common_failure.alias("commonest_failure"),
    )


def profile_labels(raw: Tables) -> DataFrame:
    """Return each raw label in the recoded columns with its standardised label and row count."""
    counts_df = value_counts(
        {table: replace_null_markers(raw[table]) for table in _RECODED_LABELS},
        {table: [column] for table, (column, _) in _RECODED_LABELS.items()},
    )
    recode_exprs = [
        when(col("column_name") == column, recode(col("value")))
        for column, recode in _RECODED_LABELS.values()
    ]
    return counts_df.select(
        "column_name",
        col("value").alias("raw_label"),
        coalesce(*recode_exprs).alias("clean_label"),
        "row_count",
    )


def _aggregate_per_column(
    tables: Tables, columns: ColumnsByTable, *aggregates: Column
) -> DataFrame:
    counts_df = value_counts(tables, columns)
    # Add a zero-count row per column so that empty tables still appear in the report.
    placeholders = [
        (table, name, None, 0) for table, names in columns.items() for name in names
    ]
    padded_df = counts_df.union(
        small_frame(counts_df.sparkSession, placeholders, counts_df.schema.toNullable())
    )
    return padded_df.groupBy("table_name", "column_name").agg(*aggregates)


def _count_rows_where(condition: Column) -> Column:
    return F.sum(when(condition, col("row_count")).otherwise(0))
