"""DuckDB SQL expression builders shared by the ``*_sql`` modules."""

from starforge.functions.nulls import NULL_MARKERS

WHITESPACE_PATTERN = r"[\x09-\x0d\x1c-\x1f\x85\p{Z}]"
NULL_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
IS_ATTENDED = "attendance_status IN ('PRESENT', 'LATE')"


def strip_sql(text: str) -> str:
    """Return SQL that strips leading and trailing whitespace."""
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def null_if_marker_sql(text: str) -> str:
    """Return SQL that converts null markers to null."""
    return f"CASE WHEN {text} NOT IN ({NULL_MARKERS_SQL}) THEN {text} END"


def clean_columns_sql(*columns: str) -> str:
    """Return a select list that converts null markers to null, then strips whitespace."""
    return ", ".join(
        f"{strip_sql(null_if_marker_sql(column))} AS {column}" for column in columns
    )


def fill_and_strip_sql(column: str, default: str) -> str:
    """Return SQL that replaces nulls and null markers with ``default``, then strips whitespace."""
    return strip_sql(f"coalesce({null_if_marker_sql(column)}, '{default}')")


def day(text: str) -> str:
    """Return SQL that parses an ISO date or timestamp string to a date, or null if invalid."""
    pattern = r"\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} NOT LIKE '0000%'
        THEN try_cast({text}[:10] AS DATE) END"""


def birth_day(text: str) -> str:
    """Return SQL that parses an ISO or day-first string to a date, or null if invalid."""
    pattern = r"\d\d?/\d\d?/\d{4}"
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} NOT LIKE '%/0000'
        THEN try_strptime({text}, '%d/%m/%Y')::DATE ELSE {day(text)} END"""


def replace_null_markers_sql(query: str, *text_columns: str) -> str:
    """Wrap a clean table query to convert null markers again, matching what later stages read."""
    replacements = ", ".join(
        f"{null_if_marker_sql(column)} AS {column}" for column in text_columns
    )
    return f"(SELECT * REPLACE ({replacements}) FROM ({query}))"


def null_safe_join_condition(left_alias: str, right_alias: str, *keys: str) -> str:
    """Return a join condition that treats null keys as equal."""
    return " AND ".join(
        f"{left_alias}.{key} IS NOT DISTINCT FROM {right_alias}.{key}" for key in keys
    )


def split_lines_sql(file_name: str) -> str:
    """Return a subquery that splits a CSV file's data lines into unquoted ``fields``."""
    field_pattern = ',("(?:[^"]|"")*"|[^,]*)'
    return f"""(
        SELECT line_id, [
            CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(',' || csv_text, '{field_pattern}', 1)
        ] AS fields
        FROM extract_lines
        WHERE file_name = '{file_name}' AND line_no <> 1 AND {strip_sql("csv_text")} <> ''
    )"""


def csv_records_sql(table: str, *columns: str) -> str:
    """Return a subquery that parses a raw CSV table's records into string columns."""
    select_list = ", ".join(
        f"{null_if_marker_sql(f'fields[{position}]')} AS {column}"
        for position, column in enumerate(columns, 1)
    )
    lines_sql = split_lines_sql(f"{table}_raw.csv")
    return f"(SELECT line_id, {select_list} FROM {lines_sql} WHERE len(fields) <= {len(columns)})"


def union_all(*queries: str) -> str:
    """Combine the queries with ``UNION ALL``."""
    return " UNION ALL ".join(f"({query})" for query in queries)
