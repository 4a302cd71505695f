"""DuckDB SQL reference queries for ``ingest``. CSV jobs only, as SQL cannot read workbooks."""

from starforge.queries.sql_terms import csv_records_sql, replace_null_markers_sql

CLASSROOM_RECORDS = rf"""
SELECT * REPLACE (
    CASE WHEN regexp_full_match(capacity, '-?\d+(\.0+)?') THEN try_cast(capacity AS INTEGER) END
    AS capacity
)
FROM {csv_records_sql("classrooms", "room_id", "building_name", "capacity", "resource_type")}
"""

_FEEDBACK_TEXT_COLUMNS = (
    "student_id",
    "course_id",
    "faculty_id",
    "semester_id",
    "comment_text",
)

FEEDBACK_CSV_ROUND_TRIP = f"SELECT * FROM {replace_null_markers_sql('FROM feedback_responses', *_FEEDBACK_TEXT_COLUMNS)}"
