"""DuckDB SQL equivalents of the queries in ``streams`` that have no batch counterpart."""

from starforge.queries.loading_sql import VALIDATED_SCHEDULE_LINES
from starforge.queries.sql_terms import day, null_if_marker_sql, strip_sql

LOADED_SCHEDULE_LINES = f"""
SELECT * EXCLUDE (outcome) FROM ({VALIDATED_SCHEDULE_LINES}) WHERE outcome = 'loaded'
"""

WEEKLY_ATTENDANCE = f"""
SELECT course AS course_id, date_trunc('week', held)::DATE AS week_start, count(*) AS mark_count,
       count(*) FILTER (upper({strip_sql("attendance_status")}) IN ('P', 'PRESENT', 'LATE'))
       AS attended_marks,
       count(*) FILTER ({null_if_marker_sql("attendance_status")} IS NULL) AS unmarked_count
FROM (
    SELECT {null_if_marker_sql(strip_sql("course_id"))} AS course, {day("session_date")} AS held,
           attendance_status
    FROM attendance_records
)
WHERE course IS NOT NULL AND held IS NOT NULL
GROUP BY ALL
"""
