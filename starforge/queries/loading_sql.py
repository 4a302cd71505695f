"""DuckDB SQL reference queries for ``loading``."""

from starforge.queries.cleaning_sql import CLEAN, STANDARDIZED_STUDENTS
from starforge.queries.sql_terms import (
    day,
    replace_null_markers_sql,
    split_lines_sql,
    union_all,
)
from starforge.queries.star_sql import DATE_KEYS, ENGAGEMENT_FACT, WITH_STAR
from starforge.schemas import STAR_SCHEMAS

LOAD_RECONCILIATION = WITH_STAR + union_all(*(f"""
        SELECT '{table}' AS table_name, {load_order} AS load_order, count(*) AS loaded_rows,
               {" + ".join(f"count(*) - count({name})" for name in schema.names)} AS null_cells,
               0::BIGINT AS rejected_rows
        FROM {table}
        """ for load_order, (table, schema) in enumerate(STAR_SCHEMAS.items(), 1)))

TOTAL_AND_DISTINCT_ROWS = WITH_STAR + union_all(*(f"""
        SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS row_count,
               count(*) AS distinct_rows
        FROM (
            SELECT DISTINCT {", ".join(name for name in schema.names if name != "fact_id")}
            FROM {table}
        )
        """ for table, schema in STAR_SCHEMAS.items()))

EXPORTED_FACT = f"""
SELECT *, CASE WHEN attendance_rate IS NULL THEN 'Data Unrecorded' END AS attendance_note,
       CASE WHEN feedback_deviation IS NULL THEN 'Data Unrecorded' END AS feedback_note
FROM ({ENGAGEMENT_FACT})
"""

VALIDATED_SCHEDULE_LINES = f"""
WITH texts AS (
    SELECT line_id, [CASE WHEN f NOT IN ('', 'NULL', 'null') THEN f END FOR f IN fields] AS v
    FROM {split_lines_sql("exam_schedule_raw.csv")}
),
judged AS (
    SELECT line_id,
           CASE WHEN len(v) <> 6 THEN 'field_count'
                WHEN v[5] IS NOT NULL AND {day("v[5]")} IS NULL THEN 'bad_value'
                ELSE 'loaded' END AS outcome,
           CASE WHEN outcome = 'loaded' THEN v END AS kept
    FROM texts
)
SELECT line_id, outcome, kept[1] AS exam_id, kept[2] AS course_id, kept[3] AS faculty_id,
       kept[4] AS room_id, {day("kept[5]")} AS scheduled_date, kept[6] AS exam_type
FROM judged
"""

LATEST_STUDENTS = f"""
SELECT student_id, full_name, gender, dob, nationality, row_id
FROM {replace_null_markers_sql(STANDARDIZED_STUDENTS, "student_id", "full_name", "nationality")}
WHERE student_id IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY student_id)
"""

STUDENT_HISTORY = f"""
WITH entries AS (
    SELECT *, row(full_name, gender, dob, nationality, admission_date, department_id) AS entry
    FROM {replace_null_markers_sql(STANDARDIZED_STUDENTS, "student_id", "full_name", "nationality", "department_id")}
    WHERE student_id IS NOT NULL
    QUALIFY entry IS DISTINCT FROM lag(entry) OVER (PARTITION BY student_id ORDER BY row_id)
)
SELECT student_id, (row_number() OVER in_turn)::INT AS version_no,
       full_name, gender, dob, nationality, admission_date, department_id,
       row_id AS valid_from_row, lead(row_id) OVER in_turn AS valid_to_row,
       valid_to_row IS NULL AS is_current
FROM entries
WINDOW in_turn AS (PARTITION BY student_id ORDER BY row_id)
"""

EXTENDED_DATES = f"""
WITH stored AS ({DATE_KEYS}),
added AS (
    SELECT dropout_date FROM {CLEAN["student_dropout_log"]} WHERE dropout_date IS NOT NULL
    EXCEPT SELECT admission_date FROM stored
)
SELECT date_id, admission_date AS calendar_date, false AS is_new FROM stored
UNION ALL
SELECT (SELECT count(*) FROM stored) + row_number() OVER (ORDER BY dropout_date), dropout_date, true
FROM added
"""
