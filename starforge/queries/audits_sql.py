"""DuckDB SQL reference queries for ``audits``."""

from starforge.queries.cleaning_sql import CLEAN, LABELS, ATTENDANCE_SESSION_KEY
from starforge.queries.ingest_sql import CLASSROOM_RECORDS
from starforge.queries.sql_terms import (
    NULL_MARKERS_SQL,
    WHITESPACE_PATTERN,
    birth_day,
    day,
    null_if_marker_sql,
    null_safe_join_condition,
    strip_sql,
    union_all,
)
from starforge.queries.star_sql import (
    DIM_FACULTY,
    DIM_SEMESTERS,
    DIM_STUDENTS,
    ENGAGEMENT_FACT,
    FACT_BASE,
)
from starforge.schemas import DATE_COLUMNS, RAW_SCHEMAS, STAR_INPUTS, TEXT

COLUMN_PROFILE = union_all(
    *(
        f"""
        SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
               count(*) - count(v) AS null_count,
               count(*) FILTER (v IN ({NULL_MARKERS_SQL})) AS marker_count,
               count(*) FILTER (v <> {strip_sql("v")}) AS padded_count,
               count(DISTINCT v) AS distinct_count, max(length(v))::INTEGER AS max_length
        FROM (SELECT {field.name} AS v FROM {table})
        """
        for table in STAR_INPUTS
        for field in RAW_SCHEMAS[table]
        if field.dataType == TEXT
    )
)

DATE_AUDIT = union_all(*(f"""
        WITH dates AS (
            SELECT {null_if_marker_sql(column)} AS v, {(birth_day if column == "dob" else day)(column)} AS parsed
            FROM {table}
        )
        SELECT '{table}' AS table_name, '{column}' AS column_name,
               count(*) - count(v) AS missing_count, count(parsed) AS parsed_count,
               count(v) - count(parsed) AS failed_count,
               min(parsed) AS first_date, max(parsed) AS last_date,
               (SELECT v FROM dates WHERE v IS NOT NULL AND parsed IS NULL
                GROUP BY v ORDER BY count(*) DESC, v LIMIT 1) AS commonest_failure
        FROM dates
        """ for table in STAR_INPUTS for column in DATE_COLUMNS.get(table, ())))

LABEL_PROFILE = union_all(
    *(
        f"""
        SELECT '{column}' AS column_name, {null_if_marker_sql(column)} AS raw_label,
               {LABELS[column]} AS clean_label, count(*) AS row_count
        FROM {table} GROUP BY ALL
        """
        for table in STAR_INPUTS
        for column in RAW_SCHEMAS[table].names
        if column in LABELS
    )
)

DROPPED_ATTENDANCE = f"""
WITH marks AS (SELECT *, {LABELS["attendance_status"]} AS status FROM attendance_records)
SELECT * EXCLUDE (status), 'no_status' AS reason, NULL::BIGINT AS kept_row_id
FROM marks WHERE status IS NULL
UNION ALL
SELECT * EXCLUDE (status),
       CASE WHEN status = first_value(status) OVER session THEN 'repeat' ELSE 'conflict' END,
       first_value(row_id) OVER session
FROM marks WHERE status IS NOT NULL
WINDOW session AS (PARTITION BY {ATTENDANCE_SESSION_KEY} ORDER BY row_id)
QUALIFY row_number() OVER session > 1
"""

_PARENT_TABLES = {
    "student_id": "students",
    "course_id": "courses",
    "faculty_id": "faculties",
}

ORPHAN_KEYS = union_all(
    *(
        f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS missing_id,
               count(*) AS row_count
        FROM {CLEAN[table]} ANTI JOIN {CLEAN[parent_table]} USING ({column})
        WHERE {column} IS NOT NULL GROUP BY ALL
        """
        for table in STAR_INPUTS
        for column, parent_table in _PARENT_TABLES.items()
        if table != parent_table and column in RAW_SCHEMAS[table].names
    )
)

KEY_CONFLICTS = union_all(
    *(
        f"""
        SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS row_count,
               count(DISTINCT d) AS variant_count
        FROM ({dimension_sql}) d WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1
        """
        for table, key, dimension_sql in (
            ("dim_students", "student_id", DIM_STUDENTS),
            ("dim_faculty", "faculty_id", DIM_FACULTY),
            ("dim_semesters", "semester_id", DIM_SEMESTERS),
        )
    )
)

# DuckDB's edit distance counts bytes, so check for a single-character edit at each position.
DUPLICATE_STUDENTS = f"""
WITH people AS (
    SELECT student_id, dob, regexp_replace(lower(full_name), '{WHITESPACE_PATTERN}+', ' ', 'g') AS n
    FROM {CLEAN["students"]}
)
SELECT least(a.student_id, b.student_id) AS student_id_a,
       greatest(a.student_id, b.student_id) AS student_id_b,
       min((a.n <> b.n)::INTEGER) AS name_distance
FROM people a JOIN people b ON a.dob = b.dob AND a.student_id <> b.student_id
WHERE list_bool_or([
    a.n[:i - 1] = b.n[:i - 1] AND a.n[i + 1:] IN (b.n[i:], b.n[i + 1:])
    FOR i IN range(1, length(a.n) + 1)
])
GROUP BY ALL
"""

FACT_FANOUT = f"""
WITH pairs AS (
    SELECT course_id, semester_id, student_id, faculty_id, count(*) AS copies
    FROM ({ENGAGEMENT_FACT}) GROUP BY ALL
),
base AS (SELECT course_id, semester_id, count(*) AS base_rows FROM ({FACT_BASE}) GROUP BY ALL)
SELECT p.course_id, p.semester_id, count(*) AS grain_rows, base_rows,
       sum(copies)::BIGINT AS fact_rows, max(copies) AS max_copies
FROM pairs p JOIN base b ON {null_safe_join_condition("p", "b", "course_id", "semester_id")}
GROUP BY ALL
"""

UNMATCHED_ENROLLMENTS = f"""
FROM (
    SELECT *,
           NOT EXISTS (FROM {CLEAN["students"]} s WHERE {null_safe_join_condition("e", "s", "student_id")})
           AS lacks_student,
           NOT EXISTS (
               FROM {CLEAN["faculty_course_assignments"]} a
               WHERE {null_safe_join_condition("e", "a", "course_id", "semester_id")}
           ) AS lacks_teacher
    FROM {CLEAN["student_course_enrollments"]} e
)
WHERE lacks_student OR lacks_teacher
"""

ACTIVITY_WITHOUT_ENROLLMENT = f"""
SELECT student_id, course_id, count(mark) AS mark_count, count(exam_type) AS exam_count,
       count(rating) AS response_count
FROM (
    SELECT *, 1 AS mark FROM {CLEAN["attendance_records"]}
    UNION ALL BY NAME FROM {CLEAN["exam_results"]}
    UNION ALL BY NAME FROM {CLEAN["feedback_responses"]}
)
ANTI JOIN {CLEAN["student_course_enrollments"]} USING (student_id, course_id)
WHERE student_id IS NOT NULL AND course_id IS NOT NULL
GROUP BY student_id, course_id
"""

EXAM_ANOMALIES = union_all(
    *(
        f"""
        SELECT student_id, course_id, exam_type, exam_date, min(score) AS lowest_score,
               max(score) AS highest_score, '{finding}' AS finding
        FROM {CLEAN["exam_results"]} WHERE score IS NOT NULL
        GROUP BY student_id, course_id, exam_type, exam_date
        HAVING {condition}
        """
        for finding, condition in {
            "above_maximum": "count(*) FILTER (max_score > 0 AND score > max_score) > 0",
            "no_maximum": "min(coalesce(max_score, 0)) <= 0",
            "conflicting_scores": (
                "count(DISTINCT student_id || course_id || exam_date || score) > 1"
            ),
        }.items()
    )
)

ROOM_TYPE_IMPUTATION = f"""
WITH rooms AS (FROM ({CLASSROOM_RECORDS}) WHERE capacity <> 0 AND resource_type IS NOT NULL),
modes AS (
    SELECT resource_type AS label, capacity AS usual FROM rooms GROUP BY resource_type, capacity
    QUALIFY row_number() OVER (PARTITION BY resource_type ORDER BY count(*) DESC, capacity) = 1
),
tried AS (
    SELECT resource_type,
           (SELECT label FROM modes ORDER BY abs(usual::BIGINT - capacity), label LIMIT 1) AS guess
    FROM rooms
)
SELECT {strip_sql("resource_type")} AS stated_type, {strip_sql("guess")} AS guessed_type,
       count(*) AS room_count
FROM tried GROUP BY ALL
"""

# Ground truth for validating the approximate hot key results.
EXACT_KEY_COUNTS = union_all(
    *(
        f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, key_value, count(*) AS key_rows,
               (SELECT count(*) FROM {table}) AS table_rows
        FROM (SELECT {null_if_marker_sql(strip_sql(column))} AS key_value FROM {table}) GROUP BY key_value
        """
        for table in (
            "attendance_records",
            "student_course_enrollments",
            "exam_results",
        )
        for column in ("student_id", "course_id")
    )
)
