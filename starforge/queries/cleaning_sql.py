"""DuckDB SQL reference queries for ``cleaning``."""

from starforge.queries.ingest_sql import CLASSROOM_RECORDS
from starforge.queries.sql_terms import (
    birth_day,
    day,
    fill_and_strip_sql,
    null_if_marker_sql,
    csv_records_sql,
    replace_null_markers_sql,
    strip_sql,
    clean_columns_sql,
    union_all,
)
from starforge.schemas import CLEAN_SCHEMAS, RAW_SCHEMAS, AUXILIARY_TABLES, TEXT

RAW = {
    table: csv_records_sql(table, *schema.names) if table in AUXILIARY_TABLES else table
    for table, schema in RAW_SCHEMAS.items()
}

_STATUS = f"upper({strip_sql(null_if_marker_sql('attendance_status'))})"
_ROLE = f"coalesce(nullif({strip_sql(null_if_marker_sql('teaching_role'))}, 'nan'), 'Unknown')"

LABELS = {
    "attendance_status": f"""
        CASE {_STATUS} WHEN 'P' THEN 'PRESENT' WHEN 'A' THEN 'ABSENT' ELSE {_STATUS} END""",
    "exam_type": f"""
        CASE lower({strip_sql("exam_type")})
            WHEN 'mid' THEN 'Midterm' WHEN 'midterm' THEN 'Midterm' WHEN 'final' THEN 'Final'
            WHEN 'quiz' THEN 'Quiz' WHEN 'assessment' THEN 'Assessment' ELSE 'Unknown' END""",
    "teaching_role": f"""
        CASE WHEN {_ROLE} IN ('instructor', 'INSTRUCTOR') THEN 'Instructor'
             WHEN {_ROLE} IN ('ta', 'TA', 'teaching assistant') THEN 'Teaching Assistant'
             ELSE {_ROLE} END""",
    "gender": f"""
        CASE WHEN {strip_sql("gender")} IN ('F', 'Female') THEN 'Female'
             WHEN {strip_sql("gender")} IN ('M', 'Male') THEN 'Male'
             WHEN {strip_sql("gender")} IN ('O', 'Other') THEN 'Other' ELSE 'Unknown' END""",
}

ATTENDANCE_SESSION_KEY = f"{null_if_marker_sql('student_id')}, {null_if_marker_sql('course_id')}, {day('session_date')}"

CLEAN_ATTENDANCE = f"""
SELECT {clean_columns_sql("student_id", "course_id")}, {day("session_date")} AS session_date,
       {LABELS["attendance_status"]} AS attendance_status
FROM attendance_records
WHERE row_id IN (
    SELECT min(row_id) FROM attendance_records
    WHERE {null_if_marker_sql("attendance_status")} IS NOT NULL GROUP BY {ATTENDANCE_SESSION_KEY}
)
"""

CLEAN_CLASSROOMS = f"""
WITH rooms AS (FROM ({CLASSROOM_RECORDS}) WHERE capacity IS DISTINCT FROM 0),
modes AS (
    SELECT resource_type AS label, capacity AS usual FROM rooms
    WHERE resource_type IS NOT NULL AND capacity IS NOT NULL
    GROUP BY resource_type, capacity
    QUALIFY row_number() OVER (PARTITION BY resource_type ORDER BY count(*) DESC, capacity) = 1
),
typed AS (
    SELECT *, coalesce(resource_type, (
        SELECT label FROM modes WHERE capacity IS NOT NULL
        ORDER BY abs(usual::BIGINT - capacity), label LIMIT 1
    )) AS room_type
    FROM rooms
)
SELECT DISTINCT {clean_columns_sql("room_id", "building_name")}, capacity,
       {strip_sql("room_type")} AS resource_type
FROM typed
"""

CLEAN_COURSE_PREREQUISITES = f"""
FROM (
    SELECT {clean_columns_sql("course_id", "prerequisite_course_id")}
    FROM (SELECT DISTINCT course_id, prerequisite_course_id FROM {RAW["course_prerequisites"]})
)
WHERE (course_id = prerequisite_course_id) IS NOT TRUE
"""

CLEAN_COURSES = f"""
SELECT {null_if_marker_sql("course_id")} AS course_id, {fill_and_strip_sql("title", "Unknown Title")} AS title,
       CASE WHEN credits = -1 THEN (SELECT median(credits::DOUBLE) FROM courses WHERE credits <> -1)
            ELSE credits END AS credits,
       {fill_and_strip_sql("course_type", "Unknown Type")} AS course_type,
       {null_if_marker_sql("department_id")} AS department_id
FROM courses
WHERE row_id IN (SELECT min(row_id) FROM courses GROUP BY {null_if_marker_sql("course_id")})
"""

CLEAN_DEPARTMENTS = f"""
SELECT DISTINCT {clean_columns_sql("department_id")}, {fill_and_strip_sql("department_name", "Unknown")} AS department_name,
       {clean_columns_sql("department_location")}
FROM {RAW["departments"]}
"""

CLEAN_EXAM_RESULTS = f"""
SELECT DISTINCT {clean_columns_sql("student_id", "course_id")}, {LABELS["exam_type"]} AS exam_type,
       CASE WHEN score < 0 THEN 0 ELSE score END AS score, max_score,
       {day("exam_date")} AS exam_date
FROM exam_results
"""

# Special-case letters whose title-case form is not a single upper-case letter.
# There are none above U+FFFF.
_TITLE_CASE_BRANCHES = " ".join(
    f"WHEN '{letter}' THEN '{letter.title()}'"
    for letter in map(chr, range(0x10000))
    if letter.title() != letter.upper()[0]
)

CLEAN_EXAM_SCHEDULE = rf"""
SELECT DISTINCT * REPLACE (
    coalesce(array_to_string([
        CASE WHEN i > 1 AND regexp_matches(exam_type[i - 1], '[\p{{Lu}}\p{{Ll}}\p{{Lt}}]')
             THEN lower(exam_type[i])
             ELSE CASE exam_type[i] {_TITLE_CASE_BRANCHES} ELSE upper(exam_type[i]) END END
        FOR i IN range(1, length(exam_type) + 1)
    ], ''), '') AS exam_type
)
FROM (
    SELECT exam_id, {clean_columns_sql("course_id", "faculty_id", "room_id")},
           {day("scheduled_date")} AS scheduled_date,
           {fill_and_strip_sql("exam_type", "Unknown Type")} AS exam_type
    FROM {RAW["exam_schedule"]}
)
WHERE course_id IS DISTINCT FROM 'INVALID_COURSE' AND faculty_id IS DISTINCT FROM 'INVALID_FAC'
  AND room_id IS DISTINCT FROM 'INVALID_ROOM'
"""

CLEAN_FACULTIES = f"""
SELECT DISTINCT {clean_columns_sql("faculty_id", "full_name")}, {day("hire_date")} AS hire_date,
       {fill_and_strip_sql("specialization", "Unknown")} AS specialization, {clean_columns_sql("department_id")}
FROM faculties
"""

CLEAN_ASSIGNMENTS = f"""
SELECT DISTINCT {clean_columns_sql("faculty_id", "course_id", "semester_id")},
       {LABELS["teaching_role"]} AS teaching_role
FROM faculty_course_assignments
"""

CLEAN_FEEDBACK = rf"""
SELECT DISTINCT {clean_columns_sql("student_id", "course_id", "faculty_id", "semester_id")}, rating,
       {fill_and_strip_sql("comment_text", "No Comment")} AS comment_text
FROM feedback_responses
WHERE rating IS NOT NULL AND regexp_full_match({strip_sql("semester_id")}, 'SEM\p{{Nd}}{{1,2}}')
"""

CLEAN_GRADES = rf"""
SELECT DISTINCT {clean_columns_sql("grade_id", "score_range", "grade")},
       CASE WHEN regexp_full_match(gpa, '[-+.\deE]+') THEN try_cast(gpa AS DOUBLE) END AS gpa
FROM {RAW["grades"]}
WHERE regexp_full_match({strip_sql("score_range")}, '\p{{Nd}}{{1,3}}-\p{{Nd}}{{1,3}}')
"""

CLEAN_SEMESTERS = f"""
SELECT {clean_columns_sql("semester_id")}, academic_year,
       CASE WHEN lowered = 'sprng' THEN 'Spring' ELSE upper(lowered[1]) || lowered[2:] END AS term,
       {day("start_date")} AS start_date, {day("end_date")} AS end_date
FROM (SELECT *, lower({strip_sql(null_if_marker_sql("term"))}) AS lowered FROM semesters)
"""

CLEAN_ENROLLMENTS = rf"""
SELECT DISTINCT {clean_columns_sql("student_id", "course_id", "semester_id")},
       coalesce(nullif({strip_sql(null_if_marker_sql("enrollment_status"))}, 'nan'), 'Unknown')
       AS enrollment_status
FROM student_course_enrollments
WHERE regexp_full_match({strip_sql("semester_id")}, 'SEM\p{{Nd}}+')
"""

CLEAN_DROPOUT_LOG = rf"""
SELECT DISTINCT {clean_columns_sql("student_id")}, {day("dropout_date")} AS dropout_date,
       {fill_and_strip_sql("reason", "Unknown")} AS reason, {clean_columns_sql("last_semester")}
FROM student_dropout_log
WHERE regexp_full_match({strip_sql("last_semester")}, 'SEM\p{{Nd}}+')
"""

STANDARDIZED_STUDENTS = f"""
SELECT row_id, {clean_columns_sql("student_id", "full_name")}, {LABELS["gender"]} AS gender,
       {birth_day("dob")} AS dob, {clean_columns_sql("nationality")},
       {day("admission_date")} AS admission_date, {clean_columns_sql("department_id")}
FROM students
"""

CLEAN_STUDENTS = f"SELECT DISTINCT * EXCLUDE (row_id) FROM ({STANDARDIZED_STUDENTS})"

_CLEAN_QUERIES = {
    "attendance_records": CLEAN_ATTENDANCE,
    "classrooms": CLEAN_CLASSROOMS,
    "course_prerequisites": CLEAN_COURSE_PREREQUISITES,
    "courses": CLEAN_COURSES,
    "departments": CLEAN_DEPARTMENTS,
    "exam_results": CLEAN_EXAM_RESULTS,
    "exam_schedule": CLEAN_EXAM_SCHEDULE,
    "faculties": CLEAN_FACULTIES,
    "faculty_course_assignments": CLEAN_ASSIGNMENTS,
    "feedback_responses": CLEAN_FEEDBACK,
    "grades": CLEAN_GRADES,
    "semesters": CLEAN_SEMESTERS,
    "student_course_enrollments": CLEAN_ENROLLMENTS,
    "student_dropout_log": CLEAN_DROPOUT_LOG,
    "students": CLEAN_STUDENTS,
}

# The clean layer as downstream stages read it, with null markers replaced by null.
CLEAN = {
    table: replace_null_markers_sql(
        query, *(field.name for field in CLEAN_SCHEMAS[table] if field.dataType == TEXT)
    )
    for table, query in _CLEAN_QUERIES.items()
}

CLEAN_RECONCILIATION = union_all(*(f"""
        SELECT '{table}' AS table_name, raw_rows, clean_rows,
               raw_rows - clean_rows AS dropped_rows, null_cells
        FROM (SELECT count(*) AS raw_rows FROM {RAW[table]}), (
            SELECT count(*) AS clean_rows,
                   {" + ".join(f"count(*) - count({name})" for name in schema.names)} AS null_cells
            FROM {CLEAN[table]}
        )
        """ for table, schema in CLEAN_SCHEMAS.items()))
