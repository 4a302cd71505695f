"""DuckDB SQL equivalents of the queries in ``star``. ``fact_id`` order is unspecified."""

from pyspark.sql.types import NumericType, StructField

from starforge.queries.cleaning_sql import CLEAN
from starforge.queries.sql_terms import (
    IS_ATTENDED,
    null_if_marker_sql,
    null_safe_join_condition,
    union_all,
)
from starforge.schemas import STAR_SCHEMAS

_STUDENT_COURSE_KEY = ("student_id", "course_id")
_DROPOUT_FLAG = "CASE WHEN dropout_date > end_date THEN 1 ELSE 0 END AS dropout_flag"

ATTENDANCE_RATES = f"""
SELECT student_id, course_id, count(*) FILTER ({IS_ATTENDED}) AS attended_sessions,
       count(attendance_status) AS total_sessions,
       attended_sessions / nullif(total_sessions, 0) AS attendance_rate
FROM {CLEAN["attendance_records"]}
WHERE student_id IS NOT NULL AND course_id IS NOT NULL
GROUP BY student_id, course_id
"""

EXAM_AVERAGES = f"""
SELECT student_id, course_id,
       CASE WHEN student_id IS NOT NULL AND course_id IS NOT NULL
            THEN avg(score::DOUBLE) OVER (PARTITION BY student_id, course_id) END AS exam_score_avg
FROM {CLEAN["exam_results"]}
"""

RESPONSES_WITH_COURSE_MEAN = f"""
SELECT *,
       CASE WHEN course_id IS NOT NULL THEN avg(rating::DOUBLE) OVER (PARTITION BY course_id) END
       AS course_mean
FROM {CLEAN["feedback_responses"]}
"""

FEEDBACK_DEVIATIONS = f"""
SELECT student_id, course_id, rating, course_mean, rating - course_mean AS feedback_deviation
FROM ({RESPONSES_WITH_COURSE_MEAN})
"""

DROPOUT_FLAGS = f"""
SELECT e.student_id, e.course_id, e.semester_id, dropout_date, end_date, {_DROPOUT_FLAG}
FROM {CLEAN["student_course_enrollments"]} e
LEFT JOIN {CLEAN["student_dropout_log"]} d ON {null_safe_join_condition("e", "d", "student_id")}
LEFT JOIN {CLEAN["semesters"]} s ON {null_safe_join_condition("e", "s", "semester_id")}
"""

DATE_KEYS = f"""
SELECT row_number() OVER (ORDER BY admission_date) AS date_id, admission_date
FROM (SELECT DISTINCT admission_date FROM {CLEAN["students"]} WHERE admission_date IS NOT NULL)
"""

DIM_DATE = f"""
SELECT date_id, day(admission_date)::INTEGER AS admission_day,
       month(admission_date)::INTEGER AS admission_month,
       year(admission_date)::INTEGER AS admission_year
FROM ({DATE_KEYS})
"""
DIM_STUDENTS = (
    f"SELECT * EXCLUDE (admission_date, department_id) FROM {CLEAN['students']}"
)
DIM_COURSES = f"SELECT * EXCLUDE (department_id) FROM {CLEAN['courses']}"
DIM_FACULTY = f"SELECT * EXCLUDE (department_id) FROM {CLEAN['faculties']}"
DIM_SEMESTERS = f"SELECT * FROM {CLEAN['semesters']}"

FACT_BASE = f"""
SELECT e.student_id, e.course_id, a.faculty_id, e.semester_id, k.date_id
FROM {CLEAN["student_course_enrollments"]} e
JOIN {CLEAN["faculty_course_assignments"]} a ON {null_safe_join_condition("e", "a", "course_id", "semester_id")}
JOIN {CLEAN["students"]} s ON {null_safe_join_condition("e", "s", "student_id")}
LEFT JOIN ({DATE_KEYS}) k ON s.admission_date = k.admission_date
"""

ENGAGEMENT_FACT = f"""
SELECT row_number() OVER () AS fact_id, b.*, coalesce(exam_score_avg, 0) AS exam_score_avg,
       attendance_rate, feedback_deviation, {_DROPOUT_FLAG}
FROM ({FACT_BASE}) b
LEFT JOIN ({EXAM_AVERAGES}) x ON {null_safe_join_condition("b", "x", *_STUDENT_COURSE_KEY)}
LEFT JOIN ({ATTENDANCE_RATES}) r ON {null_safe_join_condition("b", "r", *_STUDENT_COURSE_KEY)}
LEFT JOIN ({FEEDBACK_DEVIATIONS}) f ON {null_safe_join_condition("b", "f", *_STUDENT_COURSE_KEY)}
LEFT JOIN {CLEAN["student_dropout_log"]} d ON {null_safe_join_condition("b", "d", "student_id")}
LEFT JOIN {CLEAN["semesters"]} s ON {null_safe_join_condition("b", "s", "semester_id")}
"""

EXAM_DRIVEN_FACT = f"""
SELECT row_number() OVER () AS fact_id, x.student_id, x.course_id, a.faculty_id, e.semester_id,
       k.date_id, exam_score_avg, attendance_rate, feedback_deviation, {_DROPOUT_FLAG}
FROM ({EXAM_AVERAGES}) x
LEFT JOIN {CLEAN["student_course_enrollments"]} e ON {null_safe_join_condition("x", "e", *_STUDENT_COURSE_KEY)}
LEFT JOIN {CLEAN["faculty_course_assignments"]} a ON {null_safe_join_condition("x", "a", "course_id")}
LEFT JOIN ({ATTENDANCE_RATES}) r ON {null_safe_join_condition("x", "r", *_STUDENT_COURSE_KEY)}
LEFT JOIN ({FEEDBACK_DEVIATIONS}) f ON {null_safe_join_condition("x", "f", *_STUDENT_COURSE_KEY)}
LEFT JOIN {CLEAN["student_dropout_log"]} d ON {null_safe_join_condition("x", "d", "student_id")}
LEFT JOIN {CLEAN["semesters"]} s ON {null_safe_join_condition("e", "s", "semester_id")}
LEFT JOIN {CLEAN["students"]} p ON {null_safe_join_condition("x", "p", "student_id")}
LEFT JOIN ({DATE_KEYS}) k ON p.admission_date = k.admission_date
"""

NUMBERED_ATTENDANCE = f"""
SELECT row_id, row_number() OVER (ORDER BY row_id) AS record_no, student_id, course_id
FROM attendance_records
WHERE {null_if_marker_sql("attendance_status")} IS NOT NULL
"""

# Query prefix that defines the six star schema tables as CTEs.
WITH_STAR = f"""
WITH dim_students AS MATERIALIZED ({DIM_STUDENTS}), dim_courses AS MATERIALIZED ({DIM_COURSES}),
     dim_faculty AS MATERIALIZED ({DIM_FACULTY}), dim_semesters AS MATERIALIZED ({DIM_SEMESTERS}),
     dim_date AS MATERIALIZED ({DIM_DATE}),
     fact_academic_engagement AS MATERIALIZED ({ENGAGEMENT_FACT})
"""


def _column_totals_sql(table: str, position: int, field: StructField) -> str:
    is_numeric = isinstance(field.dataType, NumericType)
    abs_total_sql = f"coalesce(sum(abs({field.name})), 0)" if is_numeric else "NULL"
    return f"""
        SELECT '{table}' AS table_name, '{field.name}' AS column_name,
               {position} AS column_position, count(*) AS row_count,
               count({field.name}) AS filled_count, {abs_total_sql}::DOUBLE AS abs_total
        FROM {table}
    """


STAR_RECONCILIATION = WITH_STAR + union_all(
    *(
        _column_totals_sql(table, position, field)
        for table, schema in STAR_SCHEMAS.items()
        for position, field in enumerate(schema, 1)
    )
)
