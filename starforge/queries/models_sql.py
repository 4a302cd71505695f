"""DuckDB SQL reference queries for the deterministic parts of ``models``, plus model baselines."""

from starforge.queries.cleaning_sql import CLEAN
from starforge.queries.sql_terms import IS_ATTENDED
from starforge.queries.star_sql import ATTENDANCE_RATES, EXAM_AVERAGES

EARLY_ABSENCE = f"""
SELECT student_id, avg((NOT {IS_ATTENDED})::INTEGER) AS absence,
       coalesce(student_id IN (SELECT student_id FROM {CLEAN["student_dropout_log"]}), false)::INT
       AS left_early
FROM (
    FROM {CLEAN["attendance_records"]} SEMI JOIN {CLEAN["students"]} USING (student_id)
    WHERE attendance_status IS NOT NULL
    QUALIFY session_date < min(session_date) OVER (PARTITION BY student_id) + 120
)
GROUP BY student_id
"""

FINAL_RESULTS = f"""
SELECT student_id, course_id, avg(least(100, 100 * score / max_score)) FROM {CLEAN["exam_results"]}
WHERE exam_type = 'Final' AND max_score > 0 AND student_id || course_id || score IS NOT NULL
GROUP BY ALL
"""

STUDENT_MEANS = f"""
FROM (SELECT student_id, avg(attendance_rate) FROM ({ATTENDANCE_RATES}) GROUP BY ALL)
JOIN (
    SELECT student_id, avg(exam_score_avg)
    FROM (SELECT DISTINCT * FROM ({EXAM_AVERAGES})) GROUP BY ALL
) USING (student_id)
WHERE COLUMNS(*) IS NOT NULL
"""

ENROLLMENT_HOLDOUT_SPLIT = f"""
SELECT student_id, course_id,
       count(*) OVER (PARTITION BY student_id) >= 3
       AND row_number() OVER (PARTITION BY student_id ORDER BY min(start_date) DESC, course_id) = 1
       AS hidden
FROM {CLEAN["student_course_enrollments"]} JOIN {CLEAN["semesters"]} USING (semester_id)
WHERE student_id || course_id || start_date IS NOT NULL
GROUP BY student_id, course_id
"""
