"""DuckDB SQL equivalents of the queries in ``reports``."""

from starforge.queries.cleaning_sql import CLEAN
from starforge.queries.loading_sql import LATEST_STUDENTS
from starforge.queries.sql_terms import IS_ATTENDED, day, null_if_marker_sql, strip_sql
from starforge.queries.star_sql import (
    ATTENDANCE_RATES,
    RESPONSES_WITH_COURSE_MEAN,
    DIM_DATE,
    ENGAGEMENT_FACT,
    EXAM_AVERAGES,
    FACT_BASE,
    FEEDBACK_DEVIATIONS,
)

_ATTENDANCE = CLEAN["attendance_records"]
_ENROLLMENTS = CLEAN["student_course_enrollments"]
_DROPOUTS = CLEAN["student_dropout_log"]
_SEMESTERS = CLEAN["semesters"]
_SCORES = f"(SELECT DISTINCT * FROM ({EXAM_AVERAGES}) WHERE exam_score_avg IS NOT NULL)"
_SEMESTER_STARTS = (
    f"(SELECT semester_id, min(start_date) AS begins FROM {_SEMESTERS} GROUP BY ALL)"
)
_PREREQUISITE_EDGES = f"""(
    SELECT DISTINCT * FROM {CLEAN["course_prerequisites"]}
    WHERE course_id <> 'INVALID_COURSE' AND prerequisite_course_id <> 'INVALID_COURSE'
)"""

ENROLLMENT_ENGAGEMENT = f"""
SELECT student_id, course_id, semester_id, faculty_count, exam_score_avg, attendance_rate,
       feedback_deviation, dropout_flag
FROM (
    SELECT student_id, course_id, semester_id, count(DISTINCT faculty_id) AS faculty_count,
           max(dropout_flag) AS dropout_flag
    FROM ({ENGAGEMENT_FACT})
    WHERE student_id IS NOT NULL AND course_id IS NOT NULL AND semester_id IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN {_SCORES} USING (student_id, course_id)
LEFT JOIN ({ATTENDANCE_RATES}) USING (student_id, course_id)
LEFT JOIN (
    SELECT student_id, course_id, avg(feedback_deviation) AS feedback_deviation
    FROM ({FEEDBACK_DEVIATIONS}) GROUP BY ALL
) USING (student_id, course_id)
"""

OFFERING_ENGAGEMENT = f"""
SELECT course_id, semester_id, title, count(*) AS student_count,
       avg(exam_score_avg) AS mean_exam_score, avg(attendance_rate) AS mean_attendance_rate,
       count(*) FILTER (dropout_flag = 1) AS flagged_students
FROM ({ENROLLMENT_ENGAGEMENT}) LEFT JOIN {CLEAN["courses"]} USING (course_id)
GROUP BY ALL
"""

ENGAGEMENT_CUBE = f"""
SELECT grouping(gender, nationality, semester_id)::INTEGER AS grouping_level,
       gender, nationality, semester_id,
       count(*) AS enrollment_count, count(DISTINCT student_id) AS student_count,
       avg(exam_score_avg) AS mean_exam_score, avg(attendance_rate) AS mean_attendance_rate
FROM ({ENROLLMENT_ENGAGEMENT}) JOIN ({LATEST_STUDENTS}) USING (student_id)
GROUP BY CUBE (gender, nationality, semester_id)
HAVING count(*) > 0
"""

STUDENTS_AT_RISK = f"""
SELECT student_id, semester_id, count(*) AS course_count,
       count(*) FILTER (attendance_rate < 0.5) AS low_attendance_courses,
       count(*) FILTER (exam_score_avg < 40) AS low_score_courses,
       count(*) FILTER (attendance_rate < 0.5 OR exam_score_avg < 40) AS weak_courses
FROM ({ENROLLMENT_ENGAGEMENT})
GROUP BY student_id, semester_id
HAVING 2 * weak_courses >= course_count
"""

DROPOUT_BY_ADMISSION_MONTH = f"""
SELECT admission_year, admission_month, count(DISTINCT student_id) AS student_count,
       count(DISTINCT student_id) FILTER (dropout_flag = 1) AS flagged_students,
       flagged_students / student_count AS flagged_share
FROM ({ENGAGEMENT_FACT}) JOIN ({DIM_DATE}) USING (date_id)
WHERE student_id IS NOT NULL
GROUP BY admission_year, admission_month
"""

COHORT_RETENTION = f"""
WITH cohorts AS (
    SELECT student_id, year(min(admission_date))::INTEGER AS cohort_year FROM {CLEAN["students"]}
    WHERE student_id IS NOT NULL AND admission_date IS NOT NULL GROUP BY student_id
)
SELECT cohort_year, academic_year, cohort_size, count(DISTINCT student_id) AS active_students,
       active_students / cohort_size AS retention_rate
FROM (SELECT *, count(*) OVER (PARTITION BY cohort_year) AS cohort_size FROM cohorts)
JOIN {_ENROLLMENTS} USING (student_id)
JOIN {_SEMESTERS} USING (semester_id)
WHERE academic_year IS NOT NULL AND lower(enrollment_status) IS DISTINCT FROM 'dropped'
GROUP BY cohort_year, academic_year, cohort_size
"""

TEACHER_SCORECARDS = f"""
WITH classes AS (
    FROM ({FACT_BASE}) WHERE student_id IS NOT NULL AND course_id IS NOT NULL
                         AND faculty_id IS NOT NULL AND semester_id IS NOT NULL
)
SELECT faculty_id, offering_count, student_count, mean_attendance_rate,
       coalesce(responses, 0) AS response_count, mean_rating, expected_rating
FROM (
    SELECT faculty_id, count(DISTINCT (course_id, semester_id)) AS offering_count,
           count(DISTINCT student_id) AS student_count
    FROM classes GROUP BY ALL
)
LEFT JOIN (
    SELECT faculty_id, avg(attendance_rate) AS mean_attendance_rate
    FROM (SELECT DISTINCT faculty_id, student_id, course_id FROM classes)
    JOIN ({ATTENDANCE_RATES}) USING (student_id, course_id) GROUP BY ALL
) USING (faculty_id)
LEFT JOIN (
    SELECT faculty_id, count(*) AS responses, avg(rating) AS mean_rating,
           avg(course_mean) AS expected_rating
    FROM ({RESPONSES_WITH_COURSE_MEAN}) WHERE course_id IS NOT NULL GROUP BY ALL
) USING (faculty_id)
"""

DEPARTMENT_COUNTS = f"""
WITH named AS {CLEAN["departments"]}, learners AS {CLEAN["students"]},
     staff AS {CLEAN["faculties"]},
     offered AS (
         SELECT course_id, {null_if_marker_sql(strip_sql("department_id"))} AS department_id
         FROM {CLEAN["courses"]}
     )
SELECT id AS department_id,
       (SELECT min(department_name) FROM named WHERE department_id = id) AS department_name,
       (SELECT count(DISTINCT student_id) FROM learners WHERE department_id = id) AS student_count,
       (SELECT count(DISTINCT faculty_id) FROM staff WHERE department_id = id) AS faculty_count,
       (SELECT count(DISTINCT course_id) FROM offered WHERE department_id = id) AS course_count,
       (SELECT count(DISTINCT student_id) FROM learners SEMI JOIN {_DROPOUTS} USING (student_id)
        WHERE department_id = id) AS dropout_count
FROM (
    SELECT department_id AS id FROM named UNION SELECT department_id FROM learners
    UNION SELECT department_id FROM staff UNION SELECT department_id FROM offered
)
WHERE id IS NOT NULL
"""

COURSE_GRADES = rf"""
WITH results AS (
    SELECT student_id, course_id,
           least(100, 100 * sum(score) // sum(max_score))::INTEGER AS percent_score
    FROM {CLEAN["exam_results"]}
    WHERE student_id IS NOT NULL AND course_id IS NOT NULL AND score IS NOT NULL AND max_score > 0
    GROUP BY student_id, course_id
),
bands AS (
    SELECT grade, gpa, try_cast(string_split(score_range, '-') AS INTEGER[]) AS ends
    FROM {CLEAN["grades"]} WHERE gpa IS NOT NULL AND regexp_full_match(score_range, '\d+-\d+')
)
SELECT student_id, course_id, percent_score, grade, gpa
FROM results LEFT JOIN bands ON percent_score BETWEEN ends[1] AND ends[2]
QUALIFY row_number() OVER (PARTITION BY student_id, course_id ORDER BY gpa DESC, grade) = 1
"""

GRADE_POINT_AVERAGES = f"""
SELECT student_id, count(*) AS course_count, sum(credits) AS total_credits,
       sum(gpa * credits) / sum(credits) AS gpa
FROM ({COURSE_GRADES}) g JOIN {CLEAN["courses"]} USING (course_id)
WHERE g.gpa IS NOT NULL AND credits > 0
GROUP BY student_id
"""

TOP_STUDENTS = f"""
SELECT course_id, student_id, exam_score_avg,
       (rank() OVER (PARTITION BY course_id ORDER BY exam_score_avg DESC))::INTEGER AS score_rank
FROM {_SCORES}
QUALIFY score_rank <= 10
"""

SCORE_STATISTICS = f"""
SELECT course_id, exam_type, count(*) AS score_count, avg(score) AS mean_score,
       stddev_samp(score) AS stddev_score, median(score::DOUBLE) AS median_score,
       first(score ORDER BY frequency DESC, score) AS modal_score,
       count(*) FILTER (score > max_score) AS above_max_count
FROM (
    SELECT *, count(*) OVER (PARTITION BY course_id, exam_type, score) AS frequency
    FROM {CLEAN["exam_results"]} WHERE course_id IS NOT NULL AND score IS NOT NULL
)
GROUP BY course_id, exam_type
"""

SCORE_ATTENDANCE_CORRELATION = f"""
SELECT course_id, student_count, CASE WHEN varies THEN r END AS correlation,
       CASE WHEN varies THEN slope END AS score_slope
FROM (
    SELECT course_id, count(*) AS student_count, corr(exam_score_avg, attendance_rate) AS r,
           regr_slope(exam_score_avg, attendance_rate) AS slope,
           count(*) >= 3 AND count(DISTINCT exam_score_avg) > 1
                         AND count(DISTINCT attendance_rate) > 1 AS varies
    FROM {_SCORES} JOIN ({ATTENDANCE_RATES}) USING (student_id, course_id)
    WHERE attendance_rate IS NOT NULL GROUP BY course_id
)
"""

SEMESTER_ATTENDANCE_RATES = f"""
WITH marks AS (FROM {_ATTENDANCE} WHERE student_id IS NOT NULL AND attendance_status IS NOT NULL),
teaching_days AS (
    SELECT DISTINCT session_date, semester_id
    FROM marks JOIN {_SEMESTERS} ON session_date BETWEEN start_date AND end_date
),
rates AS (
    SELECT student_id, semester_id, count(*) AS total_sessions,
           count(*) FILTER ({IS_ATTENDED}) / count(*) AS attendance_rate
    FROM marks JOIN teaching_days USING (session_date) GROUP BY student_id, semester_id
)
SELECT rates.*, lag(attendance_rate) OVER (PARTITION BY student_id ORDER BY begins, semester_id)
       AS previous_rate
FROM rates JOIN {_SEMESTER_STARTS} USING (semester_id)
"""

ABSENCE_STREAKS = f"""
WITH days AS (
    SELECT student_id, course_id, session_date, bool_or({IS_ATTENDED}) AS came
    FROM {_ATTENDANCE} WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY student_id, course_id ORDER BY session_date)
            - row_number() OVER (PARTITION BY student_id, course_id, came ORDER BY session_date)
              AS run
    FROM days
)
SELECT student_id, course_id, min(session_date) AS first_date, max(session_date) AS last_date,
       count(*) AS missed_days
FROM runs WHERE NOT came
GROUP BY student_id, course_id, run
HAVING count(*) >= 3
"""

ATTENDANCE_BEFORE_DROPOUT = f"""
WITH leavers AS (
    SELECT student_id, min(dropout_date) AS dropout_date FROM {_DROPOUTS}
    WHERE student_id IS NOT NULL AND dropout_date IS NOT NULL GROUP BY student_id
),
marks AS (
    SELECT l.*, session_date, {IS_ATTENDED} AS came, session_date > dropout_date - 28 AS recent
    FROM leavers l LEFT JOIN {_ATTENDANCE} a ON a.student_id = l.student_id
     AND attendance_status IS NOT NULL AND session_date <= dropout_date
)
SELECT student_id, dropout_date, max(session_date) FILTER (came) AS last_attended_date,
       count(*) FILTER (recent) AS recent_sessions,
       avg(came::INTEGER) FILTER (recent) AS recent_rate,
       count(*) FILTER (NOT recent) AS earlier_sessions,
       avg(came::INTEGER) FILTER (NOT recent) AS earlier_rate
FROM marks GROUP BY student_id, dropout_date
"""

DOUBLE_BOOKINGS = f"""
WITH exams AS (
    FROM {CLEAN["exam_schedule"]} WHERE course_id IS NOT NULL AND scheduled_date IS NOT NULL
),
bookings AS (
    SELECT 'room' AS resource_kind, room_id AS resource_id, scheduled_date, course_id FROM exams
    UNION SELECT 'faculty', faculty_id, scheduled_date, course_id FROM exams
    UNION SELECT 'student', student_id, scheduled_date, course_id
          FROM exams JOIN {_ENROLLMENTS} USING (course_id) JOIN {_SEMESTERS} USING (semester_id)
          WHERE scheduled_date BETWEEN start_date AND end_date
)
SELECT resource_kind, resource_id, scheduled_date, count(*) AS course_count,
       list(course_id ORDER BY course_id) AS course_ids
FROM bookings WHERE resource_id IS NOT NULL
GROUP BY resource_kind, resource_id, scheduled_date
HAVING count(*) > 1
"""

OVER_CAPACITY_ROOMS = f"""
SELECT course_id, room_id, scheduled_date, semester_id,
       count(DISTINCT student_id) AS student_count, seats AS capacity,
       student_count - seats AS missing_seats
FROM {CLEAN["exam_schedule"]}
JOIN (
    SELECT room_id, max(capacity) AS seats FROM {CLEAN["classrooms"]}
    WHERE capacity > 0 GROUP BY room_id
) USING (room_id)
JOIN {_ENROLLMENTS} USING (course_id)
JOIN {_SEMESTERS} USING (semester_id)
WHERE scheduled_date BETWEEN start_date AND end_date
GROUP BY course_id, room_id, scheduled_date, semester_id, seats
HAVING student_count > seats
"""

COURSE_OVERLAP = f"""
WITH taken AS (
    SELECT *, count(*) OVER (PARTITION BY course_id) AS size
    FROM (SELECT DISTINCT student_id, course_id FROM {_ENROLLMENTS})
    WHERE student_id IS NOT NULL
)
SELECT a.course_id AS course_id_a, b.course_id AS course_id_b, count(*) AS shared_students,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM taken a JOIN taken b ON a.student_id = b.student_id AND a.course_id < b.course_id
GROUP BY a.course_id, b.course_id, a.size, b.size
"""

PREREQUISITE_VIOLATIONS = f"""
WITH taken AS (
    FROM {_ENROLLMENTS} JOIN {_SEMESTER_STARTS} USING (semester_id)
    WHERE student_id IS NOT NULL AND begins IS NOT NULL
)
SELECT e.student_id, e.course_id, e.semester_id, prerequisite_course_id,
       CASE WHEN count(p.begins) = 0 THEN 'never_taken' ELSE 'taken_too_late' END AS finding
FROM taken e
JOIN {_PREREQUISITE_EDGES} l ON l.course_id = e.course_id
LEFT JOIN taken p ON p.student_id = e.student_id AND p.course_id = prerequisite_course_id
GROUP BY e.student_id, e.course_id, e.semester_id, prerequisite_course_id
HAVING count(*) FILTER (p.begins < e.begins) = 0
"""

# Breadth-first search from every course. A course in a cycle has a path to itself.
_WITH_PATHS = f"""
WITH RECURSIVE links AS MATERIALIZED {_PREREQUISITE_EDGES},
paths (course_id, required_course_id, min_steps) USING KEY (course_id, required_course_id) AS (
    SELECT course_id, prerequisite_course_id, 1 FROM links
    UNION ALL
    SELECT DISTINCT p.course_id, l.prerequisite_course_id, p.min_steps + 1
    FROM paths p JOIN links l ON l.course_id = p.required_course_id
    ANTI JOIN recurring.paths seen
      ON seen.course_id = p.course_id AND seen.required_course_id = l.prerequisite_course_id
)
"""

TRANSITIVE_PREREQUISITES = (
    f"{_WITH_PATHS} SELECT * FROM paths WHERE course_id <> required_course_id"
)

PREREQUISITE_CYCLES = f"""
{_WITH_PATHS}
SELECT a.course_id, min(a.required_course_id) AS cycle_id, count(*) AS cycle_size
FROM paths a
JOIN paths b ON a.course_id = b.required_course_id AND a.required_course_id = b.course_id
GROUP BY a.course_id
"""

COURSE_LEVELS = f"""
{_WITH_PATHS},
nodes AS (SELECT course_id FROM links UNION SELECT prerequisite_course_id FROM links),
blocked AS (
    SELECT course_id FROM paths
    WHERE required_course_id IN (SELECT course_id FROM paths WHERE course_id = required_course_id)
),
chains (course_id, steps) AS (
    SELECT course_id, 0 FROM nodes ANTI JOIN blocked USING (course_id)
    UNION
    SELECT l.course_id, steps + 1
    FROM chains c JOIN links l ON l.prerequisite_course_id = c.course_id
    WHERE l.course_id NOT IN (FROM blocked)
)
SELECT course_id, max(steps) AS chain_length, max(steps) IS NULL AS is_blocked
FROM nodes LEFT JOIN chains USING (course_id)
GROUP BY course_id
"""

# Exact baselines for validating the approximate queries.
EXACT_DISTINCT_STUDENTS = f"""
SELECT session_year, course, count(*) AS mark_count, count(DISTINCT student) AS students
FROM (
    SELECT year({day("session_date")}) AS session_year, {null_if_marker_sql(strip_sql("course_id"))} AS course,
           {null_if_marker_sql(strip_sql("student_id"))} AS student
    FROM attendance_records
)
WHERE COLUMNS(*) IS NOT NULL
GROUP BY GROUPING SETS ((session_year, course), (session_year))
"""

SORTED_SCORES = f"""
SELECT course, list(greatest(score, 0) ORDER BY score) AS scores
FROM (SELECT {null_if_marker_sql(strip_sql("course_id"))} AS course, score FROM exam_results)
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ROLLUP (course)
"""
