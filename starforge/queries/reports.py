"""Reports on engagement, grades, attendance, the exam timetable and the curriculum."""

from pyspark.sql import DataFrame, SparkSession

from starforge.plans.incremental import get_latest_students
from starforge.queries.folders import load_clean_tables, load_declared_raw_tables
from starforge.reports import (
    attendance,
    curriculum,
    engagement,
    estimates,
    grades,
    timetable,
)


def engagement_by_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact measures with one row per student, course and semester."""
    return engagement.compute_enrollment_engagement(load_clean_tables(spark, data_dir))


def course_semester_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report class size, scores, attendance and subsequent dropouts per course and semester."""
    clean_tables = load_clean_tables(spark, data_dir)
    return engagement.compute_offering_engagement(
        engagement.compute_enrollment_engagement(clean_tables), clean_tables["courses"]
    )


def engagement_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scores and attendance by gender, nationality and semester, with subtotals."""
    students = get_latest_students(
        load_declared_raw_tables(spark, data_dir)["students"]
    )
    return engagement.build_demographic_cube(
        engagement_by_enrollment(spark, data_dir), students
    )


def at_risk_students(
    spark: SparkSession,
    data_dir: str,
    min_attendance: float = 0.5,
    min_score: float = 40.0,
) -> DataFrame:
    """List students with low attendance or scores in at least half their courses in a semester."""
    enrollments = engagement_by_enrollment(spark, data_dir)
    return engagement.find_students_at_risk(enrollments, min_attendance, min_score)


def admission_cohort_dropout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of students with a dropout flag per admission month."""
    return engagement.compute_dropout_by_admission_month(
        load_clean_tables(spark, data_dir)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention of each admission-year cohort per academic year."""
    return engagement.compute_cohort_retention(load_clean_tables(spark, data_dir))


def faculty_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each teacher's workload, class attendance, and ratings versus the course means."""
    return engagement.build_teacher_scorecards(load_clean_tables(spark, data_dir))


def department_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students, faculty, courses and dropouts per department."""
    return engagement.compute_department_counts(load_clean_tables(spark, data_dir))


def course_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student's grade per course from their exam results."""
    clean_tables = load_clean_tables(spark, data_dir)
    return grades.compute_course_grades(
        clean_tables["exam_results"], clean_tables["grades"]
    )


def student_gpa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student's grade point average, weighted by credits."""
    courses = load_clean_tables(spark, data_dir)["courses"]
    return grades.compute_grade_point_averages(course_grades(spark, data_dir), courses)


def top_students_per_course(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """List the top-ranked students per course by mean score, including ties."""
    return grades.find_top_students(
        load_clean_tables(spark, data_dir)["exam_results"], places
    )


def course_score_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute score statistics per course and exam type, including the exact median and mode."""
    return grades.compute_score_statistics(
        load_clean_tables(spark, data_dir)["exam_results"]
    )


def attendance_score_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between exam scores and attendance per course."""
    clean_tables = load_clean_tables(spark, data_dir)
    return grades.correlate_score_with_attendance(
        clean_tables["attendance_records"], clean_tables["exam_results"]
    )


def semester_attendance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each student's attendance rate per semester with their previous semester's."""
    clean_tables = load_clean_tables(spark, data_dir)
    return attendance.compute_semester_attendance_rates(
        clean_tables["attendance_records"], clean_tables["semesters"]
    )


def absence_streaks(spark: SparkSession, data_dir: str, min_days: int = 3) -> DataFrame:
    """Find streaks of consecutive absences per student and course."""
    return attendance.find_absence_streaks(
        load_clean_tables(spark, data_dir)["attendance_records"], min_days
    )


def attendance_before_dropout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each dropout's last attended date and final four weeks versus earlier attendance."""
    clean_tables = load_clean_tables(spark, data_dir)
    return attendance.compute_attendance_before_dropout(
        clean_tables["attendance_records"], clean_tables["student_dropout_log"]
    )


def exam_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rooms, teachers and students booked for exams in multiple courses on the same day."""
    return timetable.find_double_bookings(load_clean_tables(spark, data_dir))


def exam_room_overflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exams whose enrollment exceeds the room capacity."""
    return timetable.find_over_capacity_rooms(load_clean_tables(spark, data_dir))


def course_coenrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the students shared by each pair of courses."""
    return curriculum.compute_course_overlap(
        load_clean_tables(spark, data_dir)["student_course_enrollments"]
    )


def unmet_prerequisites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find enrollments where the student had not previously taken a prerequisite."""
    return curriculum.find_prerequisite_violations(load_clean_tables(spark, data_dir))


def prerequisite_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the direct and transitive prerequisites of each course."""
    return curriculum.find_transitive_prerequisites(
        load_clean_tables(spark, data_dir)["course_prerequisites"]
    )


def prerequisite_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of courses with circular prerequisites."""
    return curriculum.find_prerequisite_cycles(
        load_clean_tables(spark, data_dir)["course_prerequisites"]
    )


def prerequisite_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each course's prerequisite depth and flag courses blocked by a cycle."""
    return curriculum.compute_course_levels(
        load_clean_tables(spark, data_dir)["course_prerequisites"]
    )


def approx_distinct_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct students in the attendance records per year and course, and per year."""
    return estimates.estimate_distinct_students(
        load_declared_raw_tables(spark, data_dir)["attendance_records"]
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of scores per course and overall."""
    return estimates.estimate_score_quantiles(
        load_declared_raw_tables(spark, data_dir)["exam_results"]
    )
