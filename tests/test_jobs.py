"""Compare each job with its reference SQL query on sample, edge-case and empty datasets."""

import pytest

from starforge.cli import JOBS
from starforge.queries import (
    audits,
    audits_sql,
    cleaning,
    cleaning_sql,
    ingest,
    ingest_sql,
    reports,
    reports_sql,
    star,
    star_sql,
    streams,
    streams_sql,
)
from starforge.session import run_concurrently
from tests.support import assert_tables_equal, run_sql

SQL_BY_JOB = {
    star.fact_academic_engagement: star_sql.ENGAGEMENT_FACT,
    star.fact_exam_driven: star_sql.EXAM_DRIVEN_FACT,
    ingest.csv_scan: ingest_sql.CLASSROOM_RECORDS,
    ingest.csv_round_trip: ingest_sql.FEEDBACK_CSV_ROUND_TRIP,
    cleaning.clean_all: cleaning_sql.CLEAN_RECONCILIATION,
    cleaning.clean_attendance: cleaning_sql.CLEAN_ATTENDANCE,
    cleaning.clean_classrooms: cleaning_sql.CLEAN_CLASSROOMS,
    cleaning.clean_course_prerequisites: cleaning_sql.CLEAN_COURSE_PREREQUISITES,
    cleaning.clean_courses: cleaning_sql.CLEAN_COURSES,
    cleaning.clean_departments: cleaning_sql.CLEAN_DEPARTMENTS,
    cleaning.clean_exam_results: cleaning_sql.CLEAN_EXAM_RESULTS,
    cleaning.clean_exam_schedule: cleaning_sql.CLEAN_EXAM_SCHEDULE,
    cleaning.clean_faculties: cleaning_sql.CLEAN_FACULTIES,
    cleaning.clean_faculty_course_assignments: cleaning_sql.CLEAN_ASSIGNMENTS,
    cleaning.clean_feedback_responses: cleaning_sql.CLEAN_FEEDBACK,
    cleaning.clean_grades: cleaning_sql.CLEAN_GRADES,
    cleaning.clean_semesters: cleaning_sql.CLEAN_SEMESTERS,
    cleaning.clean_student_course_enrollments: cleaning_sql.CLEAN_ENROLLMENTS,
    cleaning.clean_student_dropout_log: cleaning_sql.CLEAN_DROPOUT_LOG,
    cleaning.clean_students: cleaning_sql.CLEAN_STUDENTS,
    star.build_star: star_sql.STAR_RECONCILIATION,
    star.enrollment_faculty_base: star_sql.FACT_BASE,
    star.attendance_rate: star_sql.ATTENDANCE_RATES,
    star.exam_score_avg: star_sql.EXAM_AVERAGES,
    star.feedback_deviation: star_sql.FEEDBACK_DEVIATIONS,
    star.dropout_flag: star_sql.DROPOUT_FLAGS,
    star.dim_students: star_sql.DIM_STUDENTS,
    star.dim_courses: star_sql.DIM_COURSES,
    star.dim_faculty: star_sql.DIM_FACULTY,
    star.dim_semesters: star_sql.DIM_SEMESTERS,
    star.dim_date: star_sql.DIM_DATE,
    star.dense_row_id: star_sql.NUMBERED_ATTENDANCE,
    audits.raw_column_profile: audits_sql.COLUMN_PROFILE,
    audits.date_parse_audit: audits_sql.DATE_AUDIT,
    audits.label_variant_census: audits_sql.LABEL_PROFILE,
    audits.attendance_quarantine: audits_sql.DROPPED_ATTENDANCE,
    audits.orphan_key_report: audits_sql.ORPHAN_KEYS,
    audits.dimension_key_conflicts: audits_sql.KEY_CONFLICTS,
    audits.duplicate_student_candidates: audits_sql.DUPLICATE_STUDENTS,
    audits.fact_fanout_audit: audits_sql.FACT_FANOUT,
    audits.unmatched_enrollments: audits_sql.UNMATCHED_ENROLLMENTS,
    audits.unenrolled_activity: audits_sql.ACTIVITY_WITHOUT_ENROLLMENT,
    audits.exam_result_anomalies: audits_sql.EXAM_ANOMALIES,
    audits.room_type_guess_audit: audits_sql.ROOM_TYPE_IMPUTATION,
    reports.engagement_by_enrollment: reports_sql.ENROLLMENT_ENGAGEMENT,
    reports.course_semester_engagement: reports_sql.OFFERING_ENGAGEMENT,
    reports.engagement_cube: reports_sql.ENGAGEMENT_CUBE,
    reports.at_risk_students: reports_sql.STUDENTS_AT_RISK,
    reports.admission_cohort_dropout: reports_sql.DROPOUT_BY_ADMISSION_MONTH,
    reports.cohort_retention: reports_sql.COHORT_RETENTION,
    reports.faculty_scorecard: reports_sql.TEACHER_SCORECARDS,
    reports.department_summary: reports_sql.DEPARTMENT_COUNTS,
    reports.course_grades: reports_sql.COURSE_GRADES,
    reports.student_gpa: reports_sql.GRADE_POINT_AVERAGES,
    reports.top_students_per_course: reports_sql.TOP_STUDENTS,
    reports.course_score_statistics: reports_sql.SCORE_STATISTICS,
    reports.attendance_score_correlation: reports_sql.SCORE_ATTENDANCE_CORRELATION,
    reports.semester_attendance_trend: reports_sql.SEMESTER_ATTENDANCE_RATES,
    reports.absence_streaks: reports_sql.ABSENCE_STREAKS,
    reports.attendance_before_dropout: reports_sql.ATTENDANCE_BEFORE_DROPOUT,
    reports.exam_clashes: reports_sql.DOUBLE_BOOKINGS,
    reports.exam_room_overflow: reports_sql.OVER_CAPACITY_ROOMS,
    reports.course_coenrollment: reports_sql.COURSE_OVERLAP,
    reports.unmet_prerequisites: reports_sql.PREREQUISITE_VIOLATIONS,
    reports.prerequisite_closure: reports_sql.TRANSITIVE_PREREQUISITES,
    reports.prerequisite_cycles: reports_sql.PREREQUISITE_CYCLES,
    reports.prerequisite_levels: reports_sql.COURSE_LEVELS,
    streams.stream_tolerant_load: streams_sql.LOADED_SCHEDULE_LINES,
    streams.stream_clean_exam_results: cleaning_sql.CLEAN_EXAM_RESULTS,
    streams.stream_enrollment_faculty: star_sql.FACT_BASE,
    streams.stream_attendance_rate: star_sql.ATTENDANCE_RATES,
    streams.stream_weekly_attendance: streams_sql.WEEKLY_ATTENDANCE,
}
JOBS_WITHOUT_SQL = [job for job in JOBS.values() if job not in SQL_BY_JOB]


@pytest.fixture(scope="module")
def setups(spark, small_data, awkward_data, empty_data):
    """Pair each data directory with its own session, since results must not depend on session config."""
    small_session, edge_case_session, empty_session = (
        spark.newSession() for _ in range(3)
    )
    small_session.conf.set("spark.sql.ansi.enabled", "false")
    small_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    edge_case_session.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    edge_case_session.conf.set("spark.sql.shuffle.partitions", "3")
    return [
        (small_session, small_data),
        (edge_case_session, awkward_data),
        (empty_session, empty_data),
    ]


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, setups, job):
    def assert_matches_sql(setup):
        session, data_dir = setup
        assert_tables_equal(job(session, data_dir), run_sql(data_dir, SQL_BY_JOB[job]))

    run_concurrently(spark, assert_matches_sql, setups)


@pytest.mark.parametrize("job", JOBS_WITHOUT_SQL)
def test_job_without_sql_returns_same_schema_for_edge_case_and_empty_input(
    spark, setups, job
):
    edge_case, empty = run_concurrently(
        spark, lambda setup: job(*setup).toArrow(), setups[1:]
    )
    assert (edge_case.schema.names, edge_case.schema.types) == (
        empty.schema.names,
        empty.schema.types,
    )
