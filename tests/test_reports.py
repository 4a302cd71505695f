"""Test audits and reports on a synthetic college dataset against hand-computed results."""

from datetime import date

import pytest

from starforge.queries import audits, reports
from starforge.session import started_concurrently
from tests.support import assert_rows_equal, build_raw_rows, write_data_folder

TABLES = {
    "students": (
        "student_id full_name dob admission_date department_id",
        [
            ("S1", "Ann Lee", "2001-02-03", "2019-09-01", "D1"),
            ("S2", "ann  lea", "3/2/2001", "2019-09-20", "D1"),
            ("S3", "Bo Ek", "2002-01-01", "2020-01-10", "D2"),
            ("S3", "Bo Eck", "2002-01-01", "2020-01-10", "D2"),
        ],
    ),
    "courses": (
        "course_id title credits department_id",
        [
            ("C1", "Logic", 2, "D1"),
            ("C2", "Proofs", 6, " D1"),
            ("C1", "Again", 9, "D2"),
        ],
    ),
    "faculties": ("faculty_id department_id", [("F1", "D1"), ("F1", "D1")]),
    "semesters": (
        "semester_id academic_year start_date end_date",
        [
            ("SEM1", 2020, "2020-01-01", "2020-05-31"),
            ("SEM2", 2021, "2021-01-01", "2021-05-31"),
        ],
    ),
    "student_course_enrollments": (
        "student_id course_id semester_id enrollment_status",
        [
            ("S1", "C1", "SEM1", "Active"),
            ("S1", "C2", "SEM2", "Active"),
            ("S2", "C1", "SEM1", "Active"),
            ("S2", "C2", "SEM1", "Dropped"),
            ("S3", "C2", "SEM2", "DROPPED"),
            ("S9", "C1", "SEM1", "Active"),
            ("S1", "C1", "sem1", "Active"),
        ],
    ),
    "faculty_course_assignments": (
        "faculty_id course_id semester_id",
        [("F1", "C1", "SEM1"), ("F2", "C1", "SEM1"), ("F1", "C2", "SEM2")],
    ),
    "attendance_records": (
        "student_id course_id session_date attendance_status",
        [
            ("S1", "C1", "2020-02-01", "P"),
            ("S1", "C2", "2021-02-01", "Late"),
            ("S1", "C2", "2021-02-08", "A"),
            ("S2", "C1", "2020-02-01", "P"),
            ("S2", "C1", "2020-05-04", "A"),
            ("S2", "C1", "2020-05-05", "Excused"),
            ("S2", "C1", "2020-05-20", "A"),
            ("S2", "C1", "2020-05-20", "P"),
            ("S2", "C1", "2020-05-20", "absent"),
            ("S2", "C1", "2020-05-21", "N/A"),
        ],
    ),
    "exam_results": (
        "student_id course_id exam_type score max_score exam_date",
        [
            ("S1", "C1", "final", 90, 100, "2020-05-01"),
            ("S2", "C1", "final", 30, 100, "2020-05-01"),
            ("S2", "C1", "final", 60, 100, "2020-05-01"),
            ("S1", "C2", "quiz", 10, 20, "2021-03-01"),
            ("S3", "C1", "quiz", 90, 20, "2020-03-01"),
        ],
    ),
    "feedback_responses": (
        "student_id course_id faculty_id semester_id rating",
        [
            ("S1", "C1", "F1", "SEM1", 5),
            ("S2", "C1", "F2", "SEM1", 2),
            ("S2", "C1", "F2", "SEM100", 1),
            ("S2", "C1", "F2", "SEM100", None),
        ],
    ),
    "student_dropout_log": (
        "student_id dropout_date last_semester",
        [("S2", "2020-06-01", "SEM1")],
    ),
}
CSV_FILES = {
    "classrooms": ["R1,,2,Lab", "R2,,50,Hall", "R3,,50,Hall", "R4,,3,Hall", "R5,,0"],
    "exam_schedule": [
        "E1,C1,F1,R1,2020-05-01,final",
        "E2,C2,F1,R2,2020-05-01,final",
        "E3,C2,F1,INVALID_ROOM,2020-05-01,final",
    ],
    "course_prerequisites": ["C2,C1", "C2,C1", "C7,C8", "C8,C7", "C9,C7", "C1,C1"],
    "departments": ["D1,Maths,North"],
    "grades": ["G1,80-100,A,4.0", "G2,50-85,C,2.0", "G3,low,F,0"],
}

MAY_DAY = date(2020, 5, 1)
EXPECTED = {
    audits.attendance_quarantine: [
        (8, "S2", "C1", "2020-05-20", "P", "conflict", 7),
        (9, "S2", "C1", "2020-05-20", "absent", "repeat", 7),
        (10, "S2", "C1", "2020-05-21", "N/A", "no_status", None),
    ],
    audits.orphan_key_report: [
        ("student_course_enrollments", "student_id", "S9", 1),
        ("faculty_course_assignments", "faculty_id", "F2", 1),
        ("feedback_responses", "faculty_id", "F2", 1),
    ],
    audits.dimension_key_conflicts: [("dim_students", "S3", 2, 2)],
    audits.duplicate_student_candidates: [("S1", "S2", 1)],
    # In C1, S2 has two exam results and each student joins to two faculty. S3 has two student records.
    audits.fact_fanout_audit: [("C1", "SEM1", 4, 4, 6, 2), ("C2", "SEM2", 2, 3, 3, 2)],
    audits.unmatched_enrollments: [
        ("S2", "C2", "SEM1", "Dropped", False, True),
        ("S9", "C1", "SEM1", "Active", True, False),
    ],
    audits.unenrolled_activity: [("S3", "C1", 0, 1, 0)],
    audits.exam_result_anomalies: [
        ("S2", "C1", "Final", MAY_DAY, 30, 60, "conflicting_scores"),
        ("S3", "C1", "Quiz", date(2020, 3, 1), 90, 90, "above_maximum"),
    ],
    audits.room_type_guess_audit: [
        ("Lab", "Lab", 1),
        ("Hall", "Hall", 2),
        ("Hall", "Lab", 1),
    ],
    audits.cleaning_rule_losses: [
        ("attendance_records", "no_status", "invalid", 1, 10, 1),
        ("attendance_records", "repeated_key", "repeat", 2, 9, 2),
        ("classrooms", "zero_capacity", "invalid", 1, 5, 1),
        ("classrooms", "repeated_row", "repeat", 2, 4, 0),
        ("course_prerequisites", "repeated_row", "repeat", 1, 6, 1),
        ("course_prerequisites", "self_reference", "invalid", 2, 5, 1),
        ("courses", "repeated_key", "repeat", 1, 3, 1),
        ("departments", "repeated_row", "repeat", 1, 1, 0),
        ("exam_results", "repeated_row", "repeat", 1, 5, 0),
        ("exam_schedule", "placeholder_id", "invalid", 1, 3, 1),
        ("exam_schedule", "repeated_row", "repeat", 2, 2, 0),
        ("faculties", "repeated_row", "repeat", 1, 2, 1),
        ("faculty_course_assignments", "repeated_row", "repeat", 1, 3, 0),
        ("feedback_responses", "no_rating", "invalid", 1, 4, 1),
        ("feedback_responses", "bad_semester", "invalid", 2, 3, 1),
        ("feedback_responses", "repeated_row", "repeat", 3, 2, 0),
        ("grades", "bad_score_range", "invalid", 1, 3, 1),
        ("grades", "repeated_row", "repeat", 2, 2, 0),
        ("student_course_enrollments", "bad_semester", "invalid", 1, 7, 1),
        ("student_course_enrollments", "repeated_row", "repeat", 2, 6, 0),
        ("student_dropout_log", "bad_semester", "invalid", 1, 1, 0),
        ("student_dropout_log", "repeated_row", "repeat", 2, 1, 0),
        ("students", "repeated_row", "repeat", 1, 4, 0),
    ],
    reports.engagement_by_enrollment: [
        ("S1", "C1", "SEM1", 2, 90.0, 1.0, 1.5, 0),
        ("S1", "C2", "SEM2", 1, 10.0, 0.5, None, 0),
        ("S2", "C1", "SEM1", 2, 45.0, 0.25, -1.5, 1),
        ("S3", "C2", "SEM2", 1, None, None, None, 0),
    ],
    reports.course_semester_engagement: [
        ("C1", "SEM1", "Logic", 2, 67.5, 0.625, 1),
        ("C2", "SEM2", "Proofs", 2, 10.0, 0.5, 0),
    ],
    reports.admission_cohort_dropout: [(2019, 9, 2, 1, 0.5), (2020, 1, 1, 0, 0.0)],
    reports.cohort_retention: [(2019, 2020, 2, 2, 1.0), (2019, 2021, 2, 1, 0.5)],
    reports.faculty_scorecard: [
        ("F1", 2, 3, (1 + 0.5 + 0.25) / 3, 1, 5.0, 3.5),
        ("F2", 1, 2, 0.625, 1, 2.0, 3.5),
    ],
    reports.department_summary: [("D1", "Maths", 2, 1, 2, 1), ("D2", None, 1, 0, 0, 0)],
    reports.course_grades: [
        ("S1", "C1", 90, "A", 4.0),
        ("S1", "C2", 50, "C", 2.0),
        ("S2", "C1", 45, None, None),
        ("S3", "C1", 100, "A", 4.0),
    ],
    reports.student_gpa: [("S1", 2, 8.0, (2 * 4 + 6 * 2) / 8), ("S3", 1, 2.0, 4.0)],
    reports.top_students_per_course: [
        ("C1", "S1", 90.0, 1),
        ("C1", "S3", 90.0, 1),
        ("C1", "S2", 45.0, 3),
        ("C2", "S1", 10.0, 1),
    ],
    reports.course_score_statistics: [
        ("C1", "Final", 3, 60.0, 30.0, 60.0, 30, 0),
        ("C1", "Quiz", 1, 90.0, None, 90.0, 90, 1),
        ("C2", "Quiz", 1, 10.0, None, 10.0, 10, 0),
    ],
    reports.semester_attendance_trend: [
        ("S1", "SEM1", 1, 1.0, None),
        ("S1", "SEM2", 2, 0.5, 1.0),
        ("S2", "SEM1", 4, 0.25, None),
    ],
    reports.absence_streaks: [("S2", "C1", date(2020, 5, 4), date(2020, 5, 20), 3)],
    # The four-week window before the dropout date starts on 5 May.
    reports.attendance_before_dropout: [
        ("S2", date(2020, 6, 1), date(2020, 2, 1), 2, 0.0, 2, 0.5)
    ],
    reports.exam_clashes: [
        ("faculty", "F1", MAY_DAY, 2, ["C1", "C2"]),
        ("student", "S2", MAY_DAY, 2, ["C1", "C2"]),
    ],
    reports.exam_room_overflow: [("C1", "R1", MAY_DAY, "SEM1", 3, 2, 1)],
    reports.course_coenrollment: [("C1", "C2", 2, 0.5)],
    reports.unmet_prerequisites: [
        ("S2", "C2", "SEM1", "C1", "taken_too_late"),
        ("S3", "C2", "SEM2", "C1", "never_taken"),
    ],
    reports.prerequisite_closure: [
        ("C2", "C1", 1),
        ("C7", "C8", 1),
        ("C8", "C7", 1),
        ("C9", "C7", 1),
        ("C9", "C8", 2),
    ],
    reports.prerequisite_cycles: [("C7", "C7", 2), ("C8", "C7", 2)],
    reports.prerequisite_levels: [
        ("C1", 0, False),
        ("C2", 1, False),
        *((course, None, True) for course in ("C7", "C8", "C9")),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Yield a future for each job's result. The jobs are small, so they run concurrently."""
    csv_lines = [
        (f"{table}_raw.csv", line_no, line)
        for table, lines in CSV_FILES.items()
        for line_no, line in enumerate(lines, 2)
    ]
    table_specs = TABLES | {"extract_lines": ("file_name line_no csv_text", csv_lines)}
    tables = {name: build_raw_rows(name, *spec) for name, spec in table_specs.items()}
    data_dir = write_data_folder(tmp_path_factory.mktemp("college"), tables)
    with started_concurrently(
        spark, lambda job: job(spark, data_dir).toArrow(), EXPECTED
    ) as futures:
        yield dict(zip(EXPECTED, futures, strict=True))


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(results, job):
    assert_rows_equal(results[job].result(), EXPECTED[job])
