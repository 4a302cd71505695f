"""Synthetic campus dataset, small enough to compute the expected fact table by hand."""

from tests.support import build_raw_rows
from tests.workbook_files import build_xlsx

SHEETS = {
    "students": (
        "student_id admission_date",
        [
            ("S1", "2021-09-01"),
            ("S2", "2020-09-01"),
            ("S3", "bad"),
            ("S4", "2019-01-15"),
        ],
    ),
    "semesters": (
        "semester_id end_date",
        [("SEM1", "2020-05-10"), ("SEM2", "2021-05-10")],
    ),
    "student_course_enrollments": (
        "student_id course_id semester_id enrollment_status",
        [
            ("S1", "C1", "SEM1", "Active"),
            ("S2", "C1", "SEM1", "Dropped"),
            ("S3", "C2", "SEM2", None),
            ("S9", "C1", "SEM1", "Active"),
            ("S1", "C2", "INVALID_SEM", "Active"),
            ("S2", "C3", "SEM1", "Active"),
        ],
    ),
    "faculty_course_assignments": (
        "faculty_id course_id semester_id teaching_role",
        [
            ("F1", "C1", "SEM1", "TA"),
            ("F1", "C1", "SEM1", "Teaching Assistant"),
            ("F2", "C2", "SEM2", None),
            ("F2", "C2", "INVALID_SEM", "Instructor"),
        ],
    ),
    "exam_results": (
        "student_id course_id exam_type score max_score exam_date",
        [
            ("S1", "C1", "mid", -5, 100, "2020-03-01"),
            ("S1", "C1", "Final", 90, 50, "2020-05-01"),
        ],
    ),
    "attendance_records": (
        "student_id course_id session_date attendance_status",
        [
            ("S1", "C1", "2020-02-01", "P"),
            ("S1", "C1", "2020-02-01", "A"),
            ("S1", "C1", "2020-02-02", "Late"),
            ("S1", "C1", "2020-02-03", None),
            ("S1", "C1", "2020-02-03", "Absent"),
            ("S1 ", "C1", "2020-02-03", "Present"),
        ],
    ),
    "feedback_responses": (
        "student_id course_id faculty_id semester_id rating comment_text",
        [
            ("S1", "C1", "F1", "SEM1", 6, None),
            ("S2", "C1", "F2", "SEM2", 3, "ok"),
            ("S2", "C1", "F1", "SEM999", 0, "ok"),
            ("S3", "C2", "F2", "SEM2", None, "ok"),
        ],
    ),
    "student_dropout_log": (
        "student_id dropout_date reason last_semester",
        [
            ("S2", "2020-05-10", None, "SEM1"),
            ("S2", "2020-05-11", "Transfer", "SEM000"),
        ],
    ),
}

# Expected fact rows, excluding fact_id. S1 has one row per exam and S2 one per dropout record.
# S9 (not in students) and C3 (no faculty assignment) are dropped. S4 has no enrollments, but has
# the earliest admission date and therefore gets the first date key.
FACT_ROWS = [
    ("S1", "C1", "F1", "SEM1", 3, 45.0, 0.75, 1.5, 0),
    ("S1", "C1", "F1", "SEM1", 3, 45.0, 0.75, 1.5, 0),
    ("S2", "C1", "F1", "SEM1", 2, 0.0, None, -1.5, 0),
    ("S2", "C1", "F1", "SEM1", 2, 0.0, None, -1.5, 1),
    ("S3", "C2", "F2", "SEM2", None, 0.0, None, None, 0),
]


def tables() -> dict[str, list[tuple]]:
    return {name: build_raw_rows(name, *sheet) for name, sheet in SHEETS.items()}


def make_workbook(header=lambda column: column) -> bytes:
    return build_xlsx(
        {
            name: [map(header, columns.split()), *rows]
            for name, (columns, rows) in SHEETS.items()
        }
    )
