from datetime import date

import pytest
from pyspark.sql.functions import lit

from starforge.plans.clean import build_clean_views
from starforge.plans.cleaners import CLEANERS
from starforge.schemas import CLEAN_SCHEMAS
from tests.support import assert_rows_equal, make_raw_df

# Per table: the columns under test, the raw rows in file order, and the expected clean rows.
CASES = {
    "attendance_records": (
        "student_id session_date attendance_status",
        [
            ("S1", "bad", None),
            ("S1", "bad", " p"),
            ("S1", "worse", "A"),
            ("S1 ", "worse", "A"),
            ("S2", "2020-01-02 08:00:00", "  "),
            ("S2", "2020-01-02", "Late"),
        ],
        [("S1", None, "PRESENT"), ("S1", None, "ABSENT"), ("S2", date(2020, 1, 2), "")],
    ),
    "classrooms": (
        "capacity resource_type",
        [
            (20, "Lab"),
            (30, "Lab"),
            (40, "Class"),
            (0, "Class"),
            (30, None),
            (21, ""),
            (None, None),
        ],
        [
            (20, "Lab"),
            (30, "Lab"),
            (40, "Class"),
            (30, "Class"),
            (21, "Lab"),
            (None, None),
        ],
    ),
    "course_prerequisites": (
        "course_id prerequisite_course_id",
        [
            ("C1", "C2"),
            ("C1", "C2"),
            ("C1 ", "C2"),
            ("C1", " C1"),
            (None, None),
            (" ", "  "),
        ],
        [("C1", "C2"), ("C1", "C2"), (None, None)],
    ),
    "courses": (
        "course_id credits title",
        [("C1", 2, None), ("C1", 5, "Law"), ("C1 ", -1, " Art"), ("C3", None, " ")],
        [("C1", 2.0, "Unknown Title"), ("C1 ", 3.5, "Art"), ("C3", None, "")],
    ),
    "departments": (
        "department_name",
        [(None,), ("N/A",), (" CS ",), ("CS",), ("  ",)],
        [("Unknown",), ("CS",), ("",)],
    ),
    "exam_results": (
        "exam_type score",
        [(" MID", -5), ("midterm", -3), ("oral", 109), (None, None)],
        [("Midterm", 0), ("Unknown", 109), ("Unknown", None)],
    ),
    "exam_schedule": (
        "exam_id room_id exam_type",
        [
            ("E1", " INVALID_ROOM", "Quiz"),
            ("E2 ", None, "take-home quiz"),
            ("E3", "R1", None),
        ],
        [("E2 ", None, "Take-Home Quiz"), ("E3", "R1", "Unknown Type")],
    ),
    "faculties": (
        "specialization hire_date",
        [(None, "2020-01-02"), (" A.I", "bad")],
        [("Unknown", date(2020, 1, 2)), ("A.I", None)],
    ),
    "faculty_course_assignments": (
        "teaching_role",
        [
            ("TA",),
            ("teaching assistant",),
            ("Ta",),
            (None,),
            (" nan ",),
            ("INSTRUCTOR ",),
        ],
        [("Teaching Assistant",), ("Ta",), ("Unknown",), ("Instructor",)],
    ),
    "feedback_responses": (
        "semester_id rating comment_text",
        [
            ("SEM1", 6, None),
            ("SEM99", 0, " ok "),
            ("SEM999", 3, "x"),
            ("SEM1", None, "x"),
        ],
        [("SEM1", 6, "No Comment"), ("SEM99", 0, "ok")],
    ),
    "grades": (
        "score_range",
        [(" 90-100 ",), ("99-1",), ("90+",), ("1000-1",), ("80 - 89",), (None,)],
        [("90-100",), ("99-1",)],
    ),
    "semesters": (
        "term",
        [(" Sprng",), ("spring",), ("late FALL",), (None,)],
        [("Spring",), ("Spring",), ("Late fall",), (None,)],
    ),
    "student_course_enrollments": (
        "semester_id enrollment_status",
        [
            ("SEM1", "Active"),
            ("SEM1 ", "active"),
            ("SEM999", None),
            ("sem1", "x"),
            (None, "x"),
        ],
        [("SEM1", "Active"), ("SEM1", "active"), ("SEM999", "Unknown")],
    ),
    "student_dropout_log": (
        "last_semester reason",
        [("SEM000", None), ("sem1", "x"), (None, "x")],
        [("SEM000", "Unknown")],
    ),
    "students": (
        "gender dob",
        [(" F", "31/02/2000"), ("m", "03/02/2000"), ("O", None), ("Other", "")],
        [("Female", None), ("Unknown", date(2000, 2, 3)), ("Other", None)],
    ),
}


@pytest.mark.parametrize("table", CLEANERS)
def test_cleaner_rules(spark, table):
    columns, raw_rows, expected = CASES[table]
    clean_df = CLEANERS[table](make_raw_df(spark, table, columns, *raw_rows))
    assert clean_df.schema.toNullable() == CLEAN_SCHEMAS[table]
    assert_rows_equal(clean_df.select(*columns.split()), expected)


def test_unknown_columns_pass_through(spark):
    for table, (columns, rows, _) in CASES.items():
        raw_df = make_raw_df(spark, table, columns, *rows).withColumn(
            "campus", lit("North")
        )
        assert CLEANERS[table](raw_df).columns == [
            *CLEAN_SCHEMAS[table].names,
            "campus",
        ]


def test_clean_views_nullify_values_that_strip_to_null_markers(spark):
    raw_dfs = {
        "departments": make_raw_df(
            spark, "departments", "department_name", (" ",), (" NA ",)
        )
    }
    assert_rows_equal(
        build_clean_views(raw_dfs)["departments"].select("department_name"),
        [(None,), (None,)],
    )
