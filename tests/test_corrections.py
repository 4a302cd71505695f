from datetime import date

from starforge.plans.clean import build_clean_views
from starforge.plans.corrections import IncrementalStarSchema
from starforge.plans.history import build_student_history
from starforge.schemas import FACT_TABLE
from starforge.sources.tables import raw_tables
from tests import small_campus
from tests.support import (
    assert_rows_equal,
    build_raw_rows,
    make_raw_df,
    write_data_folder,
)

FIRST_STUDENT, _, *OTHERS = small_campus.FACT_ROWS


def test_corrections_update_only_affected_rows_and_keys(spark, tmp_path_factory):
    def apply_corrections(**overrides):
        data_dir = write_data_folder(
            tmp_path_factory.mktemp("campus"), tables | overrides
        )
        return star.update(build_clean_views(raw_tables(spark, data_dir)))

    def collect_facts_by_id():
        return {row[0]: tuple(row[1:]) for row in star.tables()[FACT_TABLE].collect()}

    tables = small_campus.tables()
    star = IncrementalStarSchema(spark, str(tmp_path_factory.mktemp("star")))
    assert_rows_equal(
        apply_corrections(), [(*FIRST_STUDENT, 0, 2), *((*row, 0, 1) for row in OTHERS)]
    )
    original = collect_facts_by_id()
    assert sorted(original) == [1, 2, 3, 4, 5]

    # Corrections: S1 has a single exam with the same mean score, and S3 has the earliest admission date.
    single_exam = build_raw_rows(
        "exam_results", "student_id course_id score", [("S1", "C1", 45)]
    )
    columns, student_rows = small_campus.SHEETS["students"]
    students = build_raw_rows(
        "students", columns, (dict(student_rows) | {"S3": "2010-02-03"}).items()
    )
    undated_row = OTHERS[-1]
    dated_row = (*OTHERS[-1][:4], 4, *OTHERS[-1][5:])
    changes_df = apply_corrections(exam_results=single_exam, students=students)
    assert_rows_equal(
        changes_df, [(*FIRST_STUDENT, 2, 1), (*undated_row, 1, 0), (*dated_row, 0, 1)]
    )
    corrected = collect_facts_by_id()
    assert corrected.pop(6) == dated_row
    assert len(corrected) == 3 and corrected.items() <= original.items()
    assert (4, 3, 2, 2010) in star.tables()["dim_date"].collect()
    assert apply_corrections(exam_results=single_exam, students=students).isEmpty()

    apply_corrections()
    restored = collect_facts_by_id()
    assert_rows_equal(restored.values(), small_campus.FACT_ROWS)
    assert restored.keys() - corrected.keys() == {7, 8}


def test_student_history_adds_version_for_each_change_including_reverts(spark):
    rows = [
        (9, "S1", "Ann", "3/2/2001"),
        (2, "S1", "Ann", "2001-02-03"),
        (3, " S1", "Ann ", "03/02/2001"),
        (5, "S1", "Ann", None),
        (6, "S1", "Ann", "never"),
        (4, "S2", "Ann", "2001-02-03"),
        (7, " ", "Nobody", None),
    ]
    students_df = make_raw_df(
        spark, "students", "row_id student_id full_name dob", *rows
    )
    history_df = build_student_history(students_df)
    dob = date(2001, 2, 3)
    assert_rows_equal(
        history_df[
            "student_id",
            "version_no",
            "dob",
            "valid_from_row",
            "valid_to_row",
            "is_current",
        ],
        [
            ("S1", 1, dob, 2, 5, False),
            ("S1", 2, None, 5, 9, False),
            ("S1", 3, dob, 9, None, True),
            ("S2", 1, dob, 4, None, True),
        ],
    )
