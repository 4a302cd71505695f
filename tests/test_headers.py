"""Tests for schema drift: sheets whose columns differ from the declared schema."""

import pytest
from pyspark.sql.functions import explode, lit

from starforge import cli
from starforge.plans.build import WarehouseBuild
from starforge.plans.clean import build_clean_views
from starforge.quality.headers import audit_headers, stray_cells
from starforge.schemas import FACT_TABLE, STAR_SCHEMAS
from starforge.sources.csv_files import read_raw_csv_tables
from starforge.sources.tables import raw_tables
from starforge.sources.workbooks import decode_workbooks
from starforge.storage import stage
from tests.support import assert_rows_equal, make_raw_df
from tests.workbook_files import make_delivery, build_xlsx

# Undeclared headers that need escaping or may collide, mapped to their expected column names.
EDGE_CASE_HEADERS = {
    "e.mail `work`": "e.mail `work`",
    "DEPARTMENT_ID": "DEPARTMENT_ID#2",
    "row_id": "row_id#2",
    "date_id": "date_id",
    "copies": "copies",
}
EXTRA_VALUES = [" a@example.org", "x", "7", "8", "9"]
SHEETS = {
    "students": [["student_id", *EDGE_CASE_HEADERS], ["S1", *EXTRA_VALUES]],
    "courses": [
        ["course_id", *EDGE_CASE_HEADERS],
        ["C1", *EXTRA_VALUES],
        ["C1", "later"],
    ],
    "exam_results": [["student_id", "score", "Attempt"], ["S1", 50, 1], ["S1", 50, 2]],
}


def test_undeclared_columns_propagate_from_workbooks_through_csv_to_dimensions(
    spark, tmp_path
):
    extract_build, clean_build, transform_build = (
        WarehouseBuild(spark, f"{tmp_path}/{name}") for name in "abc"
    )
    extract_build.extract(make_delivery(spark, (1, "north", build_xlsx(SHEETS))))
    assert extract_build.raw_tables()["students"].columns[-5:] == list(
        EDGE_CASE_HEADERS.values()
    )
    assert_rows_equal(
        extract_build.raw_tables()["exam_results"].select("Attempt"), [("1",), ("2",)]
    )
    extract_build.export_csv("raw", f"{tmp_path}/raw")
    clean_build.clean(read_raw_csv_tables(spark, f"{tmp_path}/raw"))
    clean_build.export_csv("clean", f"{tmp_path}/clean")
    cli.main(["transform", transform_build.folder, "--clean-csv", f"{tmp_path}/clean"])
    exams_df = spark.read.parquet(f"{transform_build.folder}/clean/exam_results_clean")
    assert_rows_equal(exams_df.select("score", "Attempt"), [(50, "1"), (50, "2")])
    star = transform_build.star_tables()
    for name in ("dim_students", "dim_courses"):
        assert star[name].columns == [
            *STAR_SCHEMAS[name].names,
            *EDGE_CASE_HEADERS.values(),
        ]
        assert [list(row[-5:]) for row in star[name].collect()] == [EXTRA_VALUES]
    assert star[FACT_TABLE].columns == STAR_SCHEMAS[FACT_TABLE].names


def test_rows_differing_only_in_undeclared_parquet_column_are_not_deduplicated(
    spark, folder, caplog
):
    exams_df = make_raw_df(spark, "exam_results", "score", (50,)).drop("max_score")
    exams_df.withColumn("attempt", explode(lit([1, 2]))).write.parquet(
        f"{folder}/exam_results.parquet"
    )
    clean_df = build_clean_views(raw_tables(spark, folder))["exam_results"]
    assert_rows_equal(clean_df.select("score", "max_score"), [(50, None)] * 2)
    assert (
        "exam_results lacks these columns, which read as null: max_score" in caplog.text
    )


def test_missing_csv_column_is_logged(spark, tmp_path, caplog):
    (tmp_path / "attendance_records_raw.csv").write_text(
        "student_id,course_id,Date,status\n"
    )
    assert (
        "status"
        in read_raw_csv_tables(spark, str(tmp_path))["attendance_records"].columns
    )
    assert caplog.messages == [
        "attendance_records lacks these columns, which read as null: attendance_status"
    ]


@pytest.fixture(scope="module")
def untidy(spark):
    rows = [
        [None, "a", "a", " ", "A", None, "b"],
        ["left", 1, 2, 3, "NA", None, None, "right", "NA"],
        [None, 4, None],
    ]
    sheets = {"T": rows, "headless": [[], ["x"]], "empty": []}
    workbooks_df = make_delivery(
        spark, (1, "north", build_xlsx(sheets)), (2, "north", None)
    )
    return stage(decode_workbooks(workbooks_df), "sheets")


def test_header_audit_reports_every_used_and_missing_column(untidy):
    assert_rows_equal(
        audit_headers(untidy, {"t": ["a", "b", "c"], "empty": ["a"]}).drop(
            "workbook_id"
        ),
        [
            (1, 1, "", "t", "blank", 1),
            (1, 2, "a", "t", "expected", 2),
            (1, 3, "a", "t", "repeated", 1),
            (1, 4, " ", "t", "blank", 1),
            (1, 5, "A", "t", "unknown", 0),
            (1, 7, "b", "t", "expected", 0),
            (1, 8, "", "t", "blank", 1),
            (1, 9, "", "t", "blank", 0),
            (1, 0, "c", "t", "missing", 0),
            (2, 1, "", "headless", "blank", 1),
            (3, 0, "a", "empty", "missing", 0),
        ],
    )


def test_finds_unmapped_cells_under_blank_or_duplicate_headers(untidy):
    first_sheet_cells = {1: "left", 3: "2", 4: "3", 8: "right", 9: "NA"}
    expected = [
        *((1, 1, 2, *cell) for cell in first_sheet_cells.items()),
        (1, 2, 2, 1, "x"),
    ]
    assert_rows_equal(stray_cells(untidy), expected)
