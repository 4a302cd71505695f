import csv
from itertools import product
from pathlib import Path

import pytest

from starforge.schemas import INT, TEXT, make_schema
from starforge.session import session_settings
from starforge.sinks.catalog import Warehouse
from starforge.sinks.files import write_csv
from starforge.sinks.tolerant import (
    validate_files,
    validate_lines,
    load_validated_records,
)
from starforge.sources.csv_files import read_raw_csv_tables, read_csv
from starforge.sources.csv_lines import read_records
from tests.support import assert_rows_equal, make_df

TARGET_SCHEMA = make_schema(id=INT, label=TEXT, amount=INT)

# Synthetic CSV lines; the last four are intentionally malformed.
LOAD_LINES = ["id,label,amount", '1,"a, ""b""",3', '2,"NULL",4.0', "3,NA,", "3,NA,"]
LOAD_LINES += ["4,x,oops", "5,short", "6,x,1,extra", "7,x,1,"]
EXPECTED_LOADED = [(1, 'a, "b"', 3), (2, None, 4), (3, "NA", None), (3, "NA", None)]
EXPECTED_REJECTED = [
    ("4,x,oops", "bad_value"),
    *((line, "field_count") for line in LOAD_LINES[-3:]),
]


def make_lines_df(spark, lines):
    rows = [(line_no, "t.csv", line_no, line) for line_no, line in enumerate(lines, 1)]
    other_file_row = (0, "other.csv", 2, "9,x,9")
    schema = "line_id bigint, file_name string, line_no int, csv_text string"
    return make_df(spark, schema, *rows, other_file_row)


def test_round_trip_preserves_special_characters(spark, folder):
    texts = [
        "".join(chars)
        for n in (1, 2, 3)
        for chars in product('a ,"\\\n\r#\x00課', repeat=n)
    ]
    rows = [
        (text, index, text)
        for index, text in enumerate([*texts, None, "long " * 50_000])
    ]
    df = make_df(spark, "a string, n int, b string", *rows)
    write_csv(df.limit(1), folder)
    write_csv(df, folder)
    assert_rows_equal(read_csv(spark, folder, df.schema), rows)


def test_output_is_readable_by_standard_csv_reader(spark, folder):
    write_csv(
        make_df(spark, "a string, b string", (' x,"y"\\\nz ', None)).coalesce(1), folder
    )
    (path,) = Path(folder).glob("*.csv")
    with path.open(newline="") as file:
        assert list(csv.reader(file)) == [["a", "b"], [' x,"y"\\\nz ', ""]]


def test_write_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep")
    for path in (tmp_path, notes_path):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write_csv(make_df(spark, "a string"), str(path))
    assert notes_path.read_text() == "keep"


def test_single_column_round_trip_keeps_null_and_blank_rows(spark, folder):
    df = make_df(spark, "a string", (None,), (" ",), ("N/A",), ("a",))
    write_csv(df, folder)
    assert_rows_equal(
        read_csv(spark, folder, df.schema), [(None,), (" ",), (None,), ("a",)]
    )


def test_read_records_pads_short_rows_and_drops_rows_with_extra_fields(spark):
    lines_df = make_lines_df(spark, [*LOAD_LINES, "", " \t", '" ", b ,"N/A"'])
    expected = [
        (1, 'a, "b"', 3),
        (2, None, 4),
        (3, None, None),
        (3, None, None),
        (4, "x", None),
    ]
    expected += [(5, "short", None), (None, " b ", None)]
    assert_rows_equal(
        read_records(lines_df, "t.csv", TARGET_SCHEMA).drop("line_id"), expected
    )


@pytest.mark.parametrize("source", ["lines", "file"])
def test_load_appends_valid_rows_and_stores_rejects(spark, tmp_path, source):
    if source == "lines":
        validated_df = validate_lines(
            make_lines_df(spark, LOAD_LINES), "t.csv", TARGET_SCHEMA
        )
    else:
        (tmp_path / "t.csv").write_text("\n".join(LOAD_LINES))
        validated_df = validate_files(spark, f"{tmp_path}/t.csv", TARGET_SCHEMA)
    warehouse = Warehouse(f"load_{source}", f"{tmp_path}/warehouse")
    table = warehouse.ensure_table(spark, "t", TARGET_SCHEMA)
    for _ in range(2):
        rejects_df = load_validated_records(
            validated_df, table, warehouse.rejects_path("t")
        )
    assert_rows_equal(spark.table(table), EXPECTED_LOADED * 2)
    assert_rows_equal(rejects_df.select("csv_text", "reason"), EXPECTED_REJECTED)
    assert validated_df.filter("outcome = 'loaded'").count() == len(EXPECTED_LOADED)

    def read_rejects():
        return spark.read.parquet(warehouse.rejects_path("t")).select(
            "csv_text", "reason", "load"
        )

    assert_rows_equal(
        read_rejects(),
        [(*row, load_no) for row in EXPECTED_REJECTED for load_no in (1, 2)],
    )
    load_validated_records(
        validated_df, table, warehouse.rejects_path("t"), replace=True
    )
    assert_rows_equal(read_rejects(), [(*row, 1) for row in EXPECTED_REJECTED])


def test_line_exceeding_parser_column_limit_is_rejected_without_error(spark):
    validated_df = validate_lines(
        make_lines_df(spark, ["header", "1," * 50_000]), "t.csv", TARGET_SCHEMA
    )
    assert_rows_equal(validated_df.select("outcome"), [("field_count",)])


@pytest.mark.parametrize("multiline", [True, False])
def test_raw_csv_maps_columns_by_header_and_preserves_row_order(
    spark, tmp_path, multiline
):
    lines = [
        "Status,Date,Remark,StudentID",
        *(f"P,2020-01-01,x,S{n}" for n in range(500)),
    ]
    (tmp_path / "attendance_records_raw.csv").write_text(
        "\r\n".join(lines), encoding="utf-8-sig"
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        raw_dfs = read_raw_csv_tables(spark, str(tmp_path), multiline)
        rows = raw_dfs["attendance_records"].orderBy("row_id").drop("row_id").collect()
        num_partitions = raw_dfs["attendance_records"].rdd.getNumPartitions()
    assert rows == [(f"S{n}", None, "2020-01-01", "P", "x") for n in range(500)]
    assert (num_partitions == 1) == multiline
    assert raw_dfs["students"].isEmpty()


def test_missing_raw_folder_raises(spark, folder):
    with pytest.raises(FileNotFoundError):
        read_raw_csv_tables(spark, f"{folder}/absent")
