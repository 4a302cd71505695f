import csv
import os
import zipfile
from collections import Counter
from datetime import date
from io import BytesIO

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starforge.plans.extract import RawLayer
from starforge.quality.balances import reconcile_extract
from starforge.queries import ingest, streams
from starforge.session import session_settings
from starforge.sources import sheet_batches
from starforge.sources.csv_files import read_raw_csv_tables
from starforge.sources.workbooks import (
    read_workbook_files,
    read_workbook_folder,
    scan_workbooks,
)
from starforge.sources.xlsx import Workbook
from tests.support import assert_rows_equal
from tests.workbook_files import RawSheetXml, make_delivery, build_xlsx

SHARED_STRINGS = (
    "<t> a </t>",
    "<r><t>b</t></r><r><t>c</t></r><rPh><t>hint</t></rPh>",
    "<t>_x000D_</t>",
)


def cell_text(cell_xml: str, properties_xml: str = "") -> str | None:
    ((_, rows),) = Workbook(
        build_xlsx(
            {"s": RawSheetXml(f"<row>{cell_xml}</row>")}, SHARED_STRINGS, properties_xml
        )
    ).sheets()
    return next(rows)[1].get(0)


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        ('<c t="s"><v>0</v></c>', " a "),
        ('<c t="s"><v>1</v></c>', "bc"),
        ('<c t="s"><v>2</v></c>', "\r"),
        ('<c t="str"><f>A2</f><v>x</v></c>', "x"),
        ('<c t="b"><v>1</v></c>', "True"),
        ('<c t="e"><v>#DIV/0!</v></c>', None),
        ('<c t="d"><v>2020-01-02T03:04:05</v></c>', "2020-01-02"),
        ('<c s="1"/>', None),
        ("<c><v>24.0</v></c>", "24"),
        ("<c><v>-100</v></c>", "-100"),
        ("<c><v>-0</v></c>", "0"),
        ("<c><v>3.6000000000000001</v></c>", "3.6"),
        ("<c><v>1E-7</v></c>", "0.0000001"),
        ('<c s="1"><v>43831.75</v></c>', "2020-01-01"),
        ('<c s="2"><v>59</v></c>', "1900-02-28"),
        ('<c s="2"><v>61</v></c>', "1900-03-01"),
        ('<c s="2"><v>99999999</v></c>', "99999999"),
        ('<c s="3"><v>61</v></c>', "61"),
    ],
)
def test_cell_text(cell, text):
    assert cell_text(cell) == text


def test_supports_1904_date_system():
    assert (
        cell_text('<c s="1"><v>1</v></c>', '<workbookPr date1904="1"/>') == "1904-01-02"
    )


def test_scan_aligns_cells_with_headers(spark):
    rows = [["a", "b", "c"], [None, date(2020, 1, 2), "NA"], [" x", "tbd", 7, "beyond"]]
    sparse_sheet = RawSheetXml(
        '<row r="1"><c r="AA1"><v>5</v></c></row><row r="9"><c r="AA9"><v>6</v></c></row>'
    )
    content = build_xlsx(
        {" One ": rows, "header only": [["a"]], "blank": [], "sparse": sparse_sheet}
    )
    assert_rows_equal(
        scan_workbooks(make_delivery(spark, (4, "north", content))),
        [
            (4, " One ", 2, ["a", "b", "c"], [None, "2020-01-02", None]),
            (4, " One ", 3, ["a", "b", "c"], [" x", "tbd", "7"]),
            (4, "sparse", 9, ["5"], ["6"]),
        ],
    )


@pytest.mark.parametrize(
    ("last_sheet", "row_numbers"), [([], range(2, 22)), (RawSheetXml("<row>"), [])]
)
def test_decode_is_atomic_when_workbook_exceeds_buffer_limit(
    monkeypatch, last_sheet, row_numbers
):
    monkeypatch.setattr(sheet_batches, "BATCH_ROWS", 3)
    monkeypatch.setattr(sheet_batches, "HELD_BATCHES", 2)
    content = build_xlsx({"long": [["x"]] * 21, "last": last_sheet})
    input_batch = pa.record_batch(
        {"workbook_id": [1], "folder": ["north"], "file_bytes": [content]}
    )
    decoded = pa.Table.from_batches(
        sheet_batches.decode([input_batch], frozenset(), with_rows=True)
    )
    assert decoded["row_no"].drop_null().to_pylist() == list(row_numbers)


@pytest.fixture(scope="module")
def layer(spark, tmp_path_factory):
    valid_xlsx = build_xlsx(
        {"Grades": [["grade"], ["old"]], "../My  Note": [["x", "X", "a.b"], [1, 2, 3]]}
    )
    # Intentionally corrupt inputs: workbook 5 is truncated, and 6 has malformed XML after a valid first sheet.
    malformed_xlsx = build_xlsx(
        {"grades": [["grade"], ["lost"]], "rest": RawSheetXml("<row>")}
    )
    workbooks_df = make_delivery(
        spark,
        (1, "north", valid_xlsx),
        (
            2,
            "north",
            build_xlsx(
                {"GRADES": [["stale"]], " grades ": [["gpa", "grade"], [4, " A"]]}
            ),
        ),
        (
            3,
            "south",
            build_xlsx({"grades": [["grade", "remark"], ["B", "é"], ["B", None]]}),
        ),
        (4, "south", None),
        (5, "south", valid_xlsx[:200]),
        (6, "south", malformed_xlsx),
    )
    raw_layer = RawLayer(spark, str(tmp_path_factory.mktemp("raw")))
    raw_layer.extract(
        make_delivery(spark, (9, "earlier", build_xlsx({"students": [["dob"], ["x"]]})))
    )
    raw_layer.extract(workbooks_df)
    return raw_layer


def test_routing_uses_latest_sheet_per_folder_and_table(layer):
    assert_rows_equal(
        layer.routing().drop("sheet_name"),
        [
            (1, 1, "north", "grades", 1, "replaced"),
            (1, 2, "north", "../my__note", 1, "used"),
            (2, 1, "north", "grades", 0, "replaced"),
            (2, 2, "north", "grades", 1, "used"),
            (3, 1, "south", "grades", 2, "used"),
            (4, 0, "south", None, 0, "missing"),
            (5, 0, "south", None, 0, "unreadable"),
            (6, 0, "south", None, 0, "unreadable"),
        ],
    )


def test_raw_tables_exclude_superseded_sheets(layer):
    raw_tables = layer.tables()
    assert_rows_equal(
        raw_tables["grades"].select("grade", "gpa"),
        [(" A", 4.0), ("B", None), ("B", None)],
    )
    assert raw_tables["students"].isEmpty()


def test_export_merges_headers_and_prevents_path_traversal(spark, layer, tmp_path):
    reconciliation_df = reconcile_extract(spark, layer.export_csv(f"{tmp_path}/csv"))
    assert os.listdir(tmp_path) == ["csv"]
    assert (tmp_path / "csv" / "grades_raw").is_dir()
    expected = [("grades", "grade", 3, 3, 2, 4), ("grades", "gpa", 3, 1, 1, 1)]
    expected += [("grades", "remark", 3, 1, 1, 1)]
    expected += [("../my__note", header, 1, 1, 1, 1) for header in ("x", "X", "a.b")]
    assert_rows_equal(reconciliation_df, expected)


def test_records_error_cause_for_unreadable_workbooks(layer):
    causes = {row.workbook_id: row.cause for row in layer.skipped().collect()}
    assert (
        causes[4] is None
        and causes[5].startswith("BadZipFile")
        and "ParseError" in causes[6]
    )


def test_export_handles_many_sheets_and_long_names_with_bounded_job_count(
    spark, tmp_path
):
    sheet_names = [
        "課" * 31,
        "課" * 300,
        "課" * 301,
        "a/b=c%",
        *(f"note_{n}" for n in range(300)),
    ]
    sheets = {
        name: [["to", "text"], [None, f'say "{name}",\nplease']] for name in sheet_names
    }
    extra_sheets = {
        "note_0": [["by"], ["me"]],
        "bare": [["x"]],
        "grades": [["gpa", "GPA"], [1, 22]],
    }
    raw_layer = RawLayer(spark, f"{tmp_path}/raw")
    raw_layer.extract(
        make_delivery(
            spark,
            (1, "north", build_xlsx(sheets)),
            (2, "south", build_xlsx(extra_sheets)),
        )
    )
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    baseline_job_id = max(get_job_ids())
    reconciliation_rows = reconcile_extract(
        spark, raw_layer.export_csv(f"{tmp_path}/csv")
    ).collect()
    assert max(get_job_ids()) - baseline_job_id < 60
    totals = {
        row[:2]: (row.row_count, row.filled_count, row.total_chars)
        for row in reconciliation_rows
    }
    assert all(
        totals[name, "text"] == (1, 1, len(sheets[name][1][1]))
        for name in sheet_names[:4]
    )
    assert (totals["note_0", "by"], totals["note_0", "to"]) == ((2, 1, 2), (2, 0, 0))
    assert (totals["bare", "x"], totals["grades", "GPA"]) == ((0, 0, 0), (1, 1, 2))
    assert len(totals) == 2 * len(sheet_names) + 4
    path = max(
        tmp_path.glob(f"csv/other_sheets/table={sheet_names[0]}_raw/part-*"),
        key=os.path.getsize,
    )
    with path.open(newline="") as file:
        assert list(csv.reader(file)) == [
            ["to", "text"],
            ["", sheets[sheet_names[0]][1][1]],
        ]


def test_exported_part_files_preserve_delivery_order(spark, tmp_path):
    def build_students_xlsx(start_id):
        return build_xlsx(
            {
                "students": [
                    ["student_id"],
                    *([n] for n in range(start_id, start_id + 40)),
                ]
            }
        )

    raw_layer = RawLayer(spark, f"{tmp_path}/raw")
    raw_layer.extract(
        make_delivery(
            spark,
            (10, "north", build_students_xlsx(40)),
            (9, "south", build_students_xlsx(0)),
        )
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        raw_layer.export_csv(f"{tmp_path}/csv")
    students_df = read_raw_csv_tables(spark, f"{tmp_path}/csv")["students"]
    assert len(students_df.inputFiles()) > 1
    assert [
        int(row.student_id) for row in students_df.orderBy("row_id").collect()
    ] == list(range(80))


def test_read_workbook_files_preserves_order_and_reports_missing_files(spark, tmp_path):
    for name in ("b [2].xlsx", "a.xlsx"):
        (tmp_path / name).write_bytes(name.encode())
    paths = [f"{tmp_path}/{name}" for name in ("b [2].xlsx", "absent.xlsx", "a.xlsx")]
    assert_rows_equal(
        read_workbook_files(spark, paths).drop("folder"),
        [
            (1, "b [2].xlsx", b"b [2].xlsx"),
            (2, "absent.xlsx", None),
            (3, "a.xlsx", b"a.xlsx"),
        ],
    )


def test_read_workbook_folder_orders_by_modification_time(spark, tmp_path):
    for arrival_order, name in enumerate(
        ["south/z.xlsx", "north/a.XLSX", "north/notes.txt"], 1
    ):
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(b"x")
        os.utime(path, (arrival_order * 1000, arrival_order * 1000))
    assert_rows_equal(
        read_workbook_folder(spark, str(tmp_path)).drop("file_bytes"),
        [
            (1, f"file:{tmp_path}/south", "z.xlsx"),
            (2, f"file:{tmp_path}/north", "a.XLSX"),
        ],
    )


def test_sample_workbooks_reconcile_across_scan_export_and_stream(spark, medium_data):
    source_row_counts = Counter()
    for workbook in pq.read_table(f"{medium_data}/workbooks.parquet").to_pylist():
        buffer = BytesIO(workbook["file_bytes"] or b"")
        if zipfile.is_zipfile(buffer):
            archive = zipfile.ZipFile(buffer)
            sheets = [
                archive.read(name)
                for name in archive.namelist()
                if "worksheets/" in name
            ]
            source_row_counts[workbook["workbook_id"]] = sum(
                xml.count(b"<row ") - 1 for xml in sheets
            )
    scanned_rows = ingest.workbook_scan(spark, medium_data).collect()
    assert Counter(row.workbook_id for row in scanned_rows) == +source_row_counts

    used_sheets = (
        ingest.sheet_routing_report(spark, medium_data)
        .filter("outcome = 'used'")
        .collect()
    )
    cells_by_column, expected_sheet_stats = {}, []
    for sheet in used_sheets:
        rows = [
            row
            for row in scanned_rows
            if row[:2] == (sheet.workbook_id, sheet.sheet_name)
        ]
        cells = [
            cell
            for row in rows
            for cell in zip(row.column_names, row.cells, strict=True)
        ]
        for header, text in cells:
            cells_by_column.setdefault((sheet.table_name, header), []).append(text)
        non_null_count = sum(text is not None for _, text in cells)
        expected_sheet_stats.append(
            (
                sheet.folder,
                sheet.table_name,
                sheet.workbook_id,
                len(rows),
                non_null_count,
            )
        )
    expected_column_stats = []
    for column_key, cells in cells_by_column.items():
        non_null_values = [text for text in cells if text is not None]
        expected_column_stats.append(
            (
                *column_key,
                len(cells),
                len(non_null_values),
                len(set(non_null_values)),
                sum(map(len, non_null_values)),
            )
        )
    assert_rows_equal(
        ingest.extract_workbooks(spark, medium_data).filter("row_count > 0"),
        expected_column_stats,
    )
    assert_rows_equal(
        streams.stream_workbook_ingest(spark, medium_data), expected_sheet_stats
    )
