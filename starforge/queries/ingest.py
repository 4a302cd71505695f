"""Workbook and CSV ingestion jobs."""

from pyspark.sql import DataFrame, SparkSession

from starforge.plans.extract import RawLayer, route_sheets
from starforge.quality.balances import reconcile_extract
from starforge.quality.headers import audit_headers, stray_cells
from starforge.queries.folders import resolve_output_folder
from starforge.schemas import RAW_SCHEMAS
from starforge.sinks.files import write_csv, write_parquet
from starforge.sources.csv_files import read_csv
from starforge.sources.csv_lines import read_records
from starforge.sources.tables import read_table
from starforge.sources.workbooks import decode_workbooks, scan_workbooks
from starforge.storage import stage


def workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every sheet of every readable workbook as rows of text cells."""
    return scan_workbooks(read_table(spark, data_dir, "workbooks"))


def sheet_routing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sheet's target table, along with superseded sheets and failed workbooks."""
    sheet_metadata_df = decode_workbooks(
        read_table(spark, data_dir, "workbooks"), with_rows=False
    )
    return route_sheets(stage(sheet_metadata_df, "sheet-entries"))


def sheet_header_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report missing, unknown, duplicate and blank headers, and write unmapped cells to Parquet."""
    decoded_df = stage(
        decode_workbooks(read_table(spark, data_dir, "workbooks")), "sheets"
    )
    write_parquet(
        stray_cells(decoded_df), f"{resolve_output_folder(spark, out_dir)}/stray_cells"
    )
    return audit_headers(decoded_df)


def extract_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one raw CSV table per sheet name and return reconciliation totals for the files."""
    output_folder = resolve_output_folder(spark, out_dir)
    raw_layer = RawLayer(spark, f"{output_folder}/raw")
    raw_layer.extract(read_table(spark, data_dir, "workbooks"))
    return reconcile_extract(spark, raw_layer.export_csv(output_folder))


def csv_scan(
    spark: SparkSession, data_dir: str, table: str = "classrooms"
) -> DataFrame:
    """Parse the CSV lines of one raw table into typed columns."""
    lines_df = read_table(spark, data_dir, "extract_lines")
    return read_records(lines_df, f"{table}_raw.csv", RAW_SCHEMAS[table])


def csv_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the feedback responses, including free-text comments, to CSV and read them back."""
    path = f"{resolve_output_folder(spark, out_dir)}/feedback_responses_raw"
    write_csv(read_table(spark, data_dir, "feedback_responses"), path)
    return read_csv(spark, path, RAW_SCHEMAS["feedback_responses"])
