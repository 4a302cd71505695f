"""Streaming queries. Each replays a stored table in micro-batches, with a stop and a restart."""

from pyspark.sql import DataFrame, SparkSession

from starforge.queries.folders import load_clean_tables, resolve_output_folder
from starforge.schemas import CLEAN_SCHEMAS
from starforge.sources.tables import read_table
from starforge.streaming.attendance import AttendanceRates, WeeklyAttendance
from starforge.streaming.ingest import TolerantLoad, WorkbookIngest, compute_sheet_sizes
from starforge.streaming.records import CleanExamResults, EnrollmentBase
from starforge.streaming.replay import replay


def stream_workbook_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract incoming workbooks and return the size of each sheet's current version."""
    job = WorkbookIngest(spark, resolve_output_folder(spark, out_dir))
    return compute_sheet_sizes(replay(read_table(spark, data_dir, "workbooks"), job))


def stream_tolerant_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load incoming exam schedule lines exactly once, quarantining invalid lines."""
    output_folder = resolve_output_folder(spark, out_dir)
    job = TolerantLoad(
        spark, output_folder, "exam_schedule_raw.csv", CLEAN_SCHEMAS["exam_schedule"]
    )
    return replay(read_table(spark, data_dir, "extract_lines"), job)


def stream_clean_exam_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean, deduplicate and append incoming exam results."""
    job = CleanExamResults(spark, resolve_output_folder(spark, out_dir))
    return replay(read_table(spark, data_dir, "exam_results"), job)


def stream_enrollment_faculty(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the fact base incrementally from incoming enrollments."""
    job = EnrollmentBase(
        spark, resolve_output_folder(spark, out_dir), load_clean_tables(spark, data_dir)
    )
    return replay(read_table(spark, data_dir, "student_course_enrollments"), job)


def stream_attendance_rate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update attendance rates incrementally, handling late-arriving and duplicate records."""
    job = AttendanceRates(
        spark, resolve_output_folder(spark, out_dir), large_batches=True
    )
    return replay(read_table(spark, data_dir, "attendance_records"), job)


def stream_weekly_attendance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count attendance records per course and week, updating past weeks for late-arriving data."""
    job = WeeklyAttendance(spark, resolve_output_folder(spark, out_dir))
    return replay(read_table(spark, data_dir, "attendance_records"), job)
