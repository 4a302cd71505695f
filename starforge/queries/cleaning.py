"""Cleaning jobs. Tables are written as ``<table>_clean``; the rules are in ``plans.cleaners``."""

from pyspark.sql import DataFrame, SparkSession

from starforge.plans.clean import write_clean_layer
from starforge.plans.extract import RawLayer
from starforge.quality.balances import reconcile_clean_layer
from starforge.queries.folders import resolve_output_folder
from starforge.sources.csv_files import read_csv_tables
from starforge.sources.tables import raw_tables, read_table


def clean_all(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean all fifteen tables and reconcile input and output row counts."""
    raw = raw_tables(spark, data_dir)
    return reconcile_clean_layer(
        raw, write_clean_layer(spark, raw, resolve_output_folder(spark, out_dir))
    )


def clean_raw_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the workbooks to raw CSV, clean the exported tables and reconcile row counts."""
    output_folder = resolve_output_folder(spark, out_dir)
    raw_layer = RawLayer(spark, f"{output_folder}/raw")
    raw_layer.extract(read_table(spark, data_dir, "workbooks"))
    exported_tables = raw_layer.export_csv(output_folder).declared
    raw = read_csv_tables(spark, {table.name: table.path for table in exported_tables})
    return reconcile_clean_layer(raw, write_clean_layer(spark, raw, output_folder))


def clean_attendance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Standardise attendance statuses and keep the first record per student and session."""
    return _clean_table(spark, data_dir, out_dir, "attendance_records")


def clean_classrooms(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Drop zero-capacity rooms and impute missing room types from capacity."""
    return _clean_table(spark, data_dir, out_dir, "classrooms")


def clean_course_prerequisites(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remove duplicate and self-referencing prerequisites."""
    return _clean_table(spark, data_dir, out_dir, "course_prerequisites")


def clean_courses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fill missing course attributes and keep the first record per course."""
    return _clean_table(spark, data_dir, out_dir, "courses")


def clean_departments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fill missing department names and remove duplicates."""
    return _clean_table(spark, data_dir, out_dir, "departments")


def clean_exam_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clamp negative scores to zero, standardise exam types and remove duplicates."""
    return _clean_table(spark, data_dir, out_dir, "exam_results")


def clean_exam_schedule(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Drop exams that reference placeholder ids, parse dates and standardise exam types."""
    return _clean_table(spark, data_dir, out_dir, "exam_schedule")


def clean_faculties(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Standardise faculty records and remove duplicates."""
    return _clean_table(spark, data_dir, out_dir, "faculties")


def clean_faculty_course_assignments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Standardise teaching roles and remove duplicate assignments."""
    return _clean_table(spark, data_dir, out_dir, "faculty_course_assignments")


def clean_feedback_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Keep feedback with a rating and a well-formed semester id, and fill missing comments."""
    return _clean_table(spark, data_dir, out_dir, "feedback_responses")


def clean_grades(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Keep the grade bands whose score range is well formed."""
    return _clean_table(spark, data_dir, out_dir, "grades")


def clean_semesters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Correct term names and parse semester dates."""
    return _clean_table(spark, data_dir, out_dir, "semesters")


def clean_student_course_enrollments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Keep enrollments with a well-formed semester id and fill missing statuses."""
    return _clean_table(spark, data_dir, out_dir, "student_course_enrollments")


def clean_student_dropout_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Keep dropout records with a well-formed semester id and fill missing reasons."""
    return _clean_table(spark, data_dir, out_dir, "student_dropout_log")


def clean_students(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse birth and admission dates, standardise gender and remove duplicates."""
    return _clean_table(spark, data_dir, out_dir, "students")


def _clean_table(
    spark: SparkSession, data_dir: str, out_dir: str | None, table: str
) -> DataFrame:
    raw = raw_tables(spark, data_dir, [table])
    return write_clean_layer(spark, raw, resolve_output_folder(spark, out_dir))[table]
