"""Data quality audits."""

from pyspark.sql import DataFrame, SparkSession

from starforge.quality import coverage, keys, losses, plausibility, values
from starforge.quality.quarantine import find_dropped_attendance
from starforge.queries.folders import (
    load_clean_tables,
    load_raw_tables,
    resolve_output_folder,
    load_declared_raw_tables,
)
from starforge.schemas import STAR_INPUTS
from starforge.sinks.files import write_parquet
from starforge.sources.tables import LazyTables, Tables

_LARGE_TABLES = ("attendance_records", "student_course_enrollments", "exam_results")


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw string column for nulls, null markers, padding, cardinality and length."""
    return values.profile_columns(_load_star_inputs(spark, data_dir))


def date_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and unparseable dates, and report the range of the parsed dates."""
    return values.audit_dates(_load_star_inputs(spark, data_dir))


def label_variant_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw label in the recoded columns with its standardised label."""
    return values.profile_labels(load_declared_raw_tables(spark, data_dir))


def cleaning_rule_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped by each cleaning rule, separating invalid rows from duplicates."""
    return losses.count_dropped_rows_by_rule(load_raw_tables(spark, data_dir))


def attendance_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the attendance rows dropped during cleaning, each with its rejection reason."""
    dropped_df = find_dropped_attendance(
        load_declared_raw_tables(spark, data_dir)["attendance_records"]
    )
    return write_parquet(
        dropped_df, f"{resolve_output_folder(spark, out_dir)}/attendance_quarantine"
    )


def orphan_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find student, course and faculty foreign keys with no matching dimension row."""
    return keys.find_orphan_keys(load_clean_tables(spark, data_dir))


def dimension_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate dimension keys, which cause join fan-out."""
    return keys.find_key_conflicts(load_clean_tables(spark, data_dir))


def duplicate_student_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people who may be registered under two student ids."""
    return keys.find_duplicate_students(load_clean_tables(spark, data_dir)["students"])


def fact_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure join fan-out in the fact table per course and semester."""
    return keys.compute_fact_fanout(load_clean_tables(spark, data_dir))


def unmatched_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List enrollments excluded from the fact table because no student or teacher matches."""
    return coverage.find_unmatched_enrollments(load_clean_tables(spark, data_dir))


def unenrolled_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attendance, exam and feedback records with no matching enrollment."""
    return coverage.find_activity_without_enrollment(load_clean_tables(spark, data_dir))


def exam_result_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the invalid and conflicting scores that remain after cleaning."""
    return plausibility.find_exam_anomalies(
        load_clean_tables(spark, data_dir)["exam_results"]
    )


def room_type_guess_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate room type imputation against the rooms whose type is known."""
    return plausibility.evaluate_room_type_imputation(
        load_declared_raw_tables(spark, data_dir)["classrooms"]
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find hot keys among the student and course ids of the large raw tables."""
    key_columns = dict.fromkeys(_LARGE_TABLES, ("student_id", "course_id"))
    return keys.find_hot_keys(
        load_declared_raw_tables(spark, data_dir), key_columns, share
    )


def _load_star_inputs(spark: SparkSession, data_dir: str) -> Tables:
    return LazyTables(STAR_INPUTS, load_declared_raw_tables(spark, data_dir).get)
