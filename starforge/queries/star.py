"""Queries for the measures, dimensions and fact tables of the star schema."""

from pyspark.sql import DataFrame, SparkSession

from starforge.functions.nulls import is_missing
from starforge.operators.numbering import add_row_numbers
from starforge.plans import fact, measures
from starforge.plans.clean import read_clean_layer, write_clean_layer
from starforge.plans.dimensions import build_dimension
from starforge.plans.star import write_star
from starforge.quality.balances import reconcile_star
from starforge.queries.folders import load_clean_tables, resolve_output_folder
from starforge.schemas import FACT_TABLE, FACT_INPUTS, ROW_ID, STAR_INPUTS
from starforge.sinks.files import write_parquet
from starforge.sources.tables import raw_tables, read_table


def build_star(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the clean layer and star schema, and return reconciliation totals per star column."""
    output_folder = resolve_output_folder(spark, out_dir)
    write_clean_layer(
        spark, raw_tables(spark, data_dir, STAR_INPUTS), f"{output_folder}/clean"
    )
    clean_tables = read_clean_layer(spark, f"{output_folder}/clean")
    return reconcile_star(write_star(spark, clean_tables, f"{output_folder}/star"))


def fact_academic_engagement(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the fact table, with four measures for each enrollment and assigned teacher."""
    fact_df = fact.expand_fact_with_ids(
        fact.build_counted_fact(load_clean_tables(spark, data_dir, FACT_INPUTS))
    )
    return write_parquet(
        fact_df, f"{resolve_output_folder(spark, out_dir)}/{FACT_TABLE}"
    )


def fact_exam_driven(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a fact table that keeps every exam, even without a matching enrollment or teacher."""
    fact_df = fact.expand_fact_with_ids(
        fact.build_counted_exam_driven_fact(
            load_clean_tables(spark, data_dir, FACT_INPUTS)
        )
    )
    return write_parquet(
        fact_df, f"{resolve_output_folder(spark, out_dir)}/fact_exam_driven"
    )


def enrollment_faculty_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join enrollments of known students to their faculty assignments and admission date keys."""
    clean_tables = load_clean_tables(spark, data_dir)
    return fact.build_fact_base(
        clean_tables["student_course_enrollments"],
        clean_tables["faculty_course_assignments"],
        fact.build_student_date_keys(clean_tables["students"]),
    )


def attendance_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of recorded sessions that each student attended in each course."""
    return measures.compute_attendance_rates(
        load_clean_tables(spark, data_dir)["attendance_records"]
    )


def exam_score_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the student's mean score for the course to each exam result."""
    return measures.with_exam_average(
        load_clean_tables(spark, data_dir)["exam_results"]
    )


def feedback_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rating's deviation from its course mean."""
    responses = measures.compute_feedback_deviations(
        load_clean_tables(spark, data_dir)["feedback_responses"]
    )
    return responses.select(
        "student_id", "course_id", "rating", "course_mean", "feedback_deviation"
    )


def dropout_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag enrollments where the student dropped out after the semester ended."""
    clean_tables = load_clean_tables(spark, data_dir)
    return measures.flag_dropouts(
        clean_tables["student_course_enrollments"],
        clean_tables["student_dropout_log"],
        clean_tables["semesters"],
    )


def dim_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the student dimension."""
    return build_dimension(load_clean_tables(spark, data_dir), "dim_students")


def dim_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the course dimension."""
    return build_dimension(load_clean_tables(spark, data_dir), "dim_courses")


def dim_faculty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the faculty dimension."""
    return build_dimension(load_clean_tables(spark, data_dir), "dim_faculty")


def dim_semesters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the semester dimension."""
    return build_dimension(load_clean_tables(spark, data_dir), "dim_semesters")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the admission date dimension."""
    return build_dimension(load_clean_tables(spark, data_dir), "dim_date")


def dense_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive 1-based row numbers, in file order, to attendance rows with a status."""
    raw_df = read_table(spark, data_dir, "attendance_records")
    with_status_df = raw_df.filter(~is_missing(raw_df["attendance_status"]))
    numbered_df = add_row_numbers(
        with_status_df.select(ROW_ID, *measures.STUDENT_COURSE_KEY), ROW_ID, "record_no"
    )
    return numbered_df.select(ROW_ID, "record_no", *measures.STUDENT_COURSE_KEY)
