"""Checks for join keys that cause row loss, fan-out or skew."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    lower,
    struct,
)

from starforge.functions.nulls import null_if_marker
from starforge.functions.text import collapse_whitespace, strip
from starforge.operators.copies import COPIES_COL, count_duplicates
from starforge.operators.joins import join_in_tiles, join_null_safe
from starforge.operators.pairs import generate_pairs_within_groups
from starforge.operators.similarity import find_one_edit_pairs
from starforge.plans.dimensions import build_dimension
from starforge.plans.fact import (
    ENROLLMENT_KEY,
    OFFERING_KEY,
    build_counted_enrollments,
    with_measures,
)
from starforge.quality.values import ColumnsByTable, unpivot_columns, value_counts
from starforge.sources.tables import Tables
from starforge.storage import stage

_PRIMARY_KEYS = {
    "students": ["student_id"],
    "courses": ["course_id"],
    "faculties": ["faculty_id"],
}
_FOREIGN_KEYS = {
    "attendance_records": ["student_id", "course_id"],
    "exam_results": ["student_id", "course_id"],
    "faculty_course_assignments": ["course_id", "faculty_id"],
    "feedback_responses": ["student_id", "course_id", "faculty_id"],
    "student_course_enrollments": ["student_id", "course_id"],
    "student_dropout_log": ["student_id"],
}
# Dimensions whose keys are not guaranteed to be unique after cleaning.
_DIMENSION_KEYS = {
    "dim_students": "student_id",
    "dim_faculty": "faculty_id",
    "dim_semesters": "semester_id",
}


def find_orphan_keys(clean_tables: Tables) -> DataFrame:
    """Return the student, course and faculty foreign keys that have no matching dimension row."""
    foreign_keys_df = value_counts(clean_tables, _FOREIGN_KEYS).dropna(subset="value")
    primary_keys_df = (
        unpivot_columns(clean_tables, _PRIMARY_KEYS)
        .select("column_name", "value")
        .distinct()
    )
    orphans_df = foreign_keys_df.join(primary_keys_df, primary_keys_df.columns, "anti")
    return orphans_df.select(
        "table_name", "column_name", col("value").alias("missing_id"), "row_count"
    )


def find_key_conflicts(clean_tables: Tables) -> DataFrame:
    """Return duplicate dimension keys, with the total and distinct row counts for each."""

    def find_duplicate_keys(name: str, key_col: str) -> DataFrame:
        dimension_df = build_dimension(clean_tables, name).dropna(subset=key_col)
        return (
            count_duplicates(dimension_df, *dimension_df.columns)
            .groupBy(lit(name).alias("table_name"), col(key_col).alias("key_value"))
            .agg(
                F.sum(COPIES_COL).alias("row_count"), count("*").alias("variant_count")
            )
            .filter(col("row_count") > 1)
        )

    return reduce(
        DataFrame.union,
        (find_duplicate_keys(*item) for item in _DIMENSION_KEYS.items()),
    )


def find_duplicate_students(students: DataFrame) -> DataFrame:
    """Return pairs of student IDs with the same birth date and names within edit distance 1.

    Names are lowercased and their whitespace is collapsed before comparison.
    """
    normalized_name = collapse_whitespace(lower("full_name")).alias("name")
    candidates_df = (
        students.select("dob", normalized_name, "student_id").dropna().distinct()
    )
    exact_matches = generate_pairs_within_groups(
        candidates_df, ["dob", "name"], "student_id"
    )
    fuzzy_matches = stage(
        find_one_edit_pairs(candidates_df, "dob", "name"), "close-names"
    )
    for side in "ab":
        id_lookup_df = candidates_df.toDF("dob", f"name_{side}", f"student_id_{side}")
        fuzzy_matches = join_in_tiles(
            fuzzy_matches, id_lookup_df, ["dob", f"name_{side}"]
        )
    id_cols = ["student_id_a", "student_id_b"]
    return (
        exact_matches.select(*id_cols, lit(0).alias("name_distance"))
        .union(fuzzy_matches.select(least(*id_cols), greatest(*id_cols), lit(1)))
        .filter(col("student_id_a") != col("student_id_b"))
        .groupBy(*id_cols)
        .agg(F.min("name_distance").alias("name_distance"))
    )


def compute_fact_fanout(clean_tables: Tables) -> DataFrame:
    """Measure join fan-out beyond the fact's student-teacher grain, per course and semester.

    A pair's row count is the product of the student's and the teacher's row counts, so each side
    is aggregated separately and the pairs are never materialized.
    """
    enrollment_counts = (
        build_counted_enrollments(clean_tables)
        .groupBy(*ENROLLMENT_KEY)
        .agg(F.sum(COPIES_COL).alias(COPIES_COL))
    )
    student_stats = (
        with_measures(
            enrollment_counts.withColumn("base", col(COPIES_COL)), clean_tables
        )
        .groupBy(*ENROLLMENT_KEY, "base")
        .agg(F.sum(COPIES_COL).alias(COPIES_COL))
        .groupBy(*OFFERING_KEY)
        .agg(
            count("*").alias("students"),
            F.sum("base").alias("student_base_rows"),
            F.sum(COPIES_COL).alias("student_rows"),
            F.max(COPIES_COL).alias("most_per_student"),
        )
    )
    teacher_stats = (
        count_duplicates(
            clean_tables["faculty_course_assignments"], *OFFERING_KEY, "faculty_id"
        )
        .groupBy(*OFFERING_KEY)
        .agg(
            count("*").alias("teachers"),
            F.sum(COPIES_COL).alias("assignments"),
            F.max(COPIES_COL).alias("most_per_teacher"),
        )
    )
    return join_null_safe(student_stats, teacher_stats, OFFERING_KEY).select(
        *OFFERING_KEY,
        (col("students") * col("teachers")).alias("grain_rows"),
        (col("student_base_rows") * col("assignments")).alias("base_rows"),
        (col("student_rows") * col("assignments")).alias("fact_rows"),
        (col("most_per_student") * col("most_per_teacher")).alias("max_copies"),
    )


def find_hot_keys(
    raw_tables: Tables, columns_by_table: ColumnsByTable, min_share: float = 0.01
) -> DataFrame:
    """Find trimmed values that make up at least ``min_share`` of a table's rows, in one scan.

    Each task keeps a frequent-items sketch with an error below a tenth of ``min_share``. The
    reporting threshold is three quarters of ``min_share``, so no value above ``min_share`` is
    missed and none below half of it is reported. Missing IDs are counted together as null.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(40 / min_share)

    def build_sketch(col_name: str) -> Column:
        key = null_if_marker(strip(col_name))
        top_items = call_function(
            "approx_top_k", key, lit(top_k), lit(max_items_tracked)
        )
        return struct(lit(col_name).alias("column_name"), top_items.alias("top"))

    sketch_dfs = (
        raw_tables[table].agg(
            lit(table).alias("table_name"),
            count("*").alias("table_rows"),
            array(*map(build_sketch, col_names)).alias("sketches"),
        )
        for table, col_names in columns_by_table.items()
    )
    return (
        reduce(DataFrame.union, sketch_dfs)
        .select("table_name", "table_rows", inline("sketches"))
        .select(
            "table_name",
            "column_name",
            inline("top").alias("key_value", "estimated_rows"),
            "table_rows",
        )
        .filter(col("estimated_rows") >= col("table_rows") * min_share * 0.75)
    )
