"""Coverage checks for clean records that are excluded from the fact table."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from starforge.operators.joins import join_null_safe
from starforge.plans.fact import OFFERING_KEY
from starforge.plans.measures import STUDENT_COURSE_KEY
from starforge.sources.tables import Tables

_ACTIVITY_COUNT_COLUMNS = {
    "attendance_records": "mark_count",
    "exam_results": "exam_count",
    "feedback_responses": "response_count",
}


def find_unmatched_enrollments(clean_tables: Tables) -> DataFrame:
    """Return the enrollments dropped by the fact's inner joins, flagging each missing match."""
    enrollments = clean_tables["student_course_enrollments"]
    for table, join_keys, flag_col in (
        ("students", ["student_id"], "lacks_student"),
        ("faculty_course_assignments", OFFERING_KEY, "lacks_teacher"),
    ):
        lookup_df = (
            clean_tables[table]
            .select(*join_keys)
            .distinct()
            .withColumn(flag_col, lit(False))
        )
        enrollments = join_null_safe(enrollments, lookup_df, join_keys, "left").fillna(
            {flag_col: True}
        )
    return enrollments.filter(col("lacks_student") | col("lacks_teacher"))


def find_activity_without_enrollment(clean_tables: Tables) -> DataFrame:
    """Count attendance, exam and feedback records for student-course pairs with no enrollment."""
    activity_dfs = (
        clean_tables[table].select(*STUDENT_COURSE_KEY, lit(table).alias("source"))
        for table in _ACTIVITY_COUNT_COLUMNS
    )
    count_exprs = (
        count_if(col("source") == table).alias(count_col)
        for table, count_col in _ACTIVITY_COUNT_COLUMNS.items()
    )
    enrollment_keys = (
        clean_tables["student_course_enrollments"]
        .select(*STUDENT_COURSE_KEY)
        .distinct()
    )
    return (
        reduce(DataFrame.union, activity_dfs)
        .dropna()
        .groupBy(*STUDENT_COURSE_KEY)
        .agg(*count_exprs)
        .join(enrollment_keys, STUDENT_COURSE_KEY, "anti")
    )
