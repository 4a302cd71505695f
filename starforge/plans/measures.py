"""Engagement measures: attendance, exam scores, feedback and dropout.

All inputs are clean-layer tables.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if, try_divide, when

from starforge.functions.values import to_indicator
from starforge.operators.copies import (
    COPIES_COL,
    count_duplicates,
    explode_counts,
    join_counted,
    with_unit_counts,
)
from starforge.operators.joins import join_null_safe
from starforge.plans.labels import ATTENDED_STATUSES

STUDENT_COURSE_KEY = ["student_id", "course_id"]

# Optional attendance column that holds the precomputed result of ``is_attended()``.
ATTENDED_COLUMN = "_attended"


def is_attended(status_col: str = "attendance_status") -> Column:
    """Return whether a standardized status counts as attended."""
    return col(status_col).isin(*ATTENDED_STATUSES)


def get_attended_flag(attendance: DataFrame) -> Column:
    """Return the precomputed attended flag if present, otherwise ``is_attended()``."""
    return (
        col(ATTENDED_COLUMN) if ATTENDED_COLUMN in attendance.columns else is_attended()
    )


def count_sessions(attendance: DataFrame, *keys: str) -> DataFrame:
    """Count attended sessions and sessions with a non-null status for each key."""
    attended_flag = get_attended_flag(attendance)
    return attendance.groupBy(*keys).agg(
        count_if(attended_flag).alias("attended_sessions"),
        count(attended_flag).alias("total_sessions"),
    )


def with_attendance_rate(session_counts: DataFrame) -> DataFrame:
    """Add ``attendance_rate`` to session counts. The rate is null if no session has a status."""
    return session_counts.withColumn(
        "attendance_rate", try_divide("attended_sessions", "total_sessions")
    )


def compute_attendance_rates(attendance: DataFrame) -> DataFrame:
    """Compute the fraction of recorded sessions attended per student and course."""
    valid_df = attendance.dropna(subset=STUDENT_COURSE_KEY)
    return with_attendance_rate(count_sessions(valid_df, *STUDENT_COURSE_KEY))


def compute_counted_exam_averages(exams: DataFrame) -> DataFrame:
    """Compute the mean score per student and course, with the exam count in ``COPIES_COL``.

    Exams with a null student or course ID are kept, with a null mean.
    """
    has_keys = col("student_id").isNotNull() & col("course_id").isNotNull()
    return exams.groupBy(*STUDENT_COURSE_KEY).agg(
        when(has_keys, avg("score")).alias("exam_score_avg"),
        count("*").alias(COPIES_COL),
    )


def compute_exam_averages(exams: DataFrame) -> DataFrame:
    """Compute the unweighted mean score per student and course, dropping null means."""
    return (
        compute_counted_exam_averages(exams)
        .drop(COPIES_COL)
        .dropna(subset="exam_score_avg")
    )


def with_exam_average(exams: DataFrame) -> DataFrame:
    """Return one row per exam, with the student's mean score in that course."""
    return explode_counts(compute_counted_exam_averages(exams))


def compute_course_mean_ratings(feedback: DataFrame) -> DataFrame:
    """Compute each course's mean rating across semesters and faculty (null for a null course)."""
    mean_rating = when(col("course_id").isNotNull(), avg("rating"))
    return feedback.groupBy("course_id").agg(mean_rating.alias("course_mean"))


def compute_feedback_deviations(feedback: DataFrame) -> DataFrame:
    """Add the course's mean rating and the deviation from that mean to each response."""
    joined_df = join_null_safe(
        feedback, compute_course_mean_ratings(feedback), ["course_id"], "left"
    )
    return joined_df.withColumn(
        "feedback_deviation", col("rating") - col("course_mean")
    )


def compute_counted_feedback_deviations(feedback: DataFrame) -> DataFrame:
    """Count the responses per student, course and deviation in ``COPIES_COL``."""
    return count_duplicates(
        compute_feedback_deviations(feedback), *STUDENT_COURSE_KEY, "feedback_deviation"
    )


def dropout_flag_expr() -> Column:
    """Return 1 if the student dropped out after the semester ended.

    Returns 0 for a dropout on or before the semester's last day, or if either date is null.
    """
    return to_indicator(col("dropout_date") > col("end_date")).alias("dropout_flag")


def with_dropout_flag(
    counted_df: DataFrame, dropouts: DataFrame, semesters: DataFrame
) -> DataFrame:
    """Left join counted rows to all matching dropout and semester rows and add the dropout flag."""
    dropout_dates = count_duplicates(dropouts, "student_id", "dropout_date")
    semester_end_dates = count_duplicates(semesters, "semester_id", "end_date")
    joined_df = join_counted(counted_df, dropout_dates, ["student_id"], "left")
    return join_counted(joined_df, semester_end_dates, ["semester_id"], "left").select(
        "*", dropout_flag_expr()
    )


def flag_dropouts(
    enrollments: DataFrame, dropouts: DataFrame, semesters: DataFrame
) -> DataFrame:
    """Return one row per enrollment, dropout and semester record, with both dates and the flag."""
    counted_df = with_unit_counts(enrollments, *STUDENT_COURSE_KEY, "semester_id")
    return explode_counts(with_dropout_flag(counted_df, dropouts, semesters))
