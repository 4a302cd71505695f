"""Joins against the academic calendar. Semesters may overlap, and their IDs may not be unique."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.joins import skew_join, join_periods


def join_semesters_by_date(
    events: DataFrame, date_col: str, semesters: DataFrame
) -> DataFrame:
    """Return one row per event and ``semester_id`` whose date range contains ``date_col``."""
    return join_periods(
        events, date_col, semesters, "semester_id", "start_date", "end_date"
    )


def with_semester_start(df: DataFrame, semesters: DataFrame) -> DataFrame:
    """Add the earliest ``start_date`` of each row's semester. Rows without one are dropped."""
    start_dates = semesters.groupBy("semester_id").agg(
        F.min("start_date").alias("start_date")
    )
    return skew_join(df, start_dates.dropna(), ["semester_id"])
