"""Quarantine of the rows dropped during cleaning, for later review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct, when

from starforge.functions.nulls import is_missing
from starforge.operators.joins import join_null_safe
from starforge.plans.cleaners import ATTENDANCE_KEY, standardize_attendance
from starforge.schemas import ROW_ID


def find_dropped_attendance(raw_df: DataFrame) -> DataFrame:
    """Return the raw attendance rows that cleaning drops, each with a ``reason``.

    The reason is ``no_status`` if the status is missing. Otherwise it is ``repeat`` or ``conflict``
    for a row whose status matches or differs from the session's first record, ``kept_row_id``.
    """
    missing_status_df = raw_df.filter(is_missing(col("attendance_status")))
    standardized_df = standardize_attendance(raw_df.withColumn("raw", struct("*")))
    duplicate_keys_df = (
        standardized_df.groupBy(*ATTENDANCE_KEY)
        .agg(
            F.min(ROW_ID).alias("kept_row_id"),
            min_by("attendance_status", ROW_ID).alias("kept_status"),
            count("*").alias("marks"),
        )
        .filter(col("marks") > 1)
    )
    status_matches = col("attendance_status") == col("kept_status")
    duplicates_df = (
        join_null_safe(standardized_df, duplicate_keys_df, ATTENDANCE_KEY)
        .filter(col(ROW_ID) != col("kept_row_id"))
        .withColumn("reason", when(status_matches, "repeat").otherwise("conflict"))
        .select("raw.*", "reason", "kept_row_id")
    )
    return duplicates_df.union(
        missing_status_df.select("*", lit("no_status"), lit(None))
    )
