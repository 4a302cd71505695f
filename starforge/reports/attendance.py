"""Reports on attendance over time.

Before any window function runs, records are either aggregated by semester or deduplicated during
cleaning to one per day and raw ID variant. Window partition size is therefore bounded by the
number of semesters or days, regardless of how many records a student has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, datediff, desc, lag, when

from starforge.operators.joins import skew_join
from starforge.plans.measures import (
    STUDENT_COURSE_KEY,
    is_attended,
    get_attended_flag,
    count_sessions,
    with_attendance_rate,
)
from starforge.reports.semesters import join_semesters_by_date, with_semester_start
from starforge.storage import stage_in_small_tasks


def filter_complete_attendance(attendance: DataFrame) -> DataFrame:
    """Return attendance records with a non-null student ID, session date and status."""
    return attendance.dropna(subset=["student_id", "session_date", "attendance_status"])


def compute_semester_attendance_rates(
    attendance: DataFrame, semesters: DataFrame
) -> DataFrame:
    """Compute each student's attendance rate per semester, with their previous semester's rate."""
    semester_attendance = join_semesters_by_date(
        filter_complete_attendance(attendance), "session_date", semesters
    )
    rates = with_attendance_rate(
        count_sessions(semester_attendance, "student_id", "semester_id")
    )
    student_window = Window.partitionBy("student_id").orderBy(
        "start_date", "semester_id"
    )
    return with_semester_start(rates, semesters).select(
        "student_id",
        "semester_id",
        "total_sessions",
        "attendance_rate",
        lag("attendance_rate").over(student_window).alias("previous_rate"),
    )


def find_absence_streaks(attendance: DataFrame, min_days: int = 3) -> DataFrame:
    """Find streaks of at least ``min_days`` consecutive session days missed in a course."""
    attended_flag = get_attended_flag(attendance).alias("attended")
    records = attendance.select(
        *STUDENT_COURSE_KEY, "session_date", attended_flag
    ).dropna()
    # Cleaning leaves one record per day and raw ID variant, so a day can still have several.
    # Sort attended records first so that they take precedence over absences on the same day.
    session_window = Window.partitionBy(*STUDENT_COURSE_KEY).orderBy(
        "session_date", desc("attended")
    )
    cumulative_window = session_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    streaks = (
        records.select(
            "*",
            count_if("attended").over(cumulative_window).alias("marks_attended"),
            lag("session_date").over(session_window).alias("date_before"),
        )
        .filter(~col("attended") & ~col("session_date").eqNullSafe(col("date_before")))
        .groupBy(*STUDENT_COURSE_KEY, "marks_attended")
        .agg(
            F.min("session_date").alias("first_date"),
            F.max("session_date").alias("last_date"),
            count("*").alias("missed_days"),
        )
        .filter(col("missed_days") >= min_days)
        .drop("marks_attended")
    )
    return stage_in_small_tasks(streaks, "streaks")


def compute_attendance_before_dropout(
    attendance: DataFrame, dropouts: DataFrame, recent_days: int = 28
) -> DataFrame:
    """Compare attendance in the ``recent_days`` up to a student's first dropout with prior days."""
    first_dropouts = (
        dropouts.dropna(subset=["student_id", "dropout_date"])
        .groupBy("student_id")
        .agg(F.min("dropout_date").alias("dropout_date"))
    )
    days_before = datediff("dropout_date", "session_date")
    period_conditions = {
        "recent": days_before < recent_days,
        "earlier": days_before >= recent_days,
    }
    agg_exprs = [
        F.max(when(is_attended(), col("session_date"))).alias("last_attended_date")
    ]
    for period, in_period in period_conditions.items():
        agg_exprs.append(count_if(in_period).alias(f"{period}_sessions"))
        agg_exprs.append(
            avg(when(in_period, is_attended().cast("int"))).alias(f"{period}_rate")
        )
    attendance_stats = (
        skew_join(
            filter_complete_attendance(attendance), first_dropouts, ["student_id"]
        )
        .filter(days_before >= 0)
        .groupBy("student_id")
        .agg(*agg_exprs)
    )
    default_counts = {f"{period}_sessions": 0 for period in period_conditions}
    return first_dropouts.join(attendance_stats, "student_id", "left").fillna(
        default_counts
    )
