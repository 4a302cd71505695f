"""Models that predict student dropout risk and final exam scores."""

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, datediff, greatest, least, lit, when

from starforge.functions.nulls import fill_null
from starforge.models.crossfit import cross_fit
from starforge.operators.joins import skew_join
from starforge.plans.measures import (
    STUDENT_COURSE_KEY,
    compute_attendance_rates,
    count_sessions,
)
from starforge.reports.attendance import filter_complete_attendance
from starforge.reports.grades import filter_gradable_exams
from starforge.sources.tables import Tables
from starforge.storage import stage

# A small L2 penalty keeps the fit well defined under collinearity or perfect separation.
_REG_PARAM = 0.001


def dropout_risks(clean_tables: Tables, early_days: int = 120) -> DataFrame:
    """Predict each student's dropout risk using only their first ``early_days`` days.

    Fits a logistic regression on attendance and exam results from that period.
    """
    daily_sessions = count_sessions(
        filter_complete_attendance(clean_tables["attendance_records"]),
        "student_id",
        "session_date",
    )
    start_dates = daily_sessions.groupBy("student_id").agg(
        F.min("session_date").alias("first_day")
    )

    def filter_early_period(df: DataFrame, date_col: str) -> DataFrame:
        with_start_date = skew_join(df, start_dates, ["student_id"])
        return with_start_date.filter(datediff(date_col, "first_day") < early_days)

    attendance = (
        filter_early_period(daily_sessions, "session_date")
        .groupBy("student_id")
        .agg((F.sum("attended_sessions") / F.sum("total_sessions")).alias("rate"))
    )
    exams = (
        filter_early_period(
            filter_gradable_exams(clean_tables["exam_results"]), "exam_date"
        )
        .groupBy("student_id")
        .agg(avg(_score_percent()).alias("percent"))
    )
    dropouts = clean_tables["student_dropout_log"].select(
        "student_id", lit(1).alias("dropped_out")
    )
    examples = (
        attendance.join(
            clean_tables["students"].select("student_id").distinct(), "student_id"
        )
        .join(exams, "student_id", "left")
        .join(dropouts.distinct(), "student_id", "left")
        .fillna({"dropped_out": 0})
    )
    features = [col("rate"), *_with_missing_indicator("percent")]
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=_REG_PARAM, tol=1e-3
    )
    scored = cross_fit(examples, features, "dropped_out", estimator, default=0.5)
    return scored.select(
        "student_id", "dropped_out", col("prediction").alias("dropout_risk")
    )


def final_exam_forecasts(attendance: DataFrame, exams: DataFrame) -> DataFrame:
    """Return the actual and predicted final exam percentage for each student and course.

    Fits a linear regression on non-final exam scores and attendance, each averaged at three
    levels: per student and course, per student, and per course.
    """
    is_final = col("exam_type") == "Final"
    exam_averages = (
        filter_gradable_exams(exams)
        .groupBy(*STUDENT_COURSE_KEY)
        .agg(
            avg(when(is_final, _score_percent())).alias("actual_percent"),
            avg(when(~is_final, _score_percent())).alias("coursework"),
        )
    )
    rates = compute_attendance_rates(attendance).select(
        *STUDENT_COURSE_KEY, "attendance_rate"
    )
    course_results = stage(
        exam_averages.join(rates, STUDENT_COURSE_KEY, "full"), "course-results"
    )
    base_cols = ["coursework", "attendance_rate"]
    examples = course_results.dropna(subset="actual_percent")
    for key in STUDENT_COURSE_KEY:
        means = course_results.groupBy(key).agg(
            *(avg(name).alias(f"{name}_by_{key}") for name in base_cols)
        )
        examples = skew_join(examples, means, [key])
    feature_cols = examples.drop(*STUDENT_COURSE_KEY, "actual_percent").columns
    features = [
        feature for name in feature_cols for feature in _with_missing_indicator(name)
    ]
    estimator = GeneralizedLinearRegression(family="gaussian", regParam=_REG_PARAM)
    scored = cross_fit(examples, features, "actual_percent", estimator, default=50.0)
    clamped = greatest(lit(0.0), least("prediction", lit(100.0)))
    return scored.select(
        *STUDENT_COURSE_KEY, "actual_percent", clamped.alias("predicted_percent")
    )


def _score_percent() -> Column:
    return least(100.0 * col("score") / col("max_score"), lit(100.0))


def _with_missing_indicator(col_name: str) -> list[Column]:
    """Return the zero-filled column and a null indicator, so the model learns the imputed value."""
    return [fill_null(col_name, 0.0), col(col_name).isNull()]
