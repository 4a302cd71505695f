"""Plausibility checks for values that pass cleaning or are imputed by it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    concat,
    count,
    explode,
    when,
)

from starforge.functions.text import strip
from starforge.operators.impute import group_mode, nearest_label
from starforge.operators.joins import skew_join
from starforge.plans.cleaners import filter_usable_rooms

_EXAM_SITTING_KEY = ["student_id", "course_id", "exam_type", "exam_date"]


def find_exam_anomalies(exams: DataFrame) -> DataFrame:
    """Return one row per exam sitting and ``finding`` that distorts the student's mean score.

    The findings are ``above_maximum`` (a score exceeds the maximum), ``no_maximum`` (the maximum
    is null or not positive) and ``conflicting_scores`` (scores differ for a fully non-null key).
    """
    score = col("score")
    max_score = col("max_score")
    has_keys = concat(*_EXAM_SITTING_KEY).isNotNull()
    checks = {
        "above_maximum": bool_or((max_score > 0) & (score > max_score)),
        "no_maximum": bool_or(max_score.isNull() | (max_score <= 0)),
        "conflicting_scores": has_keys & (F.min(score) < F.max(score)),
    }
    findings = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return (
        exams.dropna(subset="score")
        .groupBy(*_EXAM_SITTING_KEY)
        .agg(
            F.min(score).alias("lowest_score"),
            F.max(score).alias("highest_score"),
            findings.alias("finding"),
        )
        .withColumn("finding", explode("finding"))
    )


def evaluate_room_type_imputation(raw_rooms: DataFrame) -> DataFrame:
    """Return confusion matrix counts of stated versus imputed type for rooms with a known type."""
    labeled_df = filter_usable_rooms(raw_rooms).dropna(
        subset=["resource_type", "capacity"]
    )
    modes_df = group_mode(labeled_df, "resource_type", "capacity").toDF(
        "guess", "capacity"
    )
    return (
        skew_join(
            labeled_df,
            nearest_label(labeled_df, modes_df, "capacity", "guess"),
            ["capacity"],
        )
        .groupBy(
            strip("resource_type").alias("stated_type"),
            strip("guess").alias("guessed_type"),
        )
        .agg(count("*").alias("room_count"))
    )
