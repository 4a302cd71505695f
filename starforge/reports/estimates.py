"""Approximate metrics from raw tables, using fixed-size mergeable sketches and no cleaning pass."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    year,
)

from starforge.functions.nulls import null_if_marker
from starforge.functions.parsing import parse_date
from starforge.functions.text import strip
from starforge.functions.values import clip_lower
from starforge.operators.tidy import add_pushdown_barrier

# 2**13 registers give a standard error of about 1.2%.
_HLL_PRECISION = 13
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def estimate_distinct_students(raw_attendance: DataFrame) -> DataFrame:
    """Count attendance records and estimate distinct students per year and course.

    Yearly subtotals have a null ``course_id``.
    """
    attendance = raw_attendance.select(
        year(parse_date(col("session_date"))).alias("session_year"),
        _clean_id("course_id"),
        _clean_id("student_id"),
    )
    group_keys = ["session_year", "course_id"]
    return (
        add_pushdown_barrier(attendance)
        .dropna()
        .groupBy(*group_keys)
        .agg(
            count("*").alias("marks"),
            hll_sketch_agg("student_id", _HLL_PRECISION).alias("students"),
        )
        .groupingSets([group_keys, ["session_year"]], *group_keys)
        .agg(
            F.sum("marks").alias("mark_count"),
            hll_sketch_estimate(hll_union_agg("students")).alias("student_estimate"),
        )
    )


def estimate_score_quantiles(raw_exams: DataFrame) -> DataFrame:
    """Estimate the p10, p50 and p90 scores per course and overall (null ``course_id``)."""
    score = clip_lower(col("score"), 0).alias("score")
    quantiles = percentile_approx(
        "score", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        add_pushdown_barrier(raw_exams.select(_clean_id("course_id"), score))
        .dropna()
        .rollup("course_id")
        .agg(
            count("*").alias("score_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def _clean_id(col_name: str) -> Column:
    return null_if_marker(strip(col_name)).alias(col_name)
