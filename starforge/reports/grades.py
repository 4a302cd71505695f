"""Grades, rankings and score distributions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    covar_pop,
    desc,
    explode,
    expr,
    least,
    lit,
    min_by,
    percentile,
    row_number,
    sequence,
    sqrt,
    stddev_pop,
    struct,
    substring_index,
    try_divide,
    var_pop,
    when,
)

from starforge.functions.values import to_indicator
from starforge.operators.joins import skew_join
from starforge.plans import measures
from starforge.plans.measures import STUDENT_COURSE_KEY


def build_grade_scale(grades: DataFrame) -> DataFrame:
    """Map integer percentages (0 to 100) to grades, using the highest GPA where ranges overlap."""
    low, high = (
        substring_index("score_range", "-", side).try_cast("int") for side in (1, -1)
    )
    percentages = when(low <= least(high, lit(100)), sequence(low, high))
    sort_key = struct(-col("gpa"), col("grade").isNull(), "grade")
    return (
        grades.dropna(subset="gpa")
        .withColumn("percent_score", explode(percentages))
        .filter(col("percent_score") <= 100)
        .groupBy("percent_score")
        .agg(min_by("grade", sort_key).alias("grade"), F.max("gpa").alias("gpa"))
    )


def filter_gradable_exams(exams: DataFrame) -> DataFrame:
    """Keep exams with a non-null student ID, course ID and score, and a positive ``max_score``."""
    return exams.dropna(subset=[*STUDENT_COURSE_KEY, "score"]).filter(
        col("max_score") > 0
    )


def compute_course_grades(exams: DataFrame, grades: DataFrame) -> DataFrame:
    """Compute each student's integer percentage score per course and look up its grade."""
    percent = least(expr("100 * sum(score) div sum(max_score)"), lit(100))
    course_scores = (
        filter_gradable_exams(exams)
        .groupBy(*STUDENT_COURSE_KEY)
        .agg(percent.cast("int").alias("percent_score"))
    )
    # The grade scale has at most 101 rows, so it is safe to broadcast.
    graded = course_scores.join(
        broadcast(build_grade_scale(grades)), "percent_score", "left"
    )
    return graded.select(*STUDENT_COURSE_KEY, "percent_score", "grade", "gpa")


def compute_grade_point_averages(
    course_grades: DataFrame, courses: DataFrame
) -> DataFrame:
    """Compute each student's credit-weighted GPA over their graded courses."""
    course_credits = courses.filter(col("credits") > 0).select("course_id", "credits")
    return (
        skew_join(course_grades.dropna(subset="gpa"), course_credits, ["course_id"])
        .groupBy("student_id")
        .agg(
            count("*").alias("course_count"),
            F.sum("credits").alias("total_credits"),
            (F.sum(col("gpa") * col("credits")) / F.sum("credits")).alias("gpa"),
        )
    )


def find_top_students(exams: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` students of each course by mean score, including ties.

    Distinct means are ranked instead of students, so a large tie cannot skew a single task.
    """
    averages = measures.compute_exam_averages(exams)
    rank_keys = ["course_id", "exam_score_avg"]
    rank_window = Window.partitionBy("course_id").orderBy(desc("exam_score_avg"))
    rank = F.sum("count").over(rank_window) - col("count") + 1
    top_scores = (
        averages.groupBy(*rank_keys)
        .count()
        # Spark applies this limit in every task before the shuffle.
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(*rank_keys, rank.alias("score_rank"))
        .filter(col("score_rank") <= top_n)
    )
    return skew_join(averages, top_scores, rank_keys).select(
        "course_id", "student_id", "exam_score_avg", col("score_rank").cast("int")
    )


def compute_score_statistics(exams: DataFrame) -> DataFrame:
    """Compute exact score statistics per course and exam type from a histogram."""
    score, exam_count = col("score"), col("exams")
    histogram = (
        exams.dropna(subset=["course_id", "score"])
        .groupBy("course_id", "exam_type", "score")
        .agg(
            count("*").alias("exams"),
            F.sum(to_indicator(score > col("max_score"))).alias("above"),
        )
    )
    # Exact decimal sums avoid catastrophic cancellation in the variance of large, close scores.
    decimal_score = score.cast("decimal(10, 0)")
    n = F.sum(exam_count)
    total = F.sum(decimal_score * exam_count)
    variance_numerator = (
        n * F.sum(decimal_score * decimal_score * exam_count) - total * total
    )
    variance = try_divide(variance_numerator.cast("double") / n, n - 1)
    return histogram.groupBy("course_id", "exam_type").agg(
        n.alias("score_count"),
        (total.cast("double") / n).alias("mean_score"),
        sqrt(variance).alias("stddev_score"),
        percentile(score, 0.5, exam_count).alias("median_score"),
        min_by(score, struct(-exam_count, score)).alias("modal_score"),
        F.sum("above").alias("above_max_count"),
    )


def correlate_score_with_attendance(
    attendance: DataFrame, exams: DataFrame
) -> DataFrame:
    """Compute the correlation and regression slope of mean score on attendance rate per course.

    Both are null for fewer than three students, or when either measure has zero variance.
    """
    rate, score = "attendance_rate", "exam_score_avg"
    rates = measures.compute_attendance_rates(attendance).dropna(subset=rate)
    is_valid_sample = (
        (count("*") >= 3) & (F.min(rate) < F.max(rate)) & (F.min(score) < F.max(score))
    )
    covariance = when(is_valid_sample, covar_pop(rate, score))
    return (
        rates.join(measures.compute_exam_averages(exams), STUDENT_COURSE_KEY)
        .groupBy("course_id")
        .agg(
            count("*").alias("student_count"),
            try_divide(covariance, stddev_pop(rate) * stddev_pop(score)).alias(
                "correlation"
            ),
            try_divide(covariance, var_pop(rate)).alias("score_slope"),
        )
    )
