"""Next-course recommendations learned from students' enrollment sequences.

The model is a ranked list of successors for each course, plus a global popularity list. A
candidate's score is its highest transition probability from the student's most recent courses,
with popularity as the fallback for any remaining slots. A student who took k courses excludes at
most k entries from a list, so reading k extra entries is enough to get the exact top results.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    least,
    lit,
    min_by,
    nvl2,
    row_number,
    sequence,
    struct,
    unix_date,
    xxhash64,
)

from starforge.operators.joins import join_null_safe
from starforge.operators.numbering import add_row_numbers
from starforge.plans.measures import STUDENT_COURSE_KEY
from starforge.reports.semesters import with_semester_start
from starforge.storage import stage

CONTEXT_COURSES = 3
MIN_COURSES_FOR_HOLDOUT = 3


def course_histories(enrollments: DataFrame, semesters: DataFrame) -> DataFrame:
    """Return one row per student and course with the earliest semester ``start_date``."""
    with_start_date = with_semester_start(
        enrollments.dropna(subset=STUDENT_COURSE_KEY), semesters
    )
    return with_start_date.groupBy(*STUDENT_COURSE_KEY).agg(
        F.min("start_date").alias("start_date")
    )


def backtest(histories: DataFrame, top_n: int = 5) -> DataFrame:
    """Hold out each student's latest course and flag the recommendations that match it."""
    latest_first = struct(-unix_date("start_date"), "course_id")
    holdout = (
        histories.groupBy("student_id")
        .agg(
            min_by("course_id", latest_first).alias("course_id"),
            count("*").alias("courses"),
        )
        .filter(col("courses") >= MIN_COURSES_FOR_HOLDOUT)
        .select(*STUDENT_COURSE_KEY, lit(True).alias("is_hit"))
    )
    split = stage(
        histories.join(holdout, STUDENT_COURSE_KEY, "left"), "course-histories"
    )
    recommendations = recommend(
        split.filter(col("is_hit").isNull()).drop("is_hit"), top_n
    )
    with_hits = recommendations.join(split.filter("is_hit"), STUDENT_COURSE_KEY, "left")
    return with_hits.select(
        *recommendations.columns, col("is_hit").isNotNull().alias("is_hit")
    )


def recommend(
    histories: DataFrame, top_n: int = 5, context_size: int = CONTEXT_COURSES
) -> DataFrame:
    """Return the ``top_n`` most likely courses that each student has not yet taken.

    A course's successors are the student's next ``context_size`` courses, and scores are based on
    each student's last ``context_size`` courses. ``histories`` should be materialized.
    """
    course_counts = histories.groupBy("student_id").agg(count("*").alias("courses"))
    list_entries = _build_ranked_lists(histories, context_size)
    list_stats = list_entries.groupBy("after").agg(
        F.min("position").alias("first"),
        F.max("position").alias("last"),
        F.sum("students").alias("list_total"),
    )
    positions = sequence(
        "first", least("last", col("first") + col("courses") + top_n - 1)
    )
    student_lists = join_null_safe(
        _select_candidate_lists(histories, course_counts, context_size),
        list_stats,
        ["after"],
    )
    candidates = student_lists.select(
        "student_id", "list_total", explode(positions).alias("position")
    )
    probability = col("students") / col("list_total")
    rank_window = Window.partitionBy("student_id").orderBy(desc("score"), "course_id")
    return (
        candidates.join(list_entries, "position")
        .groupBy(*STUDENT_COURSE_KEY)
        # Probabilities are in (0, 1], so subtracting 1 ranks fallbacks below every successor.
        .agg(F.max(nvl2("after", probability, probability - 1)).alias("score"))
        .join(histories, STUDENT_COURSE_KEY, "anti")
        .select("student_id", row_number().over(rank_window), "course_id")
        .toDF("student_id", "recommendation_rank", "course_id")
        .filter(col("recommendation_rank") <= top_n)
    )


def build_course_transitions(
    histories: DataFrame, context_size: int = CONTEXT_COURSES
) -> DataFrame:
    """Pair each course taken with each of the ``context_size`` preceding courses, as ``after``.

    Self-joins on a global row number so that a long history is distributed across tasks.
    """
    with_sort_key = histories.select(
        *STUDENT_COURSE_KEY, struct("student_id", _course_order()).alias("order")
    )
    numbered = add_row_numbers(with_sort_key, "order", "place")
    next_positions = explode(sequence(col("place") + 1, col("place") + context_size))
    predecessors = numbered.select("student_id", "course_id", next_positions)
    predecessors = predecessors.toDF("student_id", "after", "place")
    return numbered.join(predecessors, ["student_id", "place"]).select(
        "after", "course_id"
    )


def _course_order() -> Column:
    """Return a chronological sort key that breaks ties within a semester by deterministic hash."""
    return struct("start_date", xxhash64(*STUDENT_COURSE_KEY))


def _build_ranked_lists(histories: DataFrame, context_size: int) -> DataFrame:
    """Concatenate all lists under a global ``position``. The popularity list has null ``after``."""
    counts = (
        build_course_transitions(histories, context_size)
        .unionByName(histories.select("course_id"), allowMissingColumns=True)
        .groupBy("after", "course_id")
        .agg(count("*").alias("students"))
        .withColumn("order", struct("after", -col("students"), "course_id"))
    )
    return add_row_numbers(counts, "order", "position").drop("order")


def _select_candidate_lists(
    histories: DataFrame, course_counts: DataFrame, context_size: int
) -> DataFrame:
    recency = row_number().over(
        Window.partitionBy("student_id").orderBy(_course_order().desc())
    )
    recent_courses = histories.withColumn("recency", recency).filter(
        col("recency") <= context_size
    )
    list_keys = recent_courses.select("student_id", col("course_id").alias("after"))
    return list_keys.join(course_counts, "student_id").unionByName(
        course_counts, allowMissingColumns=True
    )
