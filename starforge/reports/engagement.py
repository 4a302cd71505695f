"""Engagement metrics per enrollment, course, cohort, faculty member and department.

These reports cover the same enrollments as the fact table, but count each once. They are built
directly from the clean layer, since the fact table's rows would have to be deduplicated first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    lit,
    lower,
    month,
    try_divide,
    when,
    year,
)

from starforge.functions.nulls import null_if_marker
from starforge.functions.predicates import not_equal_or_null
from starforge.functions.text import strip
from starforge.operators.joins import skew_join, join_in_tiles, join_null_safe
from starforge.plans import measures
from starforge.plans.fact import ENROLLMENT_KEY, OFFERING_KEY
from starforge.plans.measures import STUDENT_COURSE_KEY
from starforge.sources.tables import Tables


def compute_enrollment_engagement(clean: Tables) -> DataFrame:
    """Return the faculty count and measures of each fact table enrollment with non-null keys.

    Measures are per student and course, so retakes share their values. Missing measures are null.
    """
    faculty_counts = (
        clean["faculty_course_assignments"]
        .groupBy(*OFFERING_KEY)
        .agg(count_distinct("faculty_id").alias("faculty_count"))
    )
    deviations = (
        measures.compute_feedback_deviations(clean["feedback_responses"])
        .groupBy(*STUDENT_COURSE_KEY)
        .agg(avg("feedback_deviation").alias("feedback_deviation"))
    )
    dropouts = _get_latest_dropouts(clean["student_dropout_log"])
    students = _get_distinct_student_ids(clean).join(dropouts, "student_id", "left")
    df = clean["student_course_enrollments"].select(*ENROLLMENT_KEY).distinct()
    df = skew_join(df, students, ["student_id"])
    df = skew_join(
        df,
        _with_earliest_semester_end(faculty_counts, clean["semesters"]),
        OFFERING_KEY,
    )
    return (
        df.join(
            measures.compute_exam_averages(clean["exam_results"]),
            STUDENT_COURSE_KEY,
            "left",
        )
        .join(
            measures.compute_attendance_rates(clean["attendance_records"]),
            STUDENT_COURSE_KEY,
            "left",
        )
        .join(deviations, STUDENT_COURSE_KEY, "left")
        .select(
            *ENROLLMENT_KEY,
            "faculty_count",
            "exam_score_avg",
            "attendance_rate",
            "feedback_deviation",
            measures.dropout_flag_expr(),
        )
    )


def compute_offering_engagement(engagement: DataFrame, courses: DataFrame) -> DataFrame:
    """Compute class size, mean score, mean attendance and later dropouts per course offering."""
    offerings = engagement.groupBy(*OFFERING_KEY).agg(
        count("*").alias("student_count"),
        avg("exam_score_avg").alias("mean_exam_score"),
        avg("attendance_rate").alias("mean_attendance_rate"),
        F.sum("dropout_flag").alias("flagged_students"),
    )
    with_titles = offerings.join(
        courses.select("course_id", "title"), "course_id", "left"
    )
    return with_titles.select(
        *OFFERING_KEY, "title", *offerings.drop(*OFFERING_KEY).columns
    )


def build_demographic_cube(engagement: DataFrame, students: DataFrame) -> DataFrame:
    """Aggregate scores and attendance by gender, nationality and semester, with all subtotals.

    ``students`` has one row per student, so distinct student counts are additive across gender and
    nationality. Only the semester is rolled up per student; the cube runs on a small pre-aggregate.
    """
    demographic_cols = ["gender", "nationality"]
    per_student = engagement.groupingSets(
        [["student_id", "semester_id"], ["student_id"]], "student_id", "semester_id"
    ).agg(
        grouping("semester_id").alias("all_semesters"),
        count("*").alias("enrollment_count"),
        lit(1).alias("student_count"),
        F.sum("exam_score_avg").alias("score_total"),
        count("exam_score_avg").alias("scores"),
        F.sum("attendance_rate").alias("rate_total"),
        count("attendance_rate").alias("rates"),
    )
    period_cols = ["all_semesters", "semester_id"]
    sum_exprs = [
        F.sum(name).alias(name)
        for name in per_student.drop("student_id", *period_cols).columns
    ]
    pre_aggregated = (
        per_student.join(students.select("student_id", *demographic_cols), "student_id")
        .groupBy(*demographic_cols, *period_cols)
        .agg(*sum_exprs)
    )
    grouping_sets = [
        [*cols, *period_cols]
        for cols in (demographic_cols, ["gender"], ["nationality"], [])
    ]
    level = grouping("gender") * 4 + grouping("nationality") * 2 + col("all_semesters")
    return (
        pre_aggregated.groupingSets(grouping_sets, *demographic_cols, *period_cols)
        .agg(level.cast("int").alias("grouping_level"), *sum_exprs)
        .select(
            "grouping_level",
            *demographic_cols,
            "semester_id",
            "enrollment_count",
            "student_count",
            try_divide("score_total", "scores").alias("mean_exam_score"),
            try_divide("rate_total", "rates").alias("mean_attendance_rate"),
        )
    )


def find_students_at_risk(
    engagement: DataFrame, min_attendance: float = 0.5, min_score: float = 40
) -> DataFrame:
    """Find students below either threshold in at least half of their courses in a semester."""
    has_low_attendance = col("attendance_rate") < min_attendance
    has_low_score = col("exam_score_avg") < min_score
    return (
        engagement.groupBy("student_id", "semester_id")
        .agg(
            count("*").alias("course_count"),
            count_if(has_low_attendance).alias("low_attendance_courses"),
            count_if(has_low_score).alias("low_score_courses"),
            count_if(has_low_attendance | has_low_score).alias("weak_courses"),
        )
        .filter(col("weak_courses") * 2 >= col("course_count"))
    )


def compute_dropout_by_admission_month(clean: Tables) -> DataFrame:
    """Compute the share of fact table students flagged as dropouts, per admission month."""
    staffed_offerings = (
        clean["faculty_course_assignments"].select(*OFFERING_KEY).distinct()
    )
    enrollments = join_null_safe(
        clean["student_course_enrollments"], staffed_offerings, OFFERING_KEY, "semi"
    )
    dropout_flags = (
        _with_earliest_semester_end(enrollments, clean["semesters"])
        .groupBy("student_id")
        .agg(F.min("end_date").alias("end_date"))
        .join(_get_latest_dropouts(clean["student_dropout_log"]), "student_id", "left")
        .select("student_id", measures.dropout_flag_expr())
    )
    admissions = clean["students"].select(
        "student_id",
        year("admission_date").alias("admission_year"),
        month("admission_date").alias("admission_month"),
    )
    return (
        dropout_flags.join(admissions.dropna().distinct(), "student_id")
        .groupBy("admission_year", "admission_month")
        .agg(
            count("*").alias("student_count"),
            F.sum("dropout_flag").alias("flagged_students"),
            avg("dropout_flag").alias("flagged_share"),
        )
    )


def build_teacher_scorecards(clean: Tables) -> DataFrame:
    """Summarize each teacher's load, student attendance, and ratings versus the course means."""
    enrollments = clean["student_course_enrollments"].select(*ENROLLMENT_KEY)
    valid_enrollments = skew_join(
        enrollments, _get_distinct_student_ids(clean), ["student_id"], "semi"
    )
    assignments = (
        clean["faculty_course_assignments"].select("faculty_id", *OFFERING_KEY).dropna()
    )
    faculty_enrollments = join_in_tiles(
        valid_enrollments, assignments.distinct(), OFFERING_KEY
    )
    offering_counts = faculty_enrollments.groupBy("faculty_id").agg(
        count_distinct(*OFFERING_KEY).alias("offering_count")
    )
    student_stats = (
        faculty_enrollments.select("faculty_id", *STUDENT_COURSE_KEY)
        .join(
            measures.compute_attendance_rates(clean["attendance_records"]),
            STUDENT_COURSE_KEY,
            "left",
        )
        .select("faculty_id", *STUDENT_COURSE_KEY, "attendance_rate")
        .distinct()
        .groupBy("faculty_id")
        .agg(
            count_distinct("student_id").alias("student_count"),
            avg("attendance_rate").alias("mean_attendance_rate"),
        )
    )
    comparable_rating = when(col("course_mean").isNotNull(), col("rating"))
    rating_stats = (
        measures.compute_feedback_deviations(clean["feedback_responses"])
        .groupBy("faculty_id")
        .agg(
            count(comparable_rating).alias("response_count"),
            avg(comparable_rating).alias("mean_rating"),
            avg("course_mean").alias("expected_rating"),
        )
    )
    scorecards = offering_counts.join(student_stats, "faculty_id").join(
        rating_stats, "faculty_id", "left"
    )
    return scorecards.fillna({"response_count": 0})


def compute_department_counts(clean: Tables) -> DataFrame:
    """Count students, faculty, courses and dropouts for each department referenced by any table."""

    def select_members(df: DataFrame, kind: str) -> DataFrame:
        return df.select(
            "department_id", lit(kind).alias("kind"), col(kind).alias("id")
        )

    dropouts = (
        clean["student_dropout_log"]
        .select(lit("student_id").alias("kind"), col("student_id").alias("id"))
        .distinct()
        .withColumn("left", lit(True))
    )
    courses = clean["courses"].withColumn(
        "department_id", null_if_marker(strip("department_id"))
    )
    members = (
        select_members(clean["departments"], "department_name")
        .union(select_members(clean["students"], "student_id"))
        .union(select_members(clean["faculties"], "faculty_id"))
        .union(select_members(courses, "course_id"))
        .dropna(subset="department_id")
        .distinct()
    )

    def id_if_kind(kind: str) -> Column:
        return when(col("kind") == kind, col("id"))

    return (
        skew_join(members, dropouts, ["kind", "id"], "left")
        .groupBy("department_id")
        .agg(
            F.min(id_if_kind("department_name")).alias("department_name"),
            count(id_if_kind("student_id")).alias("student_count"),
            count(id_if_kind("faculty_id")).alias("faculty_count"),
            count(id_if_kind("course_id")).alias("course_count"),
            count("left").alias("dropout_count"),
        )
    )


def compute_cohort_retention(clean: Tables) -> DataFrame:
    """Compute the share of each admission-year cohort that is enrolled in each academic year."""
    cohorts = (
        clean["students"]
        .dropna(subset=["student_id", "admission_date"])
        .groupBy("student_id")
        .agg(year(F.min("admission_date")).alias("cohort_year"))
    )
    cohort_sizes = cohorts.groupBy("cohort_year").agg(count("*").alias("cohort_size"))
    academic_years = (
        clean["semesters"].select("semester_id", "academic_year").dropna().distinct()
    )
    active_enrollments = clean["student_course_enrollments"].filter(
        not_equal_or_null(lower("enrollment_status"), "dropped")
    )
    return (
        skew_join(active_enrollments, academic_years, ["semester_id"])
        .select("student_id", "academic_year")
        .distinct()
        .join(cohorts, "student_id")
        .groupBy("cohort_year", "academic_year")
        .agg(count("*").alias("active_students"))
        .join(cohort_sizes, "cohort_year")
        .select("cohort_year", "academic_year", "cohort_size", "active_students")
        .withColumn("retention_rate", col("active_students") / col("cohort_size"))
    )


# Comparing max(dropout_date) with min(end_date) is equivalent to checking every pair of dates.
def _get_latest_dropouts(dropouts: DataFrame) -> DataFrame:
    return dropouts.groupBy("student_id").agg(
        F.max("dropout_date").alias("dropout_date")
    )


def _with_earliest_semester_end(df: DataFrame, semesters: DataFrame) -> DataFrame:
    end_dates = semesters.groupBy("semester_id").agg(
        F.min("end_date").alias("end_date")
    )
    return skew_join(df, end_dates, ["semester_id"], "left")


def _get_distinct_student_ids(clean: Tables) -> DataFrame:
    return clean["students"].select("student_id").distinct()
