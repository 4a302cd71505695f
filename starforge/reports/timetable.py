"""Conflict and capacity checks for the exam schedule."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    lit,
    size,
    sort_array,
)

from starforge.operators.joins import skew_join, join_in_tiles
from starforge.plans.fact import ENROLLMENT_KEY, OFFERING_KEY
from starforge.reports.semesters import join_semesters_by_date
from starforge.sources.tables import Tables


def find_double_bookings(clean: Tables) -> DataFrame:
    """Find rooms, faculty and students booked for exams in multiple courses on the same day.

    A student counts as booked if enrolled in the course in a semester that contains the exam date.
    """
    exam_key = ["course_id", "scheduled_date"]
    exams = clean["exam_schedule"].dropna(subset=exam_key)
    resource_bookings = exams.withColumnsRenamed(
        {"room_id": "room", "faculty_id": "faculty"}
    ).unpivot(exam_key, ["room", "faculty"], "resource_kind", "resource_id")
    semester_exams = join_semesters_by_date(
        exams.select(*exam_key).distinct(), "scheduled_date", clean["semesters"]
    )
    enrollments = clean["student_course_enrollments"].select(*ENROLLMENT_KEY)
    student_bookings = join_in_tiles(
        enrollments, semester_exams.dropna(subset=OFFERING_KEY), OFFERING_KEY
    )
    return (
        resource_bookings.union(
            student_bookings.select(*exam_key, lit("student"), "student_id")
        )
        .dropna(subset="resource_id")
        .groupBy("resource_kind", "resource_id", "scheduled_date")
        .agg(sort_array(collect_set("course_id")).alias("course_ids"))
        .withColumn("course_count", size("course_ids").cast("long"))
        .filter(col("course_count") > 1)
        .select(
            "resource_kind",
            "resource_id",
            "scheduled_date",
            "course_count",
            "course_ids",
        )
    )


def find_over_capacity_rooms(clean: Tables) -> DataFrame:
    """Find exam bookings where the class size exceeds the room capacity."""
    capacities = (
        clean["classrooms"]
        .filter(col("capacity") > 0)
        .groupBy("room_id")
        .agg(F.max("capacity").alias("capacity"))
    )
    class_sizes = (
        clean["student_course_enrollments"]
        .groupBy(*OFFERING_KEY)
        .agg(count_distinct("student_id").alias("student_count"))
    )
    booking_key = ["course_id", "room_id", "scheduled_date"]
    bookings = clean["exam_schedule"].select(*booking_key).dropna().distinct()
    semester_bookings = join_semesters_by_date(
        bookings, "scheduled_date", clean["semesters"]
    )
    return (
        skew_join(
            skew_join(semester_bookings, capacities, ["room_id"]),
            class_sizes,
            OFFERING_KEY,
        )
        .select(*booking_key, "semester_id", "student_count", "capacity")
        .withColumn("missing_seats", col("student_count") - col("capacity"))
        .filter(col("missing_seats") > 0)
    )
