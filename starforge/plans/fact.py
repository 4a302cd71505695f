"""The academic engagement fact table.

The table has no unique grain. An enrollment appears once for every combination of its teachers,
student records, exams, responses, dropout entries and semester rows, so simple averages over it are
weighted by that fan-out; see ``starforge.reports.engagement`` for the unweighted view.

Joins operate on counted rows (``starforge.operators.copies``): each side is pre-aggregated, the
join with the largest fan-out (teachers) runs last as a tiled join, and duplicates are expanded only
when the table is written.
"""

from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starforge.functions.nulls import fill_null
from starforge.operators.copies import (
    COPIES_COL,
    count_duplicates,
    join_counted,
    with_unit_counts,
)
from starforge.operators.joins import join_in_tiles, join_null_safe
from starforge.operators.numbering import expand_with_ids
from starforge.plans import measures
from starforge.plans.dimensions import with_date_id
from starforge.plans.measures import STUDENT_COURSE_KEY
from starforge.schemas import FACT_TABLE, LONG, STAR_SCHEMAS, TEXT, make_schema
from starforge.sources.tables import Tables
from starforge.storage import stage_in_small_tasks

OFFERING_KEY = ["course_id", "semester_id"]
ENROLLMENT_KEY = ["student_id", *OFFERING_KEY]

FACT_ID, *_FACT_VALUES = STAR_SCHEMAS[FACT_TABLE].names
BASE_SCHEMA = make_schema(
    student_id=TEXT, course_id=TEXT, faculty_id=TEXT, semester_id=TEXT, date_id=LONG
)


def build_student_date_keys(students: DataFrame) -> DataFrame:
    """Return each student record's ``student_id`` and admission ``date_id`` (null if undated)."""
    return with_date_id(students.select("student_id", "admission_date")).drop(
        "admission_date"
    )


def build_fact_base(
    enrollments: DataFrame, assignments: DataFrame, student_keys: DataFrame
) -> DataFrame:
    """Build the base fact rows by joining enrollments of known students to assigned teachers.

    Enrollment status and teaching role are ignored, and the joins are null-safe.
    """
    matched_enrollments = join_null_safe(
        enrollments.select(*ENROLLMENT_KEY), student_keys, ["student_id"]
    )
    teachers = assignments.select("faculty_id", *OFFERING_KEY)
    joined = join_in_tiles(
        matched_enrollments, teachers, OFFERING_KEY, left_keys=enrollments
    )
    return joined.select(*BASE_SCHEMA.names)


def build_counted_enrollments(clean: Tables) -> DataFrame:
    """Return the enrollments of known students with their ``date_id``, as counted rows."""
    enrollments = with_unit_counts(clean["student_course_enrollments"], *ENROLLMENT_KEY)
    return join_counted(enrollments, _build_counted_students(clean), ["student_id"])


def with_measures(enrollments: DataFrame, clean: Tables) -> DataFrame:
    """Add the four measures to counted enrollments."""
    exam_averages = measures.compute_counted_exam_averages(clean["exam_results"])
    return _with_non_exam_measures(
        join_counted(enrollments, exam_averages, STUDENT_COURSE_KEY, "left"), clean
    )


def build_counted_fact(clean: Tables) -> DataFrame:
    """Build the fact table as counted rows, without ``fact_id``. Missing exam averages become 0."""
    teachers = with_unit_counts(
        clean["faculty_course_assignments"], *OFFERING_KEY, "faculty_id"
    )
    fact = with_measures(build_counted_enrollments(clean), clean)
    tiled_join = partial(join_in_tiles, left_keys=clean["student_course_enrollments"])
    fact = join_counted(fact, teachers, OFFERING_KEY, join=tiled_join)
    filled = fact.withColumn("exam_score_avg", fill_null("exam_score_avg", 0.0))
    return filled.select(*_FACT_VALUES, COPIES_COL)


def build_counted_exam_driven_fact(clean: Tables) -> DataFrame:
    """Build a counted fact table by left-joining from exams, so unmatched exams are retained.

    Teachers are joined on course only, and missing values remain null.
    """
    enrollments = with_unit_counts(clean["student_course_enrollments"], *ENROLLMENT_KEY)
    teachers = count_duplicates(
        clean["faculty_course_assignments"], "course_id", "faculty_id"
    )
    fact = measures.compute_counted_exam_averages(clean["exam_results"])
    fact = join_counted(fact, _build_counted_students(clean), ["student_id"], "left")
    fact = _with_non_exam_measures(
        join_counted(fact, enrollments, STUDENT_COURSE_KEY, "left"), clean
    )
    tiled_join = partial(join_in_tiles, left_keys=clean["exam_results"])
    fact = join_counted(fact, teachers, ["course_id"], "left", tiled_join)
    return fact.select(*_FACT_VALUES, COPIES_COL)


def expand_fact_with_ids(counted_fact: DataFrame) -> DataFrame:
    """Materialise a counted fact table once, then expand it and assign sequential IDs from 1."""
    observation = Observation()
    observed = counted_fact.observe(observation, F.sum(COPIES_COL).alias("rows"))
    staged = stage_in_small_tasks(observed, "counted-fact")
    return expand_with_ids(staged, FACT_ID, rows=observation.get["rows"])


def _build_counted_students(clean: Tables) -> DataFrame:
    return count_duplicates(
        build_student_date_keys(clean["students"]), "student_id", "date_id"
    )


def _with_non_exam_measures(df: DataFrame, clean: Tables) -> DataFrame:
    rates = measures.compute_attendance_rates(clean["attendance_records"])
    df = join_null_safe(
        df, rates[*STUDENT_COURSE_KEY, "attendance_rate"], STUDENT_COURSE_KEY, "left"
    )
    deviations = measures.compute_counted_feedback_deviations(
        clean["feedback_responses"]
    )
    df = join_counted(df, deviations, STUDENT_COURSE_KEY, "left")
    return measures.with_dropout_flag(
        df, clean["student_dropout_log"], clean["semesters"]
    )
