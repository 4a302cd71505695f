"""Cleaning functions, one per raw table, each mapping a raw DataFrame to a clean one.

Step order matters. Defaults are filled before stripping, so a blank value becomes an empty string,
and where deduplication runs before stripping, whitespace-padded duplicates are retained.
Unrecognised columns pass through. After each rule that drops rows, a cleaner passes the remaining
rows to the ``after`` callback, which lets an audit count the dropped rows.
"""

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.nulls import fill_null
from starforge.functions.parsing import parse_date, parse_date_day_first
from starforge.functions.predicates import (
    differs_or_null,
    not_equal_or_null,
    matches_fully,
)
from starforge.functions.text import strip, title_case
from starforge.functions.values import clip_lower
from starforge.operators.dedupe import keep_first
from starforge.operators.impute import impute_median, impute_nearest_mode
from starforge.operators.tidy import (
    ColumnRule,
    add_pushdown_barrier,
    replace_null_markers,
    apply_column_rules,
    strip_columns,
)
from starforge.plans import labels
from starforge.plans.labels import UNKNOWN
from starforge.schemas import ROW_ID
from starforge.storage import stage

# Regex patterns for valid values.
SEMESTER_ID_PATTERN = r"SEM\d+"
SHORT_SEMESTER_ID_PATTERN = r"SEM\d{1,2}"
SCORE_RANGE_PATTERN = r"\d{1,3}-\d{1,3}"

# Sentinel values used in the source data.
UNKNOWN_CREDITS = -1
PLACEHOLDER_IDS = {
    "course_id": "INVALID_COURSE",
    "faculty_id": "INVALID_FAC",
    "room_id": "INVALID_ROOM",
}

# Deduplication key: one attendance record per student, course and day.
ATTENDANCE_KEY = ("student_id", "course_id", "session_date")

# Names of the two deduplication rules. All other rules drop invalid rows.
DUPLICATE_KEY = "repeated_key"
DUPLICATE_ROW = "repeated_row"

# Callback that receives a rule name and the rows remaining after it, and returns those rows.
RuleObserver = Callable[[str, DataFrame], DataFrame]


def _noop_observer(rule: str, rows: DataFrame) -> DataFrame:
    return rows


def standardize_attendance(raw: DataFrame) -> DataFrame:
    """Drop attendance rows without a status, and standardise the date and status."""
    return apply_column_rules(
        replace_null_markers(raw).dropna(subset="attendance_status"),
        session_date=parse_date,
        attendance_status=labels.attendance_status,
    )


def clean_attendance(raw: DataFrame, after: RuleObserver = _noop_observer) -> DataFrame:
    """Keep the first record per ``ATTENDANCE_KEY``. IDs are stripped only after deduplication."""
    attendance = after("no_status", standardize_attendance(raw))
    deduplicated = after(
        DUPLICATE_KEY, keep_first(attendance, ATTENDANCE_KEY, ROW_ID).drop(ROW_ID)
    )
    return strip_columns(deduplicated, "student_id", "course_id")


def filter_usable_rooms(raw: DataFrame) -> DataFrame:
    """Drop rooms with zero capacity. Null and negative capacities are kept."""
    return replace_null_markers(raw).filter(not_equal_or_null(F.col("capacity"), 0))


def clean_classrooms(raw: DataFrame, after: RuleObserver = _noop_observer) -> DataFrame:
    """Drop zero-capacity rooms, impute missing room types from capacity and deduplicate."""
    # Imputation scans the rooms four times, so parse them once and materialise the result.
    rooms = after("zero_capacity", stage(filter_usable_rooms(raw), "rooms"))
    imputed = impute_nearest_mode(rooms, label="resource_type", value="capacity")
    stripped = strip_columns(imputed, "room_id", "building_name", "resource_type")
    return after(DUPLICATE_ROW, stripped.distinct())


def clean_course_prerequisites(
    raw: DataFrame, after: RuleObserver = _noop_observer
) -> DataFrame:
    """Deduplicate prerequisites, then strip the IDs and drop self-references."""
    deduplicated = after(DUPLICATE_ROW, replace_null_markers(raw).distinct())
    prerequisites = strip_columns(deduplicated, "course_id", "prerequisite_course_id")
    not_self_reference = differs_or_null(
        F.col("course_id"), F.col("prerequisite_course_id")
    )
    return after(
        "self_reference", add_pushdown_barrier(prerequisites).filter(not_self_reference)
    )


def clean_courses(raw: DataFrame, after: RuleObserver = _noop_observer) -> DataFrame:
    """Fill titles and types, impute unknown credits and keep the first row per unstripped ID."""
    courses = apply_column_rules(
        replace_null_markers(raw),
        title=_fill_and_strip_rule("Unknown Title"),
        course_type=_fill_and_strip_rule("Unknown Type"),
    )
    imputed = impute_median(courses, "credits", UNKNOWN_CREDITS)
    return after(DUPLICATE_KEY, keep_first(imputed, ["course_id"], ROW_ID).drop(ROW_ID))


def clean_departments(
    raw: DataFrame, after: RuleObserver = _noop_observer
) -> DataFrame:
    """Fill missing department names and deduplicate."""
    departments = apply_column_rules(
        replace_null_markers(raw),
        department_id=strip,
        department_name=_fill_and_strip_rule(UNKNOWN),
        department_location=strip,
    )
    return after(DUPLICATE_ROW, departments.distinct())


def standardize_exam_results(raw: DataFrame) -> DataFrame:
    """Clip negative scores to zero and standardise exam types and dates."""
    return apply_column_rules(
        replace_null_markers(raw),
        student_id=strip,
        course_id=strip,
        exam_type=labels.exam_type,
        score=lambda score: clip_lower(score, 0),
        exam_date=parse_date,
    )


def clean_exam_results(
    raw: DataFrame, after: RuleObserver = _noop_observer
) -> DataFrame:
    """Standardise exam results and deduplicate, including rows that standardising made equal."""
    return after(DUPLICATE_ROW, standardize_exam_results(raw).distinct())


def clean_exam_schedule(
    raw: DataFrame, after: RuleObserver = _noop_observer
) -> DataFrame:
    """Drop exams with a placeholder ID, title-case the exam types and deduplicate."""
    exams = apply_column_rules(
        replace_null_markers(raw),
        course_id=strip,
        faculty_id=strip,
        room_id=strip,
        scheduled_date=parse_date,
        exam_type=lambda col: title_case(strip(fill_null(col, "Unknown Type"))),
    )
    id_checks = (
        not_equal_or_null(F.col(column), placeholder)
        for column, placeholder in PLACEHOLDER_IDS.items()
    )
    valid = after(
        "placeholder_id", add_pushdown_barrier(exams).filter(reduce(and_, id_checks))
    )
    return after(DUPLICATE_ROW, valid.distinct())


def clean_faculties(raw: DataFrame, after: RuleObserver = _noop_observer) -> DataFrame:
    """Parse hire dates, fill missing specialisations and deduplicate."""
    faculties = apply_column_rules(
        replace_null_markers(raw),
        faculty_id=strip,
        full_name=strip,
        hire_date=parse_date,
        specialization=_fill_and_strip_rule(UNKNOWN),
        department_id=strip,
    )
    return after(DUPLICATE_ROW, faculties.distinct())


def clean_faculty_course_assignments(
    raw: DataFrame, after: RuleObserver = _noop_observer
) -> DataFrame:
    """Standardise teaching roles and deduplicate. IDs are not validated."""
    assignments = apply_column_rules(
        replace_null_markers(raw),
        faculty_id=strip,
        course_id=strip,
        semester_id=strip,
        teaching_role=labels.teaching_role,
    )
    return after(DUPLICATE_ROW, assignments.distinct())


def clean_feedback_responses(
    raw: DataFrame, after: RuleObserver = _noop_observer
) -> DataFrame:
    """Keep responses with a rating and a one- or two-digit semester ID, and deduplicate."""
    responses = apply_column_rules(
        after(
            "no_rating", replace_null_markers(raw).filter(F.col("rating").isNotNull())
        ),
        student_id=strip,
        course_id=strip,
        faculty_id=strip,
        semester_id=strip,
        comment_text=_fill_and_strip_rule(labels.NO_COMMENT),
    )
    valid = responses.filter(
        matches_fully(F.col("semester_id"), SHORT_SEMESTER_ID_PATTERN)
    )
    return after(DUPLICATE_ROW, after("bad_semester", valid).distinct())


def clean_grades(raw: DataFrame, after: RuleObserver = _noop_observer) -> DataFrame:
    """Keep grades with a well-formed score range, even if reversed, and deduplicate."""
    grades = strip_columns(
        replace_null_markers(raw), "grade_id", "score_range", "grade"
    )
    valid = grades.filter(matches_fully(F.col("score_range"), SCORE_RANGE_PATTERN))
    return after(DUPLICATE_ROW, after("bad_score_range", valid).distinct())


def clean_semesters(raw: DataFrame, after: RuleObserver = _noop_observer) -> DataFrame:
    """Standardise term names and parse dates. All rows are kept, including duplicates."""
    return apply_column_rules(
        replace_null_markers(raw),
        semester_id=strip,
        term=labels.term,
        start_date=parse_date,
        end_date=parse_date,
    )


def standardize_enrollments(raw: DataFrame) -> DataFrame:
    """Keep enrollments with a well-formed semester ID and fill missing statuses."""
    enrollments = apply_column_rules(
        replace_null_markers(raw),
        student_id=strip,
        course_id=strip,
        semester_id=strip,
        enrollment_status=labels.enrollment_status,
    )
    return enrollments.filter(matches_fully(F.col("semester_id"), SEMESTER_ID_PATTERN))


def clean_student_course_enrollments(
    raw: DataFrame, after: RuleObserver = _noop_observer
) -> DataFrame:
    """Standardise and deduplicate enrollments. Those with a dropped status are kept."""
    return after(
        DUPLICATE_ROW, after("bad_semester", standardize_enrollments(raw)).distinct()
    )


def clean_student_dropout_log(
    raw: DataFrame, after: RuleObserver = _noop_observer
) -> DataFrame:
    """Keep dropouts with a well-formed last semester, fill missing reasons and deduplicate."""
    dropouts = apply_column_rules(
        replace_null_markers(raw),
        student_id=strip,
        dropout_date=parse_date,
        reason=_fill_and_strip_rule(UNKNOWN),
        last_semester=strip,
    )
    valid = dropouts.filter(matches_fully(F.col("last_semester"), SEMESTER_ID_PATTERN))
    return after(DUPLICATE_ROW, after("bad_semester", valid).distinct())


def standardize_students(raw: DataFrame) -> DataFrame:
    """Standardise the values of every student record, preserving its ``row_id``."""
    return apply_column_rules(
        replace_null_markers(raw),
        student_id=strip,
        full_name=strip,
        gender=labels.gender,
        dob=parse_date_day_first,
        nationality=strip,
        admission_date=parse_date,
        department_id=strip,
    )


def clean_students(raw: DataFrame, after: RuleObserver = _noop_observer) -> DataFrame:
    """Standardise and deduplicate student records. Conflicting rows for an ID are all kept."""
    return after(DUPLICATE_ROW, standardize_students(raw).drop(ROW_ID).distinct())


def _fill_and_strip_rule(default: str) -> ColumnRule:
    return lambda col: strip(fill_null(col, default))


CLEANERS: dict[str, Callable[..., DataFrame]] = {
    "attendance_records": clean_attendance,
    "classrooms": clean_classrooms,
    "course_prerequisites": clean_course_prerequisites,
    "courses": clean_courses,
    "departments": clean_departments,
    "exam_results": clean_exam_results,
    "exam_schedule": clean_exam_schedule,
    "faculties": clean_faculties,
    "faculty_course_assignments": clean_faculty_course_assignments,
    "feedback_responses": clean_feedback_responses,
    "grades": clean_grades,
    "semesters": clean_semesters,
    "student_course_enrollments": clean_student_course_enrollments,
    "student_dropout_log": clean_student_dropout_log,
    "students": clean_students,
}
