"""Standardization rules for manually entered categorical values.

These functions expect null markers to have already been replaced with null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, upper

from starforge.functions.nulls import fill_null
from starforge.functions.text import capitalize, strip
from starforge.functions.values import map_values_or_default, map_values

UNKNOWN = "Unknown"
NO_COMMENT = "No Comment"

# Mappings from spellings found in the source data to their canonical labels.
STATUS_SYNONYMS = {"P": "PRESENT", "A": "ABSENT"}
TERM_TYPOS = {"sprng": "spring"}
ROLE_SYNONYMS = {
    "instructor": "Instructor",
    "INSTRUCTOR": "Instructor",
    "ta": "Teaching Assistant",
    "TA": "Teaching Assistant",
    "teaching assistant": "Teaching Assistant",
}
EXAM_TYPES = {
    "mid": "Midterm",
    "midterm": "Midterm",
    "final": "Final",
    "quiz": "Quiz",
    "assessment": "Assessment",
}
GENDERS = {
    "F": "Female",
    "Female": "Female",
    "M": "Male",
    "Male": "Male",
    "O": "Other",
    "Other": "Other",
}

# Standardized statuses that count as attended.
ATTENDED_STATUSES = ("PRESENT", "LATE")


def attendance_status(raw: Column) -> Column:
    """Uppercase the status and expand the one-letter codes for present and absent."""
    return map_values(upper(strip(raw)), STATUS_SYNONYMS)


def enrollment_status(raw: Column) -> Column:
    """Trim the status, defaulting to ``Unknown`` if it is missing."""
    return _strip_or_unknown(raw)


def exam_type(raw: Column) -> Column:
    """Map the value to one of the four exam types, defaulting to ``Unknown``."""
    return map_values_or_default(lower(strip(raw)), EXAM_TYPES, UNKNOWN)


def gender(raw: Column) -> Column:
    """Map the value to ``Female``, ``Male``, ``Other`` or ``Unknown`` (case-sensitive)."""
    return map_values_or_default(strip(raw), GENDERS, UNKNOWN)


def teaching_role(raw: Column) -> Column:
    """Standardize known spellings of the two common roles. Other roles are only trimmed."""
    return map_values(_strip_or_unknown(raw), ROLE_SYNONYMS)


def term(raw: Column) -> Column:
    """Correct known typos and capitalize the term."""
    return capitalize(map_values(lower(strip(raw)), TERM_TYPOS))


def _strip_or_unknown(raw: Column) -> Column:
    # A whitespace-padded "nan" only matches the null marker after trimming.
    return fill_null(nullif(strip(raw), lit("nan")), UNKNOWN)
