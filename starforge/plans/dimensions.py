"""The five dimensions of the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, dayofmonth, month, year

from starforge.operators.numbering import assign_date_keys
from starforge.schemas import CLEAN_SCHEMAS, STAR_SCHEMAS
from starforge.sources.tables import Tables

# Dimensions that are an unfiltered projection of a single clean table.
SOURCE_TABLES = {
    "dim_students": "students",
    "dim_courses": "courses",
    "dim_faculty": "faculties",
    "dim_semesters": "semesters",
}


def build_admission_date_keys(students: DataFrame) -> DataFrame:
    """Assign each distinct admission date a sequential ``date_id`` in chronological order."""
    return assign_date_keys(students, "admission_date", "date_id")


def with_date_id(students: DataFrame) -> DataFrame:
    """Add the admission ``date_id`` to each student record, or null if the date is missing."""
    # Safe to broadcast: at most one row per calendar day.
    date_keys = broadcast(build_admission_date_keys(students))
    return students.join(date_keys, "admission_date", "left").select(
        *students.columns, "date_id"
    )


def build_date_dimension(students: DataFrame) -> DataFrame:
    """Build the date dimension from the admission dates of all students, enrolled or not."""
    return extract_date_parts(build_admission_date_keys(students))


def extract_date_parts(date_keys: DataFrame) -> DataFrame:
    """Return each ``date_id`` with the day, month and year of its ``admission_date``."""
    return date_keys.select(
        "date_id",
        dayofmonth("admission_date").alias("admission_day"),
        month("admission_date").alias("admission_month"),
        year("admission_date").alias("admission_year"),
    )


def build_dimension(clean: Tables, name: str) -> DataFrame:
    """Build a dimension by table name. Undeclared columns and duplicate IDs are preserved."""
    if name == "dim_date":
        return build_date_dimension(clean["students"])
    source = SOURCE_TABLES[name]
    return clean[source].drop(
        *set(CLEAN_SCHEMAS[source].names) - set(STAR_SCHEMAS[name].names)
    )
