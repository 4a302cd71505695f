"""Student history as a Type 2 slowly changing dimension (SCD)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from starforge.operators.numbering import add_row_numbers, add_group_row_numbers
from starforge.operators.tidy import replace_null_markers
from starforge.plans.cleaners import standardize_students
from starforge.schemas import CLEAN_SCHEMAS, ROW_ID

_, *_TRACKED = CLEAN_SCHEMAS["students"].names


def build_student_history(raw_students: DataFrame) -> DataFrame:
    """Return each version of a student's cleaned record, with its validity range in source rows.

    A row starts a new version if it differs from the student's previous row. ``valid_to_row`` is
    exclusive. Adjacent rows are compared with a self-join on row number, so a student with many
    rows is spread across multiple tasks.
    """
    students = replace_null_markers(standardize_students(raw_students)).dropna(
        subset="student_id"
    )
    sort_key = struct("student_id", ROW_ID)
    attributes = struct(*_TRACKED)
    records = students.select(
        "student_id", ROW_ID, attributes.alias("entry"), sort_key.alias("order")
    )
    numbered = add_row_numbers(records, "order", "place")
    previous_rows = numbered.select(
        "student_id", "entry", (col("place") + 1).alias("place")
    )
    version_starts = numbered.join(previous_rows, previous_rows.columns, "anti").drop(
        "order", "place"
    )
    versions = add_group_row_numbers(version_starts, "student_id", ROW_ID, "version_no")
    version_ends = versions.select("student_id", col("version_no") - 1, ROW_ID)
    version_key = ["student_id", "version_no"]
    return versions.join(
        version_ends.toDF(*version_key, "valid_to_row"), version_key, "left"
    ).select(
        "student_id",
        col("version_no").cast("int"),
        "entry.*",
        col(ROW_ID).alias("valid_from_row"),
        "valid_to_row",
        col("valid_to_row").isNull().alias("is_current"),
    )
