"""Clean stage: build the clean layer from the raw tables.

Null markers are replaced again when later stages read the clean layer, because stripping can
produce new ones: a blank value is an empty string in a clean table and null in downstream tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starforge.functions.nulls import null_if_marker
from starforge.operators.tidy import add_pushdown_barrier, replace_null_markers
from starforge.plans import labels
from starforge.plans.cleaners import CLEANERS
from starforge.plans.dimensions import SOURCE_TABLES
from starforge.plans.measures import ATTENDED_COLUMN, STUDENT_COURSE_KEY, is_attended
from starforge.schemas import CLEAN_SCHEMAS
from starforge.session import run_concurrently
from starforge.sinks.files import write_csv, write_parquet
from starforge.sources.tables import LazyTables, Tables
from starforge.storage import list_names


def write_clean_layer(spark: SparkSession, raw: Tables, folder: str) -> Tables:
    """Clean the raw tables concurrently, write each as ``<table>_clean`` and read them back."""
    return store_clean_layer(
        spark, LazyTables(raw, lambda name: CLEANERS[name](raw[name])), folder
    )


def store_clean_layer(spark: SparkSession, clean: Tables, folder: str) -> Tables:
    """Write clean tables concurrently, each as ``<table>_clean``, and read them back."""

    def write_table(name: str) -> DataFrame:
        return write_parquet(clean[name], f"{folder}/{name}_clean")

    return dict(zip(clean, run_concurrently(spark, write_table, clean), strict=True))


def read_clean_layer(spark: SparkSession, folder: str) -> Tables:
    """Read the clean layer for downstream use. Dimension source tables keep undeclared columns."""

    def read_table(name: str) -> DataFrame:
        is_dimension_source = name in SOURCE_TABLES.values()
        reader = (
            spark.read
            if is_dimension_source
            else spark.read.schema(CLEAN_SCHEMAS[name])
        )
        return replace_null_markers(reader.parquet(f"{folder}/{name}_clean"))

    return LazyTables(CLEAN_SCHEMAS, read_table)


def export_clean_layer(spark: SparkSession, folder: str, target: str) -> None:
    """Export each stored clean table under the same name, as CSV with a header row."""

    def export_table(name: str) -> None:
        write_csv(spark.read.parquet(f"{folder}/{name}"), f"{target}/{name}")

    run_concurrently(spark, export_table, list_names(spark, folder))


def build_clean_views(raw: Tables) -> Tables:
    """Return unmaterialised clean tables with their declared columns, cleaned on read."""

    def build_view(name: str) -> DataFrame:
        columns = CLEAN_SCHEMAS[name].names
        if name == "attendance_records":
            attendance = CLEANERS[name](_with_attended_flag(raw[name])).select(
                *columns, ATTENDED_COLUMN
            )
            return add_pushdown_barrier(
                replace_null_markers(attendance), *STUDENT_COURSE_KEY
            )
        return add_pushdown_barrier(
            replace_null_markers(CLEANERS[name](raw[name]).select(*columns))
        )

    return LazyTables(raw, build_view)


def _with_attended_flag(raw_attendance: DataFrame) -> DataFrame:
    """Add the attended flag before deduplication.

    Keeping each session's first flag uses a hash aggregate, while a string would need two sorts.
    """
    status = labels.attendance_status(null_if_marker(col("attendance_status")))
    return (
        raw_attendance.withColumn(ATTENDED_COLUMN, status)
        .withColumn(ATTENDED_COLUMN, null_if_marker(col(ATTENDED_COLUMN)))
        .withColumn(ATTENDED_COLUMN, is_attended(ATTENDED_COLUMN))
    )
