"""Incremental loads for the stored star schema tables."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, sha2, when
from pyspark.sql.types import StructField, StructType

from starforge.operators.dedupe import keep_last
from starforge.operators.numbering import expand_with_ids, assign_date_keys
from starforge.operators.tidy import replace_null_markers
from starforge.plans.cleaners import standardize_students
from starforge.plans.fact import FACT_ID
from starforge.schemas import (
    BOOLEAN,
    DATE,
    FACT_TABLE,
    LONG,
    ROW_ID,
    STAR_SCHEMAS,
    TEXT,
    make_schema,
)
from starforge.session import small_frame
from starforge.sinks.files import get_overwrite_writer, write_parquet
from starforge.sinks.merge_table import MergeOnReadTable
from starforge.storage import exists

_STUDENT_SCHEMA = StructType([*STAR_SCHEMAS["dim_students"], StructField(ROW_ID, LONG)])
_DATE_SCHEMA = make_schema(date_id=LONG, calendar_date=DATE, is_new=BOOLEAN)


def get_latest_students(raw_students: DataFrame) -> DataFrame:
    """Return the latest cleaned record for each student. Later rows supersede earlier ones."""
    cleaned_df = replace_null_markers(standardize_students(raw_students)).dropna(
        subset="student_id"
    )
    return _deduplicate_students(cleaned_df.select(*_STUDENT_SCHEMA.names))


def _deduplicate_students(students: DataFrame) -> DataFrame:
    return keep_last(students, ["student_id"], ROW_ID)


class StudentDimension:
    """A stored dimension that keeps the row with the highest ``row_id`` for each student."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergeOnReadTable(
            spark, path, _STUDENT_SCHEMA, _deduplicate_students
        )

    def merge(self, raw_students: DataFrame) -> None:
        """Upsert a batch of students. Batches can safely be replayed or arrive out of order."""
        incoming_df = get_latest_students(raw_students)
        existing_df = self._table.unmerged()
        is_superseded = [
            incoming_df.student_id == existing_df.student_id,
            incoming_df[ROW_ID] <= existing_df[ROW_ID],
        ]
        self._table.commit(incoming_df.join(existing_df, is_superseded, "anti"))

    def read(self) -> DataFrame:
        """Return the current state of the dimension."""
        return self._table.read()


class DateDimension:
    """A stored date dimension whose surrogate keys never change once assigned."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergeOnReadTable(spark, path, _DATE_SCHEMA)

    def add(self, df: DataFrame, date_col: str) -> None:
        """Insert the new dates in ``date_col``, assigning the next keys in calendar order.

        Dates added after the initial load are flagged ``is_new``.
        """
        existing_df = self.read()
        max_id = existing_df.agg(F.max("date_id")).first()[0] or 0
        dates_df = df.select(col(date_col).alias("calendar_date"))
        # The dimension has at most one row per calendar day, so it is small enough to broadcast.
        new_dates_df = dates_df.join(broadcast(existing_df), "calendar_date", "anti")
        keyed_df = assign_date_keys(
            new_dates_df, "calendar_date", "date_id", first_id=max_id + 1
        )
        self._table.commit(
            keyed_df.withColumn("is_new", lit(self._table.next_version() > 0))
        )

    def read(self) -> DataFrame:
        """Return the current state of the dimension."""
        return self._table.read()


@dataclass(frozen=True)
class SemesterFact:
    """The fact table, partitioned by semester.

    The load methods expect a materialized result of ``starforge.plans.fact.build_counted_fact``.
    """

    spark: SparkSession
    path: str

    def rebuild(self, counted_df: DataFrame) -> None:
        """Overwrite the whole table, assigning surrogate keys from 1."""
        self._write(expand_with_ids(counted_df, FACT_ID), "static")

    def load_semester(self, counted_df: DataFrame, semester_id: str) -> None:
        """Add or overwrite one semester. Its keys start after the maximum key of the others."""
        other_semesters_df = self._stored().filter(
            col("semester") != _semester_partition_value(lit(semester_id))
        )
        max_id = other_semesters_df.agg(F.max(FACT_ID)).first()[0] or 0
        semester_df = counted_df.filter(col("semester_id") == semester_id)
        fact_df = expand_with_ids(semester_df, FACT_ID, first_id=max_id + 1)
        if semester_df.isEmpty():
            # Dynamic overwrite skips partitions with no incoming rows, so overwrite it directly.
            partition_value = (
                self.spark.range(1)
                .select(_semester_partition_value(lit(semester_id)))
                .first()[0]
            )
            write_parquet(fact_df, f"{self.path}/semester={partition_value}")
        else:
            self._write(fact_df, "dynamic")

    def read(self) -> DataFrame:
        """Return the current state of the fact table."""
        return self._stored().drop("semester")

    def _stored(self) -> DataFrame:
        schema = StructType([*STAR_SCHEMAS[FACT_TABLE], StructField("semester", TEXT)])
        if not exists(self.spark, self.path):
            return small_frame(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        writer = get_overwrite_writer(
            df.withColumn("semester", _semester_partition_value(col("semester_id"))),
            self.path,
        )
        writer.save(
            format="parquet",
            partitionBy="semester",
            partitionOverwriteMode=overwrite_mode,
        )


def _semester_partition_value(semester_id: Column) -> Column:
    """Return a filesystem-safe partition value: the ID if already safe, else its SHA-256 hash."""
    digest = sha2(coalesce(semester_id, lit("")), 256)
    return when(semester_id.rlike(r"\A[A-Z][A-Z0-9]{0,31}\z"), semester_id).otherwise(
        digest
    )
