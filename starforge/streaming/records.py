"""Streaming jobs that clean and join records using the same rules as the batch pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from starforge.operators.joins import join_null_safe
from starforge.operators.tidy import replace_null_markers
from starforge.plans.cleaners import standardize_enrollments, standardize_exam_results
from starforge.plans.fact import BASE_SCHEMA, build_fact_base, build_student_date_keys
from starforge.schemas import CLEAN_SCHEMAS
from starforge.session import run_concurrently
from starforge.sinks.merge_table import MergeOnReadTable
from starforge.sources.tables import Tables
from starforge.storage import stage
from starforge.streaming.job import StreamJob


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires update mode.

    A streaming ``distinct`` shuffles every duplicate of a row to one task, whereas an aggregation
    combines duplicates before the shuffle. A row is new if it has been seen with only one batch
    timestamp. Spark checkpoints that timestamp, so a retried batch emits the same rows. A row can
    only be emitted again by a batch that has the same timestamp as an earlier one.
    """
    grouped = stream_df.withColumn("_batch_time", current_timestamp()).groupBy(
        *stream_df.columns
    )
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return grouped.agg(is_new.alias("_is_new")).filter("_is_new").drop("_is_new")


def _get_clean_table(job: StreamJob, name: str) -> MergeOnReadTable:
    return MergeOnReadTable(
        job.spark, f"{job.folder}/{name}_clean", CLEAN_SCHEMAS[name]
    )


def _store_new_rows(
    table: MergeOnReadTable, df: DataFrame, batch_id: int, check_existing: bool
) -> DataFrame:
    """Commit a batch from ``deduplicate_stream`` and return the committed rows."""
    if check_existing:
        # Staging materializes the whole batch, so its state is saved even if the join skips input.
        df = join_null_safe(
            stage(df, "batch"), table.unmerged(batch_id), df.columns, "anti"
        )
    return table.commit(df, batch_id)


class CleanExamResults(StreamJob):
    """Appends each distinct cleaned exam result once, no matter how late duplicates arrive."""

    def start(self, source_df: DataFrame) -> list[StreamingQuery]:
        exams_df = deduplicate_stream(standardize_exam_results(source_df))
        return [self._for_each_batch(exams_df, "exams", self._store)]

    def read(self) -> DataFrame:
        return _get_clean_table(self, "exam_results").read()

    def _store(self, exams_df: DataFrame, batch_id: int) -> None:
        table = _get_clean_table(self, "exam_results")
        _store_new_rows(
            table, exams_df, batch_id, self._repeats_a_time("exams", batch_id)
        )


class EnrollmentBase(StreamJob):
    """Incrementally adds new enrollments to the fact base table.

    Assignments and students are snapshotted from ``clean_tables`` when the job is created.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        clean_tables: Tables,
        interval: str | None = None,
    ):
        super().__init__(spark, folder, interval)
        static_dfs = (
            clean_tables["faculty_course_assignments"],
            build_student_date_keys(clean_tables["students"]),
        )
        self._sides = run_concurrently(
            spark, lambda df: stage(df, "join-side"), static_dfs
        )

    def start(self, source_df: DataFrame) -> list[StreamingQuery]:
        enrollments_df = deduplicate_stream(standardize_enrollments(source_df))
        return [self._for_each_batch(enrollments_df, "base", self._extend)]

    def read(self) -> DataFrame:
        return self._base().read()

    def _extend(self, enrollments_df: DataFrame, batch_id: int) -> None:
        # Join the committed rows so AQE can adapt to size and skew, which it can't in a stateful query.
        table = _get_clean_table(self, "student_course_enrollments")
        committed_df = _store_new_rows(
            table, enrollments_df, batch_id, self._repeats_a_time("base", batch_id)
        )
        self._base().commit(
            build_fact_base(replace_null_markers(committed_df), *self._sides), batch_id
        )

    def _base(self) -> MergeOnReadTable:
        return MergeOnReadTable(self.spark, f"{self.folder}/base", BASE_SCHEMA)
