"""Streaming attendance aggregates. There is no watermark, so late marks are never dropped."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    count_if,
    current_timestamp,
    isnotnull,
    lit,
    min_by,
    octet_length,
    trunc,
)
from pyspark.sql.streaming import StreamingQuery

from starforge.functions.nulls import is_missing, null_if_marker
from starforge.functions.parsing import parse_date
from starforge.functions.text import strip
from starforge.functions.values import to_indicator
from starforge.operators.buckets import (
    BUCKET_COL,
    by_bucket,
    filter_by_buckets,
    with_bucket,
)
from starforge.operators.dedupe import keep_first, keep_last
from starforge.operators.joins import join_null_safe
from starforge.operators.tidy import (
    add_pushdown_barrier,
    replace_null_markers,
    apply_column_rules,
    strip_columns,
)
from starforge.plans import labels
from starforge.plans.cleaners import ATTENDANCE_KEY, standardize_attendance
from starforge.plans.measures import (
    STUDENT_COURSE_KEY,
    is_attended,
    with_attendance_rate,
)
from starforge.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    LONG,
    ROW_ID,
    TEXT,
    make_schema,
)
from starforge.session import small_tasks
from starforge.sinks.merge_table import MergeOnReadTable
from starforge.storage import stage
from starforge.streaming.job import StreamJob

# Maximum total size of the session keys to broadcast when looking up superseded marks.
_BROADCAST_THRESHOLD_BYTES = 16 * 2**20

_MARK_COLUMNS = {
    "student_id": TEXT,
    "course_id": TEXT,
    "session_date": DATE,
    "row_id": LONG,
    "attended": BOOLEAN,
    "displaces": BOOLEAN,
}
_MARKS_SCHEMA = make_schema(**_MARK_COLUMNS, bucket=INT)
_COMPARED_MARKS_SCHEMA = make_schema(**_MARK_COLUMNS, attended_before=BOOLEAN)
_RATES_SCHEMA = make_schema(
    student_id=TEXT,
    course_id=TEXT,
    attended_sessions=LONG,
    total_sessions=LONG,
    attendance_rate=DOUBLE,
    batch=LONG,
    bucket=INT,
)
_WEEKLY_SCHEMA = make_schema(
    course_id=TEXT,
    week_start=DATE,
    mark_count=LONG,
    attended_marks=LONG,
    unmarked_count=LONG,
)


class AttendanceRates(StreamJob):
    """Incrementally maintains the attendance rate for each student and course.

    Marks are deduplicated per session, keeping the lowest ``row_id`` regardless of arrival order.
    Streaming state determines which incoming marks take effect. These are appended to a log, which
    is read only when a mark is superseded and its contribution must be retracted. Marks and rates
    are bucketed, so a micro-batch reads only the affected buckets and writes only the changed rates.

    State costs one lookup and one write per mark, which is efficient while batches are small
    relative to the log. With ``large_batches``, each batch is instead aggregated with the full log,
    producing the same result. A job must be restarted with the same setting it started with.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interval: str | None = None,
        large_batches: bool = False,
    ):
        super().__init__(spark, folder, interval)
        self._large_batches = large_batches

    def start(self, stream_df: DataFrame) -> list[StreamingQuery]:
        marks = _add_attended_flag(standardize_attendance(stream_df))
        if self._large_batches:
            return [self._for_each_batch(marks, "rates", self._update_from_log)]
        return [
            self._for_each_batch(_get_effective_marks(marks), "rates", self._update)
        ]

    def read(self) -> DataFrame:
        return self._rates().read().drop("batch", BUCKET_COL)

    def _update(self, effective_df: DataFrame, batch_id: int) -> None:
        # Read only earlier versions so that replaying a batch is idempotent.
        marks_table = MergeOnReadTable(
            self.spark,
            f"{self.folder}/marks",
            _MARKS_SCHEMA,
            _get_first_marks,
            layout=by_bucket,
        )
        if self._repeats_a_time("rates", batch_id):
            effective_df = _get_unlogged_marks(
                stage(effective_df, "batch"), marks_table.unmerged(before=batch_id)
            )
        added_df = marks_table.commit(
            with_bucket(effective_df, ATTENDANCE_KEY), batch_id
        )
        self._revise(
            added_df,
            _get_superseded_marks(marks_table.unmerged(before=batch_id), added_df),
            batch_id,
        )

    def _update_from_log(self, batch_df: DataFrame, batch_id: int) -> None:
        # The micro-batch has its own SparkSession, so its task size settings affect no other job.
        spark = batch_df.sparkSession
        marks_table = MergeOnReadTable(
            spark, f"{self.folder}/marks", _COMPARED_MARKS_SCHEMA, _get_first_marks
        )
        effective_df = _get_marks_preceding_log(
            batch_df, marks_table.unmerged(before=batch_id)
        )
        with small_tasks(effective_df):
            added_df = marks_table.commit(effective_df, batch_id)
        superseded_df = added_df.filter("displaces").withColumn(
            "attended", col("attended_before")
        )
        self._revise(added_df, superseded_df, batch_id)

    def _revise(
        self, added_df: DataFrame, superseded_df: DataFrame, batch_id: int
    ) -> None:
        rates_table = self._rates()
        deltas_df = with_bucket(
            _compute_session_deltas(added_df, superseded_df), STUDENT_COURSE_KEY
        ).persist()
        try:
            updated_df = _apply_session_deltas(
                rates_table.unmerged(before=batch_id), deltas_df
            )
            rates_table.commit(
                updated_df.withColumn("batch", lit(batch_id).cast("long")), batch_id
            )
        finally:
            deltas_df.unpersist()

    def _rates(self) -> MergeOnReadTable:
        path = f"{self.folder}/rates"
        return MergeOnReadTable(
            self.spark, path, _RATES_SCHEMA, _get_latest_rates, layout=by_bucket
        )


def _get_latest_rates(rates: DataFrame) -> DataFrame:
    return keep_last(rates, STUDENT_COURSE_KEY, "batch")


def _get_first_marks(marks: DataFrame) -> DataFrame:
    return keep_first(marks, ATTENDANCE_KEY, ROW_ID)


def _add_attended_flag(marks: DataFrame) -> DataFrame:
    """Replace the status with an ``attended`` flag, which is null where the status is missing."""
    normalized_df = apply_column_rules(marks, attendance_status=null_if_marker)
    return normalized_df.select(
        *ATTENDANCE_KEY, ROW_ID, is_attended().alias("attended")
    )


def _get_marks_preceding_log(batch_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Return the incoming marks that take effect, each with the flag of any mark it supersedes."""
    previous_df = log_df.select(*batch_df.columns, col(ROW_ID).alias("logged_id"))
    return (
        batch_df.unionByName(previous_df, allowMissingColumns=True)
        .groupBy(*ATTENDANCE_KEY)
        .agg(
            F.min(ROW_ID).alias(ROW_ID),
            min_by("attended", ROW_ID).alias("attended"),
            F.min("logged_id").alias("logged_id"),
            min_by("attended", "logged_id").alias("attended_before"),
        )
        .filter(~col(ROW_ID).eqNullSafe(col("logged_id")))
        .withColumn("displaces", isnotnull("logged_id"))
    )


def _get_effective_marks(flagged_df: DataFrame) -> DataFrame:
    """Emit each session's first mark in the batch it arrives in, flagged if it supersedes another."""
    return (
        flagged_df.withColumn("batch_time", current_timestamp())
        .groupBy(*ATTENDANCE_KEY)
        .agg(
            F.min(ROW_ID).alias(ROW_ID),
            min_by("attended", ROW_ID).alias("attended"),
            min_by("batch_time", ROW_ID).alias("arrived"),
            (F.min("batch_time") != F.max("batch_time")).alias("displaces"),
        )
        # In a stream, current_timestamp() is the batch timestamp, which is stable across retries.
        .filter(col("arrived") == current_timestamp())
    )


def _get_unlogged_marks(effective_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Return the marks not yet in the log, for a batch whose timestamp is not unique.

    Any of them may supersede an existing mark, so all are flagged with ``displaces``.
    """
    unlogged_df = join_null_safe(
        effective_df, log_df, [*ATTENDANCE_KEY, ROW_ID], "anti"
    )
    return unlogged_df.withColumn("displaces", lit(True))


def _get_superseded_marks(log_df: DataFrame, added_df: DataFrame) -> DataFrame:
    """Return the previously effective marks that ``added_df`` supersedes."""
    keys_df = added_df.filter("displaces").select(*ATTENDANCE_KEY, BUCKET_COL)
    size_bytes = keys_df.agg(
        F.sum(octet_length(concat_ws(",", *ATTENDANCE_KEY)))
    ).first()[0]
    if size_bytes is None:
        return log_df.limit(0)
    lookup_df = (
        broadcast(keys_df) if size_bytes <= _BROADCAST_THRESHOLD_BYTES else keys_df
    )
    previous_df = join_null_safe(
        filter_by_buckets(log_df, keys_df), lookup_df, ATTENDANCE_KEY, "semi"
    )
    return keep_first(previous_df, ATTENDANCE_KEY, ROW_ID)


def _compute_session_deltas(added_df: DataFrame, superseded_df: DataFrame) -> DataFrame:
    """Compute the net change in session counts for each student and course."""
    changes_df = added_df.withColumn("sign", lit(1)).union(
        superseded_df.withColumn("sign", lit(-1))
    )
    return (
        add_pushdown_barrier(
            replace_null_markers(strip_columns(changes_df, *STUDENT_COURSE_KEY))
        )
        .dropna(subset=STUDENT_COURSE_KEY)
        .groupBy(*STUDENT_COURSE_KEY)
        .agg(
            F.sum(col("sign") * to_indicator(col("attended"))).alias(
                "attended_sessions"
            ),
            F.sum(col("sign") * to_indicator(isnotnull("attended"))).alias(
                "total_sessions"
            ),
        )
    )


def _apply_session_deltas(stored_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
    """Return the updated counts and rate for each student and course in ``deltas_df``."""
    affected_df = filter_by_buckets(stored_df, deltas_df).join(
        deltas_df, STUDENT_COURSE_KEY, "semi"
    )
    previous_df = _get_latest_rates(affected_df).select(*deltas_df.columns)
    agg_exprs = [
        F.sum(name).alias(name) for name in ("attended_sessions", "total_sessions")
    ]
    return with_attendance_rate(
        previous_df.union(deltas_df)
        .groupBy(*STUDENT_COURSE_KEY, BUCKET_COL)
        .agg(*agg_exprs)
    )


class WeeklyAttendance(StreamJob):
    """Counts the marks received per course and week. A late mark updates its session's week."""

    def start(self, stream_df: DataFrame) -> list[StreamingQuery]:
        return [
            self._for_each_batch(
                count_weekly_marks(stream_df), "weeks", self._weeks().commit
            )
        ]

    def read(self) -> DataFrame:
        return self._weeks().read()

    def _weeks(self) -> MergeOnReadTable:
        # Counts increase monotonically, so a week's latest row has the highest mark_count.
        keep_latest = partial(
            keep_last, keys=["course_id", "week_start"], order="mark_count"
        )
        return MergeOnReadTable(
            self.spark, f"{self.folder}/weeks", _WEEKLY_SCHEMA, keep_latest
        )


def count_weekly_marks(raw_df: DataFrame) -> DataFrame:
    """Count raw marks, including duplicates, per course and week (starting on Monday).

    Supports both batch and streaming DataFrames.
    """
    status = col("attendance_status")
    marks = raw_df.select(
        null_if_marker(strip("course_id")).alias("course_id"),
        trunc(parse_date(col("session_date")), "week").alias("week_start"),
        labels.attendance_status(status).alias("status"),
        is_missing(status).alias("unmarked"),
    )
    return (
        add_pushdown_barrier(marks)
        .dropna(subset=["course_id", "week_start"])
        .groupBy("course_id", "week_start")
        .agg(
            count("*").alias("mark_count"),
            count_if(is_attended("status")).alias("attended_marks"),
            count_if("unmarked").alias("unmarked_count"),
        )
    )
