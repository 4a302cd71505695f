import re
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from starforge.schemas import INT, TEXT, make_schema
from starforge.sinks.merge_table import MergeOnReadTable
from starforge.streaming.attendance import AttendanceRates, WeeklyAttendance
from starforge.streaming.ingest import TolerantLoad, WorkbookIngest, compute_sheet_sizes
from starforge.streaming.job import StreamJob
from starforge.streaming.records import CleanExamResults
from starforge.streaming.replay import replay
from tests.support import assert_rows_equal, make_df, make_raw_df
from tests.workbook_files import make_delivery, build_xlsx


def deliver_and_run(job, df):
    """Append rows to the job's input directory, run it from its checkpoint, and return its result."""
    input_dir = f"{job.folder}/inbox"
    df.write.parquet(input_dir, mode="append")
    job.run(job.spark.readStream.schema(df.schema).parquet(input_dir))
    return job.read()


@contextmanager
def crash_after_writing(table_name, monkeypatch):
    original_commit = MergeOnReadTable.commit

    def commit_then_crash(table, *args):
        result = original_commit(table, *args)
        if Path(table.path).name == table_name:
            raise ConnectionError("lost before the batch was recorded")
        return result

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(MergeOnReadTable, "commit", commit_then_crash)
        yield


def deliver_with_first_batch_timestamp(job, df, monkeypatch):
    """Run a second micro-batch with the same batch timestamp as the first."""

    def fail_batch(*_):
        raise ConnectionError("lost before the batch was computed")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StreamJob, "_repeats_a_time", fail_batch)
        deliver_and_run(job, df)
    first_log, second_log = sorted(Path(job.folder).glob("progress/*/offsets/[01]"))
    timestamp_re = re.compile(r'"batchTimestampMs":\d+')
    second_log.write_text(
        timestamp_re.sub(
            timestamp_re.search(first_log.read_text())[0], second_log.read_text()
        )
    )
    second_log.with_name(".1.crc").unlink(missing_ok=True)
    job.run(job.spark.readStream.schema(df.schema).parquet(f"{job.folder}/inbox"))
    return job.read()


def make_marks(spark, *rows):
    columns = "row_id student_id course_id session_date attendance_status"
    return make_raw_df(spark, "attendance_records", columns, *rows)


def test_late_record_with_lower_row_id_replaces_existing_record(spark, folder):
    job = AttendanceRates(spark, folder)
    first_df = make_marks(
        spark, (5, "S1", "C1", "2020-01-01", "P"), (6, "S1", "C1", None, "P")
    )
    assert_rows_equal(deliver_and_run(job, first_df), [("S1", "C1", 2, 2, 1.0)])
    second_df = make_marks(
        spark, (3, "S1", "C1", "2020-01-01", "A"), (9, "S1", "C1", "bad", "A")
    )
    assert_rows_equal(deliver_and_run(job, second_df), [("S1", "C1", 1, 2, 0.5)])
    blank_status_df = make_marks(
        spark, (1, "S1", "C1", "2020-01-01", " "), (2, "S1", "C1", None, " ")
    )
    assert_rows_equal(deliver_and_run(job, blank_status_df), [("S1", "C1", 0, 0, None)])


@pytest.mark.parametrize("last_written", ["marks", "rates"])
def test_mid_batch_crash_does_not_lose_or_duplicate_records(
    spark, folder, monkeypatch, last_written
):
    job = AttendanceRates(spark, folder)
    with crash_after_writing(last_written, monkeypatch):
        deliver_and_run(job, make_marks(spark, (1, "S1", "C1", "2020-01-01", "P")))
    rates_df = deliver_and_run(
        job, make_marks(spark, (2, "S1 ", "C1", "2020-01-01", "A"))
    )
    assert_rows_equal(rates_df, [("S1", "C1", 1, 2, 0.5)])


def test_large_batch_mode_replaces_records_without_state_store(spark, folder):
    job = AttendanceRates(spark, folder, large_batches=True)
    first_df = make_marks(
        spark, (5, "S1", "C1", "2020-01-01", "P"), (6, "S1", "C1", None, "P")
    )
    assert_rows_equal(deliver_and_run(job, first_df), [("S1", "C1", 2, 2, 1.0)])
    second_df = make_marks(
        spark, (3, "S1", "C1", "2020-01-01", "A"), (9, "S1", "C1", "bad", "A")
    )
    assert_rows_equal(
        deliver_and_run(job, second_df.union(first_df)), [("S1", "C1", 1, 2, 0.5)]
    )
    blank_status_df = make_marks(
        spark, (1, "S1", "C1", "2020-01-01", " "), (2, "S1", "C1", None, " ")
    )
    assert_rows_equal(deliver_and_run(job, blank_status_df), [("S1", "C1", 0, 0, None)])
    assert not list(Path(folder).glob("progress/*/state/*"))


@pytest.mark.parametrize("last_written", ["marks", "rates"])
def test_large_batch_mode_replaces_record_exactly_once_after_crash(
    spark, folder, monkeypatch, last_written
):
    job = AttendanceRates(spark, folder, large_batches=True)
    deliver_and_run(job, make_marks(spark, (5, "S1", "C1", "2020-01-01", "A")))
    with crash_after_writing(last_written, monkeypatch):
        deliver_and_run(job, make_marks(spark, (1, "S1", "C1", "2020-01-01", "P")))
    rates_df = deliver_and_run(
        job, make_marks(spark, (2, "S1 ", "C1", "2020-01-01", "A"))
    )
    assert_rows_equal(rates_df, [("S1", "C1", 1, 2, 0.5)])


def test_retried_batch_still_updates_deduplication_state(spark, folder, monkeypatch):
    def make_exams(*scores):
        return make_raw_df(
            spark, "exam_results", "score", *((score,) for score in scores)
        )

    job = CleanExamResults(spark, folder)
    with crash_after_writing("exam_results_clean", monkeypatch):
        deliver_and_run(job, make_exams(1, 2))
    assert_rows_equal(
        deliver_and_run(job, make_exams(2, 3)).select("score"), [(1,), (2,), (3,)]
    )


def test_batches_with_same_timestamp_write_no_duplicates(spark, folder, monkeypatch):
    first_df, second_df = (
        make_raw_df(spark, "exam_results", "score", (1,), (n,)) for n in (2, 3)
    )
    job = CleanExamResults(spark, folder)
    deliver_and_run(job, first_df)
    clean_df = deliver_with_first_batch_timestamp(job, second_df, monkeypatch)
    assert_rows_equal(clean_df.select("score"), [(1,), (2,), (3,)])


def test_batches_with_same_timestamp_count_each_session_once(
    spark, folder, monkeypatch
):
    def make_sessions(*rows):
        return make_marks(
            spark,
            *(
                (row_id, "S1", "C1", f"2020-01-0{day}", status)
                for row_id, day, status in rows
            ),
        )

    job = AttendanceRates(spark, folder)
    deliver_and_run(job, make_sessions((5, 1, "P"), (6, 2, "P")))
    second_df = make_sessions((3, 1, "A"), (9, 2, "A"), (10, 3, "P"), (11, 4, "P"))
    assert_rows_equal(
        deliver_with_first_batch_timestamp(job, second_df, monkeypatch),
        [("S1", "C1", 3, 4, 0.75)],
    )


def test_append_only_table_compacts_small_files(spark, folder):
    table = MergeOnReadTable(spark, folder, make_schema(n=INT), weigh_every=2)
    for n in (1, 1, 2):
        table.commit(make_df(spark, "n int", (n,)))
    assert_rows_equal(table.read(), [(1,), (1,), (2,)])
    assert_rows_equal(table.unmerged(before=1), [(1,)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_record_arriving_years_late_updates_its_event_time_week(spark, folder):
    job = WeeklyAttendance(spark, folder)
    on_time_df = make_marks(
        spark, (1, "S1", "C1", "2020-01-05", "p"), (2, "S1", "C1", "2024-01-01", "")
    )
    deliver_and_run(job, on_time_df)
    weekly_df = deliver_and_run(
        job, make_marks(spark, (3, None, " C1", "2019-12-30", "A"))
    )
    assert_rows_equal(
        weekly_df,
        [("C1", date(2019, 12, 30), 2, 1, 0), ("C1", date(2024, 1, 1), 1, 0, 1)],
    )


def test_replay_delivers_rows_exactly_once_after_crash_or_rerun(
    spark, folder, monkeypatch
):
    job = WeeklyAttendance(spark, folder)
    source_df = make_marks(
        spark, *((n, "S1", "C1", "2024-01-01", "P") for n in range(9))
    )
    with crash_after_writing("weeks", monkeypatch):
        replay(source_df, job)
    for _ in range(2):
        assert_rows_equal(replay(source_df, job), [("C1", date(2024, 1, 1), 9, 9, 0)])
    new_df = make_marks(spark, (9, "S1", "C1", "2024-01-02", "A"))
    assert_rows_equal(replay(new_df, job), [("C1", date(2024, 1, 1), 10, 9, 0)])


def test_duplicates_are_dropped_across_restarts(spark, folder):
    def make_exams(*rows):
        return make_raw_df(spark, "exam_results", "student_id score", *rows)

    original_conf = spark.conf.getAll
    job = CleanExamResults(spark, folder)
    deliver_and_run(job, make_exams(("S1", -5), (None, None)))
    clean_df = deliver_and_run(job, make_exams((" S1", 0), ("NA", None), ("S2", 1)))
    assert_rows_equal(
        clean_df.select("student_id", "score"), [("S1", 0), (None, None), ("S2", 1)]
    )
    assert spark.conf.getAll == original_conf


def test_each_line_is_loaded_or_quarantined(spark, folder):
    def make_lines(*rows):
        schema = "line_id bigint, csv_text string, file_name string, line_no int"
        return make_df(spark, schema, *((*row, "t.csv", 2) for row in rows))

    job = TolerantLoad(spark, folder, "t.csv", make_schema(label=TEXT, amount=INT))
    deliver_and_run(job, make_lines((1, "a,1"), (2, "a,x")))
    assert_rows_equal(
        deliver_and_run(job, make_lines((3, "a,1"), (4, "a"))),
        [(1, "a", 1), (3, "a", 1)],
    )
    assert_rows_equal(
        job.quarantine(), [(2, "a,x", "bad_value"), (4, "a", "field_count")]
    )


def test_sheet_is_replaced_only_by_newer_delivery(spark, folder):
    job = WorkbookIngest(spark, folder)
    deliver_and_run(
        job,
        make_delivery(
            spark, (5, "north", build_xlsx({"a": [["x"], [1]], "b": [["x"], [1]]}))
        ),
    )
    stale_xlsx = build_xlsx({"A": [["x"], [1], [2]]})
    header_only_xlsx = build_xlsx({"B": [["x"]]})
    second_df = make_delivery(
        spark,
        (2, "north", stale_xlsx),
        (7, "north", header_only_xlsx),
        (9, "north", None),
    )
    sizes_df = compute_sheet_sizes(deliver_and_run(job, second_df))
    assert_rows_equal(sizes_df, [("north", "a", 5, 1, 1), ("north", "b", 7, 0, 0)])
    assert_rows_equal(job.skipped(), [(9, "north", "missing")])


def test_job_with_trigger_interval_processes_new_files_until_stopped(spark, folder):
    job = CleanExamResults(spark, folder, interval="100 milliseconds")
    first_df, second_df = (
        make_raw_df(spark, "exam_results", "score", (1,), (n,)) for n in (2, 3)
    )
    first_df.write.parquet(f"{folder}/inbox")
    (query,) = job.start(
        spark.readStream.schema(first_df.schema).parquet(f"{folder}/inbox")
    )
    try:
        query.processAllAvailable()
        second_df.write.parquet(f"{folder}/inbox", mode="append")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(job.read().select("score"), [(1,), (2,), (3,)])
