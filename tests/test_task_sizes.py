"""Test that larger inputs increase the task count rather than the data per task."""

import uuid
from datetime import date

import pytest

from starforge import session
from starforge.queries import audits, reports
from starforge.reports.attendance import find_absence_streaks
from tests.support import assert_rows_equal, build_raw_rows, make_df, write_data_folder

NUM_STUDENTS = 3000


@pytest.fixture
def many_marks(tmp_path, monkeypatch):
    """Write attendance data many times the target task size, with duplicate records for one day."""
    monkeypatch.setattr(session, "SMALL_TASK_BYTES", 2048, raising=False)
    columns = "student_id course_id session_date attendance_status"
    rows = [
        (f"S{n}", "C1", f"2020-01-0{day}", "A")
        for n in range(NUM_STUDENTS)
        for day in "1233"
    ]
    raw_rows = build_raw_rows("attendance_records", columns, rows)
    return write_data_folder(tmp_path, {"attendance_records": raw_rows})


def get_rows_and_max_tasks(spark, job, data_dir):
    """Run a job and return its rows and the maximum number of tasks in any stage."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        rows = job(spark, data_dir).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = (
        tracker.getStageInfo(stage_id)
        for job_info in job_infos
        for stage_id in job_info.stageIds
    )
    return rows, max(stage.numTasks for stage in stages if stage)


def test_absence_streaks_task_count_scales_with_input_size(spark, many_marks):
    original_conf = spark.conf.getAll
    rows, max_tasks = get_rows_and_max_tasks(spark, reports.absence_streaks, many_marks)
    expected_streak = "C1", date(2020, 1, 1), date(2020, 1, 3), 3
    assert_rows_equal(rows, [(f"S{n}", *expected_streak) for n in range(NUM_STUDENTS)])
    assert max_tasks > 30
    assert spark.conf.getAll == original_conf


def test_absence_streaks_use_best_status_per_day(spark):
    daily_statuses = [
        "ABSENT",
        "ABSENT LATE",
        "ABSENT ABSENT",
        "ABSENT",
        "ABSENT",
        "PRESENT ABSENT LATE",
    ]
    rows = [
        ("S1", "C1", date(2020, 1, day), status)
        for day, statuses in enumerate(daily_statuses, 1)
        for status in statuses.split()
    ]
    schema = "student_id string, course_id string, session_date date, attendance_status string"
    streaks_df = find_absence_streaks(make_df(spark, schema, *rows), min_days=2)
    assert_rows_equal(streaks_df, [("S1", "C1", date(2020, 1, 3), date(2020, 1, 5), 3)])


def test_cleaning_rule_losses_task_count_scales_with_input_size(spark, many_marks):
    rows, max_tasks = get_rows_and_max_tasks(
        spark, audits.cleaning_rule_losses, many_marks
    )
    losses = [
        (row.rule_name, row.rows_in, row.dropped_rows) for row in rows if row.rows_in
    ]
    assert_rows_equal(
        losses,
        [
            ("no_status", 4 * NUM_STUDENTS, 0),
            ("repeated_key", 4 * NUM_STUDENTS, NUM_STUDENTS),
        ],
    )
    assert max_tasks > 45
