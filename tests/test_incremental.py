from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import day, lit, raise_error

from starforge.operators.dedupe import keep_last
from starforge.plans.incremental import DateDimension, SemesterFact, StudentDimension
from starforge.schemas import FACT_TABLE, INT, STAR_SCHEMAS, make_schema
from starforge.sinks.merge_table import MergeOnReadTable
from tests.support import assert_rows_equal, make_df, make_raw_df, collect_sorted_rows

FULLWIDTH_SEMESTER = "SEM\N{FULLWIDTH DIGIT FOUR}"


@pytest.fixture
def table(spark, folder):
    merge_fn = partial(keep_last, keys=["k"], order="v")
    return MergeOnReadTable(
        spark, folder, make_schema(k=INT, v=INT), merge_fn, weigh_every=3
    )


def test_read_starts_from_latest_snapshot(spark, table):
    assert table.read().isEmpty()
    for version in range(4):
        table.commit(make_df(spark, "k int, v int", (0, version), (version + 1, 0)))
    assert_rows_equal(table.read(), [(0, 3), (1, 0), (2, 0), (3, 0), (4, 0)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
    assert_rows_equal(table.unmerged(before=2), [(0, 0), (0, 1), (1, 0), (2, 0)])


def test_small_commits_do_not_trigger_compaction_of_large_table(spark, table):
    table.commit(spark.range(50_000).select(F.hash("id").alias("k"), lit(0).alias("v")))
    for version in range(1, 6):
        table.commit(make_df(spark, "k int, v int", (0, version)))
    assert len(list(Path(table.path).glob("*-snapshot"))) == 1


def test_commit_is_atomic_and_idempotent(spark, table):
    table.commit(make_df(spark, "k int, v int", (1, 1)))
    failing_df = spark.range(1).select(
        lit(1).alias("k"), raise_error("stop").cast(INT).alias("v")
    )
    with pytest.raises(PySparkException):
        table.commit(failing_df)
    table.commit(make_df(spark, "k int, v int", (1, 9)), version=0)
    assert_rows_equal(table.read(), [(1, 1)])
    table.commit(make_df(spark, "k int, v int", (1, 2)))
    assert_rows_equal(table.read(), [(1, 2)])


def test_student_upsert_keeps_record_with_highest_row_id(spark, folder):
    def make_batch(*rows):
        return make_raw_df(spark, "students", "row_id student_id full_name", *rows)

    student_dim = StudentDimension(spark, folder)
    student_dim.merge(make_batch((5, "S1", "Ann"), (6, "S2", "Bo"), (7, " ", "Nobody")))
    student_dim.merge(
        make_batch((1, "S1", "Older"), (9, " S2", "N/A"), (2, "S3", "Cy"))
    )
    expected = [("S1", "Ann", 5), ("S2", None, 9), ("S3", "Cy", 2)]
    assert_rows_equal(
        student_dim.read().select("student_id", "full_name", "row_id"), expected
    )


def test_adding_dates_preserves_existing_surrogate_keys(spark, folder):
    def make_batch(*days):
        return make_df(spark, "day date", (None,), *((date(2020, 1, n),) for n in days))

    date_dim = DateDimension(spark, folder)
    for batch_df in (make_batch(20, 10), make_batch(30, 20, 5), make_batch(30, 20, 5)):
        date_dim.add(batch_df, "day")
    expected = [(1, 10, False), (2, 20, False), (3, 5, True), (4, 30, True)]
    assert_rows_equal(
        date_dim.read().select("date_id", day("calendar_date"), "is_new"), expected
    )


def test_semester_reload_leaves_other_partitions_unchanged(spark, tmp_path):
    def make_fact_counts(copies_by_semester: dict):
        empty_df = make_df(spark, STAR_SCHEMAS[FACT_TABLE][1:].toDDL())
        counts_df = make_df(
            spark, "semester_id string, copies bigint", *copies_by_semester.items()
        )
        return empty_df.unionByName(counts_df, allowMissingColumns=True)

    def collect_keys():
        return collect_sorted_rows(fact_table.read().select("fact_id", "semester_id"))

    fact_table = SemesterFact(spark, f"{tmp_path}/fact")
    fact_table.load_semester(
        make_fact_counts({"SEM1": 2, FULLWIDTH_SEMESTER: 9}), "SEM1"
    )
    initial_keys = [(1, "SEM1"), (2, "SEM1")]
    initial_files = set(fact_table.read().inputFiles())
    for copies in (3, 1):
        fact_table.load_semester(
            make_fact_counts({"SEM1": 5, FULLWIDTH_SEMESTER: copies}),
            FULLWIDTH_SEMESTER,
        )
        assert collect_keys() == initial_keys + [
            (3 + n, FULLWIDTH_SEMESTER) for n in range(copies)
        ]
    fact_table.load_semester(make_fact_counts({"SEM1": 5}), FULLWIDTH_SEMESTER)
    assert collect_keys() == initial_keys
    assert initial_files <= set(fact_table.read().inputFiles())
