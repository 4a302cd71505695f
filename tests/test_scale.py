"""Test the query plan properties that the jobs need to scale on a cluster."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    spark_partition_id,
    when,
)

from starforge import storage
from starforge.operators import joins
from starforge.operators.buckets import by_bucket, filter_by_buckets, with_bucket
from starforge.operators.dedupe import keep_first
from starforge.operators.joins import skew_join, join_in_tiles, join_null_safe
from starforge.operators.numbering import expand_with_ids
from starforge.plans.fact import (
    build_counted_exam_driven_fact,
    build_counted_fact,
    build_fact_base,
)
from starforge.plans.measures import compute_feedback_deviations
from starforge.queries import audits, ingest, reports, star
from starforge.queries.folders import load_clean_tables
from starforge.session import session_settings
from tests.support import assert_rows_equal, get_final_plan, make_df

# These settings make Spark plan a small table as if it were too large to broadcast.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def engagement_fact(spark, data_dir):
    return build_counted_fact(load_clean_tables(spark, data_dir))


def exam_driven_fact(spark, data_dir):
    return build_counted_exam_driven_fact(load_clean_tables(spark, data_dir))


@pytest.fixture
def ratings(spark):
    """Return skewed ratings in which one course has a third of the rows."""
    course_id = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000)
    return spark.range(90_000, numPartitions=8).select(
        "id", course_id.alias("course_id"), F.hash("id").alias("rating")
    )


@pytest.mark.parametrize(
    "job",
    [
        engagement_fact,
        exam_driven_fact,
        audits.duplicate_student_candidates,
        reports.course_coenrollment,
        reports.exam_clashes,
        reports.exam_room_overflow,
        reports.semester_attendance_trend,
        reports.student_gpa,
    ],
)
def test_plan_uses_only_equi_joins_and_no_python_udfs(spark, small_data, job):
    with session_settings(spark, LARGE_SCALE_CONF):
        plan = get_physical_plan(job(spark, small_data))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_data):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        scan_plan = get_physical_plan(ingest.csv_scan(spark, small_data))
        quantiles_plan = get_physical_plan(
            reports.approx_score_quantiles(spark, small_data)
        )
    assert "EqualTo(file_name,classrooms_raw.csv)" in scan_plan
    assert "ReadSchema: struct<course_id:string,score:int>" in quantiles_plan


def test_reused_table_is_scanned_once(spark, small_data):
    plan = get_final_plan(star.feedback_deviation(spark, small_data))
    assert plan.count("FileScan") == 1


def test_attendance_rate_plan_has_no_sort(spark, small_data):
    assert "Sort" not in get_physical_plan(star.attendance_rate(spark, small_data))


def test_skewed_partition_is_split_when_joining_course_aggregates(spark, ratings):
    counts_df = ratings.groupBy("course_id").count()
    with session_settings(spark, LARGE_SCALE_CONF):
        assert "skew=true" not in get_final_plan(ratings.join(counts_df, "course_id"))
        assert "skew=true" in get_final_plan(
            skew_join(ratings, counts_df, ["course_id"])
        )
        assert "skew=true" in get_final_plan(compute_feedback_deviations(ratings))


def test_high_fanout_offering_is_distributed_across_tasks(spark):
    def make_skewed_df(num_rows, num_hot_key_rows, **extra_columns):
        course_id = when(col("id") < num_hot_key_rows, -1).otherwise(col("id") % 5000)
        columns = {"course_id": course_id, "semester_id": lit("SEM1"), **extra_columns}
        return spark.range(num_rows).withColumns(columns).drop("id")

    enrollments_df = make_skewed_df(200_000, 2000, student_id=col("id"))
    assignments_df = make_skewed_df(10_400, 400, faculty_id=col("id"))
    students_df = enrollments_df.select("student_id", lit(1).alias("date_id"))
    conf = LARGE_SCALE_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with session_settings(spark, conf):
        fact_df = build_fact_base(enrollments_df, assignments_df, students_df)
        partition_counts = (
            fact_df.withColumn("task", spark_partition_id())
            .groupBy("task")
            .count()
            .collect()
        )
    partition_sizes = [size for _, size in partition_counts]
    assert sum(partition_sizes) == 2000 * 400 + 198_000 * 2
    assert max(partition_sizes) < 0.15 * sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_tiled_join_matches_null_safe_join(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "TILE_SIDE", 2)
    monkeypatch.setattr(joins, "MODEST_FANOUT", 2)
    keys = ["many", "alike", None, "only left"]
    left_df = make_df(
        spark, "key string, a int", *((key, n % 7) for key in keys for n in range(9))
    )
    right_rows = [
        *(("many", n) for n in range(11)),
        *[("alike", 0)] * 9,
        (None, 1),
        ("only right", 1),
    ]
    right_df = make_df(spark, "key string, b int", *right_rows)
    expected = join_null_safe(left_df, right_df, ["key"], how).collect()
    assert_rows_equal(join_in_tiles(left_df, right_df, ["key"], how), expected)
    assert_rows_equal(
        join_in_tiles(left_df, right_df, ["key"], how, left_keys=right_df), expected
    )


def test_bucket_pruning_skips_most_rows_of_large_table(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        staged_df = storage.stage(
            by_bucket(with_bucket(spark.range(3_000_000), ["id"])), "history"
        )
    filtered_df = filter_by_buckets(staged_df, with_bucket(spark.range(3), ["id"]))
    assert {0, 1, 2} <= {row.id for row in filtered_df.collect()}
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 0.05 * 3_000_000


def test_keep_first_uses_partial_aggregation_before_shuffle(ratings):
    pre_shuffle_plan = get_physical_plan(
        keep_first(ratings, ["course_id"], "id")
    ).partition("Exchange")[2]
    assert "partial_min_by" in pre_shuffle_plan


def test_expand_with_ids_avoids_window_operator(spark):
    counted_df = spark.range(600).withColumn("copies", lit(200))
    numbered_df = expand_with_ids(counted_df, "key")
    assert "Window" not in get_physical_plan(numbered_df)
    rows = numbered_df.collect()
    assert sorted(row.key for row in rows) == list(range(1, 120_001))
    assert_rows_equal(
        numbered_df.where("id = 7").coalesce(1), [row for row in rows if row.id == 7]
    )


def test_keys_are_contiguous_and_unique_after_task_retries(spark):
    def fail_on_first_attempt(batches):
        task_context = TaskContext.get()
        for batch in batches:
            yield batch
            if (
                task_context.attemptNumber() == 0
                and task_context.partitionId() % 2 == 0
            ):
                raise ConnectionError("executor lost")

    def stage_with_task_failures(df):
        return storage.stage(
            df.mapInArrow(fail_on_first_attempt, df.schema), "unreliable"
        )

    counted_df = stage_with_task_failures(
        spark.range(1000).withColumn("copies", lit(200))
    )
    numbered_df = stage_with_task_failures(expand_with_ids(counted_df, "key"))
    key_stats = numbered_df.agg(
        F.min("key"), F.max("key"), count("*"), count_distinct("key")
    ).first()
    assert tuple(key_stats) == (1, 200_000, 200_000, 200_000)


def test_stage_writes_files_under_shared_root(spark):
    root = storage.qualify_path(spark, storage.get_shared_root(spark))
    files = storage.stage(make_df(spark, "n int", (1,)), "numbers").inputFiles()
    assert files and all(
        storage.qualify_path(spark, file).startswith(root) for file in files
    )


def test_shared_root_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(storage, "CHECKPOINT_SETTING", "spark.unset.setting")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="all executors share"):
        storage.get_shared_root(spark)


def test_bucketed_table_is_aggregated_without_shuffle(spark):
    tables_before = spark.catalog.listTables()
    df = spark.range(30, numPartitions=3).select((col("id") % 10).alias("key"))
    counts_df = storage.stage_in_buckets(df, "rows", "key").groupBy("key").count()
    assert "Exchange" not in get_final_plan(counts_df)
    assert_rows_equal(counts_df, [(key, 3) for key in range(10)])
    assert storage.stage_in_buckets(df.limit(0), "rows", "key").isEmpty()
    assert spark.catalog.listTables() == tables_before
