import math

import pytest
from pyspark.sql.functions import col, when

from starforge.quality.keys import find_hot_keys
from starforge.queries import audits, audits_sql, reports, reports_sql
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(params=["large", "awkward"])
def data(request, data_root, awkward_data):
    return f"{data_root}/sf0.1" if request.param == "large" else awkward_data


def test_approx_distinct_students_is_close_to_exact_count(spark, data):
    exact_counts = collect_sorted_rows(
        run_sql(data, reports_sql.EXACT_DISTINCT_STUDENTS)
    )
    estimates = collect_sorted_rows(reports.approx_distinct_students(spark, data))
    for (*group, estimate), (*expected_group, exact_count) in zip(
        estimates, exact_counts, strict=True
    ):
        assert group == expected_group
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_quantiles_are_within_one_percent_rank_error(spark, data):
    scores_by_course = dict(
        collect_sorted_rows(run_sql(data, reports_sql.SORTED_SCORES))
    )
    for course, count, *estimates in reports.approx_score_quantiles(
        spark, data
    ).collect():
        scores = scores_by_course.pop(course)
        assert count == len(scores)
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates, strict=True):
            min_rank = math.floor((quantile - 0.01) * count)
            max_rank = math.ceil((quantile + 0.01) * count)
            assert estimate in scores[max(min_rank, 1) - 1 : max_rank]
    assert not scores_by_course


def test_approx_heavy_keys_has_no_false_negatives_or_positives(spark, data):
    heavy_keys = {
        row[:3]: row for row in audits.approx_heavy_keys(spark, data).collect()
    }
    for *key, key_rows, table_rows in collect_sorted_rows(
        run_sql(data, audits_sql.EXACT_KEY_COUNTS)
    ):
        if row := heavy_keys.pop(tuple(key), None):
            assert row.table_rows == table_rows and key_rows >= 0.005 * table_rows
            assert abs(row.estimated_rows - key_rows) <= 0.005 * table_rows
        else:
            assert key_rows < 0.01 * table_rows
    assert not heavy_keys


def test_hot_key_is_found_when_cardinality_exceeds_sketch_capacity(spark):
    key = when(col("id") % 100 == 0, "hot").otherwise(col("id").cast("string"))
    (row,) = find_hot_keys(
        {"t": spark.range(400_000).select(key.alias("k"))}, {"t": ["k"]}
    ).collect()
    assert row.key_value == "hot" and abs(row.estimated_rows - 4000) <= 400
