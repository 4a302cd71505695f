import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations, product

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from starforge.operators import pairs
from starforge.operators.copies import (
    CHUNK_ROWS,
    count_duplicates,
    explode_counts,
    join_counted,
)
from starforge.operators.dedupe import keep_first, keep_last
from starforge.operators.impute import group_mode, impute_median, nearest_label
from starforge.operators.joins import skew_join, join_null_safe, join_periods
from starforge.operators.numbering import (
    expand_with_ids,
    assign_date_keys,
    add_row_numbers,
)
from starforge.operators.similarity import find_one_edit_pairs
from starforge.session import session_settings
from tests.support import assert_rows_equal, make_df, collect_sorted_rows


def test_keep_first_and_keep_last_preserve_entire_rows(spark):
    rows = [("a", "x", 2), ("a", None, 1), (None, "y", 4), (None, "z", 3)]
    df = make_df(spark, "k string, v string, n int", *rows)
    assert_rows_equal(keep_first(df, ["k"], "n"), [("a", None, 1), (None, "z", 3)])
    assert_rows_equal(keep_last(df, ["k"], "n"), [("a", "x", 2), (None, "y", 4)])


@pytest.mark.parametrize(
    ("others", "median"),
    [([2, 5], 3.5), ([2, 2, 2, 9, 9], 2.0), ([None], None), ([], None)],
)
def test_impute_median_replaces_sentinel_with_median_of_other_values(
    spark, others, median
):
    df = make_df(spark, "v int", (-1,), *((value,) for value in others))
    expected = [(median,), *((value and float(value),) for value in others)]
    assert_rows_equal(impute_median(df, "v", -1), expected)


def test_group_mode_breaks_ties_by_smallest_value(spark):
    rows = [("a", 9), ("a", 9), ("a", 3), ("a", 3), ("a", 1), ("b", None), (None, 1)]
    assert_rows_equal(
        group_mode(make_df(spark, "k string, v int", *rows), "k", "v"), [("a", 3)]
    )


def test_nearest_label_matches_brute_force_across_blocks(spark):
    rng = random.Random(1)
    numbers = [
        rng.randint(-bound, bound)
        for bound in (20, 200_000, 2**31 - 1)
        for _ in range(60)
    ]
    values = {*numbers, -(2**31), 2**31 - 1, 65_535, 65_536}
    anchors = [(number + number % 2, rng.choice("abcdef")) for number in numbers[::6]]
    result_df = nearest_label(
        make_df(spark, "v int", (None,), *((value,) for value in values)),
        make_df(spark, "v int, label string", *anchors),
        "v",
        "label",
    )
    assert_rows_equal(
        result_df,
        [
            (v, min((abs(v - anchor), label) for anchor, label in anchors)[1])
            for v in values
        ],
    )


def test_null_keys_match_only_in_null_safe_join(spark):
    left_df = make_df(spark, "k string, v int", ("a", 1), (None, 2), ("", 3))
    right_df = make_df(spark, "k string, v int", ("a", 4), (None, 5))
    joined_df = join_null_safe(left_df, right_df, ["k"], "left")
    assert joined_df.columns == ["k", "v_left", "v_right"]
    assert_rows_equal(joined_df, [("a", 1, 4), (None, 2, 5), ("", 3, None)])
    assert_rows_equal(skew_join(left_df, right_df, ["k"]), [("a", 1, 4)])
    with pytest.raises(ValueError, match="full"):
        join_null_safe(left_df, right_df, ["k"], "full")


def test_join_periods_matches_brute_force(spark):
    rng = random.Random(2)
    days = [date(2019, 12, 1) + timedelta(offset) for offset in range(120)]
    periods = [(rng.choice("abcde"), *rng.choices(days, k=2)) for _ in range(25)]
    periods += [("open", days[50], date.max), ("day", days[3], days[3])]
    periods_with_nulls = [
        ("a", None, days[-1]),
        ("b", days[0], None),
        (None, days[0], days[-1]),
    ]
    result_df = join_periods(
        make_df(spark, "day date", (None,), *((day,) for day in days)),
        "day",
        make_df(
            spark,
            "k string, start date, end date",
            *periods,
            *periods[:3],
            *periods_with_nulls,
        ),
        "k",
        "start",
        "end",
    )
    assert_rows_equal(
        result_df,
        {(d, k) for d in days for k, start, end in periods if start <= d <= end},
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_exploded_counted_join_matches_null_safe_join(spark, how):
    left_df = make_df(spark, "k int, a int", (1, 1), (1, 1), (1, 2), (2, 1), (None, 1))
    right_df = make_df(
        spark, "k int, b int", (1, 7), (1, 7), (1, 7), (1, 8), (None, 9), (None, 9)
    )
    counted_df = join_counted(
        count_duplicates(left_df, "k", "a"),
        count_duplicates(right_df, "k", "b"),
        ["k"],
        how,
    )
    assert_rows_equal(
        explode_counts(counted_df), join_null_safe(left_df, right_df, ["k"], how)
    )


def test_expand_with_ids_splits_skewed_row_across_tasks(spark):
    counts = {"hot": 300_000, "chunk": CHUNK_ROWS, "over": CHUNK_ROWS + 1, None: 1}
    counted_df = make_df(spark, "v string, copies bigint", *counts.items(), (None, 1))
    numbered_df = expand_with_ids(counted_df, "id", first_id=11)
    columns = numbered_df.withColumn("task", spark_partition_id()).toArrow().to_pydict()
    assert Counter(columns["v"]) == counts | {None: 2}
    assert sorted(columns["id"]) == list(range(11, 11 + len(columns["id"])))
    assert len(set(columns["task"])) >= min(4, spark.sparkContext.defaultParallelism)


def test_ids_are_independent_of_input_partitioning(spark):
    counted_df = spark.range(500).select(
        (col("id") % 70).alias("v"), lit(3).alias("copies")
    )
    single_partition_df, multi_partition_df = (
        expand_with_ids(counted_df.repartition(n), "id") for n in (1, 7)
    )
    assert collect_sorted_rows(single_partition_df) == collect_sorted_rows(
        multi_partition_df
    )


def test_row_numbers_follow_sort_order_across_partitions(spark):
    keys = random.Random(3).sample(range(-(2**61), 2**61), 500)
    df = make_df(spark, "k bigint", *((key,) for key in keys))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = add_row_numbers(df, "k", "id")
    assert len(numbered_df.inputFiles()) > 1
    assert_rows_equal(numbered_df, enumerate(sorted(keys), 1))


def test_date_keys_are_assigned_to_distinct_dates_in_order(spark):
    early, late = date(1999, 1, 2), date(2020, 1, 1)
    dates_df = make_df(spark, "day date", (late,), (None,), (early,), (late,))
    assert_rows_equal(
        assign_date_keys(dates_df, "day", "id", first_id=5), [(5, early), (6, late)]
    )


def test_tiled_groups_generate_each_pair_once(spark):
    groups = {
        "large": range(2 * pairs.ITEMS_PER_TILE + 5),
        "small": range(3),
        "single": range(1),
    }
    members = [(group, item) for group, items in groups.items() for item in items]
    result_df = pairs.generate_pairs_within_groups(
        make_df(spark, "g string, i int", *members), ["g"], "i"
    )
    expected = [
        (group, *pair) for group in groups for pair in combinations(groups[group], 2)
    ]
    assert (
        sorted(zip(*result_df.toArrow().to_pydict().values(), strict=True)) == expected
    )


def edit_distance(first: str, second: str) -> int:
    costs = list(range(len(second) + 1))
    for i, left_char in enumerate(first, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(second):
            costs.append(
                min(
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                    prev_costs[j] + (left_char != right_char),
                )
            )
    return costs[-1]


def test_one_edit_pairs_match_brute_force(spark):
    texts = sorted(
        "".join(letters) for n in range(5) for letters in product("aé😀", repeat=n)
    )
    rows = [(1, text) for text in texts] + [
        (1, "a"),
        (1, None),
        (2, "aa"),
        (None, "aé"),
    ]
    result_df = find_one_edit_pairs(
        make_df(spark, "block int, t string", *rows), "block", "t"
    )
    assert_rows_equal(
        result_df,
        [(1, a, b) for a, b in combinations(texts, 2) if edit_distance(a, b) == 1],
    )


def test_one_edit_pairs_detect_edit_at_end_of_long_string(spark):
    prefix = "".join(random.Random(4).choices("abcdefgh ", k=3000))
    texts_df = make_df(
        spark,
        "block int, t string",
        *((1, prefix + suffix) for suffix in ("xx", "xy", "zz")),
    )
    assert_rows_equal(
        find_one_edit_pairs(texts_df, "block", "t"), [(1, prefix + "xx", prefix + "xy")]
    )
