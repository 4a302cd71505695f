import pytest
from pyspark.sql import functions as F

from starforge.llm import queries, queries_sql
from starforge.llm.exact_dedup import (
    _partition_by_range,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.support import (
    make_documents,
    odd_rows,
    generate_text,
    run_sql,
    add_conflicting_columns,
    write_documents,
)
from tests.support import assert_rows_equal, assert_tables_equal, get_final_plan


def skewed_rows():
    """Return rows with a long common prefix, a third of which differ only in whitespace."""
    prefix = generate_text(0, 30)
    return [
        (
            n,
            prefix
            + (" " * (n % 7) + "copy" if n % 3 == 0 else generate_text(n % 2500, 4)),
        )
        for n in range(6000)
    ]


def test_sample_documents_match_reference_sql(spark, medium_data):
    groups_df = queries.exact_groups(spark, medium_data)
    assert_tables_equal(groups_df, run_sql(medium_data, queries_sql.EXACT_GROUPS))


@pytest.mark.parametrize("rows", [odd_rows, skewed_rows, list])
def test_synthetic_rows_match_reference_sql(spark, folder, rows):
    expected = run_sql(write_documents(folder, rows()), queries_sql.EXACT_GROUPS)
    docs_df = add_conflicting_columns(queries.read_corpus_table(spark, folder))
    assert_tables_equal(find_exact_duplicates(docs_df, ranges=24), expected)
    deduped_df = drop_exact_duplicates(docs_df, ranges=24)
    assert deduped_df.columns == docs_df.columns
    assert_rows_equal(
        deduped_df.select("doc_id"),
        expected.filter(expected["kept"]).select(["doc_id"]),
    )


def test_keeps_longest_text_and_ignores_only_ascii_whitespace(spark):
    texts = [(1, "ab"), (5, "a b\n"), (3, "a\tb "), (2, "a\u00a0b"), (4, "AB")]
    groups_df = find_exact_duplicates(make_documents(spark, texts)).drop("text_sha256")
    duplicates = [(1, 3, 3, False), (5, 3, 3, False), (3, 3, 3, True)]
    assert_rows_equal(groups_df, [*duplicates, (2, 2, 1, True), (4, 4, 1, True)])


def test_skewed_group_is_split_across_range_partitions(spark):
    sizes_df = (
        _partition_by_range(make_documents(spark, skewed_rows()), 24)
        .groupBy("range")
        .count()
    )
    assert sizes_df.agg(F.max("count")).first()[0] < 6000 / 12


def test_plan_shuffles_texts_once_and_has_no_python_udfs(spark, small_data):
    plan = get_final_plan(
        drop_exact_duplicates(queries.read_corpus_table(spark, small_data))
    )
    assert "ReusedExchange" in plan and "Python" not in plan and "Arrow" not in plan
