import pytest
from pyspark.sql.functions import avg, col, when

from starforge.llm import queries
from starforge.llm.quality import drop_low_quality, score_quality, train_quality_model
from tests.llm.support import (
    make_documents,
    odd_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, get_final_plan, make_df


def make_labels(spark, *rows):
    return make_df(spark, "doc_id long, quality int", *rows)


@pytest.fixture(scope="module")
def sample(spark, medium_data):
    """Return sample documents, a model trained on two thirds of the labels, and held-out labels."""
    docs_df = queries.read_corpus_table(spark, medium_data)
    labels_df = queries.read_corpus_table(spark, medium_data, "labels")
    model = train_quality_model(
        docs_df, labels_df.filter("doc_id % 3 > 0"), max_labelled=250
    )
    return docs_df, model, labels_df.filter("doc_id % 3 = 0")


def test_high_accuracy_and_recall_on_held_out_documents(sample):
    docs_df, model, held_out_df = sample
    is_high_quality = col("quality") == 1
    accuracy, recall, mean_squared_error = (
        score_quality(docs_df, model)
        .join(held_out_df, "doc_id")
        .agg(
            avg((col("keep") == is_high_quality).cast("int")),
            avg(when(is_high_quality, col("keep").cast("int"))),
            avg((col("quality_score") - col("quality")) ** 2),
        )
        .first()
    )
    assert accuracy > 0.97 and recall > 0.99 and mean_squared_error < 0.02


def test_co_training_adds_bounded_pseudo_labels_for_each_view(sample):
    assert all(0 < count <= 3 * 250 for count in sample[1].pseudo_labels)


def test_scoring_uses_single_udf_pass_without_shuffle(sample):
    plan = get_final_plan(score_quality(*sample[:2]).drop("text"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_handles_edge_case_rows_and_labels(spark):
    # The low-quality examples are synthetic.
    examples = [
        (100 + n, generate_text(n, 80) if n % 2 else f"{generate_text(n, 1)}!! " * 80)
        for n in range(80)
    ]
    docs_df = add_conflicting_columns(
        make_documents(spark, odd_rows() + examples + examples[:2])
    )
    docs_df = docs_df.withColumn("source", when(col("doc_id") % 3 == 0, "somewhere"))
    edge_case_labels = [(None, 1), (999, 0), (100, 1), (101, 1), (22, None)]
    labels_df = make_labels(
        spark, *((doc_id, doc_id % 2) for doc_id, _ in examples[:30]), *edge_case_labels
    )
    model = train_quality_model(docs_df, labels_df, rounds=1)
    scored_rows = score_quality(docs_df, model).collect()
    assert len(scored_rows) == docs_df.count() and all(
        0 <= row.quality_score <= 1 for row in scored_rows
    )
    assert all(
        row.quality_score == 0 for row in scored_rows if not (row.text or "").strip()
    )
    assert all(
        row.keep == row.doc_id % 2 for row in scored_rows if (row.doc_id or 0) >= 100
    )
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(
        filtered_df.select("doc_id", "keep"),
        [(row.doc_id, "mine") for row in scored_rows if row.keep],
    )


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0), (2, 1)]])
def test_keeps_non_empty_texts_when_a_class_has_too_few_labels(spark, labels):
    docs_df = make_documents(spark, ["one", "two", "three", None])
    scored_df = score_quality(
        docs_df, train_quality_model(docs_df, make_labels(spark, *labels))
    )
    assert_rows_equal(
        scored_df.select("quality_score", "keep"), [(0.5, True)] * 3 + [(0.0, False)]
    )


def test_trains_without_unlabelled_documents(spark):
    docs_df = make_documents(
        spark, [generate_text(n, 40) if n % 2 else "$$$ " * (40 + n) for n in range(12)]
    )
    model = train_quality_model(
        docs_df, make_labels(spark, *((n, n % 2) for n in range(12))), rounds=1
    )
    assert_rows_equal(
        drop_low_quality(docs_df, model).select("doc_id"), zip(range(1, 12, 2))
    )


def test_empty_table(spark):
    docs_df = make_documents(spark, [])
    assert (
        score_quality(
            docs_df, train_quality_model(docs_df, make_labels(spark, (1, 1)))
        ).collect()
        == []
    )
