import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.llm import queries, queries_sql
from starforge.llm.bloom import (
    build_filter,
    dequantize_counts,
    quantize_counts,
    probe_levels,
)
from starforge.llm.language_model import (
    BACKOFF_GROWTH,
    BACKOFF_STRENGTH,
    score_texts,
    train_language_model,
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


def compute_exact_scores(training_texts, texts, order):
    """Compute reference scores from exact n-gram counts, without quantization or hashing."""

    def get_ngrams(text):
        tokens = [0] * (order - 1) + text.split() + [1]
        return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]

    counts = Counter(
        ngram[i:]
        for t in training_texts
        for ngram in get_ngrams(t)
        for i in range(order)
    )
    counts.update({(0,) * length: len(training_texts) for length in range(1, order)})
    unigram_counts = [
        count for ngram, count in counts.items() if len(ngram) == 1 and ngram != (0,)
    ]

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 0.5) / (
                sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)
            )
        backoff = BACKOFF_STRENGTH * max(1, counts[ngram[:-1]]) ** BACKOFF_GROWTH
        return (counts[ngram] + backoff * probability(ngram[1:])) / (
            counts[ngram[:-1]] + backoff
        )

    return [
        sum(math.log10(probability(ngram)) for ngram in get_ngrams(text))
        for text in texts
    ]


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**64, 40_000, np.uint64)
    counts = np.append(rng.zipf(1.7, 20_000), np.zeros(20_000, int))
    data = np.frombuffer(build_filter(keys[:20_000], counts[:20_000]), np.uint8)
    levels = probe_levels(data, np.array([0, len(data)]), keys)
    assert (levels >= quantize_counts(counts)).all() and (
        levels > quantize_counts(counts)
    ).mean() < 0.015
    assert (
        abs(dequantize_counts(quantize_counts(counts)) - counts) <= 0.25 * counts
    ).all()


def test_bloom_filter_shard_uses_only_low_32_bits_of_key():
    keys = np.random.default_rng(1).integers(0, 2**64, 1_000, np.uint64)
    data = np.frombuffer(build_filter(keys, np.arange(1_000)), np.uint8)
    bounds = np.array([0, len(data)])
    low_bits = keys % np.uint64(2**32)
    assert (
        probe_levels(data, bounds, low_bits) == probe_levels(data, bounds, keys)
    ).all()


def test_sample_scores_match_reference_sql_and_beat_unigram_baseline(
    spark, medium_data
):
    scores_df = queries.language_model_scores(spark, medium_data)
    expected = run_sql(medium_data, queries_sql.UNIGRAM_SCORES)
    assert_tables_equal(scores_df.drop("score", "perplexity"), expected)
    model_score, base_score = (
        scores_df.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert base_score < model_score < 0


@pytest.mark.parametrize("rows", [odd_rows()[:11], []])
def test_synthetic_rows_match_reference_sql(spark, folder, rows):
    scores_df = queries.language_model_scores(spark, write_documents(folder, rows))
    assert_tables_equal(
        scores_df.drop("score", "perplexity"),
        run_sql(folder, queries_sql.UNIGRAM_SCORES),
    )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_approximate_exact_count_scores(spark, order):
    training_texts = [generate_text(seed % 40, 150) for seed in range(60)]
    shuffled = " ".join(random.Random(0).sample(training_texts[0].split(), 150))
    texts = [training_texts[0], shuffled, generate_text(99, 150)]
    model = train_language_model(
        make_documents(spark, training_texts), order, shard_text_bytes=20_000
    )
    actual = [
        row.score for row in score_texts(make_documents(spark, texts), model).collect()
    ]
    assert actual == pytest.approx(
        compute_exact_scores(training_texts, texts, order), rel=0.03
    )
    assert order == 1 or actual[0] > actual[1] + 50


def test_sharded_scoring_matches_broadcast_scoring_on_edge_cases(spark):
    docs_df = add_conflicting_columns(make_documents(spark, odd_rows()))
    model = train_language_model(
        docs_df.filter("doc_id > 3"), order=3, shard_text_bytes=500_000
    )
    sharded_df = score_texts(docs_df, model, broadcast_bytes=0)
    plan = get_final_plan(sharded_df)
    # Lookup requests, model shards and lookup results are shuffled; the texts are not.
    assert "CoGroup" in plan and plan.count("Exchange") == 3
    assert_rows_equal(sharded_df, score_texts(docs_df, model))
    assert sharded_df.filter("score < 0 and base_score < 0").count() == len(odd_rows())


@pytest.mark.parametrize("broadcast_bytes", [-1, 1000])
def test_model_trained_on_empty_corpus_scores_zero(spark, broadcast_bytes):
    model = train_language_model(make_documents(spark, []))
    scores_df = score_texts(
        make_documents(spark, ["a b", None]), model, broadcast_bytes
    )
    assert_rows_equal(scores_df, [(0, 3, 0, 0.0, 0.0), (1, 1, 0, 0.0, 0.0)])


def test_sharded_scoring_handles_empty_table(spark):
    model = train_language_model(make_documents(spark, ["a b"]))
    assert (
        score_texts(make_documents(spark, []), model, broadcast_bytes=0).collect() == []
    )
