import random

import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from starforge.llm import queries
from starforge.llm.token_counts import count_tokens
from starforge.llm.tokenizer_files import tokenizer_factory
from tests.llm.support import (
    make_documents,
    odd_rows,
    generate_text,
    read_texts,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal

# Text fragments whose tokenization depends on the adjacent characters.
EDGE_CASE_FRAGMENTS = [
    *" \n\t'1!é\u0301İ\x1c\x85\u00a0\u180e日🧿",
    "  ",
    "'ll",
    "the",
    " the",
    "<|endoftext|>",
]


def make_reference_counter(path):
    if path.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(path)
        return lambda text: len(processor.encode(text or ""))
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def path():
    return queries.get_tokenizer_path(queries.COUNTING_TOKENIZER_FILE)


@pytest.fixture(scope="module")
def counters(path):
    return tokenizer_factory(path)().count, make_reference_counter(path)


def test_sample_document_counts_match_reference_tokenizer(spark, medium_data, path):
    reference_count = make_reference_counter(path)
    texts = read_texts(medium_data).items()
    expected = [
        (doc_id, len(text.encode()), reference_count(text), reference_count(text) > 512)
        for doc_id, text in texts
    ]
    assert_rows_equal(
        queries.token_counts(spark, medium_data).drop("n_chunks"), expected
    )


@settings(deadline=None, max_examples=500)
@given(st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join))
def test_per_word_counting_matches_reference_tokenizer(counters, text):
    per_word_count, reference_count = counters
    assert per_word_count(text) == reference_count(text)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_chunk_boundaries_do_not_affect_counts(spark, name):
    rng = random.Random(3)
    path = queries.get_tokenizer_path(name)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 400)))
        for _ in range(200)
    ]
    counts_df = count_tokens(
        make_documents(spark, texts), path, chunk_chars=80, overlap_chars=64
    )
    rows = counts_df.orderBy("doc_id").collect()
    reference_count = make_reference_counter(path)
    assert [row.n_tokens for row in rows] == list(map(reference_count, texts))
    assert sum(row.n_chunks for row in rows) > 3 * len(rows)


def test_widens_chunk_overlap_only_for_affected_document(spark, path):
    texts = [
        f"{generate_text(1, 2000)} {'ab' * 200} {generate_text(2, 2000)}",
        generate_text(1, 4000),
    ]
    counts_df = count_tokens(
        make_documents(spark, texts), path, chunk_chars=100, overlap_chars=80
    )
    (widened_row, normal_row), reference_count = counts_df.orderBy(
        "doc_id"
    ).collect(), make_reference_counter(path)
    assert [widened_row.n_tokens, normal_row.n_tokens] == list(
        map(reference_count, texts)
    )
    assert 1 < widened_row.n_chunks < normal_row.n_chunks / 5


def test_handles_edge_case_rows(spark, path):
    rows = [*odd_rows(), (None, generate_text(5, 9000)), (None, generate_text(5, 9000))]
    reference_count = make_reference_counter(path)
    counts_df = count_tokens(
        add_conflicting_columns(make_documents(spark, rows)), path
    ).drop("n_chunks")
    assert_rows_equal(
        counts_df,
        [
            (doc_id, len((text or "").encode()), reference_count(text))
            for doc_id, text in rows
        ],
    )


def test_empty_table(spark, path):
    assert count_tokens(make_documents(spark, []), path).collect() == []
