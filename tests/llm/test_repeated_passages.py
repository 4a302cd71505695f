import pytest
from pyspark.sql.functions import col, when

from starforge.llm import queries
from starforge.llm.repeated_passages import remove_repeated_passages
from tests.llm.support import (
    make_documents,
    odd_rows,
    generate_text,
    read_texts,
    add_conflicting_columns,
    write_documents,
)
from tests.support import assert_rows_equal


def get_clean_texts(spark, texts, **options):
    result_df = remove_repeated_passages(
        make_documents(spark, texts), **options
    ).orderBy("doc_id")
    return [row.clean_text for row in result_df.collect()]


def normalise_lines(text):
    return [
        " ".join(line.casefold().split()) for line in text.split("\n") if line.strip()
    ]


def test_line_dedup_matches_sequential_reference(spark, medium_data):
    texts, seen = read_texts(medium_data), set()
    expected = [
        (
            doc_id,
            [
                line
                for line in normalise_lines(text)
                if not (line in seen or seen.add(line))
            ],
        )
        for doc_id, text in sorted(texts.items())
    ]
    docs_df = make_documents(spark, texts.items())
    rows = remove_repeated_passages(docs_df, min_words=1, embedded_words=None).collect()
    assert_rows_equal(
        [(row.doc_id, normalise_lines(row.clean_text)) for row in rows], expected
    )


def test_removed_spans_are_offsets_into_original_text(spark, medium_data):
    texts = read_texts(medium_data)
    rows = queries.passage_dedup(spark, medium_data).collect()
    assert len(rows) == len(texts)
    assert 0 < sum(row.has_repeated_passage for row in rows) < len(rows) / 3
    for row in rows:
        text = texts[row.doc_id]
        for start, end in reversed(row.removed_spans):
            text = text[:start] + text[end:]
        assert text == row.clean_text
        assert row.removed_chars == len(texts[row.doc_id]) - len(text)
        assert row.has_repeats == (text != texts[row.doc_id])


def test_job_removes_duplicate_lines_and_flags_passages_separately(spark, folder):
    boilerplate = "Thanks for reading.\n"
    line = f"{generate_text(1, 20)}\n"
    passage = generate_text(2, 60)
    texts = [
        f"{boilerplate}Menu\n{line}{passage}",
        f"second\n{boilerplate}more\nMENU",
        boilerplate,
        f"{boilerplate}fourth\n{line}",
        f"before {passage} after",
    ]
    result_df = queries.passage_dedup(spark, write_documents(folder, enumerate(texts)))
    rows = result_df.orderBy("doc_id").collect()
    assert [row.clean_text for row in rows[:4]] == [
        texts[0],
        "second\nmore\n",
        "",
        "fourth\n",
    ]
    assert [row.has_repeats for row in rows] == [False, True, True, True, True]
    assert [row.has_repeated_passage for row in rows] == [
        False,
        False,
        False,
        True,
        True,
    ]
    assert [texts[3][start:end] for start, end in rows[3].passage_spans] == [line]
    assert rows[4].passage_spans == rows[4].removed_spans


def test_removes_passage_of_short_lines_but_keeps_boilerplate_line(spark):
    passage = "".join(f"{generate_text(seed, 7)}\n" for seed in range(8))
    boilerplate = "Thanks for reading.\n"
    texts = [
        f"{boilerplate}first\n{passage}",
        f"{boilerplate}🙂 second\n{passage.upper()}end",
        f"{boilerplate}third",
    ]
    assert get_clean_texts(spark, texts) == [
        texts[0],
        f"{boilerplate}🙂 second\nend",
        texts[2],
    ]


def test_removes_embedded_passage_and_preserves_surrounding_text(spark):
    passages = [generate_text(seed, 50 + seed) for seed in range(40)]
    contexts = [
        (generate_text(100 + n, n + 1), generate_text(300 + n, 80)) for n in range(120)
    ]
    texts = [
        f"{before} <{n} {passages[n % 40].replace(' ', chr(10), n % 3)} {n}> {after}"
        for n, (before, after) in enumerate(contexts)
    ]
    clean_texts = get_clean_texts(spark, texts)
    assert clean_texts[:40] == texts[:40]
    for n, (before, after) in list(enumerate(contexts))[40:]:
        prefix = f"{before} <{n} "
        suffix = f"{n}> {after}"
        assert clean_texts[n].startswith(prefix) and clean_texts[n].endswith(suffix)
        assert len(clean_texts[n][len(prefix) : -len(suffix)].split()) <= 30


def test_no_long_passage_remains_in_multiple_documents(spark, medium_data):
    doc_id_by_hash = {}
    for row in queries.passage_dedup(spark, medium_data).collect():
        text, segment_start = row.clean_text, 0
        for start, end in [*row.removed_spans, (len(text) + row.removed_chars, 0)]:
            segment = text[: start - segment_start]
            text = text[start - segment_start :]
            segment_start = end
            words = segment.casefold().split()
            for offset in range(len(words) - 49):
                passage_hash = hash(tuple(words[offset : offset + 50]))
                assert doc_id_by_hash.setdefault(passage_hash, row.doc_id) == row.doc_id


def test_self_repeating_text_is_truncated_to_prefix(spark):
    first, second = get_clean_texts(spark, ["la " * 500, "LA " * 400])
    assert (first, second) == ("la " * 50, "LA " * 15)


def test_removes_duplicate_within_document(spark):
    line = generate_text(1, 30)
    assert get_clean_texts(spark, [f"{line}\nbetween\n{line}"]) == [
        f"{line}\nbetween\n"
    ]


def test_paragraph_dedup_ignores_line_wrapping(spark):
    paragraph = generate_text(2, 30)
    texts = [
        f"one\n\n{paragraph}",
        f"two\n \n{paragraph.replace(' ', chr(10), 3)}\n\nthree",
    ]
    assert get_clean_texts(spark, texts, unit="paragraph") == [
        texts[0],
        "two\n \nthree",
    ]


def test_rank_takes_precedence_over_id_with_nulls_last(spark):
    line = generate_text(3, 30)
    rank = when(col("doc_id") > 0, -col("doc_id"))
    assert get_clean_texts(spark, [line] * 3, rank=rank) == ["", "", line]


def test_handles_edge_case_rows(spark):
    rows = odd_rows()
    docs_df = add_conflicting_columns(make_documents(spark, rows))
    result_df = remove_repeated_passages(docs_df)
    assert result_df.columns == [*docs_df.columns, "removed_spans", "removed_chars"]
    expected = [
        (doc_id, "" if text == generate_text(22, 60) and doc_id != 22 else text or "")
        for doc_id, text in rows
    ]
    assert_rows_equal(result_df.select("doc_id", "clean_text"), expected)


def test_empty_table_and_unknown_unit(spark):
    assert get_clean_texts(spark, []) == []
    with pytest.raises(ValueError, match="unit"):
        remove_repeated_passages(make_documents(spark, []), unit="page")
