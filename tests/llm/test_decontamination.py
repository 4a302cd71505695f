import random
from itertools import combinations

import pytest

from starforge.llm import queries
from starforge.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    make_documents,
    odd_rows,
    generate_text,
    read_texts,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, get_final_plan


def make_benchmark(spark, texts):
    return make_documents(spark, texts).withColumnRenamed("doc_id", "item_id")


def overlaps(spark, texts, items, **options):
    result_df = find_contamination(
        make_documents(spark, texts), make_benchmark(spark, items), **options
    )
    return [
        [tuple(entry) for entry in row.overlaps]
        for row in result_df.orderBy("doc_id").collect()
    ]


def brute_force_matched_words(text, item):
    """Count matched words by checking every alignment and every window."""
    doc_words = text.split()
    item_words = item.split()
    matched = set()
    min_matches = min(11, len(item_words) - (len(item_words) >= 7))
    for offset in range(-len(item_words), len(doc_words)):
        positions = [
            pos
            for pos, word in enumerate(item_words, offset)
            if doc_words[pos : pos + 1] == [word]
        ]
        positions = [pos for pos in positions if pos >= 0]
        for start in positions:
            window = [pos for pos in positions if start <= pos < start + 13]
            if len(window) >= min_matches:
                matched.update(window)
    return len(matched)


def test_flags_only_contaminated_sample_documents(spark, medium_data):
    texts = read_texts(medium_data)
    items = read_texts(medium_data, "benchmark")
    result_df = queries.benchmark_overlaps(spark, medium_data)
    flagged_ids = {row.doc_id for row in result_df.collect() if row.contaminated}

    def get_ngrams(text, n):
        words = text.lower().split()
        return set(zip(*(words[offset:] for offset in range(n))))

    def find_overlapping_ids(n):
        benchmark_ngrams = set().union(
            *(get_ngrams(item, n) for item in items.values())
        )
        return {
            doc_id
            for doc_id, text in texts.items()
            if benchmark_ngrams & get_ngrams(text, n)
        }

    assert find_overlapping_ids(13) and find_overlapping_ids(
        13
    ) <= flagged_ids <= find_overlapping_ids(6)
    assert "Exchange" not in get_final_plan(result_df)


@pytest.mark.parametrize("block_chars", [10**6, 700])
def test_perturbed_passages_match_brute_force_search(spark, block_chars):
    rng = random.Random(5)
    items = [generate_text(seed, rng.randint(6, 24)) for seed in range(10)]

    def perturb(item):
        words = ["zzz" if rng.random() < 0.15 else word for word in item.split()]
        return " ".join(words[rng.randint(0, 1) :])

    texts = [
        f"{generate_text(100 + n, n % 4)} {perturb(rng.choice(items))} {perturb(rng.choice(items))}"
        for n in range(150)
    ]
    expected = [
        [(n, m) for n, i in enumerate(items) if (m := brute_force_matched_words(t, i))]
        for t in texts
    ]
    actual = overlaps(spark, texts, items, block_chars=block_chars)
    assert [
        [(entry[0], entry[3]) for entry in entries] for entries in actual
    ] == expected
    assert 30 < sum(map(bool, expected)) < 140


def test_allowed_substitutions_depend_on_item_length(spark):
    max_substitutions = {
        length: (length >= 7) + (length >= 13) for length in range(1, 14)
    }
    items, texts, expected = [], [], []
    # Build synthetic items, plus variants with every combination of up to three words replaced.
    for length, allowed in max_substitutions.items():
        words = [f"i{length}w{pos}" for pos in range(length)]
        items.append((length, " ".join(words)))
        for count in range(4):
            for replaced in combinations(words, count):
                variant = " ".join(
                    "zzz" if word in replaced else word for word in words
                )
                texts += [variant, f"before {variant} after"]
                expected += [[(length, length - count)] if count <= allowed else []] * 2
    actual = overlaps(spark, texts, items)
    assert [
        [(entry[0], entry[3]) for entry in entries] for entries in actual
    ] == expected
    clean_df = drop_contaminated(
        make_documents(spark, texts), make_benchmark(spark, items)
    )
    assert_rows_equal(
        clean_df.select("doc_id"),
        [(n,) for n, matches in enumerate(expected) if not matches],
    )


def test_offsets_ignore_case_and_punctuation_and_do_not_span_documents(spark):
    item = "What is the sum of the first ten odd numbers when counted from one"
    quoted = "WHAT is—the “sum” of the first 10 odd numbers, when counted from ONE"
    chinese = "一二三四五六七八九十百千万"
    texts = [f"🙂 é {quoted}? Hm.", item[:28], item[28:], f"前面{chinese}"]
    expected = [[(0, 4, 4 + len(quoted), 13)], [], [], [(1, 2, 15, 13)]]
    assert overlaps(spark, texts, [item, chinese]) == expected


def test_single_word_repeated_in_document_and_item(spark):
    assert overlaps(spark, ["la " * 3000], ["la " * 40]) == [[(0, 0, 8999, 3000)]]


def test_handles_edge_case_documents_and_items(spark):
    rows = odd_rows()
    leaked_item = generate_text(22, 20)
    docs_df = add_conflicting_columns(make_documents(spark, rows))
    benchmark_df = make_benchmark(
        spark,
        [
            None,
            "",
            "two words",
            (None, leaked_item),
            (7, leaked_item),
            (7, leaked_item),
        ],
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    contaminated_texts = (generate_text(22, 60), "two words")
    assert_rows_equal(
        clean_df.select("doc_id", "text"),
        [row for row in rows if row[1] not in contaminated_texts],
    )
    matches = (
        find_contamination(docs_df, benchmark_df).filter("doc_id = 23").first().overlaps
    )
    assert [entry.item_id for entry in matches] == [None, 7, 7]


def test_empty_tables(spark):
    assert overlaps(spark, [generate_text(1, 30), None], []) == [[], []]
    assert overlaps(spark, [], [generate_text(1, 30)]) == []


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="No mask avoids"):
        SpacedSeeds(masks=("1111111",)).check()
