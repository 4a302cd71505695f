import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from starforge.llm import queries
from starforge.llm.components import connected_components
from starforge.llm.pigeonhole import (
    HISTOGRAM_CELLS,
    BitPartition,
    allocate_thresholds,
    choose_thresholds,
    find_similar_pairs,
    group_correlated_bits,
    choose_partition_count,
)
from starforge.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.llm.support import (
    make_documents,
    odd_rows,
    generate_text,
    read_texts,
    add_conflicting_columns,
    write_documents,
)
from tests.support import assert_rows_equal, make_df


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_groups(rows):
    """Compute connected components of near-duplicates by comparing all fingerprint pairs."""
    fingerprints, groups = [reference_fingerprint(text) for _, text in rows], []
    for fp in set(fingerprints):
        matching_groups = [
            g for g in groups if any((fp ^ other).bit_count() <= 2 for other in g)
        ]
        groups = [g for g in groups if g not in matching_groups] + [
            {fp}.union(*matching_groups)
        ]
    group_by_fp = {
        fp: group_id for group_id, group in enumerate(groups) for fp in group
    }
    min_id_by_group = {}
    for doc_id, fp in sorted(
        (n, v) for (n, _), v in zip(rows, fingerprints) if n is not None
    ):
        min_id_by_group.setdefault(group_by_fp[fp], doc_id)
    return [
        (n, f"{v:016x}", min_id_by_group.get(group_by_fp[v]))
        for (n, _), v in zip(rows, fingerprints)
    ]


def test_sample_document_groups_match_brute_force(spark, medium_data):
    expected = brute_force_groups(list(read_texts(medium_data).items()))
    assert_rows_equal(
        queries.simhash_groups(spark, medium_data).drop("component_size"), expected
    )


def test_handles_edge_case_rows_and_many_near_duplicates(spark, folder):
    rows = odd_rows() + [
        (100 + n, f"{generate_text(7, 400)} {generate_text(n, n % 6)}")
        for n in range(300)
    ]
    expected = brute_force_groups(rows)
    groups_df = queries.simhash_groups(spark, write_documents(folder, rows))
    assert_rows_equal(groups_df.drop("component_size"), expected)
    docs_df = add_conflicting_columns(make_documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    # Two different texts share doc_id 22. Each is the first in its group, so both are kept.
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        zip([22, *{component for *_, component in expected}]),
    )


@pytest.mark.parametrize(
    "distance, partitions", [(0, None), (2, 1), (2, 2), (2, 3), (3, None)]
)
def test_finds_all_similar_pairs_with_skewed_fingerprints(spark, distance, partitions):
    rng = random.Random(1)
    values = [rng.getrandbits(64) for _ in range(400)]
    values += [
        value ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for value in values * 2
    ]
    values += [values[0] ^ rng.getrandbits(16) << 48 for _ in range(600)]
    fingerprints = np.unique(np.array(values, np.uint64).view(np.int64))
    fingerprints = fingerprints[:300] if partitions == 1 else fingerprints
    is_similar = (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= distance
    )
    expected = fingerprints[np.argwhere(np.triu(is_similar, 1))].tolist()
    fingerprints_df = make_df(spark, "fingerprint long", *zip(fingerprints.tolist()))
    assert_rows_equal(
        find_similar_pairs(fingerprints_df, distance, partitions), expected
    )


def test_allocates_minimum_cost_feasible_thresholds():
    costs = np.cumsum(np.random.default_rng(2).exponential(size=(4, 5, 50)), axis=1)
    thresholds, total_costs = allocate_thresholds(costs)
    feasible_allocations = [
        units for units in itertools.product(range(5), repeat=4) if sum(units) == 4
    ]
    min_costs = np.min(
        [costs[range(4), units].sum(axis=0) for units in feasible_allocations], axis=0
    )
    actual_costs = np.take_along_axis(costs, thresholds[:, None] + 1, axis=1).sum(
        axis=(0, 1)
    )
    assert (thresholds.sum(axis=0) == 0).all()
    assert np.allclose(total_costs, min_costs) and np.allclose(actual_costs, min_costs)


def test_skewed_bucket_is_not_probed():
    layout = [
        BitPartition(tuple(range(n, 64, 3)), np.zeros(HISTOGRAM_CELLS))
        for n in range(3)
    ]
    layout[0].bucket_sizes[0] = 1e6
    skewed_thresholds, normal_thresholds = choose_thresholds(
        np.array([0, 1]), layout, 2
    ).T.tolist()
    assert (
        skewed_thresholds[0] == -1
        and sorted(skewed_thresholds) == [-1, 0, 1]
        and normal_thresholds == [0, 0, 0]
    )


def test_groups_correlated_bits_and_uses_fewer_partitions_for_larger_tables():
    bit_clusters = np.arange(64) % 4
    groups = group_correlated_bits((bit_clusters[:, None] == bit_clusters) * -0.5, 4)
    assert sorted(groups) == [tuple(range(n, 64, 4)) for n in range(4)]
    assert [
        choose_partition_count(count, 2) for count in (10**6, 10**10, 10**13)
    ] == [3, 2, 1]


def test_path_and_star_graphs_form_two_components(spark):
    edges = [(n, n + 1) for n in range(300)] + [(1000, 1001 + n) for n in range(300)]
    rows = connected_components(make_df(spark, "a long, b long", *edges)).collect()
    assert (
        len(rows) == 602
        and len({(row.node < 1000, row.component) for row in rows}) == 2
    )
    assert all((row.node < 1000) == (row.component < 1000) for row in rows)


def test_empty_table(spark):
    assert find_near_duplicates(make_documents(spark, [])).collect() == []
