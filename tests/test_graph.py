import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starforge.operators import graph
from tests.support import assert_rows_equal, make_df


def generate_edges() -> set[tuple[str, str]]:
    """Return the edges of disjoint subgraphs: random graphs, a long chain, a cycle and linked cycles."""
    rng = random.Random(5)
    edges = set()
    for name, num_nodes, num_edges in (("sparse", 60, 70), ("dense", 15, 45)):
        edges |= {
            tuple(f"{name}{n}" for n in rng.sample(range(num_nodes), 2))
            for _ in range(num_edges)
        }
    edges |= {
        tuple(f"dag{n}" for n in sorted(rng.sample(range(30), 2))) for _ in range(90)
    }
    edges |= set(pairwise(f"chain{n}" for n in rng.sample(range(70), 70)))
    edges |= {(f"ring{n}", f"ring{(n + 1) % 19}") for n in range(19)}
    edges |= {("way in", "ring3"), ("ring7", "way out")}
    for n in range(5):
        edges |= {(f"a{n}", f"b{n}"), (f"b{n}", f"a{n}"), (f"b{n}", f"a{n + 1}")}
    return edges


EDGES = generate_edges()
NODES = {node for edge in EDGES for node in edge}
ADJACENCY = {
    node: [target for source, target in EDGES if source == node] for node in NODES
}


def compute_distances(start: str) -> dict[str, int]:
    distances, frontier, steps = {}, {start}, 0
    while frontier:
        steps += 1
        frontier = {
            target for node in frontier for target in ADJACENCY[node]
        } - distances.keys()
        distances |= dict.fromkeys(frontier, steps)
    return distances


DISTANCES = {node: compute_distances(node) for node in NODES}


@pytest.fixture
def edges(spark):
    return make_df(spark, "source string, target string", *EDGES)


def test_shortest_paths_match_breadth_first_search(edges):
    expected = [
        (a, b, steps) for a in NODES for b, steps in DISTANCES[a].items() if a != b
    ]
    assert_rows_equal(graph.shortest_paths(edges), expected)


def test_strongly_connected_components_group_mutually_reachable_nodes(edges):
    nodes_by_component = defaultdict(list)
    for node, component in graph.strongly_connected_components(edges).collect():
        nodes_by_component[component].append(node)
    expected = {
        frozenset(b for b in DISTANCES[a] if a in DISTANCES[b]) for a in NODES
    } - {frozenset()}
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


def test_longest_chains_match_reference_implementation(edges):
    lengths = {}
    while ready := [
        n for n in NODES - lengths.keys() if lengths.keys() >= set(ADJACENCY[n])
    ]:
        lengths |= {
            n: max((lengths[t] + 1 for t in ADJACENCY[n]), default=0) for n in ready
        }
    assert_rows_equal(
        graph.longest_chains(edges), [(node, lengths.get(node)) for node in NODES]
    )


def test_longest_chains_converges_quickly_on_deep_chain(spark, monkeypatch):
    calls = []
    stage_and_count = graph.stage_and_count

    def stage_and_count_spy(*args):
        calls.append(args)
        return stage_and_count(*args)

    monkeypatch.setattr(graph, "stage_and_count", stage_and_count_spy)
    edges_df = make_df(
        spark, "source string, target string", *pairwise(map(str, range(1001)))
    )
    assert_rows_equal(
        graph.longest_chains(edges_df), [(str(n), 1000 - n) for n in range(1001)]
    )
    assert len(calls) < 20


def test_longest_chains_converges_quickly_on_cycle_with_exit_edges_in_large_graph(
    spark, monkeypatch
):
    calls, stage_and_count = [], graph.stage_and_count

    def stage_and_count_spy(*args):
        calls.append(args)
        assert len(calls) < 12
        return stage_and_count(*args)

    monkeypatch.setattr(graph, "stage_and_count", stage_and_count_spy)
    cyclic_edges = [
        ("in", "m"),
        ("m", "n"),
        ("n", "m"),
        ("m", "a"),
        ("n", "a"),
        ("m", "z"),
        ("n", "z"),
    ]
    acyclic_edges = [(node, "z") for node in ("a", *map(str, range(200)))]
    chains_df = graph.longest_chains(
        make_df(spark, "source string, target string", *cyclic_edges, *acyclic_edges)
    )
    expected = (
        {"z": 0}
        | {node: 1 for node, _ in acyclic_edges}
        | {node: None for node, _ in cyclic_edges}
    )
    assert_rows_equal(chains_df, expected.items())


@pytest.fixture
def join_rows(monkeypatch):
    """Record the join output row count for each iteration of a path search."""
    row_counts = []
    join_in_tiles = graph.join_in_tiles

    def join_in_tiles_spy(*args):
        row_counts.append((joined_df := join_in_tiles(*args)).count())
        return joined_df

    monkeypatch.setattr(graph, "join_in_tiles", join_in_tiles_spy)
    return row_counts


def test_shortest_paths_join_cost_is_comparable_to_bfs_on_well_connected_graph(
    spark, join_rows
):
    rng = random.Random(1)
    adjacency = {n: set(rng.sample(range(1500), 3)) - {n} for n in range(1500)}
    expected, edges_traversed = Counter(), 0
    for start, frontier in adjacency.items():
        visited, steps = {start}, 1
        while frontier:
            visited |= frontier
            expected[steps] += sum(start * 1500 + node for node in frontier)
            edges_traversed += sum(len(adjacency[node]) for node in frontier)
            frontier, steps = {
                t for node in frontier for t in adjacency[node]
            } - visited, steps + 1
    edges_df = make_df(
        spark,
        "source int, target int",
        *((n, t) for n in adjacency for t in adjacency[n]),
    )
    checksum = F.sum(col("source") * 1500 + col("target"))
    assert (
        dict(graph.shortest_paths(edges_df).groupBy("steps").agg(checksum).collect())
        == expected
    )
    assert sum(join_rows) < 1.3 * edges_traversed


def test_shortest_paths_converges_quickly_on_deep_chain(spark, join_rows):
    paths_df = graph.shortest_paths(
        make_df(spark, "source int, target int", *pairwise(range(300)))
    )
    assert_rows_equal(paths_df, [(a, b, b - a) for b in range(300) for a in range(b)])
    assert len(join_rows) <= 10
