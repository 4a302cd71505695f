"""Directed graph algorithms on distinct ``source`` and ``target`` edges with no self-loops.

Each algorithm iterates joins until convergence. Iterations reuse earlier results as shortcuts
(pointer jumping), so a chain of length n takes O(log n) iterations, or O(log^2 n) for strongly
connected components. Each iteration is staged in shared storage to truncate lineage, so plans
stay small and losing an executor only reruns its tasks.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    every,
    explode,
    inline,
    least,
    lit,
    ltrim,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from starforge.operators.joins import skew_join, join_in_tiles
from starforge.storage import stage, stage_and_count

# Maximum ratio of a shortcut's join rows to those of the single steps it replaces.
_SHORTCUT_COST_RATIO = 1.25
# Approximate fixed overhead of an iteration, expressed in join rows.
_PASS_OVERHEAD_ROWS = 20_000


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``steps`` from each ``source`` to every other reachable ``target``.

    Once all paths of up to k steps are known, any longer path is a k-step prefix plus a suffix.
    Where paths branch, the suffix is a single edge, as in breadth-first search. Where they do not,
    as along a chain, it may be any known path of up to k steps, which saves iterations.
    """
    paths, frontier_size = stage_and_count(
        edges.withColumn("steps", lit(1)), "paths", lit(True)
    )
    new_paths, depth = paths, 1
    while frontier_size:
        prefixes = new_paths.filter(col("steps") == depth).select(
            "source", col("target").alias("via")
        )
        suffixes = paths.withColumnRenamed("source", "via")
        stride = _choose_stride(prefixes, suffixes, depth) if depth > 1 else 1
        extended_paths = (
            join_in_tiles(prefixes, suffixes.filter(col("steps") <= stride), ["via"])
            .filter(col("source") != col("target"))
            .groupBy("source", "target")
            .agg((F.min("steps") + depth).alias("steps"))
            .join(paths, ["source", "target"], "anti")
        )
        depth += stride
        new_paths, frontier_size = stage_and_count(
            extended_paths, "paths", col("steps") == depth
        )
        paths = paths.union(new_paths)
    return paths


def longest_chains(edges: DataFrame) -> DataFrame:
    """Return the longest path ``length`` from each ``node``, or null if it can reach a cycle.

    Each node tracks its longest walk so far and extends it by prepending an edge or appending the
    walk of its end node. A walk that must repeat a node is unbounded, as is any walk still growing
    after the finite paths have converged, which takes at most one iteration per level.
    """
    edges = stage(edges, "edges")
    nodes = _distinct_nodes(edges).select(
        "node", _walk_struct(lit(0).cast("long"), col("node"), None)
    )
    walks, num_nodes = stage_and_count(nodes, "walks", lit(True))
    edge_walk = _walk_struct(lit(1).cast("long"), col("target"), col("source"))
    edge_walks = edges.select(
        col("source").alias("node"), edge_walk, lit(None).alias("known")
    )
    prefix, suffix = col("walk"), col("tail")
    length = when(prefix.least == suffix.least, num_nodes).otherwise(
        least(prefix.length + suffix.length, lit(num_nodes))
    )
    cycle_threshold = None
    while cycle_threshold is None:
        suffixes = walks.select(col("node").alias("via"), prefix.alias("tail"))
        extended_walks = (
            edge_walks.union(walks.select("node", "walk", prefix.length))
            .join(suffixes, prefix.end == col("via"))
            .groupBy("node")
            .agg(
                F.max(
                    _walk_struct(length, suffix.end, least(prefix.least, suffix.least))
                ).alias("walk"),
                F.max("known").alias("known"),
            )
        )
        walks, changed = stage_and_count(
            extended_walks, "walks", prefix.length > col("known")
        )
        cycle_threshold = _find_converged_length(walks) if changed else num_nodes
    return walks.select(
        "node", when(prefix.length < cycle_threshold, prefix.length).alias("length")
    )


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` on a cycle with a representative node as its ``component`` ID.

    Nodes in a component share the same descendants and ancestors, so labeling each node with the
    first of each set gives them equal labels. If both labels are the same node, the component is
    resolved. Edges between differently labeled nodes are on no cycle, so they are dropped before
    the search repeats on the unresolved nodes.
    """
    edges = stage(edges, "edges")
    component_dfs = [edges.limit(0).select("source", col("source").alias("component"))]
    for seed in count():
        edges, num_edges = stage_and_count(
            _trim_dangling_edges(edges), "edges", lit(True)
        )
        if not num_edges:
            break
        labels = _first_reachable(edges, seed)
        labeled_edges = skew_join(
            edges, labels.withColumnRenamed("node", "source"), ["source"]
        )
        same_label_edges = skew_join(
            labeled_edges,
            labels.withColumnRenamed("node", "target"),
            ["target", "ahead", "behind"],
        )
        is_unresolved = col("ahead") != col("behind")
        same_label_edges = stage(same_label_edges, "edges")
        component_dfs.append(
            same_label_edges.filter(~is_unresolved).select("source", "ahead")
        )
        edges = same_label_edges.filter(is_unresolved).select("source", "target")
    return reduce(DataFrame.union, component_dfs).toDF("node", "component").distinct()


def _choose_stride(prefixes: DataFrame, suffixes: DataFrame, depth: int) -> int:
    """Return the largest power-of-two stride that costs little more than taking single steps."""
    suffix_matches = skew_join(suffixes, prefixes.groupBy("via").count(), ["via"])
    ceil_log2_steps = F.length(ltrim(F.bin(col("steps") - 1), lit("0")))
    join_rows_by_power = dict(
        suffix_matches.groupBy(ceil_log2_steps).agg(F.sum("count")).collect()
    )
    budget_per_step = (
        _SHORTCUT_COST_RATIO * join_rows_by_power.get(0, 0) + _PASS_OVERHEAD_ROWS
    )
    stride, total_rows = 1, 0
    for power in range(depth.bit_length()):
        total_rows += join_rows_by_power.get(power, 0)
        if total_rows > budget_per_step * 2**power:
            break
        stride = 2**power
    return stride


def _find_converged_length(walks: DataFrame) -> int | None:
    """Return the smallest length from which a walk just grew, or None if another stayed at it.

    Shorter walks depend only on each other, so they have converged. A finite path contains a node
    of every smaller length, so all walks longer than the returned length lead into a cycle.
    """
    has_grown = col("walk.length") > col("known")
    growth_by_length = walks.groupBy("known").agg(
        bool_or(has_grown).alias("any"), every(has_grown).alias("all")
    )
    shortest_grown = growth_by_length.filter(col("any")).orderBy("known").first()
    return shortest_grown["known"] if shortest_grown["all"] else None


def _trim_dangling_edges(edges: DataFrame) -> DataFrame:
    """Drop edges that lack a preceding or a following edge, since they cannot be on a cycle."""
    nodes_with_incoming = edges.select(col("target").alias("source")).distinct()
    nodes_with_outgoing = edges.select(col("source").alias("target")).distinct()
    edges_with_predecessor = skew_join(edges, nodes_with_incoming, ["source"], "semi")
    return skew_join(edges_with_predecessor, nodes_with_outgoing, ["target"], "semi")


def _first_reachable(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with its first descendant (``ahead``) and first ancestor (``behind``).

    Nodes are ordered by a seeded hash, and each node counts as its own descendant and ancestor.
    """
    links = edges.select(
        inline(
            array(
                _link_struct(lit(True), col("source"), col("target")),
                _link_struct(lit(False), col("target"), col("source")),
            )
        )
    )
    directions = explode(lit([True, False])).alias("forward")
    labels = _distinct_nodes(edges).select(
        directions, "node", col("node").alias("first")
    )
    changed = True
    while changed:
        shortcuts = labels.select("forward", "node", "first", "first")
        sort_key = struct(xxhash64("first", lit(seed)), "first")
        updated_labels = (
            links.withColumn("known", lit(None))
            .union(shortcuts)
            .join(
                labels.select("forward", col("node").alias("via"), "first"),
                ["forward", "via"],
            )
            .groupBy("forward", "node")
            .agg(F.min(sort_key)["first"].alias("first"), F.max("known").alias("known"))
        )
        labels, changed = stage_and_count(
            updated_labels, "firsts", col("first") != col("known")
        )
    return labels.groupBy("node").agg(
        max_by("first", "forward").alias("ahead"),
        min_by("first", "forward").alias("behind"),
    )


def _distinct_nodes(edges: DataFrame) -> DataFrame:
    return edges.select(explode(array("source", "target")).alias("node")).distinct()


def _link_struct(is_forward: Column, node: Column, neighbor: Column) -> Column:
    return struct(
        is_forward.alias("forward"), node.alias("node"), neighbor.alias("via")
    )


def _walk_struct(length: Column, end_node: Column, min_node: Column | None) -> Column:
    """Build a struct of a walk's length, its end node and the smallest of its other nodes."""
    min_node = when(lit(False), end_node) if min_node is None else min_node
    return struct(
        length.alias("length"), end_node.alias("end"), min_node.alias("least")
    ).alias("walk")
