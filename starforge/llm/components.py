"""Connected components of an undirected graph by randomised contraction (Bögeholz et al., 2020).

Each round assigns new pseudo-random ranks, maps every node to the lowest-ranked node among itself
and its neighbours (its leader), and rewrites the edges to connect the leaders. Each round removes a
fraction of the nodes regardless of graph topology, so the number of rounds is logarithmic in the
size of the largest component.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from starforge.operators.joins import skew_join
from starforge.storage import stage, stage_and_count


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges ``(a, b)`` to its ``component``, identified by a member node."""
    return _contract_graph(edges_df.select("a", "b"), seed=0).toDF("node", "component")


def _contract_graph(edges_df: DataFrame, seed: int) -> DataFrame:
    """Contract the graph recursively and return each ``node`` with its final ``leader``."""
    edges_df, edge_count = stage_and_count(edges_df, "links", lit(True))
    if not edge_count:
        return edges_df.toDF("node", "leader").limit(0)

    def random_rank(column: str) -> Column:
        return xxhash64(lit(seed), column)

    min_endpoint = when(random_rank("a") < random_rank("b"), col("a")).otherwise(
        col("b")
    )
    endpoints_df = edges_df.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("leader")
    )
    leader = min_by("leader", random_rank("leader")).alias("leader")
    leaders_df = stage(endpoints_df.groupBy("node").agg(leader), "leaders")
    contracted_df = _replace(
        _replace(edges_df, "a", leaders_df), "b", leaders_df
    ).filter(col("a") != col("b"))
    next_edges_df = contracted_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return _replace(
        leaders_df, "leader", _contract_graph(next_edges_df.distinct(), seed + 1)
    )


def _replace(df: DataFrame, column: str, leaders_df: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving unmatched nodes unchanged."""
    joined_df = skew_join(df, leaders_df.toDF(column, "_leader"), [column], "left")
    return joined_df.withColumn(column, coalesce("_leader", column)).drop("_leader")
