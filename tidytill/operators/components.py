"""Connected components of an undirected graph.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The edge count never grows, and a path of length n takes about log n
iterations. The edges of a high-degree node are only aggregated or joined, never collected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidytill.operators.joins import SideTable, lookup_join, estimate_size_in_bytes
from tidytill.runtime.workspace import checkpoint, checkpoint_with_aggregates, stage


def build_edges_by_shared_key(
    df: DataFrame, node_col: str, keys: Sequence[str], row_id: str
) -> DataFrame:
    """Build (``high``, ``low``) edges that connect all nodes with the same non-null key.

    Each node is connected to its key's smallest node, so k nodes produce k - 1 edges rather than
    all pairs. ``row_id`` distinguishes rows with the same key, so that hot keys can be salted.
    """
    non_null_df = df.dropna(subset=[node_col, *keys])
    hubs_df = (
        non_null_df.groupBy(*keys)
        .agg(F.min(node_col).alias("_hub"), F.max(node_col).alias("_last"))
        .filter("_hub < _last")
        .drop("_last")
    )
    return (
        lookup_join(non_null_df, hubs_df, keys, spread_by=row_id, how="inner")
        .select(F.col(node_col).alias("high"), F.col("_hub").alias("low"))
        .filter("high > low")
    )


def add_component_aggregates(
    nodes_df: DataFrame, node_col: str, edges_df: DataFrame, *aggregates: Column
) -> DataFrame:
    """Add per-component aggregates to a DataFrame with one row per node.

    An isolated node forms its own component.
    """
    roots_df = connected_components(edges_df).toDF(node_col, "_root")
    labelled_df = checkpoint(
        nodes_df.join(roots_df, node_col, "left").withColumn(
            "_root", F.coalesce("_root", node_col)
        )
    )
    components_df = labelled_df.groupBy("_root").agg(*aggregates)
    return lookup_join(labelled_df, components_df, ["_root"], spread_by=node_col).drop(
        "_root"
    )


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component.

    Roots and isolated nodes are omitted. ``input_edges_df`` must have two columns of the same
    orderable type. Edges are treated as undirected.
    """
    edges_df = input_edges_df.toDF("a", "b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    while True:
        # A checkpoint would inherit Spark's size estimate, which is squared on every iteration.
        edges_df = stage(edges_df.filter("high > low").distinct(), "links")
        nodes_df = _min_neighbours(edges_df)
        nodes_df, stats = checkpoint_with_aggregates(
            nodes_df,
            size=estimate_size_in_bytes(nodes_df),
            unsettled=F.count_if("unsettled"),
        )
        if not stats["unsettled"]:
            return edges_df.toDF("node", "root")
        min_neighbours = SideTable(
            nodes_df.selectExpr("node AS low", "smallest"), ["low"], stats["size"]
        )
        edges_df = _small_star(_large_star(edges_df, min_neighbours))


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    """Return the minimum neighbour of each node that has a neighbour smaller than itself.

    The algorithm has converged when each such node has one edge: every component is then a star.
    """
    adjacency_df = edges_df.selectExpr(
        "stack(2, high, low, low, high) AS (node, neighbour)"
    )
    return (
        adjacency_df.groupBy("node")
        .agg(F.expr("min(neighbour) AS smallest"), F.expr("count(*) > 1 AS unsettled"))
        .filter("smallest < node")
    )


def _large_star(edges_df: DataFrame, min_neighbours: SideTable) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = min_neighbours.join_onto(edges_df, spread_by="high")
    return checkpoint(
        joined_df.selectExpr("high", "coalesce(smallest, low) AS low").distinct()
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours_df = edges_df.groupBy("high").agg(F.expr("min(low) AS smallest"))
    return lookup_join(
        edges_df, min_neighbours_df, ["high"], spread_by="low", how="inner"
    ).selectExpr("if(low = smallest, high, low) AS high", "smallest AS low")
