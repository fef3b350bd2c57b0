"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Even long chains
converge in a few iterations, and a node's full adjacency list is never collected in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, count, greatest, least

from meadowgrid.operators.skew import fits_broadcast, salted_join
from meadowgrid.workspace import write_intermediate

_EDGE_COLUMNS = ["node", "other"]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the two-column ``edges`` with the minimum id in its ``component``, ignoring self-loops."""
    directed_edges = (
        edges.toDF(*_EDGE_COLUMNS)
        .filter("node <> other")
        .select(greatest(*_EDGE_COLUMNS), least(*_EDGE_COLUMNS))
        .toDF(*_EDGE_COLUMNS)
    )
    graph = write_intermediate(directed_edges.distinct())
    while not _is_star_forest(graph.rows):
        # Neither step adds edges, so the current size is an upper bound for both lookup tables.
        can_broadcast = fits_broadcast(graph)
        contracted = _small_star(
            _large_star(graph.rows, can_broadcast).distinct(), can_broadcast
        ).distinct()
        previous_graph = graph
        graph = write_intermediate(contracted)
        previous_graph.folder.remove()
    roots = graph.rows.select("other", "other").distinct()
    return graph.rows.union(roots).toDF("node", "component")


def _with_min_neighbour(
    edges: DataFrame, join_key: str, can_broadcast: bool
) -> DataFrame:
    """Add ``least``, the minimum out-neighbour of each edge's ``join_key`` endpoint. Edges point to smaller ids."""
    lookup = edges.groupBy(col("node").alias(join_key)).agg(
        F.min("other").alias("least")
    )
    return (
        edges.join(broadcast(lookup), join_key, "left")
        if can_broadcast
        else salted_join(edges, lookup, [join_key], _EDGE_COLUMNS, "left")
    )


def _large_star(edges: DataFrame, can_broadcast: bool) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    return _with_min_neighbour(edges, "other", can_broadcast).selectExpr(
        "node", "coalesce(least, other) AS other"
    )


def _small_star(edges: DataFrame, can_broadcast: bool) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = _with_min_neighbour(edges, "node", can_broadcast)
    return joined.selectExpr("if(other = least, node, other) AS node", "least AS other")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, other, false) AS (node, points)")
    degrees = endpoints.groupBy("node").agg(
        bool_or("points").alias("points"), count("*").alias("links")
    )
    return degrees.filter("points AND links > 1").isEmpty()
