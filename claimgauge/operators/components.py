"""Connected components of a graph, computed by alternating large-star and small-star operations.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows logarithmically with path length, and the edge count never increases. Each node's minimum
neighbour is found by aggregation, so adjacency lists are never collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from claimgauge.operators.joins import join_null_safe, join_lookup
from claimgauge.sources.scratch import materialize


def build_shared_value_edges(
    memberships: DataFrame, node_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Build an edge from each node to the minimum node with the same value, avoiding all-pairs edges."""
    node_values = memberships.select(
        col(node_col).alias("node"), *value_cols
    ).distinct()
    min_nodes = node_values.groupBy(*value_cols).agg(F.min("node").alias("root"))
    return join_null_safe(node_values, min_nodes, value_cols).select("node", "root")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its component. Roots themselves are omitted.

    ``edges`` holds the endpoints of each edge in ``node`` and ``root``, in either order.
    """
    edges = materialize(_canonicalize_edges(edges))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger endpoint to the smaller, dropping self-loops and duplicates."""
    endpoints = [
        greatest("node", "root").alias("node"),
        least("node", "root").alias("root"),
    ]
    return edges.filter(col("node") != col("root")).select(*endpoints).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return join_lookup(edges, min_neighbours, ["root"]).select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_lookup(edges, _min_neighbours(edges), ["node"], "inner")
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return _canonicalize_edges(
        joined.select(source_node.alias("node"), col("lowest").alias("root"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node is either a leaf with one outgoing edge or a root with only incoming edges."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.sum("points").alias("outgoing"), count("*").alias("edges")
    )
    return degrees.filter((col("outgoing") > 0) & (col("edges") > 1)).isEmpty()
