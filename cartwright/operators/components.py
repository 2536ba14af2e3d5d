"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
edges never grows, and each iteration roughly halves the length of a path.
"""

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

from cartwright.operators.joins import join_dimension
from cartwright.operators.sizing import materialize_unless_broadcastable
from cartwright.sources.scratch import materialize


def build_edges_by_value(
    df: DataFrame, node_column: str, value_columns: Sequence[str]
) -> DataFrame:
    """Build edges (``node``, ``root``) from each node to the smallest node with the same value.

    This gives the same connectivity as linking all pairs that share a value, with one edge per row.
    """
    nodes = df.select(*value_columns, col(node_column).alias("node"))
    roots = nodes.groupBy(*value_columns).agg(
        F.min("node").alias("root"), count("*").alias("count")
    )
    shared_roots = materialize_unless_broadcastable(
        roots.filter(col("count") > 1).drop("count")
    )
    return join_dimension(nodes, shared_roots, value_columns).select("node", "root")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row (``node``, ``root``) for each node that is connected to a smaller one.

    ``root`` is the smallest node in the component. The input edges have the same two columns.
    """
    oriented_edges = edges.filter(col("node") != col("root")).select(
        greatest("node", "root").alias("node"), least("node", "root").alias("root")
    )
    edges = materialize(oriented_edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges), keys_like=edges).distinct())
    return edges


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _lowest_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_dimension(edges, min_neighbours, "root", "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame, keys_like: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined = join_dimension(
        edges, _lowest_neighbours(edges), "node", keys_like=keys_like
    )
    return joined.select(source_node.alias("node"), col("lowest").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_upper", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("is_upper").alias("upper"), count("*").alias("n")
    )
    return degrees.filter((col("upper") == 1) & (col("n") > 1)).isEmpty()
