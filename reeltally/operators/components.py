"""Connected components of a graph with integer node ids.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Large-star and
small-star steps alternate until every component is a star rooted at its minimum node. This takes
O(log^2 n) iterations regardless of graph diameter, and no iteration increases the edge count or
collects a node's adjacency list.
"""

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

from reeltally.operators.joins import join_lookup
from reeltally.sources.scratch import Workspace


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its component.

    `input_edges` has two columns, the endpoints of each undirected edge.
    """
    endpoints = [
        greatest(*input_edges.columns).alias("high"),
        least(*input_edges.columns).alias("low"),
    ]
    with Workspace() as workspace:
        edges = workspace.store(
            input_edges.select(*endpoints).where(col("high") != col("low")).distinct()
        )
        while not _is_star_forest(edges):
            edges = workspace.supersede(edges, _large_star(edges))
            edges = workspace.supersede(edges, _small_star(edges))
        return workspace.keep(edges).toDF("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    joined = join_lookup(edges, min_neighbours, ["low"], "left")
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = join_lookup(edges, _get_min_neighbours(edges), ["high"])
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees.where((col("is_high") == 1) & (col("n") > 1)).isEmpty()
