"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the path length, and the edge count never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.workspace import checkpoint


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the ``root`` of its component.

    The root is the component's smallest node and has no output row of its own.
    """
    cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*cols).alias("node"), F.least(*cols).alias("lower")
    )
    edges = edges.filter(F.col("node") != F.col("lower"))
    while True:
        edges = checkpoint(_large_star(edges))
        if _is_star_forest(edges):
            return edges.withColumnRenamed("lower", "root")
        edges = _small_star(edges)


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    # Spark's skew join handling only splits a high-degree node if this side has its own shuffle.
    return edges.groupBy("node").agg(F.min("lower").alias("least")).hint("rebalance")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "lower")
    joined = edges.join(min_neighbours, "lower", "left")
    return joined.select("node", F.coalesce("least", "lower").alias("lower")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    node = F.when(F.col("lower") == F.col("least"), F.col("node")).otherwise(
        F.col("lower")
    )
    joined = edges.join(_get_min_neighbours(edges), "node")
    return joined.select(node.alias("node"), F.col("least").alias("lower"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = edges.select(
        F.posexplode(F.array("lower", "node")).alias("is_upper", "end")
    )
    degrees = nodes.groupBy("end").agg(
        F.max("is_upper").alias("is_upper"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("is_upper") == 1) & (F.col("n") > 1)).isEmpty()
