"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least, when

from footfall.llm.frames import stored
from footfall.operators.joins import salted_join


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row of their own.

    ``pairs`` is an edge list with two non-null node columns. Large-star and small-star steps (Kiveris
    et al., 2014) turn every component into a star in a logarithmic number of iterations, without
    increasing the edge count. A node's neighbours are never collected in one task: their minimum uses
    partial aggregation, and the joins back to the edges are salted for high-degree nodes.
    """
    high = greatest(*pairs.columns).alias("high")
    low = least(*pairs.columns).alias("low")
    edges = stored(pairs.select(high, low).filter(col("high") != col("low")).distinct())
    while True:
        min_neighbours = stored(_min_neighbours(edges))
        if min_neighbours.filter(~col("settled")).isEmpty():
            return edges.toDF("node", "root")
        edges = stored(_small_star(stored(_large_star(edges, min_neighbours))))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's minimum neighbour (including itself), degree, and whether it is a star centre or leaf."""
    min_neighbour, degree = F.min("low"), count("*")
    is_converged = (min_neighbour == col("node")) | (degree == 1)
    return (
        edges.select(explode(array("high", "low")).alias("node"), "low")
        .groupBy("node")
        .agg(
            min_neighbour.alias("lowest"),
            degree.alias("links"),
            is_converged.alias("settled"),
        )
    )


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = salted_join(
        edges, min_neighbours.withColumnRenamed("node", "low"), ["low"], "links"
    )
    return joined.select("high", col("lowest").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = stored(
        edges.groupBy("high").agg(
            F.min("low").alias("lowest"), count("*").alias("links")
        )
    )
    joined = salted_join(edges, min_neighbours, ["high"], "links")
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()
