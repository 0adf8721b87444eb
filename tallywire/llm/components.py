"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, stack, when

from tallywire.llm.corpus import staged


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component, given ``high`` to ``low`` edges.

    Root nodes are omitted. The edge count never grows, and a node's neighbours are only ever aggregated to
    their minimum, so a component of any size is distributed across all tasks.
    """
    edges = staged(edges.distinct())
    while not _is_star_forest(edges):
        edges = staged(_small_star(_large_star(edges)))
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _get_min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_alias)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the lower endpoint of each edge with its minimum neighbour, if it has a smaller one."""
    joined = edges.join(_get_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = edges.join(_get_min_neighbours(edges, "high"), "high")
    return joined.select(high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        stack(lit(2), "high", lit(True), "low", lit(False)).alias("node", "is_high")
    )
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.max("is_high").alias("is_high")
    )
    return degrees.where(col("is_high") & (col("degree") > 1)).count() == 0
