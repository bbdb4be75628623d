"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected components in MapReduce and beyond", 2014. A node's neighbours
are only ever aggregated to their minimum, so even a hub with a third of all edges is not a bottleneck.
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

from pointframe.llm.frames import checkpoint_and_clean_shuffle
from pointframe.plans.joins import lookup_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the smallest id in its component.

    Roots have no row of their own. Duplicate edges, self-loops and edges with a null endpoint are ignored.
    """
    valid_edges = edges.toDF("a", "b").filter("a != b")
    stars = checkpoint_and_clean_shuffle(
        valid_edges.select(
            greatest("a", "b").alias("node"), least("a", "b").alias("root")
        ).distinct(),
        "links",
    )
    while not _is_star_forest(stars):
        stars = checkpoint_and_clean_shuffle(
            _small_star(checkpoint_and_clean_shuffle(_large_star(stars), "links")),
            "links",
        )
    return stars


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if it is smaller."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    return lookup_join(edges, min_neighbours, "root").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(
        edges, edges.groupBy("node").agg(F.min("root").alias("lowest")), "node", "inner"
    )
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return joined.select(
        source_node.alias("node"), col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_upper", "id"))
    return (
        endpoints.groupBy("id")
        .agg((F.max("is_upper") * count("*")).alias("n"))
        .filter("n > 1")
        .isEmpty()
    )
