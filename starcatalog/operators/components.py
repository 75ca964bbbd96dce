"""Connected components of a graph given by its edges, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcatalog.workspace import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns a, b); root is the component's least node.

    Each step links the neighbours of a node to the least of them, first those above the node and
    then those below, until every component is a star. The number of steps grows with the
    logarithm of the size of a component, the edges never grow in number, and no step gathers the
    neighbours of a node in one place. Edges to itself or repeated are allowed; null ends are not.
    """
    shared_dir(edges.sparkSession)
    low, high = F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")
    stars = edges.select(low, high).where("low < high").distinct().checkpoint()
    state = _state(stars)
    while True:
        stars = _small_star(_large_star(stars)).checkpoint()
        previous, state = state, _state(stars)
        if state == previous:
            break
    return stars.select(F.col("high").alias("node"), F.col("low").alias("root")).union(stars.select("low", "low").distinct())


def _state(stars: DataFrame) -> tuple:
    """A count and a checksum that stay the same once nothing moves."""
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first())


def _large_star(stars: DataFrame) -> DataFrame:
    """Link the neighbours above each node to the least node around it."""
    both = stars.select(F.col("low").alias("node"), F.col("high").alias("other")).union(stars.select("high", "low"))
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    above = stars.select(F.col("low").alias("node"), F.col("high").alias("other"))
    return above.join(least, "node").select(F.col("least").alias("low"), F.col("other").alias("high")).distinct()


def _small_star(stars: DataFrame) -> DataFrame:
    """Link each node and the neighbours below it to the least of them."""
    least = stars.groupBy("high").agg(F.min("low").alias("least"))
    moved = stars.join(least, "high").where("low > least").select(F.col("least").alias("low"), F.col("low").alias("high"))
    return moved.union(least.select(F.col("least").alias("low"), "high")).distinct()
