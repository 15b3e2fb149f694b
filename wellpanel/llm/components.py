"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellpanel.llm.columns import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); component is its smallest node.

    In turns, every node's larger neighbours and then its smaller ones are linked to the smallest
    of its neighbours instead. The number of links never grows, and after a few turns, about the
    logarithm of the longest path, each node is linked to the smallest node of its component alone.
    """
    links = checkpointed(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).where("node != component").distinct())
    state = None
    while state != (state := links.agg(F.count(F.lit(1)), F.sum(F.hash("node", "component").cast("long"))).first()):
        both = links.unionByName(links.select(F.col("component").alias("node"), F.col("node").alias("component")))
        links = checkpointed(_to_smallest(_to_smallest(both, larger=True), larger=False))
    return links


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """The larger (or smaller) neighbours of each node, linked to the smallest one around it."""
    least = links.groupBy("node").agg(F.least(F.min("component"), F.col("node")).alias("least"))
    near = links.join(least, "node")
    if larger:
        moved = near.where("component > node").select(F.col("component").alias("node"), F.col("least").alias("component"))
    else:
        moved = near.select(F.explode(F.array("component", "node")).alias("node"), F.col("least").alias("component"))
    return moved.where("node != component").distinct()
