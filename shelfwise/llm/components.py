"""Connected components of a graph too large for one machine.

Two steps alternate until nothing moves. The first ties every larger neighbour
of a node to the smallest node around it, the second does so for the smaller
neighbours. Each component ends as a star around its smallest node, after a
number of rounds that grows with the logarithm of its diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import durable, join_facts


def _towards_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select("low", "node")).toDF("node", "other")
    nearest = both.groupBy("node").agg(F.min("other").alias("low"))
    nearest = nearest.select("node", F.least("node", "low").alias("low"))
    return join_facts(both.where("other > node"), nearest, "node").select("other", "low").toDF("node", "low")


def _towards_smaller(links: DataFrame) -> DataFrame:
    nearest = links.groupBy("node").agg(F.min("low").alias("least"))
    moved = join_facts(links, nearest, "node").where("low > least").select("low", "least")
    return moved.union(nearest.select("node", "least")).toDF("node", "low")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b) that isn't itself the smallest of its component.

    Repeated links and links of a node with itself are harmless; nodes must not be NULL.
    """
    ends = links.toDF("a", "b").where("a <> b")
    stars = durable(ends.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct())
    if stars.isEmpty():
        return stars.toDF("node", "root")
    state = None
    while True:
        stars = durable(_towards_smaller(_towards_larger(stars)).distinct())
        before, state = state, stars.agg(F.count("*"), F.sum(F.hash("node", "low"))).first()
        if state == before:
            return stars.toDF("node", "root")
