"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import stage


def _stars(edges: DataFrame) -> DataFrame:
    """Link both ends of every edge (a > b) to the least neighbour of a."""
    least = stage(edges.groupBy("a").agg(F.min("b").alias("least")), "least-neighbours")
    linked = edges.join(least.hint("merge"), "a").filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return linked.unionByName(least.select("a", F.col("least").alias("b")))


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b), root being the least node of its component.

    Large and small star steps alternate until every node hangs on its root, which takes a number
    of steps that grows with the logarithm of the graph. Each step is staged, so the
    lineage stays short. Loops and repeated edges do no harm; a table without edges gives no rows.
    All joins merge sorted shares: a broadcast would gather a table of nodes in the driver.
    """
    edges = stage(edges.filter("a <> b")
                  .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = stage(both.groupBy("a").agg(F.min("b").alias("nearest")), "nearest")
        # Large star: neighbours above a node go to the least of the node and its neighbours.
        large = (both.join(nearest.hint("merge"), "a").filter("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "nearest").alias("b")).distinct())
        edges = stage(_stars(stage(large, "large-star")).distinct(), "small-star")
        roots = edges.select("b").distinct()
        if edges.join(roots.withColumnRenamed("b", "a").hint("merge"), "a", "left_semi").isEmpty() and \
                edges.groupBy("a").count().filter("count > 1").isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                roots.select(F.col("b").alias("node"), F.col("b").alias("root")))
