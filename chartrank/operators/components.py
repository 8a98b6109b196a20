"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pointed(edges: DataFrame) -> DataFrame:
    """Edges from the larger to the smaller node, each once."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()


def _star(edges: DataFrame, towards_smaller_only: bool) -> DataFrame:
    """Links the neighbours of each node to the smallest of them."""
    near = edges if towards_smaller_only else edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = near.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    linked = near.join(least, "a")
    if towards_smaller_only:
        return _pointed(linked.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b"))))
    return _pointed(linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node with a link: the root is the smallest node that it reaches, roots included.

    ``edges`` has the columns a and b. Alternating star operations pull every
    node towards its root; each round is written to the checkpoint folder, so a
    lost executor costs at most one round. No edges give no rows.
    """
    edges, before = _pointed(edges).checkpoint(), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        edges, before = _star(_star(edges, False), True).checkpoint(), state
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.union(edges.select("b", "b").distinct())
