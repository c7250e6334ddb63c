"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Links neighbours of each node to the least of them: the larger ones (``large``) or the smaller ones and itself."""
    if large:
        near = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    linked = near.join(least, "a")
    moved = linked.where("b > a" if large else "b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not large:
        moved = moved.unionAll(least.select("a", F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The least node that each linked node reaches: columns node and root.

    ``edges`` has two columns of one type. Large-star and small-star steps
    take turns until nothing changes; the number of turns grows with the
    logarithm of the graph's size, and no step gathers a node's neighbours.
    """
    edges = stored(edges.toDF("a", "b").where("a <> b").distinct())
    state = None
    while True:
        edges = stored(_star(_star(edges, True), False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.toDF("node", "root")
        state = now
