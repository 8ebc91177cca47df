"""Connected groups of a link table, by alternating star contractions of the links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from mobility_lake.llm.tables import stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Point each node's larger (or smaller) neighbours at the smallest node around it."""
    around = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not large:
        around = around.where("b < a")
    least = around.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    joined = around.join(least, "a")
    moved = joined.where("b > a" if large else "b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not large:
        moved = moved.union(least.select("a", F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def connected_groups(links: DataFrame) -> DataFrame:
    """(node, label) of every node in ``links`` (a, b); the label is the group's smallest node.

    The links are rewritten until they form stars round the smallest nodes, which takes a number
    of rounds that grows with the logarithm of the largest group. No neighbour list is ever
    gathered: every round is a minimum per node and a join. Null ends are ignored.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        links = stored(_star(_star(links, large=True), large=False), "links")
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state or not now[0]:
            break
        state = now
    members = links.select(F.col("a").alias("node"), F.col("b").alias("label"))
    return members.union(links.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct())
