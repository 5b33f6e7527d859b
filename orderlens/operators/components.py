"""Connected components of a large set of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import materialize


def _to_least(links: DataFrame, smaller_side: bool) -> DataFrame:
    """Link the neighbours of each node to the least of them (the node itself counts as one).

    With ``smaller_side`` only a node's smaller neighbours and the node move, else only its
    greater ones. Neither step changes which nodes are connected."""
    if smaller_side:
        sides = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    else:
        sides = links.select(F.col("a").alias("u"), F.col("b").alias("v")).union(links.select("b", "a"))
    least = sides.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    moved = sides.join(least, "u")
    if smaller_side:
        moved = moved.select(F.col("v").alias("a"), F.col("m").alias("b")).union(least.select("u", "m"))
    else:
        moved = moved.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); the component is its least node.

    Each round is written to the shared folder, so lost executors cost no earlier round. The
    number of rounds grows with the logarithm of the longest chain. Null ends are ignored."""
    now, before = materialize(links.select("a", "b").where("a <> b").distinct(), "links"), None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct()
            )
        before = state
        now = materialize(_to_least(_to_least(now, False), True), "links")
