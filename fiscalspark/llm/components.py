"""Connected components of a link table, by alternating star contractions.

Each round rewires every node to the smallest neighbour it knows, first
outwards (large star), then inwards (small star).  The number of links never
grows, and long chains halve with each round.  A node with very many links is
only ever seen as a partial minimum, never as a collected list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalspark.llm.checkpoints import saved


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    pairs = _both_ways(links)
    least = pairs.groupBy("a").agg(F.min("b").alias("m")).select(
        F.col("a").alias("centre"), F.least("a", "m").alias("root"))
    return (pairs.where("b > a").join(least, F.col("a") == F.col("centre"))
            .select(F.col("b").alias("a"), F.col("root").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("root")).select(F.col("a").alias("centre"), "root")
    moved = (down.join(least, F.col("a") == F.col("centre")).where("b <> root")
             .select(F.col("b").alias("a"), F.col("root").alias("b")))
    return moved.union(least.select(F.col("centre").alias("a"), F.col("root").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``links(a, b)`` of long ids -> ``(node, component)``, component being its smallest node.

    Only nodes that have a link to another node appear.  Links may be repeated
    and may point either way; links with a null end and self links are ignored.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        new_state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if new_state == state or new_state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
        state = new_state
        links = saved(_small_star(_large_star(links)))
