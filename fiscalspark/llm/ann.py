"""Approximate nearest neighbours by one navigable small-world graph per shard.

Equal vectors are one node.  Nodes are dealt at random to shards of bounded
size.  A shard's graph has layers, each a random part of the one below; every
node is linked to near nodes that lie in different directions.  Links are flat
arrays of node numbers.  A search runs down the layers with a beam of the best
nodes so far, for a block of queries at once, and the results of all shards are
merged.  A shard is built from the distances between all its nodes, which its
size bounds.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fiscalspark.llm.checkpoints import saved

SHARD_NODES = 4096
BLOCK_QUERIES = 1024
LINKS = 16  # in upper layers; twice as many at the bottom
BEAM = 96


# One shard --------------------------------------------------------------------------------

def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * a @ b.T, 0)


def layer_links(vectors: np.ndarray, members: np.ndarray, width: int) -> np.ndarray:
    """For each member, up to ``width`` links to other members, -1 where there are fewer.

    Of the nearest members, first come those that are nearer to the node than
    to any link chosen before, so links lead in different directions.
    """
    links = np.full((len(members), width), -1, dtype=np.int32)
    reach = min(len(members) - 1, 2 * width)
    if reach < 1:
        return links
    own = vectors[members]
    for first in range(0, len(members), 512):
        block = np.arange(first, min(first + 512, len(members)))
        far = squared_distances(own[block], own)
        far[np.arange(len(block)), block] = np.inf
        near = np.argpartition(far, reach - 1, axis=1)[:, :reach]
        near = np.take_along_axis(near, np.argsort(np.take_along_axis(far, near, 1), axis=1), 1)
        to_node = np.take_along_axis(far, near, 1)
        chosen = np.zeros(near.shape, dtype=bool)
        candidates = own[near]
        for k in range(reach):
            between = ((candidates - candidates[:, k:k + 1]) ** 2).sum(2)
            chosen[:, k] = ~(chosen & (between < to_node[:, k:k + 1])).any(1)
        order = np.argsort(~chosen, axis=1, kind="stable")[:, :width]
        links[block, :order.shape[1]] = members[np.take_along_axis(near, order, 1)]
    return links


def build_graph(vectors: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """``(levels, links)``: each node's top layer, and its links from layer 0 upwards side by side."""
    n = len(vectors)
    levels = np.floor(-np.log(1 - np.random.default_rng(seed).random(n)) / np.log(LINKS)).astype(np.int32)
    links = np.full((n, LINKS * (2 + levels.max())), -1, dtype=np.int32)
    for level in range(levels.max() + 1):
        members = np.flatnonzero(levels >= level)
        width, at = (LINKS, LINKS * (level + 1)) if level else (2 * LINKS, 0)
        links[members, at:at + width] = layer_links(vectors, members, width)
    return levels, links


def beam_search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, nodes: np.ndarray, beam: int) -> np.ndarray:
    """For each query, up to ``beam`` near nodes reached from its starting ``nodes`` over ``links``; -1 fills up."""
    n_queries, rows = len(queries), np.arange(len(queries))
    seen = np.zeros((n_queries, len(vectors) + 1), dtype=bool)  # the last column takes the -1
    best = np.full((n_queries, beam), -1, dtype=np.int64)
    best[:, :nodes.shape[1]] = nodes[:, :beam]
    far = np.where(best < 0, np.inf, ((vectors[best] - queries[:, None]) ** 2).sum(2))
    seen[rows[:, None], best] = True
    done = best < 0
    while len(rows := np.flatnonzero(~done.all(1))):
        at = np.where(done[rows], np.inf, far[rows]).argmin(1)
        done[rows, at] = True
        new = links[best[rows, at]]
        fresh = (new >= 0) & ~seen[rows[:, None], new]
        seen[rows[:, None], new] = True
        distance = np.where(fresh, ((vectors[new] - queries[rows][:, None]) ** 2).sum(2), np.inf)
        every = np.concatenate([far[rows], distance], axis=1)
        keep = np.argsort(every, axis=1, kind="stable")[:, :beam]
        far[rows] = np.take_along_axis(every, keep, 1)
        best[rows] = np.take_along_axis(np.concatenate([best[rows], np.where(fresh, new, -1)], axis=1), keep, 1)
        done[rows] = np.take_along_axis(np.concatenate([done[rows], ~fresh], axis=1), keep, 1)
    return best


def search_graph(vectors: np.ndarray, levels: np.ndarray, links: np.ndarray, queries: np.ndarray, beam: int) -> np.ndarray:
    top = np.flatnonzero(levels == levels.max())
    nodes = top[squared_distances(queries, vectors[top]).argsort(1)[:, :8]]
    for level in range(levels.max(), 0, -1):
        nodes = beam_search(vectors, links[:, LINKS * (level + 1):LINKS * (level + 2)], queries, nodes, 8)
    return beam_search(vectors, links[:, :2 * LINKS], queries, nodes, beam)


# Spark side -------------------------------------------------------------------------------

def usable(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(vec_id, vector)`` without vectors that are null, empty, all zero, or hold null or non-finite parts."""
    def bad(x):
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    plain = rows.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    return plain.where(F.col("vec_id").isNotNull() & ~F.exists("vector", bad) & F.exists("vector", lambda x: x != 0)).distinct()


def nearest(candidates: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
            vector_col: str = "embedding", beam: int = BEAM) -> DataFrame:
    """The ``k`` nearest candidates found for each query, by Euclidean distance.

    Returns ``(query_id, rank from 1, vec_id, score)``; ties go to the smaller
    id, and a query is never its own neighbour.  Only vectors of equal length
    are compared.  Vectors that are null, zero or hold null or non-finite parts
    take no part.  Of equal vectors only the ``k + 1`` smallest ids can be among
    the nearest, so no more are kept with their node.
    """
    by_vector = Window.partitionBy("vector").orderBy("vec_id")
    nodes = saved(usable(candidates, id_col, vector_col).withColumn("place", F.row_number().over(by_vector)).where(F.col("place") <= k + 1)
                  .groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")))
    asked = saved(usable(queries, id_col, vector_col))
    shards = -(-nodes.count() // SHARD_NODES) or 1
    blocks = -(-asked.count() // BLOCK_QUERIES) or 1

    def build(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("first", ignore_index=True)
        levels, links = build_graph(np.stack(group.vector.to_list()), seed=int(group["shard"].iloc[0]))
        return group.assign(node=np.arange(len(group)), level=levels, links=list(links)).drop(columns="first")

    dealt = nodes.select(F.size("vector").alias("size"), F.pmod(F.xxhash64(F.get("ids", F.lit(0))), F.lit(shards)).alias("shard"),
                         "vector", "ids", F.get("ids", F.lit(0)).alias("first"))
    index = saved(dealt.groupBy("size", "shard").applyInPandas(
        build, "size int, shard long, vector array<double>, ids array<long>, node int, level int, links array<int>"))

    def search(graph: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "vec_id", "score"]
        if graph.empty or block.empty:
            return pd.DataFrame(columns=columns)
        graph = graph.sort_values("node", ignore_index=True)
        vectors, wanted = np.stack(graph.vector.to_list()), np.stack(block.vector.to_list())
        found = search_graph(vectors, graph.level.to_numpy(), np.stack(graph.links.to_list()), wanted, max(beam, k + 1))[:, :k + 1]
        q, place = np.nonzero(found >= 0)
        node = found[q, place]
        out = pd.DataFrame({"query_id": block.vec_id.to_numpy()[q], "vec_id": graph.ids.to_numpy()[node],
                            "score": np.sqrt(((vectors[node] - wanted[q]) ** 2).sum(1))}).explode("vec_id")
        out = out[out.vec_id != out.query_id].sort_values(["query_id", "score", "vec_id"])
        return out.groupby("query_id").head(k)[columns]

    def numbers(n: int) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))

    one_block = index.select("*", F.explode(numbers(blocks)).alias("block"))
    one_shard = asked.select(F.size("vector").alias("size"), "vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"),
                             F.explode(numbers(shards)).alias("shard"))
    keys = ["size", "shard", "block"]
    found = one_block.groupBy(*keys).cogroup(one_shard.groupBy(*keys)).applyInPandas(
        search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
