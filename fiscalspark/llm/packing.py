"""Packing tokenized documents into fixed-length sequences by a grouping genetic algorithm.

Documents are dealt at random to regions of bounded size.  Each region is
worked on by several islands that start from different solutions.  An island
breeds solutions as groups: a child takes whole well-filled sequences from one
parent, keeps the other parent's sequences that don't clash with them, and
best-fits the documents that lost their place.  Between epochs each island's
best solution migrates to the next island of its region.  An island stops early
once no better solution is possible.
"""

from __future__ import annotations

import os
import random
import zlib
from collections.abc import Iterator
from functools import cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fiscalspark.llm.checkpoints import saved
from fiscalspark.llm.word_cache import WordCache, id_cache, packed_ids

REGION_PIECES = 4096
ISLANDS = 2
EPOCHS = 2
GENERATIONS = 8
POPULATION = 4
END_OF_DOCUMENT = (0).to_bytes(4, "little")

Solution = list[list[int]]  # sequences of item numbers
PIECE = "array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>"


# Genetic algorithm on one island ----------------------------------------------------------

def best_fit(sequences: Solution, items: list[int], sizes: list[int], capacity: int) -> Solution:
    """Put each item where it leaves the least room, in a new sequence if it fits nowhere.

    Bit ``r`` of ``rooms`` says that some sequence has room ``r``, so the
    tightest fit is the lowest set bit from the item's size on.
    """
    by_room: dict[int, list[list[int]]] = {}
    rooms = 0
    for sequence in sequences:
        room = capacity - sum(sizes[i] for i in sequence)
        by_room.setdefault(room, []).append(sequence)
        rooms |= 1 << room
    for i in items:
        size = sizes[i]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            sequence = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, sequence = capacity, []
            sequences.append(sequence)
        sequence.append(i)
        by_room.setdefault(room - size, []).append(sequence)
        rooms |= 1 << (room - size)
    return sequences


def crossover(giver: Solution, taker: Solution, sizes: list[int], capacity: int, chance: random.Random) -> Solution:
    """A child with whole well-filled sequences of ``giver`` and, where they don't clash, those of ``taker``."""
    fullest = sorted(giver, key=lambda s: -sum(sizes[i] for i in s))[:max(1, len(giver) // 2)]
    injected = chance.sample(fullest, max(1, len(fullest) // 2))
    placed = {i for s in injected for i in s}
    child, displaced = [list(s) for s in injected], []
    for s in taker:
        if placed.isdisjoint(s):
            child.append(list(s))
        else:
            displaced += [i for i in s if i not in placed]
    return best_fit(child, sorted(displaced, key=lambda i: -sizes[i]), sizes, capacity)


def fitness(solution: Solution, sizes: list[int]) -> tuple[int, int]:
    """Fewer sequences first, then fuller ones; smaller is better."""
    return len(solution), -sum(sum(sizes[i] for i in s) ** 2 for s in solution)


def evolve(population: list[Solution], sizes: list[int], capacity: int, seed: int) -> Solution:
    """The best solution after a fixed number of generations, or as soon as none can be better."""
    chance = random.Random(seed)
    fewest = -(-sum(sizes) // capacity)
    while len(population) < POPULATION and min(map(len, population), default=fewest + 1) > fewest:
        spread = 0.3 * len(population)  # the first is best fit by falling size, the next ones deviate from that order
        order = sorted(range(len(sizes)), key=lambda i: -sizes[i] * (1 + spread * chance.random()))
        population.append(best_fit([], order, sizes, capacity))
    population.sort(key=lambda s: fitness(s, sizes))
    for _ in range(GENERATIONS):
        if len(population[0]) <= fewest:
            break
        giver, taker = chance.sample(population, 2)
        population[-1] = crossover(giver, taker, sizes, capacity, chance)
        population.sort(key=lambda s: fitness(s, sizes))
    return population[0]


def as_numbers(solution: Solution, n: int) -> list[int]:
    """For each item, the number of its sequence."""
    numbers = [0] * n
    for k, sequence in enumerate(solution):
        for i in sequence:
            numbers[i] = k
    return numbers


def as_solution(numbers: list[int]) -> Solution:
    sequences: dict[int, list[int]] = {}
    for i, k in enumerate(numbers):
        sequences.setdefault(k, []).append(i)
    return list(sequences.values())


# Spark side -------------------------------------------------------------------------------

def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces(key long, length long)``, lengths up to ``capacity`` -> ``(key, sequence_id, offset)``.

    Pieces of full length are sequences of their own.  Keys must be unique.
    """
    small = pieces.where(F.col("length") < capacity)
    regions = -(-small.count() // REGION_PIECES) or 1
    dealt = small.select("key", F.col("length").cast("int"), F.pmod(F.xxhash64("key"), F.lit(regions)).alias("region"),
                         F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"))
    state = "region long, island int, keys array<bigint>, sizes array<int>, numbers array<int>, n_sequences int"

    def settle(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("key")  # all islands of a region number their items alike
        sizes, region, island = group.length.tolist(), int(group.region.iloc[0]), int(group.island.iloc[0])
        best = evolve([], sizes, capacity, seed=region * ISLANDS + island)
        return pd.DataFrame([[region, island, group.key.tolist(), sizes, as_numbers(best, len(sizes)), len(best)]],
                            columns=["region", "island", "keys", "sizes", "numbers", "n_sequences"])

    def breed(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in groups:
            for at in rows.index:
                sizes = [int(x) for x in rows.at[at, "sizes"]]
                best = evolve([as_solution(rows.at[at, "numbers"].tolist()), as_solution(rows.at[at, "elite"].tolist())],
                              sizes, capacity, seed=int(rows.at[at, "region"]) * ISLANDS + int(rows.at[at, "island"]) + 1)
                rows.at[at, "numbers"] = as_numbers(best, len(sizes))
                rows.at[at, "n_sequences"] = len(best)
            yield rows.drop(columns="elite")

    islands = saved(dealt.groupBy("region", "island").applyInPandas(settle, state))
    for _ in range(EPOCHS - 1):
        elites = islands.select(F.col("region").alias("from_region"), F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("to_island"),
                                F.col("numbers").alias("elite"))
        migrated = islands.join(elites, (F.col("region") == F.col("from_region")) & (F.col("island") == F.col("to_island")))
        islands = saved(migrated.select(*islands.columns, "elite").mapInPandas(breed, state))
    best = islands.groupBy("region").agg(F.min_by(F.struct("keys", "sizes", "numbers"), F.struct("n_sequences", "island")).alias("b"))

    def lay_out(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in groups:
            for row in rows.itertuples():
                table = pd.DataFrame({"key": row.keys_, "length": row.sizes, "number": row.numbers})
                table["offset"] = table.groupby("number").length.cumsum() - table.length
                table["sequence_id"] = row.region * REGION_PIECES * 16 + table.number
                yield table[["key", "sequence_id", "offset"]]

    placed = best.select("region", F.col("b.keys").alias("keys_"), "b.sizes", "b.numbers").mapInPandas(
        lay_out, "key long, sequence_id long, offset long")
    whole = pieces.where(F.col("length") == capacity).select("key", (-1 - F.col("key")).alias("sequence_id"),
                                                             F.lit(0).cast("long").alias("offset"))
    return placed.union(whole)


@cache
def _encoder(tokenizer_file: str) -> WordCache[bytes]:
    """One encoder for each worker process and tokenizer."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
    return id_cache(Tokenizer.from_file(tokenizer_file))


def cut(ids: bytes, capacity: int) -> list[dict[str, int]]:
    """Pieces of packed ids: all but the first are ``capacity`` tokens long."""
    n = len(ids) // 4
    edges = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
    return [{"piece": k, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[4 * a:4 * b])}
            for k, (a, b) in enumerate(zip(edges, edges[1:]))]


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode documents and place them in sequences of at most ``capacity`` tokens.

    Each document is its token ids and an end mark, id 0.  Only documents
    longer than a sequence are cut.  Returns one row per piece: ``doc_id,
    piece, start, length, ids_crc32, sequence_id, offset``; pieces of one
    sequence follow each other without gaps.  Null and empty texts are just an
    end mark; repeated rows are packed as often as they occur.
    """
    @F.arrow_udf(PIECE)
    def pieces_of(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]))
        return pa.array([cut(ids + END_OF_DOCUMENT, capacity)
                         for ids in packed_ids(_encoder(tokenizer_file), texts.to_pylist())], kind)

    pieces = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.inline(pieces_of(F.col(text_col))))
    pieces = saved(pieces.withColumn("key", F.monotonically_increasing_id()))  # saved, so keys don't change
    return pieces.join(pack(pieces.select("key", "length"), capacity), "key").select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
