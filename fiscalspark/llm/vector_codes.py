"""Compression of vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are found by ball k-means.  An entry's ball holds the parts that
were nearest to it in the first pass; its radius is the distance to the
farthest of them.  Only entries whose centre is within twice the radius can
take parts away, so only these are its neighbours.  Parts within half the
distance to the nearest neighbour, the stable core, need no comparison.  The
others lie in rings between the half distances to one neighbour and the next,
and are compared with the neighbours up to their ring only.

All sums are of integers, so results don't depend on how rows are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalspark.session import written_once

#: Components are rounded down to multiples of one part in this many.
SCALE = 4096
#: Squared distances are exact below this length of a part whose components are all equally large.
LARGEST = 2.0**17


# One batch of vectors ---------------------------------------------------------------------------

def scaled_parts(vectors: pa.Array, parts: int) -> np.ndarray:
    """Integer components as ``[part, vector, place]``."""
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE).astype(np.int64)
    return flat.reshape(len(vectors), parts, -1).transpose(1, 0, 2)


def distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of each point to the entry in the same row, or to a single one."""
    apart = points - entries
    return np.einsum("ij,ij->i", apart, apart)


def nearest_of_all(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return np.stack([distances(points, e) for e in entries]).argmin(axis=0)


def nearest_entries(points: np.ndarray, ball: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(nearest entry, squared distance)`` of each point, ties to the lower number.

    ``ball`` names an entry for each point, from which the search starts.
    """
    best, least = ball.copy(), distances(points, entries[ball])
    for number, centre in enumerate(entries):
        inside = np.flatnonzero(ball == number)
        if not len(inside):
            continue
        own = least[inside]
        between = distances(entries, centre)
        # An entry at distance b can only be as near as the centre if b <= 2 * own distance.
        neighbours = [k for k in np.argsort(between, kind="stable") if k != number and between[k] <= 4 * own.max()]
        for k in neighbours:
            ring = inside[between[k] <= 4 * own]  # the stable core drops out at the first neighbour
            apart = distances(points[ring], entries[k])
            nearer = (apart < least[ring]) | (apart == least[ring]) & (k < best[ring])
            best[ring[nearer]], least[ring[nearer]] = k, apart[nearer]
    return best, least


# Spark side -----------------------------------------------------------------------------------------

def usable(vectors: DataFrame, vector_col: str, parts: int) -> DataFrame:
    vector = F.col(vector_col)

    def bad(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) * F.sqrt(F.size(vector) / parts) >= LARGEST)

    return vectors.where(vector.isNotNull() & (F.size(vector) > 0) & (F.size(vector) % parts == 0) & ~F.exists(vector, bad))


def first_balls(vectors: pa.Array, codebooks: np.ndarray) -> pa.Array:
    parts = scaled_parts(vectors, len(codebooks))
    return pa.array([row.tobytes() for row in np.stack([nearest_of_all(*x) for x in zip(parts, codebooks)], axis=1).astype(np.uint8)], pa.binary())


def assigned(vectors: pa.Array, balls: pa.Array, codebooks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each part ``(its points, their nearest entries, their squared distances)``."""
    ball = np.frombuffer(b"".join(balls.to_pylist()), np.uint8).reshape(len(balls), -1).astype(np.int64)
    for points, own, entries in zip(scaled_parts(vectors, len(codebooks)), ball.T, codebooks):
        yield points, *nearest_entries(points, own, entries)


def moved_codebooks(table: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry at the mean, rounded down, of the parts nearest to it; unused ones stay."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            for part, (points, nearest, _) in enumerate(assigned(batch["vector"], batch["ball"], codebooks)):
                np.add.at(totals[part], nearest, points)
                counts[part] += np.bincount(nearest, minlength=len(counts[part]))
        part, entry, place = np.indices(codebooks.shape).reshape(3, -1)
        yield pa.RecordBatch.from_pydict({"part": part, "entry": entry, "place": place, "total": totals.ravel(), "n": counts[part, entry]})

    new = codebooks.copy()
    rows = table.select("vector", "ball").mapInArrow(sums, "part long, entry long, place long, total long, n long")
    for r in rows.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0").collect():
        new[r["part"], r["entry"], r["place"]] = r["total"] // r["n"]
    return new


def digest_of(codebooks: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def vector_codes(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """``(codes, codebooks)``: a code for every vector, and the entries that the codes stand for.

    Components are multiplied by 4096 and rounded down.  Each vector is cut
    into ``parts`` equal parts.  The codebook of a part starts as that part of
    the vectors of the smallest ids and is moved ``rounds`` times to the means of
    the parts nearest to its entries (at most 256).

    ``codes(vec_id, label, code binary, error)`` holds one byte for each part, and
    the squared distance to what the code stands for.  ``codebooks`` is ``[part,
    entry, place]`` of integers.  Left out are vectors that are null, empty, not
    divisible into the parts or of another length than that of the smallest id,
    or that hold components which are null, non-finite or too large to square
    exactly (46,000 or more with 8 components to a part).
    Repeated rows count each time; those without an id come after all others.
    """
    good = usable(vectors, vector_col, parts).select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    firsts = [r["vector"] for r in good.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()]
    if not firsts:
        return good.select("vec_id", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), np.empty((parts, 0, 0), np.int64)
    width = len(firsts[0])
    start = scaled_parts(pa.array([v for v in firsts if len(v) == width], pa.list_(pa.float64())), parts)

    balls = F.arrow_udf(lambda v: first_balls(v, start), "binary")
    table = written_once(good.where(F.size("vector") == width).select("*", balls("vector").alias("ball")))
    codebooks = start
    for _ in range(rounds):
        codebooks = moved_codebooks(table, codebooks)

    @F.arrow_udf("struct<code:binary,error:long>")
    def coded(vector: pa.Array, ball: pa.Array) -> pa.Array:
        _, nearest, apart = zip(*assigned(vector, ball, codebooks))
        codes = [row.tobytes() for row in np.stack(nearest, axis=1).astype(np.uint8)]
        return pa.StructArray.from_arrays([pa.array(codes, pa.binary()), pa.array(sum(apart), pa.int64())], ["code", "error"])

    return table.select("vec_id", "label", coded("vector", "ball").alias("coded")).select("vec_id", "label", "coded.*"), codebooks
