"""Removal of lines that many documents have, such as licence notes and menus.

Most lines of a corpus occur once, and these shouldn't be moved.  Each task
enters the digests of its lines in two Bloom filters: one for lines seen once,
and one for lines that were in the first filter already.  The filters of all
tasks are merged bit by bit.  Only lines in the second filter may repeat, and
only their digests are shuffled and counted exactly.  A filter never misses a
line, so its size has no effect on the result: one that is too small for the
corpus just lets more lines through to the exact count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalspark.session import written_once

#: Bits of a filter for each line of the corpus, and bounds for the whole filter.
BITS_PER_LINE = 16
LEAST_BITS, MOST_BITS = 1 << 16, 1 << 27
SEGMENT_BYTES = 1 << 14
#: Up to so many common lines are sent to every task; more are joined to their documents.
BROADCAST_LINES = 200_000


# Lines and filters ----------------------------------------------------------------------------

def line_keys(text: bytes | None) -> list[bytes]:
    """Each line in lower case (A to Z only), without white space (ASCII only) around it."""
    return [line.strip() for line in (text or b"").lower().split(b"\n")]


def distinct_digests(text: bytes | None) -> list[bytes]:
    """Digests of the different lines of one document, but for blank ones."""
    return [xxhash.xxh3_128_digest(key) for key in dict.fromkeys(line_keys(text)) if key]


def places_of(digests: list[bytes], bits: int) -> np.ndarray:
    """The two bits that stand for each digest; ``bits`` is a power of two."""
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2) & np.uint64(bits - 1)


class SeenFilters:
    """Bloom filters of the digests seen at least once, and at least twice."""

    def __init__(self, bits: int):
        self.bits = bits
        self.once, self.twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)

    def add(self, digests: list[bytes]) -> None:
        """Enter digests, of which each document gives every one just once."""
        places, counts = np.unique(places_of(digests, self.bits), axis=0, return_counts=True)
        again = (counts > 1) | contains(self.once, places)
        for seen, new in (self.twice, places[again]), (self.once, places):
            np.bitwise_or.at(seen, new.ravel() >> np.uint64(3), np.uint8(1) << (new.ravel() & np.uint64(7)).astype(np.uint8))


def contains(seen: np.ndarray, places: np.ndarray) -> np.ndarray:
    return ((seen[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1).all(axis=1)


def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One segment of the filters of all tasks."""
    once = twice = np.uint8(0)
    for batch in batches:
        for more_once, more_twice in zip(batch["once"], batch["twice"]):
            more_once, more_twice = (np.frombuffer(x.as_buffer(), np.uint8) for x in (more_once, more_twice))
            once, twice = once | more_once, twice | more_twice | once & more_once
    yield pa.RecordBatch.from_pydict({"segment": batch["segment"][:1], "twice": [twice.tobytes()]})


def repeat_filter(texts: DataFrame, bits: int) -> np.ndarray:
    """The filter of digests that more than one document has; ``texts`` has one binary column."""
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = SeenFilters(bits)
        for batch in batches:
            if digests := [d for text in batch.column(0) for d in distinct_digests(text.as_py())]:
                seen.add(digests)
        for at in range(0, bits // 8, SEGMENT_BYTES):
            once, twice = seen.once[at:at + SEGMENT_BYTES], seen.twice[at:at + SEGMENT_BYTES]
            if once.any():
                yield pa.RecordBatch.from_pydict({"segment": [at], "once": [once.tobytes()], "twice": [twice.tobytes()]})

    segments = texts.mapInArrow(fill, "segment long, once binary, twice binary").groupBy("segment").applyInArrow(merged, "segment long, twice binary")
    twice = np.zeros(bits // 8, np.uint8)
    for r in segments.toLocalIterator():
        twice[r["segment"]:r["segment"] + len(r["twice"])] = np.frombuffer(r["twice"], np.uint8)
    return twice


# Spark side --------------------------------------------------------------------------------------

def common_lines(docs: DataFrame, id_col: str, text_col: str, min_docs: int) -> tuple[DataFrame, DataFrame]:
    """``(suspects, common)``: digests of lines that may repeat with their document, and of those that ``min_docs`` documents have."""
    texts = docs.select(F.col(id_col).alias("line_id"), F.col(text_col).cast("binary").alias("line_text"))
    breaks = F.octet_length(text_col) - F.octet_length(F.replace(F.col(text_col), F.lit("\n"), F.lit("")))
    lines = docs.agg(F.sum(breaks + 1)).first()[0] or 1
    bits = min(MOST_BITS, max(LEAST_BITS, 1 << (BITS_PER_LINE * lines - 1).bit_length()))
    shared = docs.sparkSession.sparkContext.broadcast(repeat_filter(texts.select("line_text"), bits))

    @F.arrow_udf("array<binary>")
    def repeating(column: pa.Array) -> pa.Array:
        found = []
        for text in column:
            digests = distinct_digests(text.as_py())
            found.append([digests[i] for i in np.flatnonzero(contains(shared.value, places_of(digests, bits)))])
        return pa.array(found, pa.list_(pa.binary()))

    suspects = texts.select("line_id", F.explode(repeating("line_text")).alias("digest"))
    common = written_once(suspects.groupBy("digest").agg(F.count("*").alias("n_docs"), F.min("line_id").alias("first_id")).where(F.col("n_docs") >= min_docs))
    return suspects, common


def without_lines(text: bytes, common: dict[bytes, object], doc_id: object, keep_first: bool) -> tuple[bytes, int]:
    """``text`` less its common lines, and their number."""
    kept, spared = [], set()
    lines = text.split(b"\n")
    for line, key in zip(lines, line_keys(text)):
        digest = xxhash.xxh3_128_digest(key)
        if key and digest in common:
            if not keep_first or common[digest] != doc_id or digest in spared:
                continue
            spared.add(digest)
        kept.append(line)
    return b"\n".join(kept), len(lines) - len(kept)


def cleaned(common_of: Callable[[object], dict[bytes, object]], keep_first: bool) -> Callable[..., pa.Array]:
    """A function for Arrow columns of ids, texts and what ``common_of`` takes."""
    def clean(ids: pa.Array, texts: pa.Array, listed: pa.Array) -> pa.Array:
        rows = [(None, 0) if text.as_py() is None else without_lines(text.as_py(), common_of(lines), doc_id.as_py(), keep_first)
                for doc_id, text, lines in zip(ids, texts, listed)]
        kept, dropped = zip(*rows) if rows else ((), ())
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()).cast(pa.string()), pa.array(dropped, pa.int64())], ["text", "dropped"])

    return clean


def remove_common_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 10,
                        keep_first: bool = False, dropped_col: str | None = None) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents have; all rows and columns stay.

    Lines end at ``\\n`` and are compared without case (A to Z) and without ASCII
    white space around them; blank lines stay.  Every row counts as a document,
    also if it repeats another one or has no id.  With ``keep_first``, the
    document of smallest id keeps the first of its lines of each kind.
    ``dropped_col`` names a column to add, with the number of lines left out.
    A null text stays null, and a text of common lines only becomes empty.
    """
    suspects, common = common_lines(docs, id_col, text_col, min_docs)
    out = "struct<text:string,dropped:long>"
    text = F.col(text_col).cast("binary")
    if common.count() <= BROADCAST_LINES:
        known = docs.sparkSession.sparkContext.broadcast({bytes(r["digest"]): r["first_id"] for r in common.collect()})
        clean = F.arrow_udf(cleaned(lambda _: known.value, keep_first), out)(F.col(id_col), text, F.lit(None).cast("int"))
        joined = docs
    else:
        own = suspects.join(common, "digest").groupBy(F.col("line_id").alias("common_id")).agg(
            F.collect_set(F.struct("digest", "first_id")).alias("common_lines"))
        joined = docs.join(own, docs[id_col].eqNullSafe(own["common_id"]), "left")
        clean = F.arrow_udf(cleaned(lambda lines: {x["digest"]: x["first_id"] for x in lines.as_py() or []}, keep_first), out)(
            docs[id_col], docs[text_col].cast("binary"), own["common_lines"])
    columns = [clean["text"].alias(c) if c == text_col else docs[c] for c in docs.columns]
    return joined.select(*columns, *([clean["dropped"].alias(dropped_col)] if dropped_col else []))
