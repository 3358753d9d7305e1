"""Typicality of documents under a word-pair language model with stupid backoff.

Each document is scored by what the other documents of its corpus have.  A word
after another scores the share of the first word's occurrences that continue
this way.  A pair that no other document has backs off to the word's own share,
times a fixed factor.

Documents are dealt to blocks of bounded size.  Each block counts its distinct
words and pairs once.  These counts are a table partitioned by hash: each part
of it adds up what all blocks have sent, and returns the sums to every block in
the order in which it sent its words, so only numbers travel back.  There the
documents are scored.  A word that every document has is as cheap as any other.
Words and pairs are compared by 64-bit digests.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BACKOFF = 0.4
BLOCK_BYTES = 8_000_000


class Block(NamedTuple):
    """Words and pairs of some documents, as places in ``grams``."""

    grams: np.ndarray  # distinct digests in order; the first one stands for all words together
    counts: np.ndarray
    words: np.ndarray  # of all documents, one after the other, each after a mark for its beginning
    pairs: np.ndarray  # each word with the next one; at a document's end it means nothing
    sizes: np.ndarray  # words of each document, with its mark


def read_block(texts: Iterator[pa.Scalar]) -> Block:
    split = [[b"", *(text.as_py() or "").lower().encode("utf-8", "surrogatepass").split()] for text in texts]
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    words = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(split)), np.uint64, sizes.sum())
    pairs = words * np.uint64(0x9E3779B97F4A7C15) + np.roll(words, -1)
    pairs[np.cumsum(sizes) - 1] = 0
    grams, places, counts = np.unique(np.concatenate([[np.uint64(0)], words, pairs]), return_inverse=True, return_counts=True)
    counts[0] = len(words)
    return Block(grams, counts, places[1:len(words) + 1], places[len(words) + 1:], sizes)


def packed(numbers: np.ndarray) -> bytes:
    """Unsigned integers in as few bytes as the largest needs, after the number of these bytes."""
    small = numbers.astype(np.min_scalar_type(int(numbers.max())))
    return bytes([small.itemsize]) + small.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"u{data[0]}", offset=1).astype(np.int64)


def count_block(parts: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(block, part, grams, counts)``: the words and pairs of a block and their counts, for each part of the table.

    Digests are dealt to the parts in ranges, but for the first one, which is sent to part 0.
    """
    batches = list(batches)
    block = read_block(text for batch in batches for text in batch["text"])
    edges = np.searchsorted(block.grams, np.array([(part << 64) // parts for part in range(parts)], np.uint64))
    for part, (start, end) in enumerate(zip(edges, [*edges[1:], len(block.grams)])):
        if end > start:
            yield pa.RecordBatch.from_pydict({"block": batches[0]["block"][:1], "part": [part], "grams": [block.grams[start:end].tobytes()],
                                              "counts": [packed(block.counts[start:end])]})


def add_up(table: pa.Table) -> pa.Table:
    """``(block, part, counts)``: for each block, the counts of its words and pairs in all blocks."""
    grams = np.frombuffer(b"".join(table["grams"].to_pylist()), np.uint64)
    counts = np.concatenate([unpacked(x) for x in table["counts"].to_pylist()])
    _, places = np.unique(grams, return_inverse=True)
    sums = np.bincount(places, weights=counts).astype(np.int64)[places]
    ends = np.cumsum([len(x.as_buffer()) // 8 for x in table["grams"]])
    return pa.table({"block": table["block"], "part": table["part"], "counts": [packed(x) for x in np.split(sums, ends[:-1])]})


def score_block(texts: pa.Table, table: pa.Table) -> pa.Table:
    """``(doc_id, n_words, total)`` of each document of a block, given the sums for its words and pairs."""
    block = read_block(texts["text"])
    corpus = np.concatenate([unpacked(x) for x in table.sort_by("part")["counts"].to_pylist()])
    doc = np.repeat(np.arange(len(block.sizes)), block.sizes)
    last = np.cumsum(block.sizes) - 1
    inside = np.delete(np.arange(len(doc)), last)  # where a pair begins
    _, first, own = np.unique(doc[inside] * len(block.grams) + block.pairs[inside], return_index=True, return_counts=True)
    at = inside[first]
    others = corpus[block.pairs[at]] - own
    # The pair's own occurrences are taken off the single word's count as well.
    single = np.maximum(corpus[block.words[np.where(others > 0, at, at + 1)]] - own, 1)
    share = np.where(others > 0, others / single, BACKOFF * single / corpus[0])
    totals = np.bincount(doc[at], weights=own * np.log10(share), minlength=len(block.sizes))
    return pa.table({"doc_id": texts["doc_id"], "n_words": block.sizes - 1, "total": totals.astype(np.float64)})


def backoff_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Mean log10 score of the words of each document, under counts of all other documents.

    Returns ``(doc_id, n_words, score)``, one row per id.  Rows that share an
    id, or have none, are scored each against all other rows and then averaged
    as one document.  A null or empty text has no words and a null score.  A
    word that occurs nowhere else counts as if it had occurred once.
    """
    blocks = (docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0) // BLOCK_BYTES + 1
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                        F.pmod(F.xxhash64(id_col, text_col), F.lit(blocks)).alias("block"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return count_block(blocks, batches)

    counts = texts.groupBy("block").applyInArrow(count, "block long, part long, grams binary, counts binary")
    sums = counts.groupBy("part").applyInArrow(add_up, "block long, part long, counts binary")
    scored = texts.groupBy("block").cogroup(sums.groupBy("block")).applyInArrow(score_block, "doc_id long, n_words long, total double")
    return scored.groupBy("doc_id").agg(F.sum("n_words").alias("n_words"), F.sum("total").alias("total")).select(
        "doc_id", "n_words", F.when(F.col("n_words") > 0, F.col("total") / F.col("n_words")).alias("score"))
