"""SimHash near-duplicate detection by multi-index hashing.

A fingerprint's 64 bits are cut into segments so few that two fingerprints
within the allowed distance must agree, up to one bit, in at least one of
them.  Every fingerprint is entered in a table under each of its segments;
it then looks up its own segments and their neighbours at one bit, and the
whole distance is checked on each match.  Segments of 32 bits (for the usual
distance of 3) are so selective that chance matches stay rare even with
billions of documents.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalspark.llm.checkpoints import saved
from fiscalspark.llm.components import connected_components

HASH_SEED = 42


def simhash(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit fingerprint of one text.

    ASCII letters are lower-cased, words are split at ASCII white space, and
    each run of ``shingle_words`` words is hashed, repeats included.  Shorter
    texts are one shingle; texts without words have fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = (map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
            if len(words) >= shingle_words else [b" ".join(words)])
    n = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(HASH_SEED)), dtype=">u8", count=n)
    set_bits = np.zeros(64, dtype=np.int64)
    for start in range(0, n, 65_536):  # unpacked bits take eight times the room
        block = hashes[start:start + 65_536].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > n).view(">i8")[0])


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py(), shingle_words) for t in texts], pa.int64())

    return fingerprints(text)


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, width) of segments of which one differs in at most one bit."""
    n = max_bits // 2 + 1
    edges = [64 * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs of distinct fingerprints at 1 to ``max_bits`` differing bits.

    ``prints(fingerprint, node)`` holds each fingerprint once.  Returns
    ``(a, b)``, the nodes of each pair, possibly more than once.
    """
    entries, probes = [], []
    for number, (first, width) in enumerate(_segments(max_bits)):
        part = F.shiftrightunsigned("fingerprint", first)
        if width < 64:
            part = part.bitwiseAND(F.lit((1 << width) - 1))
        bits = F.array(*[F.lit((1 << i) - (1 << 64 if i == 63 else 0)) for i in range(width)])
        # Of two segments that differ in one bit, one has it unset; only that one looks the other up.
        near = F.transform(F.filter(bits, lambda bit: part.bitwiseAND(bit) == 0), lambda bit: part.bitwiseOR(bit))
        entries.append(F.struct(F.lit(number).alias("segment"), part.alias("value")))
        probes.append(F.transform(F.concat(F.array(part), near),
                                  lambda value: F.struct(F.lit(number).alias("segment"), value.alias("value"))))
    table = prints.select(F.col("fingerprint").alias("f"), F.col("node").alias("b"),
                          F.inline(F.array(*entries)).alias("segment", "value"))
    look_ups = prints.select("fingerprint", F.col("node").alias("a"),
                             F.inline(F.flatten(F.array(*probes))).alias("probe_segment", "probe_value"))
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("f")))
    return look_ups.join(table, (F.col("probe_segment") == F.col("segment")) & (F.col("probe_value") == F.col("value"))
                         & (F.col("a") != F.col("b")) & (distance <= max_bits)).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked at ``max_bits`` or fewer differing bits.

    Returns one row per input row: ``(doc_id long, fingerprint long,
    component_id long)``, where ``component_id`` is the smallest id that can be
    reached over links, the document's own included.  Equal texts share a
    fingerprint, so any number of copies costs one entry in the search.  Null
    and empty texts have fingerprint 0 and are linked like any other.  A row
    without an id takes the component of its fingerprint, but never names one;
    its component is null if no row with an id shares its fingerprint.
    """
    marked = saved(docs.select(F.col(id_col).cast("long").alias("doc_id"),
                               fingerprint_column(F.col(text_col), shingle_words).alias("fingerprint")))
    prints = saved(marked.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    components = connected_components(fingerprint_links(prints, max_bits)).withColumnRenamed("node", "member")
    named = prints.join(components, F.col("node") == F.col("member"), "left").select(
        F.col("fingerprint").alias("print"), F.coalesce("component", "node").alias("component_id"))
    return marked.join(named, F.col("fingerprint") == F.col("print"), "left").select(
        "doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document, the one of smallest id, of each near-duplicate group.

    Columns stay as they are.  If the rows of that id are repeated, one of them
    stays.  Rows without an id are kept, since no group can name them.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle_words, max_bits)
    firsts = saved(groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias("kept_id"))
                   .agg((F.count("*") > 1).alias("kept_repeated")))
    key = docs[id_col].cast("long")
    single, several = firsts.where("not kept_repeated"), firsts.where("kept_repeated")
    once = docs.join(single, key == single["kept_id"], "left_semi")
    repeated = docs.join(several, key == several["kept_id"], "left_semi").dropDuplicates([id_col])
    return once.union(repeated).union(docs.where(docs[id_col].isNull()))
