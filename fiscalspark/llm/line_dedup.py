"""Removal of passages that earlier documents already have.

Texts are cut into lines and these into sentences.  Sentences are compared by
a digest of their lower-cased words.  A short sentence says little by itself,
so its digest also covers the sentences after it, up to a minimum number of
words.  Of equal digests, the one in the document of smallest id, and there
the first, stays.  Where the others follow each other for long enough to be a
passage, they are cut out, and their places in the original text are reported.
A single common phrase or heading is left alone.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalspark.session import written_once

UNIT = "array<struct<start:int,end:int,line_break:int,starts_line:boolean,n_words:int,digest:binary>>"
RUNS = "array<struct<start:int,end:int,line_break:int,starts_line:boolean,n_words:int>>"
BREAK = re.compile(r"[.!?]+[ \t]+|\s*\n\s*")


class Unit(NamedTuple):
    start: int
    end: int  # with the white space that follows, so that the next sentence starts there
    line_break: int  # how much of that is a line break and the space around it
    starts_line: bool
    n_words: int
    digest: bytes


def units_of(text: str, min_words: int) -> list[Unit]:
    """Each sentence whose words, with those after it, reach ``min_words``."""
    spans, start, starts_line = [], 0, True
    for m in BREAK.finditer(text):
        line_break = m.end() - m.start() if "\n" in m.group() else 0
        if m.start() > start or not line_break:
            spans.append((start, m.end(), line_break, starts_line))
        elif spans:  # a line break after the space that ended the sentence
            at, _, before, first = spans[-1]
            spans[-1] = at, m.end(), before + line_break, first
        start, starts_line = m.end(), line_break > 0
    if start < len(text):
        spans.append((start, len(text), 0, starts_line))
    words = [text[a:b].lower().split() for a, b, _, _ in spans]
    units = []
    for i, span in enumerate(spans):
        own, k = list(words[i]), i + 1
        while len(own) < min_words and k < len(spans):
            own += words[k]
            k += 1
        if len(own) >= min_words and words[i]:
            units.append(Unit(*span, len(words[i]), xxhash.xxh3_128_digest(" ".join(own).encode("utf-8", "surrogatepass"))))
    return units


def unit_column(text: Column, min_words: int) -> Column:
    @F.arrow_udf(UNIT)
    def units(texts: pa.Array) -> pa.Array:
        offsets, found = [0], []
        for text in texts.to_pylist():
            found += units_of(text or "", min_words)
            offsets.append(len(found))
        kinds = [pa.int32(), pa.int32(), pa.int32(), pa.bool_(), pa.int32(), pa.binary()]
        columns = zip(*found) if found else [[]] * len(kinds)
        rows = pa.StructArray.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], list(Unit._fields))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rows)

    return units(text)


def without(text: Column, spans: Column) -> Column:
    """``text`` without ``spans``, which are in order and don't overlap."""
    def before(span: Column, i: Column) -> Column:
        at = F.coalesce(F.get(spans, i - 1)["end"], F.lit(0))
        return F.substring(text, at + 1, span["start"] - at)

    rest = F.substring(text, F.element_at(spans, -1)["end"] + 1, F.length(text))
    return F.concat(F.array_join(F.transform(spans, before), ""), rest)


def joined_runs(spans: Column) -> Column:
    """Ordered spans, with those that follow each other directly made one and their words added."""
    def step(runs: Column, span: Column) -> Column:
        last = F.try_element_at(runs, F.lit(-1))
        longer = F.struct(last["start"].alias("start"), span["end"].alias("end"), span["line_break"].alias("line_break"),
                          last["starts_line"].alias("starts_line"), (last["n_words"] + span["n_words"]).alias("n_words"))
        return F.when(last["end"] == span["start"], F.concat(F.slice(runs, F.lit(1), F.size(runs) - 1), F.array(longer).cast(RUNS))) \
            .otherwise(F.concat(runs, F.array(span).cast(RUNS)))

    return F.aggregate(spans, F.array().cast(RUNS), step)


def repeated_spans(docs: DataFrame, id_col: str, text_col: str, min_words: int, min_passage_words: int) -> DataFrame:
    """``(repeat_id, removed array<struct<start, end>>)`` of each document with repeated passages."""
    units = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("unit_id"), F.inline(unit_column(F.col(text_col), min_words)))
    # Written first, so that the join can split a digest that very many documents have.
    firsts = written_once(
        units.groupBy(F.col("digest").alias("seen")).agg(F.min(F.struct("unit_id", "start")).alias("first"), F.count("*").alias("n"))
        .where("n > 1").select("seen", "first"))
    later = units.join(firsts, F.col("digest") == F.col("seen")).where(F.struct("unit_id", "start") != F.col("first"))
    runs = later.groupBy(F.col("unit_id").alias("repeat_id")).agg(
        joined_runs(F.array_sort(F.collect_set(F.struct("start", "end", "line_break", "starts_line", "n_words")))).alias("runs"))
    # What remains of a passage's first line keeps the line break at the passage's end.
    passages = F.transform(
        F.filter("runs", lambda r: r["n_words"] >= min_passage_words),
        lambda r: F.struct(r["start"].alias("start"), F.when(r["starts_line"], r["end"]).otherwise(r["end"] - r["line_break"]).alias("end")))
    return runs.select("repeat_id", passages.alias("removed")).where(F.size("removed") > 0)


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 8,
                    min_passage_words: int = 20, spans_col: str | None = None) -> DataFrame:
    """``docs`` with repeated passages cut out of the text; all rows and columns stay.

    Sentences are compared together with what follows them, up to ``min_words``
    words; repeated ones are cut out where they add up to ``min_passage_words``.
    ``spans_col`` names a column to add, with the places of what was cut out
    (code points of the original text, end exclusive).  Rows that share an id
    count as one document and are treated alike.  Rows without an id, and null
    and empty texts, stay as they are.
    """
    repeats = repeated_spans(docs, id_col, text_col, min_words, min_passage_words)
    joined = docs.join(repeats, docs[id_col].cast("long") == repeats["repeat_id"], "left")
    text, removed = docs[text_col], repeats["removed"]
    columns = [F.when(removed.isNull(), text).otherwise(without(text, removed)).alias(c) if c == text_col else docs[c]
               for c in docs.columns]
    if spans_col:
        columns.append(F.coalesce(removed, F.array().cast("array<struct<start:int,end:int>>")).alias(spans_col))
    return joined.select(*columns)
