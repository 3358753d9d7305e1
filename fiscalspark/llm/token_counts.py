"""Token counts of whole documents, without keeping any tokens."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fiscalspark.llm.word_cache import WordCache, batches_by_size, segments_of, word_encoder


@cache
def _counter(tokenizer_file: str) -> WordCache[int]:
    """One counter for each worker process and tokenizer."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = word_encoder(tokenizer)
    return WordCache(lambda texts: list(map(len, encode(texts))))


def count_tokens(texts: list[str], tokenizer_file: str) -> list[int]:
    """Tokens of each text; texts are counted in segments, batched by size."""
    owners, counts = [], [0] * len(texts)

    def segments() -> Iterator[str]:
        for i, text in enumerate(texts):
            for segment in segments_of(text):
                owners.append(i)
                yield segment

    done = 0
    for batch in batches_by_size(segments()):
        for values in _counter(tokenizer_file).values(batch):
            counts[owners[done]] += sum(values)
            done += 1
    return counts


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 1024,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of each document.

    Returns one row per input row: ``(doc_id long, n_bytes long, n_tokens long,
    over_limit boolean)``.  ``tokenizer_file`` is the JSON file of a byte-level
    BPE tokenizer and must exist on every machine.  No special tokens are
    added; their strings inside a text count as the library treats them.  Null
    and empty texts have no bytes and no tokens.
    """
    @F.arrow_udf("long")
    def counts(texts: pa.Array) -> pa.Array:
        return pa.array(count_tokens(texts.to_pylist(), tokenizer_file), pa.int64())

    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"),
                       counts(text).alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > limit)
