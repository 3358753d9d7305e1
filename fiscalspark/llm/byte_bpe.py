"""Encoding and decoding with byte-level BPE rank files.

A rank file lists byte strings with their ids.  The tokenizers library works
on characters, so every byte is written as one printable character, and the
merges follow from the ranks.  Decoding turns characters back into bytes;
tokens may end in the middle of a character, so bytes are joined before they
are read as text.
"""

from __future__ import annotations

import base64
import os
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from fiscalspark.llm.word_cache import WordCache, byte_characters, id_cache, packed_ids

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(ranks_file: str) -> dict[bytes, int]:
    with open(ranks_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def tokenizer_from_ranks(ranks: dict[bytes, int]) -> Tokenizer:
    """A tokenizer that merges the adjacent pair whose joined bytes have the lowest rank."""
    characters = byte_characters()
    spell = {token: "".join(characters[b] for b in token) for token in ranks}
    merges = []
    for token in sorted(ranks, key=ranks.__getitem__):
        merges += [(spell[token[:i]], spell[token[i:]]) for i in range(1, len(token))
                   if token[:i] in ranks and token[i:] in ranks]
    tokenizer = Tokenizer(models.BPE({spell[token]: rank for token, rank in ranks.items()}, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return tokenizer


@cache
def _encoder(ranks_file: str) -> WordCache[bytes]:
    """One encoder for each worker process and rank file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
    return id_cache(tokenizer_from_ranks(read_ranks(ranks_file)))


@cache
def _token_bytes(ranks_file: str) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(ranks_file).items()}


def encode(ranks_file: str, text: Column) -> Column:
    """Token ids of each text as packed little-endian unsigned 32-bit integers; null is empty."""
    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        return pa.array(packed_ids(_encoder(ranks_file), texts.to_pylist()), pa.binary())

    return ids(text)


def decode(ranks_file: str, ids: Column) -> Column:
    """The bytes that packed token ids stand for; null ids give null."""
    @F.arrow_udf("binary")
    def joined(packed: pa.Array) -> pa.Array:
        token = _token_bytes(ranks_file).__getitem__
        return pa.array([None if p is None else b"".join(map(token, np.frombuffer(p, dtype="<u4").tolist()))
                         for p in packed.to_pylist()], pa.binary())

    return joined(ids)


def token_starts(ids: bytes, token_bytes: dict[int, bytes]) -> list[int]:
    """For each token, the index of the character in which it begins.

    A token that begins inside a split character gets that character's index.
    """
    tokens = [token_bytes[i] for i in np.frombuffer(ids, dtype="<u4").tolist()]
    if not tokens:
        return []
    data = np.frombuffer(b"".join(tokens), dtype=np.uint8)
    character = np.cumsum((data & 0xC0) != 0x80) - 1
    return character[np.cumsum([0] + [len(t) for t in tokens[:-1]])].tolist()


def token_offsets(ranks_file: str, ids: Column) -> Column:
    """Where each packed token begins in its text, in characters."""
    @F.arrow_udf("array<int>")
    def starts(packed: pa.Array) -> pa.Array:
        return pa.array([None if p is None else token_starts(p, _token_bytes(ranks_file))
                         for p in packed.to_pylist()], pa.list_(pa.int32()))

    return starts(ids)


def encode_documents(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode each whole document.

    Returns one row per input row: ``(doc_id long, ids binary)``, ids packed as
    by :func:`encode`; a null or empty text has empty ids.  ``ranks_file`` must
    exist on every machine.
    """
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), encode(ranks_file, F.col(text_col)).alias("ids"))


def decode_documents(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Add ``data binary``, the decoded UTF-8 bytes, to ``(doc_id, ids)`` rows."""
    return encoded.withColumn("data", decode(ranks_file, F.col("ids")))
