"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written and read again before the next one.  All but the last keep the columns
of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fiscalspark.llm import line_dedup, packing, pii, quality, simhash
from fiscalspark.llm.queries import tokenizer_file
from fiscalspark.session import use_checkpoint_folder


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_of_each(docs, shingle_words=3, max_bits=3)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have."""
    return line_dedup.remove_repeated(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return pii.mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place of every document in sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), capacity=2048)


STAGES = [
    ("quality rules", keep_good),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order; what each one keeps is stored below the session's checkpoint folder."""
    folder = f"{use_checkpoint_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
