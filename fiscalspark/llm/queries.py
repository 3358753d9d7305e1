"""Ready-made corpus jobs: ``(spark, data_dir) -> DataFrame`` over a folder of Parquet tables.

``documents``, ``pages`` and ``embeddings`` are read whole.  Tokenizer files
come from the folder named by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalspark.llm import ann, byte_bpe, common_lines, html_text, line_dedup, lm_score, packing, pii, quality, simhash, token_counts, vector_codes
from fiscalspark.session import written_once


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the near-duplicate group it belongs to."""
    groups = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and their decoded bytes, as digests to compare runs by."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode_documents(_table(spark, data_dir, "documents"), ranks)
    return byte_bpe.decode_documents(encoded, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1024 tokens."""
    return token_counts.token_counts(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), limit=1024)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document, and whether the rules keep it."""
    return quality.quality_report(_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document: counts by kind and the place of each span."""
    found = pii.find_personal_data(_table(spark, data_dir, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
              for kind in pii.BASE_KINDS]
    base = F.filter("spans", lambda s: s["kind"].isin(*pii.BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), capacity=2048)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that earlier documents have, and where these were."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated(docs, spans_col="removed").withColumn("n_removed", F.size("removed"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, searched among all."""
    vectors = _table(spark, data_dir, "embeddings")
    return ann.nearest(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    return html_text.main_text(_table(spark, data_dir, "pages"))


def typicality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How typical each document's word pairs are of all other documents."""
    return lm_score.backoff_scores(_table(spark, data_dir, "documents"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """An 8-byte code for every vector, with its error and that of all vectors of its label."""
    codes, codebooks = vector_codes.vector_codes(_table(spark, data_dir, "embeddings"))
    codes = written_once(codes)
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label")), "left").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(vector_codes.digest_of(codebooks)).alias("codebooks_sha256"))


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document less the lines that ten or more documents have, as counts and a digest of what stays."""
    docs = _table(spark, data_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    breaks = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
    numbered = docs.select("doc_id", text.alias("text"), (breaks + 1).cast("long").alias("n_lines"))
    return common_lines.remove_common_lines(numbered, min_docs=10, dropped_col="n_dropped").select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
