"""Arrivals of credit lines per UTC day and stage, as a stateful stream count.

The stream aggregates per one-day event-time window, stage, file and row-number
bucket: a line count and an exact bitmap of row numbers
(``bitmap_construct_agg``).  State holds one small bitmap per 32,768 row
numbers, so it stays compact without a watermark, and no line is ever dropped
as late: a line counts on the day it arrives, whenever it is processed.
Each micro-batch writes the keys it updated to its own folder; readers take
the newest state of every key and finish the distinct counts in batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DAY = "1 day"


def utc_day(ts) -> F.Column:
    """Calendar day in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def arrival_counts(lines: DataFrame) -> DataFrame:
    """The streaming aggregate (also valid on a batch frame)."""
    return (lines.groupBy(F.window("received_at", DAY).alias("window"), "exercice", "source_file",
                          F.expr("bitmap_bucket_number(row_no)").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.expr("bitmap_construct_agg(bitmap_bit_position(row_no))").alias("bits")))


def start(stream: DataFrame, sink_dir: str, checkpoint_location: str, trigger: dict | None = None):
    """Start the stream; returns the StreamingQuery."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # One folder per batch id: a replayed batch rewrites only its own folder.
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{sink_dir}/batch_id={batch_id}"))

    writer = (arrival_counts(stream).writeStream.outputMode("update")
              .foreachBatch(write_batch).option("checkpointLocation", checkpoint_location))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def arrivals_by_day(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Final counts from the newest state of every key written by the stream."""
    state = spark.read.parquet(sink_dir)
    newest = Window.partitionBy("window", "exercice", "source_file", "bucket").orderBy(
        F.desc("batch_id"))
    latest = state.withColumn("r", F.row_number().over(newest)).filter(F.col("r") == 1)
    per_file = latest.groupBy("window", "exercice", "source_file").agg(
        F.sum("lines").alias("lines"), F.sum(F.expr("bitmap_count(bits)")).alias("distinct_lines"))
    return per_file.groupBy(utc_day(F.col("window.start")).alias("day"), "exercice").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.sum("distinct_lines").cast("long").alias("distinct_lines"),
        F.count(F.lit(1)).alias("files"))
