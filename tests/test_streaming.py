"""Streaming jobs give the batch answer whatever the batching."""

from __future__ import annotations

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from fiscalspark import api
from fiscalspark.streaming import arrivals
from tests.conftest import data_dir, rows_of


def _split_by_arrival(spark, folder: str, parts: int) -> tuple[str, object]:
    """Write credit_rows as several files cut on received_at, oldest first."""
    raw = spark.read.parquet(f"{folder}/credit_rows.parquet")
    src = tempfile.mkdtemp(prefix="stream-src-")
    ranked = raw.withColumn("slot", F.ntile(parts).over(Window.orderBy("received_at")))
    for i in range(1, parts + 1):
        ranked.filter(F.col("slot") == i).drop("slot").coalesce(1).write.parquet(f"{src}/part{i:02d}")
    return src, raw.schema


def _stream(spark, src: str, schema):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(src))


def test_arrivals_by_day_matches_brute_force(spark):
    folder = data_dir("odd")
    src, schema = _split_by_arrival(spark, folder, 3)
    root = tempfile.mkdtemp(prefix="arrivals-")
    q = arrivals.start(_stream(spark, src, schema), f"{root}/state", f"{root}/_checkpoint")
    q.awaitTermination()
    got = rows_of(arrivals.arrivals_by_day(spark, f"{root}/state").collect())
    raw = spark.read.parquet(f"{folder}/credit_rows.parquet").toPandas()
    raw["day"] = raw["received_at"].dt.tz_localize(None).dt.date if raw["received_at"].dt.tz is None \
        else raw["received_at"].dt.tz_convert("UTC").dt.date
    want = []
    for (day, ex), g in raw.groupby(["day", "exercice"]):
        want.append((day, ex, len(g), len(g.drop_duplicates(["source_file", "row_no"])),
                     g["source_file"].nunique()))
    assert got == rows_of(want)


def test_streams_read_a_file_and_a_folder_alike(spark):
    folder = data_dir("sf0.001")
    parts = tempfile.mkdtemp(prefix="stream-folder-")
    spark.read.parquet(f"{folder}/credit_rows.parquet").repartition(3).write.parquet(f"{parts}/credit_rows.parquet")
    assert rows_of(api.arrivals_by_day(spark, parts).collect()) == rows_of(api.arrivals_by_day(spark, folder).collect())
