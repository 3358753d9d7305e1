"""Lazy access to the raw delivery tables of one data folder.

Each table is one Parquet dataset ``<folder>/<name>.parquet``.  Reading is
lazy, so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "credit_rows",
    "nomenclature_rows",
    "document_files",
    "vintage_cells",
    "budget_codes",
    "identity_rules",
    "identity_events",
    "special_documents",
)


class RawTables:
    """The raw tables of one data folder, read on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @cached_property
    def credit_rows(self) -> DataFrame:
        return self.read("credit_rows")

    @cached_property
    def nomenclature_rows(self) -> DataFrame:
        return self.read("nomenclature_rows")

    @cached_property
    def document_files(self) -> DataFrame:
        return self.read("document_files")

    @cached_property
    def vintage_cells(self) -> DataFrame:
        return self.read("vintage_cells")

    @cached_property
    def budget_codes(self) -> DataFrame:
        return self.read("budget_codes")

    @cached_property
    def identity_rules(self) -> DataFrame:
        return self.read("identity_rules")

    @cached_property
    def identity_events(self) -> DataFrame:
        return self.read("identity_events")

    @cached_property
    def special_documents(self) -> DataFrame:
        return self.read("special_documents")
