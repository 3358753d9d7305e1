"""Intermediate results that are read more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fiscalspark.session import use_checkpoint_folder


def saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, into the session's shared checkpoint folder, and read it from there."""
    use_checkpoint_folder(df.sparkSession)
    return df.checkpoint(eager=True)
