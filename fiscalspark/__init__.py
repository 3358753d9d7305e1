"""fiscalspark: a PySpark engine for public-budget deliveries.

Raw credit, hierarchy, document and vintage deliveries are turned into typed,
partitioned tables, then queried as lazy DataFrames: roll-ups, nested trees,
flows between years and between legislative stages, identity reconciliation
and data-quality checks.  Every operator is a plain ``DataFrame -> DataFrame``
function so Catalyst can prune, push down and re-plan the whole query.
"""

from fiscalspark.sources.tables import RawTables

__all__ = ["RawTables"]
