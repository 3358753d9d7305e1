"""The derived tables of one data folder, composed lazily.

``BudgetModel`` wires the operators together: facts from credit lines, the
yearly hierarchy from nomenclature files, the document register from the
listing, and everything built on them.  Nothing runs until a DataFrame is
acted on, so a query only computes the branches it uses and Catalyst sees
the whole plan, from the Parquet scans to the final sort.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalspark.operators import (
    credits, documents, flows, hierarchy, identity, nomenclature, quality, rollups, steps,
    vintages,
)
from fiscalspark.session import written_once
from fiscalspark.sources.tables import RawTables


class BudgetModel:
    """Lazy derived tables over the raw tables of one folder.

    With ``share=True`` the facts summed by programme are written once to the
    session's checkpoint folder.
    Queries that read them several times set it: each use would otherwise push
    different filters into its own copy of the load plan, so Spark could not
    reuse one exchange and would type every line once per use.
    """

    def __init__(self, spark: SparkSession, folder: str, share: bool = False):
        self.spark = spark
        self.raw = RawTables(spark, folder)
        self.share = share

    def _shared(self, df: DataFrame) -> DataFrame:
        if not self.share:
            return df
        return written_once(df)

    # Credits ---------------------------------------------------------------
    @cached_property
    def lines(self) -> DataFrame:
        return credits.typed_lines(self.raw.credit_rows)

    @cached_property
    def lines_to_sum(self) -> DataFrame:
        return credits.typed_lines(self.raw.credit_rows, to_sum=True)

    @cached_property
    def first_lines(self) -> DataFrame:
        """The first kept line of each file and combination of codes and labels."""
        return credits.first_lines(self.lines)

    @cached_property
    def facts(self) -> DataFrame:
        return credits.kept_lines(self.lines, with_labels=False)

    @cached_property
    def summed(self) -> DataFrame:
        """Facts summed by year, stage, budget type, mission and programme."""
        return self._shared(rollups.summed_groups(self.lines_to_sum))

    # Hierarchy -------------------------------------------------------------
    @cached_property
    def missions(self) -> DataFrame:
        return nomenclature.missions(self.raw.nomenclature_rows)

    @cached_property
    def programmes(self) -> DataFrame:
        return nomenclature.programmes(self.raw.nomenclature_rows)

    @cached_property
    def actions(self) -> DataFrame:
        return nomenclature.actions(self.raw.nomenclature_rows)

    @cached_property
    def ministeres(self) -> DataFrame:
        return nomenclature.ministeres(self.raw.nomenclature_rows)

    @cached_property
    def hierarchy_years(self) -> DataFrame:
        return self.programmes.select("annee").distinct()

    @cached_property
    def credit_extract(self) -> DataFrame:
        return hierarchy.credit_hierarchy_extract(self.first_lines)

    # Documents -------------------------------------------------------------
    @cached_property
    def register(self) -> DataFrame:
        return documents.register(self.raw.document_files, self.raw.special_documents)

    # Identity --------------------------------------------------------------
    @cached_property
    def stamped_programmes(self) -> DataFrame:
        return identity.with_canonical_ids(self.raw.identity_rules, self.programmes)

    @cached_property
    def entity_events(self) -> DataFrame:
        return identity.entity_events(self.raw.identity_events)

    # Year-to-year graph ----------------------------------------------------
    @cached_property
    def year_pairs(self) -> DataFrame:
        return flows.year_pairs(self.hierarchy_years)

    @cached_property
    def mission_counts(self) -> DataFrame:
        return flows.mission_programme_counts(self.missions, self.programmes)

    @cached_property
    def programme_counts(self) -> DataFrame:
        return flows.programme_action_counts(self.programmes, self.actions)

    @cached_property
    def actions_with_parents(self) -> DataFrame:
        return flows.actions_with_parents(self.actions, self.programmes)

    @cached_property
    def mission_flows(self) -> DataFrame:
        return flows.mission_flows(self.year_pairs, self.mission_counts)

    @cached_property
    def programme_flows(self) -> DataFrame:
        return flows.programme_flows(self.year_pairs, self.programme_counts)

    @cached_property
    def action_flows(self) -> DataFrame:
        return flows.action_flows(self.year_pairs, self.actions_with_parents)

    @cached_property
    def yearly_ae(self) -> DataFrame:
        return rollups.yearly_ae(self.summed)

    def level_flows(self, level: str) -> DataFrame:
        return {"mission": self.mission_flows, "programme": self.programme_flows,
                "action": self.action_flows}[level]

    def graph_nodes(self, level: str, type_budget=None, mission=None, sizing="count") -> DataFrame:
        return flows.graph_nodes(level, self.mission_counts, self.programme_counts,
                                 self.actions_with_parents, self.yearly_ae, type_budget,
                                 mission, sizing)

    def graph_links(self, level: str, type_budget=None, mission=None, sizing="count") -> DataFrame:
        nodes = self.graph_nodes(level, type_budget, mission, sizing)
        return flows.graph_links(level, nodes, self.level_flows(level), self.yearly_ae, sizing)

    # Stage-to-stage graph --------------------------------------------------
    @cached_property
    def steps(self) -> DataFrame:
        return steps.step_sequence(self.summed)

    @cached_property
    def step_mission_totals(self) -> DataFrame:
        return steps.step_mission_totals(self.summed)

    @cached_property
    def step_programme_totals(self) -> DataFrame:
        return steps.step_programme_totals(self.summed)

    @cached_property
    def mission_labels(self) -> DataFrame:
        return steps.mission_labels(self.step_mission_totals, self.missions, self.steps)

    def step_nodes(self, level: str, mission=None) -> DataFrame:
        return steps.graph_nodes(level, self.step_mission_totals, self.step_programme_totals,
                                 self.steps, self.mission_labels, mission)

    # Checks ----------------------------------------------------------------
    @cached_property
    def all_years(self) -> DataFrame:
        """Years present in facts, hierarchy files or the document register."""
        return (self.summed.select("annee")
                .unionByName(self.raw.nomenclature_rows.select(F.col("annee").cast("int")))
                .unionByName(self.register.select("annee")).distinct())

    # Vintages --------------------------------------------------------------
    @cached_property
    def vintage_records(self) -> DataFrame:
        return vintages.vintage_records(self.raw.vintage_cells)

    def latest_year(self, df: DataFrame, col: str = "annee"):
        """A scalar-subquery Column holding the greatest year of ``df``."""
        return df.agg(F.max(col)).scalar()

    def orphans(self):
        return (quality.orphan_facts(self.summed, self.programmes),
                quality.orphan_programme_documents(self.register, self.programmes),
                quality.orphan_mission_documents(self.register, self.missions),
                quality.programmes_without_facts(self.programmes, self.summed),
                identity.unmatched_programmes(self.stamped_programmes))
