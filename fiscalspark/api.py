"""Public queries: each takes a session and a data folder, returns a DataFrame.

Every function reads the raw tables of ``data_dir`` (``<name>.parquet``) and
returns a lazy DataFrame; nothing is collected.  Optional parameters follow
one rule: only ``None`` means "no filter".  Where a query needs a year or a
code and none is given, the default is derived from the data inside the plan
(for instance the latest loaded year, as a scalar subquery), never fixed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalspark.operators import (
    catalog, comparisons, configured, corpus, credits, documents, dossier, flows, hierarchy, identity, quality, rollups,
    staffing, steps, vintages,
)
from fiscalspark.plans import loads
from fiscalspark.plans.budget import BudgetModel
from fiscalspark.plans.rebuild import full_rebuild as rebuild_all
from fiscalspark.session import use_checkpoint_folder
from fiscalspark.sources import delivered_files
from fiscalspark.streaming import arrivals as arrivals_stream
from fiscalspark.streaming import facts_stream as facts_stream_job


def _model(spark: SparkSession, data_dir: str) -> BudgetModel:
    return BudgetModel(spark, data_dir)


def _shared_model(spark: SparkSession, data_dir: str) -> BudgetModel:
    """A model whose facts are materialised once, for queries that reuse them."""
    return BudgetModel(spark, data_dir, share=True)


# Credit loads ---------------------------------------------------------------

def credit_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed budget facts: newest accepted version per (annee, exercice)."""
    return _model(spark, data_dir).facts


def credit_load_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unconvertible cell and out-of-domain budget type, per file line."""
    return credits.load_findings(_model(spark, data_dir).lines)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One audit row per delivered credit file."""
    return credits.load_audit(_model(spark, data_dir).raw.credit_rows)


def delivery_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and stage: files, versions, current version and status."""
    return credits.delivery_manifest(_model(spark, data_dir).raw.credit_rows)


def late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines received after a higher version of their slice began arriving."""
    return credits.late_lines(_model(spark, data_dir).raw.credit_rows)


def staffing_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-time equivalents per year and stage, with totals for each mission and programme."""
    return staffing.staffing_rollup(spark.read.parquet(f"{data_dir}/staffing_rows.parquet"))


def prefer_text_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which files to load when a delivery exists both as text and as workbook."""
    return credits.prefer_text_deliveries(_model(spark, data_dir).raw.credit_rows)


def source_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which delivered file fits each spec, and which specs have none or several."""
    raw = _model(spark, data_dir).raw
    return delivered_files.source_manifest(raw.read("delivery_specs"), raw.read("credit_files"))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the delivered text files, as text cells."""
    return delivered_files.csv_scan(_model(spark, data_dir).raw.read("credit_files"))


def unreadable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered text files that can't be read, and why."""
    return delivered_files.unreadable_files(_model(spark, data_dir).raw.read("credit_files"))


def configured_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of all delivered files, typed by the spec of their delivery and stored by service, year and stage."""
    raw = _model(spark, data_dir).raw
    store = loads.load_configured(spark, raw.read("delivery_specs"), raw.read("credit_files"), _run_folder(spark, "configured-load"))
    return store.rows().select("spec_id", "row_no", "file_id", "annee", "exercice", *configured.TARGETS)


def replace_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every year and stage of the stored facts holds after each delivery is loaded."""
    return loads.replay_deliveries(spark, _model(spark, data_dir).raw.credit_rows, _run_folder(spark, "stored-facts"))


def _stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credit lines as a stream, whether they lie in one file or in a folder of part files."""
    path = f"{data_dir}/credit_rows.parquet"
    raw = spark.read.parquet(path)
    stream = spark.readStream.schema(raw.schema)
    first = raw.select("_metadata.file_name").first()
    if first and first[0] == "credit_rows.parquet":  # streams read folders, so pick the file out of its folder
        return stream.option("pathGlobFilter", "credit_rows.parquet").parquet(data_dir)
    return stream.parquet(path)


def _run_folder(spark: SparkSession, name: str) -> str:
    return f"{use_checkpoint_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def facts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts maintained by the streaming job over all arrived credit lines."""
    root = _run_folder(spark, "facts-stream")
    query = facts_stream_job.start(_stream_source(spark, data_dir), root, f"{root}/_checkpoint")
    query.awaitTermination()
    return facts_stream_job.current_facts(spark, root)


def arrivals_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, distinct lines and files per UTC day and stage, counted as a stream."""
    root = _run_folder(spark, "arrivals")
    query = arrivals_stream.start(_stream_source(spark, data_dir), f"{root}/state",
                                  f"{root}/_checkpoint")
    query.awaitTermination()
    return arrivals_stream.arrivals_by_day(spark, f"{root}/state")


# Hierarchy ------------------------------------------------------------------

def nomenclature_missions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).missions


def nomenclature_programmes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).programmes


def nomenclature_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).actions


def nomenclature_ministeres(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).ministeres


def credit_hierarchy_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).credit_extract


def hierarchy_upsert_programmes(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return hierarchy.upsert_programmes(m.programmes, m.credit_extract)


def hierarchy_upsert_missions(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return hierarchy.upsert_missions(m.missions, m.credit_extract)


def hierarchy_from_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return hierarchy.from_facts(m.facts, m.missions, m.programmes, m.actions)


def hierarchy_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The years over which each entry of the hierarchy kept its label and place."""
    m = _model(spark, data_dir)
    return hierarchy.hierarchy_history(m.missions, m.programmes, m.actions)


def hierarchy_from_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return hierarchy.from_documents(m.register, m.missions, m.programmes)


def hierarchy_backfilled(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _shared_model(spark, data_dir)
    upserted = hierarchy.upsert_programmes(m.programmes, m.credit_extract)
    return hierarchy.backfilled_programmes(
        upserted, hierarchy.from_facts(m.first_lines, m.missions, m.programmes, m.actions),
        hierarchy.from_documents(m.register, m.missions, m.programmes))


# Identity -------------------------------------------------------------------

def canonical_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return identity.canonical_entities(m.raw.identity_rules, m.raw.identity_events, m.programmes)


def canonical_year_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return identity.canonical_year_mapping(m.raw.identity_rules, m.programmes)


def programme_canonical_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).stamped_programmes.select("annee", "code", "canonical_id")


def entity_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).entity_events


def reconciliation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return identity.reconciliation_summary(m.raw.identity_rules, m.programmes, m.entity_events)


def unmatched_programmes(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.unmatched_programmes(_model(spark, data_dir).stamped_programmes)


def programme_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.programme_lineage(_model(spark, data_dir).raw.identity_events)


# Documents ------------------------------------------------------------------

def document_register(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).register


def document_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return documents.load_summary(m.raw.document_files, m.raw.special_documents)


def list_documents(spark: SparkSession, data_dir: str, annee=None, programme_code=None,
                   mission_code=None) -> DataFrame:
    """A year's documents; without a year, the latest year with documents."""
    m = _model(spark, data_dir)
    year = annee if annee is not None else m.latest_year(m.register)
    return documents.list_documents(m.register, year, programme_code, mission_code)


def document_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.facets(_model(spark, data_dir).register)


def corpus_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return corpus.corpus_tree(m.register, m.missions, m.programmes)


def corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.corpus_stats(corpus_tree(spark, data_dir))


def search_corpus(spark: SparkSession, data_dir: str, q: str = "") -> DataFrame:
    return corpus.search_corpus(corpus_tree(spark, data_dir), q)


def document_amount_links(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _shared_model(spark, data_dir)
    return corpus.document_amount_links(m.register, m.summed)


# Checks ---------------------------------------------------------------------

def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return quality.orphan_facts(m.summed, m.programmes)


def programmes_without_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return quality.programmes_without_facts(m.programmes, m.summed)


def orphan_programme_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return quality.orphan_programme_documents(m.register, m.programmes)


def orphan_mission_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return quality.orphan_mission_documents(m.register, m.missions)


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _shared_model(spark, data_dir)
    return quality.validation_report(m.all_years, *m.orphans())


def validation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _shared_model(spark, data_dir)
    years = (m.summed.select("annee")
             .unionByName(m.raw.nomenclature_rows.select(F.col("annee").cast("int"))).distinct())
    return quality.validation_stats(years, m.summed, m.programmes, m.missions, m.actions, m.register)


def code_convention_check(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return quality.code_convention_check(m.missions, m.programmes)


# Roll-ups -------------------------------------------------------------------

def budget_by_mission(spark: SparkSession, data_dir: str, exercice: str | None = None) -> DataFrame:
    m = _model(spark, data_dir)
    return rollups.budget_by_mission(m.summed, m.missions, exercice)


def budget_by_programme(spark: SparkSession, data_dir: str, mission_code: str | None = None) -> DataFrame:
    m = _model(spark, data_dir)
    return rollups.budget_by_programme(m.summed, m.programmes, mission_code)


def budget_by_titre(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return rollups.budget_by_titre(m.facts, m.raw.budget_codes)


def budget_by_ministere(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = credits.file_totals(_model(spark, data_dir).lines_to_sum, "ministere_nom", "mission_code", "programme_code")
    return rollups.budget_by_ministere(credits.current_groups(totals))


def budget_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return rollups.budget_hierarchy(m.facts, m.missions, m.programmes)


def year_stats(spark: SparkSession, data_dir: str, years: list[int] | None = None) -> DataFrame:
    """Headline figures for the given years; without a list, every year seen."""
    m = _shared_model(spark, data_dir)
    wanted = (spark.createDataFrame([(int(y),) for y in years], "annee int")
              if years is not None else m.all_years)
    return rollups.year_stats(m.summed, m.missions, m.programmes, m.actions, m.register, wanted)


def list_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).hierarchy_years.orderBy(F.desc("annee"))


def global_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _shared_model(spark, data_dir)
    stats = rollups.year_stats(m.summed, m.missions, m.programmes, m.actions, m.register,
                               m.hierarchy_years)
    return rollups.global_stats(stats)


def mission_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return rollups.mission_overview(m.missions, rollups.budget_by_mission(m.summed, m.missions))


def format_amount_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.format_amount_columns(budget_by_mission(spark, data_dir))


def yearly_ae(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).yearly_ae


def action_categorie_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.action_categorie_rollup(_model(spark, data_dir).facts)


def year_on_year_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.year_on_year_gaps(_shared_model(spark, data_dir).summed)


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the newest delivery of each year and stage changed against the one before."""
    return comparisons.redelivery_changes(_model(spark, data_dir).raw.credit_rows)


def source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the credit files and the vintage files of the same year and stage agree."""
    m = _model(spark, data_dir)
    return comparisons.source_agreement(m.facts, vintages.vintage_programme_totals(m.vintage_records))


def lineage_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending followed across reorganisations, per year and stage."""
    m = _model(spark, data_dir)
    totals = credits.current_groups(credits.file_totals(m.lines_to_sum, "programme_code"))
    return comparisons.lineage_spending(totals, identity.programme_lineage(m.raw.identity_events))


def programme_dossier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amounts, staffing, place in the hierarchy and documents of each programme, per year and stage."""
    m = _model(spark, data_dir)
    return dossier.programme_dossiers(m.facts, staffing_rollup(spark, data_dir), m.programmes, m.register)


def approx_programme_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.approx_programme_counts(_model(spark, data_dir).facts)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.approx_amount_quantiles(_model(spark, data_dir).facts)


# Catalogue ------------------------------------------------------------------

def list_missions(spark: SparkSession, data_dir: str, annee=None, type_budget=None) -> DataFrame:
    m = _model(spark, data_dir)
    year = annee if annee is not None else m.latest_year(m.hierarchy_years)
    return catalog.list_missions(m.missions, year, type_budget)


def search_missions(spark: SparkSession, data_dir: str, q: str = "", annee=None,
                    type_budget=None) -> DataFrame:
    m = _model(spark, data_dir)
    year = annee if annee is not None else m.latest_year(m.hierarchy_years)
    return catalog.search_missions(m.missions, year, q, type_budget)


def list_programmes(spark: SparkSession, data_dir: str, annee=None, mission_code=None,
                    ministere_code=None) -> DataFrame:
    m = _model(spark, data_dir)
    year = annee if annee is not None else m.latest_year(m.hierarchy_years)
    return catalog.list_programmes(m.programmes, m.missions, year, mission_code, ministere_code)


def list_actions(spark: SparkSession, data_dir: str, annee=None, programme_code=None) -> DataFrame:
    """Actions of one programme; by default the first programme of the latest year."""
    m = _model(spark, data_dir)
    act = m.actions.filter(F.col("level") == "ACT")
    year = annee if annee is not None else m.latest_year(act)
    if programme_code is None:
        programme_code = act.filter(F.col("annee") == year).agg(F.min("programme_code")).scalar()
    return catalog.list_actions(m.actions, year, programme_code)


def list_sous_actions(spark: SparkSession, data_dir: str, annee=None, programme_code=None,
                      action_code=None) -> DataFrame:
    """Sous-actions of one action; by default the first action with any, latest year."""
    m = _model(spark, data_dir)
    ssa = m.actions.filter(F.col("level") == "SSA")
    year = annee if annee is not None else m.latest_year(ssa)
    in_year = ssa.filter(F.col("annee") == year)
    if programme_code is None:
        programme_code = in_year.agg(F.min("programme_code")).scalar()
    if action_code is None:
        action_code = in_year.filter(F.col("programme_code") == programme_code).agg(
            F.min("action_code")).scalar()
    return catalog.list_sous_actions(m.actions, year, programme_code, action_code)


def list_ministeres(spark: SparkSession, data_dir: str, annee=None) -> DataFrame:
    m = _model(spark, data_dir)
    year = annee if annee is not None else m.latest_year(m.ministeres)
    return catalog.list_ministeres(m.ministeres, year)


def list_constants(spark: SparkSession, data_dir: str, titre=None) -> DataFrame:
    return catalog.list_constants(_model(spark, data_dir).raw.budget_codes, titre)


def seed_dimensions(spark: SparkSession, data_dir: str, existing: DataFrame | None = None) -> DataFrame:
    return catalog.seed_dimensions(_model(spark, data_dir).raw.budget_codes, existing)


def mission_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return catalog.mission_tree(m.missions, m.programmes, m.actions)


# Year-to-year graph ---------------------------------------------------------

def year_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).year_pairs


def mission_programme_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).mission_counts


def programme_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).programme_counts


def actions_with_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).actions_with_parents


def mission_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).mission_flows


def programme_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).programme_flows


def action_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).action_flows


def year_graph_nodes(spark: SparkSession, data_dir: str, level: str = "programme",
                     type_budget=None, mission=None, sizing: str = "ae") -> DataFrame:
    return _model(spark, data_dir).graph_nodes(level, type_budget, mission, sizing)


def year_graph_links(spark: SparkSession, data_dir: str, level: str = "programme",
                     type_budget=None, mission=None, sizing: str = "ae") -> DataFrame:
    return _shared_model(spark, data_dir).graph_links(level, type_budget, mission, sizing)


def entity_churn(spark: SparkSession, data_dir: str, level: str = "programme",
                 type_budget=None, mission=None, sizing: str = "ae") -> DataFrame:
    m = _shared_model(spark, data_dir)
    return flows.entity_churn(m.graph_nodes(level, type_budget, mission, sizing),
                              m.graph_links(level, type_budget, mission, sizing))


def year_flow_export(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _shared_model(spark, data_dir)
    return flows.year_flow_export(m.mission_counts, m.programme_counts, m.actions_with_parents,
                                  m.mission_flows, m.programme_flows, m.action_flows, m.yearly_ae)


def rename_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return flows.rename_detection(m.programme_flows, m.programmes, m.raw.identity_events)


def code_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return flows.code_stability(m.programmes, m.hierarchy_years, m.programme_flows)


# Stage-to-stage graph -------------------------------------------------------

def step_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).steps


def step_mission_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).step_mission_totals


def step_programme_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).step_programme_totals


def mission_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _shared_model(spark, data_dir).mission_labels


def step_graph_nodes(spark: SparkSession, data_dir: str, level: str = "mission",
                     mission=None) -> DataFrame:
    return _shared_model(spark, data_dir).step_nodes(level, mission)


def step_variance(spark: SparkSession, data_dir: str, level: str = "mission",
                  mission=None) -> DataFrame:
    m = _shared_model(spark, data_dir)
    return steps.variance(m.step_nodes(level, mission), m.steps)


def step_totals(spark: SparkSession, data_dir: str, level: str = "mission",
                mission=None) -> DataFrame:
    m = _shared_model(spark, data_dir)
    return steps.step_totals(m.step_nodes(level, mission), m.steps)


def step_flow_export(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _shared_model(spark, data_dir)
    return steps.step_flow_export(m.steps, m.step_mission_totals, m.step_programme_totals,
                                  m.mission_labels)


# Vintages -------------------------------------------------------------------

def delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return vintages.delivery_profile(_model(spark, data_dir).raw.vintage_cells)


def vintage_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).vintage_records


def vintage_mission_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return vintages.vintage_mission_totals(_model(spark, data_dir).vintage_records)


def vintage_programme_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return vintages.vintage_programme_totals(_model(spark, data_dir).vintage_records)


# Whole pipeline ----------------------------------------------------------------

def full_rebuild(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 previous_dir: str | None = None) -> DataFrame:
    """Rebuild every table into ``out_dir`` (default: a fresh folder under the
    session's checkpoint folder); returns the row count of each table written."""
    return rebuild_all(spark, data_dir, out_dir or _run_folder(spark, "rebuild"), previous_dir)
