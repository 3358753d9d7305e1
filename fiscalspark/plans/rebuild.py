"""The full rebuild: every table from all deliveries, in dependency order.

Order: yearly hierarchy, credit facts (with quarantine and audit), documents,
hierarchy merges and backfills, identities, checks, then the graph exports.
Each step writes a Parquet table under ``out_dir`` and later steps read the
written tables back, so lineage stays short and nothing is computed twice.

Every rebuild fills a new folder and leaves earlier ones alone: no slice of an
older load can remain in its tables, and a stop midway does no harm.  What must
last longer than one rebuild, the stored dimension rows and the load log, is
taken over from the folder of the previous one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalspark.operators import (
    catalog, credits, documents, flows, hierarchy, identity, quality, rollups, steps, vintages,
)
from fiscalspark.plans.budget import BudgetModel
from fiscalspark.session import written_once


DIMENSIONS = ("type_budget", "titre", "categorie")


def full_rebuild(spark: SparkSession, data_dir: str, out_dir: str, previous_dir: str | None = None) -> DataFrame:
    """Rebuild all tables of ``data_dir`` under ``out_dir``; returns row counts.

    ``out_dir`` must not hold tables yet.  ``previous_dir`` is the folder of an
    earlier rebuild: its dimension rows win over newly delivered ones, and its
    load log is continued.
    """
    out = out_dir.rstrip("/")
    m = BudgetModel(spark, data_dir)
    read = spark.read.parquet
    written: list[str] = []

    def save(name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        df.write.parquet(f"{out}/{name}", partitionBy=list(partition_by) or None)
        written.append(name)
        return read(f"{out}/{name}")

    def stored(name: str) -> DataFrame | None:
        return read(f"{previous_dir.rstrip('/')}/{name}") if previous_dir else None

    # 1. Yearly hierarchy as delivered, one partition per year.
    missions = save("mission", m.missions, ("annee",))
    programmes = save("programme", m.programmes, ("annee",))
    actions = save("action", m.actions, ("annee",))
    save("ministere", m.ministeres, ("annee",))
    for kind in DIMENSIONS:
        codes = m.raw.budget_codes.where(F.col("kind") == kind)
        save(kind, catalog.seed_dimensions(codes, stored(kind)))

    # 2. Credit facts; files with findings are set aside as delivered.
    lines = m.lines
    slices = written_once(credits.audited_slices(lines))
    findings = save("load_findings", credits.failed_file_findings(m.raw.credit_rows, slices))
    save("quarantined_lines", m.raw.credit_rows.join(findings, "source_file", "left_semi"))
    kept = save("kept_lines", credits.kept_lines(lines, slices=slices), ("annee", "exercice"))
    facts = kept.select(*credits.FACT_COLUMNS)
    save("donnees_budget", facts, ("annee", "exercice"))
    summed = save("budget_par_programme", rollups.summed_facts(facts))
    log = (credits.load_audit(m.raw.credit_rows, slices).where("status = 'accepted'")
           .withColumn("loaded_at", F.current_timestamp()))
    earlier = stored("load_log")
    save("load_log", log if earlier is None else earlier.unionByName(log))

    # 3. Documents, and how many files of each delivery couldn't be placed.
    save("document_load_summary", documents.load_summary(m.raw.document_files, m.raw.special_documents))
    register = save("document", m.register, ("annee", "exercice"))

    # 4. Hierarchy merges and backfills (staged in their own tables first).
    extract = save("hierarchy_extract", hierarchy.credit_hierarchy_extract(kept))
    upserted = save("programme_merged", hierarchy.upsert_programmes(programmes, extract), ("annee",))
    save("mission_merged", hierarchy.upsert_missions(missions, extract), ("annee",))
    from_facts = hierarchy.from_facts(facts, missions, programmes, actions)
    from_docs = hierarchy.from_documents(register, missions, programmes)
    save("programme_backfilled", hierarchy.backfilled_programmes(upserted, from_facts, from_docs),
         ("annee",))

    # 5. Identities: reconcile last, over the hierarchy as loaded.
    rules, events = m.raw.identity_rules, m.raw.identity_events
    save("entity_canonical", identity.canonical_entities(rules, events, programmes))
    save("entity_year_mapping", identity.canonical_year_mapping(rules, programmes))
    event_rows = save("entity_event", identity.entity_events(events))
    stamped = save("programme_identified", identity.with_canonical_ids(rules, programmes), ("annee",))

    # 6. Checks against the hierarchy without backfill.
    years = (summed.select("annee").unionByName(missions.select("annee"))
             .unionByName(register.select("annee")).distinct())
    save("validation_report", quality.validation_report(
        years, quality.orphan_facts(summed, programmes),
        quality.orphan_programme_documents(register, programmes),
        quality.orphan_mission_documents(register, missions),
        quality.programmes_without_facts(programmes, summed),
        identity.unmatched_programmes(stamped)))
    save("reconciliation_summary", identity.reconciliation_summary(rules, programmes, event_rows))

    # 7. Exports for the graphs.
    pairs = flows.year_pairs(programmes.select("annee"))
    mc = flows.mission_programme_counts(missions, programmes)
    pc = flows.programme_action_counts(programmes, actions)
    ap = flows.actions_with_parents(actions, programmes)
    yearly = rollups.yearly_ae(summed)
    year_export = flows.year_flow_export(
        mc, pc, ap, flows.mission_flows(pairs, mc), flows.programme_flows(pairs, pc),
        flows.action_flows(pairs, ap), yearly)
    year_export.write.json(f"{out}/year_flow_export")
    written.append("year_flow_export")
    seq = steps.step_sequence(summed)
    smt, spt = steps.step_mission_totals(summed), steps.step_programme_totals(summed)
    labels = steps.mission_labels(smt, missions, seq)
    steps.step_flow_export(seq, smt, spt, labels).write.json(
        f"{out}/step_flow_export")
    written.append("step_flow_export")
    save("vintage_records", vintages.vintage_records(m.raw.vintage_cells), ("exercice", "annee"))

    counts = None
    for name in written:
        fmt = "json" if name.endswith("_export") else "parquet"
        one = spark.read.format(fmt).load(f"{out}/{name}").agg(
            F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
        counts = one if counts is None else counts.unionByName(one)
    return counts
