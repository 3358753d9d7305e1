"""Integrity checks between facts, hierarchy and documents.

Each check is an anti-join against the yearly hierarchy; the report counts
findings per year.  Checks run against the hierarchy as loaded from its own
files, before any backfill from facts or documents, so backfilled keys do not
hide their own findings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(38,2)"

# Mission first letters allowed per budget type (inclusive ranges).
MISSION_LETTERS = {"BG": ("A", "V"), "BA": ("X", "X"), "CAS": ("Y", "Y"), "CCF": ("Z", "Z")}
# Programme number ranges per budget type (inclusive).
PROGRAMME_RANGES = {"BG": (100, 599), "BA": (600, 699), "CAS": (700, 799), "CCF": (800, 899)}


def orphan_facts(facts: DataFrame, programmes: DataFrame) -> DataFrame:
    used = (facts.filter(F.col("programme_code").isNotNull())
            .groupBy("annee", "programme_code").agg(F.sum("lines").alias("fact_rows")))
    known = programmes.select("annee", F.col("code").alias("programme_code"))
    return used.join(known, ["annee", "programme_code"], "left_anti")


def programmes_without_facts(programmes: DataFrame, facts: DataFrame) -> DataFrame:
    used = facts.select("annee", F.col("programme_code").alias("code")).distinct()
    return programmes.join(used, ["annee", "code"], "left_anti").select("annee", "code", "libelle")


def orphan_programme_documents(register_df: DataFrame, programmes: DataFrame) -> DataFrame:
    docs = register_df.filter((F.col("niveau") == "PGM") & F.col("programme_code").isNotNull())
    known = programmes.select("annee", F.col("code").alias("programme_code"))
    return docs.join(known, ["annee", "programme_code"], "left_anti").select(
        "annee", "programme_code", "filename", "path", "root")


def orphan_mission_documents(register_df: DataFrame, missions: DataFrame) -> DataFrame:
    docs = register_df.filter((F.col("niveau") == "MSN") & F.col("mission_code").isNotNull())
    known = missions.select("annee", F.col("code").alias("mission_code"))
    return docs.join(known, ["annee", "mission_code"], "left_anti").select(
        "annee", "mission_code", "filename", "path", "root")


def _per_year(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("annee").agg(F.count(F.lit(1)).alias(name))


def validation_report(years: DataFrame, orphans: DataFrame, orphan_pgm_docs: DataFrame,
                      orphan_msn_docs: DataFrame, without_facts: DataFrame,
                      unmatched: DataFrame) -> DataFrame:
    zero = F.lit(0).cast("long")
    out = years.select(F.col("annee").cast("int").alias("annee")).distinct()
    for df, name in ((orphans, "orphan_facts"), (orphan_pgm_docs, "orphan_programme_documents"),
                     (orphan_msn_docs, "orphan_mission_documents"),
                     (without_facts, "programmes_without_facts")):
        out = out.join(_per_year(df, name), "annee", "left")
    # One number for every year: a scalar subquery, evaluated once.
    out = out.withColumn("unmatched_programmes", unmatched.agg(F.count(F.lit(1))).scalar())
    cols = ["orphan_facts", "orphan_programme_documents", "orphan_mission_documents",
            "programmes_without_facts", "unmatched_programmes"]
    out = out.select("annee", *[F.coalesce(c, zero).alias(c) for c in cols])
    errors = F.col("orphan_facts") + F.col("orphan_programme_documents") + F.col("orphan_mission_documents")
    warnings = F.col("programmes_without_facts") + F.col("unmatched_programmes")
    return out.select(
        "annee", "orphan_facts", "orphan_programme_documents", "orphan_mission_documents",
        errors.alias("errors"), "programmes_without_facts", "unmatched_programmes",
        warnings.alias("warnings"),
        F.when(errors == 0, "OK").otherwise("ERRORS").alias("status"))


def validation_stats(years: DataFrame, facts: DataFrame, programmes: DataFrame,
                     missions: DataFrame, actions: DataFrame, register_df: DataFrame) -> DataFrame:
    zero = F.lit(0).cast("long")
    data = facts.groupBy("annee").agg(
        F.sum("lines").alias("data_rows"),
        F.count_distinct("programme_code").alias("programmes_in_data"),
        F.sum("ae").cast(TOTAL_TYPE).alias("total_ae"),
        F.sum(F.when(F.col("ae").isNotNull(), F.col("cp"))).cast(TOTAL_TYPE).alias("total_cp"))
    out = years.select(F.col("annee").cast("int").alias("annee")).distinct()
    out = (out.join(data, "annee", "left")
           .join(_per_year(programmes, "programmes_in_nomenclature"), "annee", "left")
           .join(_per_year(missions, "missions"), "annee", "left")
           .join(_per_year(actions.filter(F.col("level") == "ACT"), "actions"), "annee", "left")
           .join(_per_year(register_df, "documents"), "annee", "left"))
    counts = ["data_rows", "programmes_in_data", "programmes_in_nomenclature", "missions",
              "actions", "documents"]
    return out.select("annee", *[F.coalesce(c, zero).alias(c) for c in counts],
                      "total_ae", "total_cp")


def code_convention_check(missions: DataFrame, programmes: DataFrame) -> DataFrame:
    """Missions and programmes whose codes break their budget type's convention."""
    known = list(MISSION_LETTERS)
    letter = F.substring("code", 1, 1)
    letter_ok = F.lit(False)
    for t, (lo, hi) in MISSION_LETTERS.items():
        letter_ok = letter_ok | ((F.col("type_budget") == t) & (letter >= lo) & (letter <= hi))
    m = missions.select(
        F.lit("mission").alias("level"), "annee", "code", "type_budget",
        F.when(~F.col("type_budget").isin(*known) | F.col("type_budget").isNull(), "unknown_type")
        .when(~letter_ok, "mission_letter").alias("rule"))
    range_ok = F.lit(False)
    for t, (lo, hi) in PROGRAMME_RANGES.items():
        range_ok = range_ok | ((F.col("type_budget") == t) & F.col("code").between(lo, hi))
    p = programmes.select(
        F.lit("programme").alias("level"), "annee", F.col("code").cast("string").alias("code"),
        "type_budget",
        F.when(~F.col("type_budget").isin(*known) | F.col("type_budget").isNull(), "unknown_type")
        .when(~range_ok, "programme_range").alias("rule"))
    return m.unionByName(p).filter(F.col("rule").isNotNull())


# Reference SQL (DuckDB dialect) over the raw tables.
def _bases():
    from fiscalspark.operators.credits import CREDIT_CTES
    from fiscalspark.operators.documents import REGISTER_CTES
    from fiscalspark.operators.nomenclature import NOMENCLATURE_CTES
    return CREDIT_CTES, NOMENCLATURE_CTES, REGISTER_CTES


_CREDIT, _NOM, _DOCS = _bases()

_ORPHAN_FACTS_BODY = """
SELECT annee, programme_code, count(*) AS fact_rows FROM credit_facts f
WHERE programme_code IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM nomenclature_programmes p WHERE p.annee = f.annee AND p.code = f.programme_code)
GROUP BY ALL"""
ORPHAN_FACTS_SQL = f"WITH {_CREDIT}, {_NOM}" + _ORPHAN_FACTS_BODY

_PROGRAMMES_WITHOUT_FACTS_BODY = """
SELECT annee, code, libelle FROM nomenclature_programmes p WHERE NOT EXISTS (
  SELECT 1 FROM credit_facts f WHERE f.annee = p.annee AND f.programme_code = p.code)"""
PROGRAMMES_WITHOUT_FACTS_SQL = f"WITH {_CREDIT}, {_NOM}" + _PROGRAMMES_WITHOUT_FACTS_BODY

_ORPHAN_PROGRAMME_DOCUMENTS_BODY = """
SELECT annee, programme_code, filename, path, root FROM document_register d
WHERE niveau = 'PGM' AND programme_code IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM nomenclature_programmes p WHERE p.annee = d.annee AND p.code = d.programme_code)"""
ORPHAN_PROGRAMME_DOCUMENTS_SQL = f"WITH {_NOM}, {_DOCS}" + _ORPHAN_PROGRAMME_DOCUMENTS_BODY

_ORPHAN_MISSION_DOCUMENTS_BODY = """
SELECT annee, mission_code, filename, path, root FROM document_register d
WHERE niveau = 'MSN' AND mission_code IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM nomenclature_missions m WHERE m.annee = d.annee AND m.code = d.mission_code)"""
ORPHAN_MISSION_DOCUMENTS_SQL = f"WITH {_NOM}, {_DOCS}" + _ORPHAN_MISSION_DOCUMENTS_BODY

VALIDATION_STATS_SQL = f"WITH {_CREDIT}, {_NOM}, {_DOCS}" + """
, years AS (SELECT annee FROM credit_facts UNION SELECT CAST(annee AS INTEGER) FROM nomenclature_rows)
SELECT y.annee,
  (SELECT count(*) FROM credit_facts f WHERE f.annee = y.annee) AS data_rows,
  (SELECT count(DISTINCT programme_code) FROM credit_facts f WHERE f.annee = y.annee) AS programmes_in_data,
  (SELECT count(*) FROM nomenclature_programmes p WHERE p.annee = y.annee) AS programmes_in_nomenclature,
  (SELECT count(*) FROM nomenclature_missions m WHERE m.annee = y.annee) AS missions,
  (SELECT count(*) FROM nomenclature_actions a WHERE a.annee = y.annee AND a.level = 'ACT') AS actions,
  (SELECT count(*) FROM document_register d WHERE d.annee = y.annee) AS documents,
  (SELECT CAST(sum(ae) AS DECIMAL(38,2)) FROM credit_facts f WHERE f.annee = y.annee) AS total_ae,
  (SELECT CAST(sum(cp) AS DECIMAL(38,2)) FROM credit_facts f WHERE f.annee = y.annee
     AND ae IS NOT NULL) AS total_cp
FROM years y"""

CODE_CONVENTION_CHECK_SQL = f"WITH {_NOM}" + """
SELECT 'mission' AS level, annee, code, type_budget,
  CASE WHEN type_budget IS NULL OR type_budget NOT IN ('BG', 'BA', 'CAS', 'CCF') THEN 'unknown_type'
       WHEN NOT ((type_budget = 'BG' AND left(code, 1) BETWEEN 'A' AND 'V')
              OR (type_budget = 'BA' AND left(code, 1) = 'X')
              OR (type_budget = 'CAS' AND left(code, 1) = 'Y')
              OR (type_budget = 'CCF' AND left(code, 1) = 'Z')) THEN 'mission_letter' END AS rule
FROM nomenclature_missions
WHERE type_budget IS NULL OR type_budget NOT IN ('BG', 'BA', 'CAS', 'CCF')
   OR NOT ((type_budget = 'BG' AND left(code, 1) BETWEEN 'A' AND 'V')
        OR (type_budget = 'BA' AND left(code, 1) = 'X')
        OR (type_budget = 'CAS' AND left(code, 1) = 'Y')
        OR (type_budget = 'CCF' AND left(code, 1) = 'Z'))
UNION ALL
SELECT 'programme', annee, CAST(code AS VARCHAR), type_budget,
  CASE WHEN type_budget IS NULL OR type_budget NOT IN ('BG', 'BA', 'CAS', 'CCF') THEN 'unknown_type'
       ELSE 'programme_range' END
FROM nomenclature_programmes
WHERE type_budget IS NULL OR type_budget NOT IN ('BG', 'BA', 'CAS', 'CCF')
   OR NOT ((type_budget = 'BG' AND code BETWEEN 100 AND 599)
        OR (type_budget = 'BA' AND code BETWEEN 600 AND 699)
        OR (type_budget = 'CAS' AND code BETWEEN 700 AND 799)
        OR (type_budget = 'CCF' AND code BETWEEN 800 AND 899))"""

# Per-year integrity status from the counts of the checks above.
VALIDATION_REPORT_SQL = f"""WITH {_CREDIT}, {_NOM}, {_DOCS},
report_years AS (
  SELECT annee FROM credit_facts
  UNION SELECT CAST(annee AS INTEGER) FROM nomenclature_rows
  UNION SELECT annee FROM document_register),
report_counts AS (
  SELECT y.annee,
    (SELECT count(*) FROM ({_ORPHAN_FACTS_BODY}) c WHERE c.annee = y.annee) AS orphan_facts,
    (SELECT count(*) FROM ({_ORPHAN_PROGRAMME_DOCUMENTS_BODY}) c
     WHERE c.annee = y.annee) AS orphan_programme_documents,
    (SELECT count(*) FROM ({_ORPHAN_MISSION_DOCUMENTS_BODY}) c
     WHERE c.annee = y.annee) AS orphan_mission_documents,
    (SELECT count(*) FROM ({_PROGRAMMES_WITHOUT_FACTS_BODY}) c
     WHERE c.annee = y.annee) AS programmes_without_facts,
    (SELECT count(*) FROM nomenclature_programmes
     WHERE code NOT IN (SELECT code FROM identity_rules)) AS unmatched_programmes
  FROM report_years y)
SELECT annee, orphan_facts, orphan_programme_documents, orphan_mission_documents,
  orphan_facts + orphan_programme_documents + orphan_mission_documents AS errors,
  programmes_without_facts, unmatched_programmes,
  programmes_without_facts + unmatched_programmes AS warnings,
  CASE WHEN orphan_facts + orphan_programme_documents + orphan_mission_documents = 0
       THEN 'OK' ELSE 'ERRORS' END AS status
FROM report_counts"""
