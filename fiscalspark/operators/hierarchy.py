"""Hierarchy maintenance: enrich the yearly tables from credits and documents.

Credit lines carry labels and parents; the first line of each key (by
source_file, row_no) gives its attributes.  Merges are full outer joins on
(annee, code), never row-by-row updates; new keys found only in facts or
documents are added with empty labels.  All inputs here are hierarchy-sized
after their first partial aggregate, so the joins are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fiscalspark.session import written_once

EXTRACT_COLUMNS = ("annee", "level", "mission_code", "programme_code", "action_code",
                   "sous_action_code", "type_budget", "libelle")


def _present(c: str):
    return F.col(c).isNotNull() & (F.col(c).cast("string") != "")


def credit_hierarchy_extract(kept: DataFrame) -> DataFrame:
    """First-seen attributes per hierarchy key from kept credit lines.

    ``kept`` holds the lines kept by the credit load, with cleaned labels.
    Lines with the same codes and labels are reduced to their first one before
    all four levels are emitted from them.  So are equal attributes of one file,
    by a plain minimum that needs no sort; few rows are left to compare whole.
    """
    kept = kept.groupBy(
        "annee", "source_file", "type_budget", "mission_code", "programme_code", "action_code", "sous_action_code",
        "mission_libelle", "programme_libelle", "action_libelle", "sous_action_libelle").agg(F.min("row_no").alias("row_no"))
    null_s = F.lit(None).cast("string")
    null_i = F.lit(None).cast("int")

    def node(level, ok, mission, programme, action, sous_action, type_budget, libelle):
        return F.struct(
            F.lit(level).alias("level"), ok.alias("ok"),
            mission.alias("mission_code"), programme.alias("programme_code"),
            action.alias("action_code"), sous_action.alias("sous_action_code"),
            type_budget.alias("type_budget"), libelle.alias("libelle"))

    has_m, has_p = _present("mission_code"), _present("programme_code")
    has_a, has_s = _present("action_code"), _present("sous_action_code")
    nodes = F.array(
        node("MSN", has_m, F.col("mission_code"), null_i, null_s, null_s,
             F.col("type_budget"), F.col("mission_libelle")),
        node("PGM", has_p, F.col("mission_code"), F.col("programme_code"), null_s, null_s,
             F.col("type_budget"), F.col("programme_libelle")),
        node("ACT", has_p & has_a, null_s, F.col("programme_code"), F.col("action_code"),
             null_s, null_s, F.col("action_libelle")),
        node("SSA", has_p & has_a & has_s, null_s, F.col("programme_code"),
             F.col("action_code"), F.col("sous_action_code"), null_s,
             F.col("sous_action_libelle")),
    )
    exploded = kept.select("annee", "source_file", "row_no",
                           F.explode(F.filter(nodes, lambda n: n["ok"])).alias("n"))
    exploded = exploded.groupBy("annee", "source_file", "n").agg(F.min("row_no").alias("row_no"))
    key_mission = F.when(F.col("n.level") == "MSN", F.col("n.mission_code"))
    grouped = exploded.groupBy(
        "annee", F.col("n.level").alias("level"), key_mission.alias("k_mission"),
        F.col("n.programme_code").alias("programme_code"),
        F.col("n.action_code").alias("action_code"),
        F.col("n.sous_action_code").alias("sous_action_code"),
    ).agg(F.min_by("n", F.struct("source_file", "row_no")).alias("first"))
    return grouped.select(
        F.col("annee").cast("int").alias("annee"), "level",
        F.col("first.mission_code").alias("mission_code"),
        "programme_code", "action_code", "sous_action_code",
        F.col("first.type_budget").alias("type_budget"),
        F.col("first.libelle").alias("libelle"))


def upsert_programmes(old: DataFrame, extract: DataFrame) -> DataFrame:
    """Merge credit-line programme attributes into the yearly programme table."""
    new = extract.filter(F.col("level") == "PGM").select(
        "annee", F.col("programme_code").alias("code"),
        F.col("libelle").alias("new_libelle"), F.col("mission_code").alias("new_mission"),
        F.col("type_budget").alias("new_type"), F.lit(True).alias("in_new"))
    merged = old.join(new, ["annee", "code"], "full")
    in_new = F.coalesce("in_new", F.lit(False))
    return merged.select(
        "annee", "code",
        F.when(in_new, F.coalesce("new_libelle", F.lit(""))).otherwise(F.col("libelle")).alias("libelle"),
        "libelle_abrege",
        F.when(in_new, F.coalesce("new_mission", F.lit(""))).otherwise(F.col("mission_code")).alias("mission_code"),
        "ministere_code",
        F.when(in_new, F.col("new_type")).otherwise(F.col("type_budget")).alias("type_budget"),
        "commentaire", "canonical_id",
        in_new.alias("updated"),
    )


def upsert_missions(old: DataFrame, extract: DataFrame) -> DataFrame:
    """Merge credit-line mission attributes into the yearly mission table."""
    new = extract.filter(F.col("level") == "MSN").select(
        "annee", F.col("mission_code").alias("code"),
        F.col("libelle").alias("new_libelle"), F.col("type_budget").alias("new_type"),
        F.lit(True).alias("in_new"))
    merged = old.join(new, ["annee", "code"], "full")
    in_new = F.coalesce("in_new", F.lit(False))
    return merged.select(
        "annee", "code",
        F.when(in_new, F.col("new_type")).otherwise(F.col("type_budget")).alias("type_budget"),
        F.when(in_new, F.coalesce("new_libelle", F.lit(""))).otherwise(F.col("libelle")).alias("libelle"),
        "libelle_abrege",
        in_new.alias("updated"),
    )


def from_facts(facts: DataFrame, missions: DataFrame, programmes: DataFrame,
               actions: DataFrame) -> DataFrame:
    """Missions, programmes and actions used by facts but absent from the hierarchy."""
    # Written once: all three levels are found among the codes, not among the lines.
    facts = written_once(facts.select("annee", "mission_code", "programme_code", "action_code", "type_budget").distinct())
    null_s, null_i = F.lit(None).cast("string"), F.lit(None).cast("int")
    m = (facts.filter(_present("mission_code"))
         .groupBy("annee", "mission_code").agg(F.min("type_budget").alias("type_budget"))
         .join(missions.select("annee", F.col("code").alias("mission_code")),
               ["annee", "mission_code"], "left_anti")
         .select("annee", F.lit("MSN").alias("level"), "mission_code",
                 null_i.alias("programme_code"), null_s.alias("action_code"), "type_budget"))
    p = (facts.filter(F.col("programme_code").isNotNull())
         .groupBy("annee", "programme_code")
         # The smallest (mission_code, type_budget) pair, NULLs first.
         .agg(F.min(F.struct("mission_code", "type_budget")).alias("first"))
         .join(programmes.select("annee", F.col("code").alias("programme_code")),
               ["annee", "programme_code"], "left_anti")
         .select("annee", F.lit("PGM").alias("level"),
                 F.coalesce("first.mission_code", F.lit("")).alias("mission_code"), "programme_code",
                 null_s.alias("action_code"), F.col("first.type_budget").alias("type_budget")))
    act_keys = actions.filter(F.col("level") == "ACT").select(
        "annee", "programme_code", F.col("code").alias("action_code"))
    a = (facts.filter(F.col("programme_code").isNotNull() & F.col("action_code").isNotNull())
         .select("annee", "programme_code", "action_code").distinct()
         .join(act_keys, ["annee", "programme_code", "action_code"], "left_anti")
         .select("annee", F.lit("ACT").alias("level"), null_s.alias("mission_code"),
                 "programme_code", "action_code", null_s.alias("type_budget")))
    return m.unionByName(p).unionByName(a).withColumn("libelle", F.lit(""))


def from_documents(register_df: DataFrame, missions: DataFrame,
                   programmes: DataFrame) -> DataFrame:
    """Missions and programmes named only by documents."""
    null_i = F.lit(None).cast("int")
    m = (register_df.filter(F.col("mission_code").isNotNull())
         .groupBy("annee", "mission_code")
         .agg(F.min_by("type_budget", F.struct("path", "root")).alias("type_budget"))
         .join(missions.select("annee", F.col("code").alias("mission_code")),
               ["annee", "mission_code"], "left_anti")
         .select("annee", F.lit("MSN").alias("level"), "mission_code",
                 null_i.alias("programme_code"), "type_budget"))
    p = (register_df.filter(F.col("programme_code").isNotNull())
         .groupBy("annee", "programme_code")
         .agg(F.min_by(F.struct("mission_code", "type_budget"),
                       F.struct("path", "root")).alias("first"))
         .join(programmes.select("annee", F.col("code").alias("programme_code")),
               ["annee", "programme_code"], "left_anti")
         .select("annee", F.lit("PGM").alias("level"),
                 F.col("first.mission_code").alias("mission_code"), "programme_code",
                 F.col("first.type_budget").alias("type_budget")))
    return m.unionByName(p).withColumn("libelle", F.lit(""))


def hierarchy_history(missions: DataFrame, programmes: DataFrame, actions: DataFrame) -> DataFrame:
    """Each entry of the hierarchy with the loaded years over which its label and place stayed the same.

    Years are numbered in loading order.  Within one state of an entry, the
    number of its year less its rank stays equal as long as no loaded year is
    missing, and so names the run.
    """
    null_s, null_i = F.lit(None).cast("string"), F.lit(None).cast("int")
    action = F.concat_ws("-", "programme_code", "action_code")
    is_action = F.col("level") == "ACT"
    entries = written_once(
        missions.select("annee", F.lit("MSN").alias("level"), "code", "libelle", null_s.alias("parent"), "type_budget", null_i.alias("ministere_code"))
        .unionByName(programmes.select("annee", F.lit("PGM").alias("level"), F.col("code").cast("string").alias("code"), "libelle",
                                       F.col("mission_code").alias("parent"), "type_budget", "ministere_code"))
        .unionByName(actions.select("annee", "level", F.when(is_action, F.concat_ws("-", "programme_code", "code")).otherwise(F.concat(action, F.lit("-"), "code")).alias("code"),
                                    "libelle", F.when(is_action, F.col("programme_code").cast("string")).otherwise(action).alias("parent"),
                                    null_s.alias("type_budget"), null_i.alias("ministere_code"))))
    years = entries.select("annee").distinct().withColumn("place", F.row_number().over(Window.orderBy("annee")))  # a handful of rows
    state = ["level", "code", "libelle", "parent", "type_budget", "ministere_code"]
    runs = entries.join(years, "annee").withColumn("run", F.col("place") - F.row_number().over(Window.partitionBy(*state).orderBy("place")))
    return (runs.groupBy(*state, "run").agg(F.min("annee").alias("valid_from"), F.max("annee").alias("valid_to"))
            .select("level", "code", "valid_from", "valid_to", "libelle", "parent", "type_budget", "ministere_code",
                    (F.col("valid_to") == years.agg(F.max("annee")).scalar()).alias("current")))


def backfilled_programmes(upserted: DataFrame, facts_found: DataFrame,
                          documents_found: DataFrame) -> DataFrame:
    """Programme table after merges and backfills, with the origin of each row."""
    null_i = F.lit(None).cast("int")
    base = upserted.select("annee", "code", "libelle", "mission_code", "type_budget",
                           "ministere_code", F.lit("hierarchy").alias("origin"))

    def added(found: DataFrame, origin: str) -> DataFrame:
        return found.filter(F.col("level") == "PGM").select(
            "annee", F.col("programme_code").alias("code"), F.lit("").alias("libelle"),
            "mission_code", "type_budget", null_i.alias("ministere_code"),
            F.lit(origin).alias("origin"))

    with_facts = base.unionByName(
        added(facts_found, "facts").join(base, ["annee", "code"], "left_anti"))
    return with_facts.unionByName(
        added(documents_found, "documents").join(with_facts, ["annee", "code"], "left_anti"))


def _sql_bases():
    from fiscalspark.operators.credits import CREDIT_CTES
    from fiscalspark.operators.nomenclature import NOMENCLATURE_CTES
    return CREDIT_CTES, NOMENCLATURE_CTES


_CREDIT_SQL, _NOM_SQL = _sql_bases()

# Missions, programmes and actions used by facts but absent from the yearly tables.
HIERARCHY_FROM_FACTS_SQL = f"""WITH {_CREDIT_SQL}, {_NOM_SQL}
SELECT annee, 'MSN' AS level, mission_code, CAST(NULL AS INTEGER) AS programme_code,
  CAST(NULL AS VARCHAR) AS action_code, min(type_budget) AS type_budget, '' AS libelle
FROM credit_facts f
WHERE mission_code IS NOT NULL AND mission_code <> ''
  AND NOT EXISTS (SELECT 1 FROM nomenclature_missions m
                  WHERE m.annee = f.annee AND m.code = f.mission_code)
GROUP BY annee, mission_code
UNION ALL
SELECT annee, 'PGM', coalesce(mission_code, ''), programme_code, NULL, type_budget, ''
FROM (SELECT annee, programme_code, mission_code, type_budget
      FROM credit_facts f
      WHERE programme_code IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM nomenclature_programmes p
                        WHERE p.annee = f.annee AND p.code = f.programme_code)
      QUALIFY row_number() OVER (PARTITION BY annee, programme_code
                                 ORDER BY mission_code NULLS FIRST, type_budget NULLS FIRST) = 1)
UNION ALL
SELECT DISTINCT annee, 'ACT', NULL, programme_code, action_code, NULL, ''
FROM credit_facts f
WHERE programme_code IS NOT NULL AND action_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM nomenclature_actions a
                  WHERE a.level = 'ACT' AND a.annee = f.annee
                    AND a.programme_code = f.programme_code AND a.code = f.action_code)"""


def _first_of(level: str, cols: str, keys: str, present: str) -> str:
    return (f"(SELECT annee, '{level}' AS level, {cols} FROM credit_kept WHERE {present}\n"
            f" QUALIFY row_number() OVER (PARTITION BY annee, {keys} "
            f"ORDER BY source_file, row_no) = 1)")


# Mission, programme, action and sous-action attributes from the first kept line of each key.
CREDIT_HIERARCHY_EXTRACT_SQL = f"WITH {_CREDIT_SQL}\n" + "\nUNION ALL\n".join([
    _first_of("MSN", "mission_code, NULL::INTEGER AS programme_code, NULL::VARCHAR AS action_code, "
                     "NULL::VARCHAR AS sous_action_code, type_budget, mission_libelle AS libelle",
              "mission_code", "mission_code IS NOT NULL"),
    _first_of("PGM", "mission_code, programme_code, NULL, NULL, type_budget, programme_libelle",
              "programme_code", "programme_code IS NOT NULL"),
    _first_of("ACT", "NULL, programme_code, action_code, NULL, NULL, action_libelle",
              "programme_code, action_code",
              "programme_code IS NOT NULL AND action_code IS NOT NULL"),
    _first_of("SSA", "NULL, programme_code, action_code, sous_action_code, NULL, sous_action_libelle",
              "programme_code, action_code, sous_action_code",
              "programme_code IS NOT NULL AND action_code IS NOT NULL "
              "AND sous_action_code IS NOT NULL"),
])


def _register_sql() -> str:
    from fiscalspark.operators.documents import REGISTER_CTES
    return REGISTER_CTES


# Missions and programmes named only by documents, attributes from the smallest path.
HIERARCHY_FROM_DOCUMENTS_SQL = f"""WITH {_NOM_SQL}, {_register_sql()}
(SELECT annee, 'MSN' AS level, mission_code, NULL::INTEGER AS programme_code, type_budget,
   '' AS libelle
 FROM document_register d
 WHERE mission_code IS NOT NULL AND NOT EXISTS (
   SELECT 1 FROM nomenclature_missions m WHERE m.annee = d.annee AND m.code = d.mission_code)
 QUALIFY row_number() OVER (PARTITION BY annee, mission_code ORDER BY path, root) = 1)
UNION ALL
(SELECT annee, 'PGM', mission_code, programme_code, type_budget, ''
 FROM document_register d
 WHERE programme_code IS NOT NULL AND NOT EXISTS (
   SELECT 1 FROM nomenclature_programmes p WHERE p.annee = d.annee AND p.code = d.programme_code)
 QUALIFY row_number() OVER (PARTITION BY annee, programme_code ORDER BY path, root) = 1)"""

# Entries of the hierarchy and the years over which they stayed the same.
HIERARCHY_HISTORY_SQL = f"""WITH {_NOM_SQL},
entries AS (
  SELECT annee, 'MSN' AS level, code, libelle, CAST(NULL AS VARCHAR) AS parent, type_budget, CAST(NULL AS INTEGER) AS ministere_code FROM nomenclature_missions
  UNION ALL SELECT annee, 'PGM', CAST(code AS VARCHAR), libelle, mission_code, type_budget, ministere_code FROM nomenclature_programmes
  UNION ALL SELECT annee, level, concat_ws('-', programme_code, action_code, code), libelle, concat_ws('-', programme_code, action_code), NULL, NULL
  FROM nomenclature_actions),
years AS (SELECT annee, lag(annee) OVER (ORDER BY annee) AS before FROM (SELECT DISTINCT annee FROM entries)),
marked AS (
  SELECT e.*, p.annee IS NULL AS begins
  FROM entries e JOIN years y USING (annee) LEFT JOIN entries p ON p.annee = y.before AND p.level = e.level AND p.code = e.code
    AND p.libelle IS NOT DISTINCT FROM e.libelle AND p.parent IS NOT DISTINCT FROM e.parent
    AND p.type_budget IS NOT DISTINCT FROM e.type_budget AND p.ministere_code IS NOT DISTINCT FROM e.ministere_code),
runs AS (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY level, code ORDER BY annee) AS run FROM marked)
SELECT level, code, min(annee) AS valid_from, max(annee) AS valid_to, any_value(libelle) AS libelle, any_value(parent) AS parent,
  any_value(type_budget) AS type_budget, any_value(ministere_code) AS ministere_code, max(annee) = (SELECT max(annee) FROM years) AS current
FROM runs GROUP BY level, code, run"""
